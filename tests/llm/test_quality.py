"""Tests for quality metrics and boilerplate removal."""

import re
from collections import Counter

from playweave.llm import jobs, jobs_sql
from playweave.llm.quality import QualityRules, apply_quality_rules
from playweave.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    create_corpus_dataset,
    generate_text,
    table,
    add_extra_columns,
)
from tests.support import collect_tuples


def reference_verdicts(rows: list[tuple]) -> list[tuple]:
    def split_words(text: str) -> list[str]:
        return re.findall("[^ \t-\r]+", text)

    def normalize_line(line: str) -> str:
        return re.sub("[0-9]+", "0", "".join(filter(str.isalnum, line.lower())))

    rows = [(doc_id, (text or "").split("\n"), host) for doc_id, text, _, host in rows]
    line_doc_counts = Counter(
        (host, key)
        for _, lines, host in rows
        for key in {*map(normalize_line, lines)} - {""}
    )
    host_doc_counts = Counter(host for *_, host in rows)
    verdicts = []
    for doc_id, lines, host in rows:
        words, nonblank_lines = split_words("\n".join(lines)), [
            *filter(split_words, lines)
        ]
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated_ngrams = {
            ngram for ngram, count in Counter(ngrams).items() if count > 1
        }
        repeated_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in repeated_ngrams
            for n in range(8)
        }
        num_symbols = sum(char in "#*$%&|<>" for word in words for char in word)
        metrics = (
            len(words),
            len("".join(words)),
            num_symbols,
            len(nonblank_lines) - len({*nonblank_lines}),
        )
        threshold = min(100, max(5, host_doc_counts[host] / 100))
        kept_lines = [
            line
            for line in lines
            if line_doc_counts[host, normalize_line(line)] <= threshold
        ]
        num_dropped_lines = len(lines) - len(kept_lines)
        num_kept_words = len(split_words("\n".join(kept_lines)))
        failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        is_kept = not failed and num_kept_words >= max(10, 0.3 * len(words))
        verdicts.append(
            (
                doc_id,
                *metrics,
                len(repeated_positions),
                failed,
                is_kept,
                num_dropped_lines,
                num_kept_words,
            )
        )
    return verdicts


def test_verdicts_match_sql_on_sample(spark, corpus):
    verdicts = jobs.quality_verdicts(spark, corpus.folder)
    corpus.assert_matches(verdicts, jobs_sql.QUALITY_VERDICTS)
    assert_no_python_udfs(verdicts)


def test_verdicts_match_sql_on_edge_case_texts_and_skewed_line(
    spark, tmp_path, large_data_paths
):
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "a\n\n\na\n \n \na\r\n<b>#",
        generate_text(0, 19),
    ]
    texts += [
        f"{generate_text(1, 9)} {generate_text(2, size)} {generate_text(1, 9)}"
        for size in (41, 42, 43)
    ]
    texts += [
        f"Page {n}!\n{generate_text(n, n % 40)}\n{generate_text(n % 9, 30)}\npage  0"
        for n in range(120)
    ]
    rows = [
        (doc_id, text, None, [None, "a", "a"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    dataset = create_corpus_dataset(tmp_path, documents=rows)
    verdicts = jobs.quality_verdicts(spark, dataset.folder)
    dataset.assert_matches(verdicts, jobs_sql.QUALITY_VERDICTS)
    assert sorted(collect_tuples(verdicts)) == reference_verdicts(rows)


def test_removes_boilerplate_lines_only_above_per_host_threshold(spark):
    footer = generate_text(0, 25)
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)}\n{footer}", None, "a")
        for doc_id in (1, 2, None)
    ]
    rows += [(4, f"{footer.upper()}!\nshort", None, "a")]
    rows += [
        (doc_id, f"{generate_text(doc_id, 30)}\n{footer}", None, "b")
        for doc_id in (5, 6, 7, 7, 7)
    ]
    docs = add_extra_columns(
        table(spark, rows, DOCUMENTS.ddl), "kept", "digest", "lines", "words", "key"
    )
    result_df = apply_quality_rules(docs, rules=QualityRules(min_line_documents=3))
    assert_extra_columns_preserved(result_df, "digest", "lines", "words", "key")
    actual = [(row.doc_id, row.kept, row.clean_text) for row in result_df.collect()]
    expected = [(doc_id, True, generate_text(doc_id, 30)) for doc_id in (1, 2)] + [
        (4, False, "short")
    ]
    expected += [(None, True, generate_text(None, 30))] + [
        (row[0], True, row[1]) for row in rows[4:]
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
