"""Test the minimal perfect hash, and line deduplication against reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from playweave.llm import jobs, jobs_sql
from playweave.llm.kernels.lines import LineShard
from playweave.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    table,
    add_extra_columns,
)
from tests.support import (
    assert_same_rows,
    configured,
    get_physical_plan,
    collect_tuples,
)

SMALL_SHARDS_CONF = {"spark.playweave.corpus.linesPerShard": "7"}
SHUFFLED_PROBES_CONF = SMALL_SHARDS_CONF | {
    "spark.playweave.corpus.lineIndexBytes": "0",
    "spark.playweave.corpus.probesPerTask": "500",
    "spark.playweave.join.rowsPerKey": "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        stripped = line.strip(" \t\n\x0b\x0c\r")
        return "".join(
            char.lower() if "A" <= char <= "Z" else char for char in stripped
        )

    doc_ids_by_line, result = defaultdict(list), []
    for doc_id, text in rows:
        for line_key in {*map(normalize_line, (text or "").split("\n"))}:
            doc_ids_by_line[line_key].append(doc_id)
    owner_by_line = {
        line_key: max(doc_ids, key=lambda x: (x is not None, x))
        for line_key, doc_ids in doc_ids_by_line.items()
        if len(line_key) >= 20 and len(doc_ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return result


@pytest.mark.parametrize("count", [1, 2, 65, 50_000])
def test_perfect_hash_assigns_unique_slots_and_rejects_unknown_keys(count):
    high, low, unknown_low = np.random.default_rng(count).integers(
        -(2**63), 2**63, (3, count)
    )
    high[: count // 3] = high[0]
    original_shard = LineShard.build(high, low, np.arange(count), np.arange(count) - 5)
    shard = LineShard(**original_shard.packed())
    slots = shard.slots(high, low)
    assert sorted(slots) == [*range(count)]
    assert shard.counts[slots].tolist() == [*range(count)]
    assert (shard.slots(high, unknown_low) == -1).all()
    assert shard.words.size * 64 < 4 * count + 512


def test_sample_report_matches_sql_without_join_or_shuffle(spark, corpus):
    report = jobs.repeated_lines_report(spark, corpus.folder)
    corpus.assert_matches(report, jobs_sql.REPEATED_LINES_REPORT)
    assert report.filter("n_dropped > 0").count() > 10
    assert "Join" not in get_physical_plan(
        report
    ) and "Exchange" not in get_physical_plan(report)


@pytest.mark.parametrize(
    "settings", [SMALL_SHARDS_CONF, SHUFFLED_PROBES_CONF], ids=["in place", "at shards"]
)
def test_line_dedup_matches_reference_on_edge_case_rows(spark, settings):
    rng = random.Random(4)
    footer = "All rights reserved by nobody"
    lines = [generate_text(seed, 6) for seed in range(120)] + [
        "é" * 19,
        "É" * 20,
        "é" * 20,
        "",
        " ",
    ] * 3
    lines += [footer, f"\t{footer.upper()} \r", f" {footer}", "\U0001f3b5" * 19] * 9
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(7))))
        for doc_id in range(-9, 90)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 3, 100),
        (3, "\n".join([footer, "x"] * 3000)),
        (None, footer),
    ]
    rows += [
        (2**62, footer),
        (2**62, f"{footer}\n{footer}"),
        *[(None, generate_text(500, 9))] * 3,
    ]
    rows += [(7, f"{footer}\nagain")] * 40
    docs = add_extra_columns(
        table(spark, rows, "doc_id bigint, text string"), "n_lines", "row", "shard"
    )
    with configured(spark, settings):
        deduped_df = drop_repeated_lines(docs)
        actual = collect_tuples(
            deduped_df.select("doc_id", "text", "n_lines", "n_dropped")
        )
    assert_same_rows(actual, reference_line_dedup(rows))
    assert_extra_columns_preserved(deduped_df, "row", "shard")


def test_saved_index_deduplicates_new_documents_at_any_threshold(spark, output):
    seen_twice, seen_thrice, unseen = (generate_text(seed, 9) for seed in range(3))
    docs = documents(
        spark,
        [f"{seen_twice}\n{seen_thrice}", f"{seen_thrice}\n{seen_twice}", seen_thrice],
    )
    index = LineIndex.build(docs).save(spark, output)
    new_docs = table(
        spark,
        [(9, f"{seen_twice}\n{seen_thrice}\n{unseen}")],
        "doc_id bigint, text string",
    )
    cleaned_texts = [
        index.drop_common(new_docs, min_docs).first().text for min_docs in (2, 3)
    ]
    assert cleaned_texts == [unseen, f"{seen_twice}\n{unseen}"]
