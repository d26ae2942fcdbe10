"""Quality filters for repetition within a document and boilerplate lines shared across a host."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from playweave.llm.columns import (
    let,
    coalesce_to_empty,
    positions,
    make_temp_column_names,
    total,
)
from playweave.operators.joins import skew_join
from playweave.sources.scratch import ScratchTable, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for per-document checks, boilerplate detection and text remaining after cleaning.

    A line is boilerplate on a host if it is in more than ``max_line_documents`` of the host's
    documents, or in more than both ``min_line_documents`` and ``max_line_share`` of them.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 100
    min_line_documents: int = 5
    max_line_share: float = 0.01
    min_words_left: int = 10
    min_share_left: float = 0.3


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the ``METRIC_COLUMNS`` for a text, splitting words on ASCII whitespace.

    The metrics count words, code points in words, markup symbols, non-blank lines that duplicate an
    earlier line, and words covered by an 8-gram that occurs more than once in the text.
    """
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    duplicate_line_count = let(
        non_blank_lines, lambda lines: size(lines) - _count_distinct(lines)
    )

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            duplicate_line_count,
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, remove boilerplate lines and flag which documents to keep.

    Adds the ``METRIC_COLUMNS`` of the original text, ``base_failed`` (too short or too repetitive),
    ``n_removed_lines``, ``n_words_left``, ``clean_text`` (the text without boilerplate) and ``kept``,
    which is false if the text failed or too few words remain. Texts are shuffled only if ``text`` or
    ``clean_text`` is selected downstream.

    Lines are normalized by lowercasing, stripping punctuation and whitespace, and replacing numbers
    with 0; lines that normalize to empty are never removed. A null text is treated as empty, so it
    fails. Null hosts count as one host. Rows that share an id, including null, count as one document,
    but each is evaluated and returned. A line exactly at a threshold is kept. Empty input gives empty
    output, and existing output columns are overwritten.
    """
    digest_col, metrics_col, removal_col = make_temp_column_names(
        docs, "digest", "measures", "removal"
    )
    removals = _find_boilerplate_lines(docs, host_col, rules).select(
        struct("*").alias(removal_col)
    )
    with_metrics = docs.withColumns(
        {
            digest_col: _row_digest(host_col),
            metrics_col: compute_text_metrics(coalesce_to_empty()),
        }
    )
    metrics = col(metrics_col)
    removed = col(removal_col)
    join_condition = col("doc_id").eqNullSafe(removed["doc_id"]) & (
        col(digest_col) == removed["digest"]
    )

    word_count = metrics["n_words"]
    words_left = word_count - zeroifnull(removed["words"])
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * word_count
    )
    base_failed = (word_count < rules.min_words) | is_repetitive
    too_few_words_left = (words_left < rules.min_words_left) | (
        words_left < rules.min_share_left * word_count
    )
    output_columns = {
        "base_failed": base_failed,
        "n_removed_lines": zeroifnull(array_size(removed["lines"])).cast("long"),
        "n_words_left": words_left,
        "clean_text": _remove_lines(coalesce_to_empty(), removed["lines"]),
        "kept": ~base_failed & ~too_few_words_left,
    }
    result = with_metrics.join(removals, join_condition, "left").withColumns(
        {name: metrics[name] for name in METRIC_COLUMNS} | output_columns
    )
    return result.drop(digest_col, metrics_col, removal_col)


def _find_boilerplate_lines(
    docs: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    """Return boilerplate line numbers (``lines``) and their word count (``words``) per affected text."""
    host_hash = xxhash64(host_col).alias("site")
    raw_lines = docs.select(
        "doc_id",
        host_hash,
        _row_digest(host_col).alias("digest"),
        posexplode(split("text", "\n")).alias("number", "line"),
    )
    normalized = regexp_replace(lower("line"), r"[^a-z\p{L}\p{N}]+", "")
    normalized = regexp_replace(normalized, "[0-9]+", "0")
    lines = ScratchTable(
        raw_lines.filter(col("line").rlike(r"[\p{L}\p{N}]")).select(
            *raw_lines.columns[:-1],
            xxhash64("site", normalized).alias("key"),
            regexp_count("line", lit(WORD_PATTERN)).alias("words"),
        )
    )
    line_counts = lines.rows.groupBy("site", "key").agg(
        _count_documents().alias("holders")
    )
    host_counts = docs.groupBy(host_hash).agg(_count_documents().alias("documents"))
    doc_freq = col("holders")
    min_threshold = min(rules.min_line_documents, rules.max_line_documents)
    host_threshold = least(
        lit(rules.max_line_documents), rules.max_line_share * col("documents")
    )
    candidates = skew_join(
        materialize(line_counts.filter(doc_freq > min_threshold)),
        materialize(host_counts),
        "site",
    )
    boilerplate_keys = materialize(
        candidates.filter(doc_freq > host_threshold).select("key")
    )
    matches_by_doc = skew_join(
        lines.rows, boilerplate_keys, "key", "left_semi"
    ).groupBy("doc_id", "digest")
    removals = materialize(
        matches_by_doc.agg(
            collect_set(struct("number", "words")).alias("found")
        ).select(
            "doc_id",
            "digest",
            col("found.number").alias("lines"),
            total(col("found"), lambda line: line["words"]).alias("words"),
        )
    )
    lines.drop()
    return removals


def _row_digest(host_col: str) -> Column:
    """Hash the host and text to distinguish rows that share an id."""
    return xxhash64(host_col, "text")


def _count_documents() -> Column:
    return count_distinct(xxhash64("doc_id"))


def _count_distinct(items: Column) -> Column:
    return size(array_distinct(items))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        return transform(
            array_except(positions(lines), line_numbers), lambda i: lines[i]
        )

    cleaned = array_join(let(split(text, "\n"), get_remaining_lines), "\n")
    return when(line_numbers.isNull(), text).otherwise(cleaned)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Most texts have all-distinct n-gram hashes and skip the sort."""
    starts = positions(words, WINDOW_WORDS)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, WINDOW_WORDS)

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            array_join(get_ngram(start), " ").alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_same_ngram(i: Column, j: Column) -> Column:
            return sorted_ngrams[i]["words"].eqNullSafe(get(sorted_ngrams, j)["words"])

        duplicates = F.filter(
            positions(sorted_ngrams),
            lambda i: is_same_ngram(i, i - 1) | is_same_ngram(i, i + 1),
        )
        return sort_array(transform(duplicates, lambda i: sorted_ngrams[i]["start"]))

    def count_covered_words(duplicate_starts: Column) -> Column:
        return total(
            positions(duplicate_starts),
            lambda i: least(
                lit(WINDOW_WORDS), get(duplicate_starts, i + 1) - duplicate_starts[i]
            ),
        )

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    exact_count = let(
        let(sort_array(transform(starts, build_ngram_struct)), find_duplicate_starts),
        count_covered_words,
    )
    return when(_count_distinct(hashes) == size(starts), 0).otherwise(exact_count)
