"""Jobs that run one corpus operator over a table in a data directory and report per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count_distinct,
    crc32,
    isnotnull,
    lit,
    lower,
    lpad,
    sha2,
    struct,
    transform,
    trim,
    try_sum,
)

from playweave.llm.columns import in_fold, coalesce_to_empty, total
from playweave.llm.decontamination import find_leaks
from playweave.llm.language import LanguageModel
from playweave.llm.line_dedup import drop_repeated_lines
from playweave.llm.manifest import build_verification_report
from playweave.llm.near_duplicates import find_near_duplicate_groups
from playweave.llm.packing import pack_chunks, tokenize_into_chunks
from playweave.llm.personal_data import BASE_KINDS, find_personal_data
from playweave.llm.quality import METRIC_COLUMNS, apply_quality_rules
from playweave.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    broadcast_if_small,
)
from playweave.llm.toxicity import ToxicityModel
from playweave.llm.urls import (
    DEFAULT_RULES,
    filter_urls,
    find_hosts_with_keywords,
    create_rules_df,
)
from playweave.llm.vector_codes import ProductCodebooks
from playweave.operators.joins import skew_join
from playweave.sources.inputs import read_table
from playweave.sources.scratch import materialize


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after boilerplate removal."""
    quality_df = apply_quality_rules(read_table(spark, data_dir, DOCUMENTS))
    return quality_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_words_left",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return total(base_spans, lambda s: (s["kind"] == kind).cast("long")).alias(
            f"n_{kind}"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences, replacing each chunk's token IDs with a checksum."""
    chunks = tokenize_into_chunks(
        read_table(spark, data_dir, DOCUMENTS), tokenizer_path
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, DOCUMENTS).withColumn("held_out", in_fold(4, 2))
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, with matched item counts and offsets.

    Rows with the same ID, including a null ID, are aggregated together.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    leaks = find_leaks(docs, read_table(spark, data_dir, BENCHMARK))
    leak_stats = leaks.groupBy(col("doc_id").alias("owner")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min("edits").alias("fewest_edits"),
        F.min("start").alias("first_start"),
        F.max("end").alias("last_end"),
    )
    report = docs.join(leak_stats, col("doc_id").eqNullSafe(col("owner")), "left")
    contaminated = isnotnull("n_items").alias("contaminated")
    return report.select("doc_id", contaminated, *leak_stats.columns[1:]).fillna(
        {"n_items": 0}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(5, 0)
    labels = broadcast_if_small(read_table(spark, data_dir, LABELS).filter(~held_out))
    model = ToxicityModel.fit(docs.join(labels, "doc_id"))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, block_list: str | None = None
) -> DataFrame:
    """Allow or block each page using the default rules, falling back to a host blocklist.

    ``block_list`` is a text file or directory with one host per line. If omitted, the blocklist
    consists of the hosts whose names contain a spam keyword.
    """
    pages = read_table(spark, data_dir, PAGES)
    blocked_hosts = find_hosts_with_keywords(pages)
    if block_list is not None:
        blocked_hosts = spark.read.text(block_list).select(trim("value").alias("host"))
    verdicts = filter_urls(pages, create_rules_df(spark, DEFAULT_RULES), blocked_hosts)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid embedding to 16 bytes and report the error per row and per label."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    codebooks = ProductCodebooks.fit(vectors)
    label_key = struct("label").alias("same_label")
    encoded = materialize(
        codebooks.encode(vectors).select("vec_id", "code", "error", label_key)
    )
    label_errors = encoded.groupBy("same_label").agg(
        try_sum("error").alias("label_error")
    )
    return skew_join(encoded, materialize(label_errors), "same_label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines dropped from each document and hash the remaining text."""
    deduped = drop_repeated_lines(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )
    digest = sha2(coalesce_to_empty(), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def copy_verdicts(
    spark: SparkSession, data_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Verify whether each document is unchanged in ``copy_dir``, which defaults to ``data_dir``."""
    docs, copy = (
        read_table(spark, path, DOCUMENTS) for path in (data_dir, copy_dir or data_dir)
    )
    return build_verification_report(docs, copy)
