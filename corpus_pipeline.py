"""Training corpus pipeline: language ID, deduplication, decontamination, redaction and packing.

Each stage consumes the previous stage's output and processes the full text without truncation.
All stages but the last return documents and pass extra columns through unchanged. Empty input
produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from playweave.llm.decontamination import drop_contaminated
from playweave.llm.language import LanguageModel
from playweave.llm.near_duplicates import drop_near_duplicates
from playweave.llm.packing import pack_chunks, tokenize_into_chunks
from playweave.llm.personal_data import redact_personal_data
from playweave.llm.tables import BENCHMARK, DOCUMENTS
from playweave.sources.inputs import read_table
from playweave.sources.scratch import ScratchTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus labels and drop texts that match no known language.

    Null, empty and letterless texts are dropped, and duplicate rows are treated identically. The
    score threshold is inclusive. If no document has a language label, all rows are kept.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of linked SimHash fingerprints.

    The smallest id is kept, and duplicate rows collapse to one. Null and empty texts form a single
    cluster. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark passage from ``sf_dir``.

    Each row is checked on its own text, regardless of id. Null and empty texts are kept, and the
    edit distance limit is inclusive.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholder tags and recompute ``n_chars``.

    All rows are kept, and a null text gets a null length. Overlapping matches merge into one tag.
    """
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks, with their token ids, into sequences.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are all
    packed. Chunks of equal length are packed in id order. Other columns are dropped.
    """
    return pack_chunks(tokenize_into_chunks(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.drop()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
