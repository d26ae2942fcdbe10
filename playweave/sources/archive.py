"""Build a typed catalog from an external archive's track and genre CSV records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    struct,
    substring,
    to_csv,
    when,
)

from playweave.functions.numbers import finite_or_null
from playweave.operators.joins import skew_join
from playweave.operators.ranking import add_row_index
from playweave.sources.inputs import CSV_OPTIONS
from playweave.sources.schemas import AUDIO_FEATURES
from playweave.sources.scratch import materialize

TRACK_FIELDS = ("track_id", "title", "artist", "genre_id", *AUDIO_FEATURES)
GENRE_FIELDS = ("genre_id", "title")
CATALOG_COLUMNS = ("track_id", "title", "artist", "genre", *AUDIO_FEATURES)

CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
TRACK_ID_PATTERN = r"\A[0-9]{1,18}\z"
NUMBER_PATTERN = r"\A\s*[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]+)?\s*\z"


def read_csv_records(
    spark: SparkSession, path: str, fields: Sequence[str]
) -> DataFrame:
    """Read CSV files that have a header into ``record_id`` and ``csv_text`` columns.

    Records are numbered by file path, then by position within the file. Fields may span multiple
    lines. A record with the wrong number of fields keeps its original text.
    """
    schema = ", ".join(f"{name} string" for name in (*fields, "unparsed"))
    raw_df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord="unparsed", **CSV_OPTIONS
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    serialized = to_csv(struct(*fields), {"escape": '"', **whitespace_options})
    records_df = raw_df.select(
        coalesce("unparsed", serialized).alias("csv_text"),
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("place"),
    )
    indexed_df = add_row_index(materialize(records_df), ["file", "place"], "position")
    return indexed_df.select((col("position") + 1).alias("record_id"), "csv_text")


def import_tracks(track_records: DataFrame, genre_records: DataFrame) -> DataFrame:
    """Validate and deduplicate track records, assigning each a ``status``.

    Records with status 'ok' get typed catalog columns. Rejected records keep their ``csv_text`` and
    have status 'malformed', 'header', 'bad_id', 'missing_text', or 'superseded' (a later valid
    record has the same track ID).
    """
    fields_df = _split_fields(track_records, TRACK_FIELDS)
    reject_reason = (
        when(~col("complete"), "malformed")
        .when(col("track_id") == "track_id", "header")
        .when(~col("track_id").rlike(TRACK_ID_PATTERN), "bad_id")
        .when((col("title") == "") | (col("artist") == ""), "missing_text")
    )
    typed_cols = {
        "fault": reject_reason,
        "track_id": col("track_id").try_cast("bigint"),
    }
    typed_cols |= {name: _parse_number(name) for name in AUDIO_FEATURES}
    parsed_df = materialize(fields_df.withColumns(typed_cols))

    max_record_id = F.max("record_id").alias("record_id")
    latest_df = parsed_df.filter(isnull("fault")).groupBy("track_id").agg(max_record_id)
    flagged_df = parsed_df.join(
        latest_df.selectExpr("record_id", "'ok' AS kept"), "record_id", "left"
    )
    enriched_df = skew_join(
        flagged_df, _get_latest_genre_titles(genre_records), "genre_id"
    )
    is_ok = isnotnull("kept")
    return enriched_df.select(
        "record_id",
        coalesce("fault", "kept", lit("superseded")).alias("status"),
        *[when(is_ok, col(name)).alias(name) for name in CATALOG_COLUMNS],
        when(~is_ok, col("csv_text")).alias("csv_text"),
    )


def _get_latest_genre_titles(genre_records: DataFrame) -> DataFrame:
    valid_df = _split_fields(genre_records, GENRE_FIELDS).filter("complete")
    latest_title = nullif(max_by("title", "record_id"), lit(""))
    return valid_df.groupBy("genre_id").agg(latest_title.alias("genre"))


def _split_fields(records_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Split ``csv_text`` into unquoted string columns, without trimming or casting.

    The ``complete`` column flags records that have the expected number of fields.
    """
    raw_fields = regexp_extract_all(
        concat("csv_text", lit(",")), lit(CSV_FIELD_PATTERN)
    )
    return records_df.withColumn("fields", raw_fields).select(
        *records_df.columns,
        array_size("fields").eqNullSafe(len(field_names)).alias("complete"),
        *[
            _unquote(get("fields", index)).alias(name)
            for index, name in enumerate(field_names)
        ],
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def _parse_number(name: str) -> Column:
    return finite_or_null(
        when(col(name).rlike(NUMBER_PATTERN), col(name).try_cast("double"))
    )
