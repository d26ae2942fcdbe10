"""Batch and streaming readers that load tables from a data folder with their declared schemas.

A table called ``name`` is a file or folder ``name.parquet``, ``name.orc``, ``name.json`` or
``name.csv``, or a folder ``name`` written by one of this library's jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from playweave.sources import files
from playweave.sources.schemas import TableSpec
from playweave.sources.tables import Table

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"'}
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {**CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": "false"},
}

# Operators refer to both tracks and songs as items, regardless of the source dataset.
ITEM_COLUMNS = {"track_id": "item_id", "song_id": "item_id"}


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table's declared columns, failing on missing ones that Spark would read as nulls.

    JSON input is not validated, since keys with null values are commonly omitted.
    """
    source = _find_table(spark, data_dir, spec)
    if source is None:
        table = Table(spark, f"{data_dir}/{spec.name}")
        if not table.exists():
            raise FileNotFoundError(f"{data_dir} has no table {spec.name}")
        df = table.read()
        _require_columns(spec, df.columns)
        return df.select(*spec.columns)

    path, file_format = source
    options = FORMAT_OPTIONS[file_format]
    if file_format != "json":
        _require_columns(spec, spark.read.load(path, file_format, **options).columns)
    return spark.read.load(path, file_format, spec.ddl, **options)


def read_items(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Like :func:`read_table`, but rename ``track_id`` or ``song_id`` to ``item_id``."""
    return read_table(spark, data_dir, spec).withColumnsRenamed(ITEM_COLUMNS)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, including files added to its folder later."""
    source = _find_table(spark, data_dir, spec)
    if source is None:
        raise FileNotFoundError(f"{data_dir} has no files of {spec.name} to stream")
    path, file_format = source
    if not files.is_folder(spark, path):
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{spec.name}}}.{file_format}"
    options = dict(FORMAT_OPTIONS[file_format])
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return spark.readStream.load(path, file_format, spec.ddl, **options)


def _find_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[str, str] | None:
    for file_format in FORMAT_OPTIONS:
        path = f"{data_dir}/{spec.name}.{file_format}"
        if files.exists(spark, path):
            return path, file_format
    return None


def _require_columns(spec: TableSpec, actual_columns: list[str]) -> None:
    missing = [name for name in spec.columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"table {spec.name} lacks the column(s) {', '.join(missing)}")
