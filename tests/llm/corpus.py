"""Helpers for building small test corpora. All texts, people and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playweave.llm import tables
from tests.support import ARROW_TYPES, Dataset, get_physical_plan

TABLE_SPECS = [
    spec for spec in vars(tables).values() if isinstance(spec, tables.TableSpec)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "One",
    "two WORDS",
    "123 456 %%%",
    "ÉCOLE\u00a0école İß \U0001f3b5\u2028x\x00y\x1cz \ufeff",
    "日本語のテキスト、句読点。",
    "a" * 50_000,
    "again and " * 5_000,
]


def generate_text(
    seed: int | None, num_words: int, syllables: str = "ba ke lo mi nu ra se ti vo"
) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, texts: list[str | None], source: str = "host") -> DataFrame:
    rows = [(doc_id, text, "en", source, 0) for doc_id, text in enumerate(texts)]
    return table(spark, rows, tables.DOCUMENTS.ddl)


def table(spark, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a JVM-backed DataFrame, so any Python node in a plan comes from the code under test."""
    return spark.createDataFrame(
        _to_arrow_table(rows, dict(field.split() for field in ddl.split(","))), ddl
    )


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select("*", *(lit("mine").alias(name) for name in ("odd.name", *names)))


def assert_extra_columns_preserved(df: DataFrame, *names: str) -> None:
    extra_columns = ("odd.name", *names)
    assert {row[name] for row in df.collect() for name in extra_columns} == {"mine"}


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )


def create_corpus_dataset(folder: Path, **rows_by_table: list[tuple]) -> Dataset:
    """Write every corpus table to the folder as Parquet. Tables are empty unless rows are given."""
    for spec in TABLE_SPECS:
        arrow_table = _to_arrow_table(rows_by_table.get(spec.name, []), spec.columns)
        pq.write_table(arrow_table, folder / f"{spec.name}.parquet")
    return Dataset(folder)


def _to_arrow_table(rows: list[tuple], columns: dict[str, str]) -> pa.Table:
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
