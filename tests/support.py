"""Helpers for writing test datasets and comparing Spark results with reference SQL."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from playweave.operators.factors import FactorModel
from playweave.sources import files, schemas

TABLE_SPECS = {
    spec.name: spec
    for spec in vars(schemas).values()
    if isinstance(spec, schemas.TableSpec)
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}
# Spark and DuckDB may round ties at the ninth decimal place in different directions.
TOLERANCE = 1.5e-9


class Dataset:
    """A directory of Parquet tables exposed as DuckDB views."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self.database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self._view(path.stem)

    @classmethod
    def write(cls, folder: Path, **tables: list[tuple]) -> "Dataset":
        dataset = cls(folder)
        dataset.deliver(**tables)
        return dataset

    def deliver(self, **tables: list[tuple]) -> None:
        """Append one Parquet file to each of the given tables."""
        for name, rows in tables.items():
            columns = TABLE_SPECS[name].columns
            schema = pa.schema(
                {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
            )
            table = pa.Table.from_pylist(
                [dict(zip(columns, row)) for row in rows], schema
            )
            path = Path(self.folder, f"{name}.parquet")
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")
            self._view(name)

    def register(self, **views: DataFrame) -> None:
        for name, df in views.items():
            self.database.register(name, df.toArrow())

    def register_factors(self, model: FactorModel) -> None:
        self.register(user_factors=model.users, item_factors=model.items)

    def query(self, sql: str) -> pa.Table:
        return self.database.sql(sql).to_arrow_table()

    def rows(self, sql: str) -> list[tuple]:
        return collect_tuples(self.query(sql))

    def value(self, sql: str):
        ((value,),) = self.rows(sql)
        return value

    def assert_matches(self, df: DataFrame, sql: str) -> None:
        """Assert that the DataFrame has the same columns, types and rows as the query result."""
        actual, expected = df.toArrow(), self.query(sql)
        assert _layout(actual) == _layout(expected)
        assert_same_rows(collect_tuples(actual), collect_tuples(expected))

    def _view(self, name: str) -> None:
        path = Path(self.folder, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        self.database.execute(f"CREATE OR REPLACE VIEW {name} AS FROM '{source}'")


def collect_tuples(data: pa.Table | DataFrame) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, comparing floats to nine decimal places."""
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_approximate_top_n(
    top_n_df: DataFrame, ranking: list[tuple], n: int, recall: float
) -> None:
    """Assert that approximate top-N lists are full, correctly scored and sorted, and meet recall.

    Both inputs have the columns owner, rank, item and score; ``ranking`` covers every candidate.
    """
    scores = {(owner, item): score for owner, _, item, score in ranking}
    exact = sorted(row for row in ranking if row[1] <= n)
    cutoff_scores = {owner: score for owner, _, _, score in exact}
    actual = sorted(collect_tuples(top_n_df))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(owner, item) for owner, _, item, _ in actual}) == len(actual)
    assert all(
        _values_match(score, scores[owner, item]) for owner, _, item, score in actual
    )
    assert sum(
        score >= cutoff_scores[owner] for owner, _, _, score in actual
    ) >= recall * len(actual)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(spark, action) -> int:
    """Return the number of shuffle bytes written while ``action`` runs."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - before


@contextmanager
def stopped_before_commit(monkeypatch, table: str):
    """Inject and expect a failure after the table's files are written but before the commit."""
    original_write_text = files.write_text

    def fail_on_commit_marker(spark, path, text):
        if f"/{table}/_commits/" in path:
            raise InterruptedError("stopped for the test")
        original_write_text(spark, path, text)

    with monkeypatch.context() as patch:
        patch.setattr(files, "write_text", fail_on_commit_marker)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def simulate_executor_loss(spark) -> int:
    """Drop all cached blocks and shuffle outputs, and return the number of persisted RDDs.

    The RDDs stay marked as persisted, so Spark has to recompute them from their lineage.
    """
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    cached_rdd_ids = [*context.getPersistentRDDs()]
    for rdd_id in cached_rdd_ids:
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return len(cached_rdd_ids)


def _layout(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        repr(round(value, 6)) for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return left == right
