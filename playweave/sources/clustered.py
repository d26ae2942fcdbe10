"""Z-order clustered tables, which support data skipping on several columns from a single copy.

Each clustering column is mapped to its quantile rank, and rows are sorted by the Z-order value of
those ranks, so rows that are close in a file are close in every clustering column. Lookups skip
data at three levels: partitions (cells) by the leading bits of the Z-order value, row groups and
pages by min/max statistics, and row groups again by Parquet Bloom filters. String columns are
ranked by hash, so they support point lookups but not range lookups.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    count,
    explode,
    from_json,
    lit,
    percentile_approx,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from playweave.functions.numbers import ColumnOrName, as_column
from playweave.functions.vectors import count_at_most
from playweave.session import ROWS_PER_CELL
from playweave.sources import files
from playweave.sources.tables import SCHEMA_FILE, VersionedFolder

RANK_BITS = 10
MAX_CELL_BITS = 15
MAX_LISTED_VALUES = 1000
ROW_GROUP_BYTES = 16 * 2**20
CELL = "z_cell"
LAYOUT_FILE = "_layout.json"


class ClusteredTable(VersionedFolder):
    """An overwrite-only table clustered by numeric, timestamp or string columns.

    For a full scan, its folder can also be opened as a plain :class:`Table`.
    """

    def replace(
        self, df: DataFrame, by: Sequence[str], probed: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``df``, adding Bloom filters on the ``probed`` columns.

        Row values are unchanged. Ranks come from the data's quantiles, so skewed IDs and timestamps
        still fill the cells evenly, and a hot key is spread across tasks and files. All nulls share
        one rank.
        """
        percentiles = _array_literal(
            [rank / 2**RANK_BITS for rank in range(1, 2**RANK_BITS)], DoubleType()
        )
        keys = (_quantile_key(name, df.schema[name].dataType)[0] for name in by)
        row_count, *edges = df.agg(
            count("*"), *(to_json(percentile_approx(key, percentiles)) for key in keys)
        ).first()
        total_cell_bits = math.log2(max(row_count / ROWS_PER_CELL.of(self.spark), 1))
        cell_bits = min(math.ceil(total_cell_bits / len(by)), MAX_CELL_BITS // len(by))
        layout = {
            "schema": df.schema.jsonValue(),
            "edges": {
                name: json.loads(edges_json or "[]")
                for name, edges_json in zip(by, edges)
            },
            "cell_bits": cell_bits,
        }
        curve = _Curve(**layout)
        ranked_df = df.withColumns(
            {_rank_column_name(name): curve.rank(name, name) for name in by}
        )
        z_value = _interleave_bits(
            [col(_rank_column_name(name)) for name in by], RANK_BITS
        )
        cell = shiftright("z_place", len(by) * (RANK_BITS - cell_bits)).cast("int")
        indexed_df = ranked_df.withColumn("z_place", z_value).withColumn(CELL, cell)
        # Include the partition ID in the salt so that even identical rows are spread across tasks.
        salt = xxhash64(spark_partition_id(), *df.columns)
        partitioned_df = indexed_df.repartitionByRange("z_place", salt)
        options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.bloom.filter.adaptive.enabled": True,
            **{f"parquet.bloom.filter.enabled#{name}": True for name in probed},
        }
        with self.commit() as folder:
            sorted_df = partitioned_df.sortWithinPartitions(CELL, "z_place").drop(
                "z_place"
            )
            sorted_df.write.options(**options).parquet(folder, partitionBy=CELL)
            files.write_json(self.spark, f"{folder}/{LAYOUT_FILE}", layout)
            files.write_json(self.spark, f"{folder}/{SCHEMA_FILE}", layout["schema"])

    def read(self) -> DataFrame:
        curve, df = self._open()
        return df.select(curve.schema.names)

    def read_around(
        self,
        lookup_df: DataFrame,
        **bounds: ColumnOrName | tuple[ColumnOrName, ColumnOrName],
    ) -> DataFrame:
        """Return a superset of the rows that fall within the bounds of any ``lookup_df`` row.

        Non-matching rows are skipped only where that is cheap. Each keyword names a clustering
        column and gives either an exact value or a (min, max) range, which must not be null.
        Regardless of the number of lookups, the driver collects only the overlapping cell IDs
        (bounded by the layout) and a capped list of values.
        """
        curve, df = self._open()
        rank_ranges = {name: (lit(0), lit(2**RANK_BITS - 1)) for name in curve.edges}
        for name, bound in bounds.items():
            endpoints = bound if isinstance(bound, tuple) else (bound, bound)
            rank_ranges[name] = tuple(
                curve.rank(name, endpoint) for endpoint in endpoints
            )
            if isinstance(bound, tuple):
                if isinstance(curve.schema[name].dataType, StringType):
                    raise ValueError(
                        f"{name} is text, which cannot be looked up by range"
                    )
                low, high = lookup_df.agg(
                    F.min(rank_ranges[name][0]), F.max(rank_ranges[name][1])
                ).first()
                df = df.filter(
                    col(_rank_column_name(name)).between(lit(low), lit(high))
                )
            else:
                values_df = lookup_df.select(bound, rank_ranges[name][0]).distinct()
                rank_by_value = dict(values_df.limit(MAX_LISTED_VALUES + 1).collect())
                if len(rank_by_value) <= MAX_LISTED_VALUES:
                    df = df.filter(col(name).isin([*rank_by_value]))
                    df = df.filter(
                        col(_rank_column_name(name)).isin({*rank_by_value.values()})
                    )
        cells = [cell for (cell,) in curve.cells(lookup_df, rank_ranges).collect()]
        return df.filter(col(CELL).isin(cells)).select(curve.schema.names)

    def _open(self) -> tuple["_Curve", DataFrame]:
        folder = self.current()
        curve = _Curve(**files.read_json(self.spark, f"{folder}/{LAYOUT_FILE}"))
        stored_schema = StructType([*curve.schema])
        for name in (*map(_rank_column_name, curve.edges), CELL):
            stored_schema.add(name, "integer")
        return curve, self.spark.read.schema(stored_schema).parquet(folder)


class _Curve:
    """A Z-order layout: per-column quantile edges and the number of leading rank bits per cell."""

    def __init__(self, schema: dict, edges: dict[str, list], cell_bits: int):
        self.schema = StructType.fromJson(schema)
        self.edges = edges
        self.cell_bits = cell_bits

    def rank(self, name: str, value: ColumnOrName) -> Column:
        key, key_type = _quantile_key(value, self.schema[name].dataType)
        return count_at_most(_array_literal(self.edges[name], key_type), key, RANK_BITS)

    def cells(
        self, lookup_df: DataFrame, rank_ranges: dict[str, tuple[Column, Column]]
    ) -> DataFrame:
        """Return the distinct cells that overlap any lookup's per-column (min, max) rank ranges."""
        shift = RANK_BITS - self.cell_bits
        coords_df = lookup_df.select(
            *(
                array(*(shiftright(rank, shift) for rank in bounds))
                for bounds in rank_ranges.values()
            )
        ).toDF(*rank_ranges)
        for name in rank_ranges:
            coords = sequence(col(name)[0], col(name)[1])
            coords_df = coords_df.distinct().withColumn(name, explode(coords))
        cell = _interleave_bits([*map(col, rank_ranges)], self.cell_bits)
        return coords_df.select(cell.cast("int")).distinct()


def _array_literal(values: list, kind: DataType) -> Column:
    """Build an array that is sent to the JVM as one JSON string and constant-folded by Spark."""
    return from_json(lit(json.dumps(values)), ArrayType(kind))


def _quantile_key(value: ColumnOrName, kind: DataType) -> tuple[Column, DataType]:
    """Return the expression used for quantile ranking and its type. Strings are hashed."""
    if isinstance(kind, StringType):
        return xxhash64(as_column(value).cast(kind)), LongType()
    return as_column(value), kind


def _rank_column_name(name: str) -> str:
    return f"z_rank_{name}"


def _interleave_bits(ranks: Sequence[Column], num_bits: int) -> Column:
    """Interleave the bits of the ranks into a single Z-order value (Morton code)."""
    shifted_bits = (
        shiftleft(bit_get(rank, lit(bit)).cast("long"), bit * len(ranks) + offset)
        for bit in range(num_bits)
        for offset, rank in enumerate(ranks)
    )
    return sum(shifted_bits, lit(0).cast("long"))
