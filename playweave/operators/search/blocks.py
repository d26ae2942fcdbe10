"""Partition a large catalog into bounded-size blocks of vectors with similar directions."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, desc, expr, lit, when

from playweave.functions.numbers import seeded_uniform
from playweave.kernels.arrays import as_matrix
from playweave.kernels.routing import (
    PivotsByBand,
    fit_band_pivots,
    assign_items_to_cells,
)
from playweave.operators.search.catalog import CatalogSize
from playweave.sources import files
from playweave.sources.scratch import materialize
from playweave.sources.storable import Persistable, write_tables

MAX_CELLS = 8192
SAMPLED_ITEMS_PER_CELL = 40
MEAN_CELLS_PER_BLOCK = 4
PIVOT_SEED = 42

# A zero vector scores 0 against every item, so its top matches are the smallest ids.
# This block holds a copy of those items.
SMALLEST_IDS_BLOCK = -1
SMALLEST_IDS_COUNT = 2048


@dataclass(frozen=True)
class Blocks(Persistable):
    """Items with their assigned ``block``, plus the metadata needed to route queries to blocks.

    ``outlines`` holds one row of statistics per block. Regardless of the item count, it has fewer
    rows than three times ``MAX_CELLS`` plus two per partition.
    """

    items: DataFrame
    bands: PivotsByBand
    outlines: pa.Table

    def write(self, spark: SparkSession, path: str) -> None:
        write_tables(spark, path, items=self.items)
        bands = [(start, pivots.tolist()) for start, pivots in self.bands.items()]
        routing_metadata = {"bands": bands, "outlines": self.outlines.to_pydict()}
        files.write_json(spark, f"{path}/routes.json", routing_metadata)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        routing_metadata = files.read_json(spark, f"{path}/routes.json")
        bands = {start: np.array(pivots) for start, pivots in routing_metadata["bands"]}
        return cls(
            spark.read.parquet(f"{path}/items"),
            bands,
            pa.table(routing_metadata["outlines"]),
        )


def build_blocks(
    items_df: DataFrame,
    cosine: bool,
    size: CatalogSize,
    items_per_cell: int,
    whole_cells: bool = False,
) -> Blocks:
    """Cluster items into cells of about ``items_per_cell`` and split oversized cells into blocks.

    Cells are split after a range sort, so even a heavily skewed cell (identical vectors can put a
    third of the catalog in one) is spread across tasks. Range boundaries also split other cells,
    unless ``whole_cells`` is set to minimize the number of blocks.
    """
    num_cells = min(MAX_CELLS, math.ceil(size.items / items_per_cell))
    max_block_size = MEAN_CELLS_PER_BLOCK * math.ceil(size.items / num_cells)
    bands = _sample_bands(items_df, cosine, size, num_cells)
    broadcast_bands = items_df.sparkSession.sparkContext.broadcast(bands)

    @arrow_udf("cell bigint, angle double, length double")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return assign_items_to_cells(as_matrix(vectors), broadcast_bands.value, cosine)

    assigned_df = items_df.withColumn("place", assign_cells("vector")).select(
        *items_df.columns, "place.*"
    )
    sort_cols = ["cell", desc("length"), "angle", "item_id"]
    chunk_id = expr(f"monotonically_increasing_id() div {max_block_size}")
    blocked_df = materialize(
        assigned_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("block", chunk_id * sum(map(len, bands.values())) + col("cell"))
    )
    if whole_cells:
        oversized_cells_df = (
            blocked_df.groupBy("cell").count().filter(col("count") > max_block_size)
        )
        is_oversized = col("cell").isin(
            oversized_cells_df.toArrow()["cell"].to_pylist()
        )
        block_id = when(is_oversized, col("block")).otherwise(col("cell"))
        blocked_df = blocked_df.withColumn("block", block_id)
    block_stats_df = blocked_df.groupBy("block", "cell").agg(
        count("*").alias("size"),
        F.min("item_id").alias("first_id"),
        F.min("angle").alias("min_angle"),
        avg("angle").alias("mean_angle"),
        F.max("angle").alias("max_angle"),
        F.min("length").alias("min_length"),
        avg("length").alias("mean_length"),
        F.max("length").alias("max_length"),
    )

    block_items_df = blocked_df.select(*items_df.columns, "block")
    smallest_ids_df = materialize(
        block_items_df.orderBy("item_id").limit(min(SMALLEST_IDS_COUNT, max_block_size))
    )
    smallest_ids_df = smallest_ids_df.withColumn("block", lit(SMALLEST_IDS_BLOCK))
    return Blocks(
        block_items_df.unionByName(smallest_ids_df),
        bands,
        block_stats_df.toArrow().sort_by("block"),
    )


def _sample_bands(
    items_df: DataFrame, cosine: bool, size: CatalogSize, num_cells: int
) -> PivotsByBand:
    """Fit pivots on a bounded sample. Pivots affect search speed, not correctness."""
    sample_size = SAMPLED_ITEMS_PER_CELL * num_cells
    sample_df = items_df.filter(
        seeded_uniform(PIVOT_SEED, "item_id") < sample_size / size.items
    )
    vectors = sample_df.select("vector").limit(2 * sample_size).toArrow()["vector"]
    return fit_band_pivots(
        as_matrix(vectors).reshape(-1, size.width), num_cells, cosine, PIVOT_SEED
    )
