"""Co-locate similar users and items in the same block, so each vector is sent to fewer blocks."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64

from playweave.operators.factors.grid import (
    MAX_CHAINED_STEPS,
    SIDES,
    FactorBlockGrid,
    estimate_peak_shuffle_bytes,
)
from playweave.operators.factors.matrix import MatrixAxis, RatingMatrix
from playweave.operators.joins import union_by_name
from playweave.session import SIMILARITY_PARTITIONING_BYTES, run_concurrently
from playweave.sources.scratch import materialize

# Repartitioning rebuilds the blocks, which only pays off if the fit shuffles more than this.
MIN_BYTES_PER_PAIR = 1500
# The fraction of pairs within clusters must also exceed chance by more than this.
MIN_COHESION = 0.25
LABEL_PROPAGATION_STEPS = 9
BUCKETS_PER_BAND = 32


def partition_by_similarity(
    grid: FactorBlockGrid, iterations: int
) -> RatingMatrix | None:
    """Return the grid's matrix with a block encoded in each ``idx``, or None if not worthwhile."""
    matrix = grid.matrix
    spark = grid.matrix.ratings.sparkSession
    max_shuffle_bytes = (
        estimate_peak_shuffle_bytes(matrix, grid.solver.width)
        * len(SIDES)
        * iterations
        / MAX_CHAINED_STEPS
    )
    threshold_bytes = max(
        SIMILARITY_PARTITIONING_BYTES.of(spark),
        MIN_BYTES_PER_PAIR * matrix.users.positive_pairs,
    )
    if max_shuffle_bytes <= threshold_bytes or grid.summed_side:
        return None
    initial_labels = matrix.items.ids.filter("positive_pairs > 0").withColumn(
        "circle", col("idx")
    )
    user_labels = materialize(
        grid.vote(initial_labels, "item", LABEL_PROPAGATION_STEPS)
    )
    item_labels = materialize(grid.vote(user_labels, "user", 1))
    pairs_above_chance, total_pairs = (
        union_by_name([user_labels, item_labels])
        .agg(F.sum("lead"), F.sum("pairs"))
        .first()
    )
    if pairs_above_chance <= MIN_COHESION * total_pairs:
        return None
    side_args = zip(SIDES, (matrix.users, matrix.items), (user_labels, item_labels))
    axes = run_concurrently(
        spark, *(partial(_assign_balanced_bands, grid, *args) for args in side_args)
    )
    partitioned_matrix = RatingMatrix.between(matrix.pairs, *axes)
    return replace(
        partitioned_matrix, fits_at_once=matrix.fits_at_once, seats=grid.bands
    )


def _assign_balanced_bands(
    grid: FactorBlockGrid, side: str, axis: MatrixAxis, members: DataFrame
) -> MatrixAxis:
    """Hash clusters into buckets, then range-partition them into blocks by cumulative load.

    A cluster can span several blocks, so the load stays balanced regardless of cluster size.
    """
    num_blocks = grid.bands_by_side[side]
    load = col("load")
    members = members.withColumn(
        "bucket", pmod(xxhash64("circle"), num_blocks * BUCKETS_PER_BAND)
    )
    bucket_loads = members.groupBy("bucket").agg(F.sum(col("pairs") + 1).alias("load"))
    bucket_offsets = bucket_loads.select(
        "*",
        (F.sum(load).over(Window.orderBy("bucket")) - load).alias("start"),
        F.sum(load).over(Window.partitionBy()).alias("total"),
    )
    block_id = expr(
        f"(start + pmod(xxhash64(idx), load)) * {num_blocks} DIV total"
    ).alias("band")
    assignments = members.join(broadcast(bucket_offsets), "bucket").select(
        "idx", block_id
    )
    ids = axis.ids.join(assignments, "idx").withColumn(
        "idx", col("idx") * grid.bands + col("band")
    )
    return replace(axis, ids=materialize(ids.drop("band")))
