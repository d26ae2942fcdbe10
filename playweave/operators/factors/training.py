"""Alternating least squares (ALS) with seeded initialization and partition-independent results."""

import math
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, sequence, transform

from playweave.functions.numbers import seeded_uniform
from playweave.operators.factors.grid import FACTOR, SIDES, FactorBlockGrid
from playweave.operators.factors.matrix import MatrixAxis, RatingMatrix
from playweave.operators.factors.seating import partition_by_similarity
from playweave.operators.factors.settings import FactorSettings
from playweave.sources.scratch import ScratchTable, kept_until


def train_factors(
    matrix: RatingMatrix,
    settings: FactorSettings,
    iteration_counts: Sequence[int],
    warm_start_users: DataFrame | None = None,
    grid: FactorBlockGrid | None = None,
) -> list[tuple[DataFrame, DataFrame]]:
    """Train once and return user and item factors (``idx``, ``vector``) at each iteration count.

    Users are initialized from their ``vector`` in ``warm_start_users``, or else deterministically
    from their id and the seed. Data size and session configuration affect only the partitioning.
    Lineage is truncated by checkpointing one side's vectors, once each; replicas exist only in the
    shuffle. Pass ``grid`` to reuse one already built for this matrix and these settings.
    """
    if min(iteration_counts) < 1:
        raise ValueError("training takes at least one iteration")
    if matrix.users.positive_pairs == 0:
        empty_df = matrix.ratings.sparkSession.createDataFrame(FACTOR.empty_table())
        return [(empty_df, empty_df)] * len(iteration_counts)
    with ExitStack() as stack:
        grid = grid or _build_grid(matrix, settings, max(iteration_counts), stack)
        factors, step, snapshots, prev_checkpoint = (
            _start(grid.matrix.users, settings, warm_start_users),
            0,
            {},
            None,
        )
        for target_step in sorted(
            {
                2 * iteration - offset
                for iteration in iteration_counts
                for offset in (0, 1)
            }
        ):
            while step < target_step:
                num_steps = min(grid.longest_sweep, target_step - step)
                checkpoint = ScratchTable(
                    grid.sweep(factors, SIDES[step % 2], num_steps)
                )
                if prev_checkpoint:
                    prev_checkpoint.drop()
                factors, step, prev_checkpoint = (
                    checkpoint.rows,
                    step + num_steps,
                    checkpoint,
                )
            snapshots[step], prev_checkpoint = grid.matrix.unseated(factors), None
    return [
        (snapshots[2 * iteration], snapshots[2 * iteration - 1])
        for iteration in iteration_counts
    ]


def _build_grid(
    matrix: RatingMatrix, settings: FactorSettings, iterations: int, stack: ExitStack
) -> FactorBlockGrid:
    """Build a hash-partitioned grid and, for a large fit, use it to repartition by similarity."""
    hash_grid_stack = stack.enter_context(ExitStack())
    grid = FactorBlockGrid(matrix, settings, hash_grid_stack)
    with kept_until(stack):
        repartitioned = partition_by_similarity(grid, iterations)
    if repartitioned is None:
        return grid
    hash_grid_stack.close()
    return FactorBlockGrid(repartitioned, settings, stack)


def _start(
    users: MatrixAxis, settings: FactorSettings, warm_start: DataFrame | None
) -> DataFrame:
    dims = sequence(lit(1), lit(settings.factors))
    samples = transform(dims, lambda dim: seeded_uniform(settings.seed, "user_id", dim))
    centre = 0.0 if settings.nonnegative else 0.5
    scale = math.sqrt(12 / settings.factors)
    vector = transform(samples, lambda x: (x - centre) * scale).cast("array<float>")
    trainable = users.ids.filter("positive_pairs > 0")
    if warm_start is not None:
        pretrained = warm_start.filter("positive_pairs > 0").select("user_id", "vector")
        trainable = trainable.join(pretrained, "user_id", "left")
        vector = coalesce("vector", vector)
    return trainable.select("idx", vector.alias("vector"))
