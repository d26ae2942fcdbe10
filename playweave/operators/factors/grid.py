"""Block partitioning of the rating matrix for exchanging factor vectors in ALS.

Users are partitioned into row blocks and items into column blocks (the ``band`` column). A tile is
the intersection of two blocks, and the grid is square when only one fit is running. One task solves
a whole block, so a vector is sent once per block that needs it rather than once per tile, which is
about the square root of the tile count.

A hot key, such as a hit track or a shared account, would need nearly all vectors from the other
side. Instead, each block on that side sends it a partial sum of its normal equations, which are
additive over pairs. A half-iteration is therefore one shuffle at any scale. If a side has few ids,
as with a small catalog and many users, all of its ids receive partial sums.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from playweave.kernels.arrays import as_numpy
from playweave.kernels.bands import (
    MESSAGE_SCHEMA,
    RECORD_DTYPES,
    FactorBlock,
    FactorBlockSolver,
    pack_band,
    partial_system_dtype,
)
from playweave.kernels.circles import MEMBER_SCHEMA, announce, choose_circles, pass_on
from playweave.kernels.compact import packed_vector_size
from playweave.kernels.least_squares import partial_gram
from playweave.operators.factors.matrix import RatingMatrix
from playweave.operators.factors.settings import FactorSettings
from playweave.session import BAND_BYTES, PARTNERS_PER_TASK, run_concurrently
from playweave.sources.scratch import ScratchTable, kept_until, materialize

SIDES = ("user", "item")
FACTOR = pa.schema({"idx": pa.int64(), "vector": pa.list_(pa.float32())})
PACKED = ", ".join(["band int", *(f"{name} binary" for name in RECORD_DTYPES)])
MIN_PAIRS_PER_BAND = 20_000
BYTES_PER_PAIR, BYTES_PER_FACTOR = 64, 4
MAX_TASKS = 2**17
# Up to this many blocks exchange partial Gram matrices directly, so several steps run as one job.
MAX_CHAINED_BANDS = 64
MAX_CHAINED_STEPS = 10


def compute_gram_matrix(factors: DataFrame, width: int) -> np.ndarray:
    """Compute the ``width`` x ``width`` sum of each vector's outer product with itself."""
    partial_grams = factors.select("vector").mapInArrow(
        lambda batches: [partial_gram(batches, width)], "place bigint, total double"
    )
    totals = partial_grams.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    gram = np.zeros(width * width)
    gram[as_numpy(totals["place"])] = as_numpy(totals["total"])
    return gram.reshape(width, width)


def band_count(matrix: RatingMatrix, width: int) -> int:
    """Return the minimum block count that meets tile size, parallelism and task memory limits."""
    return _min_block_count(matrix, _estimate_bytes_per_pair(matrix, width))


def bands_by_side(matrix: RatingMatrix, width: int) -> dict[str, int]:
    """Return the block count for each side.

    The smaller side receives the most vector copies, so it yields cores to concurrent fits.
    """
    spark = matrix.ratings.sparkSession
    num_pairs = matrix.users.positive_pairs
    num_blocks, ((_, smaller_side), (_, larger_side)) = band_count(
        matrix, width
    ), _sort_sides_by_size(matrix)
    min_for_tiles = num_pairs / PARTNERS_PER_TASK.of(spark) / num_blocks
    min_for_memory = (
        num_pairs * _estimate_bytes_per_pair(matrix, width) / BAND_BYTES.of(spark)
    )
    min_for_cores = num_blocks / matrix.fits_at_once
    return {
        smaller_side: math.ceil(max(min_for_tiles, min_for_memory, min_for_cores)),
        larger_side: num_blocks,
    }


def summed_side(matrix: RatingMatrix, width: int) -> str | None:
    """Return the side, if any, whose ids should all receive partial normal equations.

    Its equations must fit in one task and cost less to shuffle than the other side's vectors.
    """
    (smaller_size, side), (larger_size, _) = _sort_sides_by_size(matrix)
    num_blocks = _min_block_count(matrix, BYTES_PER_PAIR)
    system_bytes = smaller_size * partial_system_dtype(width).itemsize
    vector_bytes = min(
        num_blocks * larger_size, matrix.users.positive_pairs
    ) * packed_vector_size(width)
    fits_in_task = system_bytes <= BAND_BYTES.of(matrix.ratings.sparkSession)
    return side if fits_in_task and num_blocks * system_bytes < vector_bytes else None


def _sort_sides_by_size(matrix: RatingMatrix) -> list[tuple[int, str]]:
    return sorted(zip((matrix.users.size, matrix.items.size), SIDES))


def _estimate_bytes_per_pair(matrix: RatingMatrix, width: int) -> int:
    max_block_bytes = BAND_BYTES.of(matrix.ratings.sparkSession)
    vector_bytes = width * BYTES_PER_FACTOR
    all_vectors_fit = (
        max(matrix.users.size, matrix.items.size) * vector_bytes <= max_block_bytes
    )
    if all_vectors_fit or summed_side(matrix, width):
        return BYTES_PER_PAIR
    return max(BYTES_PER_PAIR, vector_bytes)


def _min_block_count(matrix: RatingMatrix, bytes_per_pair: int) -> int:
    spark = matrix.ratings.sparkSession
    num_pairs = matrix.users.positive_pairs
    min_for_tiles = math.sqrt(num_pairs / PARTNERS_PER_TASK.of(spark))
    min_for_cores = min(
        spark.sparkContext.defaultParallelism, num_pairs / MIN_PAIRS_PER_BAND
    )
    return math.ceil(
        max(
            min_for_tiles,
            min_for_cores,
            num_pairs * bytes_per_pair / BAND_BYTES.of(spark),
            1,
        )
    )


def estimate_peak_shuffle_bytes(matrix: RatingMatrix, width: int) -> int:
    """Estimate the peak size in bytes of one fit's shuffled vectors."""
    max_vector_copies = band_count(matrix, width) * max(
        matrix.users.size, matrix.items.size
    )
    return (
        MAX_CHAINED_STEPS
        * min(max_vector_copies, matrix.users.positive_pairs)
        * packed_vector_size(width)
    )


class FactorBlockGrid:
    """User and item blocks, cached and co-partitioned with their incoming messages.

    Lost partitions are recomputed from a materialized table.
    """

    def __init__(
        self, matrix: RatingMatrix, settings: FactorSettings, exit_stack: ExitStack
    ):
        self.matrix = matrix
        self.solver = FactorBlockSolver(
            settings.factors,
            settings.alpha,
            settings.regularization,
            settings.nonnegative,
        )
        self.bands = band_count(matrix, settings.factors)
        self.bands_by_side = bands_by_side(matrix, settings.factors)
        self.summed_side = summed_side(matrix, settings.factors)
        self.longest_sweep = MAX_CHAINED_STEPS if self.bands <= MAX_CHAINED_BANDS else 1
        # Use at least two partitions, since Spark would reshuffle a single one at every step.
        self.tasks = max(2, min(self.bands, MAX_TASKS))
        with kept_until(exit_stack):
            ratings = ScratchTable(matrix.ratings)
            pack_jobs = (
                partial(self._pack, ratings.rows, exit_stack, *side_order)
                for side_order in (SIDES, SIDES[::-1])
            )
            self._packed = run_concurrently(matrix.ratings.sparkSession, *pack_jobs)
            ratings.drop()

    def messages(
        self, factors: DataFrame, side: str, with_gram: bool = False
    ) -> DataFrame:
        """Build the messages that ``side`` sends to the other side's blocks.

        ``factors`` must have one ``idx`` and ``vector`` row for each id of ``side``.
        """
        block_id = self._band_of(side, "idx").alias("band")
        send_fn = partial(
            self.solver.hand_out, gram_to=range(self.bands if with_gram else 0)
        )
        return self._step(
            SIDES.index(side),
            factors.select(block_id, *FACTOR.names),
            send_fn,
            MESSAGE_SCHEMA,
        )

    def sweep(self, factors: DataFrame, side: str, steps: int) -> DataFrame:
        """Run ``steps`` half-iterations from the factors of ``side`` and return the last result."""
        if self.longest_sweep == 1:
            return self.solve_against(
                factors, side, compute_gram_matrix(factors, self.solver.width)
            )
        messages = self.messages(factors, side, with_gram=True)
        first_step = SIDES.index(side)
        relay_fn = partial(self.solver.relay, gram_to=range(self.bands))
        for step in range(first_step + 1, first_step + steps):
            messages = self._step(step, messages, relay_fn, MESSAGE_SCHEMA)
        return self._step(
            first_step + steps, messages, partial(self.solver.settle, gram=None), FACTOR
        )

    def solve_against(
        self, factors: DataFrame, side: str, gram: np.ndarray
    ) -> DataFrame:
        """Solve for the other side's factors. ``gram`` may include vectors with no pairs here."""
        solve_fn = partial(self.solver.settle, gram=gram)
        return self._step(
            SIDES.index(side) + 1, self.messages(factors, side), solve_fn, FACTOR
        )

    def vote(self, labels: DataFrame, side: str, steps: int) -> DataFrame:
        """Run ``steps`` of label propagation from one side's ``idx`` and ``circle`` labels."""
        first_step = SIDES.index(side)
        block_id = self._band_of(side, "idx").alias("band")
        messages = self._step(
            first_step,
            labels.select(block_id, "idx", "circle"),
            announce,
            MESSAGE_SCHEMA,
        )
        for step in range(first_step + 1, first_step + steps):
            messages = self._step(step, messages, pass_on, MESSAGE_SCHEMA)
        return self._step(first_step + steps, messages, choose_circles, MEMBER_SCHEMA)

    def _step(
        self,
        turn: int,
        df: DataFrame,
        block_fn: Callable[..., pa.Table],
        output_schema: pa.Schema,
    ) -> DataFrame:
        def process_block(block: pa.Table, incoming: pa.Table) -> pa.Table:
            return (
                block_fn(FactorBlock.unpack(block), incoming)
                if len(block)
                else output_schema.empty_table()
            )

        # Re-alias the columns so Spark does not treat chained steps as an ambiguous self-join.
        blocks = (
            self._packed[turn % len(SIDES)].toDF("own", *RECORD_DTYPES).groupBy("own")
        )
        cogrouped = blocks.cogroup(self._dealt(df).groupBy("band"))
        return cogrouped.applyInArrow(process_block, from_arrow_schema(output_schema))

    def _pack(
        self, ratings: DataFrame, exit_stack: ExitStack, side: str, partner: str
    ) -> DataFrame:
        pairs = ratings.select(
            col(side).alias("idx"),
            col(partner).alias("partner"),
            "rating",
            self._band_of(side, side).alias("band"),
            self._band_of(partner, partner).alias("partner_band"),
            self._is_heavy(side).alias("is_heavy"),
            self._is_heavy(partner).alias("partner_is_heavy"),
        )
        is_routing_only = col("is_heavy") & ~col("partner_is_heavy")
        placeholders = {"partner": lit(0), "rating": lit(0).cast("float")}
        routes = pairs.where(is_routing_only).withColumns(placeholders).distinct()
        pairs_by_block = self._dealt(
            pairs.where(~is_routing_only).union(routes)
        ).groupBy("band")
        blocks = self._dealt(
            materialize(pairs_by_block.applyInArrow(pack_band, PACKED))
        )
        exit_stack.callback(blocks.unpersist)
        blocks.persist().count()
        return blocks

    def _is_heavy(self, side: str) -> Column:
        """Flag pairs whose id on ``side`` receives partial normal equations instead of vectors."""
        max_partners = PARTNERS_PER_TASK.of(self.matrix.ratings.sparkSession)
        return col(f"{side}_pairs") > (0 if side == self.summed_side else max_partners)

    def _band_of(self, side: str, idx: str) -> Column:
        partition_key = (
            pmod(idx, self.matrix.seats) if self.matrix.seats else xxhash64(idx)
        )
        return pmod(partition_key, lit(self.bands_by_side[side])).cast("int")

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.tasks, "band")
