"""Block-partitioned ALS matches dense ALS and limits vector replication in the shuffle."""

import os
import threading
import time
from contextlib import ExitStack

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, expr, length, lit

from playweave.kernels import least_squares
from playweave.kernels.bands import SYSTEM, VECTORS
from playweave.kernels.compact import pack_vectors, packed_vector_size, unpack_vectors
from playweave.operators.factors import FactorModel, FactorSettings, grid
from playweave.operators.factors.matrix import RatingMatrix
from playweave.sources.scratch import SHUFFLE_CLEANUP_SETTING, materialize
from tests.support import configured, simulate_executor_loss, collect_tuples
from tests.test_factors import DenseModel

PARTNERS_PER_TASK_KEY = "spark.playweave.als.partnersPerTask"
SETTINGS = FactorSettings(factors=4)
FLOATS = st.floats(width=32, allow_nan=False, allow_infinity=False)


@pytest.fixture(scope="module")
def cells(spark):
    """Generate 120 users x 100 items. User 0 is paired with every item, item 0 with every user."""
    all_pairs = spark.range(12_000).selectExpr(
        "id DIV 100 AS user_id", "id % 100 AS item_id"
    )
    observed_pairs = all_pairs.filter(
        "user_id * item_id = 0 OR pmod(xxhash64(user_id, item_id), 4) = 0"
    )
    return materialize(
        observed_pairs.withColumn("confidence", expr("1D + (user_id + item_id) % 3"))
    )


@pytest.mark.parametrize(
    "chained_bands", [64, 0], ids=["chained", "stored at every step"]
)
def test_multi_band_iterations_match_dense_als(
    spark, cells, monkeypatch, chained_bands
):
    monkeypatch.setattr(grid, "MAX_CHAINED_BANDS", chained_bands)
    with configured(spark, {PARTNERS_PER_TASK_KEY: "50"}):
        dense, trained = map(
            DenseModel.of, FactorModel.fit_stages(cells, SETTINGS, [1, 3])
        )
    for _ in range(2):
        dense.items = dense.best_items()
        dense.users = dense.best_users()
    assert np.abs(dense.users @ dense.items.T - trained.scores).max() < 1e-4


def test_training_recovers_from_executor_loss_between_sweeps(spark, cells, monkeypatch):
    def sweep_after_executor_loss(*args):
        executor_losses.append(simulate_executor_loss(spark))
        return original_sweep(*args)

    executor_losses = []
    original_sweep = grid.FactorBlockGrid.sweep
    with configured(spark, {PARTNERS_PER_TASK_KEY: "50"}):
        (baseline,) = map(DenseModel.of, FactorModel.fit_stages(cells, SETTINGS, [2]))
        monkeypatch.setattr(grid.FactorBlockGrid, "sweep", sweep_after_executor_loss)
        (recovered,) = map(DenseModel.of, FactorModel.fit_stages(cells, SETTINGS, [2]))
    assert len(executor_losses) == 2 and all(executor_losses)
    assert np.array_equal(baseline.scores, recovered.scores)


def test_materialize_cleans_up_shuffle_files(spark, cells):
    def list_shuffle_files() -> set[str]:
        names = (
            name
            for root in local_dirs
            for *_, filenames in os.walk(root)
            for name in filenames
        )
        return {name for name in names if name.startswith("shuffle_")}

    block_manager = spark.sparkContext._jsc.sc().env().blockManager()
    local_dirs = list(block_manager.diskBlockManager().localDirsString())
    existing_files = list_shuffle_files()
    materialize(cells.repartition(3, "user_id").distinct().groupBy("item_id").count())
    deadline = time.time() + 3
    while list_shuffle_files() - existing_files and time.time() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_fits_run_sequentially_when_combined_shuffle_exceeds_limit(
    spark, cells, monkeypatch
):
    monkeypatch.setattr(FactorModel, "_learn", lambda *_: [threading.get_ident()])
    assert threading.get_ident() not in FactorModel.fit_each(cells, [SETTINGS] * 2)
    with configured(spark, {"spark.playweave.als.sideBySideBytes": "20000"}):
        assert (
            FactorModel.fit_each(cells, [SETTINGS] * 2) == [threading.get_ident()] * 2
        )


def test_vector_replication_is_bounded_by_sqrt_tiles_and_skewed_ids_use_partial_sums(
    spark, cells
):
    with configured(spark, {PARTNERS_PER_TASK_KEY: "50"}), ExitStack() as stack:
        matrix = RatingMatrix.of(cells)
        block_grid = grid.FactorBlockGrid(matrix, SETTINGS, stack)
        users = matrix.users.ids.withColumn(
            "vector", array_repeat(lit(1.0), SETTINGS.factors)
        )
        message_sizes_df = (
            block_grid.messages(users, "user")
            .groupBy("kind")
            .agg(F.sum(length("data")))
        )
        bytes_by_kind = dict(collect_tuples(message_sizes_df))
    num_tiles = matrix.users.positive_pairs / 50
    assert (block_grid.bands - 1) ** 2 < num_tiles <= block_grid.bands**2
    num_copies = bytes_by_kind[VECTORS] / packed_vector_size(SETTINGS.factors)
    assert (
        num_copies
        <= block_grid.bands * matrix.users.size
        < matrix.users.positive_pairs / 2.5
    )
    assert bytes_by_kind[SYSTEM] == block_grid.bands * 8 * (1 + 5 * 4)


@settings(deadline=None)
@given(
    arrays(np.float32, st.tuples(st.integers(0, 4), st.integers(1, 9)), elements=FLOATS)
)
def test_packing_error_is_bounded_relative_to_largest_component(vectors):
    packed = pack_vectors(vectors)
    assert packed.shape == (len(vectors), packed_vector_size(vectors.shape[1]))
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    assert (np.abs(unpack_vectors(packed) - vectors) <= max_abs * 2**-23).all()
    assert np.array_equal(unpack_vectors(packed[None]), unpack_vectors(packed)[None])


def test_packing_preserves_zeros_and_signs_and_rejects_nan():
    vectors = np.array([[0, 0, 0], [0, -1, 0.5], [3, 0, 2**-20]], np.float32)
    assert np.array_equal(unpack_vectors(pack_vectors(vectors)), vectors)
    with pytest.raises(ArithmeticError):
        pack_vectors(np.array([[1, np.nan]], np.float32))


def test_band_count_increases_when_vectors_exceed_byte_limit(spark, cells):
    matrix = RatingMatrix.of(cells)
    assert grid.band_count(matrix, 64) == 1
    with configured(spark, {"spark.playweave.als.bandBytes": "10000"}):
        assert matrix.users.positive_pairs / grid.band_count(matrix, 64) * 256 <= 10_000


def test_nonnegative_solver_raises_when_not_converged(monkeypatch):
    solver = least_squares.LeastSquaresSolver(
        np.array([[1.0, 0.9], [0.9, 1.0]]), 1.0, 0.0, True
    )
    system = np.array([[[0.0, 0.0], [0.0, 0.0], [1.0, 0.1]]])
    assert solver.solve(system).tolist() == [[1.0, 0.0]]
    monkeypatch.setattr(least_squares, "MAX_PIVOTS", 1)
    with pytest.raises(ArithmeticError):
        solver.solve(system)
