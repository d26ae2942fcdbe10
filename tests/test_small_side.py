"""Test that ALS replicates few or no vectors to a low-cardinality side and fits the same model."""

from contextlib import ExitStack
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, expr, length, lit

from playweave.operators.factors import FactorModel, FactorSettings, grid
from playweave.operators.factors.matrix import RatingMatrix
from playweave.sources.scratch import materialize
from tests.support import configured, measure_shuffle_bytes
from tests.test_factors import DenseModel

SETTINGS = FactorSettings(factors=4)


@pytest.fixture
def three_bands(monkeypatch):
    monkeypatch.setattr(grid, "band_count", lambda *_: 3)


def make_unbalanced_interactions(
    spark, num_ids: int, large_col: str = "user_id", small_col: str = "item_id"
):
    """Pair each of ``num_ids`` large-side IDs with about half of the eight small-side IDs."""
    pairs_df = spark.range(8 * num_ids).selectExpr(
        f"id DIV 8 AS {large_col}", f"id % 8 AS {small_col}"
    )
    sampled_df = pairs_df.filter("pmod(xxhash64(user_id, item_id), 2) = 0")
    return materialize(
        sampled_df.withColumn("confidence", expr("1D * ((user_id + item_id) % 5)"))
    )


def test_message_size_for_small_catalog_is_independent_of_user_count(
    spark, three_bands
):
    def measure_message_bytes(num_users: int) -> int:
        matrix = RatingMatrix.of(make_unbalanced_interactions(spark, num_users))
        users_df = matrix.users.ids.withColumn(
            "vector", array_repeat(lit(1.0), SETTINGS.factors)
        )
        with ExitStack() as stack:
            block_grid = grid.FactorBlockGrid(matrix, SETTINGS, stack)
            messages_df = block_grid.messages(
                users_df.filter("positive_pairs > 0"), "user"
            )
            return messages_df.agg(F.sum(length("data"))).first()[0]

    assert measure_message_bytes(300) == measure_message_bytes(3000)


@pytest.mark.parametrize("many, few", [("user", "item"), ("item", "user")])
def test_preaggregated_iteration_matches_dense_reference(spark, three_bands, many, few):
    ratings_df = make_unbalanced_interactions(spark, 300, f"{many}_id", f"{few}_id")
    assert grid.summed_side(RatingMatrix.of(ratings_df), SETTINGS.factors) == few
    reference, fitted = map(
        DenseModel.of, FactorModel.fit_stages(ratings_df, SETTINGS, [1, 2])
    )
    reference.items = reference.best_items()
    reference.users = reference.best_users()
    assert np.abs(reference.users @ reference.items.T - fitted.scores).max() < 1e-4


def test_preaggregation_uses_fewer_bands_and_requires_sums_to_fit_in_task(spark):
    matrix = RatingMatrix.of(make_unbalanced_interactions(spark, 3000))
    with configured(spark, {"spark.playweave.als.bandBytes": "300000"}):
        assert grid.band_count(matrix, 64) == 3
    with configured(spark, {"spark.playweave.als.bandBytes": "260000"}):
        assert grid.summed_side(matrix, 64) is None
        assert (
            matrix.users.positive_pairs / grid.band_count(matrix, 64) * 256 <= 260_000
        )


def test_concurrent_fits_reduce_shuffle_without_changing_model(spark, monkeypatch):
    def fit(concurrency: int) -> None:
        models.extend(
            FactorModel.fit_each(
                ratings_df, [FactorSettings(iterations=3)], concurrency
            )
        )

    monkeypatch.setattr(grid, "band_count", lambda *_: 6)
    ratings_df, models = make_unbalanced_interactions(spark, 3000), []
    ratings_df = ratings_df.withColumn("item_id", expr("item_id + 8 * (user_id % 20)"))
    serial_bytes, concurrent_bytes = (
        measure_shuffle_bytes(spark, lambda: fit(n)) for n in (1, 3)
    )
    assert concurrent_bytes < 0.9 * serial_bytes
    assert (
        np.abs(DenseModel.of(models[0]).scores - DenseModel.of(models[1]).scores).max()
        < 1e-4
    )


@pytest.mark.parametrize(
    "limit, value", [("bandBytes", "100000"), ("partnersPerTask", "100")]
)
def test_concurrent_fits_respect_band_and_tile_limits(spark, limit, value):
    matrix = RatingMatrix.of(make_unbalanced_interactions(spark, 3000))
    with configured(spark, {f"spark.playweave.als.{limit}": value}):
        band_counts = grid.bands_by_side(replace(matrix, fits_at_once=4), 64)
        assert band_counts == dict.fromkeys(grid.SIDES, grid.band_count(matrix, 64))
