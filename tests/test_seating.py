"""Test that partitioning large fits by similarity cuts shuffle without changing the model."""

from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.sql.functions import expr

from playweave.operators.factors import FactorModel, FactorSettings
from playweave.operators.factors.grid import SIDES, FactorBlockGrid
from playweave.operators.factors.matrix import RatingMatrix
from playweave.operators.factors.seating import partition_by_similarity
from playweave.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    configured,
    measure_shuffle_bytes,
    collect_tuples,
)
from tests.test_factors import DenseModel

SETTINGS = FactorSettings(iterations=12)
SMALL_TILES_CONF = {"spark.playweave.als.partnersPerTask": "1000"}
FORCE_LARGE_PATH_CONF = {"spark.playweave.als.seatingBytes": "0"}


@pytest.fixture(scope="module")
def cells(spark):
    """Build interactions in clusters of ten users and ten items.

    User 0 and item 0 are hot keys; user -1 and item -1 have no positive interactions.
    """
    clusters_df = spark.range(12_000).selectExpr(
        "id DIV 10 AS user_id", "id DIV 100 * 10 + id % 10"
    )
    hot_keys_df = spark.range(1200).selectExpr("stack(2, id, 0L, 0L, id)")
    pairs_df = clusters_df.union(hot_keys_df).toDF("user_id", "item_id").distinct()
    ratings_df = pairs_df.withColumn(
        "confidence", expr("1D + pmod(xxhash64(user_id, item_id), 3)")
    )
    return materialize(ratings_df.union(spark.sql("SELECT -1L, -1L, 0D")))


def test_similarity_partitioning_reduces_shuffle_without_changing_model(spark, cells):
    models, shuffle_bytes = [], []
    for conf in (SMALL_TILES_CONF, SMALL_TILES_CONF | FORCE_LARGE_PATH_CONF):
        with configured(spark, conf):
            fit_bytes = measure_shuffle_bytes(
                spark, lambda: models.append(FactorModel.fit(cells, SETTINGS))
            )
        shuffle_bytes.append(fit_bytes)
    assert shuffle_bytes[1] < 0.6 * shuffle_bytes[0]
    hash_model, similarity_model = map(DenseModel.of, models)
    assert np.abs(hash_model.scores - similarity_model.scores).max() < 1e-4
    assert_same_rows(*(collect_tuples(model.users.drop("vector")) for model in models))
    assert_same_rows(*(collect_tuples(model.items.drop("vector")) for model in models))


def test_similarity_partitions_are_balanced_and_keep_all_pairs(
    spark, cells, large_data_paths
):
    with configured(
        spark, SMALL_TILES_CONF | FORCE_LARGE_PATH_CONF
    ), ExitStack() as stack:
        grid = FactorBlockGrid(RatingMatrix.of(cells), SETTINGS, stack)
        assert partition_by_similarity(grid, iterations=2) is None
        ratings = partition_by_similarity(grid, SETTINGS.iterations).ratings.toPandas()
    assert len(ratings) == grid.matrix.users.positive_pairs
    for side in SIDES:
        unskewed_ids = ratings[side][ratings[f"{side}_pairs"] <= 1000]
        assert (
            np.bincount(unskewed_ids % grid.bands).max()
            < 1.1 * len(unskewed_ids) / grid.bands
        )


def test_skips_repartitioning_when_all_preferences_are_identical(spark):
    ratings_df = spark.range(1600).selectExpr(
        "id DIV 40 user_id", "id % 40 item_id", "1D confidence"
    )
    with configured(
        spark, SMALL_TILES_CONF | FORCE_LARGE_PATH_CONF
    ), ExitStack() as stack:
        grid = FactorBlockGrid(RatingMatrix.of(ratings_df), SETTINGS, stack)
        assert partition_by_similarity(grid, iterations=1000) is None
