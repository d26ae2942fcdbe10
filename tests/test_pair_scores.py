"""User-item pairs are scored exactly without shuffling a vector per pair."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from playweave.kernels.arrays import as_vector_array
from playweave.operators.factors import TRACK_SETTINGS, FactorModel
from playweave.sources.scratch import materialize
from tests.support import configured, measure_shuffle_bytes, collect_tuples
from tests.test_factors import DenseModel

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_TILES_CONF = NO_BROADCAST_CONF | {"spark.playweave.als.bandBytes": "100000"}
VECTOR_BYTES = 4 * TRACK_SETTINGS.factors


def make_random_model(spark) -> FactorModel:
    """Build a random 600 x 600 model. User 0 is paired with every item, item 0 with every user."""
    rng = np.random.default_rng(1)

    def make_factors(id_col: str):
        vectors = as_vector_array(rng.normal(size=(600, 64)).astype(np.float32))
        df = spark.createDataFrame(
            pa.table({id_col: np.arange(600), "vector": vectors})
        )
        return materialize(
            df.withColumns({"idx": col(id_col), "positive_pairs": lit(1)})
        )

    all_pairs = spark.range(600**2).selectExpr(
        "id DIV 600 AS user_id", "id % 600 AS item_id"
    )
    observed_pairs = all_pairs.filter(
        "user_id * item_id = 0 OR pmod(xxhash64(user_id, item_id), 12) = 0"
    )
    pairs = materialize(
        observed_pairs.withColumn("confidence", expr("1D + item_id % 3"))
    )
    return FactorModel(
        TRACK_SETTINGS, make_factors("user_id"), make_factors("item_id"), pairs
    )


@pytest.fixture(scope="module")
def model(spark) -> FactorModel:
    return make_random_model(spark)


def test_loss_shuffles_less_than_half_a_vector_per_pair(spark, model):
    loss_rows, dense = [], DenseModel.of(model)
    with configured(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "100"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: loss_rows.extend(model.loss().collect())
        )
    expected_error = (dense.weights * (dense.liked - dense.scores) ** 2).sum()
    assert loss_rows[0].fit_error == pytest.approx(expected_error, rel=1e-12)
    assert 0 < shuffle_bytes < model.pairs.count() * VECTOR_BYTES / 2


def test_tiled_scoring_matches_join_with_duplicate_unknown_and_null_ids(spark, model):
    edge_cases = [
        (1, 2),
        (1, 2),
        (None, 2),
        (1, None),
        (None, None),
        (999, 2),
        (1, 999),
    ]
    pairs = spark.createDataFrame(edge_cases, "user_id int, item_id int")
    pairs = pairs.union(
        model.pairs.filter("user_id < 9").selectExpr("int(user_id)", "int(item_id)")
    )
    pairs = pairs.selectExpr(
        "*", "timestamp_seconds(user_id) AS at", "array('a') AS tags"
    )
    joined_rows = collect_tuples(model.score(pairs))
    with configured(spark, SMALL_TILES_CONF):
        tiled_rows = collect_tuples(model.score(pairs))
        empty_model = replace(
            model, users=model.users.limit(0), items=model.items.limit(0)
        )
        assert collect_tuples(empty_model.score(pairs).select("score")) == [
            (None,)
        ] * len(joined_rows)
    assert sorted(tiled_rows, key=repr) == sorted(joined_rows, key=repr)
    assert sum(score is None for *_, score in tiled_rows) == 5
