"""Tests for point-in-time (as-of) exclusions in catalog search."""

import random
from datetime import datetime

import pytest
from playweave.operators.search import open_catalog
from tests.conftest import LARGE_DATA_CONF
from tests.support import configured, collect_tuples

EPOCH = datetime(1970, 1, 1)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "partitioned"]
)
def test_applies_owner_exclusions_as_of_each_query_time(spark, settings):
    items_df = spark.range(60).selectExpr(
        "id AS item_id", "array(60D - id, 1D) AS vector"
    )
    exclusions_df = spark.range(50).selectExpr(
        "0L AS owner", "id AS item_id", "id AS since"
    )
    queries_df = spark.range(70).selectExpr(
        "id AS state",
        "id DIV 60 AS owner",
        "id - 1 AS as_of",
        "array(1D, 0D) AS vector",
    )
    with configured(spark, settings):
        matches_df = open_catalog(items_df, cosine=False).top_matches(
            queries_df, "state", 1, exclusions_df
        )
        actual = dict(collect_tuples(matches_df.select("state", "item_id")))
    assert actual == {state: min(state, 50) if state < 60 else 0 for state in range(70)}
