"""Test that high-dimensional queries probe a block in one shuffle and still apply exclusions."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from playweave.operators.search import open_catalog, partitioned
from playweave.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    configured,
    measure_shuffle_bytes,
    collect_tuples,
)
from tests.test_search import brute_force_search, make_vector_df

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.playweave.search.broadcastItems": "0",
}


def test_probe_with_exclusions_shuffles_query_vector_once(spark):
    rng, probe_results = np.random.default_rng(7), []
    items = rng.normal(size=(30, 64))
    queries = rng.normal(size=(2000, 64))
    top_items = (queries @ items.T).argmax(axis=1).tolist()
    excluded = {(query, item) for query, item in enumerate(top_items) if query % 3}
    queries_df = make_vector_df(spark, "query_id", np.arange(2000), queries)
    excluded_df = spark.createDataFrame(
        [*excluded, (None, 1), (1, None)], "query_id int, item_id bigint"
    )
    with configured(spark, NO_BROADCAST_CONF):
        catalog = open_catalog(
            make_vector_df(spark, "item_id", np.arange(30), items), cosine=False
        )
        routed_df = catalog._with_home_block(
            queries_df.selectExpr("*", "3 AS depth", "-1e300 AS floor")
        )
        probes_df = materialize(routed_df)
        block_exclusions_df = materialize(catalog._by_block(excluded_df))
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: probe_results.extend(
                collect_tuples(catalog._visit(probes_df, block_exclusions_df))
            ),
        )
        matches = collect_tuples(
            catalog.top_matches(queries_df, "query_id", 3, excluded_df)
        )
    assert probe_results and queries.nbytes < shuffle_bytes < 1.5 * queries.nbytes
    assert_same_rows(
        matches,
        brute_force_search(queries, range(30), items, False, [3] * 2000, excluded),
    )


@pytest.fixture
def small_cells(spark, monkeypatch):
    """Use cells of about 500 items, with as many range partitions as a large catalog would have."""
    monkeypatch.setattr(partitioned, "WIDE_CELL_ITEMS", 500)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, NO_BROADCAST_CONF | no_coalesce_conf):
        yield


def test_high_dim_index_splits_only_oversized_cells(spark, small_cells):
    rng = np.random.default_rng(8)
    items = rng.normal(size=(8000, 64))
    queries = rng.normal(size=(20, 64))
    items[:4000] = queries[0]
    catalog = open_catalog(
        make_vector_df(spark, "item_id", np.arange(8000), items), cosine=False
    )
    cell_stats = (
        catalog.blocks.outlines.to_pandas()
        .groupby("cell")["size"]
        .agg(["count", "sum", "max"])
    )
    assert set(cell_stats["count"][cell_stats["sum"] <= 2000]) == {1}
    assert cell_stats["max"].max() <= 2000 < cell_stats["sum"].max()
    matches_df = catalog.top_matches(
        make_vector_df(spark, "id", np.arange(20), queries), "id", 5
    )
    assert_same_rows(
        collect_tuples(matches_df),
        brute_force_search(queries, range(8000), items, False, [5] * 20),
    )


def test_blocks_are_not_replicated_when_they_already_saturate_cores(spark, small_cells):
    rng = np.random.default_rng(9)
    cores = spark.sparkContext.defaultParallelism
    items = rng.normal(size=(500 * cores, 64))
    queries = rng.normal(size=(40, 64))
    items_df = make_vector_df(spark, "item_id", np.arange(len(items)), items)
    catalog = open_catalog(items_df, cosine=True)
    block_col = explode(
        lit(catalog.blocks.outlines["block"].to_pylist()).cast("array<long>")
    )
    queries_df = make_vector_df(spark, "query_id", np.arange(40), queries).withColumn(
        "block", block_col
    )
    probes_df = queries_df.selectExpr("*", "3 AS depth", "-1e300 AS floor")
    with configured(spark, {"spark.playweave.search.queriesPerTask": "10"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: collect_tuples(catalog._visit(probes_df, None))
        )
    assert items.nbytes < shuffle_bytes < 1.5 * items.nbytes
