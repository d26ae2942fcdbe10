"""Compare vector search with a brute-force baseline for every catalog layout."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, explode, lit, size

from playweave.kernels.arrays import as_vector_array, round_scores, l2_normalize
from playweave.kernels.routing import BlockRouter
from playweave.kernels.scoring import NO_FLOOR, ItemBlock
from playweave.operators.factors import TRACK_SETTINGS, FactorModel
from playweave.operators.joins import union_by_name
from playweave.operators.search import open_catalog, partitioned
from playweave.operators.search.broadcast import BroadcastCatalog
from playweave.operators.search.partitioned import PartitionedCatalog
from playweave.plans import content
from playweave.sources.scratch import materialize
from tests.support import assert_same_rows, configured, collect_tuples

small_vectors = arrays(
    np.float64,
    st.tuples(st.integers(1, 70), st.just(3)),
    elements=st.integers(-2, 2).map(float),
)


def brute_force_search(
    queries, ids, items, cosine, depths, excluded=(), min_score=NO_FLOOR
):
    if cosine:
        queries = l2_normalize(queries)
        items = l2_normalize(items)
    matches = []
    for query, scores in enumerate(round_scores(queries @ items.T).tolist()):
        candidates = [
            (-score, item)
            for item, score in zip(ids, scores)
            if score >= min_score and (query, item) not in excluded
        ]
        top_k = sorted(candidates)[: depths[query]]
        matches += [
            (query, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(top_k, 1)
        ]
    return matches


def make_vector_df(spark, id_column, ids, vectors):
    return spark.createDataFrame(
        pa.table({id_column: ids, "vector": as_vector_array(vectors)})
    )


def generate_edge_case_vectors(rng, count, dim):
    """Generate vectors with widely varying norms; about a third are duplicates and a tenth zero."""
    vectors = rng.normal(size=(count, dim)) * rng.lognormal(size=(count, 1))
    vectors[rng.random(count) < 0.37] = 1.0
    vectors[rng.random(count) < 0.1] = 0.0
    return vectors


@settings(deadline=None)
@given(
    small_vectors,
    small_vectors,
    st.booleans(),
    st.sampled_from([NO_FLOOR, 0.5]),
    st.randoms(),
)
def test_kernel_matches_brute_force_with_many_ties(
    queries, items, cosine, min_score, rng
):
    ids = rng.sample(range(100), len(items))
    depths = [rng.randint(1, 8) for _ in queries]
    excluded = [rng.sample(range(100), rng.randint(0, 3)) for _ in queries]
    block = ItemBlock(
        pa.table({"item_id": ids, "vector": as_vector_array(items)}), cosine
    )
    query_columns = {
        "query_id": np.arange(len(queries)),
        "vector": as_vector_array(queries),
        "depth": depths,
        "floor": [min_score] * len(queries),
        "excluded": pa.array(excluded, pa.list_(pa.int64())),
    }
    excluded_pairs = {
        (query, item) for query, item_ids in enumerate(excluded) for item in item_ids
    }
    expected = brute_force_search(
        queries, ids, items, cosine, depths, excluded_pairs, min_score
    )
    assert collect_tuples(block.best_matches(pa.table(query_columns))) == expected


@pytest.mark.parametrize(
    "layout, cosine, text_ids, width",
    [
        (BroadcastCatalog, True, True, 3),
        (BroadcastCatalog, False, False, 3),
        (PartitionedCatalog, True, True, 3),
        (PartitionedCatalog, False, False, 3),
        (PartitionedCatalog, False, False, 1),
        (PartitionedCatalog, True, False, 20),
    ],
)
def test_exact_search_matches_brute_force(spark, layout, cosine, text_ids, width):
    rng = np.random.default_rng(1)
    items = generate_edge_case_vectors(rng, 6000, width)
    queries = generate_edge_case_vectors(rng, 120, width)
    queries[:2] = 0.0
    ids = [f"é{i}" if text_ids else i * 2**40 for i in rng.permutation(6000).tolist()]
    depths = rng.integers(1, 31, len(queries)).tolist()
    excluded = {
        (query, ids[item])
        for query in range(120)
        for item in rng.integers(0, 6000, 200)
    }
    excluded |= {(query, item) for query in (0, 2) for item in sorted(ids)[1:-1]}

    conf = {"spark.playweave.search.queriesPerTask": "25"}
    if layout is PartitionedCatalog:
        conf["spark.playweave.search.broadcastItems"] = "5999"
    with configured(spark, conf):
        catalog = open_catalog(make_vector_df(spark, "item_id", ids, items), cosine)
        queries_df = make_vector_df(spark, "user_id", np.arange(120), queries)
        queries_df = queries_df.withColumn("depth", lit(depths)[col("user_id")])
        excluded_df = spark.createDataFrame(
            pa.table(dict(zip(["user_id", "item_id"], zip(*excluded))))
        )
        matches = collect_tuples(
            catalog.top_matches(queries_df, "user_id", 30, excluded_df)
        )
    assert isinstance(catalog, layout)
    assert_same_rows(
        matches, brute_force_search(queries, ids, items, cosine, depths, excluded)
    )


def test_block_size_is_bounded_and_most_blocks_are_pruned(spark):
    rng = np.random.default_rng(2)
    items = generate_edge_case_vectors(rng, 100_000, 4)
    items_df = make_vector_df(spark, "item_id", np.arange(100_000), items)
    with configured(spark, {"spark.playweave.search.broadcastBytes": "1000"}):
        blocks = open_catalog(items_df, cosine=True).blocks
    assert max(blocks.outlines["size"].to_pylist()) < 6000

    queries = items[items.any(axis=1)][:60]
    router = BlockRouter(blocks.bands, blocks.outlines, cosine=True)
    assignments = blocks.items.select("item_id", "block").toPandas()
    home_blocks = router.home_blocks(queries).to_pylist()
    kth_matches = []
    for query, home_block in zip(queries, home_blocks):
        ids = assignments.item_id[assignments.block == home_block].tolist()
        kth_matches.append(
            brute_force_search(query[None], ids, items[ids], True, [20])[-1]
        )
    _, _, last_ids, min_scores = zip(*kth_matches)
    query_state = {
        "vector": as_vector_array(queries),
        "floor": min_scores,
        "last_id": last_ids,
    }
    query_state["visited"] = [[home_block] for home_block in home_blocks]
    candidate_blocks = router.rival_blocks(pa.table(query_state))
    assert (
        len(home_blocks) + len(candidate_blocks.flatten())
        < 0.06 * len(queries) * blocks.outlines.num_rows
    )


@pytest.fixture
def visits(monkeypatch) -> list:
    """Record the block probes and their results for each search round."""
    rounds = []
    original_visit = PartitionedCatalog._visit

    def visit_spy(catalog, probes_df, excluded):
        rounds.append((probes_df, original_visit(catalog, probes_df, excluded)))
        return rounds[-1][1]

    monkeypatch.setattr(PartitionedCatalog, "_visit", visit_spy)
    return rounds


def test_high_dim_search_is_exact_and_last_round_returns_few_matches(
    spark, monkeypatch, visits
):
    monkeypatch.setattr(partitioned, "WIDE_CELL_ITEMS", 1)
    rng = np.random.default_rng(3)
    items = rng.normal(size=(8000, 64))
    queries = generate_edge_case_vectors(rng, 60, 64)
    with configured(spark, {"spark.playweave.search.broadcastItems": "0"}):
        catalog = open_catalog(
            make_vector_df(spark, "item_id", np.arange(8000), items), cosine=False
        )
    queries_df = make_vector_df(spark, "user_id", np.arange(60), queries)
    matches_df = catalog.top_matches(queries_df, "user_id", 20)
    assert_same_rows(
        collect_tuples(matches_df),
        brute_force_search(queries, range(8000), items, False, [20] * 60),
    )
    (_, first_results_df), *_, (last_probes_df, last_results_df) = visits
    last_entries_df = last_results_df.select(explode("entries"))
    assert (
        len(visits) >= 3 and last_entries_df.count() < 0.2 * 20 * last_probes_df.count()
    )
    assert collect_tuples(first_results_df.select(size("entries"))) == [(20,)] * 60


def test_large_block_replication_scales_with_cores_then_query_count(spark):
    items = np.random.default_rng(6).normal(size=(50, 64))
    conf = {"broadcastItems": "0", "queriesPerTask": "10"}
    cores = spark.sparkContext.defaultParallelism
    with configured(
        spark, {f"spark.playweave.search.{name}": conf[name] for name in conf}
    ):
        catalog = open_catalog(
            make_vector_df(spark, "item_id", np.arange(50), items), cosine=False
        )
        replica_counts = [
            catalog._lanes(lit(probes)) for probes in (1, 10 * cores, 100 * cores)
        ]
    assert tuple(spark.range(1).select(replica_counts).first()) == (1, cores, 2 * cores)


def test_approximate_search_meets_recall_while_scoring_few_pairs(spark, visits):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(300, 64))
    items = centroids[rng.integers(0, 300, 20_000)] + 0.8 * rng.normal(
        size=(20_000, 64)
    )
    items_df = make_vector_df(spark, "item_id", np.arange(20_000), items)
    catalog = open_catalog(materialize(items_df), cosine=True, recall=0.95)
    queries_df = make_vector_df(spark, "user_id", np.arange(3000), items[:3000])
    matches = catalog.top_matches(queries_df, "user_id", 20).toPandas()
    normalized = l2_normalize(items)
    kth_scores = np.array(
        [np.partition(normalized @ query, -20)[-20] for query in normalized[:3000]]
    )
    assert len(matches) == 60_000
    assert (matches.score >= kth_scores[matches.user_id] - 1e-9).mean() >= 0.93
    block_sizes = dict(
        collect_tuples(catalog.blocks.outlines.select(["block", "size"]))
    )
    (first_probes_df, _), *_, (last_probes_df, _) = visits
    scored_pairs = sum(
        block_sizes[block]
        for (block,) in collect_tuples(
            union_by_name([first_probes_df, last_probes_df]).select("block")
        )
    )
    assert scored_pairs < 0.15 * 3000 * 20_000


@pytest.mark.parametrize("as_id", [int, "é{}".format], ids=["integer ids", "text ids"])
def test_saved_index_returns_same_results_without_rebuilding(
    spark, output, monkeypatch, as_id
):
    rng = np.random.default_rng(5)
    ids = [*map(as_id, range(2000))]
    items_df = make_vector_df(
        spark, "item_id", ids, generate_edge_case_vectors(rng, 2000, 16)
    )
    users_df = make_vector_df(
        spark, "user_id", np.arange(50), generate_edge_case_vectors(rng, 50, 16)
    )
    history_df = spark.createDataFrame(
        pa.table({"user_id": np.arange(50), "item_id": ids[:50]})
    )
    model = FactorModel(TRACK_SETTINGS, users_df, items_df, history_df, recall=0.9)
    loaded = model.save(spark, output)
    assert loaded.recall is None and isinstance(loaded.catalog, BroadcastCatalog)

    monkeypatch.delattr(partitioned, "build_blocks")
    resaved = replace(loaded.save(spark, output), recall=0.9)
    assert_same_rows(
        collect_tuples(resaved.recommend(10)), collect_tuples(model.recommend(10))
    )
    actual, expected = (
        m.directions.blocks.outlines.to_pydict() for m in (resaved, model)
    )
    assert actual == expected
    assert_same_rows(
        *(
            collect_tuples(m.similar_items(10, only=history_df))
            for m in (resaved, model)
        )
    )


def test_rejects_mismatched_vector_dimensions(spark):
    schema = "item_id bigint, vector array<double>"
    with pytest.raises(ValueError, match="differ in width"):
        open_catalog(
            spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema), cosine=False
        )
    catalog = open_catalog(spark.createDataFrame([(1, [1.0])], schema), cosine=False)
    queries_df = spark.createDataFrame(
        [(1, [1.0, 2.0])], "user_id bigint, vector array<double>"
    )
    with pytest.raises(Exception, match="must have the items' width"):
        catalog.top_matches(queries_df, "user_id", 1).collect()
