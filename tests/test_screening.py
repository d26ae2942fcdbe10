"""Candidate filtering skips most exact scoring on large blocks without changing top-k results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from playweave.kernels import scoring
from playweave.kernels.arrays import as_vector_array
from playweave.kernels.scoring import NO_FLOOR, ItemBlock
from playweave.kernels.screening import CandidateFilter
from tests.support import collect_tuples
from tests.test_search import generate_edge_case_vectors, brute_force_search

NUM_ITEMS = 9001


def assert_matches_exact_search(
    queries, items, cosine, depths, excluded, min_score=NO_FLOOR
):
    block = ItemBlock(
        pa.table({"item_id": range(NUM_ITEMS), "vector": as_vector_array(items)}),
        cosine,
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
        queries, range(NUM_ITEMS), items, cosine, depths, excluded_pairs, min_score
    )
    assert collect_tuples(block.best_matches(pa.table(query_columns))) == expected


def test_queries_without_ties_skip_exhaustive_scoring(monkeypatch):
    monkeypatch.delattr(scoring, "_best_per_row")
    rng = np.random.default_rng(1)
    items = rng.normal(size=(NUM_ITEMS, 64))
    queries = rng.normal(size=(200, 64))
    assert_matches_exact_search(queries, items, False, [20] * 200, [[]] * 200)


@pytest.mark.parametrize("floor", [NO_FLOOR, 0.4, 1e6])
@pytest.mark.parametrize(
    "cosine, width", [(False, 64), (True, 64), (True, 6), (False, 1)]
)
def test_top_k_is_exact_with_duplicates_zero_vectors_and_exclusions(
    cosine, width, floor
):
    rng = np.random.default_rng(2)
    items = generate_edge_case_vectors(rng, NUM_ITEMS, width)
    queries = generate_edge_case_vectors(rng, 30, width)
    queries[:3] = rng.normal(size=(3, width))
    depths = [5, 5, 2000, *rng.integers(1, 60, 27).tolist()]
    top_items = np.argsort(-queries @ items.T)[2:, :30].tolist()
    excluded = [[*range(NUM_ITEMS)], [*range(3, NUM_ITEMS)], *top_items]
    assert_matches_exact_search(queries, items, cosine, depths, excluded, floor)


@pytest.mark.parametrize("scale", [1.0, 1e-5, 1e-60])
def test_ranking_is_exact_for_score_differences_below_float32_precision(scale):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(1000, 64))[rng.integers(0, 1000, NUM_ITEMS)]
    items = base_vectors + 1e-8 * rng.normal(size=(NUM_ITEMS, 64))
    queries = rng.normal(size=(20, 64))
    assert_matches_exact_search(
        scale * queries, scale * items, False, [12] * 20, [[]] * 20
    )


def test_pruning_candidates_per_chunk_bounds_peak_memory():
    rng = np.random.default_rng(4)
    no_exclusions = np.empty(0, np.int64)
    items = rng.normal(size=(50_000, 64))
    queries = rng.normal(size=(192, 64))
    candidate_filter = CandidateFilter(items)
    depths = np.full(192, 20)
    min_scores = np.full(192, NO_FLOOR)
    tracemalloc.start()
    try:
        ((_, rows, columns),) = candidate_filter.candidates(
            queries, depths, min_scores, (no_exclusions, no_exclusions)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(items) * len(queries)
    top_items = np.argpartition(queries @ items.T, -20)[:, -20:]
    assert all(set(top_items[row]) <= set(columns[rows == row]) for row in range(192))


def test_top_k_is_exact_when_scores_increase_with_each_chunk():
    rng = np.random.default_rng(5)
    items = rng.normal(size=(NUM_ITEMS, 64))
    queries = rng.normal(size=(20, 64))
    items *= np.linspace(9, 1, NUM_ITEMS)[:, None] / np.linalg.norm(
        items, axis=1, keepdims=True
    )
    items[:, 0], queries[:, 0] = np.linspace(0, 1, NUM_ITEMS), 1000
    assert_matches_exact_search(
        queries, items, False, [20] * 20, [[NUM_ITEMS - 1]] * 20
    )
