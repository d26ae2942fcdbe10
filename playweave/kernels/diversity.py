"""Greedy maximal marginal relevance (MMR) selection, vectorized over many short lists."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playweave.kernels.arrays import (
    as_list_array,
    as_matrix,
    as_numpy,
    round_scores,
    iter_tile_slices,
    l2_normalize,
)


def select_mmr(
    relevances: pa.ListArray, vectors: pa.ListArray, diversity: np.ndarray, n: int
) -> pa.ListArray:
    """Select up to ``n`` items per list, returning their index (``place``) and ``mmr_score``.

    ``diversity`` is each list's weight on the similarity penalty; relevance is weighted by
    ``1 - diversity``. Ties are broken by lowest index.
    """
    max_length = pc.max(pc.list_value_length(relevances)).as_py()
    tiles = iter_tile_slices(len(relevances), n * max_length)
    selections = [
        _select_mmr_batch(relevances[tile], vectors[tile], diversity[tile], n)
        for tile in tiles
    ]
    return pa.concat_arrays(selections)


def _select_mmr_batch(
    relevances: pa.ListArray, vectors: pa.ListArray, diversity: np.ndarray, n: int
) -> pa.ListArray:
    lengths = as_numpy(pc.list_value_length(relevances))
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    weighted_relevance = np.full(valid_mask.shape, -np.inf)
    weighted_relevance[valid_mask] = np.repeat(1 - diversity, lengths) * as_numpy(
        pc.list_flatten(relevances)
    )
    unit_vectors = l2_normalize(as_matrix(pc.list_flatten(vectors)))
    padded_vectors = np.zeros((*valid_mask.shape, unit_vectors.shape[1]))
    padded_vectors[valid_mask] = unit_vectors

    rows = np.arange(len(lengths))
    max_similarity = np.zeros(valid_mask.shape)
    indices, scores = [], []
    for step in range(min(n, valid_mask.shape[1])):
        mmr_scores = round_scores(
            weighted_relevance - diversity[:, None] * max_similarity
        )
        best_idx = mmr_scores.argmax(axis=1)
        indices.append(best_idx)
        scores.append(mmr_scores[rows, best_idx])
        weighted_relevance[rows, best_idx] = -np.inf
        cosines = np.einsum(
            "lcf,lf->lc", padded_vectors, padded_vectors[rows, best_idx]
        )
        max_similarity = cosines if step == 0 else np.maximum(max_similarity, cosines)

    output_mask = valid_mask[:, : len(indices)]
    selections = pa.StructArray.from_arrays(
        [
            np.column_stack(indices)[output_mask].astype(np.int32),
            np.column_stack(scores)[output_mask],
        ],
        ["place", "mmr_score"],
    )
    return as_list_array(selections, output_mask.sum(axis=1))
