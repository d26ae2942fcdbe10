"""Scores id pairs by looking up their vectors in a tile that stores each vector once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playweave.kernels.arrays import as_numpy, round_scores, l2_normalize

VECTORS_PER_BATCH = 2048


class VectorLookup:
    """Looks up a table's vectors by any id column, casting them to float64 only on access."""

    def __init__(self, table: pa.Table):
        self.rows = table
        values = as_numpy(pc.list_flatten(table["vector"]))
        self.values = values.reshape(len(table), -1 if len(table) else 0)

    def places(self, id_col: str, ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the row index of each id's vector, or -1 if it is missing."""
        indices = pc.index_in(ids, self.rows[id_col].combine_chunks(), skip_nulls=True)
        return as_numpy(indices.fill_null(-1))

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self.values[indices].astype(float)


def dot_products(pairs: pa.Table, lookup: VectorLookup) -> pa.Array:
    """Return each pair's dot product, summed in element order, or null if a vector is missing."""
    user_idx, item_idx = (
        lookup.places(id_col, pairs[id_col]) for id_col in ("user_id", "item_id")
    )
    has_vectors = (user_idx >= 0) & (item_idx >= 0)
    scores = np.zeros(len(pairs))
    valid_rows = np.flatnonzero(has_vectors)
    for start in range(0, len(valid_rows), VECTORS_PER_BATCH):
        rows = valid_rows[start : start + VECTORS_PER_BATCH]
        scores[rows] += (lookup.at(user_idx[rows]) * lookup.at(item_idx[rows])).cumsum(
            axis=1
        )[:, -1]
    return pa.array(scores, mask=~has_vectors)


def find_nearest_history_items(user_items: pa.Table, lookup: VectorLookup) -> pa.Table:
    """Match each ``listed`` item to its row's most similar ``heard`` item, the first on ties."""
    rec_ids, history_ids = (
        pc.list_flatten(user_items[name]) for name in ("listed", "heard")
    )
    rec_idx = lookup.places("item_id", rec_ids)
    history_idx = lookup.places("item_id", history_ids)
    if (rec_idx < 0).any() or (history_idx < 0).any():
        raise ValueError(
            "listed and heard items must be ones that the model was trained on"
        )
    sizes = np.stack(
        [
            as_numpy(pc.list_value_length(user_items[name]))
            for name in ("listed", "heard")
        ],
        1,
    )
    offsets = sizes.cumsum(axis=0) - sizes
    order = np.lexsort(sizes.T)
    nearest = np.empty(len(rec_idx), np.int64)
    cosines = np.empty(len(rec_idx))
    group_starts = np.flatnonzero(np.diff(sizes[order], axis=0, prepend=0).any(axis=1))
    for group in np.split(order, group_starts)[1:]:
        batch_size = max(1, VECTORS_PER_BATCH // sizes[group[0]].sum())
        for rows in np.split(group, range(batch_size, len(group), batch_size)):
            left, right = (
                offsets[rows, i, None] + np.arange(sizes[rows[0], i]) for i in (0, 1)
            )
            scores = (
                l2_normalize(lookup.at(rec_idx[left]))
                @ l2_normalize(lookup.at(history_idx[right])).mT
            )
            scores = round_scores(scores)
            nearest[left], cosines[left] = right[:, :1] + scores.argmax(
                axis=2
            ), scores.max(axis=2)
    user_ids = user_items["user_id"].take(np.repeat(np.arange(len(sizes)), sizes[:, 0]))
    column_names = ["user_id", "item_id", "because_id", "similarity"]
    return pa.table(
        [user_ids, rec_ids, history_ids.take(nearest), cosines], column_names
    )
