"""Query routing and block pruning for vector search over a partitioned catalog.

Items are bucketed into bands by norm; cosine similarity uses a single band. Within a band, each
item is assigned to the cell of the nearest pivot by angle, and cells are split into blocks. Block
statistics (``outlines``: angles to the pivot and norms) give an upper bound on its items' scores.
"""

import math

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

KMEANS_ITERATIONS = 8
# High-norm items dominate dot products, so each band splits off the top quarter of the remainder.
BAND_RATIO = 4
# A block's top-scoring items lie about this many standard deviations towards the query.
OPTIMISM_FACTOR = 2.5
ANGLE_MARGIN = 1e-6
LENGTH_MARGIN = 1e-14

PivotsByBand = dict[float, np.ndarray]
"""Pivots for each band, keyed by the band's lower norm bound in ascending order."""


def fit_band_pivots(
    sample: np.ndarray, num_cells: int, cosine: bool, seed: int
) -> PivotsByBand:
    """Fit about ``num_cells`` pivots across all bands from a sample of vectors.

    A vector with enough duplicates to fill a cell also becomes a pivot, which gives the blocks
    holding those duplicates the tightest possible bounds.
    """
    sample, counts = np.unique(sample[sample.any(axis=1)], axis=0, return_counts=True)
    if len(sample) == 0:
        return {0.0: np.eye(1, sample.shape[1])}
    norms = _lengths(sample, cosine)
    tail_fractions = float(BAND_RATIO) ** -np.arange(
        int(math.log(num_cells, BAND_RATIO)) + 1
    )
    lower_bounds = np.unique(np.quantile(norms, 1 - tail_fractions, method="lower"))
    lower_bounds[0] = 0.0
    rng = np.random.default_rng(seed)
    bands = {}
    for lower, upper in zip(lower_bounds.tolist(), [*lower_bounds[1:], np.inf]):
        in_band = (norms >= lower) & (norms < upper)
        unit_vectors = l2_normalize(sample[in_band])
        frequent_vectors = unit_vectors[
            counts[in_band] > max(1, counts.sum() / num_cells)
        ]
        pivots = rng.permutation(unit_vectors)[
            : math.ceil(num_cells * len(unit_vectors) / len(sample))
        ]
        bands[lower] = np.vstack(
            [frequent_vectors, _spherical_k_means(unit_vectors, pivots)]
        )
    return bands


def assign_items_to_cells(
    vectors: np.ndarray, bands: PivotsByBand, cosine: bool
) -> pa.StructArray:
    """Return each item's cell, its angle to that cell's pivot, and the norm used for scoring."""
    unit_vectors = l2_normalize(vectors)
    norms = _lengths(vectors, cosine)
    item_bands = np.searchsorted(list(bands), norms, side="right") - 1
    cells = np.zeros(len(vectors), np.int64)
    for band, pivots in enumerate(bands.values()):
        cells[item_bands == band] += _find_nearest_pivots(
            unit_vectors[item_bands == band], pivots
        )
        cells[item_bands > band] += len(pivots)
    angles = _angles_to_pivots(unit_vectors, np.vstack(list(bands.values()))[cells])
    return pa.StructArray.from_arrays(
        [cells, angles, norms], ["cell", "angle", "length"]
    )


class BlockRouter:
    """Routes queries to blocks using per-block statistics."""

    def __init__(self, bands: PivotsByBand, outlines: pa.Table, cosine: bool):
        self.bands = list(bands.values())
        self.pivots = np.vstack(self.bands)
        self.cosine = cosine
        self.outline = {
            name: as_numpy(outlines[name]) for name in outlines.column_names
        }

    def home_blocks(self, vectors: np.ndarray) -> pa.Array:
        """Return each query's initial block: the best fit in the cell with the top estimated score.

        Ties go to the first block. Small blocks are skipped, since they may not fill a top-k list.
        """
        stats = self.outline
        is_eligible = 4 * stats["size"] >= stats["size"].mean()
        initial_blocks = []
        for tile in iter_tile_slices(len(vectors), len(is_eligible)):
            estimated_scores = np.where(
                is_eligible, self._promise(vectors[tile]), -np.inf
            )
            cells = stats["cell"][estimated_scores.argmax(axis=1)]
            angles = _angles_to_pivots(l2_normalize(vectors[tile]), self.pivots[cells])
            fit_scores = (np.pi - self._angles_to_rings(angles[:, None])) * stats[
                "max_length"
            ]
            in_cell = is_eligible & (stats["cell"] == cells[:, None])
            initial_blocks.append(
                stats["block"][np.where(in_cell, fit_scores, -1).argmax(axis=1)]
            )
        return pa.array(np.concatenate(initial_blocks))

    def rival_blocks(self, queries: pa.Table, limit: int | None = None) -> pa.Array:
        """Return unvisited blocks that could improve each query's top-k list, best estimate first.

        A block qualifies if it could hold a score above ``floor``, or an equal score with an id
        below ``last_id``. A null ``last_id`` means the list is not full, so matching ``floor`` is
        enough and the ``limit`` on the number of blocks does not apply.
        """
        vectors = as_matrix(queries["vector"])
        block_ids = self.outline["block"]
        thresholds = as_numpy(queries["floor"])
        visited = queries["visited"].combine_chunks()
        visited_pairs = pa.table(
            {
                "row": pc.list_parent_indices(visited),
                "column": pc.index_in(visited.flatten(), value_set=pa.array(block_ids)),
            }
        )
        visited_rows, visited_cols = map(as_numpy, visited_pairs.drop_null().columns)
        first_ids, id_ranks = np.unique(self.outline["first_id"], return_inverse=True)
        is_full = as_numpy(queries["last_id"].is_valid())
        rank_cutoffs = np.full(len(vectors), len(first_ids))
        rank_cutoffs[is_full] = np.searchsorted(
            first_ids, as_numpy(queries["last_id"].drop_null())
        )
        max_blocks = np.where(
            is_full, len(block_ids) if limit is None else limit, len(block_ids)
        )

        blocks, counts = [], []
        for tile in iter_tile_slices(len(vectors), len(block_ids)):
            margins = (
                round_scores(self._ceilings(vectors[tile])) - thresholds[tile, None]
            )
            is_candidate = (margins > 0) | (
                (margins == 0) & (id_ranks < rank_cutoffs[tile, None])
            )
            in_tile = slice(*np.searchsorted(visited_rows, [tile.start, tile.stop]))
            is_candidate[visited_rows[in_tile] - tile.start, visited_cols[in_tile]] = (
                False
            )
            rows, cols = np.nonzero(is_candidate)
            order = np.lexsort((-self._promise(vectors[tile])[rows, cols], rows))
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            blocks.append(block_ids[cols[order]][ranks < max_blocks[tile][rows]])
            counts.append(np.minimum(is_candidate.sum(axis=1), max_blocks[tile]))
        return as_list_array(np.concatenate(blocks), np.concatenate(counts))

    def _promise(self, vectors: np.ndarray) -> np.ndarray:
        """Estimate each block's top score from its items' angular spread around the pivot."""
        cosines = self._pivot_cosines(vectors)
        mean_angles = self.outline["mean_angle"]
        orthogonal = min(0.5, OPTIMISM_FACTOR / math.sqrt(vectors.shape[1])) * np.sin(
            mean_angles
        )
        estimated_cosines = (
            cosines * np.cos(mean_angles) + np.sqrt(1 - cosines**2) * orthogonal
        )
        return estimated_cosines * self.outline["mean_length"]

    def _ceilings(self, vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on the item scores in each block.

        The angle from a query to an item is at least the angle to the item's cell boundary, and at
        least the angle to the ring spanned by its block's min and max angles around the pivot.
        """
        stats = self.outline
        unit_vectors = l2_normalize(vectors)
        cell_angles = np.hstack(
            [_angles_to_cell_boundaries(unit_vectors, pivots) for pivots in self.bands]
        )
        ring_angles = self._angles_to_rings(np.arccos(self._pivot_cosines(vectors)))
        max_cosines = np.cos(
            np.maximum(cell_angles[:, stats["cell"]] - ANGLE_MARGIN, ring_angles)
        )
        max_norms = stats["max_length"] * (1 + LENGTH_MARGIN)
        item_norms = np.where(max_cosines > 0, max_norms, stats["min_length"])
        return max_cosines * item_norms * _lengths(vectors, self.cosine)[:, None]

    def _angles_to_rings(self, pivot_angles: np.ndarray) -> np.ndarray:
        nearest = np.clip(
            pivot_angles, self.outline["min_angle"], self.outline["max_angle"]
        )
        return np.maximum(np.abs(pivot_angles - nearest) - ANGLE_MARGIN, 0)

    def _pivot_cosines(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip(l2_normalize(vectors) @ self.pivots.T, -1, 1)[
            :, self.outline["cell"]
        ]


def _spherical_k_means(unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, _find_nearest_pivots(unit_vectors, pivots), unit_vectors)
        pivots = np.where(sums.any(axis=1, keepdims=True), l2_normalize(sums), pivots)
    return pivots


def _find_nearest_pivots(unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(unit_vectors), np.int64)
    for tile in iter_tile_slices(len(unit_vectors), len(pivots)):
        nearest[tile] = (unit_vectors[tile] @ pivots.T).argmax(axis=1)
    return nearest


def _angles_to_cell_boundaries(
    unit_vectors: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return each vector's angles to the hyperplanes between its cell and the band's others."""
    cosines = unit_vectors @ pivots.T
    nearest_pivots = pivots[cosines.argmax(axis=1)]
    pivot_distances = (
        np.sqrt(np.maximum(2 - 2 * nearest_pivots @ pivots.T, 0)) + ANGLE_MARGIN
    )
    return np.arcsin(
        np.minimum((cosines.max(axis=1, keepdims=True) - cosines) / pivot_distances, 1)
    )


def _angles_to_pivots(unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip((unit_vectors * pivots).sum(axis=1), -1, 1))


def _lengths(vectors: np.ndarray, cosine: bool) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return np.sign(norms) if cosine else norms
