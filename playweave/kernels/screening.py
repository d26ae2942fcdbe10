"""Prunes a large item block to a small set of top-k candidates per query.

Scores are estimated in float32, in chunks that fit the CPU cache, and only for items whose norm is
large enough to qualify. The thresholds allow for the bounded estimation error, so there are no
false negatives.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

from playweave.kernels.arrays import SCORE_SCALE, l2_normalize

ITEMS_PER_CHUNK = 1024
# Each chunk is split into groups. A group is scanned only if its max score meets the threshold.
GROUPS_PER_CHUNK = 64
ITEMS_PER_GROUP = ITEMS_PER_CHUNK // GROUPS_PER_CHUNK
MAX_QUERIES_PER_TILE = 192
ESTIMATES_PER_TILE = 2**24
STRIPES_PER_ENTRY = 8
# A trial pass scores the top 1/TRIAL_RATIO of items by norm to bound the norm that a match needs.
TRIAL_RATIO = 16
# Thresholds are updated each time the number of chunks read grows by this factor.
THRESHOLD_GROWTH_FACTOR = 4
# A query with more candidate groups than this has many ties, which brute force handles better.
BUNDLES_PER_ENTRY, SPARE_BUNDLES = 2, 64

CellIndices = tuple[np.ndarray, np.ndarray]
"""Parallel arrays of query row indices (ascending) and item column indices."""

ScoreEstimates = Iterator[tuple[np.ndarray, np.ndarray]]


class CandidateFilter:
    """Items sorted by descending norm. Scores are divided by query norm times max item norm."""

    def __init__(self, vectors: np.ndarray):
        n_items, dim = vectors.shape
        norms = np.linalg.norm(vectors, axis=1)
        self.columns = np.argsort(-norms, kind="stable")
        self.places = np.argsort(self.columns)
        self.longest = norms.max() or 1.0
        self.piece_lengths = norms[self.columns[::ITEMS_PER_CHUNK]] / self.longest
        self.pieces = np.zeros(
            (len(self.piece_lengths), ITEMS_PER_CHUNK, dim), np.float32
        )
        self.pieces.reshape(-1, dim)[self.places] = vectors / self.longest
        self.padding = slice(n_items - ITEMS_PER_CHUNK * (len(self.pieces) - 1), None)
        self.error = (dim + 4) * float(np.finfo(np.float32).eps)

    def candidates(
        self,
        vectors: np.ndarray,
        depths: np.ndarray,
        min_scores: np.ndarray,
        excluded: CellIndices,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of queries with the rows and columns of all their top-k candidates.

        Queries with too many tied items, such as zero vectors, are omitted from every batch.
        """
        scales = np.linalg.norm(vectors, axis=1) * self.longest
        is_valid = np.isfinite(scales) & (scales > 0)
        valid_rows = np.flatnonzero(is_valid)
        scales = np.where(is_valid, scales, 1.0)
        unit_vectors = l2_normalize(vectors).astype(np.float32)
        # Thresholds and scores are both estimates, and rounding can turn a lower score into a tie.
        margins = 2 * self.error + 2 * (1 + 1 / scales) / SCORE_SCALE
        thresholds = np.clip(min_scores, -2 * scales, 2 * scales) / scales - margins

        def update_thresholds(rows: np.ndarray, maxima: np.ndarray) -> np.ndarray:
            lower_bounds = top_k_lower_bounds(maxima.T, depths[rows]) - margins[rows]
            lower_bounds[depths[rows] > len(maxima)] = -np.inf
            thresholds[rows] = np.maximum(thresholds[rows], lower_bounds)
            return np.nextafter(
                np.maximum(thresholds[rows], -2).astype(np.float32), -np.inf
            )

        if self.piece_lengths[-1] < 1 - self.error:
            trial_chunks = np.minimum(
                self._reaches(thresholds), len(self.pieces) // TRIAL_RATIO
            )
            for rows, n_chunks in self._tiles(valid_rows, trial_chunks):
                *_, (_, maxima) = self._estimates(
                    unit_vectors, rows, n_chunks, excluded
                )
                update_thresholds(rows, maxima)
        for rows, n_chunks in self._tiles(valid_rows, self._reaches(thresholds)):
            estimates = self._estimates(unit_vectors, rows, n_chunks, excluded)
            cells, is_candidate = _filter_groups_by_threshold(
                estimates, partial(update_thresholds, rows)
            )
            groups, tile_rows = np.divmod(cells, len(rows))
            group_counts = np.bincount(tile_rows, minlength=len(rows))
            within_limit = (
                group_counts
                <= BUNDLES_PER_ENTRY * depths[rows].astype(np.int64) + SPARE_BUNDLES
            )
            members, selected = np.nonzero(is_candidate & within_limit[tile_rows])
            chunks, groups = np.divmod(groups[selected], GROUPS_PER_CHUNK)
            positions = chunks * ITEMS_PER_CHUNK + members * GROUPS_PER_CHUNK + groups
            yield rows[within_limit], rows[tile_rows[selected]], self.columns[positions]

    def _reaches(self, thresholds: np.ndarray) -> np.ndarray:
        """Count, for each threshold, the chunks whose max item norm is large enough to meet it."""
        return np.searchsorted(-self.piece_lengths, -thresholds, side="right")

    def _tiles(
        self, query_rows: np.ndarray, chunk_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield tiles of queries with similar chunk counts, and the number of chunks to scan."""
        order = query_rows[np.argsort(chunk_counts[query_rows], kind="stable")]
        padded_size = len(self.pieces) * ITEMS_PER_CHUNK
        tile_size = max(1, min(MAX_QUERIES_PER_TILE, ESTIMATES_PER_TILE // padded_size))
        for start in range(0, len(order), tile_size):
            rows = order[start : start + tile_size]
            yield rows, max(1, chunk_counts[rows[-1]])

    def _estimates(
        self,
        unit_vectors: np.ndarray,
        rows: np.ndarray,
        n_chunks: int,
        excluded: CellIndices,
    ) -> ScoreEstimates:
        """Yield each chunk's scores, in a reused buffer, and the maxima of all groups so far."""
        queries = np.ascontiguousarray(unit_vectors[rows].T)
        scores = np.empty((ITEMS_PER_GROUP, GROUPS_PER_CHUNK, len(rows)), np.float32)
        flat_scores = scores.reshape(ITEMS_PER_CHUNK, len(rows))
        maxima = np.empty((n_chunks, GROUPS_PER_CHUNK, len(rows)), np.float32)
        tile_rows, positions = self._excluded_places(rows, excluded)
        offsets = np.searchsorted(positions, np.arange(n_chunks + 1) * ITEMS_PER_CHUNK)
        for chunk in range(n_chunks):
            # A batch of small matmuls is faster than one large one, whose operands BLAS copies.
            np.matmul(
                self.pieces[chunk].reshape(*scores.shape[:2], -1), queries, out=scores
            )
            in_chunk = slice(offsets[chunk], offsets[chunk + 1])
            flat_scores[positions[in_chunk] % ITEMS_PER_CHUNK, tile_rows[in_chunk]] = (
                -np.inf
            )
            if chunk == len(self.pieces) - 1:
                flat_scores[self.padding] = -np.inf
            scores.max(axis=0, out=maxima[chunk])
            yield scores, maxima[: chunk + 1].reshape(-1, len(rows))

    def _excluded_places(
        self, rows: np.ndarray, excluded: CellIndices
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return exclusions as indices into ``rows`` and item positions, sorted by position."""
        starts, ends = np.searchsorted(excluded[0], [rows, rows + 1])
        tile_rows = np.repeat(np.arange(len(rows)), ends - starts)
        cells = np.arange(len(tile_rows)) + (ends - np.cumsum(ends - starts))[tile_rows]
        positions = self.places[excluded[1][cells]]
        order = np.argsort(positions)
        return tile_rows[order], positions[order]


def top_k_lower_bounds(scores: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Return a lower bound on each row's k-th largest score, where k is the row's depth.

    The columns are split into stripes, and the bound is the k-th largest stripe maximum.
    """
    n_rows, n_columns = scores.shape
    n_stripes = min(n_columns, STRIPES_PER_ENTRY * int(depths.max()))
    maxima = (
        scores[:, : n_columns - n_columns % n_stripes]
        .reshape(n_rows, -1, n_stripes)
        .max(axis=1)
    )
    maxima.sort(axis=1)
    return maxima[np.arange(n_rows), np.maximum(n_stripes - depths, 0)]


def _filter_groups_by_threshold(
    estimates: ScoreEstimates, update_thresholds: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices of the group maxima that meet their query's threshold, and an item mask.

    The mask marks which items of those groups meet it. Thresholds never decrease, so a group below
    its threshold can be pruned while its chunk is still in the CPU cache.
    """
    cells, group_scores, next_update = [], [], 1
    for chunks_read, (scores, maxima) in enumerate(estimates, 1):
        if chunks_read == next_update:
            thresholds = update_thresholds(maxima)
            next_update = next_update * THRESHOLD_GROWTH_FACTOR
        candidates = np.flatnonzero(maxima[-GROUPS_PER_CHUNK:] >= thresholds)
        cells.append(candidates + maxima[:-GROUPS_PER_CHUNK].size)
        group_scores.append(
            scores.reshape(ITEMS_PER_GROUP, -1).take(candidates, axis=1)
        )
    cells = np.concatenate(cells)
    thresholds = update_thresholds(maxima)[cells % maxima.shape[1]]
    selected = np.flatnonzero(maxima.take(cells) >= thresholds)
    return (
        cells[selected],
        np.hstack(group_scores).take(selected, axis=1) >= thresholds[selected],
    )
