"""Scores a batch of queries against a block of items and keeps the top k items per query."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playweave.kernels.arrays import (
    SCORE_SCALE,
    as_list_array,
    as_matrix,
    as_numpy,
    round_scores,
    iter_tile_slices,
    l2_normalize,
)
from playweave.kernels.screening import CellIndices, CandidateFilter, top_k_lower_bounds

NO_FLOOR = -1e300
MIN_SCREENED_ITEMS = 8192
CANDIDATES_PER_STEP = 512


class ItemBlock:
    """Item vectors sorted by id, so that breaking ties by column index favors the smaller id."""

    def __init__(self, items: pa.Table, cosine: bool):
        items = items.sort_by("item_id")
        self.cosine = cosine
        self.ids = items["item_id"].combine_chunks()
        self.vectors = self._vectors(items)
        self.earlier_copies = _count_prior_duplicates(self.vectors)
        use_filter = len(items) >= MIN_SCREENED_ITEMS and np.isfinite(
            np.linalg.norm(self.vectors)
        )
        self.screen = CandidateFilter(self.vectors) if use_filter else None

    def best_matches(self, queries: pa.Table, carry: tuple[str, ...] = ()) -> pa.Table:
        """Return each query's top ``depth`` items that score at least ``floor``.

        Items in ``excluded`` are skipped. The query's ``carry`` columns are copied to each match.
        """
        vectors = self._vectors(queries)
        depths = as_numpy(queries["depth"])
        min_scores = as_numpy(queries["floor"])
        excluded = queries["excluded"].combine_chunks()

        matches = []
        needs_full_scan = np.ones(len(vectors), bool)
        if self.screen:
            batches = self.screen.candidates(
                vectors, depths, min_scores, self._excluded_cells(excluded)
            )
            for resolved_rows, rows, columns in batches:
                needs_full_scan[resolved_rows] = False
                rows, columns = np.divmod(
                    np.sort(rows * len(self.ids) + columns), len(self.ids)
                )
                scores = self._scores_of_cells(vectors, rows, columns)
                matches.append(_rank_top_k(rows, columns, scores, depths, min_scores))
        remaining = np.flatnonzero(needs_full_scan)
        exclusions = self._excluded_cells(excluded.take(remaining))
        for rows, *match_fields in self._best_of_all(
            vectors[remaining], depths[remaining], min_scores[remaining], exclusions
        ):
            matches.append((remaining[rows], *match_fields))

        fields = [*map(np.concatenate, zip(*matches))]
        order = np.argsort(fields[0], kind="stable")
        rows, ranks, columns, scores = (field[order] for field in fields)
        return pa.table(
            {
                "query_id": queries["query_id"].take(rows),
                "rank": ranks.astype(np.int32),
                "item_id": self.ids.take(columns),
                "score": scores,
                **{name: queries[name].take(rows) for name in carry},
            }
        )

    def _scores_of_cells(
        self, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows))
        for start in range(0, len(rows), CANDIDATES_PER_STEP):
            batch = slice(start, start + CANDIDATES_PER_STEP)
            scores[batch] = np.einsum(
                "ij,ij->i", vectors[rows[batch]], self.vectors[columns[batch]]
            )
        return scores

    def _best_of_all(
        self,
        vectors: np.ndarray,
        depths: np.ndarray,
        min_scores: np.ndarray,
        excluded: CellIndices,
    ) -> Iterator[tuple]:
        """Score every item by brute force and yield the top-k matches for each tile of queries."""
        excluded_rows, excluded_columns = excluded
        search_depths = depths + np.bincount(excluded_rows, minlength=len(vectors))
        for tile in iter_tile_slices(len(vectors), len(self.ids)):
            scores = vectors[tile] @ self.vectors.T
            self._drop_surplus_ties(scores, vectors[tile], search_depths[tile].max())
            in_tile = slice(*np.searchsorted(excluded_rows, [tile.start, tile.stop]))
            scores[excluded_rows[in_tile] - tile.start, excluded_columns[in_tile]] = (
                -np.inf
            )
            rows, *match_fields = _best_per_row(scores, depths[tile], min_scores[tile])
            yield rows + tile.start, *match_fields

    def _vectors(self, table: pa.Table) -> np.ndarray:
        vectors = as_matrix(table["vector"])
        return l2_normalize(vectors) if self.cosine else vectors

    def _drop_surplus_ties(
        self, scores: np.ndarray, vectors: np.ndarray, max_depth: int
    ) -> None:
        """Mask guaranteed ties beyond the first ``max_depth``, which can never be in the top k."""
        if (is_redundant := self.earlier_copies >= max_depth).any():
            scores += np.where(is_redundant, -np.inf, 0.0)
        scores[~vectors.any(axis=1), max_depth:] = -np.inf

    def _excluded_cells(self, excluded: pa.ListArray) -> CellIndices:
        rows = as_numpy(pc.list_parent_indices(excluded))
        columns = _find_indices(pc.list_flatten(excluded), self.ids)
        return rows[columns >= 0], columns[columns >= 0]


class GroupedBlocks:
    """One item block per ``group``, so that each query is scored only against its own group."""

    def __init__(self, items: pa.Table, cosine: bool):
        self.id_type = items.schema.field("item_id").type
        self.blocks = {
            group: ItemBlock(group_items, cosine)
            for group, group_items in _iter_groups(items)
        }

    def best_matches(self, queries: pa.Table, carry: tuple[str, ...] = ()) -> pa.Table:
        match_fields = [
            ("rank", pa.int32()),
            ("item_id", self.id_type),
            ("score", pa.float64()),
        ]
        get_field = queries.schema.field
        empty = pa.schema(
            [get_field("query_id"), *match_fields, *map(get_field, carry)]
        ).empty_table()
        matches = [
            self.blocks[group].best_matches(group_queries, carry)
            for group, group_queries in _iter_groups(queries)
            if group in self.blocks
        ]
        return pa.concat_tables(matches or [empty])


def build_item_block(items: pa.Table, cosine: bool) -> ItemBlock | GroupedBlocks:
    return (GroupedBlocks if "group" in items.column_names else ItemBlock)(
        items, cosine
    )


def pack_ranked_matches(matches: pa.Table) -> pa.Table:
    """Pack each query's consecutive ranked matches into one row of ``entries``.

    Scores are negated, so sorting the entries in ascending order puts the best match first.
    """
    offsets = np.flatnonzero(as_numpy(matches["rank"]) == 1)
    fields = [pc.subtract(0.0, matches["score"]), matches["item_id"], matches["block"]]
    entries = pa.StructArray.from_arrays(
        [field.combine_chunks() for field in fields], ["loss", "item_id", "block"]
    )
    lists = as_list_array(entries, np.diff(offsets, append=len(entries)))
    return (
        matches.select(["query_id", "depth"])
        .take(offsets)
        .append_column("entries", lists)
    )


def _iter_groups(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    table, start = table.sort_by("group"), 0
    for group in table["group"].value_counts().to_pylist():
        yield group["values"], table.slice(start, group["counts"])
        start += group["counts"]


def _find_indices(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array
) -> np.ndarray:
    return as_numpy(pc.index_in(values, value_set=value_set).fill_null(-1))


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Return, for each vector, a lower bound on the number of identical vectors before it."""
    order = np.argsort(vectors.sum(axis=1), kind="stable")
    is_run_start = np.concatenate([[True], np.diff(vectors[order], axis=0).any(axis=1)])
    positions = np.arange(len(order))
    counts = np.empty_like(positions)
    counts[order] = positions - np.maximum.accumulate(positions * is_run_start)
    return counts


def _best_per_row(
    scores: np.ndarray, depths: np.ndarray, min_scores: np.ndarray
) -> tuple:
    """Return the rows, ranks, columns and rounded scores of the top-k cells in each row.

    Only cells that meet a per-row threshold are rounded and sorted. The threshold is lowered by a
    margin to include every cell that could tie with the k-th score after rounding.
    """
    thresholds = np.maximum(top_k_lower_bounds(scores, depths), min_scores)
    thresholds -= 2 * (1 + np.abs(thresholds)) / SCORE_SCALE
    cells = np.flatnonzero(scores >= thresholds[:, None])
    rows, columns = np.divmod(cells, scores.shape[1])
    return _rank_top_k(rows, columns, scores.ravel()[cells], depths, min_scores)


def _rank_top_k(
    rows: np.ndarray,
    columns: np.ndarray,
    scores: np.ndarray,
    depths: np.ndarray,
    min_scores: np.ndarray,
) -> tuple:
    """Rank cells by rounded score and keep the top k. Input must be sorted by row and column."""
    rounded = round_scores(scores)
    order = np.lexsort((-rounded, rows))
    columns, rounded = columns[order], rounded[order]
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    mask = (ranks <= depths[rows]) & (rounded >= min_scores[rows])
    return rows[mask], ranks[mask], columns[mask], rounded[mask]
