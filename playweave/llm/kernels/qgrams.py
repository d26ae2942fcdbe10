"""Approximate search for short patterns: a q-gram filter over diagonal bands, then alignment."""

from collections.abc import Callable, Iterator

import numpy as np

from playweave.llm.kernels.text import (
    GOLDEN_RATIO,
    SPACE,
    NormalizedTexts,
    normalize_texts,
    offsets,
    concat_ranges,
)

Q, SHORT_Q = 8, 4
WINDOW_WORDS = 13
MAX_SLOT_BITS = 22
HITS_PER_BATCH = 2**16
BANDS_PER_FILTER_BATCH = 2**12
BANDS_PER_BATCH = 2**10
# Each alignment cell packs the edit count in its high bits and the start diagonal in its low bits.
EDIT_COST = 1 << 12


class PatternIndex:
    """A q-gram index over benchmark texts and their sliding windows.

    By the q-gram lemma, a window of m characters that occurs with at most k edits shares at least
    m + 1 - (k + 1) q q-grams with the text, on at most k + 1 adjacent diagonals. Bands overlap by
    that many diagonals, so a band with fewer hits within a window cannot contain a match for it.
    """

    def __init__(
        self,
        texts: list[str],
        window: int,
        min_chars: int,
        error_rate: float,
        words: int = WINDOW_WORDS,
    ):
        normalized = normalize_texts(texts)
        self._starts, self._lengths = _build_windows(
            normalized, window, words, max(min_chars, Q)
        )
        self._items = np.searchsorted(normalized.bounds, self._starts, side="right") - 1
        self._windows_of = np.bincount(self._items)
        self._symbols = normalized.symbols
        self._bounds = normalized.bounds
        self._window = window
        self._short_grams = _encode_qgrams(normalized.symbols, SHORT_Q).copy()
        max_edits = (error_rate * self._lengths + 1e-9).astype(np.int64)
        self._budgets = np.minimum(max_edits, self._lengths // Q - 1)
        self._needed = self._lengths + 1 - (self._budgets + 1) * Q
        self._step = int(self._budgets.max(initial=0)) + 1
        min_hits = np.full(len(texts), window, np.int32)
        sizes = np.diff(normalized.bounds)
        np.minimum.at(min_hits, self._items, self._needed.astype(np.int32))
        self._least_needed = np.repeat(min_hits, sizes)

        items = np.flatnonzero(self._windows_of)
        pattern_pos = concat_ranges(normalized.bounds[items], sizes[items] - Q)
        self._bits = min(MAX_SLOT_BITS, (8 * len(pattern_pos) + 1).bit_length())
        slots = self._slots(normalized.symbols)[pattern_pos]
        self._sizes = np.bincount(slots, minlength=1 << self._bits).astype(np.int32)
        self._taken, self._firsts = self._sizes > 0, offsets(self._sizes).astype(
            np.int32
        )
        self._depths = pattern_pos[np.argsort(slots, kind="stable")]

    def search(self, texts: list[str]) -> list[list[tuple[int, int, int, int, float]]]:
        """Return each text's matches as (item, start, end, min edits, matched window fraction)."""
        normalized = normalize_texts(texts)
        best, short_grams = (
            np.zeros((0, 5), np.int64),
            _encode_qgrams(normalized.symbols, SHORT_Q).copy(),
        )
        for bands in self._filter(
            normalized, lambda row: self._found_whole(best[best[:, 0] == row])
        ):
            best = np.concatenate(
                [best, *self._matches(normalized, short_grams, bands, best)]
            )
            best = best[np.lexsort(best.T[::-1])]
            best = best[_find_group_starts(best[:, 0], best[:, 1])]

        rows, windows, edits, ends, starts = best.T
        results = [[] for _ in texts]
        group_starts = _find_group_starts(rows, self._items[windows])
        for group in map(slice, group_starts, [*group_starts[1:], len(best)]):
            row, item = rows[group.start], int(self._items[windows[group.start]])
            span = (
                normalized.origins[[starts[group].min(), ends[group].max() - 1]]
                - normalized.starts[row]
            )
            coverage = (group.stop - group.start) / self._windows_of[item]
            results[row].append(
                (item, span[0], span[1] + 1, int(edits[group].min()), coverage)
            )
        return results

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a slot. Collisions only cause false positives."""
        return (
            (_encode_qgrams(symbols, Q) * GOLDEN_RATIO) >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _found_whole(self, matches: np.ndarray) -> np.ndarray:
        """Given one text's matches, return the items whose windows all matched exactly."""
        items, exact_counts = np.unique(
            self._items[matches[matches[:, 2] == 0, 1]], return_counts=True
        )
        return items[exact_counts == self._windows_of[items]]

    def _filter(
        self,
        normalized: NormalizedTexts,
        get_matched_items: Callable[[int], np.ndarray],
    ) -> Iterator[np.ndarray]:
        """Yield candidate bands with enough hits in a window, processing hits in bounded batches.

        Each candidate holds its row, its window and two positions where the window would start in
        the text: on the widened band's first diagonal, and on the diagonal of its first hit. When a
        text continues into the next batch, the items in ``get_matched_items(row)`` are skipped.
        """
        # Positions are global across texts, with padding so that no band can span two texts.
        shifts = (self._window + 4 * self._step) * np.arange(1, len(normalized.bounds))
        slots = self._slots(normalized.symbols)
        positions = np.flatnonzero(self._taken.take(slots))
        slots = slots[positions]
        sizes = self._sizes.take(slots)
        positions += np.repeat(
            shifts, np.diff(np.searchsorted(positions, normalized.bounds))
        )
        hit_offsets = offsets(sizes)
        text_starts = normalized.bounds[:-1] + shifts
        batch_starts = np.unique(
            np.searchsorted(
                hit_offsets, np.arange(0, hit_offsets[-1], HITS_PER_BATCH), "right"
            )
            - 1
        )
        for first, last in zip(
            batch_starts, [*batch_starts[1:] - 1, len(positions) - 1]
        ):
            batch = slice(
                first,
                np.searchsorted(positions, positions[last] + self._window + self._step),
            )
            pattern_pos = self._depths.take(
                concat_ranges(self._firsts.take(slots[batch]), sizes[batch])
            )
            text_pos = np.repeat(positions[batch], sizes[batch])
            row = np.searchsorted(text_starts, text_pos[0], side="right") - 1
            if len(skipped := get_matched_items(row)):
                items = np.searchsorted(self._bounds, pattern_pos, side="right") - 1
                is_pending = (
                    text_pos >= normalized.bounds[row + 1] + shifts[row]
                ) | ~np.isin(items, skipped)
                text_pos = text_pos[is_pending]
                pattern_pos = pattern_pos[is_pending]
            windows, anchors, *starts = self._slide(text_pos, pattern_pos)
            rows = np.searchsorted(text_starts, anchors, side="right") - 1
            yield np.stack([rows, windows, *(start - shifts[rows] for start in starts)])

    def _matches(
        self,
        normalized: NormalizedTexts,
        short_grams: np.ndarray,
        bands: np.ndarray,
        prior_matches: np.ndarray,
    ) -> list[np.ndarray]:
        """Filter and verify bands in order, skipping windows already matched exactly in a text.

        An exact match cannot be improved on. A repetitive text matches each window in many bands,
        so this skips all but the first.
        """

        def get_exact_keys(matches: np.ndarray) -> np.ndarray:
            return (matches[:, 0] * len(self._starts) + matches[:, 1])[
                matches[:, 2] == 0
            ]

        results = []
        exact_keys = get_exact_keys(prior_matches)
        for batch in np.hsplit(
            bands, range(BANDS_PER_FILTER_BATCH, bands.shape[1], BANDS_PER_FILTER_BATCH)
        ):
            batch = batch[
                :, ~np.isin(batch[0] * len(self._starts) + batch[1], exact_keys)
            ]
            batch = batch[:, self._sieve(short_grams, *batch[1:3])]
            for start in range(0, batch.shape[1], BANDS_PER_BATCH):
                results.append(
                    self._verify(normalized, *batch[:, start : start + BANDS_PER_BATCH])
                )
                exact_keys = np.union1d(exact_keys, get_exact_keys(results[-1]))
        return results

    def _slide(
        self, text_pos: np.ndarray, pattern_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Count hits per window and band, where a band spans two bins of diagonals.

        A hit pairs a text position with a benchmark position. For each window and band with enough
        hits, return the window, the first hit's text position and the two start positions
        described in :meth:`_filter`.
        """
        step = self._step
        max_offset = self._window - Q
        span = len(self._symbols) + self._window
        diagonals = text_pos - pattern_pos + span
        bins = diagonals // step
        # Each hit belongs to two bands. Sort by band, pattern position and diagonal within the band.
        codes = (bins * span + pattern_pos) * 2 * step + diagonals - bins * step
        codes = np.sort(np.concatenate([codes, codes - span * 2 * step + step]))
        keys = codes // (2 * step)
        last_required = (
            np.arange(len(keys))
            + self._least_needed.take(keys - keys // span * span)
            - 1
        )
        hits = np.flatnonzero(
            keys.take(last_required, mode="clip") - keys <= max_offset
        )

        # Each window is counted from its first hit, so it must start after the previous hit.
        gaps = np.where(hits > 0, keys[hits] - keys[hits - 1] - 1, max_offset)
        pattern_pos = keys[hits] % span
        first_windows = np.searchsorted(
            self._starts, pattern_pos - np.minimum(gaps, max_offset)
        )
        counts = (
            np.searchsorted(self._starts, pattern_pos, side="right") - first_windows
        )
        hits = np.repeat(hits, counts)
        pattern_pos = np.repeat(pattern_pos, counts)
        windows = concat_ranges(first_windows, counts)
        ends = (
            keys[hits]
            - pattern_pos
            + self._starts[windows]
            + self._lengths[windows]
            - Q
        )
        stops = np.searchsorted(keys, ends, "right")
        lower_cumsum = offsets(codes - keys * 2 * step < step)
        # Skip a band whose hits are all in its upper bin, since the next band also contains them.
        is_candidate = (stops - hits >= self._needed[windows]) & (
            lower_cumsum[stops] > lower_cumsum[hits]
        )

        hits = hits[is_candidate]
        pattern_pos = pattern_pos[is_candidate]
        windows = windows[is_candidate]
        band_edges = keys[hits] // span * step - span
        starts = self._starts[windows]
        diagonals = band_edges + codes[hits] % (2 * step)
        return (
            windows,
            diagonals + pattern_pos,
            band_edges - step + starts,
            diagonals + starts,
        )

    def _sieve(
        self, short_grams: np.ndarray, windows: np.ndarray, band_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the bands that also satisfy the q-gram lemma for short q-grams.

        This rejects bands that share only a single common phrase. Comparisons are reused across
        overlapping windows of a band.
        """
        starts = self._starts[windows]
        max_grams = self._window - SHORT_Q + 1
        diagonals = band_starts - starts
        deltas = np.diff(starts, prepend=-max_grams)
        continues_band = (diagonals == np.roll(diagonals, 1)) & (deltas >= 0)
        new_counts = np.where(continues_band, np.minimum(deltas, max_grams), max_grams)
        pattern_pos = concat_ranges(starts + max_grams - new_counts, new_counts)
        expected = self._short_grams.take(pattern_pos, mode="clip")
        text_pos = pattern_pos + np.repeat(diagonals, new_counts)
        is_shared = np.zeros(len(pattern_pos), bool)
        for diagonal in range(4 * self._step):
            is_shared |= short_grams.take(text_pos + diagonal, mode="clip") == expected
        shared_cumsum = offsets(is_shared)
        gram_starts = np.cumsum(new_counts) - max_grams
        sizes = self._lengths[windows] - SHORT_Q + 1
        return (
            shared_cumsum[gram_starts + sizes] - shared_cumsum[gram_starts]
            >= sizes - SHORT_Q * self._budgets[windows]
        )

    def _verify(
        self,
        normalized: NormalizedTexts,
        rows: np.ndarray,
        windows: np.ndarray,
        band_starts: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Like :meth:`_align`, but skip alignment for windows that match exactly at ``starts``."""
        lengths = self._lengths[windows]
        positions = np.arange(self._window)[:, None]
        expected = self._symbols.take(self._starts[windows] + positions, mode="clip")
        is_equal = (
            normalized.symbols.take(starts + positions, mode="clip") == expected
        ) | (positions >= lengths)
        in_bounds = (starts >= normalized.bounds[rows]) & (
            starts + lengths <= normalized.bounds[rows + 1]
        )
        is_exact = is_equal.all(axis=0) & in_bounds
        matches = np.stack(
            [rows, windows, np.zeros_like(rows), starts + lengths, starts], axis=1
        )
        if is_exact.all():
            return matches
        fuzzy_matches = self._align(
            normalized, rows[~is_exact], windows[~is_exact], band_starts[~is_exact]
        )
        return np.concatenate([matches[is_exact], fuzzy_matches])

    def _align(
        self,
        normalized: NormalizedTexts,
        rows: np.ndarray,
        windows: np.ndarray,
        band_starts: np.ndarray,
    ) -> np.ndarray:
        """Return (row, window, edits, end, start) for each band's best alignment within budget.

        Each band is widened by one bin on either side, since a match may begin or end with edits.
        A band is pruned once all its cells exceed the edit budget, since edit counts never decrease.
        """
        width = 4 * self._step
        low = normalized.bounds[rows]
        high = normalized.bounds[rows + 1]
        text_pos = band_starts + np.arange(self._window + width)[:, None]
        in_bounds = (text_pos >= low) & (text_pos < high)
        text = np.where(in_bounds, normalized.symbols.take(text_pos, mode="clip"), -1)
        cells = np.repeat(np.arange(width, dtype=np.int32)[:, None], len(rows), axis=1)
        strides = [1 << power for power in range((width - 1).bit_length())]
        for pos in range(self._lengths[windows].max()):
            expected = self._symbols.take(self._starts[windows] + pos, mode="clip")
            next_cells = cells + np.int32(EDIT_COST) * (
                text[pos : pos + width] != expected
            )
            np.minimum(next_cells[:-1], cells[1:] + EDIT_COST, out=next_cells[:-1])
            for stride in strides:
                np.minimum(
                    next_cells[stride:],
                    next_cells[:-stride] + EDIT_COST * stride,
                    out=next_cells[stride:],
                )
            np.copyto(cells, next_cells, where=pos < self._lengths[windows])
            if pos % Q == Q - 1:
                active = np.flatnonzero(
                    cells.min(axis=0) // EDIT_COST <= self._budgets[windows]
                )
                rows, windows, band_starts, text, cells = (
                    array.take(active, axis=-1)
                    for array in (rows, windows, band_starts, text, cells)
                )
        end_diagonals = (cells // EDIT_COST).argmin(axis=0)
        edits, start_diagonals = np.divmod(
            cells[end_diagonals, np.arange(len(rows))], EDIT_COST
        )
        ends = np.minimum(
            band_starts + end_diagonals + self._lengths[windows],
            normalized.bounds[rows + 1],
        )
        starts = np.maximum(band_starts + start_diagonals, normalized.bounds[rows])
        matches = np.stack([rows, windows, edits, ends, starts], axis=1)
        return matches[edits <= self._budgets[windows]]


def _encode_qgrams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Pack the low bytes of the ``size`` symbols starting at each position into one integer."""
    data = symbols.astype(np.uint8).tobytes()
    return np.ndarray((max(0, len(data) - size + 1),), f"<u{size}", data, strides=(1,))


def _build_windows(
    normalized: NormalizedTexts, chars: int, words: int, min_chars: int
) -> np.ndarray:
    """Return starts and lengths of character windows and shorter word windows, sorted by start."""
    sizes = np.diff(normalized.bounds) - 1
    widths = np.minimum(sizes, chars)
    counts = np.where(sizes >= min_chars, sizes - widths + 1, 0)
    char_windows = np.stack(
        [concat_ranges(normalized.bounds[:-1], counts), np.repeat(widths, counts)]
    )

    word_starts = np.append(0, np.flatnonzero(normalized.symbols == SPACE) + 1)
    starts = word_starts[:-words]
    ends = word_starts[words:] - 1
    items = np.searchsorted(normalized.bounds, starts, side="right") - 1
    lengths = ends - starts
    is_valid = (
        (ends < normalized.bounds[items + 1])
        & (lengths >= min_chars)
        & (lengths < widths[items])
    )
    windows = np.concatenate(
        [char_windows, np.stack([starts, lengths])[:, is_valid]], axis=1
    )
    return windows.take(np.argsort(windows[0], kind="stable"), axis=1)


def _find_group_starts(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Return the first index of each distinct pair, given sorted non-negative key pairs."""
    return np.flatnonzero(np.diff(major, prepend=-1) | np.diff(minor, prepend=-1))
