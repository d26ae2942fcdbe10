"""Bin packing for a bounded shard: best-fit decreasing, then local search to use fewer bins."""

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import numpy as np


def pack_bins(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin as a list of indices into ``lengths``."""
    return SwapSearch(lengths, best_fit_decreasing(lengths, capacity), capacity).run()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    bins: list[list[int]] = []
    residuals: list[int] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        idx = bisect_left(residuals, length)
        if idx < len(residuals):
            residual = residuals.pop(idx)
            best_bin = bins_by_residual[residual].pop()
        else:
            residual, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(item)
        if residual > length:
            insort(residuals, residual - length)
            bins_by_residual[residual - length].append(best_bin)
    return bins


class SwapSearch:
    """Local search that swaps items between underfull bins to increase the sum of squared loads.

    Each swap concentrates free capacity in the emptier bin, so that some bins end up empty.
    """

    def __init__(self, lengths: np.ndarray, bins: list[list[int]], capacity: int):
        self._lengths = lengths
        self._bins = bins
        self._capacity = capacity
        self._fills = np.array([lengths[items].sum() for items in bins])
        self._owners = np.zeros(len(lengths), np.intp)
        for bin_id, items in enumerate(bins):
            self._owners[items] = bin_id

    def run(self) -> list[list[int]]:
        """Iterate until the bin count reaches its lower bound or no swap improves the objective."""
        min_bins = -(-self._lengths.sum() // self._capacity)
        is_improving = True
        while is_improving and np.count_nonzero(self._fills) > min_bins:
            is_improving = self._sweep()
        return [items for items in self._bins if items]

    def _sweep(self) -> bool:
        is_open = (self._fills > 0) & (self._fills < self._capacity)
        bins = np.flatnonzero(is_open)
        items = np.flatnonzero(is_open[self._owners])
        changed = False
        for bin_id in bins[np.argsort(self._fills[bins], kind="stable")].tolist():
            while 0 < self._fills[bin_id] < self._capacity and self._exchange(
                bin_id, items, bins
            ):
                changed = True
        return changed

    def _exchange(self, bin_id: int, items: np.ndarray, bins: np.ndarray) -> bool:
        """Apply the best swap of one or two of a bin's items for at most one item of another bin.

        Return whether an improving swap was found.
        """
        candidates = self._offers(bin_id)
        target_bins = np.concatenate([self._owners[items], bins])
        incoming_lengths = np.concatenate([self._lengths[items], np.zeros_like(bins)])
        load = self._fills[bin_id]
        target_loads = self._fills[target_bins]
        deltas = np.array([*candidates])[:, None] - incoming_lengths
        fits = (deltas <= self._capacity - target_loads) & (
            deltas >= load - self._capacity
        )
        rows, columns = np.nonzero(fits & (target_bins != bin_id))
        deltas = deltas[rows, columns]
        gains = deltas * (target_loads[columns] + deltas - load)
        if gains.max(initial=0) <= 0:
            return False
        best = gains.argmax()
        column = columns[best]
        for item in [*candidates.values()][rows[best]]:
            self._move(item, target_bins[column])
        if column < len(items):
            self._move(int(items[column]), bin_id)
        return True

    def _offers(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each total length of one or two items in a bin to one such item or pair."""
        lengths = {item: int(self._lengths[item]) for item in self._bins[bin_id]}
        pairs = {lengths[a] + lengths[b]: (a, b) for a, b in combinations(lengths, 2)}
        return pairs | {length: (item,) for item, length in lengths.items()}

    def _move(self, item: int, target: int) -> None:
        source, self._owners[item] = self._owners[item], target
        self._bins[source].remove(item)
        self._bins[target].append(item)
        self._fills[source] -= self._lengths[item]
        self._fills[target] += self._lengths[item]
