"""Sampling without replacement from integer ranges, without materializing the ranges."""

import numpy as np
import pyarrow as pa

from playweave.kernels.arrays import as_list_array, as_numpy

# The increment of the SplitMix64 generator, and the shifts and multipliers that mix its output.
SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_ROUNDS = np.array(
    [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)], np.uint64
)


def sample_from_ranges(
    seeds: pa.Array, starts: pa.Array, sizes: pa.Array, n: int
) -> pa.ListArray:
    """Sample up to ``n`` distinct integers from each row's ranges, in an order set by its seed."""
    range_ends = np.cumsum(as_numpy(sizes.flatten()))
    range_offsets = np.concatenate([[0], range_ends])
    row_offsets = range_offsets[
        np.concatenate([[0], np.cumsum(as_numpy(sizes.value_lengths()))])
    ]
    totals = np.diff(row_offsets)
    steps = np.arange(min(n, totals.max(initial=0)))[:, None]
    # Each step draws an index among the remaining values, then shifts it past earlier draws.
    draws = _generate_random_numbers(as_numpy(seeds), steps) % np.maximum(
        totals - steps, 1
    )
    for step in reversed(range(len(steps))):
        draws[step + 1 :] += draws[step + 1 :] >= draws[step]
    positions = (row_offsets[:-1] + draws).T[(steps < totals).T]
    range_idx = np.searchsorted(range_ends, positions, side="right")
    samples = (
        as_numpy(starts.flatten())[range_idx] + positions - range_offsets[range_idx]
    )
    return as_list_array(samples, np.minimum(totals, n))


def _generate_random_numbers(seeds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Generate a SplitMix64 value in [0, 2^63) for each step and seed."""
    states = seeds.view(np.uint64) + (steps + 1).astype(np.uint64) * SPLITMIX_INCREMENT
    for shift, multiplier in SPLITMIX_ROUNDS:
        states = (states ^ states >> shift) * multiplier
    return (states >> np.uint64(1)).view(np.int64)
