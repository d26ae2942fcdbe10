"""Utilities for processing batches of texts as flat arrays of code points."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
BYTES_PER_BATCH = 2**18
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class NormalizedTexts(NamedTuple):
    """Texts normalized to lowercase words, each followed by one space.

    Text ``i`` is ``symbols[bounds[i]:bounds[i + 1]]``. The symbol at position ``p`` maps to code
    point offset ``origins[p] - starts[i]`` in the original text.
    """

    symbols: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    starts: np.ndarray


def normalize_texts(texts: list[str], categories: str = "LMN") -> NormalizedTexts:
    """Normalize case, whitespace and punctuation. Words are runs of the given Unicode categories."""
    code_points = np.frombuffer(
        " ".join([*texts, ""]).encode("utf-32-le"), np.int32
    ).astype(np.intp)
    counts = np.bincount(code_points)
    lookup_table = np.full(len(counts), SPACE, np.int32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = ord(chr(code_point).casefold()[0])
    symbols = lookup_table.take(code_points)
    keep_mask = symbols != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    origins = np.flatnonzero(keep_mask)
    starts = offsets([len(text) + 1 for text in texts])
    return NormalizedTexts(
        symbols.take(origins), np.searchsorted(origins, starts), origins, starts
    )


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive runs of these lengths, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers. The high bits of the result are the best mixed."""
    values = values * GOLDEN_RATIO
    values ^= values >> np.uint64(29)
    values *= GOLDEN_RATIO
    return values


def batch_slices_by_size(lengths: np.ndarray | list[int], size: int) -> list[slice]:
    """Return row slices totalling about ``size``. Rows are never split, so a batch may exceed it."""
    batch_starts = np.unique(offsets(lengths)[:-1] // size, return_index=True)[
        1
    ].tolist()
    return [*map(slice, batch_starts, [*batch_starts[1:], len(lengths)])]


def steps(texts: pa.Array, size: int = BYTES_PER_BATCH) -> list[slice]:
    """Return row slices that split the texts into batches of about ``size`` bytes."""
    return batch_slices_by_size(pc.binary_length(texts).to_numpy(), size)
