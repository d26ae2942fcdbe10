"""Line hashing and a minimal perfect hash index for line-level deduplication."""

from collections.abc import Iterable
from itertools import compress
from typing import NamedTuple, Self

import numpy as np
from xxhash import xxh3_128_digest

from playweave.llm.kernels.text import offsets, hash_uint64

BITS_PER_KEY = 2
WORD_BITS = 64
MAX_BYTES_PER_CHAR = 4
# Name and dtype of each array in a shard.
SHARD_ARRAY_DTYPES = {
    "words": "<u8",
    "levels": "<i8",
    "fingerprints": "<i8",
    "counts": "<u4",
    "keepers": "<i8",
}


class LineKeys(NamedTuple):
    """The row index, line number and both halves of the 128-bit key hash for each line."""

    rows: np.ndarray
    numbers: np.ndarray
    high: np.ndarray
    low: np.ndarray


def compute_line_keys(texts: list[bytes], min_chars: int) -> LineKeys:
    """Hash lines that have at least ``min_chars`` code points after stripping ASCII whitespace."""
    rows, line_numbers, digests = [], [], []
    for row, text in enumerate(texts):
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            is_long = len(key) >= MAX_BYTES_PER_CHAR * min_chars
            if is_long or len(key.decode(errors="replace")) >= min_chars:
                rows.append(row)
                line_numbers.append(line_number)
                digests.append(xxh3_128_digest(key))
    hash_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy()
    return LineKeys(
        np.array(rows, np.intp), np.array(line_numbers, np.int32), *hash_halves
    )


def remove_lines(text: bytes, line_numbers: Iterable[int]) -> bytes:
    lines = text.split(b"\n")
    keep_mask = np.ones(len(lines), bool)
    keep_mask[line_numbers] = False
    return b"\n".join(compress(lines, keep_mask))


class LineShard:
    """A minimal perfect hash (Limasset et al., 2017) with three value arrays indexed by slot.

    Each level is a bit array. Keys that don't collide set their bit, and colliding keys fall
    through to the next level. A key's slot is its rank: the number of set bits before its own. An
    unindexed key may also map to a slot, but fails the fingerprint check. ``levels`` holds the word
    offset of each level.
    """

    def __init__(self, **buffers: bytes):
        arrays = (
            np.frombuffer(buffers[name], dtype)
            for name, dtype in SHARD_ARRAY_DTYPES.items()
        )
        self.words, self.levels, self.fingerprints, self.counts, self.keepers = arrays
        self._ranks = offsets(np.bitwise_count(self.words))

    @classmethod
    def build(
        cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray, keepers: np.ndarray
    ) -> Self:
        """Build a shard from distinct hashes. Counts saturate at the uint32 maximum."""
        pending = np.arange(len(high))
        levels = []
        assigned = []
        while len(pending):
            num_bits = -(-BITS_PER_KEY * len(pending) // WORD_BITS) * WORD_BITS
            bit_idx = _bits(high[pending], low[pending], len(levels), num_bits)
            is_set = np.bincount(bit_idx, minlength=num_bits) == 1
            is_unique = is_set[bit_idx]
            levels.append(np.packbits(is_set, bitorder="little").view("<u8"))
            assigned.append(pending[is_unique][np.argsort(bit_idx[is_unique])])
            pending = pending[~is_unique]
        order = np.concatenate(assigned)
        values = low[order], np.minimum(counts[order], 2**32 - 1), keepers[order]
        arrays = zip(
            SHARD_ARRAY_DTYPES,
            (np.concatenate(levels), offsets([*map(len, levels)]), *values),
        )
        return cls(
            **{
                name: array.astype(SHARD_ARRAY_DTYPES[name]).tobytes()
                for name, array in arrays
            }
        )

    def packed(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in SHARD_ARRAY_DTYPES}

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each hash, or -1 if it is not in the index."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, num_words in enumerate(np.diff(self.levels)):
            bit_idx = _bits(high[pending], low[pending], level, num_words * WORD_BITS)
            word_idx = self.levels[level] + bit_idx // WORD_BITS
            shifts = bit_idx % WORD_BITS
            shifted = self.words[word_idx] >> shifts.astype(np.uint64)
            is_set = (shifted & np.uint64(1)).astype(bool)
            slots[pending[is_set]] = (
                self._ranks[word_idx + 1] - np.bitwise_count(shifted)
            )[is_set]
            pending = pending[~is_set]
        return np.where(self.fingerprints[slots] == low, slots, -1)

    def is_surplus(
        self, high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag lines that occur in at least ``min_documents`` documents and are kept elsewhere."""
        slots = self.slots(high, low)
        is_common = (slots >= 0) & (self.counts[slots] >= min_documents)
        return is_common & (self.keepers[slots] != doc_ids)


def _bits(high: np.ndarray, low: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = hash_uint64(
        hash_uint64(high.view(np.uint64) + np.uint64(level)) ^ low.view(np.uint64)
    )
    return (hashes >> np.uint64(24)).astype(np.int64) % num_bits
