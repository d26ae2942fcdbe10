"""SimHash fingerprints (Charikar, 2002) and fuzzy blocking keys based on the binary Golay code."""

from itertools import combinations, repeat

import numpy as np
from xxhash import xxh64_intdigest

SEED = 42
SHINGLES_PER_BATCH = 2**15

# The perfect (23, 12, 7) code, generated by x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS = 23
MESSAGE_BITS = 12
CHECK_BITS = 11
CORRECTS = 3
NEARBY_CODEWORDS = 6
# Bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_DISTANCE = 4


def fingerprint(text: str, shingle_words: int) -> int:
    """Return the unsigned 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


class GolayKeys:
    """Generates blocking keys so that fingerprints within ``max_distance`` bits share at least one.

    Two bit strings that differ in at most two bits are both within one bit of a third. Decoding
    each string and all its one-bit neighbours therefore yields a common codeword. Because the code
    is perfect, those 24 decodings produce only one or six distinct codewords.

    With up to four bit errors across three segments, some pair of segments contains at most two.
    Each pair is therefore keyed by its nearby codewords, which gives at most 11 keys because only
    one bit of the pair is flipped at a time. With up to two errors, one segment is also unchanged
    and is included in the key, extending it from 24 bits to 45.
    """

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
        self._third_is_intact = max_distance < len(SEGMENTS)
        flips = 1 << np.arange(WORD_BITS)
        errors = np.array(
            [sum(e) for n in range(CORRECTS + 1) for e in combinations(flips, n)]
        )
        error_by_syndrome = errors[np.argsort(_compute_syndromes(errors))]
        flips = np.append(flips, 0)
        xor_masks = (
            flips
            ^ error_by_syndrome[
                np.arange(len(errors))[:, None] ^ _compute_syndromes(flips)
            ]
        )
        # XOR masks, indexed by syndrome, that map a word to its nearest and nearby codewords.
        self._own = error_by_syndrome[:, None]
        self._nearby = np.array(
            [np.resize(np.unique(row), NEARBY_CODEWORDS) for row in xor_masks]
        )

    def of(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint's distinct keys in one flat array, and the key count for each."""
        segments = [
            (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
        ]
        nearest, nearby = (
            [
                (segment[:, None] ^ xor_masks[_compute_syndromes(segment)])
                >> CHECK_BITS
                for segment in segments
            ]
            for xor_masks in (self._own, self._nearby)
        )
        keys = []
        for third, (left, right) in enumerate([(1, 2), (0, 2), (0, 1)]):
            exact_segment = segments[third][:, None] * self._third_is_intact
            prefix = (exact_segment * len(SEGMENTS) + third) << 2 * MESSAGE_BITS
            keys.append(prefix | nearby[left] << MESSAGE_BITS | nearest[right])
            keys.append(prefix | nearest[left] << MESSAGE_BITS | nearby[right])
        keys = np.sort(np.hstack(keys), axis=1)
        is_distinct = np.diff(keys, axis=1, prepend=-1) > 0
        return keys[is_distinct], is_distinct.sum(axis=1)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word after division by the generator polynomial."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            GOLAY_GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words
