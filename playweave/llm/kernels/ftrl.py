"""Feature hashing and FTRL-Proximal logistic regression (McMahan et al., 2013)."""

import numpy as np

from playweave.llm.kernels.text import (
    SPACE,
    normalize_texts,
    concat_ranges,
    hash_uint64,
)

FEATURE_BITS = 23
NUM_FEATURES = 1 << FEATURE_BITS
MAX_SKIP = 2
STEM_LENGTHS = range(3, 9)
PRIOR_EXAMPLES = 4


def extract_hashed_features(
    texts: list[str], mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, feature indices and values for each text's words, bigrams and skip-grams.

    Results are sorted by text, then feature. Values are sublinear term frequencies,
    ``log2(1 + count)``. Each word also emits its prefixes as stems, so rare variants of the same
    insult share features. Half of the hash space is reserved for words and stems to avoid
    collisions with the far more numerous word pairs.
    """
    batch = normalize_texts(texts)
    ends = np.flatnonzero(batch.symbols == SPACE) + 1
    lengths = np.diff(ends, prepend=0)
    starts = ends - lengths
    char_keys = concat_ranges(np.zeros_like(lengths), lengths) << 21 | batch.symbols
    prefix_sums = np.insert(np.cumsum(hash_uint64(char_keys.view(np.uint64))), 0, 0)
    words = prefix_sums[ends] - prefix_sums[starts]
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(ends, batch.bounds, "right"))
    )

    keys = [rows << FEATURE_BITS | _hash_to_bucket(words)]
    for stem_length in STEM_LENGTHS:
        has_stem = lengths > stem_length
        stems = (
            prefix_sums[starts[has_stem] + stem_length] - prefix_sums[starts[has_stem]]
        )
        keys.append(rows[has_stem] << FEATURE_BITS | _hash_to_bucket(stems))
    for distance in range(1, MAX_SKIP + 2):
        pairs = (
            hash_uint64(words[:-distance] + np.uint64(distance > 1)) + words[distance:]
        )
        pair_keys = (
            rows[distance:] << FEATURE_BITS | NUM_FEATURES // 2 | _hash_to_bucket(pairs)
        )
        keys.append(pair_keys[rows[:-distance] == rows[distance:]])
    keys = np.concatenate(keys)
    keys = np.sort(keys if mask is None else keys[mask.take(keys % NUM_FEATURES)])
    first_idx = np.flatnonzero(np.diff(keys, prepend=-1))
    return *np.divmod(keys[first_idx], NUM_FEATURES), np.log2(
        1 + np.diff(first_idx, append=len(keys))
    )


def compute_feature_association(
    negatives: np.ndarray, positives: np.ndarray, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each feature's G-statistic and absolute log-odds shift from per-class counts."""
    totals = negatives + positives
    g_statistic = sum(
        2 * count * np.log(np.maximum(count, 1) / (totals * rate))
        for count, rate in ((negatives, 1 - base_rate), (positives, base_rate))
    )
    odds = (positives / base_rate + PRIOR_EXAMPLES) / (
        negatives / (1 - base_rate) + PRIOR_EXAMPLES
    )
    return g_statistic, np.abs(np.log(odds))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Ftrl:
    """Online logistic regression with per-coordinate learning rates and L1-induced sparsity."""

    def __init__(self, size: int, alpha: float, beta: float, l1: float, l2: float):
        self._pulls = np.zeros(size)
        self._squares = np.zeros(size)
        self._alpha = alpha
        self._beta = beta
        self._l1 = l1
        self._l2 = l2

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self._pulls[features]
        denominator = (
            self._beta + np.sqrt(self._squares[features])
        ) / self._alpha + self._l2
        return -np.sign(z) * np.maximum(np.abs(z) - self._l1, 0) / denominator

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        old_sq_sum = self._squares[features]
        gradient = (sigmoid(weights @ values) - label) * values
        new_sq_sum = self._squares[features] = old_sq_sum + gradient**2
        sigma = (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self._alpha
        self._pulls[features] += gradient - sigma * weights


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hash_uint64(hashes) >> np.uint64(64 - FEATURE_BITS + 1)).view(np.int64)
