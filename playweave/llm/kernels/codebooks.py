"""Exact nearest-centroid search for product quantization of integer vectors."""

import numpy as np

ROWS_PER_BATCH = 2**12
MAX_EXACT_FLOAT64_INT = 2**53


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each subvector's nearest codebook entry and the squared distance to it.

    Ties resolve to the lowest index.
    """
    max_abs = int(max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)))
    # Matrix multiplication is much faster in float64 than int64, and exact for sums below 2**53.
    dtype = (
        np.float64
        if 3 * parts.shape[1] * max_abs**2 < MAX_EXACT_FLOAT64_INT
        else np.int64
    )
    scaled_entries = -2 * entries.T.astype(dtype)
    sq_norms = (entries**2).sum(axis=1).astype(dtype)
    indices = np.zeros(len(parts), np.int32)
    for start in range(0, len(parts), ROWS_PER_BATCH):
        batch = slice(start, start + ROWS_PER_BATCH)
        indices[batch] = (
            parts[batch].astype(dtype) @ scaled_entries + sq_norms
        ).argmin(axis=1)
    return indices, ((parts - entries[indices]) ** 2).sum(axis=1)


def assign(
    subspaces: np.ndarray, parts: np.ndarray, codebooks: np.ndarray
) -> np.ndarray:
    """Assign each subvector to the nearest entry in its subspace's codebook."""
    indices = np.zeros(len(parts), np.int32)
    for subspace in np.unique(subspaces):
        mask = subspaces == subspace
        indices[mask] = nearest(parts[mask], codebooks[subspace])[0]
    return indices


def encode(
    vectors: np.ndarray, codebooks: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Return each vector's code (one byte per subspace) and its total squared error."""
    results = map(nearest, np.hsplit(vectors, len(codebooks)), codebooks)
    indices, errors = (np.stack(columns, axis=1) for columns in zip(*results))
    return [code.tobytes() for code in indices.astype(np.uint8)], errors.sum(axis=1)
