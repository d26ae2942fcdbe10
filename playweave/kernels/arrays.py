"""Conversions between Arrow columns and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCORE_SCALE = 1e9
CELLS_PER_TILE = 2**19
MIN_ROWS_PER_TILE = 32


def as_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    values = as_numpy(pc.list_flatten(vectors)).astype(np.float64, copy=False)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def as_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def as_vector_array(matrix: np.ndarray) -> pa.ListArray:
    return as_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit norm. Zero vectors stay zero, so their cosine similarity is 0."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1.0)


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round to nine decimals, with ties away from zero."""
    return (
        np.sign(scores) * np.floor(np.abs(scores) * SCORE_SCALE + 0.5) / SCORE_SCALE
        + 0.0
    )


def iter_tile_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices that split a ``num_rows`` by ``num_cols`` product into small tiles."""
    rows_per_tile = max(MIN_ROWS_PER_TILE, CELLS_PER_TILE // max(num_cols, 1))
    for start in range(0, num_rows, rows_per_tile):
        yield slice(start, min(start + rows_per_tile, num_rows))
