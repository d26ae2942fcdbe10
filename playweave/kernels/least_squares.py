"""The least-squares step of implicit-feedback ALS, batched over many ids."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from playweave.kernels.arrays import as_matrix

BLOCK_PIVOTS = 10
MAX_PIVOTS = 100_000
TOLERANCE = 1e-10


def partial_gram(batches: Iterable[pa.RecordBatch], width: int) -> pa.RecordBatch:
    """Compute one partition's partial Gram matrix, returning one row per element."""
    gram = np.zeros((width, width))
    for batch in batches:
        vectors = as_matrix(batch["vector"])
        gram += vectors.T @ vectors
    return pa.record_batch({"place": np.arange(gram.size), "total": gram.ravel()})


def partial_systems(
    neighbor_vectors: np.ndarray,
    ratings: np.ndarray,
    alpha: float,
    regularization: float,
) -> np.ndarray:
    """Build each id's normal equations without the Gram term; the last row is the right-hand side.

    ``neighbor_vectors`` has shape (ids, ratings per id, width) and is aligned with ``ratings``.
    Systems built from disjoint subsets of an id's ratings sum to the system for all of them.
    """
    _, num_ratings, width = neighbor_vectors.shape
    extra_weights = alpha * ratings[:, None, :]
    matrices = (neighbor_vectors.mT * extra_weights) @ neighbor_vectors
    matrices += num_ratings * regularization * np.eye(width)
    return np.concatenate([matrices, (1 + extra_weights) @ neighbor_vectors], axis=1)


class LeastSquaresSolver:
    """Solves for user or item factors, given the Gram matrix of the opposite side's factors."""

    def __init__(
        self, gram: np.ndarray, alpha: float, regularization: float, nonnegative: bool
    ):
        self.gram = gram
        self.alpha = alpha
        self.regularization = regularization
        self.nonnegative = nonnegative
        self.spreads, self.axes = np.linalg.eigh(gram)

    def vectors(self, neighbor_vectors: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        _, num_ratings, width = neighbor_vectors.shape
        if self.nonnegative or num_ratings >= width or not self.regularization:
            return self.solve(
                partial_systems(
                    neighbor_vectors, ratings, self.alpha, self.regularization
                )
            )
        # In the Gram matrix's eigenbasis, the Woodbury identity leaves only one unknown per rating.
        rotated = (neighbor_vectors.reshape(-1, width) @ self.axes).reshape(
            neighbor_vectors.shape
        )
        scaled = rotated / (
            np.maximum(self.spreads, 0) + num_ratings * self.regularization
        )
        extra_weights = self.alpha * ratings[:, :, None]
        reduced_matrices = np.eye(num_ratings) + extra_weights * (scaled @ rotated.mT)
        coefficients = np.linalg.solve(reduced_matrices, 1 + extra_weights)
        return (coefficients.mT @ scaled)[:, 0] @ self.axes.T

    def solve(self, systems: np.ndarray) -> np.ndarray:
        solver = _solve_nonnegative if self.nonnegative else np.linalg.solve
        return solver(self.gram + systems[:, :-1], systems[:, -1:].mT)[:, :, 0]


def _solve_nonnegative(matrices: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """Solve NNLS by block principal pivoting, falling back to single pivots (Murty's rule)."""
    solutions = np.zeros_like(rights)
    unsolved = np.arange(len(rights))
    is_free = rights > 0
    for iteration in range(MAX_PIVOTS):
        reduced = np.where(is_free & is_free.mT, matrices, np.eye(rights.shape[1]))
        solutions[unsolved] = candidates = np.linalg.solve(reduced, rights * is_free)
        infeasible = (
            np.where(is_free, candidates, matrices @ candidates - rights) < -TOLERANCE
        )
        if iteration >= BLOCK_PIVOTS:
            infeasible &= infeasible.cumsum(axis=1) == 1
        unconverged = infeasible.any(axis=(1, 2))
        if not unconverged.any():
            return np.maximum(solutions, 0)
        unsolved = unsolved[unconverged]
        is_free = (is_free ^ infeasible)[unconverged]
        matrices = matrices[unconverged]
        rights = rights[unconverged]
    raise ArithmeticError(
        "a non-negative system is too ill-conditioned; raise the regularization"
    )
