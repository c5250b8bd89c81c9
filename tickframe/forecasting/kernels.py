"""NumPy kernels that the models run on one segment or one batch of windows.

Time is the first axis. Operations are vectorised over the other axes (parameters or windows).
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np


def recursive_filter(
    values: np.ndarray, thetas: Sequence[np.ndarray], n_initial: int = 1
) -> np.ndarray:
    """Compute ``u[t] = values[t] - thetas[0]*u[t-1] - ...`` along axis 0; other axes broadcast.

    The first ``n_initial`` values are left unchanged, so a recursion can resume from prior state.
    """
    filtered = values + np.zeros_like(thetas[0])
    for t in range(n_initial, len(filtered)):
        for lag, theta in enumerate(thetas[:t], start=1):
            filtered[t] -= theta * filtered[t - lag]
    return filtered


def with_lags(values: np.ndarray, n_lags: int) -> list[np.ndarray]:
    """Return ``values`` and its first ``n_lags`` lags along axis 0, zero-padded at the start."""
    padded = np.concatenate([np.zeros((n_lags, *values.shape[1:])), values])
    return [padded[n_lags - lag : len(padded) - lag] for lag in range(n_lags + 1)]


def cross_products(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return Gram matrices: the pairwise products of ``columns``, summed over axis 0."""
    gram = np.empty((*columns[0].shape[1:], len(columns), len(columns)))
    for i, j in combinations_with_replacement(range(len(columns)), 2):
        gram[..., i, j] = gram[..., j, i] = np.einsum(
            "t...,t...->...", columns[i], columns[j]
        )
    return gram


def solve_least_squares(gram: np.ndarray) -> np.ndarray:
    """Regress the first column on the others, given their Gram matrices.

    All-zero columns get a coefficient of 0.
    """
    normal_matrix = gram[..., 1:, 1:]
    diagonal = np.diagonal(normal_matrix, axis1=-2, axis2=-1)
    ridge = np.where(diagonal > 0, 1e-13 * diagonal, 1.0)[..., None] * np.eye(
        diagonal.shape[-1]
    )
    return np.linalg.solve(normal_matrix + ridge, gram[..., 1:, :1])[..., 0]


def squared_error(gram: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Compute the residual sum of squares for ``coefficients`` from the Gram matrices."""
    weights = np.insert(-coefficients, 0, 1.0, axis=-1)
    return np.einsum("...i,...ij,...j->...", weights, gram, weights)
