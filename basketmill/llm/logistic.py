"""L2-regularised logistic regression on a sparse matrix of bounded size."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Return a matrix of the same shape with entries outside ``mask`` set to zero."""
        return SparseRows(*(array[mask] for array in self[:3]), self.shape)

    def with_column(self, values: np.ndarray) -> "SparseRows":
        n_rows, n_columns = self.shape
        return SparseRows(
            np.concatenate([self.rows, np.arange(n_rows)]),
            np.concatenate([self.columns, np.full(n_rows, n_columns)]),
            np.concatenate([self.values, values]),
            (n_rows, n_columns + 1),
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: SparseRows, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimise log loss plus ``penalty / 2`` times their squared L2 norm.

    Uses Newton-CG with a backtracking line search that halves the step while the loss increases.
    """

    def compute_loss(weights: np.ndarray) -> float:
        margins = features.times(weights)
        sample_losses = np.logaddexp(0, margins) - labels * margins
        return sample_weights @ sample_losses + penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(sample_weights * (probabilities - labels))
            + penalty * weights
        )
        curvature = sample_weights * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: features.transposed_times(curvature * features.times(v))
            + penalty * v,
            gradient,
        )
        previous_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > previous_loss:
            step /= 2
        weights -= step
        if previous_loss - new_loss <= 1e-6 * previous_loss:
            return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for ``x`` to a relative residual of a few percent."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    while (residual_norm_sq := residual @ residual) > 1e-3 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
