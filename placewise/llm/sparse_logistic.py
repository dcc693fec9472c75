"""Logistic regression on a small sparse matrix, for the repeated fits in a classifier chain."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from placewise.llm.labelled import sigmoid

NEWTON_STEPS, SOLVER_STEPS = 25, 20
TOLERANCE = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``X.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a copy of the matrix with ``values`` appended as the last column."""
        n_rows, n_cols = self.shape
        return SparseRows(
            np.r_[self.rows, np.arange(n_rows)],
            np.r_[self.columns, np.full(n_rows, n_cols)],
            np.r_[self.values, values],
            (n_rows, n_cols + 1),
        )


def fit_logistic(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized weights with the damped Newton method, ignoring rows with a NaN label."""
    has_label = ~np.isnan(labels)
    is_positive = labels > 0

    def compute_loss(weights: np.ndarray) -> float:
        neg_margins = np.where(is_positive, -1, 1) * features.times(weights)
        return (
            np.logaddexp(0, neg_margins[has_label]).sum()
            + penalty * (weights @ weights) / 2
        )

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(features.times(weights))
        hess = has_label * probs * (1 - probs)
        return _solve(
            lambda v: features.transposed_times(hess * features.times(v)) + penalty * v,
            features.transposed_times(has_label * (is_positive - probs))
            - penalty * weights,
        )

    weights = np.zeros(features.shape[1])
    prev_loss = compute_loss(weights)
    for _ in range(NEWTON_STEPS):
        step = compute_newton_step(weights)
        while (new_loss := compute_loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss <= TOLERANCE * new_loss:
            break
        prev_loss = new_loss
    return weights


def _solve(matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` with the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(SOLVER_STEPS):
        if (residual_norm_sq := residual @ residual) <= TOLERANCE * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
