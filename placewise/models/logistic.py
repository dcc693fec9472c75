"""Cross-validated accuracy of many logistic regressions, trained in shared passes over the data.

Reducing 24 features to five compares 285 subsets on five folds. Fitting those 1,425 models
separately would take tens of thousands of Spark jobs. Instead, one job aggregates the gradients and
Hessians of all models in a selection step, and Newton's method, warm-started from the previous
step, converges in a few jobs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from placewise.models.selection import Scorer
from placewise.operators import moments
from placewise.operators.blocks import to_matrix_blocks, reduce_blocks
from placewise.operators.moments import COUNT, HIGH, LOW, MEAN, SQUARES

# The usual unit L2 penalty on standardised weights; the intercept penalty only keeps it finite.
WEIGHT_PENALTY, INTERCEPT_PENALTY = 1.0, 1e-6
RELATIVE_TOLERANCE = 1e-9
MAX_PASSES = 100
# Beyond this margin, a misclassified row's loss equals the margin and the odds could overflow.
MAX_MARGIN = 200.0
# Small chunks keep the intermediate values of all models in the CPU cache.
ROWS_PER_CHUNK = 512


def _compute_block_stats(
    weights: np.ndarray, held_out: np.ndarray, used: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Return a row per model: held-out correct count, then training loss, gradient and Hessian.

    A block's columns are the fold, the label and the inputs. Only ``used`` inputs are aggregated.
    """
    triu_rows, triu_cols = np.triu_indices(len(used))
    stat_indices = np.flatnonzero(
        np.r_[False, True, used, used[triu_rows] & used[triu_cols]]
    )
    stats = np.zeros((len(weights), 2 + len(used) + len(triu_rows)))
    weights = weights[:, used]
    for fold in np.unique(block[:, 0]):
        fold_rows, is_held_out = block[block[:, 0] == fold], held_out == fold
        target = fold_rows[:, 1]
        inputs = fold_rows[:, 2:][:, used].T.copy()
        stats[is_held_out, 0] += ((weights[is_held_out] @ inputs > 0) == target).sum(
            axis=1
        )
        # Negate the inputs of class 0 so that every row can be treated as class 1.
        signed_inputs, train_weights = inputs * (2 * target - 1), weights[~is_held_out]
        chunks = (
            signed_inputs[:, i : i + ROWS_PER_CHUNK]
            for i in range(0, len(fold_rows), ROWS_PER_CHUNK)
        )
        newton_terms = zip(
            *(_compute_newton_terms(train_weights, chunk) for chunk in chunks)
        )
        stats[np.ix_(~is_held_out, stat_indices)] += np.column_stack(
            list(map(sum, newton_terms))
        )
    return stats


def _compute_newton_terms(
    weights: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each model's loss, gradient and Hessian on class 1 examples, given one per column."""
    neg_margins = -weights @ inputs
    clipped = np.minimum(neg_margins, MAX_MARGIN)
    odds = np.exp(clipped)
    loss = np.log1p(odds).sum(axis=1) + (neg_margins - clipped).sum(axis=1)
    p_correct = 1 / (1 + odds)
    p_incorrect = odds * p_correct
    products = np.concatenate([inputs[i:] * inputs[i] for i in range(len(inputs))])
    return loss, -(p_incorrect @ inputs.T), (p_incorrect * p_correct) @ products.T


@dataclass
class _NewtonState:
    """Newton solver state for one feature subset on one fold."""

    used: list[int]
    fold: int
    weights: np.ndarray
    loss: float = np.inf
    step: np.ndarray | None = None
    inverse_hessian: np.ndarray | None = None
    hits: int | None = None

    def advance(self, stats: np.ndarray) -> None:
        """Take a Newton step, halve the last one if it overshot, or set ``hits`` on convergence."""
        size = len(self.weights)
        weights = self.weights[self.used]
        penalty = np.where(np.array(self.used) == 0, INTERCEPT_PENALTY, WEIGHT_PENALTY)
        loss = stats[1] + penalty @ weights**2 / 2
        if loss > self.loss * (1 + RELATIVE_TOLERANCE):
            self.step /= 2
            self.weights[self.used] -= self.step
            return
        hessian = np.zeros((size, size))
        hessian[np.triu_indices(size)] = hessian.T[np.triu_indices(size)] = stats[
            2 + size :
        ]
        gradient = stats[2 : 2 + size][self.used] + penalty * weights
        hessian = hessian[np.ix_(self.used, self.used)] + np.diag(penalty)
        self.inverse_hessian = np.linalg.inv(hessian)
        self.loss, self.step = loss, -self.inverse_hessian @ gradient
        if -gradient @ self.step <= RELATIVE_TOLERANCE * max(loss, 1):
            self.hits = int(stats[0])
        else:
            self.weights[self.used] += self.step

    def restricted_to(self, used: list[int]) -> tuple[float, np.ndarray]:
        """Estimate the loss increase and optimal weights with all but ``used`` fixed at zero."""
        dropped = [i for i, column in enumerate(self.used) if column not in used]
        dropped_weights = self.weights[self.used][dropped]
        lagrange_multipliers = np.linalg.solve(
            self.inverse_hessian[np.ix_(dropped, dropped)], dropped_weights
        )
        weights = self.weights.copy()
        weights[self.used] -= self.inverse_hessian[:, dropped] @ lagrange_multipliers
        return dropped_weights @ lagrange_multipliers, np.where(
            np.isin(np.arange(len(weights)), used), weights, 0
        )


class CrossValidatedLogistic(Scorer):
    """Out-of-fold accuracy. Requires complete rows with a ``fold`` column and a 0/1 ``label``.

    Use it as a context manager: it caches the standardised rows on first use.
    """

    def __init__(
        self, rows: DataFrame, features: Sequence[str], label: str, folds: int
    ):
        self._rows = rows.select("fold", label, *features)
        self._features = list(features)
        self._folds = folds
        self._solved: list[_NewtonState] = []

    def __enter__(self) -> "CrossValidatedLogistic":
        return self

    def __exit__(self, *_) -> None:
        if "_blocks" in vars(self):
            self._blocks.unpersist()

    def score(self, subsets):
        states = [
            self._start(subset, fold)
            for subset in subsets
            for fold in range(self._folds)
        ]
        size = len(self._features) + 1
        for _ in range(MAX_PASSES):
            if not (pending := [state for state in states if state.hits is None]):
                break
            compute_stats = partial(
                _compute_block_stats,
                np.array([state.weights for state in pending]),
                np.array([state.fold for state in pending]),
                np.isin(
                    np.arange(size), np.concatenate([state.used for state in pending])
                ),
            )
            zero_value = np.zeros((len(pending), 2 + size + size * (size + 1) // 2))
            for state, stats in zip(
                pending, reduce_blocks(self._blocks, compute_stats, np.add, zero_value)
            ):
                state.advance(stats)
        else:
            raise RuntimeError(
                f"logistic regression did not converge in {MAX_PASSES} passes"
            )
        self._solved = states
        correct_counts = np.array([state.hits for state in states]).reshape(
            len(subsets), self._folds
        )
        return correct_counts.sum(axis=1) / max(self._moments[COUNT, 0, 0], 1)

    def _start(self, subset: Sequence[str], fold: int) -> _NewtonState:
        indices = [0, *(self._features.index(name) + 1 for name in subset)]
        warm_starts = [
            state.restricted_to(indices)
            for state in self._solved
            if state.fold == fold and set(indices) <= set(state.used)
        ]
        cold_start = (0.0, np.zeros(len(self._features) + 1))
        return _NewtonState(
            indices,
            fold,
            min(warm_starts, key=lambda start: start[0], default=cold_start)[1],
        )

    @cached_property
    def _moments(self) -> np.ndarray:
        return moments.require_complete(moments.compute_moments(self._rows))

    @cached_property
    def _blocks(self) -> RDD:
        count, mean, sum_squares, low, high = (
            self._moments[stat].diagonal()[2:]
            for stat in (COUNT, MEAN, SQUARES, LOW, HIGH)
        )
        stddev = np.where(
            low < high, np.sqrt(sum_squares / np.maximum(count, 1)), np.inf
        )

        def standardise(block: np.ndarray) -> np.ndarray:
            intercept = np.ones((len(block), 1))
            return np.hstack([block[:, :2], intercept, (block[:, 2:] - mean) / stddev])

        return (
            to_matrix_blocks(self._rows)
            .map(standardise)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
