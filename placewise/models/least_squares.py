"""Linear regression on any feature subset, from a single pass over the data.

The means and co-moments of the features and label are sufficient statistics for every least-squares
fit and its error. Spark aggregates them, per fold if needed; the remaining work scales only with
the number of features.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from placewise.models.selection import Scorer
from placewise.operators.blocks import reduce_table
from placewise.operators.moments import (
    COUNT,
    HIGH,
    LOW,
    MEAN,
    PRODUCTS,
    block_moments,
    merge_moments,
    empty_moments,
    require_complete,
    compute_moments,
)

# Directions with less than this fraction of the largest variance are treated as exactly collinear.
COLLINEARITY_TOLERANCE = 1e-12
# Keeps cross-validation solvable with collinear features, with negligible effect on the fit.
RIDGE_PENALTY = 1e-6


def _standardise_moments(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the correlation matrix and its scaling factors. Both are zero for constant columns."""
    has_variance = moments[LOW].diagonal() < moments[HIGH].diagonal()
    factors = has_variance / np.sqrt(
        np.where(has_variance, moments[PRODUCTS].diagonal(), 1)
    )
    return moments[PRODUCTS] * np.outer(factors, factors), factors


class LeastSquares(Scorer):
    """Ordinary least squares with an intercept, scored by R-squared. Requires complete rows."""

    def __init__(self, rows: DataFrame, features: Sequence[str], label: str):
        self._features = list(features)
        self._moments = require_complete(compute_moments(rows.select(*features, label)))
        self._correlations, self._factors = _standardise_moments(self._moments)

    def score(self, subsets):
        return [self._solve(subset) @ self._correlations[:-1, -1] for subset in subsets]

    def scaled_coefficients(self) -> dict[str, float]:
        """Return the coefficients of a fit on all features, with inputs min-max scaled to [0, 1]."""
        ranges = (self._moments[HIGH] - self._moments[LOW]).diagonal().clip(min=0)
        label_scale = np.sqrt(self._moments[PRODUCTS, -1, -1])
        weights = (
            self._solve(self._features) * (self._factors * ranges)[:-1] * label_scale
        )
        return dict(zip(self._features, weights.tolist()))

    def _solve(self, subset: Sequence[str]) -> np.ndarray:
        indices = [self._features.index(name) for name in subset]
        feature_corr = self._correlations[np.ix_(indices, indices)]
        label_corr = self._correlations[indices, -1]
        weights = np.zeros(len(self._features))
        weights[indices] = np.linalg.lstsq(
            feature_corr, label_corr, rcond=COLLINEARITY_TOLERANCE
        )[0]
        return weights


class CrossValidatedLeastSquares(Scorer):
    """Out-of-fold R-squared of linear regression. Requires complete rows with a ``fold`` column."""

    def __init__(
        self, rows: DataFrame, features: Sequence[str], label: str, folds: int
    ):
        def compute_fold_moments(block: np.ndarray) -> np.ndarray:
            return np.array(
                [block_moments(block[block[:, 0] == k, 1:]) for k in range(folds)]
            )

        def merge_fold_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.array(list(map(merge_moments, left, right)))

        self._features = list(features)
        df = rows.select("fold", *features, label)
        zero_value = np.array([empty_moments(len(features) + 1)] * folds)
        fold_moments = list(
            reduce_table(df, compute_fold_moments, merge_fold_moments, zero_value)
        )
        factors = _standardise_moments(
            require_complete(reduce(merge_moments, fold_moments))
        )[1]
        scale = np.outer(factors, factors)

        # Per fold: the training co-moments, and the test co-moments centred on the training means.
        self._folds = []
        for k, test_moments in enumerate(fold_moments):
            train_moments = reduce(
                merge_moments, fold_moments[:k] + fold_moments[k + 1 :]
            )
            mean_diff = (test_moments[MEAN] - train_moments[MEAN]).diagonal()
            test_comoments = test_moments[PRODUCTS] + test_moments[COUNT] * np.outer(
                mean_diff, mean_diff
            )
            self._folds.append(
                (train_moments[PRODUCTS] * scale, test_comoments * scale)
            )

    def score(self, subsets):
        return [self._r_squared(subset, without_each=False)[0] for subset in subsets]

    def score_without_each(self, features):
        return self._r_squared(features, without_each=True)

    def _r_squared(self, subset: Sequence[str], without_each: bool) -> np.ndarray:
        indices = [self._features.index(name) for name in subset]
        unexplained_variance = 0.0
        for train_comoments, test_comoments in self._folds:
            inverse = np.linalg.inv(
                train_comoments[np.ix_(indices, indices)]
                + RIDGE_PENALTY * np.eye(len(indices))
            )
            weights = (inverse @ train_comoments[indices, -1])[:, None]
            if without_each:
                # Column j is the refit without feature j; all refits reuse the same inverse.
                weights = weights - inverse * (weights.T / inverse.diagonal())
            error_terms = (
                test_comoments[np.ix_(indices, indices)] @ weights
                - 2 * test_comoments[indices, -1][:, None]
            )
            unexplained_variance += test_comoments[-1, -1] + (
                weights * error_terms
            ).sum(axis=0)
        return 1 - unexplained_variance
