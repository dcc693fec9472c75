"""Pairwise column means and co-moments that can be merged exactly across blocks of rows.

The moments of ``d`` columns are stored in an array of shape ``(6, d, d)``. Entry ``[a, b]`` of each
statistic describes column ``a`` over the rows where both ``a`` and ``b`` are non-missing.
"""

import numpy as np
from pyspark.sql import DataFrame

from placewise.operators.blocks import reduce_table

COUNT, MEAN, SQUARES, PRODUCTS, LOW, HIGH = range(6)


def compute_moments(df: DataFrame) -> np.ndarray:
    """Compute the moments of a numeric DataFrame in a single pass, without a shuffle."""
    initial = empty_moments(len(df.columns))
    return reduce_table(df, block_moments, merge_moments, initial)


def require_complete(moments: np.ndarray) -> np.ndarray:
    """Return ``moments``, raising ``ValueError`` unless all column pairs cover the same rows."""
    if np.ptp(moments[COUNT]):
        raise ValueError("some values are missing; drop or fill those rows first")
    return moments


def empty_moments(num_columns: int) -> np.ndarray:
    """Return the moments of an empty dataset."""
    moments = np.zeros((6, num_columns, num_columns))
    moments[LOW], moments[HIGH] = np.inf, -np.inf
    return moments


def block_moments(block: np.ndarray) -> np.ndarray:
    """Compute the moments of a matrix, treating NaN as missing."""
    has_missing = np.isnan(block).any(axis=1)
    if not has_missing.any():
        return _compute_complete_moments(block)
    return merge_moments(
        _compute_complete_moments(block[~has_missing]),
        _compute_pairwise_moments(block[has_missing]),
    )


def merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    merged = first + second
    second_fraction = second[COUNT] / np.maximum(merged[COUNT], 1)
    delta = second[MEAN] - first[MEAN]
    merged[MEAN] = first[MEAN] + delta * second_fraction
    merged[SQUARES] += first[COUNT] * second_fraction * delta * delta
    merged[PRODUCTS] += first[COUNT] * second_fraction * (delta * delta.T)
    merged[LOW] = np.minimum(first[LOW], second[LOW])
    merged[HIGH] = np.maximum(first[HIGH], second[HIGH])
    return merged


def _compute_complete_moments(block: np.ndarray) -> np.ndarray:
    moments = empty_moments(block.shape[1])
    if len(block):
        means = block.mean(axis=0)
        deviations = block - means
        moments[COUNT] = len(block)
        moments[MEAN] = means[:, None]
        moments[PRODUCTS] = deviations.T @ deviations
        moments[SQUARES] = moments[PRODUCTS].diagonal()[:, None]
        moments[LOW], moments[HIGH] = (
            block.min(axis=0)[:, None],
            block.max(axis=0)[:, None],
        )
    return moments


def _compute_pairwise_moments(block: np.ndarray) -> np.ndarray:
    moments = empty_moments(block.shape[1])
    is_present = ~np.isnan(block)
    weights = is_present.astype(np.float64)
    moments[COUNT] = weights.T @ weights
    moments[MEAN] = (
        np.where(is_present, block, 0).T @ weights / np.maximum(moments[COUNT], 1)
    )
    for b in range(block.shape[1]):
        rows = block[is_present[:, b]]
        deviations = rows - moments[MEAN, :, b]
        moments[SQUARES, :, b] = np.nansum(deviations**2, axis=0)
        moments[PRODUCTS, :, b] = np.nansum(
            deviations * (rows[:, [b]] - moments[MEAN, b]), axis=0
        )
        moments[LOW, :, b] = np.fmin.reduce(rows, initial=np.inf)
        moments[HIGH, :, b] = np.fmax.reduce(rows, initial=-np.inf)
    return moments
