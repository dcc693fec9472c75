"""Cross-validation of many single-feature trees using shared passes over the data.

A single-feature tree is fully determined by one histogram, so one pass fits the trees for all
features and folds, and a second pass evaluates them.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.evaluation import Evaluator, RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame

from placewise.models.packing import BitPacking
from placewise.models.trees import (
    EDGE_SAMPLE_ROWS,
    TreeParams,
    compute_bin_edges,
    to_bins,
    grow_tree,
    find_leaf_indices,
)
from placewise.operators.blocks import reduce_table


def can_share_passes(
    estimator: Estimator, evaluator: Evaluator, subsets: Sequence[Sequence[str]]
) -> bool:
    """Return whether the models are unweighted single-feature trees evaluated by MAE."""
    return (
        isinstance(estimator, DecisionTreeRegressor)
        and isinstance(evaluator, RegressionEvaluator)
        and {len(subset) for subset in subsets} == {1}
        and (evaluator.getMetricName(), evaluator.getLabelCol())
        == ("mae", estimator.getLabelCol())
        and not (estimator.isSet("weightCol") or evaluator.isSet("weightCol"))
        and estimator.getMinInfoGain() == estimator.getMinWeightFractionPerNode() == 0
    )


def cross_validated_errors(
    df: DataFrame,
    features: Sequence[str],
    estimator: DecisionTreeRegressor,
    num_folds: int,
) -> np.ndarray:
    """Return the MAE of each feature's tree on the held-out ``fold``, averaged across folds."""
    input_df = df.select("fold", estimator.getLabelCol(), *features)
    max_bins = estimator.getMaxBins()
    fold_sizes = dict(input_df.groupBy("fold").count().collect())
    if set(fold_sizes) != set(range(num_folds)):
        raise ValueError(f"the rows must fill exactly the folds 0 to {num_folds - 1}")

    def compute_training_edges(fold: int) -> list[np.ndarray]:
        fraction = max(max_bins**2, EDGE_SAMPLE_ROWS) / (
            sum(fold_sizes.values()) - fold_sizes[fold]
        )
        sample = (
            input_df.where(input_df.fold != fold)
            .sample(min(fraction, 1.0), estimator.getSeed())
            .toArrow()
        )
        return [
            compute_bin_edges(column.to_numpy().astype(float), max_bins)
            for column in sample.columns[2:]
        ]

    edges = [compute_training_edges(fold) for fold in range(num_folds)]
    shape = (num_folds, len(features), 2, max_bins)

    def compute_histograms(block: np.ndarray) -> np.ndarray:
        if not np.isfinite(block).all():
            raise ValueError("features and labels must not be missing or infinite")
        bin_stats = np.empty(shape)
        for fold in range(num_folds):
            _, label, *feature_values = block.T.compress(block[:, 0] != fold, axis=1)
            for feature, bins in enumerate(to_bins(feature_values, edges[fold])):
                bin_stats[fold, feature] = [
                    np.bincount(bins, weights, max_bins) for weights in (None, label)
                ]
        return bin_stats

    params = TreeParams(
        estimator.getMaxDepth(),
        estimator.getMinInstancesPerNode(),
        1,
        estimator.getSeed(),
    )
    histograms = reduce_table(input_df, compute_histograms, np.add, np.zeros(shape))
    predictions = np.array(
        [
            [_predict_per_bin(stats, params) for stats in fold_stats]
            for fold_stats in histograms
        ]
    )

    def compute_errors(block: np.ndarray) -> np.ndarray:
        errors = np.empty(shape[:2])
        for fold in range(num_folds):
            _, label, *feature_values = block.T.compress(block[:, 0] == fold, axis=1)
            predicted = np.take_along_axis(
                predictions[fold], to_bins(feature_values, edges[fold]), axis=1
            )
            errors[fold] = np.abs(predicted - label).sum(axis=1) / fold_sizes[fold]
        return errors

    return reduce_table(input_df, compute_errors, np.add, np.zeros(shape[:2])).mean(
        axis=0
    )


def _predict_per_bin(bin_stats: np.ndarray, params: TreeParams) -> np.ndarray:
    """Fit a tree to per-bin row counts and label sums, and return its prediction for each bin."""
    histogram = bin_stats[0] + 1j * bin_stats[1]
    packing = BitPacking([bin_stats.shape[1]])
    bins = packing.pack(np.arange(packing.width)[None])

    def build_histograms(tree: np.ndarray, leaf_indices: np.ndarray) -> np.ndarray:
        return histogram * (
            find_leaf_indices(tree, bins, packing) == leaf_indices[:, None, None]
        )

    tree = grow_tree(1, params, build_histograms)[0]
    return (tree["total"] / tree["count"])[find_leaf_indices(tree, bins, packing)]
