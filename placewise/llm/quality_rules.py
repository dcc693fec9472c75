"""Quality filtering with two heuristic checks followed by monotonic gradient-boosted trees.

Monotonic constraints make the trees safe to use as rules: regardless of the training labels, more
symbols or more repetition can never increase a document's score.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placewise.llm import text_statistics as stats
from placewise.llm.batches import with_text_metrics
from placewise.llm.labelled import prior_log_odds, sigmoid

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# 1: the score is non-decreasing in the feature. -1: it is non-increasing.
MONOTONE_CONSTRAINTS = {
    "letter_share": 1,
    "capital_share": -1,
    "symbol_share": -1,
    "exclamation_rate": -1,
    "stutter_share": -1,
    "repeat_word_share": -1,
    "duplicate_line_share": -1,
}

MAX_BINS = 64
LEAF_L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.1


@dataclass(frozen=True)
class FlatTrees:
    """Boosted trees stored as arrays indexed by node. Both children of a leaf point to itself."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict probabilities by level-wise traversal, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            go_right = (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, go_right.view(np.uint8)]
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float,
    ) -> "FlatTrees":
        """Fit gradient-boosted trees with logistic loss and histogram-based splits.

        A split on a constrained feature must have child values that satisfy the constraint. Their
        midpoint then bounds all values in both subtrees, so deeper splits preserve monotonicity.
        """
        edges = stats.compute_bin_edges(features, MAX_BINS)
        bins = stats.to_bins(features, edges)
        bias = prior_log_odds(labels)
        log_odds, nodes = np.full(len(labels), bias), []

        def grow_tree(rows: np.ndarray, levels: int, low: float, high: float) -> int:
            probs = sigmoid(log_odds[rows])
            neg_grad = labels[rows] - probs
            hess = probs * (1 - probs)
            split = (
                _find_best_split(bins[rows], neg_grad, hess, constraints, low, high)
                if levels
                else None
            )
            if split is None:
                value = (
                    learning_rate * _fit_leaf(neg_grad.sum(), hess.sum(), low, high)[0]
                )
                log_odds[rows] += value
                nodes.append((0, np.inf, (len(nodes), len(nodes)), value))
            else:
                feature, split_bin, mid = split
                child_bounds = {
                    1: [(low, mid), (mid, high)],
                    -1: [(mid, high), (low, mid)],
                }
                left, right = child_bounds.get(constraints[feature], [(low, high)] * 2)
                go_right = bins[rows, feature] > split_bin
                children = grow_tree(rows[~go_right], levels - 1, *left), grow_tree(
                    rows[go_right], levels - 1, *right
                )
                nodes.append((feature, edges[feature][split_bin], children, 0.0))
            return len(nodes) - 1

        roots = [
            grow_tree(np.arange(len(labels)), depth, -np.inf, np.inf)
            for _ in range(n_trees)
        ]
        return cls(bias, depth, np.array(roots), *map(np.array, zip(*nodes)))


def _fit_leaf(neg_grad: np.ndarray, hess: np.ndarray, low: float, high: float) -> tuple:
    """Return the optimal leaf value within the bounds and the resulting loss reduction."""
    value = np.clip(neg_grad / (hess + LEAF_L2_PENALTY), low, high)
    return value, value * (neg_grad - value * (hess + LEAF_L2_PENALTY) / 2)


def _find_best_split(
    bins: np.ndarray,
    neg_grad: np.ndarray,
    hess: np.ndarray,
    constraints: np.ndarray,
    low: float,
    high: float,
) -> tuple[int, int, float] | None:
    """Return (feature, last left bin, midpoint of child values), or None if the gain is too low."""
    n_features = bins.shape[1]
    flat_bins = (bins + MAX_BINS * np.arange(n_features)).ravel()
    left_neg_grad, left_hess = (
        np.bincount(flat_bins, np.repeat(values, n_features), n_features * MAX_BINS)
        .reshape(n_features, -1)
        .cumsum(axis=1)
        for values in (neg_grad, hess)
    )
    left, left_gain = _fit_leaf(left_neg_grad, left_hess, low, high)
    right, right_gain = _fit_leaf(
        neg_grad.sum() - left_neg_grad, hess.sum() - left_hess, low, high
    )
    gain = left_gain + right_gain - _fit_leaf(neg_grad.sum(), hess.sum(), low, high)[1]
    gain[constraints[:, None] * (right - left) < 0] = 0
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (*best, (left[best] + right[best]) / 2) if gain[best] > MIN_SPLIT_GAIN else None
    )


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    max_examples: int = 30_000,
    key: str = "doc_id",
    text: str = "text",
) -> FlatTrees:
    """Fit trees to predict ``label`` (1 = good) on at most ``max_examples`` sampled documents.

    Null labels are skipped. If there are no training examples, every document scores 0.5.
    """
    if unknown := set(constraints) - set(stats.FEATURES):
        raise ValueError(f"no such features: {sorted(unknown)}")
    features, targets = stats.collect_labelled_features(
        docs, labels, label, max_examples, key, text
    )
    signs = np.array([constraints.get(name, 0) for name in stats.FEATURES])
    return FlatTrees.fit(features, targets, signs, n_trees, depth, learning_rate)


def apply_quality_rules(
    docs: DataFrame,
    model: FlatTrees,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add the ``REPORTED_COUNTS``, ``rule_score``, ``base_failed`` and ``kept`` columns.

    A document fails the base checks if it has too few words (including null and empty texts) or
    too many words in repeated passages. Other documents are kept if they score at least
    ``min_score``. Rows are scored independently, without a shuffle, so duplicate rows get the same
    result.
    """

    def score_batch(texts: pa.Array) -> dict:
        counts = stats.compute_text_counts(texts)
        return counts | {
            "rule_score": model.probabilities(stats.build_feature_matrix(counts))
        }

    schema = "".join(f"{name} long, " for name in REPORTED_COUNTS) + "rule_score double"
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_text_metrics(docs, score_batch, schema, text).withColumns(
        {"base_failed": failed, "kept": ~failed & (col("rule_score") >= min_score)}
    )
