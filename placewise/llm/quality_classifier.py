"""An interpretable quality classifier: a sum of lookup tables over features and feature pairs.

Implements the generalized additive model with pairwise interactions (GA2M) of Lou, Caruana, Gehrke
and Hooker (KDD 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placewise.llm import text_statistics as stats
from placewise.llm.batches import with_text_metrics
from placewise.llm.labelled import prior_log_odds, sigmoid

FEATURE_BINS, PAIR_BINS = 64, 16
TREE_DEPTH = 2
LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis for each of its ``features``, binned by ``edges``."""

    features: list[int]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def blank(cls, features: Sequence[int], edges: list[np.ndarray]) -> "Term":
        """Create a zero-initialized term. ``edges`` holds the bin edges of all features."""
        term_edges = [edges[feature] for feature in features]
        return cls(
            list(features),
            term_edges,
            np.zeros([len(bounds) + 1 for bounds in term_edges]),
        )

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = stats.to_bins(features[:, self.features], self.edges)
        return np.ravel_multi_index(bins.T, self.table.shape)

    def best_step(
        self, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
    ) -> np.ndarray:
        """Fit a shallow tree to the residuals and return it as an update to this term's table."""
        neg_grad, hess = (
            np.bincount(cells, values, self.table.size).reshape(self.table.shape)
            for values in (labels - probs, probs * (1 - probs))
        )
        return (
            _fit_main_effect_step(neg_grad, hess, TREE_DEPTH)
            if neg_grad.ndim == 1
            else _fit_interaction_step(neg_grad, hess)
        )


def _fit_main_effect_step(
    neg_grad: np.ndarray, hess: np.ndarray, depth: int
) -> np.ndarray:
    """Split the bins by maximum gain up to ``depth`` levels and take a Newton step in each leaf."""
    if not depth or len(neg_grad) < 2:
        return np.full(len(neg_grad), neg_grad.sum() / (hess.sum() + LEAF_L2_PENALTY))
    left_neg_grad = neg_grad.cumsum()[:-1]
    left_hess = hess.cumsum()[:-1]
    gain = left_neg_grad**2 / (left_hess + LEAF_L2_PENALTY)
    gain += (neg_grad.sum() - left_neg_grad) ** 2 / (
        hess.sum() - left_hess + LEAF_L2_PENALTY
    )
    children = zip(
        *(np.split(values, [gain.argmax() + 1]) for values in (neg_grad, hess))
    )
    return np.concatenate(
        [_fit_main_effect_step(*child, depth - 1) for child in children]
    )


def _fit_interaction_step(neg_grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Split both axes jointly, since a pure interaction has no gain from either split alone."""

    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        top_left = values.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:]
        return np.array(
            [
                top_left,
                top - top_left,
                left - top_left,
                values.sum() - top - left + top_left,
            ]
        )

    neg_grad_sums = sum_quadrants(neg_grad)
    steps = neg_grad_sums / (sum_quadrants(hess) + LEAF_L2_PENALTY)
    split_row, split_col = np.unravel_index(
        (neg_grad_sums * steps).sum(axis=0).argmax(), neg_grad.shape
    )
    rows, columns = np.indices(neg_grad.shape)
    return steps[2 * (rows > split_row) + (columns > split_col), split_row, split_col]


@dataclass(frozen=True)
class AdditiveModel:
    """A model that predicts log-odds as ``bias`` plus one table lookup for each of ``terms``."""

    bias: float
    terms: list[Term]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        contributions = (term.table.take(term.cells(features)) for term in self.terms)
        return sigmoid(sum(contributions, self.bias))

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        pairs: int,
        cycles: int,
        learning_rate: float,
    ) -> "AdditiveModel":
        """Boost the main effects, then the top ``pairs`` interactions ranked by residual gain.

        Cyclic boosting with small steps spreads attribution across correlated features, whereas
        greedy selection would assign it all to the first.
        """
        bias = prior_log_odds(labels)
        log_odds = np.full(len(labels), bias)
        columns = range(features.shape[1])

        def boost_terms(terms: list[Term]) -> list[Term]:
            for term, cells in [
                (term, term.cells(features)) for term in terms
            ] * cycles:
                step = learning_rate * term.best_step(cells, labels, sigmoid(log_odds))
                term.table[...] += step
                log_odds[:] += step.take(cells)
            return terms

        main_edges, pair_edges = (
            stats.compute_bin_edges(features, bins)
            for bins in (FEATURE_BINS, PAIR_BINS)
        )
        main_effects = boost_terms(
            [Term.blank([column], main_edges) for column in columns]
        )
        probs = sigmoid(log_odds)

        def estimate_gain(term: Term) -> float:
            cells = term.cells(features)
            return term.best_step(cells, labels, probs).take(cells) @ (labels - probs)

        candidates = (Term.blank(pair, pair_edges) for pair in combinations(columns, 2))
        return cls(
            bias,
            main_effects
            + boost_terms(sorted(candidates, key=estimate_gain, reverse=True)[:pairs]),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    pairs: int = 6,
    cycles: int = 40,
    learning_rate: float = 0.05,
    max_examples: int = 30_000,
    key: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Train a classifier for ``label`` (1 = good) on up to ``max_examples`` labelled documents.

    Features are derived from the text only. Null labels are skipped. With no training examples,
    the model scores every document 0.5.
    """
    features, targets = stats.collect_labelled_features(
        docs, labels, label, max_examples, key, text
    )
    return AdditiveModel.fit(features, targets, pairs, cycles, learning_rate)


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability that a document is good, without a shuffle.

    Identical texts get identical scores. Null or empty texts are scored with all features set to 0.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {
            "score": model.probabilities(
                stats.build_feature_matrix(stats.compute_text_counts(texts))
            )
        }

    return with_text_metrics(docs, score_batch, "score double", text)
