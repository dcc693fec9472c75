"""Forward and backward sequential feature selection with a pluggable scorer."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame

from placewise.models.single_feature_trees import (
    can_share_passes,
    cross_validated_errors,
)
from placewise.runtime import MAX_CONCURRENT_JOBS
from placewise.sources.folder import Folder


class Scorer(ABC):
    """Base class for scoring feature subsets; higher is better."""

    @abstractmethod
    def score(self, subsets: Sequence[Sequence[str]]) -> Sequence[float]:
        """Return the score of each feature subset."""

    def score_without_each(self, features: Sequence[str]) -> Sequence[float]:
        """Return the leave-one-feature-out score for each feature."""
        return self.score(
            [[name for name in features if name != excluded] for excluded in features]
        )


class SelectionStep(NamedTuple):
    """The feature that was added or dropped, and the resulting score."""

    feature: str
    score: float


def _select_best_step(
    candidates: Sequence[str], scores: Sequence[float], tolerance: float
) -> SelectionStep:
    threshold = max(scores) - tolerance
    return min(
        SelectionStep(name, float(s))
        for name, s in zip(candidates, scores)
        if s >= threshold
    )


def select_forward(
    features: Sequence[str], scorer: Scorer, keep: int, tolerance: float = 0.0
) -> list[SelectionStep]:
    """Greedily add up to ``keep`` features, breaking ties within ``tolerance`` by name."""
    steps: list[SelectionStep] = []
    while len(steps) < min(keep, len(features)):
        selected = [step.feature for step in steps]
        candidates = [name for name in features if name not in selected]
        scores = scorer.score([[*selected, name] for name in candidates])
        steps.append(_select_best_step(candidates, scores, tolerance))
    return steps


def select_backward(
    features: Sequence[str],
    scorer: Scorer,
    keep: int,
    tolerance: float = 0.0,
    journal: Folder | None = None,
) -> list[SelectionStep]:
    """Drop the least useful feature until ``keep`` remain, breaking ties by name.

    If ``journal`` is given, each step is checkpointed there so that a later call can resume.
    """
    steps, remaining = [], list(features)
    while len(remaining) > keep:
        step_name = f"step-{len(steps) + 1:03d}"
        if journal and (checkpoint := journal.read_report(step_name)):
            step = SelectionStep(**checkpoint)
        else:
            step = _select_best_step(
                remaining, scorer.score_without_each(remaining), tolerance
            )
            if journal:
                journal.report(step_name, step._asdict())
        steps.append(step)
        remaining.remove(step.feature)
    return steps


class EstimatorScorer(Scorer):
    """Scorer that cross-validates any MLlib estimator on a DataFrame with a ``fold`` column.

    Requires one fit per subset and fold. Single-feature trees share their passes over the data,
    and linear and logistic regression have dedicated scorers that do the same.
    """

    def __init__(
        self, rows: DataFrame, estimator: Estimator, evaluator: Evaluator, folds: int
    ):
        self._rows, self._folds = rows, folds
        self._estimator = estimator
        self._evaluator = evaluator

    def score(self, subsets):
        if can_share_passes(self._estimator, self._evaluator, subsets):
            features = [name for (name,) in subsets]
            return list(
                -cross_validated_errors(
                    self._rows, features, self._estimator, self._folds
                )
            )
        assembler = VectorAssembler(outputCol=self._estimator.getFeaturesCol())
        validator = CrossValidator(
            estimator=Pipeline(stages=[assembler, self._estimator]),
            estimatorParamMaps=[
                {assembler.inputCols: list(subset)} for subset in subsets
            ],
            evaluator=self._evaluator,
            numFolds=self._folds,
            foldCol="fold",
            parallelism=MAX_CONCURRENT_JOBS,
        )
        sign = 1 if self._evaluator.isLargerBetter() else -1
        return [sign * metric for metric in validator.fit(self._rows).avgMetrics]
