"""Scorers that fit many models in shared data passes match fitting each model separately."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor

from placewise.models import logistic, selection
from placewise.models.least_squares import CrossValidatedLeastSquares, LeastSquares
from placewise.models.logistic import CrossValidatedLogistic
from placewise.models.selection import (
    EstimatorScorer,
    Scorer,
    select_backward,
    select_forward,
)
from placewise.plans import feature_selection
from placewise.schema import LABEL, MEASURES
from placewise.sources.folder import Folder
from tests.support import counting_jobs, read_as_pandas, stopping_at

FEATURES = ["constant", "noise", "strong", "twin", "weak"]
FOLDS = 3


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.normal(size=(900, 3)), columns=["strong", "weak", "noise"])
    y = 3 * pdf.strong - pdf.weak + rng.normal(size=900)
    return pdf.assign(
        constant=0.1,
        twin=pdf.strong * 2 + 1000,
        y=y,
        top=(y > 2).astype(int),
        separable=(pdf.weak > 0).astype(int),
        fold=rng.integers(0, FOLDS, 900).astype("int32"),
    )


def with_intercept(pdf: pd.DataFrame, subset: list[str]) -> np.ndarray:
    return pdf[subset].assign(intercept=1).to_numpy()


def r_squared(actual: pd.Series, predicted: np.ndarray) -> float:
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def logistic_accuracy(pdf: pd.DataFrame, subset: list[str], label: str) -> float:
    non_constant = pdf[[name for name in subset if name != "constant"]]
    inputs = with_intercept(
        (non_constant - non_constant.mean()) / non_constant.std(ddof=0),
        list(non_constant),
    )
    penalty = np.diag([1.0] * non_constant.shape[1] + [0.0])
    num_correct = 0
    for fold in range(FOLDS):
        train_mask = (pdf.fold != fold).to_numpy()
        x = inputs[train_mask]
        y = pdf[label].to_numpy()[train_mask]
        weights = np.zeros(inputs.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ weights))
            gradient = x.T @ (p - y) + penalty @ weights
            weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)
        num_correct += (
            (inputs[~train_mask] @ weights > 0) == pdf[label][~train_mask]
        ).sum()
    return num_correct / len(pdf)


@pytest.mark.parametrize("label", ["top", "separable"])
def test_batched_logistic_fits_match_separate_fits(spark, planted, label):
    with CrossValidatedLogistic(
        spark.createDataFrame(planted), FEATURES, label, FOLDS
    ) as scorer:
        for features in (FEATURES, ["noise", "strong", "weak"]):
            subsets = [
                [name for name in features if name != dropped] for dropped in features
            ]
            expected = [logistic_accuracy(planted, subset, label) for subset in subsets]
            assert list(scorer.score_without_each(features)) == pytest.approx(expected)


def test_cross_validation_from_moments_matches_refitting(spark, planted):
    def refit_and_score(subset: list[str]) -> float:
        inputs = with_intercept(planted, subset)
        predicted = np.zeros(len(planted))
        for fold in range(FOLDS):
            test_mask = planted.fold == fold
            weights = np.linalg.lstsq(inputs[~test_mask], planted.y[~test_mask])[0]
            predicted[test_mask] = inputs[test_mask] @ weights
        return r_squared(planted.y, predicted)

    scorer = CrossValidatedLeastSquares(
        spark.createDataFrame(planted), FEATURES, "y", FOLDS
    )
    subsets = [[name for name in FEATURES if name != dropped] for dropped in FEATURES]
    expected = pytest.approx([refit_and_score(subset) for subset in subsets], abs=1e-6)
    assert list(scorer.score_without_each(FEATURES)) == expected
    assert scorer.score(subsets) == expected


def test_constant_and_collinear_features_do_not_improve_score(spark, planted):
    scorer = LeastSquares(spark.createDataFrame(planted), FEATURES, "y")
    steps = select_forward(FEATURES, scorer, keep=5, tolerance=1e-9)
    assert [step.feature for step in steps] == [
        "strong",
        "weak",
        "noise",
        "constant",
        "twin",
    ]
    assert steps[4].score == pytest.approx(steps[2].score, abs=1e-12)
    assert scorer.scaled_coefficients()["constant"] == 0


def test_least_squares_rejects_missing_values(spark, planted):
    incomplete_df = spark.createDataFrame(
        planted.assign(weak=planted.weak.where(planted.weak > 0))
    )
    with pytest.raises(ValueError, match="missing"):
        LeastSquares(incomplete_df, FEATURES, "y")


def test_backward_selection_supports_mllib_estimators(spark, planted):
    tree = DecisionTreeRegressor(labelCol="y", maxDepth=2)
    evaluator = RegressionEvaluator(labelCol="y")
    scorer = EstimatorScorer(spark.createDataFrame(planted), tree, evaluator, FOLDS)
    assert select_backward(["strong", "noise"], scorer, keep=1)[0].feature == "noise"


def test_backward_selection_resumes_after_last_completed_step(spark, tmp_path):
    class ConstantScorer(Scorer):
        sizes_scored = []

        def score(self, subsets):
            self.sizes_scored.append(len(subsets[0]))
            return [1.0] * len(subsets)

    scorer = ConstantScorer()
    checkpoint_dir = Folder(spark, str(tmp_path))
    with stopping_at(ConstantScorer, "score", lambda _, subsets: len(subsets[0]) == 2):
        select_backward(list("ecadb"), scorer, keep=1, journal=checkpoint_dir)
    steps = select_backward(list("ecadb"), scorer, keep=1, journal=checkpoint_dir)
    assert [step.feature for step in steps] == list("abcd")
    assert scorer.sizes_scored == [4, 3, 2, 1]


def test_forward_selection_matches_numpy(spark, medium_data):
    players = read_as_pandas(medium_data).dropna()
    selected = []

    def fit_and_score(subset: list[str]) -> float:
        inputs = with_intercept(players, subset)
        return r_squared(
            players[LABEL], inputs @ np.linalg.lstsq(inputs, players[LABEL])[0]
        )

    for step in feature_selection.forward_feature_selection(
        spark, medium_data
    ).collect():
        selected.append(
            max(
                set(MEASURES) - set(selected),
                key=lambda name: fit_and_score([*selected, name]),
            )
        )
        assert tuple(step) == (
            len(selected),
            selected[-1],
            pytest.approx(fit_and_score(selected)),
        )
    assert len(selected) == 5


def test_backward_selection_retains_accuracy_with_five_features(spark, medium_data):
    report = feature_selection.backward_feature_selection(spark, medium_data).toPandas()
    accuracy = report.dropna().set_index("dropped_round").cv_accuracy
    assert sorted(accuracy.index) == list(range(1, 20))
    assert list(report[report.selected].cv_accuracy) == [accuracy[19]] * 5
    assert accuracy[19] >= accuracy[1] - 0.03
    assert accuracy[19] > (read_as_pandas(medium_data).dropna()[LABEL] <= 0.9143).mean()


def test_wide_selection_retains_r_squared_with_five_features(spark, medium_data):
    report = feature_selection.wide_feature_selection(spark, medium_data).toPandas()
    assert len(report) == 156 and report.selected.sum() == 5
    assert sorted(report.dropped_round.dropna()) == list(range(1, 152))
    assert report[report.selected].cv_r_squared.min() >= max(
        0.8, report.cv_r_squared.max() - 0.05
    )


def test_single_measures_are_ranked_by_mae(spark, small_data):
    ranked = feature_selection.single_measure_errors(
        spark, small_data, folds=2
    ).toPandas()
    players = read_as_pandas(small_data).dropna()
    assert (
        sorted(ranked.feature) == sorted(MEASURES)
        and ranked.cv_mae.is_monotonic_increasing
    )
    assert (
        ranked.feature[0]
        == players[list(MEASURES)].corrwith(players[LABEL]).abs().idxmax()
    )


def test_logistic_block_stats_avoid_allocating_full_margin_matrix():
    rng = np.random.default_rng(2)
    num_rows = 10_000
    num_models = 120
    fold = rng.integers(0, 5, num_rows)
    target = rng.integers(0, 2, num_rows)
    inputs = rng.normal(size=(num_rows, 25))
    feature_mask = np.arange(25) != 3
    inputs[:20] *= 1_000
    weights = rng.normal(size=(num_models, 25)) * feature_mask
    held_out = np.arange(num_models) % 5
    block = np.column_stack([fold, target, inputs])
    tracemalloc.start()
    try:
        stats = logistic._compute_block_stats(weights, held_out, feature_mask, block)
        assert tracemalloc.get_traced_memory()[1] < 8 * num_rows * num_models
    finally:
        tracemalloc.stop()
    margin = inputs @ weights.T
    losses = (np.logaddexp(0, margin) - target[:, None] * margin) * (
        fold[:, None] != held_out
    )
    np.testing.assert_allclose(stats[:, 1], losses.sum(axis=0))


def test_single_feature_trees_share_data_passes(spark, planted, monkeypatch):
    tree = DecisionTreeRegressor(labelCol="y", maxDepth=3)
    evaluator = RegressionEvaluator(labelCol="y", metricName="mae")
    scorer = EstimatorScorer(spark.createDataFrame(planted), tree, evaluator, FOLDS)
    subsets = [[name] for name in FEATURES]
    with counting_jobs(spark) as get_job_count:
        batched_scores = scorer.score(subsets)
    assert get_job_count() < len(subsets) * FOLDS
    monkeypatch.setattr(selection, "can_share_passes", lambda *_: False)
    assert batched_scores == pytest.approx(scorer.score(subsets))
