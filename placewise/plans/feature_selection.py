"""Feature selection jobs that find a small feature subset for a simple model."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placewise.models.examples import HoldOut
from placewise.models.least_squares import CrossValidatedLeastSquares, LeastSquares
from placewise.models.logistic import CrossValidatedLogistic
from placewise.models.recipes import DEFAULT_SEED
from placewise.models.selection import (
    EstimatorScorer,
    SelectionStep,
    select_backward,
    select_forward,
)
from placewise.operators.missing import drop_incomplete
from placewise.operators.sampling import TRAIN, fold_by_hash
from placewise.players.full_features import FULL_FEATURES, features_for_training
from placewise.players.tiers import tier_flags
from placewise.schema import LABEL, MEASURES
from placewise.sources.folder import Folder
from placewise.sources.literals import create_small_df
from placewise.sources.tables import table_signatures, read_training_players

NUM_FOLDS = 5
R_SQUARED_TOLERANCE = 1e-9


def backward_feature_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, keep: int = 5
) -> DataFrame:
    """Select ``keep`` raw measures for classifying top finishers by backward elimination.

    Each step drops the measure whose removal gives the best cross-validated logistic regression
    accuracy. An interrupted run resumes after its last completed step.
    """
    folder = Folder.for_job(spark, "backward_feature_selection", output_dir)
    journal = folder.keyed_by(
        "steps", table_signatures(spark, data_dir, "train_players")
    )
    players = (
        HoldOut()
        .mark(drop_incomplete(read_training_players(spark, data_dir)))
        .where(col("split") == TRAIN)
        .select("player_id", tier_flags()["superior"].alias("superior"), *MEASURES)
        .withColumn("fold", fold_by_hash("player_id", NUM_FOLDS, DEFAULT_SEED))
    )
    with CrossValidatedLogistic(players, MEASURES, "superior", NUM_FOLDS) as scorer:
        steps = select_backward(MEASURES, scorer, keep, journal=journal)
    return _build_elimination_table(spark, MEASURES, steps, "cv_accuracy")


def forward_feature_selection(
    spark: SparkSession, data_dir: str, keep: int = 5
) -> DataFrame:
    """Select ``keep`` raw measures by forward selection on linear regression R-squared."""
    scorer = LeastSquares(
        drop_incomplete(read_training_players(spark, data_dir)), MEASURES, LABEL
    )
    steps = select_forward(MEASURES, scorer, keep, R_SQUARED_TOLERANCE)
    # Use a running maximum so a redundant measure cannot lower R-squared through rounding error.
    r_squared = accumulate((step.score for step in steps), max)
    rows = [
        (n, step.feature, r2)
        for n, (step, r2) in enumerate(zip(steps, r_squared), start=1)
    ]
    return create_small_df(
        spark, rows, "round_no int, feature string, r_squared double"
    )


def wide_feature_selection(
    spark: SparkSession, data_dir: str, keep: int = 5
) -> DataFrame:
    """Reduce the 156 model features to ``keep`` by cross-validated backward elimination.

    Subsets are scored by the out-of-fold R-squared of a linear fit, with folds grouped by team.
    All of the roughly 12,000 subsets are evaluated from a single pass over the feature table.
    """
    features = features_for_training(read_training_players(spark, data_dir))
    with_folds = features.withColumn(
        "fold", fold_by_hash("group_id", NUM_FOLDS, DEFAULT_SEED)
    )
    scorer = CrossValidatedLeastSquares(with_folds, FULL_FEATURES, LABEL, NUM_FOLDS)
    steps = select_backward(FULL_FEATURES, scorer, keep, R_SQUARED_TOLERANCE)
    return _build_elimination_table(spark, FULL_FEATURES, steps, "cv_r_squared")


def single_measure_errors(
    spark: SparkSession, data_dir: str, folds: int = 3
) -> DataFrame:
    """Rank the raw measures by the cross-validated MAE of a shallow single-feature decision tree.

    Unlike correlation, this also captures nonlinear relationships.
    """
    players = drop_incomplete(read_training_players(spark, data_dir)).select(
        *MEASURES, LABEL, fold_by_hash("group_id", folds, DEFAULT_SEED).alias("fold")
    )
    tree = DecisionTreeRegressor(labelCol=LABEL, maxDepth=3, seed=DEFAULT_SEED)
    evaluator = RegressionEvaluator(labelCol=LABEL, metricName="mae")
    scores = EstimatorScorer(players, tree, evaluator, folds).score(
        [[name] for name in MEASURES]
    )
    ranked = sorted((-float(score), name) for score, name in zip(scores, MEASURES))
    rows = [(name, mae, ordinal) for ordinal, (mae, name) in enumerate(ranked, start=1)]
    return create_small_df(spark, rows, "feature string, cv_mae double, ordinal int")


def _build_elimination_table(
    spark: SparkSession,
    features: Sequence[str],
    steps: Sequence[SelectionStep],
    score_name: str,
) -> DataFrame:
    """Return each feature's elimination round and score; selected features get the final score."""
    eliminated = {
        step.feature: (False, n, step.score) for n, step in enumerate(steps, start=1)
    }
    selected_result = (True, None, steps[-1].score if steps else None)
    return create_small_df(
        spark,
        [(name, *eliminated.get(name, selected_result)) for name in features],
        f"feature string, selected boolean, dropped_round int, {score_name} double",
    )
