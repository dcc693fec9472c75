"""Evaluate models on held-out data and check their reports against recomputed values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import bit_get, col, lit, rand, randn

from placewise.models import recipes
from placewise.models.evaluation import errors_by_mode
from placewise.models.examples import Examples, HoldOut
from placewise.models.model import Model
from placewise.models.recipes import Recipe
from placewise.plans.features import compact_features
from placewise.schema import LABEL
from placewise.sources.folder import Folder
from placewise.sources.literals import create_small_df
from tests.support import assert_same_rows, submit_for_selected_tests

pytestmark = pytest.mark.usefixtures("few_trees")


def compute_validation_errors(scored: pd.DataFrame) -> tuple[float, float]:
    """Return the validation MAE of the predictions and of a training-median baseline."""
    validation = scored[scored.split == "validation"]
    median = scored[scored.split == "train"][LABEL].median()
    assert scored.player_id.is_unique and np.isfinite(scored.prediction).all()
    assert 0.07 <= len(validation) / len(scored) <= 0.13
    return tuple(
        (validation[LABEL] - y_pred).abs().mean()
        for y_pred in (validation.prediction, median)
    )


@pytest.fixture(scope="module")
def planted(spark) -> Examples:
    """Return examples labeled 0.8 * signal - 0.1 * weak plus noise; other features are unrelated."""
    df = spark.range(600, numPartitions=2).select(
        col("id").cast("string").alias("player_id"),
        (col("id") % 120).cast("string").alias("group_id"),
        (col("id") % 60).cast("string").alias("match_id"),
        *(
            rand(seed).alias(name)
            for seed, name in ((10, "signal"), (20, "weak"), (30, "noise"))
        ),
        lit(3.0).alias("constant"),
    )
    label = 0.8 * col("signal") - 0.1 * col("weak") + 0.05 * randn(40)
    return Examples.prepare(
        df.withColumn(LABEL, label), df.columns[3:], HoldOut("match_id")
    )


def test_settings_without_mllib_equivalent_are_reported():
    settings = recipes.ROW_SAMPLED_BOOSTING.settings()
    assert set(settings["not_applied"]) == {"num_leaves", "reg_alpha", "reg_lambda"}
    assert settings["as_mllib_params"]["featureSubsetStrategy"] == "0.98"
    assert (
        settings["as_mllib_params"]["stepSize"]
        == settings["applied"]["learning_rate"] / 2
    )
    num_leaves_settings = recipes.ABSOLUTE_LOSS_BOOSTING.settings()
    assert num_leaves_settings["as_mllib_params"]["maxDepth"] == 7
    assert num_leaves_settings["approximated"] == {"num_leaves": 200}

    invalid_params = {
        "max_depth": -1,
        "n_estimators": True,
        "subsample": "most",
        "learning_rate": 0.1,
    }
    assert Recipe("forest", invalid_params).settings()["not_applied"] == invalid_params


def test_unit_learning_rate_fits_additive_label_exactly(spark):
    id_cols = (
        col("id").cast("string").alias(name)
        for name in ("player_id", "group_id", "match_id")
    )
    bit_cols = (bit_get("id", lit(n)).alias(f"x{n}") for n in (0, 1))
    df = spark.range(40).select(*id_cols, *bit_cols)
    df = df.withColumn(LABEL, 0.6 * col("x0") + 0.2 * col("x1"))
    examples = Examples.prepare(df, ["x0", "x1"])
    recipe = Recipe(
        "boosted", {"n_estimators": 3, "max_depth": 1, "learning_rate": 1.0}
    )
    assert Model.fit(recipe, examples).errors_by_tree(examples) == pytest.approx(
        [0.1, 0, 0]
    )


@pytest.mark.parametrize(
    "name", ["DEFAULT", "ROW_SAMPLED", "COLUMN_SAMPLED", "ABSOLUTE_LOSS"]
)
def test_boosting_presets_reduce_validation_error_after_first_tree(preset_curves, name):
    errors = preset_curves[name].result()
    assert min(errors) <= 0.97 * errors[0]


@pytest.fixture(scope="module")
def preset_curves(request, spark):
    """Compute validation curves on a label averaging six features, too many for one tree to fit."""
    id_cols = (
        col("id").cast("string").alias(name)
        for name in ("player_id", "group_id", "match_id")
    )
    features = [f"x{n}" for n in range(6)]
    df = spark.range(1_500, numPartitions=1).select(
        *id_cols, *(rand(100 * n).alias(name) for n, name in enumerate(features))
    )
    examples = Examples.prepare(
        df.withColumn(LABEL, sum(map(col, features)) / 6), features
    )

    def compute_validation_curve(name: str) -> list[float]:
        recipe = getattr(recipes, f"{name}_BOOSTING").with_params(n_estimators=30)
        return Model.fit(recipe, examples.train).errors_by_tree(examples.validation)

    yield from submit_for_selected_tests(request, compute_validation_curve)


def test_saved_model_preserves_scaling_and_feature_names(spark, planted, tmp_path):
    folder = Folder(spark, str(tmp_path))
    model = Model.fit(Recipe("linear"), planted.train)
    assert Model.load(folder) is None
    model.save(folder)
    out_of_range_df = spark.sql(
        "SELECT 0.0D AS noise, 3.0D AS constant, 2.0D AS signal, 0.0D AS weak"
    )
    prediction = Model.load(folder).predict(out_of_range_df).first().prediction
    assert (
        prediction
        == model.predict(out_of_range_df).first().prediction
        == pytest.approx(1.6, abs=0.06)
    )


def test_holdout_by_match_keeps_each_match_in_one_split(planted):
    assert planted.rows.select("match_id", "split").distinct().count() == 60


def test_holdout_by_team_keeps_each_team_in_one_split(spark, small_data):
    features_df = compact_features(spark, small_data)
    split = Examples.assemble(features_df, ["kills"], HoldOut("group_id")).toPandas()
    assert split.groupby("group_id").split.nunique().max() == 1
    assert split.groupby("match_id").split.nunique().max() == 2


def test_errors_by_mode_matches_hand_computed_values(spark):
    scored_df = create_small_df(
        spark,
        [
            ("duo", 0.5, 0.75),
            ("duo", 0.5, 0.25),
            (None, 1.0, 0.5),
            ("solo", np.nan, 0.5),
        ],
        f"match_type string, {LABEL} double, prediction double",
    )
    expected = [
        ("duo", 2, 0.25, 0.0),
        ("other", 1, 0.5, -0.5),
        ("all", 3, 1 / 3, -1 / 6),
    ]
    assert_same_rows(errors_by_mode(scored_df).collect(), expected)
    assert_same_rows(
        errors_by_mode(scored_df.limit(0)).collect(), [("all", 0, None, None)]
    )
