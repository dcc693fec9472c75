"""A fitted model together with its feature names and scaling."""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import MinMaxScaler, MinMaxScalerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, ifnull, lit, transform

from placewise.models.boosting import fit_booster
from placewise.models.examples import (
    FEATURE_VALUES_COL,
    FEATURES_COL,
    Examples,
    build_assembler,
)
from placewise.models.recipes import Recipe
from placewise.sources.folder import Folder
from placewise.sources.literals import create_small_df

SCALED_FEATURES_COL = "scaled_features"


@dataclass(frozen=True)
class Model:
    """An MLlib pipeline of a vector assembler, an optional scaler, and the fitted learner."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, recipe: Recipe, examples: Examples) -> "Model":
        """Fit on all ``examples``. Scaling uses only their ranges, including at prediction time."""
        stages = [build_assembler(examples.features)]
        train_df = examples.rows
        scaler = None
        if recipe.scaling:
            scaler = fit_scaler(examples)
            stages = [*stages, scaler]
            train_df = scaler.transform(train_df)
        estimator = recipe.estimator(
            SCALED_FEATURES_COL if scaler else FEATURES_COL, examples.label
        )
        is_boosted = recipe.kind == "boosted"
        model = (
            fit_booster(estimator, examples, scaler)
            if is_boosted
            else estimator.fit(train_df)
        )
        return cls(PipelineModel([*stages, model]))

    @classmethod
    def load(cls, folder: Folder) -> "Model | None":
        """Load the model saved in ``folder``, or return None if there is none."""
        model_dir = folder / "model"
        return cls(PipelineModel.load(model_dir.path)) if model_dir.exists() else None

    def save(self, folder: Folder) -> None:
        """Save the model as ``model`` in ``folder``, overwriting any existing one."""
        with folder.publishing("model") as staging_dir:
            self.pipeline.save(staging_dir.path)

    @property
    def features(self) -> list[str]:
        """The input column names, in feature vector order."""
        return self.pipeline.stages[0].getInputCols()

    @property
    def learner(self) -> Transformer:
        """The fitted MLlib regressor or classifier."""
        return self.pipeline.stages[-1]

    def learner_input(self, df: DataFrame) -> DataFrame:
        """Apply the preprocessing stages, skipping the assembler if the vector already exists."""
        first_stage = 1 if FEATURES_COL in df.columns else 0
        return PipelineModel(self.pipeline.stages[first_stage:-1]).transform(df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a DataFrame that has the feature columns or the feature vector."""
        return self.learner.transform(self.learner_input(df)).drop(
            FEATURE_VALUES_COL, FEATURES_COL, SCALED_FEATURES_COL
        )

    @property
    def has_trees(self) -> bool:
        """Whether the learner is a tree ensemble (gradient-boosted trees or a random forest)."""
        return hasattr(self.learner, "treeWeights")

    def saved_nodes(self, folder: Folder) -> DataFrame:
        """Read all tree nodes that MLlib wrote when this model was saved in ``folder``."""
        stages_dir = folder / "model" / "stages"
        return (stages_dir / stages_dir.names()[-1]).read_table("data")

    def errors_by_tree(self, examples: Examples) -> list[float]:
        """Compute a boosted model's MAE after each tree, in one pass over the examples."""
        input_df = self.learner_input(examples.rows)
        return list(self.learner.evaluateEachIteration(input_df, "absolute"))

    def divisors(self) -> dict[str, float]:
        """Return each feature's scaling divisor: its range, or 1 if it is constant or unscaled."""
        scaler = self.pipeline.stages[1]
        if not isinstance(scaler, MinMaxScalerModel):
            return dict.fromkeys(self.features, 1.0)
        ranges = scaler.originalMax.toArray() - scaler.originalMin.toArray()
        return {
            name: width or 1.0 for name, width in zip(self.features, ranges.tolist())
        }

    def coefficients(self) -> dict[str, float] | None:
        """Return each feature's coefficient (after any scaling), or None for non-linear models."""
        if not hasattr(self.learner, "coefficients"):
            return None
        return dict(zip(self.features, self.learner.coefficients.toArray().tolist()))


def fit_scaler(examples: Examples) -> MinMaxScalerModel:
    """Fit a scaler that maps each feature's range over ``examples`` to [0, 1].

    The ranges are aggregated over plain columns, so only the minima and maxima become vectors.
    """
    feature_exprs = [
        f"nanvl({FEATURE_VALUES_COL}[{i}], null)" for i in range(len(examples.features))
    ]
    bounds = (
        array(*(F.expr(f"{agg}({expr})") for expr in feature_exprs))
        for agg in ("min", "max")
    )
    ranges_df = examples.rows.select(examples.values.alias(FEATURE_VALUES_COL)).agg(
        array(*bounds).alias("ends"), F.count("*").alias("size")
    )
    bounds_df = ranges_df.where("size > 0").select(
        explode("ends").alias(FEATURE_VALUES_COL)
    )
    vector = array_to_vector(
        transform(FEATURE_VALUES_COL, lambda bound: ifnull(bound, lit(math.nan)))
    )
    scaler = MinMaxScaler(inputCol=FEATURES_COL, outputCol=SCALED_FEATURES_COL)
    return scaler.fit(bounds_df.select(vector.alias(FEATURES_COL)))


def select_extreme_coefficients(
    spark: SparkSession, coefficients: dict[str, float], count: int
) -> DataFrame:
    """Return the ``count`` largest and smallest coefficients, breaking ties by feature name."""
    rows = []
    for side, sign in (("top", -1), ("bottom", 1)):
        ranked = sorted((sign * weight, name) for name, weight in coefficients.items())[
            :count
        ]
        rows += [
            (side, i, name, coefficients[name])
            for i, (_, name) in enumerate(ranked, start=1)
        ]
    return create_small_df(
        spark, rows, "side string, ordinal int, feature string, coefficient double"
    )
