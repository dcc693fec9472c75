"""Error metrics for model predictions and for a constant baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from placewise.functions.scalars import double
from placewise.models.examples import Examples
from placewise.models.model import Model
from placewise.operators.quantiles import exact_quantiles
from placewise.operators.sampling import TRAIN, VALIDATION
from placewise.players.modes import is_standard_mode
from placewise.schema import BIGINT, DOUBLE, INT, LABEL, struct

SCORECARD_SCHEMA = struct(
    feature_count=INT, row_count=BIGINT, train_mae=DOUBLE, validation_mae=DOUBLE
)


def absolute_error() -> Column:
    """Return the absolute difference between ``prediction`` and the placement label."""
    return F.abs(col("prediction") - col(LABEL))


def means_by_split(predictions_df: DataFrame, **metrics: Column) -> dict[str, dict]:
    """Return the player count, row count and mean of each metric for 'train' and 'validation'."""

    def summarise_split(split: str) -> Column:
        in_split = col("split") == split
        return F.struct(
            count_if(in_split).alias("players"),
            zeroifnull(F.sum(when(in_split, col("copies")))).alias("rows"),
            *(
                avg(when(in_split, metric)).alias(name)
                for name, metric in metrics.items()
            ),
        ).alias(split)

    return (
        predictions_df.agg(summarise_split(TRAIN), summarise_split(VALIDATION))
        .first()
        .asDict(recursive=True)
    )


def errors_by_split(predictions_df: DataFrame) -> dict[str, dict]:
    """Return ``means_by_split`` with the mean absolute error as ``mae``."""
    return means_by_split(predictions_df, mae=absolute_error())


def compute_scorecard(model: Model, examples: Examples) -> dict:
    """Return a ``SCORECARD_SCHEMA`` record for a model fitted on ``examples.train``."""
    errors = errors_by_split(model.predict(examples.rows))
    return {
        "feature_count": len(examples.features),
        "row_count": errors[TRAIN]["rows"] + errors[VALIDATION]["rows"],
        "train_mae": errors[TRAIN]["mae"],
        "validation_mae": errors[VALIDATION]["mae"],
    }


def compute_baseline_error(examples: Examples) -> float | None:
    """Return the validation MAE of always predicting the median training label."""
    median = (
        exact_quantiles(examples.train.rows, examples.label, {"median": 0.5})
        .first()
        .median
    )
    error = F.abs(col(examples.label) - double(median))
    return examples.validation.rows.agg(avg(error)).first()[0]


def errors_by_mode(predictions_df: DataFrame) -> DataFrame:
    """Compute MAE and bias on labelled rows for each standard mode, plus 'other' and 'all'."""
    mode = when(is_standard_mode(), col("match_type")).otherwise("other")
    mode_totals_df = (
        predictions_df.dropna(subset=LABEL)
        .groupBy(mode.alias("mode_name"))
        .agg(
            count("*").alias("row_count"),
            F.sum(absolute_error()).alias("absolute"),
            F.sum(col("prediction") - col(LABEL)).alias("signed"),
        )
    )
    overall_df = mode_totals_df.agg(
        lit("all"), zeroifnull(F.sum("row_count")), F.sum("absolute"), F.sum("signed")
    )
    return mode_totals_df.union(overall_df).select(
        "mode_name",
        "row_count",
        try_divide("absolute", "row_count").alias("mae"),
        try_divide("signed", "row_count").alias("bias"),
    )
