"""Column profiling and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)

from placewise.functions.missing import is_floating, is_missing, known
from placewise.functions.scalars import explode_records, name_at
from placewise.operators.columns import unpivot_numeric_columns
from placewise.operators.quantiles import distribution, quantile

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, and non-missing and missing counts."""
    counts_df = df.select(
        explode_records(
            {
                "column_name": field.name,
                "ordinal": ordinal,
                "data_type": field.dataType.simpleString(),
                "row_count": F.count("*"),
                "filled_rows": count_if(~is_missing(field)),
            }
            for ordinal, field in enumerate(df.schema, start=1)
        )
    )
    return counts_df.withColumn("missing_rows", col("row_count") - col("filled_rows"))


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's count, moments, range and exact quartiles per observed ``by`` group."""
    if not by:
        # An all-null row doesn't affect the statistics, but lets an empty input report its columns.
        df = df.unionByName(df.sparkSession.range(1).select(), allowMissingColumns=True)
    keys = [*by, "position"]
    distribution_df = distribution(
        unpivot_numeric_columns(df, columns, keep=by), "value", keys, QUARTILES.values()
    )
    count = F.sum("row_count")
    min_value = F.min("value")
    max_value = F.max("value")
    deviation = col("value") - col("mean_value")
    sum_squares = when(min_value == max_value, 0.0).otherwise(
        F.sum(col("row_count") * deviation * deviation)
    )
    return distribution_df.groupBy(
        *by, name_at("position", columns).alias("column_name")
    ).agg(
        count.alias("value_count"),
        F.max("mean_value").alias("mean_value"),
        try_divide(sum_squares, count).alias("variance_pop"),
        sqrt(try_divide(sum_squares, count)).alias("std_pop"),
        sqrt(try_divide(sum_squares, count - 1)).alias("std_sample"),
        min_value.alias("min_value"),
        *(
            quantile("value", fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ),
        max_value.alias("max_value"),
    )


def find_conflicting_values(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and column that has multiple distinct non-missing values."""
    value_cols = [
        known(c).alias(c) if is_floating(df.schema[c]) else c for c in columns
    ]
    value_counts_df = df.dropna(subset=key).groupBy(key, *value_cols).count()
    distinct_counts_df = value_counts_df.groupBy(key).agg(
        F.sum("count").alias("row_count"),
        *(count_distinct(name).alias(name) for name in columns),
    )
    return distinct_counts_df.select(
        lit(key).alias("id_column"),
        col(key).cast("string").alias("id_value"),
        explode_records(
            {"column_name": name, "distinct_values": col(name)} for name in columns
        ),
        "row_count",
    ).where(col("distinct_values") > 1)
