"""Pearson correlations over pairwise-complete rows, where both values are present."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    stddev_pop,
    struct,
    var_pop,
)

from placewise.functions.aggregates import pearson
from placewise.functions.missing import known
from placewise.functions.scalars import explode_records, r_squared
from placewise.operators import moments


def correlate_all(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pairs``, population ``covariance`` and ``correlation`` per ordered column pair.

    Uses matrix products in a single pass, without a shuffle. The correlation is null if either
    column is constant over the pairwise-complete rows.
    """
    stats = moments.compute_moments(df.select(*columns))
    pair_counts = stats[moments.COUNT]
    products = (stats[moments.PRODUCTS] + stats[moments.PRODUCTS].T) / 2
    has_variance = stats[moments.LOW] < stats[moments.HIGH]
    norms = np.where(has_variance, np.sqrt(stats[moments.SQUARES]), np.nan)
    covariance = products / np.where(pair_counts > 0, pair_counts, np.nan)
    correlation = np.clip(products / (norms * norms.T), -1, 1)
    result_columns = {
        "column_a": np.repeat(columns, len(columns)),
        "column_b": np.tile(columns, len(columns)),
        "pairs": pair_counts.astype(np.int64).ravel(),
        "covariance": pa.array(covariance.ravel(), from_pandas=True),
        "correlation": pa.array(correlation.ravel(), from_pandas=True),
    }
    return df.sparkSession.createDataFrame(pa.table(result_columns))


def correlate_pairs(
    df: DataFrame, pairs: Mapping[str, tuple[Column | str, Column | str]]
) -> DataFrame:
    """Return one row per named ``(x, y)`` pair with x's population moments and correlation with y.

    ``changed_pairs`` counts the rows where x and y differ. Pairs with no complete rows are included.
    """
    x, y = col("x"), col("y")
    unpivoted_df = df.select(
        explode_records(
            {"name": name, "x": known(a), "y": known(b)}
            for name, (a, b) in pairs.items()
        )
    )
    pair_names_df = df.sparkSession.range(1).select(
        explode(lit(list(pairs))).alias("name")
    )
    return (
        unpivoted_df.dropna()
        .unionByName(pair_names_df, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            count(x).alias("pairs"),
            count_if(x != y).alias("changed_pairs"),
            avg(x).alias("mean_value"),
            var_pop(x).alias("variance_value"),
            stddev_pop(x).alias("std_value"),
            covar_pop(x, y).alias("covariance"),
            pearson(x, y).alias("correlation"),
        )
        .withColumn("r_squared", r_squared(col("correlation")))
    )


def correlate_tables(
    left_df: DataFrame, right_df: DataFrame, join_key: str, columns: Sequence[str]
) -> DataFrame:
    """Run ``correlate_pairs`` on same-named columns of two tables, each unique on ``join_key``."""
    join_sides = [
        df.select(join_key, struct(*columns).alias(side))
        for side, df in (("left", left_df), ("right", right_df))
    ]
    pairs = {name: (col("left")[name], col("right")[name]) for name in columns}
    return correlate_pairs(join_sides[0].join(join_sides[1], join_key), pairs)
