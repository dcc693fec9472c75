"""Frequency counts for values and value pairs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from placewise.functions.missing import known
from placewise.functions.scalars import explode_records, equal_width_bin, name_at
from placewise.operators.ordering import with_running_total

BUCKETS_PER_FREQUENT_VALUE = 40


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return ``row_count``, ``row_share`` and frequency rank ``ordinal`` per non-missing value."""
    counts_df = (
        df.dropna(subset=column).groupBy(column).agg(count("*").alias("row_count"))
    )
    ranked_df = with_running_total(
        counts_df, [desc("row_count"), column], col("row_count")
    )
    row_share = col("row_count") / col("weight_total")
    return ranked_df.select(
        column, "row_count", row_share.alias("row_share"), "ordinal"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return values (as strings) found in at least ``min_support`` of a column's non-null rows.

    The first pass counts rows per hash bucket. Only buckets that reach ``min_support`` can contain
    a frequent value, and there are at most ``1 / min_support`` of them per column, so the second
    pass counts only the values in those buckets.
    """
    items_df = df.select(
        explode_records(
            {"column_name": name, "item": col(name).cast("string")} for name in columns
        )
    )
    num_buckets = round(BUCKETS_PER_FREQUENT_VALUE / min_support)
    hashed_df = items_df.dropna().withColumn(
        "bucket", pmod(xxhash64("item"), num_buckets)
    )
    frequent_buckets = (
        hashed_df.groupBy("column_name", "bucket")
        .count()
        .withColumn(
            "value_count", F.sum("count").over(Window.partitionBy("column_name"))
        )
        .where(col("count") / col("value_count") >= min_support)
    )
    return (
        hashed_df.join(broadcast(frequent_buckets), ["column_name", "bucket"])
        .groupBy("column_name", "item", "value_count")
        .agg(count("*").alias("row_count"))
        .where(col("row_count") / col("value_count") >= min_support)
    )


class ScatterSpec(NamedTuple):
    """The x and y columns of a scatter plot, and the ``where`` predicate that filters its rows."""

    x: str
    y: str
    where: Column


def compute_pair_density(
    df: DataFrame, plots: Sequence[ScatterSpec], num_bins: int
) -> DataFrame:
    """Compute a 2D histogram over each plot's range, with ``num_bins`` bins per axis.

    Empty cells are omitted. All plots share one pass for their ranges and one for their counts.
    """
    plot_axes = [
        {"x": when(plot.where, known(plot.x)), "y": known(plot.y)} for plot in plots
    ]
    points_df = df.select(
        explode_records({"plot": i, **axes} for i, axes in enumerate(plot_axes))
    ).dropna()

    def build_extent(plot_index: int, x: Column, y: Column) -> Column:
        paired_values = {"x": when(y.isNotNull(), x), "y": when(x.isNotNull(), y)}
        return struct(
            lit(plot_index).alias("plot"),
            *(
                F.min(value).alias(f"{axis}_low")
                for axis, value in paired_values.items()
            ),
            *(
                F.max(value).alias(f"{axis}_high")
                for axis, value in paired_values.items()
            ),
        )

    extents = array(*(build_extent(i, **axes) for i, axes in enumerate(plot_axes)))
    extents_df = df.agg(extents.alias("extents")).select(inline("extents"))

    def assign_bin(axis: str) -> Column:
        low = col(f"{axis}_low")
        high = col(f"{axis}_high")
        return equal_width_bin(col(axis), low, high, num_bins).alias(f"{axis}_bin")

    return (
        points_df.join(broadcast(extents_df), "plot")
        .groupBy("plot", assign_bin("x"), assign_bin("y"))
        .agg(count("*").alias("row_count"))
        .select(
            name_at("plot", [plot.x for plot in plots]).alias("x_column"),
            name_at("plot", [plot.y for plot in plots]).alias("y_column"),
            "x_bin",
            "y_bin",
            "row_count",
        )
    )
