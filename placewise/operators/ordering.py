"""Row numbers and running totals that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exists,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from placewise.operators.skew import fits_broadcast
from placewise.runtime import checkpoint


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` and add the group key (``_group``) and partition ID (``_slice``)."""
    return df.repartitionByRange(*by, *order_by).withColumns(
        {"_group": struct(*by or [lit(0)]), "_slice": spark_partition_id()}
    )


def _sum_preceding_partitions(subtotal_col: str) -> Column:
    window = Window.partitionBy("_group").orderBy("_slice")
    return zeroifnull(
        F.sum(subtotal_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    by: Sequence[str] = (),
    marks: Sequence[Column] = (),
    **sums: Column,
) -> DataFrame:
    """Add each row's ``ordinal``, ``weight_before`` and ``weight_total`` within its group.

    A plain window would sort each group in a single task. Instead, this range-partitions the data,
    aggregates each partition independently, and exchanges only the per-partition subtotals.
    ``order_by`` must be unique within a group, so aggregate equal values into counts first. Each
    entry in ``sums`` adds a column holding that expression's group total.

    To find only the rows where the running weight crosses certain thresholds, pass those as
    ``marks``, expressed in terms of ``by`` and ``weight_total``. Only partitions containing a
    threshold are then reshuffled and sorted; elsewhere, ``ordinal`` and ``weight_before`` may be null.
    """
    # Checkpoint so that both passes below see the same partition boundaries.
    partitioned_df = checkpoint(_range_partition(df, order_by, by))
    group_window = Window.partitionBy("_group")
    subtotals = (F.sum(value).alias(name) for name, value in sums.items())
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(count("*").alias("rows"), F.sum(weight).alias("weight"), *subtotals)
        .select(
            "_group",
            "_slice",
            _sum_preceding_partitions("rows").alias("_rows_offset"),
            _sum_preceding_partitions("weight").alias("_weight_offset"),
            col("weight").alias("_slice_weight"),
            F.sum("weight").over(group_window).alias("weight_total"),
            *(F.sum(name).over(group_window).alias(name) for name in sums),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_exprs = {
        "ordinal": col("_rows_offset") + row_number().over(running_window),
        "weight_before": col("_weight_offset")
        + F.sum(weight).over(running_window)
        - weight,
    }

    def join_offsets(
        partition_offsets_df: DataFrame, columns: dict[str, Column]
    ) -> DataFrame:
        joined_df = partitioned_df.join(
            partition_offsets_df, ["_group", "_slice"]
        ).withColumns(columns)
        return joined_df.select(*df.columns, *columns, "weight_total", *sums)

    if not marks:
        return join_offsets(offsets_df, running_exprs)
    offsets_df = checkpoint(_flag_marked_partitions(offsets_df, marks))
    if not fits_broadcast(offsets_df.select("*", "_group.*")):
        return join_offsets(offsets_df, running_exprs)
    marked_df, unmarked_df = (
        broadcast(offsets_df.where(col("_marked") == is_marked))
        for is_marked in (True, False)
    )
    return join_offsets(marked_df, running_exprs).union(
        join_offsets(unmarked_df, dict.fromkeys(running_exprs, lit(None)))
    )


def _flag_marked_partitions(
    offsets_df: DataFrame, marks: Sequence[Column]
) -> DataFrame:
    """Add ``_marked``, true if the running weight crosses any of ``marks`` within the partition."""
    start = col("_weight_offset")
    end = col("_weight_offset") + col("_slice_weight")
    contains_mark = exists(array(*marks), lambda mark: (start <= mark) & (mark < end))
    keyed_df = offsets_df.select("*", "_group.*")
    return keyed_df.select(
        *offsets_df.columns, contains_mark.eqNullSafe(True).alias("_marked")
    )


def with_ordinal(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``ordinal``, the 1-based row number within each group. ``order_by`` must have no ties.

    Rows are numbered locally within each range partition, then adjusted by one offset per group
    and partition. If the offsets are small enough to broadcast, the rows need no second shuffle.
    """
    sorted_df = _range_partition(df, order_by, by).sortWithinPartitions(*by, *order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    offset = _sum_preceding_partitions("rows") + 1 - col("first")
    offsets_df = checkpoint(
        indexed_df.groupBy("_group", "_slice")
        .agg(count("*").alias("rows"), F.min("_place").alias("first"))
        .select("_group", "_slice", offset.alias("_shift"))
    )
    if fits_broadcast(offsets_df.select("_group.*", "_slice", "_shift")):
        offsets_df = broadcast(offsets_df)
    ordinal = (col("_place") + col("_shift")).alias("ordinal")
    return indexed_df.join(offsets_df, ["_group", "_slice"]).select(
        *df.columns, ordinal
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by`` with their ``ordinal``, avoiding a full sort."""
    ordinal = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("ordinal", ordinal)
