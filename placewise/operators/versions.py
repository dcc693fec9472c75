"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from placewise.functions.scalars import alias_columns


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest full record per key by ``order_by``, plus any per-key ``aggregates``.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the
    shuffle and streaming DataFrames are supported.
    """
    record = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(
            max_by(record, struct(*order_by)).alias("_latest"),
            *alias_columns(aggregates)
        )
        .select(*keys, "_latest.*", *aggregates)
    )
