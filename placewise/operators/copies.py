"""Support for deduplicating a wide table without shuffling its unique rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from placewise.operators.skew import fits_broadcast
from placewise.runtime import scratch_table


def split_by_key_uniqueness(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into rows with unique ``keys`` and potential duplicates.

    Only a hash of the keys is shuffled. If there are too many duplicate hashes to broadcast, all
    rows are treated as potential duplicates.
    """
    key_hash = xxhash64(*keys)
    hash_counts = df.groupBy(key_hash.alias("_repeated")).count()
    duplicate_hashes = scratch_table(hash_counts.where(col("count") > 1).drop("count"))
    if not fits_broadcast(duplicate_hashes):
        return df.limit(0), df
    lookup_df = broadcast(duplicate_hashes)
    join_condition = key_hash == col("_repeated")
    return df.join(lookup_df, join_condition, "left_anti"), df.join(
        lookup_df, join_condition, "left_semi"
    )
