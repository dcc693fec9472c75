"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    ifnull,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StringType

from placewise.runtime import checkpoint

HOT_KEY_ROWS_SETTING = "spark.placewise.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_CELLS = 2_000_000
MAX_BROADCAST_TEXT_BYTES = 64 << 20
SALT = "_salt"


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than ``spark.placewise.hotKeyRows`` rows, stored as values of ``marker``.

    Only the ``MAX_HOT_KEYS`` most frequent are listed, so a table with one row per hot key can be
    broadcast. The list only determines the execution strategy and never affects results.
    A single string or integer key is used directly as the marker to allow predicate pushdown.
    """

    marker: Column
    values: Sequence[str | int | None]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> "HotKeys":
        """Detect hot ``keys`` by row count, or by the sum of the ``weight`` column if given."""
        is_string_or_int = isinstance(
            rows.schema[keys[0]].dataType, StringType | IntegralType
        )
        marker = (
            col(keys[0]) if is_string_or_int and len(keys) == 1 else xxhash64(*keys)
        )
        top_keys = (
            rows.groupBy(marker.alias("marker"))
            .agg(F.sum(weight or lit(1)).alias("size"))
            .where(col("size") > _get_hot_key_threshold(rows))
            .orderBy(desc("size"))
            .take(MAX_HOT_KEYS)
        )
        return cls(marker, [row.marker for row in top_keys])

    def __bool__(self) -> bool:
        return bool(self.values)

    @property
    def lists_all(self) -> bool:
        """Whether the list is guaranteed to include every hot key."""
        return len(self.values) < MAX_HOT_KEYS

    @property
    def rows(self) -> Column:
        """Predicate that is true for rows with a listed key and false (never null) otherwise."""
        is_listed = self.marker.isin(
            [value for value in self.values if value is not None]
        )
        if None in self.values:
            return self.marker.isNull() | is_listed
        return self.marker.isNotNull() & is_listed


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with at most one row per join key.

    Rows with hot keys avoid the shuffle through a broadcast join with just those keys' lookup rows.
    The rest use a regular join, where each key is either within the hot key threshold or accounts
    for less than ``1 / MAX_HOT_KEYS`` of the rows. ``how`` is left, inner, left_semi or left_anti.
    """
    keys = list(keys)
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if any(rows.schema[key].dataType != table.schema[key].dataType for key in keys):
        raise TypeError(f"{keys} must have the same types on both sides")
    hot = HotKeys.find(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(table, keys, how)
    hot_joined_df = rows.where(hot.rows).join(
        broadcast(table.where(hot.rows)), keys, how
    )
    return rows.where(~hot.rows).join(table, keys, how).unionByName(hot_joined_df)


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether ``stored`` is small enough to broadcast.

    The input should be materialized so that it is cheap to scan. A single task counts its cells
    and string bytes, stopping as soon as the row limit is exceeded.
    """
    max_rows = MAX_BROADCAST_CELLS // len(stored.columns)
    byte_lengths = (
        octet_length(name) for name, dtype in stored.dtypes if dtype == "string"
    )
    string_bytes = sum(map(zeroifnull, byte_lengths), lit(0).cast("long")).alias("text")
    limited_df = stored.select(string_bytes).coalesce(1).limit(max_rows + 1)
    row_count, total_bytes = limited_df.agg(
        count("*"), zeroifnull(F.sum("text"))
    ).first()
    return row_count <= max_rows and total_bytes <= MAX_BROADCAST_TEXT_BYTES


def join_materialized(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join a materialized table if it is small enough, otherwise use ``lookup_join``."""
    if fits_broadcast(stored):
        return rows.join(broadcast(stored), list(keys), how)
    return lookup_join(rows, stored, keys, how)


def salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both DataFrames that splits each hot key in ``rows`` into buckets.

    Rows are hashed on the ``spread`` columns into enough buckets to keep each roughly within the
    hot key threshold. ``table`` may have any number of rows per key; these are replicated for each
    bucket, so every matching pair of rows joins on exactly one salt value.
    """
    required_buckets = ceil(count("*") / max(_get_hot_key_threshold(rows), 1)).alias(
        "_parts"
    )
    hot_keys_df = checkpoint(
        rows.groupBy(*keys).agg(required_buckets).where(col("_parts") > 1)
    )
    if hot_keys_df.isEmpty():
        return rows.withColumn(SALT, lit(0)), table.withColumn(SALT, lit(0))
    num_buckets = ifnull("_parts", lit(1))
    row_salt = pmod(xxhash64(*spread), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return (
        join_materialized(rows, hot_keys_df, keys).select(
            *rows.columns, row_salt.alias(SALT)
        ),
        join_materialized(table, hot_keys_df, keys).select(
            *table.columns, all_salts.alias(SALT)
        ),
    )


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join that spreads hot keys across tasks; see ``salt_hot_keys``."""
    salted_df, replicated_df = salt_hot_keys(rows, table, keys, spread)
    return salted_df.join(replicated_df, [*keys, SALT]).drop(SALT)


def exclude_keys(
    rows: DataFrame, unwanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` do not appear in ``unwanted`` (left anti join)."""
    filtered_df = join_materialized(
        rows, checkpoint(unwanted.select(*keys).distinct()), keys, "left_anti"
    )
    return filtered_df.select(*rows.columns)
