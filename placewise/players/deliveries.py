"""Deduplicate player feed deliveries and upsert them into the player table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from placewise.operators.copies import split_by_key_uniqueness
from placewise.operators.versions import latest_per_key
from placewise.runtime import checkpoint
from placewise.schema import (
    BIGINT,
    LABELLED_PLAYERS_SCHEMA,
    TEAM_KEYS,
    TEXT,
    UTC_TIME,
    struct,
)
from placewise.sources.folder import Folder
from placewise.sources.keyed_table import KeyedTable

# Sort key for versions of a player's row; the greatest value is the latest version.
RECENCY_COLUMNS = ("received_at", "delivery_id")

STORED_PLAYERS_SCHEMA = struct(
    LABELLED_PLAYERS_SCHEMA, delivery_id=BIGINT, merge_action=TEXT, received_at=UTC_TIME
)
# Columns needed to compute team ranks, included in the table's index for lookups by match.
RANK_INPUTS = (*TEAM_KEYS, "damage_dealt")


def get_latest_deliveries(feed: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each player's latest delivery, plus any ``aggregates`` over all their deliveries."""
    return latest_per_key(feed, ["player_id"], RECENCY_COLUMNS, **aggregates)


def get_or_create_player_table(
    folder: Folder, initial_players: DataFrame
) -> KeyedTable:
    """Return the player table in ``folder``, creating it from ``initial_players`` if needed."""
    table = KeyedTable(
        folder, STORED_PLAYERS_SCHEMA, ["player_id"], indexes={"match_id": RANK_INPUTS}
    )
    if table.version() is None:
        null_recency_cols = {
            name: lit(None).cast(STORED_PLAYERS_SCHEMA[name].dataType)
            for name in RECENCY_COLUMNS
        }
        unique_rows, duplicate_rows = split_by_key_uniqueness(
            initial_players, ["player_id"]
        )
        deduplicated = unique_rows.union(duplicate_rows.distinct())
        table.create(
            deduplicated.withColumns({**null_recency_cols, "merge_action": lit("kept")})
        )
    return table


def merge_deliveries(table: KeyedTable, feed: DataFrame) -> None:
    """Upsert deliveries that are newer than the stored rows.

    Stored rows retain their delivery metadata, so merges are idempotent and order-independent.
    ``merge_action`` is always relative to the initial load.
    """
    latest = checkpoint(get_latest_deliveries(feed))
    existing = table.read(among=latest.select("player_id")).select(
        "player_id",
        F.struct(*RECENCY_COLUMNS).alias("stored"),
        col("merge_action").alias("origin"),
    )
    is_new = isnull("origin") | (col("origin") == "inserted")
    changes = checkpoint(
        latest.join(existing, "player_id", "left")
        .where(
            isnull("stored.delivery_id") | (F.struct(*RECENCY_COLUMNS) > col("stored"))
        )
        .withColumn("merge_action", when(is_new, "inserted").otherwise("updated"))
    )
    if not changes.isEmpty():
        table.upsert(changes, table.version() + 1)
