"""Incrementally update the player table and its derived team ranks from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placewise.players.deliveries import (
    RANK_INPUTS,
    merge_deliveries,
    get_or_create_player_table,
)
from placewise.players.matches import apply_per_match, rank_teams_on_damage
from placewise.schema import BIGINT, BOOLEAN, DOUBLE, TEAM_KEYS, TEXT, struct
from placewise.sources.folder import Folder
from placewise.sources.keyed_table import KeyedTable, refresh_groups
from placewise.sources.tables import read_table, read_training_players

TEAM_RANKS_SCHEMA = struct(
    match_id=TEXT,
    group_id=TEXT,
    team_size=BIGINT,
    damage_mean=DOUBLE,
    damage_mean_place=DOUBLE,
    refreshed=BOOLEAN,
)


def merge_feed_into_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert feed records into a stored copy of the training table and return that table."""
    folder = Folder.for_job(spark, "merge_feed_into_players", output_dir)
    player_table = get_or_create_player_table(
        folder / "players", read_training_players(spark, data_dir)
    )
    merge_deliveries(player_table, read_table(spark, data_dir, "player_feed"))
    return player_table.read().drop("received_at")


def refresh_team_ranks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed and recompute the stored team damage ranks for affected matches only."""
    folder = Folder.for_job(spark, "refresh_team_ranks", output_dir)
    player_table = get_or_create_player_table(
        folder / "players", read_training_players(spark, data_dir)
    )
    rank_table = KeyedTable(folder / "team_ranks", TEAM_RANKS_SCHEMA, TEAM_KEYS)

    def rank_teams(players: DataFrame) -> DataFrame:
        ranked = apply_per_match(players, rank_teams_on_damage)
        return ranked.withColumn("refreshed", lit(rank_table.version() is not None))

    refresh_groups(player_table, rank_table, "match_id", RANK_INPUTS, rank_teams)
    merge_deliveries(player_table, read_table(spark, data_dir, "player_feed"))
    refresh_groups(player_table, rank_table, "match_id", RANK_INPUTS, rank_teams)
    return rank_table.read()
