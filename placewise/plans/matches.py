"""Summaries, lookups and data quality checks for matches and teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
)

from placewise.functions.missing import known
from placewise.functions.scalars import matching_rule_names
from placewise.operators.groups import Groups
from placewise.operators.profile import find_conflicting_values
from placewise.operators.skew import exclude_keys, join_materialized
from placewise.players.matches import MAX_TEAM_SIZE, apply_per_match
from placewise.players.modes import is_standard_mode, filter_standard_matches
from placewise.runtime import scratch_table
from placewise.schema import ID_COLUMNS, LABEL, TEAM_KEYS
from placewise.sources.tables import read_training_players

TEAM_LEVEL_COLUMNS = ("match_id", LABEL)
MATCH_LEVEL_COLUMNS = ("match_type", "match_duration", "max_place", "num_groups")


def find_oversized_teams(players: DataFrame) -> DataFrame:
    """Return teams with more than ``MAX_TEAM_SIZE`` rows, flagging those in a custom mode."""
    return (
        players.dropna(subset=TEAM_KEYS)
        .groupBy(*TEAM_KEYS)
        .agg(
            count("*").alias("team_size"),
            count_distinct("player_id").alias("distinct_players"),
            (count_if(~is_standard_mode()) > 0).alias("custom_mode"),
        )
        .where(col("team_size") > MAX_TEAM_SIZE)
    )


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the row count, team count, kills and mean damage for each match."""
    return (
        read_training_players(spark, data_dir)
        .where(isnotnull("match_id"))
        .groupBy("match_id")
        .agg(
            count("*").alias("match_rows"),
            count_distinct("group_id").alias("teams"),
            F.max("kills").alias("max_kills"),
            F.sum("kills").alias("total_kills"),
            avg(known("damage_dealt")).alias("damage_mean"),
        )
    )


def nesting_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List teams and matches with conflicting values in team-level or match-level columns."""
    players = read_training_players(spark, data_dir)
    team_conflicts = find_conflicting_values(players, "group_id", TEAM_LEVEL_COLUMNS)
    return team_conflicts.union(
        find_conflicting_values(players, "match_id", MATCH_LEVEL_COLUMNS)
    )


def coherent_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop matches with conflicting modes, durations or counts, which indicate an id collision."""
    players = read_training_players(spark, data_dir)
    conflicts = find_conflicting_values(players, "match_id", MATCH_LEVEL_COLUMNS)
    return exclude_keys(
        players, conflicts.withColumnRenamed("id_value", "match_id"), ["match_id"]
    )


def oversized_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List teams with more than four rows, flagging those in a custom mode."""
    return find_oversized_teams(read_training_players(spark, data_dir))


def suspect_match_team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all teams by descending size within each match that has an oversized team."""

    def rank_teams(players: DataFrame, matches: Groups) -> DataFrame:
        teams = matches.subgroups(players, team_size=count("*"))
        teams = matches.attach(
            teams, match_teams=count("*"), largest=F.max("team_size")
        )
        suspect_match_teams = teams.where(col("largest") > MAX_TEAM_SIZE).drop(
            "largest"
        )
        return matches.number(suspect_match_teams, [desc("team_size"), "group_id"])

    return apply_per_match(
        read_training_players(spark, data_dir).select(*TEAM_KEYS), rank_teams
    )


def two_place_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List players in standard matches with only two placements, which indicates a failed start."""
    return (
        filter_standard_matches(read_training_players(spark, data_dir))
        .where(col("max_place") == 2)
        .select(
            *ID_COLUMNS, "match_type", "match_duration", "num_groups", "kills", LABEL
        )
    )


def lookup_match_or_team(
    spark: SparkSession,
    data_dir: str,
    match_id: str | None = None,
    group_id: str | None = None,
) -> DataFrame:
    """Return rows that exactly match ``match_id`` or ``group_id``, with their team size.

    Each id is looked up independently. If neither is given, the largest team's ids are used.
    """
    players = read_training_players(spark, data_dir)
    if match_id is None and group_id is None:
        teams = players.dropna(subset=TEAM_KEYS).groupBy(*TEAM_KEYS).count()
        match_id, group_id, _ = teams.orderBy(desc("count"), *TEAM_KEYS).first() or (
            None,
            None,
            0,
        )
    filters = {
        "match": col("match_id") == match_id,
        "team": col("group_id") == group_id,
    }
    # Both filters return whole teams, so team sizes can be computed without rescanning the table.
    filtered = scratch_table(players.where(filters["match"] | filters["team"]))
    team_sizes = filtered.groupBy(*TEAM_KEYS).agg(count("*").alias("team_size"))
    with_sizes = join_materialized(filtered, scratch_table(team_sizes), TEAM_KEYS)
    return with_sizes.select(
        explode(matching_rule_names(filters)).alias("lookup"),
        *players.columns,
        "team_size"
    )
