"""Data cleaning rules for the training table.

Cleaning has three stages: drop incomplete rows, drop outliers, then drop every match in which a
player's kill count is at least the match's remaining row count.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, when

from placewise.functions.missing import any_missing, known
from placewise.functions.scalars import any_of, first_matching_rule_name, none_of
from placewise.operators.groups import Groups
from placewise.operators.missing import drop_incomplete
from placewise.players.matches import apply_per_match
from placewise.players.row_features import total_distance, total_items
from placewise.schema import LABEL, LABELLED_PLAYERS_SCHEMA

# Maximum plausible value of each combat measure.
COMBAT_CAPS = {"kills": 15, "headshot_kills": 7, "kill_streaks": 5, "longest_kill": 500}
COMBAT_RULES = (7, 8, 9)


def outlier_rules() -> dict[int, Column]:
    """Return numbered predicates for cheating or recording errors. Missing values never match."""
    placement = known(LABEL)
    kills = col("kills")
    weapons = col("weapons_acquired")
    won = placement == 1
    never_moved = total_distance() == 0
    return {
        1: (col("boosts") > 22) & (placement < 0.2),
        2: (placement == 0) & (total_items() > 10),
        3: won & never_moved,
        4: (kills >= 2) & never_moved,
        5: weapons > 30,
        6: won & (weapons == 0),
        7: (col("ride_distance") == 0) & (col("road_kills") > 0),
        8: (col("damage_dealt") == 0) & (kills > 0),
        9: any_of(known(measure) > cap for measure, cap in COMBAT_CAPS.items()),
        10: col("dbnos") > 6,
        11: col("revives") > 3,
    }


def is_outlier() -> Column:
    """Return true for rows that match any outlier rule."""
    return any_of(outlier_rules().values())


def remove_outliers(
    players: DataFrame, rule_numbers: Iterable[int] | None = None
) -> DataFrame:
    """Drop rows that match any of the given outlier rules (all rules by default)."""
    rules = outlier_rules()
    return players.where(none_of(rules[number] for number in rule_numbers or rules))


def row_rejection_reason() -> Column:
    """Return 'incomplete' or 'outlier' for rows that fail row-level validation, otherwise null."""
    return first_matching_rule_name(
        {"incomplete": any_missing(LABELLED_PLAYERS_SCHEMA), "outlier": is_outlier()}
    )


def is_valid_match() -> Column:
    """Return true where no kill count exceeds the number of other players in the match."""
    return col("match_rows") > col("max_kills")


def filter_valid_matches(players: DataFrame, matches: Groups) -> DataFrame:
    """Keep rows from valid matches and add the match row count as ``match_rows``."""
    with_stats = matches.attach(
        players, match_rows=count("*"), max_kills=F.max("kills")
    )
    return with_stats.where(is_valid_match()).drop("max_kills")


def filter_valid_rows(players: DataFrame) -> DataFrame:
    """Apply the two row-level cleaning stages: drop incomplete rows and outliers."""
    return remove_outliers(drop_incomplete(players))


def trusted(players: DataFrame, matches: Groups) -> DataFrame:
    """Apply all three cleaning stages and add ``match_rows``, counted over the remaining rows."""
    return filter_valid_matches(filter_valid_rows(players), matches)


def clean(players: DataFrame) -> DataFrame:
    """Apply all three cleaning stages, preserving the input schema."""
    return apply_per_match(players, trusted).select(*players.columns)


def with_cleaning_stage(players: DataFrame) -> DataFrame:
    """Add ``removed_by`` (the stage that would drop the row, or null) and ``match_rows``."""

    def tag_rows(df: DataFrame, matches: Groups) -> DataFrame:
        is_valid_row = isnull("removed_by")
        with_stats = matches.attach(
            df.withColumn("removed_by", row_rejection_reason()),
            match_rows=count_if(is_valid_row),
            max_kills=F.max(when(is_valid_row, col("kills"))),
        )
        stage = coalesce("removed_by", when(~is_valid_match(), "impossible_match"))
        return with_stats.select(*df.columns, stage.alias("removed_by"), "match_rows")

    return apply_per_match(players, tag_rows)
