"""Transformations on players grouped by match and by team within each match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from placewise.functions.aggregates import exact_mean
from placewise.functions.missing import known
from placewise.operators.groups import GroupTransform, Groups, per_group

MAX_TEAM_SIZE = 4


def apply_per_match(
    players: DataFrame,
    transform: GroupTransform,
    sized_by: DataFrame | None = None,
    fan_out: int = 1,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Apply ``transform`` per match, with teams as subgroups; see ``per_group``."""
    return per_group(
        players, "match_id", transform, "group_id", sized_by, fan_out, rows_per_task
    )


def rank_teams_on_damage(players: DataFrame, matches: Groups) -> DataFrame:
    """Return one row per team with its size, mean damage and damage rank within the match."""
    teams = matches.subgroups(
        players, team_size=count("*"), damage_mean=exact_mean(known("damage_dealt"))
    )
    return matches.rank(teams, "damage_mean", "damage_mean_place", weight="team_size")
