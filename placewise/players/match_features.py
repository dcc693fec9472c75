"""Features that compare a player's measures with those of their match and team."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from placewise.functions.aggregates import Aggregate, exact_mean
from placewise.functions.missing import is_floating, known
from placewise.schema import MEASURES, PLAYERS_SCHEMA

# Ratings, max_place and friendly fire do not reflect a team's performance against other teams.
EXCLUDED_MEASURES = (
    "kill_points",
    "max_place",
    "rank_points",
    "team_kills",
    "win_points",
)
COMPARED_MEASURES = tuple(name for name in MEASURES if name not in EXCLUDED_MEASURES)


def team_mean(measure: str) -> Aggregate:
    """Return a measure's mean aggregate, precise enough for equal means to tie when ranked."""
    return (
        exact_mean(known(measure))
        if is_floating(PLAYERS_SCHEMA[measure])
        else avg(measure)
    )


def team_max(measure: str) -> Column:
    """Return a measure's maximum aggregate, as a double."""
    return F.max(known(measure))


def match_means(measures: Iterable[str]) -> dict[str, Column]:
    """Return a ``<measure>_match_mean`` aggregate for each measure."""
    return {f"{measure}_match_mean": avg(known(measure)) for measure in measures}


def adjusted_for_size() -> dict[str, Column]:
    """Normalize measures by ``match_rows`` or ``team_size`` for comparison across match sizes.

    Kills are easier to get in larger matches, so they are divided by the player count. Loot and
    distance are harder to accumulate, so they are multiplied by it.
    """
    match_rows = col("match_rows")
    team_size = col("team_size")
    loot_and_distance_cols = (
        "boosts",
        "heals",
        "ride_distance",
        "swim_distance",
        "walk_distance",
        "weapons_acquired",
    )
    return {
        **{
            f"{m}_per": known(m) / match_rows
            for m in ("assists", "dbnos", "kill_place", "kills")
        },
        **{f"{m}_value": known(m) / match_rows for m in ("kill_streaks", "road_kills")},
        **{f"{m}_per": known(m) / team_size for m in ("revives", "team_kills")},
        **{f"{m}_value": known(m) * match_rows for m in loot_and_distance_cols},
    }
