"""The two rating systems: ``kill_points`` with ``win_points``, and the newer ``rank_points``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from placewise.functions.scalars import any_of, explode_records, matching_rule_names
from placewise.operators.frequencies import ScatterSpec, compute_pair_density
from placewise.operators.profile import QUARTILES, describe

RATING_SYSTEM_BY_COLUMN = {
    "kill_points": "old",
    "win_points": "old",
    "rank_points": "new",
}
RATINGS = tuple(RATING_SYSTEM_BY_COLUMN)
COMBAT_MEASURES = ("kills", "kill_streaks", "damage_dealt", "longest_kill")
DENSITY_BINS = 20


def rating_system_flags() -> dict[str, Column]:
    """Return flags for whether a player is rated in each system. Both 0 and -1 mean unrated."""
    return {
        "old": (col("kill_points") > 0) & (col("win_points") > 0),
        "new": col("rank_points") > 0,
    }


def contradiction_checks() -> dict[str, Column]:
    """Return named predicates that detect players rated in both systems or in neither."""
    unranked = col("rank_points") == -1
    ranked = col("rank_points") > 0
    checks = {}
    for rating_type in ("kill", "win"):
        unrated = col(f"{rating_type}_points") == 0
        checks[f"no_{rating_type}_rating"] = unrated & unranked
        checks[f"{rating_type}_and_rank_rating"] = ~unrated & ranked
    return checks


def find_contradictions(players: DataFrame) -> DataFrame:
    """Return one row for each rating consistency check that a player row fails."""
    checks = contradiction_checks()
    return players.where(any_of(checks.values())).select(
        "player_id",
        "match_id",
        explode(matching_rule_names(checks)).alias("check_name"),
        *RATINGS,
    )


def describe_ratings(players: DataFrame) -> DataFrame:
    """Compute summary statistics per rating and system, including systems with no players."""
    keys = ["rating_system", "column_name"]
    rated_players = players.select(
        explode(matching_rule_names(rating_system_flags())).alias("rating_system"),
        *RATINGS,
    )
    placeholders = players.sparkSession.range(1).select(
        explode_records({"rating_system": system} for system in rating_system_flags())
    )
    summary = describe(
        rated_players.unionByName(placeholders, True), RATINGS, by=["rating_system"]
    )
    return summary.select(
        *keys,
        "value_count",
        "mean_value",
        "std_sample",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def rating_densities(players: DataFrame) -> DataFrame:
    """Compute 2D histograms for each rating/combat measure pair and for the two old ratings."""
    system_flags = rating_system_flags()
    specs = [
        ScatterSpec(rating, measure, system_flags[system])
        for rating, system in RATING_SYSTEM_BY_COLUMN.items()
        for measure in COMBAT_MEASURES
    ]
    specs.append(ScatterSpec("win_points", "kill_points", system_flags["old"]))
    return compute_pair_density(players, specs, DENSITY_BINS)
