"""DuckDB SQL equivalent of ``plans.features``."""

from placewise.plans.shared_sql import (
    CLEAN,
    COLUMNS,
    COMPLETE,
    TOTAL_DISTANCE,
    RANKED_COLUMNS,
    OUTLIER_RULES,
    SCORING,
    TRAINING,
    expand_template,
    exact_mean,
    place,
    valid_matches_sql,
    repair_counts_sql,
)
from placewise.players import full_features, light_features
from placewise.schema import MEASURES

_MATCH = "OVER (PARTITION BY match_id)"
_TEAM = "OVER (PARTITION BY match_id, group_id)"
_CASE_WHEN_HAS_MATCH = "CASE WHEN match_id IS NOT NULL THEN"
_CASE_WHEN_HAS_TEAM = "CASE WHEN match_id IS NOT NULL AND group_id IS NOT NULL THEN"

_ROW_FEATURE_EXPRESSIONS = {
    "solo": "contains(match_type, 'solo')::INT",
    "duo": "contains(match_type, 'duo')::INT",
    "squad": "contains(match_type, 'squad')::INT",
    "event": "regexp_matches(match_type, 'normal|crash|flare')::INT",
    "total_item": "boosts::BIGINT + heals",
    "total_distance": TOTAL_DISTANCE,
    "skill": "headshot_kills::BIGINT + road_kills",
    "sniper": "longest_kill / 100 * weapons_acquired",
    "distance_over_heals": f"{TOTAL_DISTANCE} / nullif(boosts::BIGINT + heals, 0)",
    "distance_over_weapon": f"{TOTAL_DISTANCE} / nullif(weapons_acquired, 0)",
    "distance_over_kills": f"{TOTAL_DISTANCE} / nullif(kills, 0)",
    "kill_streak_rate": "kill_streaks / nullif(kills, 0)",
    "skill_rate": "(headshot_kills::BIGINT + road_kills) / nullif(kills, 0)",
    "headshotrate": "kills / nullif(headshot_kills, 0)",
    "large_map": "(match_duration >= 1625)::INT",
    "crawling": """(boosts BETWEEN 8 AND 10 AND damage_dealt BETWEEN 302 AND 779
        AND longest_kill BETWEEN 53 AND 239)::INT""",
}
_ROW_FEATURE_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in _ROW_FEATURE_EXPRESSIONS.items()
)

ROW_FEATURES = f"""
SELECT player_id, {expand_template("coalesce(#, 0) AS #", _ROW_FEATURE_EXPRESSIONS)}
FROM (SELECT player_id, {_ROW_FEATURE_COLUMNS} FROM {TRAINING})
"""

MATCH_RELATIVE_FEATURES = f"""
SELECT player_id, match_id,
    {expand_template(f"{_CASE_WHEN_HAS_MATCH} # / nullif(avg(#) {_MATCH}, 0) END AS #_per", RANKED_COLUMNS)},
    coalesce({_CASE_WHEN_HAS_MATCH} damage_dealt / nullif(sum(damage_dealt) {_MATCH}, 0) END, 0)
        AS damage_share
FROM {TRAINING}
"""

SIZE_ADJUSTED_FEATURES = f"""
SELECT player_id, {_CASE_WHEN_HAS_MATCH} count(*) {_MATCH} END AS match_rows,
    {_CASE_WHEN_HAS_TEAM} count(*) {_TEAM} END AS team_size,
    {expand_template("# / match_rows AS #_per", ("assists", "dbnos", "kill_place", "kills"))},
    {expand_template("# / match_rows AS #_value", ("kill_streaks", "road_kills"))},
    {expand_template("# / team_size AS #_per", ("revives", "team_kills"))},
    {expand_template("#::DOUBLE * match_rows AS #_value", ("boosts", "heals"))},
    {expand_template("#_distance * match_rows AS #_distance_value", ("ride", "swim", "walk"))},
    weapons_acquired::DOUBLE * match_rows AS weapons_acquired_value
FROM {TRAINING}
"""

PLACEMENT_TIERS = f"""
WITH labelled AS (SELECT player_id, win_place_perc AS y FROM {TRAINING} WHERE y IS NOT NULL)
SELECT *, coalesce(win_place_perc > upper_cut, false)::INT AS superior,
    coalesce(win_place_perc < lower_cut, false)::INT AS beginner
FROM (
    SELECT player_id, y AS win_place_perc,
        (SELECT min(y) FROM labelled
            WHERE y > (SELECT quantile_cont(y, 0.9) + 1e-12 FROM labelled)) AS upper_cut,
        (SELECT max(y) FROM labelled
            WHERE y < (SELECT quantile_cont(y, 0.1) - 1e-12 FROM labelled)) AS lower_cut
    FROM labelled
)
"""

_MINMAX_SCALE_TEMPLATE = (
    "(# - (SELECT min(#) FROM seen)::DOUBLE) / (SELECT {width} FROM seen) AS #".format(
        width="coalesce(nullif(max(#)::DOUBLE - min(#), 0), 1)"
    )
)
MINMAX_SCALED_SCORING_ROWS = f"""
WITH seen AS {COMPLETE} SELECT player_id, {expand_template(_MINMAX_SCALE_TEMPLATE, MEASURES)} FROM {SCORING}
"""

COMPACT_FEATURES = f"""
SELECT player_id, group_id, match_id,
    {expand_template("coalesce(#, 0)::DOUBLE AS #", light_features.COMPACT_FEATURES)}, win_place_perc
FROM (
    SELECT *, {_ROW_FEATURE_COLUMNS}, n AS num, kills / n AS kill_per_matchnum,
        total_item AS healthitems, total_distance AS totaldistance,
        max(kills) {_TEAM} AS max_grp_kills, max({TOTAL_DISTANCE}) {_TEAM} AS max_grp_total_distance
    FROM {repair_counts_sql(CLEAN)}
)
"""

EXPLORATORY_FEATURES = f"""
SELECT {", ".join(COLUMNS)}, solo, duo, squad, event,
    {expand_template(f"max(#) {_TEAM} AS max_grp_#", ("kill_place", "kills", "total_distance"))},
    sniper, coalesce(headshot_kills / nullif(kills, 0), 0) AS headshot_rate, kill_streak_rate,
    distance_over_kills AS kills_per_distance, kills / n AS kill_per, total_item AS healthitems,
    total_distance, skill,
    (win_place_perc > 0.9143)::INT AS superior, (win_place_perc < 0.0635)::INT AS beginner
FROM (SELECT *, {_ROW_FEATURE_COLUMNS} FROM {repair_counts_sql(valid_matches_sql(COMPLETE))})
WHERE NOT (({OUTLIER_RULES[7]}) OR ({OUTLIER_RULES[8]}) OR ({OUTLIER_RULES[9]}))
"""


def _full_features_sql(players_with_size_sql: str, label_sql: str) -> str:
    """Build the 156-feature query, using one window over player rows for each of the 57 ranks."""
    custom_scaled = ("kill_place", "kills", "revives", "vehicle_destroys")
    mean_scaled = [name for name in RANKED_COLUMNS if name not in custom_scaled]
    team_stats = [
        f"{name}_{stat}"
        for name in RANKED_COLUMNS
        for stat in ("mean", "max", "per_mean")
    ]
    return f"""
    WITH own AS (
        SELECT * REPLACE ({_CASE_WHEN_HAS_MATCH} {place("kills", "match_id")} END AS kill_place),
            {_ROW_FEATURE_COLUMNS}, {_CASE_WHEN_HAS_TEAM} count(*) {_TEAM} END AS team_size
        FROM {repair_counts_sql(players_with_size_sql)}
    ), grouped AS (
        SELECT *, {expand_template(f"{_CASE_WHEN_HAS_TEAM} {exact_mean('#', _TEAM)} END AS #_mean", RANKED_COLUMNS)},
            {expand_template(f"{_CASE_WHEN_HAS_TEAM} max(#) {_TEAM} END AS #_max", [*RANKED_COLUMNS, "total_distance"])},
            {expand_template(f"{_CASE_WHEN_HAS_MATCH} nullif(avg(#) {_MATCH}, 0) END AS #_divisor", mean_scaled)},
            n AS kill_place_divisor, n AS kills_divisor, team_size AS revives_divisor,
            large_map + 1 AS vehicle_destroys_divisor
        FROM own
    ), scaled AS (
        SELECT *, {expand_template("# / #_divisor AS #_per", RANKED_COLUMNS)},
            {expand_template("#_mean / #_divisor AS #_per_mean", [*mean_scaled, *custom_scaled[:-1]])},
            {_CASE_WHEN_HAS_TEAM} avg(vehicle_destroys_per) {_TEAM} END AS vehicle_destroys_per_mean,
            kills_max AS max_grp_kills, total_distance_max AS max_grp_total_distance,
            kills / n AS kill_per_matchnum, team_kills / team_size AS team_kills_per,
            {expand_template("# / n AS #_value", ("kill_streaks", "road_kills"))},
            {expand_template("# * n AS #_value", ("ride_distance", "walk_distance", "weapons_acquired"))}
        FROM grouped
    ), placed AS (
        SELECT *, {expand_template(f"{place('#', 'match_id')} AS #_place", team_stats)} FROM scaled
    )
    SELECT player_id, group_id, match_id,
        {expand_template("coalesce(#, 0)::DOUBLE AS #", full_features.FULL_FEATURES)} {label_sql}
    FROM placed
    """


TRAINING_FEATURES = _full_features_sql(CLEAN, ", win_place_perc")
SCORING_FEATURES = _full_features_sql(
    f"(SELECT *, {_CASE_WHEN_HAS_MATCH} count(*) {_MATCH} END AS n FROM {SCORING})", ""
)
