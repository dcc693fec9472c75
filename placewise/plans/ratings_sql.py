"""DuckDB reference queries for ``plans.ratings``."""

from placewise.plans.shared_sql import STANDARD, expand_template

_STANDARD_CTE = f"WITH standard AS {STANDARD} "
_RATINGS = ("kill_points", "win_points", "rank_points")
_RATING_SYSTEM_FILTERS = {
    "old": "kill_points > 0 AND win_points > 0",
    "new": "rank_points > 0",
}

RATING_CONTRADICTIONS = _STANDARD_CTE + " UNION ALL ".join(
    f"""SELECT player_id, match_id, '{name}' AS check_name, kill_points, win_points, rank_points
    FROM standard WHERE {predicate}"""
    for name, predicate in {
        "no_kill_rating": "kill_points = 0 AND rank_points = -1",
        "no_win_rating": "win_points = 0 AND rank_points = -1",
        "kill_and_rank_rating": "kill_points <> 0 AND rank_points > 0",
        "win_and_rank_rating": "win_points <> 0 AND rank_points > 0",
    }.items()
)

RATING_SUMMARY = _STANDARD_CTE + " UNION ALL ".join(
    f"""SELECT '{system}' AS rating_system, '{rating}' AS column_name, count(x) AS value_count,
        avg(x) AS mean_value, stddev_samp(x) AS std_sample, min(x) AS min_value,
        quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
        max(x) AS max_value
    FROM (SELECT {rating}::DOUBLE AS x FROM standard WHERE {predicate})"""
    for system, predicate in _RATING_SYSTEM_FILTERS.items()
    for rating in _RATINGS
)

_BIN = """least(19, coalesce(floor(
    20 * (# - min(#) OVER ()) / nullif(max(#) OVER () - min(#) OVER (), 0)), 0))::INT AS #_bin"""
_COLUMN_PAIRS = [
    *(
        (x, y)
        for x in _RATINGS
        for y in ("kills", "kill_streaks", "damage_dealt", "longest_kill")
    ),
    ("win_points", "kill_points"),
]

RATING_PAIR_DENSITY = _STANDARD_CTE + " UNION ALL ".join(
    f"""SELECT '{x}' AS x_column, '{y}' AS y_column, x_bin, y_bin, count(*) AS row_count
    FROM (
        SELECT {expand_template(_BIN, "xy")} FROM (
            SELECT {x}::DOUBLE AS x, {y}::DOUBLE AS y
            FROM standard WHERE {_RATING_SYSTEM_FILTERS["new" if x == "rank_points" else "old"]}
        )
    ) GROUP BY x_bin, y_bin""" for x, y in _COLUMN_PAIRS
)

PLACEMENT_BY_RANK_BAND = f"""
SELECT rank_points // 100 * 100 AS band_start, count(*) AS row_count,
    avg(win_place_perc) AS placement_mean, stddev_samp(win_place_perc) AS placement_std,
    avg((win_place_perc > 0.9143)::INT) AS superior_share,
    avg((win_place_perc < 0.0635)::INT) AS beginner_share, avg(kills) AS kills_mean
FROM {STANDARD} WHERE rank_points > 0 GROUP BY band_start
"""
