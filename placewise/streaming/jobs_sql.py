"""DuckDB reference queries for the output of ``streaming.jobs`` after processing the whole feed."""

from placewise.plans.shared_sql import (
    COLUMNS,
    IS_COMPLETE,
    IS_OUTLIER,
    OUTLIER_RULES,
    LATEST_DELIVERIES,
    nan_to_null_sql,
)

_DELIVERIES = f"(SELECT DISTINCT * FROM {nan_to_null_sql('player_feed')})"
_FIRST_RULE = " ".join(
    f"WHEN {rule} THEN {number}" for number, rule in OUTLIER_RULES.items()
)

STREAM_SCREEN_DELIVERIES = f"""
SELECT delivery_id, player_id,
    CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete' WHEN {IS_OUTLIER} THEN 'outlier'
        ELSE 'accepted' END AS verdict,
    CASE WHEN NOT {IS_COMPLETE} THEN NULL {_FIRST_RULE} END AS first_rule
FROM {_DELIVERIES}
"""

STREAM_LATEST_PLAYERS = f"""
SELECT {", ".join(COLUMNS)}, delivery_id, versions
FROM {LATEST_DELIVERIES}
JOIN (SELECT player_id, count(DISTINCT delivery_id) AS versions FROM player_feed GROUP BY player_id)
    USING (player_id)
"""

STREAM_MATCH_SUMMARY = f"""
SELECT match_id, count(*) AS players, count(win_place_perc) AS placed_players,
    max(kills) AS max_kills, sum(kills)::BIGINT AS total_kills,
    coalesce(players > max_kills, false) AS plausible
FROM {nan_to_null_sql(LATEST_DELIVERIES)} WHERE match_id IS NOT NULL GROUP BY match_id
"""

STREAM_DAILY_QUALITY = f"""
SELECT ended_at::DATE AS play_date, count(*) AS deliveries,
    count(*) FILTER (received_at > ended_at + INTERVAL 1 HOUR) AS late_deliveries,
    count(*) FILTER (NOT {IS_COMPLETE}) AS incomplete_deliveries,
    count(*) FILTER ((rank_points = -1 AND (kill_points = 0 OR win_points = 0))
        OR (rank_points > 0 AND (kill_points <> 0 OR win_points <> 0))) AS contradictory_deliveries
FROM {_DELIVERIES} WHERE ended_at IS NOT NULL GROUP BY play_date
"""
