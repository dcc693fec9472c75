"""DuckDB reference queries for ``plans.updates``, using full recomputation."""

from placewise.plans.ranks_sql import build_damage_ranks_sql
from placewise.plans.shared_sql import COLUMNS, LATEST_DELIVERIES, nan_to_null_sql

MERGE_FEED_INTO_PLAYERS = f"""
SELECT {", ".join(COLUMNS)}, delivery_id,
    CASE WHEN player_id IN (SELECT player_id FROM train_players) THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM {LATEST_DELIVERIES}
UNION ALL
SELECT DISTINCT *, NULL, 'kept' FROM train_players ANTI JOIN player_feed USING (player_id)
"""

REFRESH_TEAM_RANKS = f"""
WITH touched AS (
    SELECT match_id FROM {LATEST_DELIVERIES}
    UNION SELECT match_id FROM train_players SEMI JOIN player_feed USING (player_id)
)
SELECT *, coalesce(match_id IN (SELECT match_id FROM touched), false) AS refreshed
FROM ({build_damage_ranks_sql(nan_to_null_sql(f"({MERGE_FEED_INTO_PLAYERS})"))})
"""
