"""DuckDB SQL equivalent of ``plans.exploration``."""

from placewise.plans.shared_sql import COLUMNS, IS_COMPLETE, STANDARD, TRAINING, union

_HISTOGRAM_TEMPLATE = (
    "SELECT '#', #::VARCHAR, count(*) FROM standard WHERE # IS NOT NULL GROUP BY #"
)
_HISTOGRAM_COLUMNS = (
    "max_place",
    "kill_points",
    "win_points",
    "rank_points",
    "match_rows",
    "match_max_kills",
    "newcomer_kills",
)

EXPLORATION_REPORT = f"""
WITH players AS {TRAINING}, standard AS (
    SELECT *, count(*) OVER (PARTITION BY match_id) AS match_rows,
        max(kills) OVER (PARTITION BY match_id) AS match_max_kills,
        CASE WHEN kill_points = 1000 THEN kills END AS newcomer_kills
    FROM {STANDARD}
)
SELECT 'rows' AS section, 'all' AS item, count(*) AS row_count FROM players
UNION ALL SELECT 'rows', 'complete', count(*) FROM players WHERE {IS_COMPLETE}
UNION ALL SELECT 'rows', 'standard', count(*) FROM standard
UNION ALL {union("SELECT 'missing', '#', count(*) - count(#) FROM players", COLUMNS)}
UNION ALL SELECT 'match_type', match_type, count(*)
    FROM players WHERE match_type IS NOT NULL GROUP BY match_type
UNION ALL {union(_HISTOGRAM_TEMPLATE, _HISTOGRAM_COLUMNS)}
"""
