"""DuckDB SQL equivalent of ``plans.matches``."""

from placewise.plans.shared_sql import IS_STANDARD, STANDARD, TRAINING

MATCH_SUMMARY = f"""
SELECT match_id, count(*) AS match_rows, count(DISTINCT group_id) AS teams, max(kills) AS max_kills,
    sum(kills)::BIGINT AS total_kills, avg(damage_dealt) AS damage_mean
FROM {TRAINING} WHERE match_id IS NOT NULL GROUP BY match_id
"""

NESTING_VIOLATIONS = f"WITH players AS {TRAINING} " + " UNION ALL ".join(
    f"""SELECT '{key}' AS id_column, {key} AS id_value, '{column}' AS column_name,
        count(DISTINCT {column}) AS distinct_values, count(*) AS row_count
    FROM players WHERE {key} IS NOT NULL GROUP BY {key} HAVING distinct_values > 1"""
    for key, columns in {
        "group_id": ("match_id", "win_place_perc"),
        "match_id": ("match_type", "match_duration", "max_place", "num_groups"),
    }.items()
    for column in columns
)

COHERENT_MATCH_ROWS = """
SELECT * FROM train_players ANTI JOIN (
    SELECT match_id FROM train_players GROUP BY match_id
    HAVING min(match_type) < max(match_type) OR min(match_duration) < max(match_duration)
        OR min(max_place) < max(max_place) OR min(num_groups) < max(num_groups)
) USING (match_id)
"""

OVERSIZED_TEAMS = f"""
SELECT match_id, group_id, count(*) AS team_size, count(DISTINCT player_id) AS distinct_players,
    coalesce(bool_or(NOT {IS_STANDARD}), false) AS custom_mode
FROM train_players WHERE match_id IS NOT NULL AND group_id IS NOT NULL
GROUP BY match_id, group_id HAVING team_size > 4
"""

SUSPECT_MATCH_TEAM_SIZES = """
SELECT match_id, group_id, count(*) AS team_size,
    count(*) OVER (PARTITION BY match_id) AS match_teams,
    row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, group_id) AS ordinal
FROM train_players WHERE match_id IS NOT NULL AND group_id IS NOT NULL
GROUP BY match_id, group_id QUALIFY max(count(*)) OVER (PARTITION BY match_id) > 4
"""

TWO_PLACE_ROWS = f"""
SELECT player_id, group_id, match_id, match_type, match_duration, num_groups, kills, win_place_perc
FROM {STANDARD} WHERE max_place = 2
"""

LOOKUP_MATCH_OR_TEAM = """
WITH sized AS (
    SELECT *, CASE WHEN match_id IS NOT NULL AND group_id IS NOT NULL
        THEN count(*) OVER (PARTITION BY match_id, group_id) END AS team_size
    FROM train_players),
largest AS (
    SELECT match_id, group_id FROM sized WHERE team_size IS NOT NULL
    ORDER BY team_size DESC, match_id, group_id LIMIT 1)
SELECT 'match' AS lookup, * FROM sized WHERE match_id = (SELECT match_id FROM largest)
UNION ALL SELECT 'team', * FROM sized WHERE group_id = (SELECT group_id FROM largest)"""
