"""DuckDB reference queries for ``plans.submissions``."""

TEMPLATE_MISMATCHES = """
SELECT player_id, coalesce(s.n, 0) AS score_rows, coalesce(t.n, 0) AS template_rows,
    CASE WHEN t.n IS NULL THEN 'not_in_template' WHEN s.n IS NULL THEN 'not_in_scoring'
        ELSE 'count_differs' END AS problem
FROM (SELECT player_id, count(*) AS n FROM score_players GROUP BY player_id) s
FULL JOIN (SELECT player_id, count(*) AS n FROM submission_template GROUP BY player_id) t
    USING (player_id)
WHERE s.n IS DISTINCT FROM t.n
"""
