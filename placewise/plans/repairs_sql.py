"""DuckDB reference queries for ``plans.repairs``."""

from placewise.plans.shared_sql import COMPLETE, valid_matches_sql, repair_counts_sql

_REPAIRED_CTE = f"WITH repaired AS {repair_counts_sql(valid_matches_sql(COMPLETE))}"

REPAIRED_GROUP_COUNTS = f"""{_REPAIRED_CTE}
SELECT player_id, match_id, n AS match_rows, gap, count_repaired, place_gap, max_place, num_groups
FROM repaired
"""

GROUP_GAP_DISTRIBUTION = f"""{_REPAIRED_CTE}
SELECT stage, mode_family, gap, count(*) AS row_count,
    row_number() OVER (PARTITION BY stage, mode_family ORDER BY gap)::INT AS ordinal
FROM (
    SELECT 'before' AS stage, mode_family, gap FROM repaired
    UNION ALL SELECT 'after', mode_family, abs(expected - num_groups) FROM repaired
) GROUP BY stage, mode_family, gap
"""

REPAIR_SHARES = f"""{_REPAIRED_CTE}
SELECT mode_family, count(*) AS row_count,
    count(*) FILTER (count_repaired) AS count_repaired_rows,
    count(*) FILTER (place_gap >= 7) AS place_repaired_rows,
    count(*) FILTER (num_groups < 0) AS negative_rows,
    100 * count_repaired_rows / row_count AS count_repaired_percent,
    100 * place_repaired_rows / row_count AS place_repaired_percent
FROM repaired GROUP BY mode_family
"""

PLACE_GAP_TAIL = f"""{_REPAIRED_CTE}
SELECT *, place_gap > p99_gap AS in_tail FROM (
    SELECT place_gap, count(*) AS row_count,
        (SELECT avg(place_gap) FROM repaired) AS mean_gap,
        (SELECT round(quantile_cont(place_gap, 0.99), 9) FROM repaired) AS p99_gap
    FROM repaired GROUP BY place_gap
)
"""
