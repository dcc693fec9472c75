"""DuckDB reference queries for ``plans.cleaning``."""

from placewise.plans.shared_sql import (
    CLEAN,
    COLUMNS,
    COMPLETE,
    IS_COMPLETE,
    IS_OUTLIER,
    OUTLIER_RULES,
    SCORING,
    STANDARD,
    TRAINING,
    expand_template,
    repair_counts_sql,
)
from placewise.schema import MEASURES

INCOMPLETE_ROWS = f"""
SELECT player_id, group_id, match_id,
    concat_ws(',', {expand_template("CASE WHEN # IS NULL THEN '#' END", COLUMNS)}) AS missing_columns,
    {expand_template("(# IS NULL)::INT", COLUMNS, " + ")} AS missing_count,
    win_place_perc IS NULL AS label_missing
FROM {TRAINING} WHERE NOT {IS_COMPLETE}
"""

STANDARD_MODE_ROWS = f"SELECT * FROM {STANDARD}"

OUTLIER_ROWS = f"WITH players AS {TRAINING} " + " UNION ALL ".join(
    f"SELECT player_id, group_id, match_id, {rule_no} AS rule_no FROM players WHERE {rule}"
    for rule_no, rule in OUTLIER_RULES.items()
)

OUTLIER_RULE_SHARES = f"""
WITH judged AS (SELECT *, {expand_template("(#)::INT", OUTLIER_RULES.values(), " + ")} AS hits FROM {COMPLETE})
""" + " UNION ALL ".join(
    f"""SELECT {rule_no} AS rule_no, count(*) FILTER ({rule}) AS matched_rows,
        count(*) FILTER (({rule}) AND hits = 1) AS sole_rows,
        100 * matched_rows / nullif(count(*), 0) AS matched_percent
    FROM judged""" for rule_no, rule in OUTLIER_RULES.items()
)

OUTLIER_CAP_CALIBRATION = f"WITH complete AS {COMPLETE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {cap}::DOUBLE AS current_cap,
        (SELECT count(*) FROM complete WHERE {name} > {cap}) AS rows_above_current,
        proposed::DOUBLE AS proposed_cap,
        (SELECT count(*) FROM complete WHERE {name} > proposed) AS rows_above_proposed
    FROM (
        SELECT min({name}) AS proposed FROM (SELECT {name} FROM complete ORDER BY 1 DESC LIMIT 1001)
    )"""
    for name, cap in dict(
        kills=15, headshot_kills=7, kill_streaks=5, longest_kill=500
    ).items()
)

IMPOSSIBLE_MATCHES = f"""
SELECT match_id, count(*) AS match_rows, max(kills) AS max_kills
FROM {COMPLETE} GROUP BY match_id HAVING count(*) <= max(kills)
"""

CLEAN_TRAINING_ROWS = f"SELECT * EXCLUDE (n) FROM {CLEAN}"

CLEANING_FUNNEL = f"""
WITH screened AS (
    SELECT match_type, count(*) AS input_rows,
        count(*) FILTER (NOT {IS_COMPLETE}) AS dropped_incomplete,
        count(*) FILTER ({IS_COMPLETE} AND {IS_OUTLIER}) AS dropped_outlier
    FROM {TRAINING} GROUP BY match_type
), survivors AS (
    SELECT match_type, count(*) AS kept,
        count(*) FILTER (max_place <> old_max_place OR num_groups <> old_num_groups) AS changed
    FROM {repair_counts_sql(CLEAN)} GROUP BY match_type
)
SELECT screened.*,
    input_rows - dropped_incomplete - dropped_outlier - coalesce(kept, 0) AS dropped_match,
    coalesce(kept, 0) AS kept_rows, coalesce(changed, 0) AS repaired_rows
FROM screened LEFT JOIN survivors USING (match_type)
"""

ZERO_FILLED_SCORING_ROWS = f"""
SELECT * REPLACE ({expand_template("coalesce(#, 0) AS #", MEASURES)}),
    {expand_template("(# IS NULL)::INT", MEASURES, " + ")} AS filled_values
FROM {SCORING}
"""
