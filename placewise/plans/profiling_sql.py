"""DuckDB SQL equivalent of the exact (non-approximate) jobs in ``plans.profiling``."""

from placewise.plans.shared_sql import (
    CLEAN,
    IS_STANDARD,
    NUMERIC_COLUMNS,
    SCORING,
    TRAINING,
    union,
)
from placewise.schema import LABELLED_PLAYERS_SCHEMA, MEASURES, PLAYERS_SCHEMA

COLUMN_PROFILE = f"WITH train AS {TRAINING}, score AS {SCORING} " + " UNION ALL ".join(
    f"""SELECT '{table}_players' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count({field.name}) AS filled_rows, row_count - filled_rows AS missing_rows
    FROM {table}"""
    for table, schema in (("train", LABELLED_PLAYERS_SCHEMA), ("score", PLAYERS_SCHEMA))
    for ordinal, field in enumerate(schema, start=1)
)

NUMERIC_SUMMARY = f"WITH players AS {TRAINING} " + union(
    """SELECT '#' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
        var_pop(x) AS variance_pop, stddev_pop(x) AS std_pop, stddev_samp(x) AS std_sample,
        min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT #::DOUBLE AS x FROM players)""",
    NUMERIC_COLUMNS,
)

MODE_FREQUENCIES = f"""
SELECT match_type, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
    {IS_STANDARD} AS is_standard,
    row_number() OVER (ORDER BY count(*) DESC, match_type)::INT AS ordinal
FROM train_players WHERE match_type IS NOT NULL GROUP BY match_type
"""

FIRST_PLAYERS = """
SELECT row_number() OVER (ORDER BY player_id)::INT AS ordinal, *
FROM train_players QUALIFY ordinal <= 5
"""

SCORING_RANGE_CHECK = f"WITH clean AS {CLEAN}, score AS {SCORING} " + union(
    """SELECT '#' AS column_name, *, (SELECT avg(#) FROM score) AS score_mean,
        (SELECT count(*) FROM score WHERE # IS NULL) AS missing_rows,
        (SELECT count(*) FROM score WHERE # < train_min) AS below_rows,
        (SELECT count(*) FROM score WHERE # > train_max) AS above_rows
    FROM (
        SELECT min(#)::DOUBLE AS train_min, max(#)::DOUBLE AS train_max, avg(#) AS train_mean
        FROM clean
    )""",
    MEASURES,
)
