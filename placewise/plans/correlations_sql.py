"""DuckDB reference queries for ``plans.correlations``."""

from collections.abc import Sequence

from placewise.plans.features_sql import COMPACT_FEATURES, TRAINING_FEATURES
from placewise.plans.shared_sql import (
    NUMERIC_COLUMNS,
    TRAINING,
    LATEST_DELIVERIES,
    correlation,
    expand_template,
    r_squared,
    union,
    nan_to_null_sql,
)
from placewise.players.full_features import FULL_FEATURES
from placewise.players.light_features import HAND_MADE_FEATURES


def _pairwise_correlation_sql(source_sql: str, columns: Sequence[str]) -> str:
    def build_column_query(column_a: str) -> str:
        pair_template = f"""{{'column_a': '{column_a}', 'column_b': '#', 'pairs': regr_count({column_a}, #)::BIGINT,
            'covariance': covar_pop({column_a}, #), 'correlation': {correlation(column_a, "#")}}}"""
        return f"SELECT unnest([{expand_template(pair_template, columns)}], recursive := true) FROM examined"

    return f"WITH examined AS ({source_sql}) " + " UNION ALL ".join(
        map(build_column_query, columns)
    )


CORRELATION_MATRIX = _pairwise_correlation_sql(TRAINING, NUMERIC_COLUMNS)

DERIVED_FEATURE_CORRELATIONS = f"""
SELECT column_a, column_b, correlation
FROM ({_pairwise_correlation_sql(COMPACT_FEATURES, [*HAND_MADE_FEATURES, "win_place_perc"])})
"""

_LABEL_CORRELATION_TEMPLATE = (
    f"{{'feature': '#', 'correlation': {correlation('#', 'win_place_perc')}}}"
)

FEATURE_LABEL_R_SQUARED = f"""
SELECT *, {r_squared("correlation")} AS r_squared,
    row_number() OVER (ORDER BY r_squared DESC NULLS LAST, feature)::INT AS ordinal
FROM (
    SELECT unnest([{expand_template(_LABEL_CORRELATION_TEMPLATE, FULL_FEATURES)}], recursive := true)
    FROM ({TRAINING_FEATURES})
)
"""

CORRECTION_CORRELATIONS = f"""
WITH earlier AS (SELECT DISTINCT * FROM {TRAINING}), later AS {nan_to_null_sql(LATEST_DELIVERIES)}
""" + union(
    f"""SELECT '#' AS column_name, count(x = y) AS pairs, count(*) FILTER (x <> y) AS changed_pairs,
        {correlation("x", "y")} AS correlation
    FROM (SELECT earlier.# AS x, later.# AS y FROM earlier JOIN later USING (player_id))""",
    NUMERIC_COLUMNS,
)
