"""Shared SQL fragments for the DuckDB reference queries.

Rules and thresholds are intentionally duplicated here so that the SQL validates the Spark code
independently instead of inheriting its bugs.
"""

from collections.abc import Iterable

from placewise.schema import DOUBLE, LABELLED_PLAYERS_SCHEMA, numeric_columns

COLUMNS = LABELLED_PLAYERS_SCHEMA.names
NUMERIC_COLUMNS = numeric_columns(LABELLED_PLAYERS_SCHEMA)
DOUBLE_COLUMNS = [
    field.name for field in LABELLED_PLAYERS_SCHEMA if field.dataType == DOUBLE
]
UNRANKED_COLUMNS = (
    "kill_points",
    "win_points",
    "rank_points",
    "max_place",
    "team_kills",
    "win_place_perc",
)
RANKED_COLUMNS = [name for name in NUMERIC_COLUMNS if name not in UNRANKED_COLUMNS]


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", str(name)) for name in names)


def union(template: str, names: Iterable) -> str:
    """Expand the query ``template`` for each name and combine the results with UNION ALL."""
    return expand_template(template, names, " UNION ALL ")


def nan_to_null_sql(
    relation: str, double_cols: Iterable[str] = tuple(DOUBLE_COLUMNS)
) -> str:
    """Build a subquery that replaces NaN and infinite values in ``double_cols`` with null."""
    # DuckDB may evaluate isnan from Parquet statistics, which exclude NaN.
    replacements = expand_template("CASE WHEN isfinite(#) THEN # END AS #", double_cols)
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


def exact_mean(expr: str, window: str = "") -> str:
    """Build a mean from a six-decimal fixed-point sum, so equal means yield identical doubles."""
    scaled_sum = f"sum(round(({expr}) * 1e6)::HUGEINT) {window}"
    return f"(({scaled_sum})::DOUBLE / (nullif(count({expr}) {window}, 0) * 1e6))"


def place(expr: str, partition_by: str) -> str:
    """Build a descending rank by ``expr`` within each partition. Ties receive the average rank."""
    return f"""CASE WHEN {expr} IS NOT NULL THEN
        rank() OVER (PARTITION BY {partition_by} ORDER BY {expr} DESC NULLS LAST)
        + (count(*) OVER (PARTITION BY {partition_by}, {expr}) - 1) / 2 END"""


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation that is null if either input is constant over non-null pairs."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = expand_template(
        f"min(#) {non_null_filter} < max(#) {non_null_filter}", (x, y), " AND "
    )
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


def r_squared(r: str) -> str:
    """Build an expression for the squared correlation, rounded half-to-even to two decimals."""
    return f"round_even(round(100 * pow({r}, 2), 10), 0) / 100"


def valid_matches_sql(relation: str) -> str:
    """Build a subquery that keeps matches whose row count ``n`` exceeds their maximum kills."""
    return f"""(SELECT *, count(*) OVER (PARTITION BY match_id) AS n FROM {relation}
        QUALIFY n > max(kills) OVER (PARTITION BY match_id))"""


def repair_counts_sql(relation: str) -> str:
    """Build a subquery that applies both repairs and includes the gaps that triggered them.

    ``relation`` must include the match row count as ``n``.
    """
    return f"""(
    WITH modes AS (
        SELECT *, coalesce(contains(match_type, 'squad'), false) AS in_squads,
            coalesce(contains(match_type, 'duo'), false) AS in_duos
        FROM {relation}
    ), gaps AS (
        SELECT *, CASE WHEN in_squads THEN n // 4 WHEN in_duos THEN n // 2 ELSE n END AS expected,
            abs(expected - num_groups) AS gap,
            CASE WHEN in_squads THEN 'squad' WHEN in_duos THEN 'duo' ELSE 'other' END
                AS mode_family,
            CASE WHEN in_squads AND gap >= 8 THEN n // 4 - 4
                WHEN in_duos AND gap >= 5 THEN n // 2 - 1
                WHEN NOT in_squads AND NOT in_duos AND gap > 9 THEN n - 3 END AS new_count,
            max_place AS old_max_place, num_groups AS old_num_groups
        FROM modes
    ), counted AS (
        SELECT * REPLACE (
            coalesce(new_count, max_place) AS max_place,
            coalesce(new_count, num_groups) AS num_groups)
        FROM gaps
    )
    SELECT * REPLACE (
            CASE WHEN max_place - num_groups >= 7 THEN max_place - 2 ELSE num_groups END
            AS num_groups),
        max_place - num_groups AS place_gap, new_count IS NOT NULL AS count_repaired
    FROM counted)"""


TOTAL_DISTANCE = "(ride_distance + walk_distance + swim_distance)"
OUTLIER_RULES = {
    1: "boosts > 22 AND win_place_perc < 0.2",
    2: "win_place_perc = 0 AND boosts::BIGINT + heals > 10",
    3: f"win_place_perc = 1 AND {TOTAL_DISTANCE} = 0",
    4: f"kills >= 2 AND {TOTAL_DISTANCE} = 0",
    5: "weapons_acquired > 30",
    6: "weapons_acquired = 0 AND win_place_perc = 1",
    7: "ride_distance = 0 AND road_kills > 0",
    8: "damage_dealt = 0 AND kills > 0",
    9: "kills > 15 OR headshot_kills > 7 OR kill_streaks > 5 OR longest_kill > 500",
    10: "dbnos > 6",
    11: "revives > 3",
}
IS_OUTLIER = f"({expand_template('(#)', OUTLIER_RULES.values(), ' OR ')})"
IS_COMPLETE = f"({expand_template('# IS NOT NULL', COLUMNS, ' AND ')})"
IS_STANDARD = (
    "(match_type IN ('solo', 'duo', 'squad', 'solo-fpp', 'duo-fpp', 'squad-fpp'))"
)

TRAINING = nan_to_null_sql("train_players")
SCORING = nan_to_null_sql("score_players", DOUBLE_COLUMNS[:-1])
COMPLETE = f"(SELECT * FROM {TRAINING} WHERE {IS_COMPLETE})"
STANDARD = f"(SELECT * FROM {COMPLETE} WHERE {IS_STANDARD})"
CLEAN = valid_matches_sql(f"(SELECT * FROM {COMPLETE} WHERE NOT {IS_OUTLIER})")
LATEST_DELIVERIES = """(SELECT * FROM player_feed QUALIFY row_number()
    OVER (PARTITION BY player_id ORDER BY received_at DESC, delivery_id DESC) = 1)"""
