"""The results of ``plans.ranks`` in DuckDB SQL, which ranks player rows instead of teams."""

from placewise.plans.shared_sql import (
    CLEAN,
    COMPLETE,
    RANKED_COLUMNS,
    TRAINING,
    exact_mean,
    place,
    union,
)

_TEAM_WINDOW = "OVER (PARTITION BY match_id, group_id)"


def build_damage_ranks_sql(relation: str) -> str:
    """Build a query for the size, mean damage and rank of each team in ``relation``."""
    return f"""
    SELECT DISTINCT *, {place("damage_mean", "match_id")} AS damage_mean_place FROM (
        SELECT match_id, group_id, count(*) {_TEAM_WINDOW} AS team_size,
            {exact_mean("damage_dealt", _TEAM_WINDOW)} AS damage_mean
        FROM {relation} WHERE match_id IS NOT NULL AND group_id IS NOT NULL
    )"""


TEAM_DAMAGE_RANKING = build_damage_ranks_sql(CLEAN)

KILL_RANK_IN_MATCH = f"""
SELECT player_id, match_id, kills,
    CASE WHEN match_id IS NOT NULL THEN {place("kills", "match_id")} END AS kill_rank
FROM train_players
"""

_TEAM_STATISTICS = f"""
SELECT match_id, group_id, '#' AS feature, count(*) {_TEAM_WINDOW} AS team_size,
    {exact_mean("#", _TEAM_WINDOW)} AS team_mean, max(#::DOUBLE) {_TEAM_WINDOW} AS team_max
FROM players"""

TEAM_STAT_RANKS = f"""
WITH players AS (SELECT * FROM {TRAINING} WHERE match_id IS NOT NULL AND group_id IS NOT NULL)
SELECT DISTINCT *, {place("team_mean", "match_id, feature")} AS mean_place,
    {place("team_max", "match_id, feature")} AS max_place
FROM ({union(_TEAM_STATISTICS, RANKED_COLUMNS)})
"""

TEAM_RELATIVE_RANKS = f"""
WITH ratios AS (
    SELECT match_id, group_id,
        coalesce({exact_mean("damage_dealt", _TEAM_WINDOW)}
            / nullif(sum(damage_dealt) OVER (PARTITION BY match_id), 0), 0) AS damage_share,
        round(avg(coalesce(headshot_kills / nullif(kills, 0), 0)) {_TEAM_WINDOW}, 12) AS headshot_rate,
        sum(revives) {_TEAM_WINDOW} / pow(count(*) {_TEAM_WINDOW}, 2) AS revives_per,
        sum(team_kills) {_TEAM_WINDOW} / pow(count(*) {_TEAM_WINDOW}, 2) AS team_kills_per
    FROM {COMPLETE}
)
SELECT DISTINCT *, {place("team_mean", "match_id, feature")} AS mean_place
FROM ratios
UNPIVOT (team_mean FOR feature IN (damage_share, headshot_rate, revives_per, team_kills_per))
"""

ORDER_RANKS_IN_CUSTOMER = f"""
WITH lines AS (
    SELECT o_orderkey, o_custkey, CASE WHEN isfinite(l_extendedprice) THEN l_extendedprice END AS p
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE o_custkey IS NOT NULL
), described AS (
    SELECT o_orderkey, o_custkey, count(*) OVER whole_order AS line_count,
        {exact_mean("p", "OVER whole_order")} AS price_mean, max(p) OVER whole_order AS price_max,
        price_mean / nullif(avg(p) OVER (PARTITION BY o_custkey), 0) AS price_per_mean
    FROM lines WINDOW whole_order AS (PARTITION BY o_orderkey)
)
SELECT DISTINCT *, {place("price_mean", "o_custkey")} AS price_mean_place,
    {place("price_max", "o_custkey")} AS price_max_place
FROM described
"""
