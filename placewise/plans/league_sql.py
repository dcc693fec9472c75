"""DuckDB SQL equivalent of ``plans.league``."""

from placewise.plans.shared_sql import correlation, r_squared, union

LEAGUE_CORRELATION_STUDY = union(
    f"""SELECT '#' AS predictor, count(*) AS pairs, avg(#) AS mean_value,
        var_pop(#) AS variance_value, stddev_pop(#) AS std_value,
        covar_pop(#, points) AS covariance,
        {correlation("#", "points")} AS correlation, {r_squared("correlation")} AS r_squared
    FROM league_standings WHERE # IS NOT NULL AND points IS NOT NULL""",
    ("gf", "ga"),
)

LEAGUE_SEASON_CORRELATIONS = f"""
SELECT league_id, season, count(*) AS row_count,
    {correlation("gf", "points")} AS gf_correlation,
    {correlation("ga", "points")} AS ga_correlation,
    {r_squared("gf_correlation")} AS gf_r_squared, {r_squared("ga_correlation")} AS ga_r_squared
FROM league_standings GROUP BY league_id, season
"""
