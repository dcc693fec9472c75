"""Correlation of goals for and goals against with points in football league tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from placewise.functions.aggregates import pearson
from placewise.functions.scalars import r_squared
from placewise.operators.columns import cast_columns, drop_columns, select_by_position
from placewise.operators.correlation import correlate_pairs
from placewise.sources.folder import Folder
from placewise.sources.tables import read_table

PREDICTORS = ("gf", "ga")


def league_correlation_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the league table and correlate goals with points on the snapshot.

    Column names vary across league tables but the order is fixed, so goals for, goals against
    and points are taken from the second, third and last column.
    """
    folder = Folder.for_job(spark, "league_correlation_study", output_dir)
    snapshot = folder.write_table(
        "snapshot", read_table(spark, data_dir, "league_standings")
    )
    clubs = select_by_position(snapshot, gf=1, ga=2, points=-1)
    clubs = cast_columns(clubs, dict.fromkeys(clubs.columns, "bigint"))
    correlations = correlate_pairs(
        clubs, {name: (name, "points") for name in PREDICTORS}
    )
    return drop_columns(correlations, "changed_pairs").withColumnRenamed(
        "name", "predictor"
    )


def league_season_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate goals with points for each league and season."""
    correlations = {name: pearson(col(name), col("points")) for name in PREDICTORS}
    return (
        read_table(spark, data_dir, "league_standings")
        .groupBy("league_id", "season")
        .agg(
            count("*").alias("row_count"),
            *(r.alias(f"{name}_correlation") for name, r in correlations.items()),
            *(
                r_squared(r).alias(f"{name}_r_squared")
                for name, r in correlations.items()
            ),
        )
    )
