"""Analysis of player ratings in standard game modes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, stddev_samp

from placewise.players.modes import filter_standard_matches
from placewise.players.ratings import (
    find_contradictions,
    describe_ratings,
    rating_system_flags,
    rating_densities,
)
from placewise.players.tiers import tier_flags
from placewise.schema import LABEL
from placewise.sources.tables import read_training_players


def rating_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List players rated in both systems or in neither, which should never happen."""
    return find_contradictions(
        filter_standard_matches(read_training_players(spark, data_dir))
    )


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the three ratings, grouped by rating system."""
    return describe_ratings(
        filter_standard_matches(read_training_players(spark, data_dir))
    )


def rating_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms for 13 pairs of rating and combat columns."""
    return rating_densities(
        filter_standard_matches(read_training_players(spark, data_dir))
    )


def placement_by_rank_band(
    spark: SparkSession, data_dir: str, band_width: int = 100
) -> DataFrame:
    """Compute placement statistics for each ``rank_points`` band."""
    rating = col("rank_points")
    return (
        filter_standard_matches(read_training_players(spark, data_dir))
        .where(rating_system_flags()["new"])
        .groupBy((rating - rating % band_width).alias("band_start"))
        .agg(
            count("*").alias("row_count"),
            avg(LABEL).alias("placement_mean"),
            stddev_samp(LABEL).alias("placement_std"),
            *(
                avg(in_tier).alias(f"{tier}_share")
                for tier, in_tier in tier_flags().items()
            ),
            avg("kills").alias("kills_mean"),
        )
    )
