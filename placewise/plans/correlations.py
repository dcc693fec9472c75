"""Correlations among measures, features and the placement label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from placewise.functions.scalars import r_squared
from placewise.operators.correlation import correlate_all, correlate_tables
from placewise.operators.ordering import top_n_rows
from placewise.operators.skew import join_materialized
from placewise.players.deliveries import get_latest_deliveries
from placewise.players.full_features import FULL_FEATURES, features_for_training
from placewise.players.light_features import HAND_MADE_FEATURES, compact_table
from placewise.runtime import scratch_table
from placewise.schema import LABEL, MEASURES
from placewise.sources.tables import read_table, read_training_players


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covariance and correlation for all pairs of numeric training columns."""
    return correlate_all(read_training_players(spark, data_dir), [*MEASURES, LABEL])


def derived_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the ten engineered compact features with each other and the placement label."""
    features_df = compact_table(read_training_players(spark, data_dir))
    correlations_df = correlate_all(features_df, [*HAND_MADE_FEATURES, LABEL])
    return correlations_df.select("column_a", "column_b", "correlation")


def feature_label_r_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 156 model features by univariate R-squared against the placement label."""
    features_df = features_for_training(read_training_players(spark, data_dir))
    label_correlations_df = (
        correlate_all(features_df, [*FULL_FEATURES, LABEL])
        .where((col("column_a") != LABEL) & (col("column_b") == LABEL))
        .select(col("column_a").alias("feature"), "correlation")
        .withColumn("r_squared", r_squared(col("correlation")))
    )
    return top_n_rows(
        label_correlations_df,
        [desc_nulls_last("r_squared"), "feature"],
        len(FULL_FEATURES),
    )


def correction_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate original and corrected values per column to measure the impact of corrections."""
    columns = [*MEASURES, LABEL]
    feed_df = read_table(spark, data_dir, "player_feed")
    corrected_df = scratch_table(
        get_latest_deliveries(feed_df).select("player_id", *columns)
    )
    players_df = read_training_players(spark, data_dir).select("player_id", *columns)
    affected_df = join_materialized(
        players_df, corrected_df.select("player_id"), ["player_id"], "left_semi"
    )
    return correlate_tables(
        affected_df.distinct(), corrected_df, "player_id", columns
    ).select(col("name").alias("column_name"), "pairs", "changed_pairs", "correlation")
