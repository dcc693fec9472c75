"""Data profiling jobs for the player tables: schemas, distributions and frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from placewise.functions.aggregates import sketch_merge_bucket
from placewise.functions.missing import known, all_not_null
from placewise.functions.scalars import explode_records, double, alias_columns
from placewise.operators.frequencies import find_frequent_values, value_counts
from placewise.operators.ordering import top_n_rows
from placewise.operators.profile import describe, profile_columns
from placewise.operators.quantiles import approximate_quantiles
from placewise.players.cleaning import clean
from placewise.players.modes import is_standard_mode
from placewise.players.ratings import RATINGS
from placewise.schema import LABEL, MEASURES, TEAM_KEYS
from placewise.sources.tables import (
    read_table,
    read_scoring_players,
    read_training_players,
)

PERCENTILES = (10, 25, 50, 75, 90, 99)

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a 0.8% standard error.
SKETCH_BITS = 14


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each training and scoring column: data type, and non-missing and missing counts."""
    training_profile, scoring_profile = (
        profile_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("train_players", "score_players")
    )
    return training_profile.union(scoring_profile)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments, range and exact quartiles of every numeric training column."""
    return describe(read_training_players(spark, data_dir), [*MEASURES, LABEL])


def mode_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per game mode, rank by descending frequency and flag standard modes."""
    return value_counts(read_training_players(spark, data_dir), "match_type").select(
        "match_type",
        "row_count",
        "row_share",
        is_standard_mode().alias("is_standard"),
        col("ordinal").cast("int"),
    )


def first_players(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first ``count`` training rows, ordered by ``player_id``."""
    players = read_training_players(spark, data_dir)
    return top_n_rows(players, ["player_id"], count).select("ordinal", *players.columns)


def scoring_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scoring values outside the cleaned training ranges, where a model must extrapolate."""
    measures = {name: known(name) for name in MEASURES}
    train_stats = (
        clean(read_training_players(spark, data_dir))
        .agg(
            *(
                array(F.min(value), F.max(value), avg(value))
                for value in measures.values()
            )
        )
        .first()
    )
    return read_scoring_players(spark, data_dir).select(
        explode_records(
            {
                "column_name": name,
                "train_min": double(low),
                "train_max": double(high),
                "train_mean": double(mean),
                "score_mean": avg(value),
                "missing_rows": count_if(value.isNull()),
                "below_rows": count_if(value < double(low)),
                "above_rows": count_if(value > double(high)),
            }
            for (name, value), (low, high, mean) in zip(measures.items(), train_stats)
        )
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six quantiles of every numeric training column in a single pass."""
    players = read_training_players(spark, data_dir)
    return approximate_quantiles(players, [*MEASURES, LABEL], PERCENTILES)


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find frequent values (heavy hitters), such as default ratings or a misassigned match id."""
    columns = ["match_id", "match_type", "max_place", *RATINGS]
    frequent_values = find_frequent_values(
        read_training_players(spark, data_dir), columns, share
    )
    return frequent_values.withColumnRenamed("row_count", "estimated_rows")


def approx_mode_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct matches, teams and players per game mode using HyperLogLog sketches."""
    entity_keys = {
        "matches": ["match_id"],
        "teams": TEAM_KEYS,
        "players": ["player_id"],
    }
    sketches = {
        name: hll_sketch_agg(when(all_not_null(*keys), xxhash64(*keys)), SKETCH_BITS)
        for name, keys in entity_keys.items()
    }
    return (
        read_training_players(spark, data_dir)
        .where(isnotnull("match_type"))
        .groupBy("match_type", sketch_merge_bucket())
        .agg(F.count("*").alias("row_count"), *alias_columns(sketches))
        .groupBy("match_type")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in entity_keys
            ),
        )
    )
