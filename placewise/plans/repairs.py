"""Team count repairs and the statistics that justify their thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from placewise.functions.scalars import explode_records, double, percent
from placewise.operators.groups import Groups
from placewise.operators.missing import drop_incomplete
from placewise.operators.ordering import with_ordinal
from placewise.operators.quantiles import distribution, quantile
from placewise.players.cleaning import filter_valid_matches
from placewise.players.matches import apply_per_match
from placewise.players.modes import mode_family
from placewise.players.repairs import is_place_repaired, repair_counts
from placewise.sources.tables import read_training_players


def _load_repaired_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and repair the complete training rows of valid matches, including outliers."""

    def filter_players(players: DataFrame, matches: Groups) -> DataFrame:
        return filter_valid_matches(drop_incomplete(players), matches)

    return repair_counts(
        apply_per_match(read_training_players(spark, data_dir), filter_players)
    )


def count_gaps(repaired_players: DataFrame) -> DataFrame:
    """Count rows by mode family and gap from the expected team count, before and after repair."""
    gap_after = F.abs(col("expected_groups") - col("num_groups"))
    gaps = repaired_players.select(
        mode_family().alias("mode_family"),
        explode_records(
            [
                {"stage": "before", "gap": col("gap")},
                {"stage": "after", "gap": gap_after},
            ]
        ),
    )
    return gaps.groupBy("stage", "mode_family", "gap").agg(
        count("*").alias("row_count")
    )


def repaired_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired ``num_groups`` and ``max_place`` with the gaps that triggered each repair."""
    return _load_repaired_players(spark, data_dir).select(
        "player_id",
        "match_id",
        "match_rows",
        "gap",
        "count_repaired",
        "place_gap",
        "max_place",
        "num_groups",
    )


def group_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team count gap frequencies before and after repair, numbered by ascending gap."""
    counts = count_gaps(_load_repaired_players(spark, data_dir))
    numbered = with_ordinal(counts, ["gap"], by=["stage", "mode_family"])
    return numbered.withColumn("ordinal", col("ordinal").cast("int"))


def repair_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of rows affected by each repair, per mode family."""
    row_count = count("*")
    count_repairs = count_if("count_repaired")
    place_repairs = count_if(is_place_repaired())
    return (
        _load_repaired_players(spark, data_dir)
        .groupBy(mode_family().alias("mode_family"))
        .agg(
            row_count.alias("row_count"),
            count_repairs.alias("count_repaired_rows"),
            place_repairs.alias("place_repaired_rows"),
            count_if(col("num_groups") < 0).alias("negative_rows"),
            percent(count_repairs, row_count).alias("count_repaired_percent"),
            percent(place_repairs, row_count).alias("place_repaired_percent"),
        )
    )


def place_gap_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ``place_gap`` and flag gaps above the 99th percentile."""
    gaps = distribution(_load_repaired_players(spark, data_dir), "place_gap")
    p99 = double(gaps.agg(quantile("place_gap", 0.99)).first()[0])
    return gaps.select(
        "place_gap",
        "row_count",
        col("mean_value").alias("mean_gap"),
        p99.alias("p99_gap"),
        (col("place_gap") > p99).alias("in_tail"),
    )
