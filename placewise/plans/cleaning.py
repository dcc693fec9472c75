"""Data quality queries and jobs that detect, count and remove invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from placewise.functions.missing import finite_or_null
from placewise.functions.scalars import (
    explode_records,
    flag,
    matching_rule_names,
    name_at,
    percent,
)
from placewise.operators.columns import unpivot_numeric_columns
from placewise.operators.missing import (
    drop_incomplete,
    fill_with_zero,
    rows_with_missing,
)
from placewise.operators.quantiles import distribution
from placewise.players.cleaning import (
    COMBAT_CAPS,
    is_outlier,
    is_valid_match,
    outlier_rules,
    with_cleaning_stage,
)
from placewise.players.modes import filter_standard_matches
from placewise.players.repairs import repair_counts
from placewise.runtime import cached
from placewise.schema import ID_COLUMNS, LABEL, MEASURES
from placewise.sources.folder import Folder
from placewise.sources.literals import create_small_df
from placewise.sources.tables import read_scoring_players, read_training_players


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training rows with missing values, along with the affected columns."""
    missing_columns = col("missing_columns")
    return rows_with_missing(read_training_players(spark, data_dir)).select(
        *ID_COLUMNS,
        array_join(missing_columns, ",").alias("missing_columns"),
        array_size(missing_columns).alias("missing_count"),
        array_contains(missing_columns, LABEL).alias("label_missing"),
    )


def standard_mode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete training rows from the six standard game modes."""
    return filter_standard_matches(read_training_players(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each training row once for every outlier rule that it matches."""
    matched_rules = when(is_outlier(), matching_rule_names(outlier_rules()))
    return read_training_players(spark, data_dir).select(
        *ID_COLUMNS, explode(matched_rules).alias("rule_no")
    )


def outlier_rule_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete rows matched by each outlier rule, both in total and exclusively."""
    flag_cols = {rule_no: f"rule_{rule_no}" for rule_no in outlier_rules()}
    flagged_df = (
        drop_incomplete(read_training_players(spark, data_dir))
        .select(
            *(
                flag(rule).alias(flag_cols[rule_no])
                for rule_no, rule in outlier_rules().items()
            )
        )
        .withColumn("alone", sum(map(col, flag_cols.values())) == 1)
    )
    return flagged_df.select(
        explode_records(
            {
                "rule_no": rule_no,
                "matched_rows": count_if(col(flag_col) == 1),
                "sole_rows": count_if((col(flag_col) == 1) & col("alone")),
                "matched_percent": percent(F.sum(flag_col), count("*")),
            }
            for rule_no, flag_col in flag_cols.items()
        )
    )


def outlier_cap_calibration(
    spark: SparkSession, data_dir: str, max_removed: int = 1000
) -> DataFrame:
    """Propose the lowest combat caps that each remove at most ``max_removed`` complete rows."""
    unpivoted_df = unpivot_numeric_columns(
        drop_incomplete(read_training_players(spark, data_dir)), list(COMBAT_CAPS)
    )
    value = col("value")
    row_count = col("row_count")
    rows_above = col("value_count") - col("rows_below") - row_count
    is_within_limit = rows_above <= max_removed
    caps_df = create_small_df(
        spark, COMBAT_CAPS.items(), "column_name string, current_cap double"
    )
    cap_stats_df = (
        distribution(unpivoted_df, "value", ["position"])
        .withColumn("column_name", name_at("position", COMBAT_CAPS))
        .join(broadcast(caps_df), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum(when(value > col("current_cap"), row_count)).alias(
                "rows_above_current"
            ),
            F.min(when(is_within_limit, value)).alias("proposed_cap"),
            F.max(when(is_within_limit, rows_above)).alias("rows_above_proposed"),
        )
    )
    all_caps_df = caps_df.join(cap_stats_df, "column_name", "left")
    return all_caps_df.fillna(0, ["rows_above_current", "rows_above_proposed"])


def impossible_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches where a player's kill count is at least the number of complete rows."""
    return (
        drop_incomplete(read_training_players(spark, data_dir))
        .groupBy("match_id")
        .agg(count("*").alias("match_rows"), F.max("kills").alias("max_kills"))
        .where(~is_valid_match())
    )


def clean_training_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid training rows and quarantine the rest with the stage that rejected them."""
    folder = Folder.for_job(spark, "clean_training_rows", output_dir)
    players_df = read_training_players(spark, data_dir)
    with cached(
        with_cleaning_stage(players_df).select(*players_df.columns, "removed_by")
    ) as flagged_df:
        valid_df = folder.write_table(
            "kept", flagged_df.where(isnull("removed_by")).drop("removed_by")
        )
        folder.write_table("quarantine", flagged_df.where(isnotnull("removed_by")))
    return valid_df


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows dropped at each cleaning stage, kept and repaired, per game mode."""
    counts = struct("max_place", "num_groups")
    stage = col("removed_by")
    flagged_df = with_cleaning_stage(read_training_players(spark, data_dir)).withColumn(
        "reported", counts
    )
    return (
        repair_counts(flagged_df)
        .groupBy("match_type")
        .agg(
            count("*").alias("input_rows"),
            count_if(stage == "incomplete").alias("dropped_incomplete"),
            count_if(stage == "outlier").alias("dropped_outlier"),
            count_if(stage == "impossible_match").alias("dropped_match"),
            count_if(stage.isNull()).alias("kept_rows"),
            count_if(stage.isNull() & (counts != col("reported"))).alias(
                "repaired_rows"
            ),
        )
    )


def zero_filled_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing and infinite measures in scoring rows with 0, counting filled values per row."""
    filled_count = sum(flag(finite_or_null(col(name)).isNull()) for name in MEASURES)
    scoring_df = read_scoring_players(spark, data_dir).withColumn(
        "filled_values", filled_count
    )
    return fill_with_zero(scoring_df, MEASURES)
