"""Validate the submission template against the scoring table before running any model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit

from placewise.functions.scalars import first_matching_rule_name
from placewise.sources.tables import read_table, read_scoring_players


def template_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List player IDs whose row counts differ between the scoring table and submission template."""
    scoring = read_scoring_players(spark, data_dir).select(
        "player_id", lit(True).alias("scored")
    )
    template = read_table(spark, data_dir, "submission_template").select(
        "player_id", lit(False)
    )
    score_rows = col("score_rows")
    template_rows = col("template_rows")
    mismatch_rules = {
        "not_in_template": template_rows == 0,
        "not_in_scoring": score_rows == 0,
        "count_differs": score_rows != template_rows,
    }
    return (
        scoring.union(template)
        .groupBy("player_id")
        .agg(
            count_if("scored").alias("score_rows"),
            count_if(~col("scored")).alias("template_rows"),
        )
        .withColumn("problem", first_matching_rule_name(mismatch_rules))
        .where(isnotnull("problem"))
    )
