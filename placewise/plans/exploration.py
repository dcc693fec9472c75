"""Exploratory data analysis (EDA) of the training table, saved as chart data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from placewise.functions.missing import any_missing, is_missing
from placewise.functions.scalars import explode_records
from placewise.operators.correlation import correlate_all
from placewise.plans.matches import find_oversized_teams
from placewise.players.modes import is_standard_mode, filter_standard_matches
from placewise.players.ratings import (
    RATINGS,
    find_contradictions,
    describe_ratings,
    rating_densities,
)
from placewise.runtime import map_concurrently
from placewise.schema import LABEL, MEASURES
from placewise.sources.folder import Folder
from placewise.sources.tables import read_training_players

STARTING_KILL_POINTS = 1000


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all EDA tables to one folder and return the counts table.

    The tables are published together under ``report``, replacing any previous output.
    """
    folder = Folder.for_job(spark, "exploration_report", output_dir)
    players = read_training_players(spark, data_dir)
    with folder.publishing("report") as report:
        # The filter reads every column. Materialize it so downstream queries can prune columns.
        standard_players = report.write_table(
            "standard_rows", filter_standard_matches(players)
        )
        analyses = {
            "counts": lambda: chart_counts(players, standard_players),
            "unlabelled_rows": lambda: players.where(is_missing(players.schema[LABEL])),
            "oversized_teams": lambda: find_oversized_teams(players),
            "correlations": lambda: correlate_all(standard_players, [*MEASURES, LABEL]),
            "rating_summaries": lambda: describe_ratings(standard_players),
            "rating_densities": lambda: rating_densities(standard_players),
            "rating_contradictions": lambda: find_contradictions(standard_players),
        }
        map_concurrently(
            spark, lambda name: report.write_table(name, analyses[name]()), analyses
        )
    return (folder / "report").read_table("counts")


def chart_counts(players: DataFrame, standard_players: DataFrame) -> DataFrame:
    """Count rows by ``section`` and ``item`` for every bar chart in the report."""
    is_complete = ~any_missing(players.schema)
    conditions = {
        ("rows", "all"): lit(True),
        ("rows", "complete"): is_complete,
        ("rows", "standard"): is_complete & is_standard_mode(),
        **{("missing", field.name): is_missing(field) for field in players.schema},
    }
    totals = players.select(
        explode_records(
            {"section": section, "item": item, "row_count": count_if(condition)}
            for (section, item), condition in conditions.items()
        )
    )
    player_sections = {name: col(name) for name in ("max_place", *RATINGS)}
    player_sections["newcomer_kills"] = when(
        col("kill_points") == STARTING_KILL_POINTS, col("kills")
    )
    matches = standard_players.groupBy("match_id").agg(
        count("*").alias("size"), F.max("kills").alias("most_kills")
    )
    match_sections = {"match_rows": col("size"), "match_max_kills": col("most_kills")}
    sections = [
        totals,
        _build_histograms(players, {"match_type": col("match_type")}, weight=lit(1)),
        _build_histograms(standard_players, player_sections, weight=lit(1)),
        _build_histograms(matches, match_sections, weight=col("size")),
    ]
    return reduce(DataFrame.union, sections)


def _build_histograms(
    df: DataFrame, sections: dict[str, Column], weight: Column
) -> DataFrame:
    items = explode_records(
        {"section": name, "item": value} for name, value in sections.items()
    )
    return (
        df.select(items, weight.alias("weight"))
        .where(isnotnull("item"))
        .groupBy("section", "item")
        .agg(F.sum("weight").alias("row_count"))
        .withColumn("item", col("item").cast("string"))
    )
