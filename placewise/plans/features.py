"""Feature engineering jobs, from individual feature groups to the full model input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from placewise.functions.missing import known, finite_or_zero
from placewise.functions.scalars import double, alias_columns
from placewise.operators.correlation import correlate_all
from placewise.operators.groups import Groups
from placewise.operators.missing import drop_incomplete, fill_with_zero
from placewise.operators.quantiles import values_beyond
from placewise.operators.ranges import compute_column_ranges, min_max_scale
from placewise.plans.repairs import count_gaps
from placewise.players.full_features import features_for_scoring, features_for_training
from placewise.players.light_features import analyst_table, compact_table
from placewise.players.match_features import (
    COMPARED_MEASURES,
    adjusted_for_size,
    match_means,
)
from placewise.players.matches import apply_per_match
from placewise.players.modes import MODE_KEYWORDS
from placewise.players.row_features import row_level_features
from placewise.players.tiers import tier_flags
from placewise.schema import ID_COLUMNS, LABEL, MEASURES
from placewise.sources.folder import Folder
from placewise.sources.tables import read_scoring_players, read_training_players

# Candidate features whose correlations are written alongside the exploratory feature table.
CANDIDATE_FEATURES = (
    "max_grp_kill_place",
    "max_grp_kills",
    "max_grp_total_distance",
    "sniper",
    "headshot_rate",
    "kill_streak_rate",
    "kills_per_distance",
)


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive mode flags, totals, ratios and play-style flags from each row; 0 if undefined."""
    players = read_training_players(spark, data_dir)
    return fill_with_zero(
        players.select("player_id", *alias_columns(row_level_features()))
    )


def match_relative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each player's measures by the match mean, and their damage by the match total."""

    def add_match_stats(df: DataFrame, matches: Groups) -> DataFrame:
        total_damage = F.sum(known("damage_dealt"))
        return matches.attach(
            df, **match_means(COMPARED_MEASURES), match_damage=total_damage
        )

    players = read_training_players(spark, data_dir).select(
        *ID_COLUMNS, *COMPARED_MEASURES
    )
    return apply_per_match(players, add_match_stats).select(
        "player_id",
        "match_id",
        *(
            try_divide(known(m), f"{m}_match_mean").alias(f"{m}_per")
            for m in COMPARED_MEASURES
        ),
        finite_or_zero(try_divide("damage_dealt", "match_damage")).alias(
            "damage_share"
        ),
    )


def size_adjusted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize measures by match or team size so that small and full matches are comparable."""

    def add_group_sizes(df: DataFrame, matches: Groups) -> DataFrame:
        df = matches.attach_subgroup(df, team_size=count("*"))
        return matches.attach(df, match_rows=count("*"))

    with_sizes = apply_per_match(
        read_training_players(spark, data_dir), add_group_sizes
    )
    return with_sizes.select(
        "player_id", "match_rows", "team_size", *alias_columns(adjusted_for_size())
    )


def placement_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top and bottom decile placement thresholds and flag players beyond them."""
    labelled = (
        read_training_players(spark, data_dir).select("player_id", LABEL).dropna()
    )
    lower_cutoff, upper_cutoff = values_beyond(labelled, LABEL, lower=0.1, upper=0.9)
    cutoffs = {"upper_cut": double(upper_cutoff), "lower_cut": double(lower_cutoff)}
    return labelled.withColumns({**cutoffs, **tier_flags(upper_cutoff, lower_cutoff)})


def minmax_scaled_scoring_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save measure ranges from complete training rows and use them to min-max scale scoring rows."""
    folder = Folder.for_job(spark, "minmax_scaled_scoring_rows", output_dir)
    ranges = compute_column_ranges(
        drop_incomplete(read_training_players(spark, data_dir)), MEASURES
    )
    measures = read_scoring_players(spark, data_dir).select("player_id", *MEASURES)
    return min_max_scale(measures, folder.write_table("ranges", ranges))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and repair the training table and derive the 156 features of the main model."""
    return features_for_training(read_training_players(spark, data_dir))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the 156 features of the main model for every scoring row."""
    return features_for_scoring(read_scoring_players(spark, data_dir))


def compact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and repair the training table and derive 43 features that do not require ranking."""
    return compact_table(read_training_players(spark, data_dir))


def exploratory_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory feature table, post-repair group gaps and feature correlations."""
    folder = Folder.for_job(spark, "exploratory_features", output_dir)
    players = read_training_players(spark, data_dir)
    columns = [
        *players.columns,
        *MODE_KEYWORDS,
        *CANDIDATE_FEATURES,
        "kill_per",
        "healthitems",
    ]
    columns += ["total_distance", "skill", "superior", "beginner"]
    features = folder.write_table(
        "features", analyst_table(players).select(*columns, "expected_groups", "gap")
    )
    folder.write_tables(
        group_gaps=count_gaps(features),
        correlations=correlate_all(features, [*CANDIDATE_FEATURES, LABEL]),
    )
    return features.select(*columns)
