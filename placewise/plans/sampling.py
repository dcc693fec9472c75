"""Reproducible samples and train/validation splits of the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from placewise.models.examples import FEATURES_COL, build_assembler
from placewise.operators.missing import drop_incomplete
from placewise.operators.sampling import (
    TRAIN,
    VALIDATION,
    sample_groups,
    sample_rows,
    split_exactly,
)
from placewise.runtime import checkpoint
from placewise.schema import LABEL, MEASURES
from placewise.sources.folder import Folder
from placewise.sources.tables import read_training_players


def exact_row_sample(
    spark: SparkSession, data_dir: str, size: int = 500_000, seed: int = 42
) -> DataFrame:
    """Randomly sample exactly ``size`` training rows, capped at half of the table."""
    players = read_training_players(spark, data_dir)
    return sample_rows(players, "player_id", min(size, players.count() // 2), seed)


def whole_match_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Sample a fraction of whole matches so that team and match features remain accurate."""
    return sample_groups(
        read_training_players(spark, data_dir), "match_id", fraction, seed
    )


def validation_split_by_row(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Hold out a fraction of players with complete rows; write both splits as labelled vectors."""
    folder = Folder.for_job(spark, "validation_split_by_row", output_dir)
    complete_rows = drop_incomplete(read_training_players(spark, data_dir))
    deduplicated = checkpoint(
        complete_rows.select("player_id", *MEASURES, LABEL).distinct()
    )
    players = split_exactly(deduplicated, "player_id", fraction, seed)
    vectors = build_assembler(MEASURES).transform(players)
    splits = folder.write_tables(
        **{
            split: vectors.where(col("split") == split).select(
                "player_id", LABEL, FEATURES_COL
            )
            for split in (TRAIN, VALIDATION)
        }
    )
    folder.report(
        "shapes",
        {
            split: {"rows": df.count(), "features": len(MEASURES)}
            for split, df in splits.items()
        },
    )
    train, validation = (
        df.select("player_id", lit(split).alias("split"), LABEL)
        for split, df in splits.items()
    )
    return train.union(validation)


def validation_split_by_match(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Hold out a fraction of whole matches to prevent label leakage between teammates."""
    players = read_training_players(spark, data_dir).select("player_id", "match_id")
    return split_exactly(players, "match_id", fraction, seed).distinct()
