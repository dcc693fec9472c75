"""Ingestion and export jobs for player tables: raw exports, CSV folders and binary snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placewise.operators.columns import cast_columns
from placewise.operators.profile import profile_columns
from placewise.operators.ranges import compute_column_ranges, infer_narrowest_types
from placewise.schema import LABELLED_PLAYERS_SCHEMA, enforce_schema, numeric_columns
from placewise.sources.csv_files import read_csv, write_csv
from placewise.sources.csv_lines import infer_column_types, parse_player_lines
from placewise.sources.exports import ExportStore, rejected
from placewise.sources.folder import Folder
from placewise.sources.tables import read_export_lines, read_training_players


def ingest_player_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw exports into typed training and scoring tables, quarantining invalid lines.

    Loading is incremental: previously loaded files are skipped. Returns all lines accepted so far.
    """
    store = ExportStore(Folder.for_job(spark, "ingest_player_csv", output_dir))
    store.load(read_export_lines(spark, data_dir))
    return store.read("training").unionByName(
        store.read("scoring"), allowMissingColumns=True
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid export lines with their rejection reasons so they can be fixed upstream."""
    return rejected(parse_player_lines(read_export_lines(spark, data_dir)))


def inferred_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from its values to detect schema drift."""
    return infer_column_types(read_export_lines(spark, data_dir))


def player_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table to CSV and read it back."""
    folder = Folder.for_job(spark, "player_csv_round_trip", output_dir)
    with folder.publishing("train_players.csv") as staging:
        write_csv(read_training_players(spark, data_dir), staging.path)
    return read_csv(
        spark,
        (folder / "train_players.csv").path,
        LABELLED_PLAYERS_SCHEMA,
        line_breaks=True,
    )


def narrowed_player_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the training table downcast to the narrowest numeric types, and report those types.

    The snapshot is read back, and the job fails on a schema or row count mismatch.
    """
    folder = Folder.for_job(spark, "narrowed_player_snapshot", output_dir)
    players = read_training_players(spark, data_dir)
    ranges = folder.write_table(
        "ranges", compute_column_ranges(players, numeric_columns(players.schema))
    )
    downcast_players = cast_columns(players, infer_narrowest_types(players, ranges))
    folder.write_table("snapshot", downcast_players)

    snapshot = enforce_schema(
        folder.read_table("snapshot"), downcast_players.schema, "snapshot"
    )
    if (actual_count := snapshot.count()) != (expected_count := players.count()):
        raise RuntimeError(
            f"the snapshot has {actual_count} rows instead of {expected_count}"
        )
    snapshot_profile = profile_columns(snapshot).select(
        "column_name", col("data_type").alias("stored_type"), "filled_rows"
    )
    return ranges.join(snapshot_profile, "column_name")
