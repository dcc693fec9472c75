"""Readers for input tables stored in a data folder as ``<name>.parquet`` or ``<name>.csv``."""

from pyspark.sql import DataFrame, SparkSession

from placewise import schema
from placewise.sources.csv_files import has_quoted_line_breaks, read_csv
from placewise.sources.csv_lines import read_lines
from placewise.sources.folder import Folder

LINE_BREAKS_SETTING = "spark.placewise.csvLineBreaks"

DECLARED_SCHEMAS = {
    "train_players": schema.LABELLED_PLAYERS_SCHEMA,
    "score_players": schema.PLAYERS_SCHEMA,
    "submission_template": schema.SUBMISSION_SCHEMA,
    "player_feed": schema.FEED_SCHEMA,
    "player_csv_lines": schema.CSV_LINES_SCHEMA,
    "run_configs": schema.RUN_CONFIGS_SCHEMA,
}


def locate_table(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return a table's file or folder location. Parquet takes precedence over CSV."""
    for extension in ("parquet", "csv"):
        location = Folder(spark, str(data_dir)) / f"{name}.{extension}"
        if location.exists():
            return location
    raise FileNotFoundError(f"{data_dir} has neither {name}.parquet nor {name}.csv")


def table_signatures(spark: SparkSession, data_dir: str, *names: str) -> list:
    """Return each table's file metadata signature, for change detection."""
    return [locate_table(spark, data_dir, name).signature() for name in names]


def read_table(
    spark: SparkSession, data_dir: str, name: str, line_breaks: bool | None = None
) -> DataFrame:
    """Read a table and enforce its declared schema, if it has one.

    CSV files are split across tasks unless their quoted fields contain line breaks. If neither
    ``line_breaks`` nor ``spark.placewise.csvLineBreaks`` is set, a quick scan detects them.
    """
    path = locate_table(spark, data_dir, name).path
    declared_schema = DECLARED_SCHEMAS.get(name)
    if path.endswith(".csv"):
        if line_breaks is None:
            setting = spark.conf.get(LINE_BREAKS_SETTING, None)
            line_breaks = (
                setting == "true" if setting else has_quoted_line_breaks(spark, path)
            )
        return read_csv(spark, path, declared_schema, line_breaks)
    df = spark.read.parquet(path)
    if declared_schema is None:
        return df
    if "timestamp" in dict(df.dtypes).values():
        # Read timestamps as their stored UTC values, regardless of the session time zone.
        column_types = {field.name: field.dataType for field in df.schema}
        column_types |= {
            column: schema.UTC_TIME
            for column, dtype in df.dtypes
            if dtype == "timestamp"
        }
        df = spark.read.schema(schema.struct(**column_types)).parquet(path)
    return schema.enforce_schema(df, declared_schema, name)


def read_training_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training data: one row per player and match, labelled with the final placement."""
    return read_table(spark, data_dir, "train_players")


def read_scoring_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the players whose placement is to be predicted."""
    return read_table(spark, data_dir, "score_players")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV lines from ``player_exports``, falling back to ``player_csv_lines``."""
    exports_folder = Folder(spark, str(data_dir)) / "player_exports"
    if exports_folder.exists():
        return read_lines(spark, exports_folder.path)
    return read_table(spark, data_dir, "player_csv_lines")
