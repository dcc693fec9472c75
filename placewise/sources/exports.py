"""Incremental, exactly-once ingestion of raw player exports into typed tables."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, ifnull, isnotnull, lit, when, xxhash64

from placewise.functions.scalars import explode_if
from placewise.operators.skew import join_materialized
from placewise.runtime import scratch_table
from placewise.schema import INT, LABELLED_PLAYERS_SCHEMA, PLAYERS_SCHEMA, TEXT, struct
from placewise.sources.csv_lines import parse_player_lines
from placewise.sources.folder import Folder

LINEAGE_COLUMNS = ("file_name", "line_no")
REJECTION_SCHEMA = struct(reason=TEXT, bad_column=TEXT, line_text=TEXT)
TABLE_SCHEMAS = {
    "training": LABELLED_PLAYERS_SCHEMA,
    "scoring": PLAYERS_SCHEMA,
    "quarantine": REJECTION_SCHEMA,
}
STORED_LINE_SCHEMA = struct(
    struct(file_name=TEXT, line_no=INT),
    LABELLED_PLAYERS_SCHEMA,
    REJECTION_SCHEMA,
    table=TEXT,
)
MAX_NAMED_FILES = 20


class ExportChangedError(ValueError):
    """Raised when previously loaded lines no longer match their source file."""


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_player_lines``, with their raw text and reason."""
    reason = explode_if(isnotnull("reason"), col("reason"))
    return parsed_df.select(
        *LINEAGE_COLUMNS, reason.alias("reason"), "bad_column", "line_text"
    )


@dataclass(frozen=True)
class ExportStore:
    """Stores the ``training``, ``scoring`` and ``quarantine`` tables and a ``files`` manifest.

    Each load commits to all four tables with one atomic rename. If a load is interrupted, none of
    its files are marked as loaded, and the next load retries them.
    """

    folder: Folder

    def load(self, lines_df: DataFrame) -> None:
        """Ingest new files and any lines appended to previously loaded files.

        If a loaded file has changed in any other way, nothing is ingested and
        ``ExportChangedError`` is raised with the file's name.
        """
        if self._loads():
            lines_df = self._pending(lines_df)
            if lines_df is None:
                return
        else:
            lines_df = lines_df.withColumn("is_new", lit(True))
        is_rejected = isnotnull("reason")
        training_case = when(col("labelled"), "training")
        target_table = when(is_rejected, "quarantine").otherwise(
            training_case.otherwise("scoring")
        )
        routed_df = (
            parse_player_lines(lines_df.drop("is_new"))
            .withColumns(
                {
                    "table": target_table,
                    "line_text": when(is_rejected, col("line_text")),
                }
            )
            .select(*STORED_LINE_SCHEMA.names)
        )
        with (self.folder / "loads").publishing(uuid.uuid4().hex) as staged:
            routed_df.write.parquet((staged / "lines").path, partitionBy="table")
            staged.write_table("files", _describe_files(lines_df.where("is_new")))

    def read(self, table_name: str) -> DataFrame:
        """Read one of the four tables across all committed loads."""
        reader = self.folder.spark.read
        loads = self._loads()
        if table_name == "files":
            file_stats_df = reader.parquet(*((load / "files").path for load in loads))
            return _sum_by_file(file_stats_df)
        partitions = (load / "lines" / f"table={table_name}" for load in loads)
        df = reader.schema(STORED_LINE_SCHEMA).parquet(
            *(part.path for part in partitions if part.exists())
        )
        return df.select(*LINEAGE_COLUMNS, *TABLE_SCHEMAS[table_name].names)

    def _pending(self, lines_df: DataFrame) -> DataFrame | None:
        """Return new lines plus loaded headers (``is_new`` false), or None if nothing is new."""
        manifest_df = scratch_table(self.read("files"))
        joined_df = join_materialized(
            lines_df, manifest_df.select("file_name", "last_line"), ["file_name"]
        )
        is_new = ifnull(col("line_no") > col("last_line"), lit(True))
        changed_df = (
            _describe_files(joined_df.where(~is_new))
            .exceptAll(manifest_df)
            .select("file_name")
        )
        if file_names := [
            name for (name,) in changed_df.orderBy("file_name").take(MAX_NAMED_FILES)
        ]:
            raise ExportChangedError(
                f"changed since they were loaded: {', '.join(file_names)}"
            )
        if joined_df.where(is_new).isEmpty():
            return None
        pending_df = joined_df.where(is_new | (col("line_no") == 1))
        return pending_df.select(*lines_df.columns, is_new.alias("is_new"))

    def _loads(self) -> list[Folder]:
        return [
            self.folder / "loads" / name for name in (self.folder / "loads").names()
        ]


def _describe_files(lines_df: DataFrame) -> DataFrame:
    """Compute each file's line count (``lines``), ``last_line`` and checksum (``digest``)."""
    line_stats_df = lines_df.select(
        "file_name", lit(1), "line_no", xxhash64("line_no", "line_text")
    )
    return _sum_by_file(line_stats_df.toDF("file_name", "lines", "last_line", "digest"))


def _sum_by_file(stats_df: DataFrame) -> DataFrame:
    agg_exprs = F.sum("lines"), F.max("last_line"), bit_xor("digest")
    return stats_df.groupBy("file_name").agg(*agg_exprs).toDF(*stats_df.columns)
