"""Streaming source for the player feed, and the append and upsert sinks used by its jobs.

Deliveries can be duplicated or arrive arbitrarily late and must still be processed exactly once.
A watermark cannot guarantee that, so all seen ids stay in the state store, partitioned by id.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.streaming import DataStreamWriter

from placewise.runtime import set_defaults
from placewise.schema import FEED_SCHEMA
from placewise.sources.folder import Folder
from placewise.sources.keyed_table import KeyedTable

# Use RocksDB because the state holds every delivery id and is too large for the JVM heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming job. By default, process all available data and stop."""

    files_per_batch: int = 1000
    poll_seconds: int | None = None

    def run(self, *writers: DataStreamWriter) -> None:
        """Run the queries to completion or, if ``poll_seconds`` is set, until one fails."""
        if self.poll_seconds is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{self.poll_seconds} seconds"}
        queries = []
        try:
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()


def read_feed(
    spark: SparkSession, data_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read the ``player_feed`` Parquet files as a stream with the declared schema.

    Also sets RocksDB as the state store provider, unless the session already configures one.
    """
    set_defaults(spark, STATE_STORE_DEFAULTS)
    data_folder = Folder(spark, str(data_dir))
    if not (data_folder / "player_feed.parquet").exists():
        raise FileNotFoundError(f"{data_dir} has no player_feed.parquet")
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    # A glob pattern lets the path be either a single file or a directory that receives new files.
    return reader.parquet((data_folder / "{player_feed}.parquet").path)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``delivery_id``.

    Streaming ``dropDuplicates`` shuffles all duplicates of an id to the same task. Deduplicating
    within each Arrow batch first keeps a heavily duplicated id from overloading that task.
    """
    is_first_in_batch = pandas_udf(
        lambda ids: ~ids.duplicated(), "boolean"
    ).asNondeterministic()
    return deliveries.where(is_first_in_batch("delivery_id")).dropDuplicates(
        ["delivery_id"]
    )


def build_append_writer(
    df: DataFrame, folder: Folder, table_name: str
) -> DataStreamWriter:
    """Build a Parquet append writer. The sink's metadata log commits each batch exactly once."""
    return df.writeStream.format("parquet").options(
        path=(folder / table_name).path,
        checkpointLocation=(folder / "progress" / table_name).path,
    )


def build_upsert_writer(
    updates: DataFrame,
    table: KeyedTable,
    merge: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    then: Callable[[], None] | None = None,
) -> DataStreamWriter:
    """Build a writer that upserts an aggregation's updated rows, one table version per batch.

    A non-aggregated stream needs ``merge``, which computes the rows to upsert from the batch and
    the stored rows. The table then acts as the state, so its rows are not stored twice.
    The ``then`` callback runs after every batch, including replayed ones, and must be idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() == batch_id:
            # Already written before a restart. The batch must still run to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(merge(batch_df), version=batch_id)
        if then:
            then()

    writer = updates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return writer.option("checkpointLocation", (table.folder / "progress").path)
