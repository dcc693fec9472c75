"""Spark session setup and helpers for shared storage, checkpointing, caching and concurrency."""

import atexit
import gc
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 6

# Both groups of settings are for performance only and do not affect results.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Recording a Python call site per expression dominates planning time for wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
SQL_DEFAULTS = {
    # Numeric batches are already bounded by row count, and a per-row size check is expensive.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with tuned defaults. Omit ``master`` under ``spark-submit``.

    Both ``settings`` and SQL settings configured on the cluster override the defaults.
    """
    builder = SparkSession.builder.appName("placewise")
    builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the SQL ``settings`` that are not already set by the user or the cluster."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder, which is
    removed when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="placewise-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new folder that is deleted when the application ends.

    Prefer this to ``checkpoint`` for large tables that are counted or only partially read.
    """
    spark = rows.sparkSession
    location = f"{get_shared_folder(spark)}/placewise/scratch-{uuid.uuid4().hex}"
    rows.write.parquet(location, compression=compression)
    fs, path = hadoop_path(spark, location)
    fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(location)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder that is deleted when the application ends."""
    location = f"{get_shared_folder(spark)}/placewise/scratch-{uuid.uuid4().hex}"
    fs, path = hadoop_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def expect_short_tasks() -> None:
    """Reduce GC overhead in a Python worker that runs many short tasks. Call from within a task.

    Workers run garbage collection after every task, mostly scanning objects from imported modules.
    The first call freezes all live objects, which excludes them from later collections.
    """
    gc.collect()
    gc.freeze()


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to independent items as concurrent Spark jobs, preserving input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run independent callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)
