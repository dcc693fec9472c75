"""An output folder with atomic writes for tables, reports and models."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placewise.runtime import map_concurrently, hadoop_path, get_shared_folder

log = logging.getLogger(__name__)

STAGING, REPLACED = "_staging", "_replaced"


@dataclass(frozen=True)
class Folder:
    """A folder on any Hadoop file system that supports atomic renames.

    Output is written under ``_staging`` and renamed into place, so an interrupted run never
    publishes partial output. Nothing is ever deleted: replaced output is moved to ``_replaced``,
    and the folder's owner is responsible for cleaning it up.
    """

    spark: SparkSession
    path: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, path: str | None = None
    ) -> "Folder":
        """Return the folder at ``path``, defaulting to a unique path under the shared folder."""
        return cls(
            spark,
            str(
                path
                or f"{get_shared_folder(spark)}/placewise/{job_name}-{uuid.uuid4().hex}"
            ),
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def keyed_by(self, name: str, *key_parts: object) -> "Folder":
        """Return a subfolder keyed by a hash of ``key_parts``, such as inputs and settings.

        A rerun with the same key can resume from completed output; a new key gets a new folder.
        """
        return (
            self / f"{name}-{hashlib.sha256(repr(key_parts).encode()).hexdigest()[:16]}"
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._locate()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the published entries in this folder."""
        fs, path = self._locate()
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def signature(self) -> list:
        """Return the path, size, file count and modification time, for change detection."""
        fs, path = self._locate()
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        return [
            self.path,
            summary.getLength(),
            summary.getFileCount(),
            status.getModificationTime(),
        ]

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a unique staging location that is renamed to ``name`` if the block succeeds."""
        attempt_id = f"{name}-{uuid.uuid4().hex}"
        staged = self / STAGING / attempt_id
        target = self / name
        yield staged
        if target.exists():
            target._move_to(self / REPLACED / attempt_id)
        staged._move_to(target)

    def copy_from(self, source_folder: "Folder", name: str) -> None:
        """Publish a copy of ``name`` from ``source_folder``, replacing any existing entry."""
        with self.publishing(name) as staged:
            source = (source_folder / name)._locate()
            target = staged._locate()
            copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
            if not copy(*source, *target, False, source[0].getConf()):
                raise OSError(
                    f"could not copy {(source_folder / name).path} to {staged.path}"
                )

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet, replacing any existing table, and return the stored copy."""
        with self.publishing(name) as staged:
            df.write.parquet(staged.path)
        return self.read_table(name, df.schema)

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the stored copies by name."""
        stored_dfs = map_concurrently(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs))

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table, inferring the schema from its files if none is given."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet((self / name).path)

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the table ``name``, building and writing it only if it does not already exist."""
        return (
            self.read_table(name)
            if (self / name).exists()
            else self.write_table(name, build_fn())
        )

    def report(self, name: str, payload: Mapping) -> None:
        """Log a run report and write it to ``<name>.json``."""
        log.info("%s: %s", name, json.dumps(payload))
        with self.publishing(f"{name}.json") as staged:
            fs, path = staged._locate()
            stream = fs.create(path)
            try:
                stream.write(json.dumps(payload, indent=2).encode())
            finally:
                stream.close()

    def read_report(self, name: str) -> dict | None:
        """Read the JSON written by ``report``, or return None if it does not exist."""
        fs, path = (self / f"{name}.json")._locate()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _locate(self):
        return hadoop_path(self.spark, self.path)

    def _move_to(self, target: "Folder") -> None:
        (fs, source), (_, destination) = self._locate(), target._locate()
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not move {self.path} to {target.path}")
