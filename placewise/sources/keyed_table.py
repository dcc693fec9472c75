"""A merge-on-read table whose upsert and delete costs scale with change size, not table size."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from placewise.operators.skew import fits_broadcast, lookup_join
from placewise.operators.versions import latest_per_key
from placewise.runtime import checkpoint, map_concurrently
from placewise.schema import BIGINT, BOOLEAN, struct
from placewise.sources.folder import Folder

SNAPSHOTS, CHANGES = "snapshots", "changes"
BUCKET_COLUMN = "bucket_no"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, single-writer Parquet table with unique, non-null ``keys``.

    Each version is committed atomically as one folder of changed rows, so readers never see a
    partial write. Reads merge the changes into the latest snapshot. To keep reads fast, changes
    are compacted into a new snapshot every ``changes_per_snapshot`` versions.

    Snapshots are hash-bucketed by the first key. The bucket count is the number of shuffle
    partitions when the first snapshot was written. Lookups read only the matching buckets, and
    compaction rewrites only the changed ones. Each entry in ``indexes`` defines a secondary index:
    a copy of the keys and the listed columns, bucketed by the indexed column.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    changes_per_snapshot: int = 20
    indexes: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def version(self) -> int | None:
        """Return the latest version, or None if nothing has been committed."""
        return max(self._versions(SNAPSHOTS) + self._versions(CHANGES), default=None)

    def read(
        self, version: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``among`` filters the result to matching rows. It must be a materialized DataFrame of
        distinct keys or distinct values of an indexed column. An index lookup returns only the
        columns stored in that index.
        """
        bucket_key = self.keys[0] if among is None else among.columns[0]
        base_version = max(self._versions(SNAPSHOTS, until=version), default=None)
        layout = self._layout(base_version)
        bucket_ids = (
            None
            if among is None or base_version is None
            else _collect_buckets(among, bucket_key, layout)
        )
        filter_fn = self._picker(among)
        snapshot_df = filter_fn(self._stored(layout, bucket_key, bucket_ids))
        return self._overlaid(
            snapshot_df,
            self._versions(CHANGES, after=base_version, until=version),
            filter_fn,
        )

    def changes(self, after: int, until: int) -> DataFrame:
        """Return all change records in versions ``(after, until]``. Deletes contain only keys."""
        return self._changes(self._versions(CHANGES, after, until)).select(
            *self.schema.names
        )

    def create(self, df: DataFrame, version: int = 0) -> None:
        """Create the table with ``df`` as its initial snapshot."""
        if self.version() is not None:
            raise ValueError(f"{self.folder.path} already holds a table")
        layout = self._layout(None)
        with (self.folder / SNAPSHOTS).publishing(str(version)) as staged:
            self._write_buckets(df, self.keys[0], staged, layout, version)
            snapshot_df = staged.read_table(self.keys[0], self.schema)
            for bucket_key in self.indexes:
                self._write_buckets(snapshot_df, bucket_key, staged, layout, version)
            staged.report("layout", layout)

    def upsert(
        self, df: DataFrame, version: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` (one row per key) and delete keys in ``replacing`` that are not in it."""
        latest_version = self.version()
        if latest_version is not None and version <= latest_version:
            raise ValueError(
                f"{self.folder.path} is already at version {latest_version}"
            )
        changes_df = df.select(*self.schema.names).withColumn("_deleted", lit(False))
        if replacing is not None:
            changes_df = changes_df.join(
                replacing.select(*self.keys), list(self.keys), "full"
            )
            changes_df = changes_df.withColumn("_deleted", isnull("_deleted"))
        changes_df = changes_df.withColumn("_version", lit(version).cast(BIGINT))
        (self.folder / CHANGES).write_table(str(version), changes_df)

        base_version = max(self._versions(SNAPSHOTS), default=None)
        if (
            len(self._versions(CHANGES, after=base_version))
            >= self.changes_per_snapshot
        ):
            self._compact(base_version, version)

    def expirable(self, min_retained_version: int) -> list[str]:
        """List the folders that are not needed to read ``min_retained_version`` or later.

        The table never deletes data itself; its owner can safely delete these folders.
        """
        base_version = max(
            self._versions(SNAPSHOTS, until=min_retained_version), default=None
        )
        if base_version is None:
            return []
        unused = [
            self.folder / CHANGES / str(version)
            for version in self._versions(CHANGES, until=base_version)
        ]
        for bucket_key, bucket_versions in self._layout(base_version)[
            "held_by"
        ].items():
            for version in self._versions(SNAPSHOTS, until=base_version - 1):
                folder = self.folder / SNAPSHOTS / str(version) / bucket_key
                unused += [
                    folder / f"{BUCKET_COLUMN}={n}"
                    for n in _list_buckets(folder)
                    if bucket_versions.get(n) != version
                ]
        return sorted(location.path for location in unused)

    def _compact(self, base_version: int | None, version: int) -> None:
        """Write a new snapshot, rewriting only the buckets changed since ``base_version``."""
        layout = self._layout(base_version)
        change_versions = self._versions(CHANGES, after=base_version)
        affected_df = self._changes(change_versions).select(*self.schema.names)
        if self.indexes and base_version is not None:
            affected_df = affected_df.union(
                self.read(
                    base_version, checkpoint(affected_df.select(*self.keys).distinct())
                )
            )

        def rewrite_buckets(bucket_key: str) -> None:
            bucket_ids = _collect_buckets(affected_df, bucket_key, layout)
            merged_df = self._overlaid(
                self._stored(layout, bucket_key, bucket_ids),
                change_versions,
                lambda df: df,
            )
            for bucket_id in bucket_ids:
                layout["held_by"][bucket_key].pop(bucket_id, None)
            self._write_buckets(merged_df, bucket_key, staged, layout, version)

        with (self.folder / SNAPSHOTS).publishing(str(version)) as staged:
            map_concurrently(
                self.folder.spark, rewrite_buckets, list(layout["held_by"])
            )
            staged.report("layout", layout)

    def _layout(self, snapshot_version: int | None) -> dict:
        """Return the bucket count and, per bucket key, each bucket's snapshot (``held_by``)."""
        if snapshot_version is not None:
            return (self.folder / SNAPSHOTS / str(snapshot_version)).read_report(
                "layout"
            )
        return {
            "buckets": int(self.folder.spark.conf.get("spark.sql.shuffle.partitions")),
            "held_by": {bucket_key: {} for bucket_key in (self.keys[0], *self.indexes)},
        }

    def _columns_by(self, bucket_key: str) -> list[str]:
        if bucket_key == self.keys[0]:
            return self.schema.names
        return list(dict.fromkeys([*self.keys, bucket_key, *self.indexes[bucket_key]]))

    def _write_buckets(
        self, df: DataFrame, bucket_key: str, staged: Folder, layout: dict, version: int
    ) -> None:
        bucketed_df = df.select(
            *self._columns_by(bucket_key), _hash_bucket(bucket_key, layout)
        )
        # Rebalancing colocates each bucket's rows, but splits buckets skewed by a hot key.
        bucketed_df.hint("rebalance", BUCKET_COLUMN).write.parquet(
            (staged / bucket_key).path, partitionBy=BUCKET_COLUMN
        )
        layout["held_by"][bucket_key].update(
            dict.fromkeys(_list_buckets(staged / bucket_key), version)
        )

    def _stored(
        self, layout: dict, bucket_key: str, bucket_ids: set[str] | None
    ) -> DataFrame:
        paths = [
            (
                self.folder
                / SNAPSHOTS
                / str(snapshot_version)
                / bucket_key
                / f"{BUCKET_COLUMN}={bucket_id}"
            ).path
            for bucket_id, snapshot_version in layout["held_by"][bucket_key].items()
            if bucket_ids is None or bucket_id in bucket_ids
        ]
        df = self.folder.spark.read.schema(self.schema).parquet(*paths)
        return df.select(*self._columns_by(bucket_key))

    def _overlaid(
        self, snapshot_df: DataFrame, versions: list[int], filter_fn: Callable
    ) -> DataFrame:
        if not versions:
            return snapshot_df
        changes_df = self._changes(versions)
        unchanged_df = snapshot_df.join(changes_df, list(self.keys), "left_anti")
        if len(versions) > 1:
            changes_df = latest_per_key(changes_df, self.keys, ["_version"])
        upserts_df = filter_fn(changes_df.where(~col("_deleted")))
        return unchanged_df.select(*snapshot_df.columns).union(
            upserts_df.select(*snapshot_df.columns)
        )

    def _picker(self, among: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
        if among is None:
            return lambda df: df
        if fits_broadcast(among):
            return lambda df: df.join(broadcast(among), among.columns, "left_semi")
        if set(self.keys) <= set(among.columns):
            return lambda df: df.join(among, among.columns, "left_semi")
        return lambda df: lookup_join(df, among, among.columns, "left_semi")

    def _versions(
        self, subfolder: str, after: int | None = None, until: int | None = None
    ) -> list[int]:
        versions = map(int, (self.folder / subfolder).names())
        return [
            v
            for v in versions
            if (after is None or v > after) and (until is None or v <= until)
        ]

    def _changes(self, versions: list[int]) -> DataFrame:
        schema = struct(self.schema, _deleted=BOOLEAN, _version=BIGINT)
        paths = [(self.folder / CHANGES / str(version)).path for version in versions]
        return self.folder.spark.read.schema(schema).parquet(*paths)


def _hash_bucket(bucket_key: str, layout: dict) -> Column:
    return pmod(xxhash64(bucket_key), layout["buckets"]).alias(BUCKET_COLUMN)


def _collect_buckets(df: DataFrame, bucket_key: str, layout: dict) -> set[str]:
    return {
        str(bucket_id)
        for (bucket_id,) in df.select(_hash_bucket(bucket_key, layout))
        .distinct()
        .collect()
    }


def _list_buckets(folder: Folder) -> list[str]:
    return [name.removeprefix(f"{BUCKET_COLUMN}=") for name in folder.names()]


def refresh_groups(
    source: KeyedTable,
    target: KeyedTable,
    group_key: str,
    input_cols: Sequence[str],
    transform_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Refresh ``target`` to the version of ``source``, recomputing only the changed groups.

    ``transform_fn`` receives ``input_cols`` and must compute each group independently. A changed
    row invalidates both its previous and its current group, and target rows that are no longer
    produced are deleted. Nothing is written if ``target`` is already up to date.

    ``source`` needs an index on ``group_key`` that covers ``input_cols``, and ``group_key`` must
    be the first key of ``target``.
    """
    source_version = source.version()
    target_version = target.version()
    if source_version == target_version:
        return
    if target_version is None:
        target.create(
            transform_fn(source.read(source_version).select(*input_cols)),
            source_version,
        )
        return

    changes_df = source.changes(after=target_version, until=source_version)
    previous_df = source.read(
        target_version, among=checkpoint(changes_df.select(*source.keys).distinct())
    )
    changed_groups_df = checkpoint(
        changes_df.union(previous_df).select(group_key).dropna().distinct()
    )
    current_df = checkpoint(
        source.read(source_version, among=changed_groups_df).select(*input_cols)
    )
    target.upsert(
        transform_fn(current_df),
        source_version,
        replacing=target.read(among=changed_groups_df),
    )
