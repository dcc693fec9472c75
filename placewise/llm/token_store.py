"""Token IDs stored as raw binary shards, with an index for constant-time document lookup.

A store is a folder with this layout:

- ``ids/*.bin``: raw little-endian token IDs, 2 bytes each if the vocabulary fits and 4 otherwise.
- ``index/*.idx``: a minimal perfect hash function, then one ``INDEX_RECORD_DTYPE`` record per key.
- ``keys/``: a Parquet table of the keys, which are not stored in the index itself.
- ``manifest.json``: the ordered list of files, written last.

Each task attempt writes to a unique file name, and the manifest lists only files from attempts
that Spark accepted. A lost executor can leave an orphaned file but cannot corrupt the store.
"""

import json
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    spark_partition_id,
    xxhash64,
)

from placewise.llm import words as w
from placewise.llm.batches import SLICE_BYTES, limit_arrow_batch_size, slices
from placewise.llm.perfect_hash import PerfectHash, hash_keys
from placewise.llm.segments import SharedTokenizer, find_segments
from placewise.operators.ordering import with_ordinal
from placewise.runtime import hadoop_path, scratch_table
from placewise.sources.folder import Folder

INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u4")]
)
FINGERPRINT_SEED = 1 << 32
MAX_KEYS_PER_PART = 500_000


def write_token_store(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    folder: Folder,
    end_id: int,
    shards: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> "TokenStore":
    """Tokenize each text, append ``end_id``, and write the token IDs in ascending ``key`` order.

    Keys must be integers. At most ``shards`` shard files are written, defaulting to the session's
    shuffle partition count. A null or empty text is stored as just ``end_id``. Null keys sort last
    and can be looked up like any other key. Rows with duplicate keys are all stored contiguously
    and distinguished by a zero-based ``copy`` index. Writing to the same folder replaces the store.
    """
    spark = docs.sparkSession
    uri = _resolve_uri(folder)
    id_type = "<u2" if max(tokenizer.size - 1, end_id) < 1 << 16 else "<u4"
    # The last two sort columns let the rows of a skewed key span multiple shards.
    sort_cols = [asc_nulls_last("key"), xxhash64("text"), "origin"]
    sorted_df = (
        docs.select(text, col(key).cast("long"), spark_partition_id())
        .toDF("text", "key", "origin")
        .repartitionByRange(
            shards or int(spark.conf.get("spark.sql.shuffle.partitions")), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
    )
    entries_df = scratch_table(
        _write_token_shards(sorted_df.drop("origin"), tokenizer, end_id, id_type, uri)
    )
    shard_stats = (
        entries_df.groupBy("shard", "file").agg(F.sum("length"), F.count("*")).collect()
    )
    num_docs = sum(count for *_, count in shard_stats)
    num_partitions = max(1, len(shard_stats), math.ceil(num_docs / MAX_KEYS_PER_PART))
    numbered_df = with_ordinal(entries_df.drop("file"), ["shard", "offset"], by=["key"])
    keys_df = numbered_df.withColumn("copy", col("ordinal") - 1).drop("ordinal")
    index_files = _write_index(
        folder.write_table("keys", keys_df), num_partitions, uri
    ).collect()
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "documents": num_docs,
        "shards": {
            shard: {"file": file, "ids": num_tokens}
            for shard, file, num_tokens, _ in sorted(shard_stats)
        },
        "parts": num_partitions,
        "index": {
            partition_id: {"file": file, "widths": widths}
            for partition_id, file, widths in sorted(index_files)
        },
    }
    folder.report("manifest", manifest)
    return TokenStore(uri)


def _write_token_shards(
    sorted_df: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    id_type: str,
    uri: str,
) -> DataFrame:
    """Write one shard file per non-empty partition and return each document's location."""

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in slices(batch.columns))
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        file_name = f"ids/{shard:06}-{uuid.uuid4().hex}.bin"
        with _open_output_stream(uri, file_name) as file:
            for texts, keys in chain([first_chunk], chunks):
                buffer = w.TextBuffer(texts, b"")
                segments = find_segments(buffer)
                token_ids = tokenizer.encoder().encode(buffer, segments)
                token_counts = w.sum_by_run(
                    token_ids.value_lengths().to_numpy(), segments.counts
                )
                terminated_ids = np.insert(
                    token_ids.flatten().to_numpy(), np.cumsum(token_counts), end_id
                )
                file.write(terminated_ids.astype(id_type).tobytes())
                entries = {
                    "key": keys,
                    "shard": np.full(len(keys), shard),
                    "file": pa.repeat(file_name, len(keys)),
                    "offset": tokens_written
                    + np.cumsum(token_counts + 1)
                    - (token_counts + 1),
                    "length": token_counts + 1,
                }
                tokens_written += len(terminated_ids)
                yield pa.record_batch(entries)

    limit_arrow_batch_size(sorted_df.sparkSession)
    return sorted_df.mapInArrow(
        write_shard, "key long, shard long, file string, offset long, length long"
    )


def _write_index(entries_df: DataFrame, num_partitions: int, uri: str) -> DataFrame:
    """Write one index file per hash partition of the keys and return the file metadata."""

    def write_partition(entries: pa.Table) -> pa.Table:
        keys = _build_key_matrix(entries)
        partition_id = entries["part"][0].as_py()
        perfect_hash = PerfectHash.of(keys)
        records = np.zeros(len(keys), INDEX_RECORD_DTYPE)
        slots = perfect_hash.numbers(keys)
        records["fingerprint"][slots] = _compute_fingerprints(keys)
        for field in INDEX_RECORD_DTYPE.names[1:]:
            records[field][slots] = entries[field].to_numpy()
        file_name = f"index/{partition_id:06}-{uuid.uuid4().hex}.idx"
        with _open_output_stream(uri, file_name) as file:
            file.write(perfect_hash.words.tobytes() + records.tobytes())
        return pa.table(
            {
                "part": [partition_id],
                "file": [file_name],
                "widths": [perfect_hash.widths],
            }
        )

    grouped = entries_df.withColumn(
        "part", _index_partition_id(num_partitions)
    ).groupBy("part")
    return grouped.applyInArrow(
        write_partition, "part long, file string, widths array<long>"
    )


class TokenStore:
    """Reader for a completed token store at an absolute path or a URI that PyArrow can open."""

    def __init__(self, uri: str):
        self.uri = uri
        with self._open("manifest.json") as file:
            self.manifest = json.loads(file.read())
        self._functions: dict[int, PerfectHash] = {}

    def get(self, key: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token IDs, or None if it is not found.

        Does not require Spark, so a data loader can call it. Once the partition's hash function is
        cached, a lookup takes one read for the index record and one for the token IDs. The false
        positive probability for an unknown key is 1 in 2**32.
        """
        partition_key = f"{copy}" if key is None else f"{key}:{copy}"
        partition_id = zlib.crc32(partition_key.encode()) % self.manifest["parts"]
        lookup_keys = pa.table({"key": pa.array([key], pa.int64()), "copy": [copy]})
        for _, shard, offset, length in self._locate(partition_id, lookup_keys)[
            1
        ].tolist():
            with self._open(self.manifest["shards"][str(shard)]["file"]) as file:
                return self._ids(file, offset, length)
        return None

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``key`` and ``copy`` of every document."""
        location = unquote(self.uri) if urlsplit(self.uri).scheme else self.uri
        return spark.read.parquet(f"{location}/keys").select("key", "copy")

    def fetch(self, keys_df: DataFrame, packed: bool = False) -> DataFrame:
        """Fetch ``start``, ``n_tokens`` and ``ids`` for each matching (``key``, ``copy``) row.

        ``start`` is the document's global token offset. ``ids`` is an array or, if ``packed``, a
        binary value of little-endian 32-bit integers. Keys are shuffled by index partition for the
        lookup, then by shard so that documents are read in file order.
        """
        shards = self.manifest["shards"]
        num_partitions = self.manifest["parts"]
        shard_offsets = dict(
            zip(
                shards,
                accumulate(
                    (metadata["ids"] for metadata in shards.values()), initial=0
                ),
            )
        )
        output_type = pa.binary() if packed else pa.list_(pa.int32())

        def locate_documents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lookup_keys in _split_into_runs(batch, batch["part"].to_numpy()):
                    matched_indices, records = self._locate(
                        lookup_keys["part"][0].as_py(), lookup_keys
                    )
                    matches = {
                        name: lookup_keys[name].take(matched_indices)
                        for name in ("key", "copy")
                    }
                    matches |= {
                        name: records[name].astype(np.int64)
                        for name in INDEX_RECORD_DTYPE.names[1:]
                    }
                    yield pa.record_batch(matches)

        def read_documents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chunk_ids = np.cumsum(4 * batch["length"].to_numpy()) // SLICE_BYTES
                for run in _split_into_runs(
                    batch, batch["shard"].to_numpy() + chunk_ids
                ):
                    shard = str(run["shard"][0])
                    offsets = run["offset"].to_numpy()
                    with self._open(shards[shard]["file"]) as file:
                        spans = zip(offsets.tolist(), run["length"].to_pylist())
                        token_ids = [
                            self._ids(file, *span).astype("<u4") for span in spans
                        ]
                    values = pa.array(
                        [ids.tobytes() for ids in token_ids] if packed else token_ids,
                        output_type,
                    )
                    columns = (
                        run["key"],
                        run["copy"],
                        shard_offsets[shard] + offsets,
                        run["length"],
                        values,
                    )
                    yield pa.record_batch(
                        list(columns), ["key", "copy", "start", "n_tokens", "ids"]
                    )

        schema_prefix = "key long, copy long, start long, n_tokens long, ids "
        return (
            keys_df.select(col("key").cast("long"), col("copy").cast("long"))
            .withColumn("part", _index_partition_id(num_partitions))
            .repartition(num_partitions, "part")
            .sortWithinPartitions("part")
            .mapInArrow(
                locate_documents,
                "key long, copy long, shard long, offset long, length long",
            )
            .repartition(max(1, len(shards)), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_documents, schema_prefix + ("binary" if packed else "array<int>")
            )
        )

    def _locate(
        self, partition_id: int, lookup_keys: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and index records of ``lookup_keys`` found in this partition."""
        metadata = self.manifest["index"].get(str(partition_id))
        if metadata is None:
            return np.empty(0, np.int64), np.empty(0, INDEX_RECORD_DTYPE)
        keys = _build_key_matrix(lookup_keys)
        header_size = 8 * sum(metadata["widths"])
        with self._open(metadata["file"]) as file:
            if partition_id not in self._functions:
                words = np.frombuffer(file.read_at(header_size, 0), "<u8")
                self._functions[partition_id] = PerfectHash(metadata["widths"], words)
            slots = self._functions[partition_id].numbers(keys).clip(0)
            first_slot = int(slots.min())
            num_slots = int(np.ptp(slots)) + 1
            record_bytes = file.read_at(
                num_slots * INDEX_RECORD_DTYPE.itemsize,
                header_size + first_slot * INDEX_RECORD_DTYPE.itemsize,
            )
        records = np.frombuffer(record_bytes, INDEX_RECORD_DTYPE)[slots - first_slot]
        matched_indices = np.flatnonzero(
            records["fingerprint"] == _compute_fingerprints(keys)
        )
        return matched_indices, records[matched_indices]

    def _ids(self, file: pa.NativeFile, offset: int, length: int) -> np.ndarray:
        id_type = np.dtype(self.manifest["id_type"])
        content = file.read_at(length * id_type.itemsize, offset * id_type.itemsize)
        return np.frombuffer(content, id_type, length)

    def _open(self, file_name: str) -> pa.NativeFile:
        fs, root = _get_file_system(self.uri)
        return fs.open_input_file(f"{root}/{file_name}")


def _index_partition_id(num_partitions: int) -> Column:
    return crc32(concat_ws(":", "key", "copy").cast("binary")) % num_partitions


def _build_key_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Encode each (key, copy) pair as two integers. The second also distinguishes null from 0."""
    is_null = rows["key"].is_null().to_numpy(zero_copy_only=False)
    return np.column_stack(
        [rows["key"].fill_null(0), 2 * rows["copy"].to_numpy() + is_null]
    )


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    return hash_keys(keys, FINGERPRINT_SEED) >> 32


def _split_into_runs(
    batch: pa.RecordBatch, sorted_keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    _, run_starts, run_lengths = np.unique(
        sorted_keys, return_index=True, return_counts=True
    )
    return map(batch.slice, run_starts, run_lengths)


def _resolve_uri(folder: Folder) -> str:
    """Return the folder's fully qualified URI, so tasks resolve the same location as Spark."""
    fs, path = hadoop_path(folder.spark, folder.path)
    return fs.makeQualified(path).toUri().toASCIIString()


def _get_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_output_stream(uri: str, file_name: str) -> pa.NativeFile:
    fs, root = _get_file_system(uri)
    fs.create_dir(f"{root}/{file_name.rpartition('/')[0]}")
    return fs.open_output_stream(f"{root}/{file_name}")
