"""Helpers for processing a text column with NumPy in batches of a few megabytes.

Spark's Arrow batches can hold a lot of text, and processing it takes many times its size in
memory. Batch size is therefore capped, and oversized batches are split further by byte size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placewise.llm.documents import unique_column_name
from placewise.runtime import SQL_DEFAULTS

SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the user has configured a non-default size.

    The JVM and the Python worker each retain the off-heap memory used by their largest batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) in (
        None,
        SQL_DEFAULTS[BATCH_BYTES_SETTING],
    ):
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slices(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Yield row-aligned slices with about ``SLICE_BYTES`` of text; text is the first column."""
    sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
    _, start_indices = np.unique(
        (np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True
    )
    for start, stop in pairwise([*start_indices, len(sizes)]):
        yield [column[start:stop] for column in columns]


def map_text_batches(
    rows: DataFrame, map_fn: Callable[..., dict], columns: str
) -> DataFrame:
    """Apply ``map_fn`` to each slice of ``rows``, with ``columns`` as the output DDL schema.

    The first column of ``rows`` must be the text.
    """
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch.columns):
                yield pa.record_batch(map_fn(*chunk), schema=schema)

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, columns)


def with_text_metrics(
    rows: DataFrame,
    metrics_fn: Callable[..., dict],
    columns: str,
    *inputs: Column | str
) -> DataFrame:
    """Add the per-row ``columns`` (a DDL schema) that ``metrics_fn`` computes from ``inputs``.

    The first input must be the text. Only the input columns are serialized to Python.
    """
    spark_schema = StructType.fromDDL(columns)
    schema = to_arrow_schema(spark_schema)

    def compute_metrics(*arrays: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(metrics_fn(*chunk), schema=schema)
            for chunk in slices(arrays)
        ]
        return pa.concat_batches(batches).to_struct_array()

    limit_arrow_batch_size(rows.sparkSession)
    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    metrics_udf = arrow_udf(compute_metrics, spark_schema).asNondeterministic()
    metrics_col = unique_column_name(rows, "measures")
    return (
        rows.withColumn(metrics_col, metrics_udf(*inputs))
        .withColumns({name: col(metrics_col)[name] for name in spark_schema.names})
        .drop(metrics_col)
    )


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists whose lengths are given by ``counts``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists of length ``width`` to matrix rows, replacing null with NaN."""
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(-1, width)
