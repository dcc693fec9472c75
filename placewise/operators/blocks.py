"""Block matrix operations on DataFrames, for sums that would need thousands of SQL aggregates."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

MERGE_FAN_IN = 64


def _batches_to_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        yield np.array(columns, dtype=np.float64).T


def _map_to_array_rdd(
    rows: DataFrame, map_partition: Callable[[Iterator], Iterable[np.ndarray]]
) -> RDD:
    def map_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for array in map_partition(_batches_to_matrices(batches)):
            yield pa.record_batch({"array": [pickle.dumps(array)]})

    return rows.mapInArrow(map_and_serialize, "array binary").rdd.map(
        lambda row: pickle.loads(row.array)
    )


def to_matrix_blocks(rows: DataFrame) -> RDD:
    """Convert numeric ``rows`` to an RDD of float64 matrices, one per Arrow batch.

    Nulls become NaN. This is only worthwhile if the result is cached for multiple passes; for a
    single pass, use ``reduce_table``.
    """
    return _map_to_array_rdd(rows, iter)


def reduce_table(
    rows: DataFrame, aggregate_block: Callable, merge: Callable, zero_value: np.ndarray
) -> np.ndarray:
    """Run ``reduce_blocks`` on a DataFrame in one pass; each task returns only its aggregate."""
    partials = _map_to_array_rdd(
        rows, lambda blocks: [reduce(merge, map(aggregate_block, blocks), zero_value)]
    )
    return reduce_blocks(partials, np.asarray, merge, zero_value)


def reduce_blocks(
    blocks: RDD, aggregate_block: Callable, merge: Callable, zero_value: np.ndarray
) -> np.ndarray:
    """Aggregate each block into an array shaped like ``zero_value`` and merge the results.

    Blocks are merged within each partition first. Tree aggregation then combines the partial
    results, so no machine receives more than about ``MERGE_FAN_IN`` of them.
    """
    partials = blocks.map(aggregate_block)
    num_partitions = blocks.getNumPartitions()
    if num_partitions <= MERGE_FAN_IN:
        return partials.fold(zero_value, merge)
    depth = int(np.ceil(np.log(num_partitions) / np.log(MERGE_FAN_IN)))
    return partials.treeAggregate(zero_value, merge, merge, depth)
