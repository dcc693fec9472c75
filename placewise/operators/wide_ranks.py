"""Within-group ranking on dozens of values at once.

Window functions need a full partition sort per value, while unpivoting multiplies the rows and
needs a join to reassemble them. Ranking a few groups at a time in streamed Arrow batches avoids
both. Groups too large for this have their distinct values ranked, then looked up block by block.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType

from placewise.schema import DOUBLE, struct

DOUBLE_ARRAY_TYPE = ArrayType(DOUBLE)


def rank_small_groups(
    df: DataFrame,
    key: str,
    values: Column,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``output_col``, an array of the row's within-group rank for each of ``values``.

    ``values`` must be an array of doubles with the same length in every row. Ranking is descending,
    ties get their average rank, and null or NaN values get a null rank. Each group is held in a
    single task's memory, so the caller must ensure that all groups are small.
    """

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            group_sizes = np.diff(_find_group_ends(batch, key), prepend=0)
            ranks = np.array(
                [
                    compute_average_ranks(vector, group_sizes)
                    for vector in _list_array_to_matrix(batch[output_col])
                ]
            )
            rank_array = _matrix_to_list_array(ranks, batch[output_col].type)
            yield batch.drop_columns(output_col).append_column(output_col, rank_array)

    # Spark skips the shuffle and sort if an upstream window already partitioned and sorted by key.
    partitioned_df = (
        df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    )
    sorted_df = partitioned_df.sortWithinPartitions(key).withColumn(
        output_col, values.cast(DOUBLE_ARRAY_TYPE)
    )
    return sorted_df.mapInArrow(
        rank_batches, struct(df.schema, **{output_col: DOUBLE_ARRAY_TYPE})
    )


def look_up_ranks(
    df: DataFrame,
    ranks_df: DataFrame,
    block_keys: Sequence[str],
    values: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, an array with the rank of each of ``values`` (null for null or NaN).

    Rows with the same ``block_keys`` are held in memory together. For each block, ``ranks_df`` must
    provide the rank (``_place``) of every ``_value`` that occurs at array index ``_formula``.
    """

    def look_up_block_ranks(block: pa.Table, rank_table: pa.Table) -> pa.Table:
        rank_table = rank_table.sort_by(
            [("_formula", "ascending"), ("_value", "ascending")]
        )
        indices, sorted_values, ranks = (
            rank_table[name].to_numpy() for name in ("_formula", "_value", "_place")
        )
        matrix = _list_array_to_matrix(block[output_col].combine_chunks())
        bounds = np.searchsorted(indices, np.arange(len(matrix) + 1))
        for vector, (start, end) in zip(matrix, pairwise(bounds)):
            is_present = ~np.isnan(vector)
            vector[is_present] = ranks[start:end][
                np.searchsorted(sorted_values[start:end], vector[is_present])
            ]
        return block.drop_columns(output_col).append_column(
            output_col, _matrix_to_list_array(matrix, block[output_col].type)
        )

    grouped = (
        df.repartition(*block_keys)
        .withColumn(output_col, values.cast(DOUBLE_ARRAY_TYPE))
        .groupBy(*block_keys)
    )
    # Re-alias the columns to avoid ambiguous references when both DataFrames share lineage.
    cogrouped = grouped.cogroup(ranks_df.toDF(*ranks_df.columns).groupBy(*block_keys))
    return cogrouped.applyInArrow(
        look_up_block_ranks, struct(df.schema, **{output_col: DOUBLE_ARRAY_TYPE})
    )


def compute_average_ranks(values: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Compute descending ranks within contiguous groups, averaging ties and preserving NaN."""
    num_groups = len(group_sizes)
    group_ids = np.repeat(
        np.arange(num_groups, dtype=np.min_scalar_type(num_groups)), group_sizes
    )
    order = np.argsort(-values)
    order = order[np.argsort(group_ids[order], kind="stable")]
    sorted_values = values[order]
    is_tie_start = np.r_[
        True,
        (sorted_values[1:] != sorted_values[:-1]) | (group_ids[1:] != group_ids[:-1]),
    ]
    tie_starts = np.flatnonzero(is_tie_start)
    tie_sizes = np.diff(tie_starts, append=len(values))
    ranks = np.empty(len(values))
    ranks[order] = np.repeat(tie_starts + (tie_sizes + 1) / 2, tie_sizes)
    group_starts = np.cumsum(group_sizes) - group_sizes
    return np.where(np.isnan(values), np.nan, ranks - group_starts[group_ids])


def _list_array_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Copy equal-length lists into a matrix with one row per list index, converting null to NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
        .T.copy()
    )


def _matrix_to_list_array(matrix: np.ndarray, list_type: pa.DataType) -> pa.ListArray:
    """Convert a matrix back to a list array; the inverse of ``_list_array_to_matrix``."""
    offsets = np.arange(matrix.shape[1] + 1) * len(matrix)
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.T.ravel(), from_pandas=True), type=list_type
    )


def _find_group_ends(batch: pa.RecordBatch, key: str) -> np.ndarray:
    return pc.run_end_encode(batch[key]).run_ends.to_numpy()


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = int(np.r_[0, _find_group_ends(combined, key)][-2])
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending
