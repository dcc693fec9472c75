"""Blocked similarity join of ordered n-gram sets, using one prefix tree per block.

A block's members (the build side) are bounded in size and indexed in the tree. Its visitors (the
probe side) are unbounded and are streamed without being indexed.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import batched, chain, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from placewise.llm.prefix_tree import PrefixTree, Run

# A set's role within a block, in processing order. PIVOT and NEWCOMER sets probe the tree and are
# then indexed; RESIDENT sets are only indexed, and VISITOR sets only probe.
PIVOT, NEWCOMER, RESIDENT, VISITOR = range(4)

LINKS_PER_BATCH = 10_000


class _BlockEntry(NamedTuple):
    block: int
    role: int
    label: int
    size: int
    runs: list[Run]


def link_similar_labels(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Cluster each block's similar pairs with union-find and return ``(label, root)`` edges.

    ``entries`` has the columns block, role, label, size and runs. Each label has at most one output
    row per block; its root is the first label of its connected component in that block.
    """

    def cluster_block(block: Iterator[_BlockEntry]) -> Iterator[tuple]:
        parent, order = {}, {}

        def find(label: int) -> int:
            while label in parent:
                parent[label] = parent.get(parent[label], parent[label])
                label = parent[label]
            return label

        def track_order() -> Iterator[_BlockEntry]:
            for entry in block:
                if entry.role != VISITOR:
                    order.setdefault(entry.label, len(order))
                yield entry

        for *pair, _ in _find_block_matches(
            track_order(), threshold, lambda a, b: find(a) == find(b)
        ):
            root, child = sorted(
                map(find, pair), key=lambda label: order.get(label, len(order))
            )
            parent[child] = root
        return ((label, find(label)) for label in list(parent))

    return _apply_per_block(entries, cluster_block, ["label", "root"])


def similar_labels(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each block's similar pairs as ``(label, other, overlap)`` rows."""

    def find_pairs(block: Iterator[_BlockEntry]) -> Iterator[tuple]:
        return _find_block_matches(block, threshold, lambda a, b: False)

    return _apply_per_block(entries, find_pairs, ["label", "other", "overlap"])


def _find_block_matches(
    block: Iterator[_BlockEntry],
    threshold: Fraction,
    is_connected: Callable[[int, int], bool],
) -> Iterator[tuple[int, int, int]]:
    buffered = []
    for entry in block:
        buffered.append(entry)
        if entry.role == VISITOR:
            break
    indexed_runs = (
        run for entry in buffered if entry.role != VISITOR for run in entry.runs
    )
    tree = PrefixTree(indexed_runs, threshold, is_connected)
    for _, role, label, size, runs in chain(buffered, block):
        bits = tree.bits(runs)
        if role != RESIDENT:
            yield from ((label, *match) for match in tree.matches(label, size, bits))
        if role != VISITOR:
            tree.add(label, size, bits)


def _apply_per_block(
    entries: DataFrame, block_fn: Callable, columns: list[str]
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_entries = (entry for batch in batches for entry in _entries(batch))
        blocks = (
            block for _, block in groupby(sorted_entries, lambda entry: entry.block)
        )
        for rows in batched(
            chain.from_iterable(map(block_fn, blocks)), LINKS_PER_BATCH
        ):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*rows)], columns
            )

    return (
        entries.select(*_BlockEntry._fields)
        .repartition("block")
        .sortWithinPartitions("block", "role", "label")
        .mapInArrow(process_partition, ", ".join(f"{name} long" for name in columns))
    )


def _entries(batch: pa.RecordBatch) -> Iterator[_BlockEntry]:
    *scalars, runs = batch.columns
    fields = [values.to_numpy() for values in runs.values.flatten()]
    ranges = pairwise(runs.offsets.to_pylist())
    for *values, (start, stop) in zip(
        *(column.to_pylist() for column in scalars), ranges
    ):
        yield _BlockEntry(
            *values, list(zip(*(field[start:stop].tolist() for field in fields)))
        )
