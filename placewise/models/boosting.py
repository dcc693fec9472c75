"""Distributed gradient boosting on rows that are binned once, to a few bits per feature.

The algorithm follows MLlib's ``GBTRegressor``, taking its parameters and returning its model type:
the first tree fits the label with weight 1, and each later tree fits the pseudo-residuals. One job
aggregates the histograms of each tree level. A deep tree's histograms would be larger than its
data, so the rows of its small nodes are shuffled by node and those subtrees are grown in parallel.

Sampling is hash-based and sums are exact, so the trees do not depend on the partitioning.
"""

import heapq
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import batched, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import MinMaxScalerModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from placewise.models.booster_model import BoostingRound, build_gbt_model
from placewise.models.examples import Examples
from placewise.models.packing import BitPacking
from placewise.models.trees import (
    EDGE_SAMPLE_ROWS,
    TreeParams,
    compute_bin_edges,
    to_bins,
    hash_to_uniform,
    grow_tree,
    make_histogram_builder,
    find_leaf_indices,
)
from placewise.operators.blocks import reduce_blocks
from placewise.runtime import map_concurrently, expect_short_tasks, get_shared_folder

TREES_PER_CHECKPOINT = 10
BATCHES_PER_BLOCK = 12
MIN_TASK_ROWS = 50_000
MAX_TASK_CELLS = 1 << 28
MAX_BRANCH_CELLS = 1 << 25
MAX_UNSHUFFLED_DEPTH = 8
# PySpark compresses a serialised cache, which would mean decompressing it at every tree level.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class _TreeTarget(NamedTuple):
    """A tree's target on a row subsample: ``factor`` times the residual, or its sign if None."""

    factor: float | None
    unit: float
    share: float
    seed: int

    def of(self, block: dict, prediction: np.ndarray) -> np.ndarray:
        """Return targets rounded to multiples of ``unit`` for exact sums; NaN for excluded rows."""
        residual = block["label"] - prediction
        pseudo_residual = (
            np.sign(residual) if self.factor is None else self.factor * residual
        )
        in_sample = block["fitted"]
        if self.share < 1:
            in_sample = in_sample & (
                hash_to_uniform(block["key"], self.seed) < self.share
            )
        return np.where(
            in_sample, np.rint(pseudo_residual / self.unit) * self.unit, np.nan
        )


class _BinnedDataset(NamedTuple):
    """Cached blocks of ``size`` binned rows in total, ``fitted_size`` of them training rows."""

    blocks: RDD
    edges: list[np.ndarray]
    size: int
    fitted_size: int
    largest_label: float


def fit_booster(
    booster: GBTRegressor, examples: Examples, scaler: MinMaxScalerModel | None
) -> GBTRegressionModel:
    """Fit the full ensemble on all ``examples``, applying ``scaler`` if one is given."""
    with closing(boost(booster, examples, scaler, lit(True))) as rounds:
        return build_gbt_model(examples.rows.sparkSession, booster, list(rounds))


def boost(
    booster: GBTRegressor,
    examples: Examples,
    scaler: MinMaxScalerModel | None,
    fitted: Column,
    trees_per_checkpoint: int = TREES_PER_CHECKPOINT,
) -> Iterator[BoostingRound]:
    """Yield one boosting round per tree, training where ``fitted`` is true and holding out the rest.

    The rows stay cached until the iterator is exhausted or closed.
    """
    with _bin_examples([booster], examples, scaler, fitted) as dataset:
        yield from _run_boosting_rounds(booster, dataset, trees_per_checkpoint)


def compute_error_curves(
    boosters: Sequence[GBTRegressor],
    examples: Examples,
    scaler: MinMaxScalerModel | None,
    fitted: Column,
) -> list[list[tuple[float, float | None]]]:
    """Return each booster's MAE after every tree, on training (``fitted``) and held-out rows.

    The rows are binned once for all boosters, so they must have the same seed and bin count.
    """
    if len({(booster.getSeed(), booster.getMaxBins()) for booster in boosters}) != 1:
        raise ValueError(
            "boosters that share their bins need one seed and one number of bins"
        )

    with _bin_examples(boosters, examples, scaler, fitted) as dataset:

        def compute_curve(booster: GBTRegressor) -> list[tuple[float, float | None]]:
            rounds = _run_boosting_rounds(booster, dataset, TREES_PER_CHECKPOINT)
            return [(result.fitted_error, result.held_out_error) for result in rounds]

        return map_concurrently(examples.rows.sparkSession, compute_curve, boosters)


@contextmanager
def _bin_examples(
    boosters: Sequence[GBTRegressor],
    examples: Examples,
    scaler: MinMaxScalerModel | None,
    fitted: Column,
) -> Iterator[_BinnedDataset]:
    seed = boosters[0].getSeed()
    max_bins = boosters[0].getMaxBins()
    table = examples.rows.select(
        xxhash64(lit(seed), "player_id", lit("boosting")).alias("key"),
        fitted.alias("fitted"),
        col(examples.label).cast("double").alias("label"),
        examples.values.alias("values"),
    )
    row_count, train_count = table.agg(F.count("*"), count_if("fitted")).first()
    if not train_count:
        raise ValueError("there are no rows to fit")
    read_features = _make_feature_reader(scaler)
    edges = _compute_feature_edges(
        table.where("fitted"), read_features, train_count, max_bins
    )
    with_keys = any(booster.getSubsamplingRate() < 1 for booster in boosters)
    blocks = _build_binned_blocks(
        table,
        read_features,
        edges,
        _choose_task_count(table, row_count, len(edges)),
        with_keys,
    )
    try:
        max_abs_label = blocks.map(
            lambda block: np.abs(block["label"][block["fitted"]]).max(initial=0)
        ).max()
        yield _BinnedDataset(blocks, edges, row_count, train_count, max_abs_label)
    finally:
        blocks.unpersist()


def _run_boosting_rounds(
    booster: GBTRegressor, rows: _BinnedDataset, trees_per_checkpoint: int
) -> Iterator[BoostingRound]:
    blocks, edges, row_count, train_count, max_residual = rows
    packing = _build_packing(edges)
    num_tasks = blocks.getNumPartitions()
    strategy = booster.getFeatureSubsetStrategy()
    subsample_rate = booster.getSubsamplingRate()
    subset_size = (
        len(edges) if strategy == "all" else math.ceil(float(strategy) * len(edges))
    )
    max_depth = booster.getMaxDepth()
    max_subtree_rows = 0
    if max_depth > MAX_UNSHUFFLED_DEPTH:
        max_subtree_rows = min(
            MAX_BRANCH_CELLS // len(edges),
            int(2 * subsample_rate * train_count / num_tasks),
        )

    def make_target(iteration: int, max_residual: float) -> _TreeTarget:
        factor = 2.0 if iteration else 1.0
        if iteration and booster.getLossType() == "absolute":
            factor = None
        unit = math.ulp(2.0 * train_count * (factor * max_residual if factor else 1))
        return _TreeTarget(
            factor, unit, subsample_rate, (booster.getSeed() << 32) + iteration
        )

    scores = None
    speculative_target = None
    root_histogram = None
    try:
        for iteration in range(booster.getMaxIter()):
            target = make_target(iteration, max_residual)
            weight = booster.getStepSize() if iteration else 1.0
            params = TreeParams(
                max_depth, booster.getMinInstancesPerNode(), subset_size, target.seed
            )
            scored = _with_predictions(blocks, scores)
            # The rounding unit tracks the largest residual, so a precomputed histogram can be stale.
            cached_histogram = root_histogram if target == speculative_target else None
            tree = _fit_tree(
                _with_targets(scored, target),
                params,
                packing,
                max_subtree_rows,
                cached_histogram,
            )

            speculative_target = None
            if iteration + 1 < booster.getMaxIter() and not _fits_in_one_task(blocks):
                speculative_target = make_target(iteration + 1, max_residual)
            previous_scores, update_block = scores, partial(
                _update_block_predictions,
                tree,
                packing,
                weight,
                target,
                speculative_target,
            )
            scores = scored.map(update_block, preservesPartitioning=True)
            scores.persist(CACHE_LEVEL)
            if (iteration + 1) % trees_per_checkpoint == 0:
                scores.checkpoint()
            zero_value = (np.zeros(3 + len(tree)), 0)
            stats, root_histogram = reduce_blocks(
                scores, lambda result: result[1:], _merge_block_stats, zero_value
            )
            if previous_scores is not None:
                previous_scores.unpersist()
            max_residual, train_error_sum, held_out_error_sum = stats[:3].tolist()
            held_out_mae = (
                held_out_error_sum / (row_count - train_count)
                if row_count > train_count
                else None
            )
            yield BoostingRound(
                tree,
                edges,
                stats[3:],
                weight,
                train_error_sum / train_count,
                held_out_mae,
            )
    finally:
        if scores is not None:
            scores.unpersist()


def _compute_feature_edges(
    table: DataFrame, read_features: Callable, size: int, max_bins: int
) -> list[np.ndarray]:
    sample_df = table.select("key", "values")
    sample_size = max(max_bins**2, EDGE_SAMPLE_ROWS)
    if size > sample_size:
        sample_df = sample_df.where(pmod("key", lit(size)) < sample_size).distinct()
    values = sample_df.toArrow()["values"].combine_chunks()
    if size > sample_size and len(values) < sample_size / 2:
        # Most rows are duplicates, so sampling a fraction of the players returns too few rows.
        sample_df = (
            table.select("key", "values").distinct().orderBy("key").limit(sample_size)
        )
        values = sample_df.toArrow()["values"].combine_chunks()
    return [
        compute_bin_edges(feature_values, max_bins)
        for feature_values in read_features(values)
    ]


def _build_packing(edges: list[np.ndarray]) -> BitPacking:
    return BitPacking([len(feature_edges) + 1 for feature_edges in edges])


def _by_feature(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy().reshape(len(values), -1).T.copy()


def _make_feature_reader(
    scaler: MinMaxScalerModel | None,
) -> Callable[[pa.Array], np.ndarray]:
    """Wrap ``_by_feature`` to produce exactly the values the scaler does at prediction time."""
    if scaler is None:
        return _by_feature
    low, high = (
        bound.toArray()[:, None] for bound in (scaler.originalMin, scaler.originalMax)
    )
    factor = np.divide(1, high - low, out=np.zeros_like(low), where=low < high)
    return lambda values: (_by_feature(values) - low) * factor


def _choose_task_count(table: DataFrame, size: int, features: int) -> int:
    """Use the fewest full waves of bounded-size tasks, since each task adds overhead to every job."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(size * features / (cores * MAX_TASK_CELLS))
    return min(cores * waves, math.ceil(size / MIN_TASK_ROWS))


def _build_binned_blocks(
    table: DataFrame,
    read_features: Callable,
    edges: list[np.ndarray],
    num_tasks: int,
    with_keys: bool,
) -> RDD:
    """Bin rows into evenly partitioned blocks, checkpointed to fix the order predictions rely on."""
    passthrough_cols = ["fitted", "label", "key"] if with_keys else ["fitted", "label"]
    packing = _build_packing(edges)

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in passthrough_cols
            }
            values = read_features(batch["values"])
            if not (np.isfinite(values).all() and np.isfinite(block["label"]).all()):
                raise ValueError("features and labels must not be missing or infinite")
            block["bins"] = to_bins(values, edges)
            yield pa.record_batch({"block": [_compress_block(block)]})

    def assign_round_robin(
        partition_index: int, rows: Iterable
    ) -> Iterator[tuple[int, bytes]]:
        offset = int(hash_to_uniform(np.array([partition_index]), 1)[0] * num_tasks)
        return ((i % num_tasks, row.block) for i, row in enumerate(rows, start=offset))

    def merge_and_pack(pairs: Iterable[tuple[int, bytes]]) -> Iterator[dict]:
        for parts in batched(
            (_decompress_block(part) for _, part in pairs), BATCHES_PER_BLOCK
        ):
            block = {
                name: np.concatenate([p[name] for p in parts], axis=-1)
                for name in parts[0]
            }
            yield {**block, "bins": packing.pack(block["bins"])}

    get_shared_folder(table.sparkSession)
    keyed_batches = table.mapInArrow(
        bin_batches, "block binary"
    ).rdd.mapPartitionsWithIndex(assign_round_robin)
    blocks = keyed_batches.partitionBy(num_tasks, int).mapPartitions(
        merge_and_pack, preservesPartitioning=True
    )
    blocks.persist(CACHE_LEVEL).checkpoint()
    return blocks


def _compress_block(block: dict) -> bytes:
    """Compress with Zstandard, which entropy-codes bins; Spark's default only finds repeats."""
    return pa.compress(pickle.dumps(block), "zstd", asbytes=True)


def _decompress_block(payload: bytes) -> dict:
    return pickle.loads(
        pa.input_stream(pa.py_buffer(payload), compression="zstd").read()
    )


def _with_predictions(blocks: RDD, scores: RDD | None) -> RDD:
    """Pair each block with its predictions, which are cached separately as only they change."""
    if scores is None:
        return blocks.mapPartitions(
            lambda partition: zip(partition, repeat(0.0)), preservesPartitioning=True
        )

    def pair_with_predictions(items: Iterable) -> Iterator[tuple[dict, np.ndarray]]:
        expect_short_tasks()
        pending_predictions = []
        for item in items:
            if isinstance(item, dict):
                yield item, pending_predictions.pop(0)
            else:
                pending_predictions.append(item[0])

    # The RDDs share a partitioner, so union concatenates matching partitions without a shuffle.
    return scores.union(blocks).mapPartitions(
        pair_with_predictions, preservesPartitioning=True
    )


def _with_targets(scored: RDD, target: _TreeTarget) -> RDD:
    return scored.map(lambda pair: (pair[0]["bins"], target.of(*pair)))


def _fits_in_one_task(blocks: RDD) -> bool:
    """Return True for at most ``MIN_TASK_ROWS`` rows, where a job per level is pure overhead."""
    return blocks.getNumPartitions() == 1 and blocks.context.defaultParallelism > 1


def _fit_tree(
    blocks: RDD,
    params: TreeParams,
    packing: BitPacking,
    max_subtree_rows: int,
    root_histogram: np.ndarray | None,
) -> np.ndarray:
    """Fit one tree on blocks of bins and targets, reusing ``root_histogram`` if provided."""
    if _fits_in_one_task(blocks):
        return blocks.mapPartitions(
            lambda partition: [_grow_subtree(1, partition, params, packing)]
        ).collect()[0]

    def aggregate_histograms(
        tree: np.ndarray, requested_nodes: np.ndarray
    ) -> np.ndarray:
        def compute_block_histograms(
            block: tuple[np.ndarray, np.ndarray],
        ) -> np.ndarray:
            return np.array(
                make_histogram_builder(*block, packing)(tree, requested_nodes)
            )

        if len(tree) == 1 and root_histogram is not None:
            return root_histogram[None]
        return reduce_blocks(blocks, compute_block_histograms, np.add, np.zeros(1))

    partial_tree, deferred_nodes = grow_tree(
        1, params, aggregate_histograms, max_subtree_rows
    )
    if not deferred_nodes:
        return partial_tree

    def key_by_node(block: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple]:
        bins, target = block
        leaf_indices = np.where(
            np.isnan(target),
            len(partial_tree),
            find_leaf_indices(partial_tree, bins, packing),
        )
        order = leaf_indices.argsort(kind="stable")
        offsets = np.searchsorted(leaf_indices[order], np.arange(len(partial_tree) + 1))
        for node in deferred_nodes:
            if len(rows := order[offsets[node] : offsets[node + 1]]):
                yield int(partial_tree["number"][node]), (
                    bins.take(rows, axis=1),
                    target.take(rows),
                )

    def grow_deferred_subtrees(pairs: Iterable[tuple]) -> Iterator[np.ndarray]:
        parts_by_root = defaultdict(list)
        for root_id, part in pairs:
            parts_by_root[root_id].append(part)
        while parts_by_root:
            yield _grow_subtree(*parts_by_root.popitem(), params, packing)

    num_tasks = blocks.getNumPartitions()
    shuffled = blocks.flatMap(key_by_node).partitionBy(
        num_tasks, _make_balanced_partitioner(partial_tree[deferred_nodes], num_tasks)
    )
    nodes = np.concatenate(
        [
            np.delete(partial_tree, deferred_nodes),
            *shuffled.mapPartitions(grow_deferred_subtrees).collect(),
        ]
    )
    return nodes[nodes["number"].argsort()]


def _grow_subtree(
    root_id: int, parts: Iterable[tuple], params: TreeParams, packing: BitPacking
) -> np.ndarray:
    bins, target = (np.concatenate(arrays, axis=-1) for arrays in zip(*parts))
    return grow_tree(root_id, params, make_histogram_builder(bins, target, packing))[0]


def _make_balanced_partitioner(
    nodes: np.ndarray, num_tasks: int
) -> Callable[[int], int]:
    """Map node IDs to tasks by assigning each node, largest first, to the least-loaded task."""
    loads = [(0.0, task) for task in range(num_tasks)]
    task_by_node = {}
    for count, node_id in sorted(nodes[["count", "number"]].tolist(), reverse=True):
        load, task_by_node[node_id] = loads[0]
        heapq.heapreplace(loads, (load + count, task_by_node[node_id]))
    return task_by_node.get


def _update_block_predictions(
    tree: np.ndarray,
    packing: BitPacking,
    weight: float,
    target: _TreeTarget,
    foreseen: _TreeTarget | None,
    scored: tuple,
) -> tuple:
    """Return a block's updated predictions, its statistics, and the next tree's root histogram.

    The statistics are the largest absolute training residual, the training and held-out sums of
    absolute errors, and the sum of squared targets per leaf. The histogram is for ``foreseen``,
    the next tree's expected target.
    """
    block, old_predictions = scored
    leaf_indices = find_leaf_indices(tree, block["bins"], packing)
    sum_squares = np.bincount(
        leaf_indices, np.fmax(target.of(block, old_predictions) ** 2, 0), len(tree)
    )
    predictions = old_predictions + weight * (
        tree["total"] / tree["count"].clip(min=1)
    ).take(leaf_indices)
    abs_errors = np.abs(block["label"] - predictions)
    is_train = block["fitted"]
    train_errors = abs_errors[is_train]
    stats = np.r_[
        train_errors.max(initial=0),
        train_errors.sum(),
        abs_errors[~is_train].sum(),
        sum_squares,
    ]
    if foreseen is None:
        return predictions, stats, 0
    next_targets = foreseen.of(block, predictions)
    (root_histogram,) = packing.histograms(
        block["bins"], next_targets, [np.flatnonzero(~np.isnan(next_targets))]
    )
    return predictions, stats, root_histogram


def _merge_block_stats(first: tuple, second: tuple) -> tuple:
    (stats, histogram), (other_stats, other_histogram) = first, second
    return (
        np.r_[max(stats[0], other_stats[0]), stats[1:] + other_stats[1:]],
        histogram + other_histogram,
    )
