"""Histogram-based regression trees, built from each bin's row count and target sum.

A tree is a ``NODE_DTYPE`` array sorted by ``number``; the children of node n are 2n and 2n + 1.
See ``placewise.models.packing`` for the layout of binned rows and histograms.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np

from placewise.models.packing import BitPacking

LEAF = -1
NODE_DTYPE = np.dtype(
    {
        "names": ["number", "count", "total", "feature", "bin", "gain"],
        "formats": ["i8", "f8", "f8", "i4", "i4", "f8"],
    }
)
NODES_PER_SEARCH = 16
# Approximate sample size for computing bin edges, as in MLlib. Binning and fitting use all rows.
EDGE_SAMPLE_ROWS = 10_000


class TreeParams(NamedTuple):
    """Tree hyperparameters. Each node samples ``features_tried`` features using ``seed``."""

    max_depth: int
    min_rows: int
    features_tried: int
    seed: int


def hash_to_uniform(keys: np.ndarray, seed: int) -> np.ndarray:
    """Deterministically hash each integer key to a uniform value in [0, 1) using SplitMix64."""
    hashed = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashed = (hashed ^ (hashed >> np.uint64(shift))) * np.uint64(factor)
    return (hashed >> np.uint64(11)) / 2.0**53


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, at midpoints between distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    stride = len(values) / max_bins
    cumulative_counts = counts.cumsum().tolist()
    edge_indices = []
    for i in range(len(midpoints)):
        target_count = stride * (len(edge_indices) + 1)
        if abs(cumulative_counts[i] - target_count) < abs(
            cumulative_counts[i + 1] - target_count
        ):
            edge_indices.append(i)
    return midpoints[edge_indices]


def to_bins(
    feature_values: Iterable[np.ndarray], edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each value's bin index (how many ``edges`` it exceeds), in the narrowest dtype."""
    dtype = np.min_scalar_type(max(map(len, edges)))
    if dtype != np.uint8:
        return np.array(list(map(np.searchsorted, edges, feature_values)), dtype)
    # With few edges, comparing against all of them is faster than a binary search.
    comparisons = (
        values > feature_edges[:, None]
        for values, feature_edges in zip(feature_values, edges)
    )
    return np.array(
        [is_above.view(dtype).sum(axis=0, dtype=dtype) for is_above in comparisons]
    )


def make_leaves(
    node_numbers: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Create leaf nodes with the given node numbers, row counts and target sums."""
    nodes = np.zeros(len(node_numbers), NODE_DTYPE)
    nodes["number"], nodes["count"], nodes["total"] = node_numbers, counts, totals
    nodes["feature"] = LEAF
    return nodes


def left_child_indices(tree: np.ndarray) -> np.ndarray:
    """Return each node's left child index (the right is at +1). Leaves map to themselves."""
    children = np.searchsorted(tree["number"], 2 * tree["number"])
    return np.where(tree["feature"] == LEAF, np.arange(len(tree)), children)


def find_leaf_indices(
    tree: np.ndarray, words: np.ndarray, packing: BitPacking
) -> np.ndarray:
    """Traverse the tree and return the index of the leaf that each row reaches."""
    num_rows = words.shape[1]
    left = left_child_indices(tree)
    word, mask, threshold = _build_split_conditions(tree, packing)
    offset = word * num_rows
    flat_words = words.ravel()
    row = np.arange(num_rows)
    node = np.zeros(num_rows, np.intp)
    for _ in range(
        int(tree["number"][-1]).bit_length() - int(tree["number"][0]).bit_length()
    ):
        node = left.take(node) + (
            (flat_words.take(offset.take(node) + row) & mask.take(node))
            > threshold.take(node)
        )
    return node


def _build_split_conditions(
    tree: np.ndarray, packing: BitPacking
) -> tuple[np.ndarray, ...]:
    """Return each node's word index, bit mask and threshold.

    A row goes to the right child if its masked word exceeds the threshold.
    """
    feature = tree["feature"]
    mask = packing.mask[feature] * (feature != LEAF)
    return (
        packing.word[feature],
        mask,
        tree["bin"].astype(mask.dtype) << packing.shift[feature],
    )


def make_histogram_builder(
    words: np.ndarray, target: np.ndarray, packing: BitPacking
) -> Callable:
    """Return a ``build_histograms(tree, leaf_indices)`` callback for growing a single tree.

    Rows with a NaN target are excluded. Each leaf's row indices are cached between calls, so each
    split is evaluated only once per row.
    """
    rows_by_node = {0: np.flatnonzero(~np.isnan(target))}

    def build_histograms(
        tree: np.ndarray, leaf_indices: np.ndarray
    ) -> list[np.ndarray]:
        left, (word, mask, threshold) = left_child_indices(
            tree
        ).tolist(), _build_split_conditions(tree, packing)
        for node in np.flatnonzero(tree["feature"] != LEAF).tolist():
            if (row_indices := rows_by_node.pop(node, None)) is not None:
                goes_right = (
                    words[word[node]].take(row_indices) & mask[node]
                ) > threshold[node]
                rows_by_node[left[node]] = row_indices.compress(~goes_right)
                rows_by_node[left[node] + 1] = row_indices.compress(goes_right)
        return packing.histograms(
            words, target, [rows_by_node[leaf] for leaf in leaf_indices.tolist()]
        )

    return build_histograms


def grow_tree(
    root: int,
    params: TreeParams,
    build_histograms: Callable,
    max_deferred_rows: int = 0,
) -> tuple[np.ndarray, list[int]]:
    """Grow a tree from node ``root``, calling ``build_histograms(tree, leaf_indices)`` per level.

    Uses histogram subtraction: only the smaller sibling's histogram is built, and the larger one's
    is derived by modifying the parent's in place. Nodes with at most ``max_deferred_rows`` rows
    are deferred for the caller to grow. Returns the tree and the indices of those nodes.
    """
    tree, level, deferred = make_leaves([root], 0, 0), np.array([0]), []
    histograms = build_histograms(tree, level)
    root_stats = histograms[0][0].sum()
    tree["count"], tree["total"] = root_stats.real, root_stats.imag
    while root < 2**params.max_depth:
        batches = (
            slice(i, i + NODES_PER_SEARCH)
            for i in range(0, len(level), NODES_PER_SEARCH)
        )
        best_splits = [
            _find_best_splits(histograms[batch], tree["number"][level[batch]], params)
            for batch in batches
        ]
        gain, *split_fields = map(np.concatenate, zip(*best_splits))
        splits = np.flatnonzero(gain > 0)
        splits = splits[level[splits].argsort()]
        parents, (feature, split_bin, left_count, left_total) = level[splits], (
            field[splits] for field in split_fields
        )
        tree["feature"][parents], tree["bin"][parents] = feature, split_bin
        tree["gain"][parents] = gain[splits]

        parent_nodes = tree[parents]
        left = make_leaves(2 * parent_nodes["number"], left_count, left_total)
        right = make_leaves(
            left["number"] + 1,
            parent_nodes["count"] - left_count,
            parent_nodes["total"] - left_total,
        )
        smaller = (
            len(tree) + 2 * np.arange(len(parents)) + (right["count"] < left_count)
        )
        larger = smaller + np.where(right["count"] < left_count, -1, 1)
        tree = np.concatenate([tree, np.column_stack([left, right]).ravel()])

        can_split = (tree["count"] >= 2 * params.min_rows) & (
            tree["number"] < 2**params.max_depth
        )
        should_expand = can_split & (tree["count"] > max_deferred_rows)
        children = np.r_[smaller, larger]
        deferred += children[(can_split & ~should_expand)[children]].tolist()
        if not (is_active := should_expand[larger]).any():
            break
        smaller = smaller[is_active]
        larger = larger[is_active]
        smaller_hists, parent_hists = build_histograms(tree, smaller), (
            histograms[i] for i in splits[is_active]
        )
        larger_hists = [
            np.subtract(parent, child, out=parent)
            for parent, child in zip(parent_hists, smaller_hists)
        ]
        histograms = [*compress(smaller_hists, should_expand[smaller]), *larger_hists]
        level = np.r_[smaller[should_expand[smaller]], larger]
    return tree, deferred


def _find_best_splits(
    histograms: Sequence, node_numbers: np.ndarray, params: TreeParams
) -> tuple[np.ndarray, ...]:
    """Return each node's best split: variance reduction, feature, bin, left count and left sum."""
    num_nodes, (num_features, num_bins) = len(histograms), histograms[0].shape
    node, candidates = np.arange(num_nodes), np.tile(
        np.arange(num_features), (num_nodes, 1)
    )
    if params.features_tried < num_features:
        order = hash_to_uniform(
            node_numbers[:, None] * num_features + candidates, params.seed
        ).argsort(axis=1)
        candidates = np.sort(order[:, : params.features_tried], axis=1)
        histograms = [
            histogram.take(sampled, axis=0)
            for histogram, sampled in zip(histograms, candidates)
        ]
    cumulative = np.cumsum(histograms, axis=-1)
    left_count = cumulative.real.copy()
    left_total = cumulative.imag.copy()
    row_count = left_count[:, :1, -1:]
    right_count = row_count - left_count
    right_total = left_total[:, :, -1:] - left_total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left_total / left_count - right_total / right_count) ** 2 * (
            left_count * right_count / row_count**2
        )
    gain[np.minimum(left_count, right_count) < params.min_rows] = 0
    feature, split_bin = np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), num_bins)
    best = node, feature, split_bin
    return (
        gain[best],
        candidates[node, feature],
        split_bin,
        left_count[best],
        left_total[best],
    )
