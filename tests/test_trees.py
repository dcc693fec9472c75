"""Test that bit-packed and unpacked bins give equal histograms and tree growth uses bounded memory."""

import tracemalloc

import numpy as np
import pytest

from placewise.models.packing import BitPacking
from placewise.models.trees import LEAF, TreeParams, grow_tree, make_histogram_builder


@pytest.mark.parametrize(
    "bin_counts", [(32, 1, 2, 32, 5, 7, 19), (300, 3, 9), (70_000, 2, 2)]
)
def test_packed_histograms_match_per_feature_histograms(bin_counts):
    rng = np.random.default_rng(3)
    num_rows = 5_000
    packing = BitPacking(bin_counts)
    bins = np.array([rng.integers(0, num_bins, num_rows) for num_bins in bin_counts])
    packed_bins = packing.pack(bins)
    target = rng.integers(-9, 9, num_rows).astype(float)
    assert len(packed_bins) < len(bins)
    for split_points in ([], [0, 40, 2_000, 2_001]):
        groups = list(map(np.sort, np.split(rng.permutation(num_rows), split_points)))
        for row_indices, histograms in zip(
            groups, packing.histograms(packed_bins, target, groups), strict=True
        ):
            for feature_bins, histogram in zip(
                bins[:, row_indices], histograms, strict=True
            ):
                assert (
                    histogram.real == np.bincount(feature_bins, None, max(bin_counts))
                ).all()
                assert (
                    histogram.imag
                    == np.bincount(feature_bins, target[row_indices], max(bin_counts))
                ).all()


def test_deep_tree_does_not_copy_per_level_histograms():
    rng = np.random.default_rng(5)
    num_rows = 20_000
    num_features = 100
    bins = rng.integers(0, 32, (num_features, num_rows))
    packing = BitPacking([32] * num_features)
    histogram_builder = make_histogram_builder(
        packing.pack(bins), bins[:20].sum(axis=0).astype(float), packing
    )
    tracemalloc.start()
    try:
        tree, _ = grow_tree(
            1, TreeParams(17, 5, num_features // 2, 1), histogram_builder
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    max_splits_per_level = np.bincount(
        np.log2(tree["number"][tree["feature"] != LEAF]).astype(int)
    ).max()
    assert (
        peak_bytes
        < 2 * max_splits_per_level * num_features * 32 * np.dtype(complex).itemsize
    )
