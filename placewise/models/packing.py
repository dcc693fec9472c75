"""Bit-pack several features' bins into one word, so one pass builds all of their histograms.

Packed data is a matrix of shape (words, rows). A histogram holds a complex number for each feature
and bin: the real part is the row count, and the imaginary part is the sum of the targets.
"""

from collections.abc import Sequence

import numpy as np

WORD_BITS = 11
# With fewer rows, a joint histogram over all values of a word costs more than it saves.
MIN_JOINT_ROWS = 250


class BitPacking:
    """Packed bin layout: each feature's ``word`` index, and its ``shift`` and ``mask`` within it."""

    def __init__(self, bin_counts: Sequence[int]):
        self.width = max(bin_counts)
        self._bits = [(n - 1).bit_length() for n in bin_counts]
        self._members, self._used = [], []
        dtype = np.min_scalar_type(2 ** max(WORD_BITS, *self._bits) - 1)
        self.word = np.zeros(len(bin_counts), np.intp)
        self.shift, self.mask = np.zeros((2, len(bin_counts)), dtype)
        for feature, bits in sorted(enumerate(self._bits), key=lambda pair: -pair[1]):
            candidate_words = (
                i
                for i, used_bits in enumerate(self._used)
                if used_bits + bits <= WORD_BITS
            )
            if (word := next(candidate_words, len(self._used))) == len(self._used):
                self._members.append([])
                self._used.append(0)
            self.word[feature], self.shift[feature] = word, self._used[word]
            self.mask[feature] = (2**bits - 1) << self._used[word]
            self._members[word].append(feature)
            self._used[word] += bits

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Pack a bin matrix of shape (features, rows) into words."""
        words = np.zeros((len(self._members), bins.shape[1]), self.mask.dtype)
        for feature_bins, word, shift in zip(bins, self.word, self.shift):
            words[word] |= feature_bins.astype(words.dtype) << shift
        return words

    def histograms(
        self, words: np.ndarray, target: np.ndarray, groups: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Build one histogram per group, each given as an array of ascending row indices."""
        large_groups = [rows for rows in groups if len(rows) >= MIN_JOINT_ROWS]
        large_histograms = iter(
            self._by_word(words, target, large_groups) if large_groups else ()
        )
        return [
            (
                next(large_histograms)
                if len(rows) >= MIN_JOINT_ROWS
                else self._by_feature(words, target, rows)
            )
            for rows in groups
        ]

    def _by_word(
        self, words: np.ndarray, target: np.ndarray, groups: list
    ) -> np.ndarray:
        rows = np.concatenate(groups)
        num_groups = len(groups)
        covers_all_rows = len(groups[0]) == len(target)
        weights = 1 + 1j * target.take(rows)
        group_ids = np.repeat(np.arange(num_groups), list(map(len, groups)))
        offsets = {used_bits: group_ids << used_bits for used_bits in set(self._used)}
        histograms = np.zeros(
            (num_groups, len(self.word), 2 ** max(self._bits)), complex
        )
        for word_values, features, used_bits in zip(words, self._members, self._used):
            joint = np.zeros(num_groups << used_bits, complex)
            np.add.at(
                joint,
                offsets[used_bits]
                + (word_values if covers_all_rows else word_values.take(rows)),
                weights,
            )
            for feature in reversed(features[1:]):
                joint = joint.reshape(num_groups, 2 ** self._bits[feature], -1)
                histograms[:, feature, : joint.shape[1]] = joint.sum(axis=2)
                joint = joint.sum(axis=1)
            histograms[:, features[0], : joint.size // num_groups] = joint.reshape(
                num_groups, -1
            )
        return histograms[..., : self.width]

    def _by_feature(
        self, words: np.ndarray, target: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        feature_bits = (
            words.take(rows, axis=1).take(self.word, axis=0) & self.mask[:, None]
        )
        histogram = np.zeros(len(self.word) * self.width, complex)
        flat_indices = np.arange(0, len(histogram), self.width)[:, None] + (
            feature_bits >> self.shift[:, None]
        )
        np.add.at(
            histogram,
            flat_indices.ravel(),
            np.tile(1 + 1j * target.take(rows), len(self.word)),
        )
        return histogram.reshape(-1, self.width)
