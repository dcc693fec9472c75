"""Vectorized word, line and n-gram extraction over batches of texts, using UTF-8 byte offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_byte_class(byte_values: bytes | range) -> np.ndarray:
    """Build a boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


SPACE = make_byte_class(b" \t\n\v\f\r")
DIGIT = make_byte_class(b"0123456789")
UPPERCASE = make_byte_class(range(ord("A"), ord("Z") + 1))
LETTER = UPPERCASE | make_byte_class(range(ord("a"), ord("z") + 1))
NON_ASCII = make_byte_class(range(0x80, 0x100))
UTF8_CONTINUATION = make_byte_class(range(0x80, 0xC0))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def run_indices(run_lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(run_lengths)), run_lengths)


def positions_in_run(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )


def sum_by_run(values: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive runs of the given lengths."""
    sums = np.zeros(len(run_lengths), np.result_type(values, np.int64))
    run_starts = np.cumsum(run_lengths) - run_lengths
    non_empty = run_lengths > 0
    sums[non_empty] = np.add.reduceat(values, run_starts[non_empty], dtype=sums.dtype)
    return sums


class Spans(NamedTuple):
    """Byte ranges in text order, with the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class TextBuffer:
    """Texts in one byte array, each followed by ``terminator``. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, terminator: bytes = b"\n"):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), terminator, b""
        )
        self.sizes = pc.binary_length(terminated).to_numpy().astype(np.int64)
        self.offsets = np.r_[0, np.cumsum(self.sizes)]
        size = self.offsets[-1]
        padded = np.zeros(size + 8, np.uint8)
        padded[:size] = np.frombuffer(terminated.buffers()[2] or b"", np.uint8)[:size]
        self.bytes = padded[:size]
        self._eight_from = np.ndarray((size,), "<u8", padded, strides=(1,))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Build ``Spans`` from ascending byte ranges, counting the ranges in each text."""
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.offsets)))

    def words(self, alphabet: np.ndarray = ~SPACE) -> Spans:
        """Find the maximal runs of bytes in ``alphabet``, which must exclude the terminator."""
        boundaries = np.flatnonzero(np.diff(alphabet.take(self.bytes), prepend=False))
        return self.spans(boundaries[0::2], boundaries[1::2])

    def lines_with(self, words: Spans) -> Spans:
        """Return the spans of lines that contain at least one of ``words``."""
        ends = np.flatnonzero(self.bytes == ord("\n"))
        starts = np.r_[0, ends[:-1] + 1]
        has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
            words.starts, ends
        )
        return self.spans(starts[has_words], ends[has_words])

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a little-endian integer."""
        return self._eight_from[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents. Spans must be non-empty."""
        lengths = spans.ends - spans.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = positions_in_run(chunk_counts) << 3
        remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
        chunks = self.packed(
            np.repeat(spans.starts, chunk_counts) + chunk_offsets, remaining_bytes
        )
        chunk_hashes = mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)
        return mix64(
            np.add.reduceat(chunk_hashes, np.cumsum(chunk_counts) - chunk_counts)
        )


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count per text.

    A text with at least one word but fewer than ``width`` yields one shingle of all its words.
    """
    padding = width - 1
    padded = np.zeros(len(word_hashes) + padding * len(word_counts), np.uint64)
    padded[np.arange(len(word_hashes)) + padding * run_indices(word_counts)] = (
        word_hashes
    )
    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded[shift : shift + len(rolling_hashes)]
        )
    shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    text_starts = np.cumsum(word_counts + padding) - (word_counts + padding)
    return (
        mix64(
            rolling_hashes[
                np.repeat(text_starts, shingle_counts)
                + positions_in_run(shingle_counts)
            ]
        ),
        shingle_counts,
    )


def flag_duplicates(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks flagging duplicate hashes within each text.

    The first flags all but one occurrence of each duplicate. The second flags every occurrence.
    """
    keys = hashes + run_indices(counts).view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    match_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[match_positions + 1]] = True
    has_duplicate = is_redundant.copy()
    has_duplicate[order[match_positions]] = True
    return is_redundant, has_duplicate
