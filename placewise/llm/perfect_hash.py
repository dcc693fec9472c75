"""Minimal perfect hashing: map n known keys to indices 0 to n - 1 using about 3 bits per key.

Keys are hashed into a bit array. Keys without a collision set their bit; colliding keys are
rehashed into a smaller array at the next level. A key's index is the rank of its bit, the number of
set bits before it (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017).
"""

import numpy as np

from placewise.llm.words import mix64

BITS_PER_UNPLACED_KEY = 2


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each row of 64-bit integers. Different seeds give independent hashes."""
    hashes = mix64(np.full(len(keys), seed + 1, np.uint64))
    for column in keys.astype(np.uint64).T:
        hashes = mix64(hashes + column)
    return hashes


class PerfectHash:
    """Per-level bit arrays packed into 64-bit ``words``; ``widths`` is each level's word count."""

    def __init__(self, widths: list[int], words: np.ndarray):
        self.widths, self.words = widths, words
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._set_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from ``keys``, a matrix with one distinct key per row."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("keys must be distinct")
        levels = []
        while len(keys):
            n_bits = 64 * (BITS_PER_UNPLACED_KEY * len(keys) // 64 + 1)
            slots = (hash_keys(keys, len(levels)) % n_bits).astype(np.int64)
            is_singleton = np.bincount(slots, minlength=n_bits) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[slots]]
        return cls(
            list(map(len, levels)), np.concatenate([np.empty(0, "<u8"), *levels])
        )

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's index. An unknown key maps to -1 or to the index of a known key."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, width in enumerate(self.widths):
            slots = hash_keys(keys[pending], level) % (64 * width)
            word_idx = word_offset + (slots >> 6)
            mask = np.uint64(1) << (slots & 63)
            found = self.words[word_idx] & mask > 0
            ranks = self._set_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & (mask - 1)
            )
            indices[pending[found]] = ranks[found]
            pending = pending[~found]
            word_offset = word_offset + width
            if not len(pending):
                break
        return indices
