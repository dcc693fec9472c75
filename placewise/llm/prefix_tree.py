"""A trie of globally ordered sets for Jaccard similarity search."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction

# A run of n-grams that always occur together, as (set frequency, run ID, length).
# Comparing runs as tuples gives the global order, rarest first.
type Run = tuple[int, int, int]


@dataclass(slots=True)
class _Node:
    """A trie node with its incoming ``edge`` of n-grams and pruning bounds for its subtree.

    ``smallest`` is the minimum set size in the subtree. ``reserve`` is the maximum slack of any of
    those sets: its weighted n-gram count below this node minus its weighted size. ``label`` is set
    if all sets in the subtree are connected.
    """

    edge: int
    label: int | None
    smallest: float = math.inf
    reserve: float = -math.inf
    children: dict[int, "_Node"] = field(default_factory=dict)
    members: list[tuple[int, int]] = field(default_factory=list)


class PrefixTree:
    """Index sets by common prefix so that each prefix's overlap with a probe is computed once.

    N-grams are assigned bit positions in the global order, and sets and edges are stored as
    integer bitmasks. N-grams unique to a set contribute only to its size. ``is_connected`` reports
    whether two labels are already known to be connected; such sets are not compared.
    """

    def __init__(
        self,
        runs: Iterable[Run],
        threshold: Fraction,
        is_connected: Callable[[int, int], bool],
    ):
        self._first_bit, offset = {}, 0
        for run in sorted(set(runs)):
            self._first_bit[run], offset = offset, offset + run[2]
        # Sets of sizes a and b meet the threshold if overlap * _worth >= (a + b) * _demand.
        self._demand = threshold.numerator
        self._worth = threshold.numerator + threshold.denominator
        self._linked = is_connected
        self._root = _Node(0, None)

    def bits(self, runs: Iterable[Run]) -> int:
        """Encode a set's runs as the bitmask expected by ``add`` and ``matches``."""
        offsets = self._first_bit
        return sum(
            ((1 << run[2]) - 1) << offsets[run] for run in runs if run in offsets
        )

    def add(self, label: int, size: int, bits: int) -> None:
        """Insert a set into the trie."""
        node = self._root
        while True:
            node.smallest = min(node.smallest, size)
            node.reserve = max(
                node.reserve, bits.bit_count() * self._worth - size * self._demand
            )
            if node.label is not None and not self._linked(node.label, label):
                node.label = None
            if not bits:
                node.members.append((label, size))
                return
            child = node.children.setdefault(_lowest_set_bit(bits), _Node(bits, label))
            if (
                0
                < (split_pos := _lowest_set_bit(bits ^ child.edge))
                <= child.edge.bit_length()
            ):
                child = node.children[_lowest_set_bit(bits)] = self._split(
                    child, split_pos
                )
            node, bits = child, bits ^ child.edge

    def _split(self, child: _Node, split_pos: int) -> _Node:
        prefix = child.edge & ((1 << split_pos - 1) - 1)
        child.edge ^= prefix
        slack = child.reserve + child.edge.bit_count() * self._worth
        return _Node(
            prefix,
            child.label,
            child.smallest,
            slack,
            {_lowest_set_bit(child.edge): child},
        )

    def matches(self, label: int, size: int, bits: int) -> Iterator[tuple[int, int]]:
        """Yield the label and overlap of each similar set not yet connected to ``label``.

        A subtree is pruned if the overlap cannot meet the threshold even after adding all
        remaining n-grams of the probe, or all remaining n-grams of any set in the subtree.
        """
        overlap_weight = self._worth
        size_weight = self._demand
        stack = [(self._root, 0)]
        while stack:
            node, overlap = stack.pop()
            if node.label is not None and self._linked(node.label, label):
                continue
            overlap += (bits & node.edge).bit_count()
            remaining = (bits >> node.edge.bit_length()).bit_count()
            if (overlap + remaining) * overlap_weight < (
                size + node.smallest
            ) * size_weight:
                continue
            if overlap * overlap_weight + node.reserve < size * size_weight:
                continue
            for other_label, other_size in node.members:
                if overlap * overlap_weight >= (
                    size + other_size
                ) * size_weight and not self._linked(other_label, label):
                    yield other_label, overlap
            stack.extend((child, overlap) for child in node.children.values())


def _lowest_set_bit(bits: int) -> int:
    """Return the one-based position of the lowest set bit, or 0 if no bit is set."""
    return (bits & -bits).bit_length()
