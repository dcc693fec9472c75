"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree whose leaves are short runs of pre-token segments. A node stores
the character and token counts of its subtree. The character counts locate the leaves affected by
an edit; only those leaves are re-encoded, and their ancestors' sums are updated.

A tree is stored as two arrays of length 2n, where n is a power of two. Node 1 is the root, node i
has children 2i and 2i + 1, and the last n nodes are the leaves, some of which may be empty.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from placewise.llm import words as w
from placewise.llm.batches import to_list_array, with_text_metrics
from placewise.llm.segments import SharedTokenizer, find_segments

SEGMENTS_PER_LEAF = 16
TREE_COLUMNS = "n_tokens long, tree_chars array<int>, tree_tokens array<int>"


def count_tokens(
    docs: DataFrame, tokenizer: SharedTokenizer, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and the segment tree (``tree_chars``, ``tree_tokens``) without a shuffle.

    No special tokens are added, so a null or empty text has 0 tokens. Rows are counted
    independently.
    """

    def count_batch(texts: pa.Array) -> dict:
        nodes, sizes = _build_segment_trees(*_build_leaves(texts, tokenizer))
        return _to_tree_columns(nodes, sizes)

    return with_text_metrics(docs, count_batch, TREE_COLUMNS, text)


def apply_edits(
    docs: DataFrame, edits: Column | str, tokenizer: SharedTokenizer, text: str = "text"
) -> DataFrame:
    """Apply edits to ``count_tokens`` output, update counts and trees, and add ``reencoded_chars``.

    ``edits`` is an array of structs. Each replaces the character range ``[start, end)``, given as
    0-based offsets into the original text, with ``replacement``. Edits are applied in range order,
    with ties broken by array order. Ranges are clipped to the text and to exclude any overlap with
    earlier edits. A null ``end`` inserts and a null ``replacement`` deletes; an edit with a null
    ``start`` is ignored. Rows without edits are unchanged, and a null text is treated as empty when
    edited. The result can be stored and edited again.
    """

    def edit_batch(
        texts: pa.Array, chars: pa.Array, tokens: pa.Array, changes: pa.Array
    ) -> dict:
        nodes = np.stack([chars.flatten(), tokens.flatten()])
        trees = np.split(nodes, np.cumsum(chars.value_lengths())[:-1], axis=1)
        strings = texts.to_pylist()
        regions = [
            list(_find_edit_regions(*args))
            for args in zip(strings, trees, changes.to_pylist())
        ]
        region_texts = pa.array(
            [region.text for row_regions in regions for region in row_regions],
            pa.string(),
        )
        leaves, counts = _build_leaves(region_texts, tokenizer)
        new_leaves = iter(np.split(leaves, np.cumsum(counts), axis=1))
        for row, row_regions in enumerate(regions):
            if row_regions:
                strings[row] = _apply_replacements(
                    strings[row] or "", [region[:3] for region in row_regions]
                )
                trees[row] = _update_segment_tree(
                    trees[row], list(zip(row_regions, new_leaves))
                )
        tree_columns = _to_tree_columns(
            np.hstack(trees), np.array([tree.shape[1] for tree in trees])
        )
        reencoded = [
            sum(len(region.text) for region in row_regions) for row_regions in regions
        ]
        return {text: strings, "reencoded_chars": reencoded} | tree_columns

    schema = f"`{text}` string, reencoded_chars long, {TREE_COLUMNS}"
    return with_text_metrics(
        docs, edit_batch, schema, text, "tree_chars", "tree_tokens", edits
    )


def _build_leaves(
    column: pa.Array, tokenizer: SharedTokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-leaf character (row 0) and token (row 1) counts, and the leaf count per text."""
    texts = w.TextBuffer(column, b"")
    segments = find_segments(texts)
    tokens = tokenizer.encoder().encode(texts, segments).value_lengths().to_numpy()
    leaf_starts = np.flatnonzero(
        w.positions_in_run(segments.counts) % SEGMENTS_PER_LEAF == 0
    )
    is_char_start = (~w.UTF8_CONTINUATION).take(texts.bytes)
    chars = np.add.reduceat(is_char_start, segments.starts[leaf_starts], dtype=np.int32)
    leaves = np.stack([chars, np.add.reduceat(tokens, leaf_starts, dtype=np.int32)])
    return leaves, -(-segments.counts // SEGMENTS_PER_LEAF)


def _build_segment_trees(
    leaves: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree per run of ``counts`` leaves; return all nodes and each tree's node count."""
    capacity = 1 << np.frexp(np.maximum(counts, 1) - 1)[1].astype(np.int64)
    tree = w.run_indices(2 * capacity)
    node = np.maximum(w.positions_in_run(2 * capacity), 1)
    level = np.frexp(node)[1] - 1
    width = capacity[tree] >> level
    low = (node - (1 << level)) * width
    leaf_offset = (np.cumsum(counts) - counts)[tree]
    prefix_sums = np.cumsum(np.pad(leaves, ((0, 0), (1, 0))), axis=1)
    start, stop = (
        leaf_offset + np.minimum(bound, counts[tree]) for bound in (low, low + width)
    )
    return (prefix_sums[:, stop] - prefix_sums[:, start]).astype(np.int32), 2 * capacity


def _to_tree_columns(nodes: np.ndarray, sizes: np.ndarray) -> dict:
    return {
        "n_tokens": nodes[1, np.cumsum(sizes) - sizes + 1],
        "tree_chars": to_list_array(nodes[0], sizes),
        "tree_tokens": to_list_array(nodes[1], sizes),
    }


class _EditRegion(NamedTuple):
    """Replacement ``text`` for characters ``[start, end)``, in leaves ``first`` through ``last``."""

    start: int
    end: int
    text: str
    first: int
    last: int


def _find_leaf(chars: np.ndarray, position: int) -> tuple[int, int]:
    """Return the node index and start offset of the leaf containing character ``position``."""
    node, start = 1, 0
    while 2 * node < len(chars):
        node *= 2
        if position >= start + chars.item(node) and chars.item(node + 1):
            start, node = start + chars.item(node), node + 1
    return node, start


def _find_edit_regions(
    text: str | None, tree: np.ndarray, edits: list | None
) -> Iterator[_EditRegion]:
    """Yield each range of leaves affected by the edits, with its updated text.

    A segment boundary depends on the character on either side of it. Each region therefore includes
    one unedited character on both sides of every edit, so the region's own boundaries stay valid.
    """
    text = text or ""
    chars = tree[0]
    cursor = 0
    regions = []
    valid_edits = (edit for edit in edits or () if edit and edit["start"] is not None)
    for edit in sorted(
        valid_edits, key=lambda e: (e["start"], max(e["start"], e["end"] or 0))
    ):
        start = min(max(edit["start"], cursor), len(text))
        cursor = min(max(edit["end"] or 0, start), len(text))
        (first, region_start), (last, last_start) = _find_leaf(
            chars, start - 1
        ), _find_leaf(chars, cursor)
        replacements = []
        if regions and first <= regions[-1][3]:
            region_start, _, first, _, replacements = regions.pop()
        replacements.append(
            (start - region_start, cursor - region_start, edit["replacement"] or "")
        )
        regions.append(
            (region_start, last_start + chars.item(last), first, last, replacements)
        )
    for region_start, region_end, first, last, region_edits in regions:
        yield _EditRegion(
            region_start,
            region_end,
            _apply_replacements(text[region_start:region_end], region_edits),
            first,
            last,
        )


def _apply_replacements(text: str, replacements: list[tuple[int, int, str]]) -> str:
    parts, cursor = [], 0
    for start, end, replacement in replacements:
        parts += text[cursor:start], replacement
        cursor = end
    return "".join(parts) + text[cursor:]


def _update_segment_tree(
    tree: np.ndarray, changes: list[tuple[_EditRegion, np.ndarray]]
) -> np.ndarray:
    """Replace each region's leaves and recompute their ancestors' sums.

    Up to two new leaves can be merged into one existing leaf node. If a region needs more room,
    the tree is rebuilt from its leaf counts, which requires no re-encoding.
    """
    if any(leaves.shape[1] > 2 * (r.last - r.first + 1) for r, leaves in changes):
        leaf_chunks, cursor = [], tree.shape[1] // 2
        for region, leaves in changes:
            leaf_chunks += tree[:, cursor : region.first], leaves
            cursor = region.last + 1
        leaves = np.hstack([*leaf_chunks, tree[:, cursor:]])
        leaves = leaves[:, leaves[0] > 0]
        return _build_segment_trees(leaves, np.array([leaves.shape[1]]))[0]
    for region, leaves in changes:
        for sums, values in zip(tree, leaves.tolist()):
            low, high = region.first, region.last
            sums[low : high + 1] = 0
            for i, value in enumerate(values):
                sums[low + i * (high - low + 1) // len(values)] += value
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums.item(2 * node) + sums.item(2 * node + 1)
    return tree
