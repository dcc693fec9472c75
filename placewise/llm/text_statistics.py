"""Per-document text statistics and the quality model features derived from them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placewise.llm import words as w
from placewise.llm.batches import to_list_array, map_text_batches, to_matrix
from placewise.llm.labelled import sample_labelled_documents

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3
SYMBOL, PAUSE = w.make_byte_class(b"#*$%&|<>"), w.make_byte_class(b".,;:?")

# Each feature is a (numerator, denominator) pair of counts. A None or 0 denominator counts as 1.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "symbol_share": ("n_symbols", "word_chars"),
    "pause_rate": ("n_pauses", "n_words"),
    "exclamation_rate": ("n_exclamations", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def compute_text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts used by ``FEATURES`` for each text, splitting words on ASCII whitespace.

    ``word_chars`` is measured in code points. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. ``n_repeat_words`` counts words covered by an n-gram of ``REPEAT_WINDOW`` words
    that occurs more than once in the text. ``n_stutters`` counts words equal to the previous word.
    Every non-ASCII character counts as a letter.
    """
    texts = w.TextBuffer(column)
    words = texts.words()
    lines = texts.lines_with(words)
    hashes = texts.hashes(words)
    flat_bins = (w.run_indices(texts.sizes) << 8) + texts.bytes
    byte_counts = np.bincount(flat_bins, minlength=256 * len(column)).reshape(-1, 256)
    equals_previous = (hashes == np.roll(hashes, 1)) & (
        w.positions_in_run(words.counts) > 0
    )
    return {
        "n_words": words.counts,
        "n_lines": lines.counts,
        "word_chars": byte_counts @ (~w.SPACE & ~w.UTF8_CONTINUATION),
        "n_letters": byte_counts @ (w.LETTER | w.NON_ASCII & ~w.UTF8_CONTINUATION),
        "n_capitals": byte_counts @ w.UPPERCASE,
        "n_digits": byte_counts @ w.DIGIT,
        "n_symbols": byte_counts @ SYMBOL,
        "n_pauses": byte_counts @ PAUSE,
        "n_exclamations": byte_counts[:, ord("!")],
        "n_short_words": w.sum_by_run(
            words.ends - words.starts <= SHORT_WORD_BYTES, words.counts
        ),
        "n_distinct_words": w.sum_by_run(
            ~w.flag_duplicates(hashes, words.counts)[0], words.counts
        ),
        "n_stutters": w.sum_by_run(equals_previous, words.counts),
        "n_repeat_words": w.sum_by_run(
            _repeated_window_mask(hashes, words.counts), words.counts
        ),
        "n_dup_lines": w.sum_by_run(
            w.flag_duplicates(texts.hashes(lines), lines.counts)[0], lines.counts
        ),
    }


def _repeated_window_mask(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    windows, n_windows = w.hash_shingles(hashes, counts, REPEAT_WINDOW)
    starts = np.repeat(np.cumsum(counts) - counts, n_windows) + w.positions_in_run(
        n_windows
    )
    mask = np.zeros(len(hashes), bool)
    mask[
        starts[w.flag_duplicates(windows, n_windows)[1], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return mask


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in ``FEATURES``."""
    ratios = (
        counts[num] / np.maximum(counts.get(denom, 1), 1)
        for num, denom in FEATURES.values()
    )
    return np.column_stack(list(ratios))


def collect_labelled_features(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    key: str,
    text: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and 0/1 labels of up to ``max_examples`` documents in deterministic order."""

    def featurize(texts: pa.Array, targets: pa.Array) -> dict:
        features = build_feature_matrix(compute_text_counts(texts))
        rows = np.column_stack([features, targets.flatten().to_numpy() > 0])
        return {
            "example": to_list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))
        }

    sample = sample_labelled_documents(docs, labels, [label], max_examples, key, text)
    feature_table = map_text_batches(
        sample, featurize, "example array<double>"
    ).toArrow()
    examples = to_matrix(feature_table["example"], len(FEATURES) + 1)
    examples = examples[np.lexsort(examples.T)]
    return examples[:, :-1], examples[:, -1]


def compute_bin_edges(features: np.ndarray, max_bins: int) -> list[np.ndarray]:
    """Compute fewer than ``max_bins`` edges per column, each midway between two observed values.

    Half of the edges are quantile-based and half are evenly spaced, so that an edge falls in the
    gap between the bulk of the data and a minority class far out in the tail.
    """
    steps = np.linspace(0, 1, max_bins // 2, endpoint=False)
    edges = []
    for column in features.T:
        values = np.unique(column)
        if len(values) < 2:
            edges.append(np.empty(0))
            continue
        candidates = np.r_[
            np.quantile(column, steps), values[0] + steps * np.ptp(values)
        ]
        upper_idx = np.unique(
            np.searchsorted(values, candidates, "right").clip(1, len(values) - 1)
        )
        edges.append((values[upper_idx - 1] + values[upper_idx]) / 2)
    return edges


def to_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Map each value to its bin index, the number of its column's edges that are below it."""
    return np.column_stack([np.searchsorted(*pair) for pair in zip(edges, features.T)])
