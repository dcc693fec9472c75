"""Test the unigram baseline against a Python reference, and context mixing's coding properties."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from placewise.llm import context_mixing, queries, unigram
from placewise.llm.context_mixing import (
    HISTORY,
    ContextCounters,
    Mixer,
    fit_context_model,
    score_bits,
)
from placewise.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    documents,
    documents_table,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("frequent_tokens", [unigram.MAX_FREQUENT_TOKENS, 500])
def test_unigram_baseline_matches_python_reference(
    spark, tmp_path, monkeypatch, frequent_tokens
):
    monkeypatch.setattr(unigram, "MAX_FREQUENT_TOKENS", frequent_tokens)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(n, n, vocabulary=20 * n + 1) for n in range(70)]
        + ["twice"] * 2
    )
    keys = [*range(len(texts) - 2), 3, 3]
    tokens_by_doc = [[*split_words(text, lower=True), None] for text in texts]
    held_out_flags = [zlib.crc32(str(key).encode()) % 7 == 2 for key in keys]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokens_by_doc, held_out_flags)
        if not is_held_out
        for token in tokens
    )

    def compute_baseline(tokens: list) -> tuple:
        probabilities = (
            (counts[token] + 1) / (counts.total() + len(counts) + 1) for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        return (
            len(tokens),
            num_known,
            counts.total(),
            sum(map(math.log10, probabilities)),
        )

    data_dir = write_corpus_tables(tmp_path, documents=documents_table(texts, keys))
    actual = queries.language_model_scores(spark, data_dir).collect()
    expected = [
        (key, is_held_out, *compute_baseline(tokens))
        for key, is_held_out, tokens in zip(keys, held_out_flags, tokens_by_doc)
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_probabilities_sum_to_one_and_training_reduces_bits_per_byte(
    spark, medium_data, monkeypatch
):
    monkeypatch.setattr(context_mixing, "EVENTS_PER_LEARNER", 120_000)
    docs = read_table(spark, medium_data, "documents")
    training = docs.where("doc_id % 5 > 0")
    held_out = docs.where("doc_id % 5 = 0")
    model = fit_context_model(training)

    training_bytes = training.agg(F.sum(octet_length("text") + 1)).first()[0]
    counter_table = model.counters.rows.toArrow()
    counters = ContextCounters(counter_table["followers"])
    assert (
        counters.uses(counter_table["context"].to_numpy()).sum()
        == training_bytes * HISTORY
    )
    for history in (b" the ", b"never", b"\xff" * HISTORY):
        events = int.from_bytes(history, "little") + (np.arange(256) << 8 * HISTORY)
        probabilities = 2 ** -model.mixer.costs(events, counters.seen(events))
        assert probabilities.sum() == pytest.approx(1, abs=1e-4)

    def compute_bits_per_byte(mixer: Mixer) -> float:
        scored = score_bits(held_out, replace(model, mixer=mixer))
        return scored.agg(F.sum("bits") / F.sum(octet_length("text") + 1)).first()[0]

    unrefined_mixer = Mixer(model.mixer.parameters.copy())
    unrefined_mixer.corrections[:] = 0
    refined_bpb, unrefined_bpb, untrained_bpb = map(
        compute_bits_per_byte, (model.mixer, unrefined_mixer, Mixer.untrained())
    )
    assert refined_bpb < unrefined_bpb < untrained_bpb and refined_bpb < 2.6
    noise_score = score_bits(documents(spark, [generate_text(1, 200)]), model).first()
    assert noise_score.bits_per_byte > 2 * refined_bpb


def bit_contexts(text: str | None) -> list[tuple[list, str]]:
    """Return (contexts of all orders, bit) for each bit of the text and its end marker."""
    padded = b"\xff" * HISTORY + (text or "").encode().lower() + b"\xff"
    return [
        (
            [
                (padded[pos - order : pos], f"{padded[pos]:08b}"[:n])
                for order in range(1, HISTORY + 1)
            ],
            bit,
        )
        for pos in range(HISTORY, len(padded))
        for n, bit in enumerate(f"{padded[pos]:08b}")
    ]


@pytest.mark.parametrize("entries", [0, 400, 1 << 20])
def test_counters_are_exact_regardless_of_broadcast_limit(
    spark, monkeypatch, no_broadcasts, entries
):
    monkeypatch.setattr(context_mixing, "MAX_BROADCAST_ENTRIES", entries)
    training_texts = (
        EDGE_CASE_TEXTS[:-2] + [generate_text(n, 40) for n in range(30)] + ["twice"] * 2
    )
    texts = training_texts + [generate_text(99, 60), "Qz jXq, never seen"] * 2
    counts = Counter(
        (context, bit)
        for text in training_texts
        for contexts, bit in bit_contexts(text)
        for context in contexts
    )

    def compute_surprisal(contexts: list, bit: str) -> float:
        prior = context_mixing.PRIOR_COUNT
        opposite_bit = "10"[int(bit)]
        odds = (
            (counts[context, opposite_bit] + prior) / (counts[context, bit] + prior)
            for context in contexts
        )
        return math.log2(1 + math.prod(odds) ** (1 / HISTORY))

    model = replace(
        fit_context_model(documents(spark, training_texts)), mixer=Mixer.untrained()
    )
    actual = score_bits(documents(spark, texts), model).orderBy("doc_id").collect()
    expected = [
        sum(compute_surprisal(*event) for event in bit_contexts(text)) for text in texts
    ]
    assert [row.bits for row in actual] == pytest.approx(expected, rel=1e-5)
    assert [row.bits for row in actual[-2:]] == [row.bits for row in actual[-4:-2]]
    assert len(model.counters.frequent.value.grams) <= entries


def test_model_fitted_on_empty_corpus_scores_eight_bits_per_byte(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored = score_bits(docs, fit_context_model(docs.limit(0))).collect()
    expected = [8 * (len((text or "").encode()) + 1) for text in EDGE_CASE_TEXTS]
    assert [row.bits for row in scored] == pytest.approx(expected)
