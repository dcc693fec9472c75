"""Test text counts against a pure Python reference, and the training of both quality models."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from placewise.llm import queries
from placewise.llm.labelled import sample_labelled_documents
from placewise.llm.quality_classifier import (
    AdditiveModel,
    fit_quality_model,
    score_quality,
)
from placewise.llm.quality_rules import (
    REPORTED_COUNTS,
    FlatTrees,
    apply_quality_rules,
    fit_quality_trees,
)
from placewise.llm.text_statistics import compute_text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    documents,
    make_labels_df,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_as_pandas,
    get_physical_plan,
)


def counted_by_hand(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@example(EDGE_CASE_TEXTS)
@given(
    st.lists(
        st.none() | st.text("aé# \n\r", max_size=120) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_text_counts_match_python_reference(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    actual = zip(*(counts[name].tolist() for name in REPORTED_COUNTS))
    assert list(actual) == list(map(counted_by_hand, texts))


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((4_000, 3))
    signal = np.sin(9 * features[:, :2]).sum(axis=1) + 3 * (
        features[:, 0] - features[:, 1]
    )
    labels = (signal + 4 * abs(features[:, 2] - 0.5) > 1.3).astype(float)

    def compute_deltas(trees: FlatTrees, feature_index: int) -> np.ndarray:
        grid = np.repeat(rng.random((50, 1, 3)), 100, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 100)
        return np.diff(trees.probabilities(grid.reshape(-1, 3)).reshape(50, 100))

    unconstrained = FlatTrees.fit(features, labels, np.array([0, 0, 0]), 40, 4, 0.3)
    assert ((unconstrained.probabilities(features) > 0.5) == labels).mean() > 0.95
    assert (
        compute_deltas(unconstrained, 0).min()
        < -0.05
        < 0.05
        < compute_deltas(unconstrained, 1).max()
    )
    constrained = FlatTrees.fit(features, labels, np.array([1, -1, 0]), 40, 4, 0.3)
    assert (
        compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_deltas(constrained, 0).max() > 0.05
        and compute_deltas(constrained, 2).min()
        < 0
        < compute_deltas(constrained, 2).max()
    )


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(1).random((6_000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def fit_and_evaluate(num_pairs: int) -> tuple[AdditiveModel, float]:
        model = AdditiveModel.fit(features[:4_000], labels[:4_000], num_pairs, 40, 0.1)
        return (
            model,
            ((model.probabilities(features[4_000:]) > 0.5) == labels[4_000:]).mean(),
        )

    (_, baseline_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert (
        baseline_accuracy < 0.6
        and pairwise_accuracy > 0.95
        and model.terms[-1].features == [1, 3]
    )


def test_base_checks_at_boundary_values(spark):
    repeated_text = f"{generate_text(1, 5)} between {generate_text(1, 5)}"
    texts = [
        generate_text(2, 9),
        generate_text(2, 10),
        f"{repeated_text} {generate_text(3, 39)}",
        f"{repeated_text} {generate_text(3, 38)}",
        None,
    ]
    docs = documents(spark, texts)
    null_labels = make_labels_df(spark, quality=[None])
    verdicts = apply_quality_rules(docs, fit_quality_trees(docs, null_labels))
    expected_failures = [True, False, False, True, True]
    assert collect_by_key(verdicts, "doc_id", "base_failed", "kept", "rule_score") == {
        doc_id: (failed, not failed, 0.5)
        for doc_id, failed in enumerate(expected_failures)
    }
    assert get_physical_plan(verdicts.where("kept")).count("ArrowEvalPython") == 1
    scores = score_quality(docs, fit_quality_model(docs, null_labels))
    assert {row.score for row in scores.collect()} == {0.5}


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [generate_text(n, 5) for n in range(100)])
    labels = make_labels_df(spark, quality=[n % 2 for n in range(300)])
    sample = sample_labelled_documents(docs, labels, ["quality"], 30).collect()
    repartitioned_sample = sample_labelled_documents(
        docs.union(docs).repartition(7), labels, ["quality"], 30
    )
    assert len(sample) == 30
    assert_same_rows(repartitioned_sample.collect(), sample)


def test_quality_rules_generalize_to_held_out_documents(spark, medium_data, tmp_path):
    labels, docs = (
        read_as_pandas(medium_data, name) for name in ("labels", "documents")
    )
    data_dir = write_corpus_tables(
        tmp_path, documents=pa.table(docs), labels=pa.table(labels[::2])
    )
    verdicts = queries.quality_verdicts(spark, data_dir).toPandas().merge(labels[1::2])
    base_passed = verdicts[~verdicts.base_failed]
    assert base_passed.kept[base_passed.quality == 1].mean() >= 0.98
    assert verdicts.kept[verdicts.quality == 0].mean() <= 0.1


def test_classifier_is_accurate_without_label_leakage(spark, medium_data, tmp_path):
    labels, docs = (
        read_as_pandas(medium_data, name) for name in ("labels", "documents")
    )
    scores = queries.quality_scores(spark, medium_data)
    held_out = scores.where("held_out").toPandas().merge(labels)
    assert (held_out.predicted == held_out.quality).mean() >= 0.97

    labels.loc[labels.doc_id.isin(held_out.doc_id), "quality"] ^= 1
    flipped_data_dir = write_corpus_tables(
        tmp_path, documents=pa.table(docs), labels=pa.table(labels)
    )
    assert_same_rows(
        queries.quality_scores(spark, flipped_data_dir).collect(), scores.collect()
    )
