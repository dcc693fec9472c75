"""Test the classifier chain's held-out accuracy and the predictions passed between its classifiers."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from placewise.llm import queries
from placewise.llm.labelled import sigmoid
from placewise.llm.sparse_logistic import SparseRows, fit_logistic
from placewise.llm.toxicity import (
    drop_toxic,
    fit_toxicity_chain,
    predict_out_of_fold,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    documents,
    make_labels_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_as_pandas


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(*matrix.nonzero(), matrix[matrix.nonzero()], matrix.shape)


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(20_000, 3))
    labels = (rng.random(20_000) < sigmoid(features @ true_weights)).astype(float)
    labels[::3] = np.nan
    assert fit_logistic(to_sparse_rows(features), labels, 0.1) == pytest.approx(
        true_weights, abs=0.1
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    one_hot_features = to_sparse_rows(np.eye(40))
    labels = np.arange(40.0) % 2
    in_sample_scores = sigmoid(
        one_hot_features.times(fit_logistic(one_hot_features, labels, 0.01))
    )
    assert in_sample_scores == pytest.approx(labels, abs=0.1)
    assert set(predict_out_of_fold(one_hot_features, labels, folds=4)) == {0.5}


def test_chain_uses_earlier_category_predictions_as_features(spark):
    # "grumph" and "zarkle" are made-up placeholders for two categories of abusive language.
    rng = random.Random(0)
    rude, menacing = ([int(rng.random() < 0.15) for _ in range(400)] for _ in range(2))
    texts = [
        generate_text(n, 40) + " grumph" * rude[n] + " Zarkle!" * menacing[n]
        for n in range(400)
    ]
    toxic = list(map(max, rude, menacing))
    labels = make_labels_df(
        spark, rude=[None, *rude[1:]], menacing=menacing, toxic=toxic
    )
    chain = fit_toxicity_chain(
        documents(spark, texts), labels, labels.columns[1:], seed_words={}
    )
    assert [len(weights) - len(chain.terms) for weights in chain.weights] == [1, 2, 3]
    assert (chain.weights[-1][-2:] > 0.5).all()

    unseen_texts = [
        "you GRUMPH",
        f"{generate_text(900, 40)} zarkles",
        generate_text(901, 40),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(
        documents(spark, unseen_texts, keys=[None] * len(unseen_texts))
    )
    scores = score_toxicity(docs, chain).toPandas()
    assert list(scores.rude_score[:3] > 0.5) == [True, False, False]
    assert list(scores.menacing_score[:3] > 0.5) == [False, True, False]
    assert_same_rows(drop_toxic(docs, chain).collect(), docs.collect()[2:])


@pytest.mark.parametrize("labels", [[], [None, None], [0, 0]])
def test_no_documents_are_dropped_without_toxic_examples(spark, labels):
    docs = documents(spark, EDGE_CASE_TEXTS)
    chain = fit_toxicity_chain(docs, make_labels_df(spark, toxic=labels))
    assert drop_toxic(docs, chain).count() == len(EDGE_CASE_TEXTS)


def test_job_detects_held_out_toxic_documents(spark, tmp_path):
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    labels, docs = (
        read_as_pandas(str(source_dir), name) for name in ("labels", "documents")
    )
    is_held_out = labels.doc_id % 4 == 0
    data_dir = write_corpus_tables(
        tmp_path, documents=pa.table(docs), labels=pa.table(labels[~is_held_out])
    )
    predictions = (
        queries.toxicity_scores(spark, data_dir).toPandas().set_index("doc_id").toxic
    )
    true_labels = labels[is_held_out].set_index("doc_id").toxic
    assert predictions[true_labels.index[true_labels == 1]].mean() >= 0.9
    assert predictions[true_labels.index[true_labels == 0]].mean() <= 0.01
