"""Toxicity scoring with a classifier chain of one linear model per category.

At inference time, each model takes the preceding models' probabilities on unseen texts as features.
It is therefore trained on their out-of-fold probabilities, which have a similar error rate. Using
the true labels would overweight them (Read, Pfahringer, Holmes and Frank, 2011; Wolpert, 1992).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    col,
    concat,
    count_if,
    element_at,
    lit,
    log,
    lower,
    split,
    struct,
    when,
    xxhash64,
)

from placewise.llm import words as w
from placewise.llm.batches import (
    to_list_array,
    map_text_batches,
    to_matrix,
    with_text_metrics,
)
from placewise.llm.labelled import sample_labelled_documents, sigmoid
from placewise.llm.sparse_logistic import SparseRows, fit_logistic
from placewise.runtime import cached

STEM_BYTES = (4, 5, 6)
MIN_LIKELIHOOD_RATIO_SCORE = 6.0
MIN_LIFT = 5.0
L2_PENALTY = 0.02

# Keywords used to derive toxicity categories from labels that only mark a document as toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category weights for the intercept, the hashed terms and the preceding categories."""

    categories: list[str]
    terms: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Predict each category's probability for each text, in chain order."""
        features = _features(texts, self.terms)
        scores = {}
        for category, weights in zip(self.categories, self.weights):
            scores[category] = sigmoid(features.times(weights))
            features = features.with_column(scores[category])
        return scores


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and row index of every word and stem, plus the word count of each text.

    Stems let the model generalize across inflected forms.
    """
    buffer = w.TextBuffer(pc.utf8_lower(texts))
    words = buffer.words(w.LETTER | w.DIGIT | w.NON_ASCII)
    hashes = [buffer.hashes(words)]
    rows = [w.run_indices(words.counts)]
    for stem_length in STEM_BYTES:
        has_stem = words.ends - words.starts >= stem_length
        hashes.append(w.mix64(buffer.packed(words.starts[has_stem], stem_length)))
        rows.append(rows[0][has_stem])
    return np.concatenate(hashes).view(np.int64), np.concatenate(rows), words.counts


def _features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Build intercept and sublinear term frequency features.

    Length normalization downweights incidental matches in long texts.
    """
    hashes, rows, word_counts = _extract_terms(texts)
    num_features = len(terms) + 1
    columns = pd.Index(terms).get_indexer(hashes) + 1
    flat_indices = np.r_[
        np.arange(len(texts)) * num_features,
        (rows * num_features + columns)[columns > 0],
    ]
    unique_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(unique_indices, num_features)
    values = np.where(columns > 0, np.sqrt(counts / (1 + word_counts[rows] / 100)), 1.0)
    return SparseRows(rows, columns, values, (len(texts), num_features))


def _select_discriminative_terms(examples_df: DataFrame, max_terms: int) -> np.ndarray:
    """Select terms that are overrepresented in positive examples, ranked by likelihood ratio."""
    labelled_df = examples_df.select("text", (array_max("labels") > 0).alias("flagged"))
    num_positive, num_negative = labelled_df.agg(
        count_if("flagged"), count_if(~col("flagged"))
    ).first()
    if not num_positive or not num_negative:
        return np.empty(0, np.int64)

    def count_document_frequencies(texts: pa.Array, flags: pa.Array) -> dict:
        hashes, rows, _ = _extract_terms(texts)
        codes, terms = pd.factorize(hashes)
        codes, rows = np.divmod(pd.unique(codes * len(texts) + rows), len(texts))
        flat_indices = 2 * codes + flags.to_numpy(zero_copy_only=False)[rows]
        counts = np.bincount(flat_indices, minlength=2 * len(terms))
        return {"term": terms, "in_others": counts[0::2], "in_flagged": counts[1::2]}

    positive_freq = col("in_flagged")
    negative_freq = col("in_others")

    def compute_class_score(observed: Column, class_size: int) -> Column:
        expected = (positive_freq + negative_freq) * (
            class_size / (num_positive + num_negative)
        )
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    log_likelihood_ratio = compute_class_score(
        positive_freq, num_positive
    ) + compute_class_score(negative_freq, num_negative)
    ranked_terms_df = (
        map_text_batches(
            labelled_df,
            count_document_frequencies,
            "term long, in_others long, in_flagged long",
        )
        .groupBy("term")
        .agg(
            F.sum(negative_freq).alias("in_others"),
            F.sum(positive_freq).alias("in_flagged"),
        )
        .where(
            (log_likelihood_ratio >= MIN_LIKELIHOOD_RATIO_SCORE)
            & (positive_freq / num_positive >= MIN_LIFT * negative_freq / num_negative)
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
    )
    return np.array([row.term for row in ranked_terms_df.take(max_terms)], np.int64)


def fit_chain(
    examples_df: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    max_terms: int = 20_000,
) -> ClassifierChain:
    """Fit a chain on the output of ``sample_labelled_documents``, with one label per category.

    Term selection and counting run in Spark, so features are collected to the driver but texts are
    not. Examples with a null label for a category are excluded from that category's fit.
    """
    with cached(examples_df):
        terms = _select_discriminative_terms(examples_df, max_terms)

        def featurize(texts: pa.Array, labels: pa.Array, text_hashes: pa.Array) -> dict:
            batch_features = _features(texts, terms)
            counts = np.bincount(batch_features.rows)
            columns = to_list_array(batch_features.columns, counts)
            values = to_list_array(batch_features.values, counts)
            return {
                "draw": text_hashes,
                "labels": labels,
                "columns": columns,
                "values": values,
            }

        features_df = map_text_batches(
            examples_df.select("text", "labels", xxhash64("text")),
            featurize,
            "draw long, labels array<double>, columns array<long>, values array<double>",
        )
        table = features_df.toArrow().sort_by("draw")
    features = SparseRows(
        w.run_indices(pc.list_value_length(table["columns"]).to_numpy()),
        pc.list_flatten(table["columns"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
        (len(table), len(terms) + 1),
    )
    *preceding_labels, final_labels = to_matrix(table["labels"], len(categories)).T
    weights = []
    for labels in preceding_labels:
        weights.append(fit_logistic(features, labels, L2_PENALTY))
        features = features.with_column(predict_out_of_fold(features, labels, folds))
    return ClassifierChain(
        list(categories),
        terms,
        [*weights, fit_logistic(features, final_labels, L2_PENALTY)],
    )


def predict_out_of_fold(
    features: SparseRows, labels: np.ndarray, folds: int
) -> np.ndarray:
    """Predict each row's probability with a model trained on the other folds."""
    predictions = np.empty(len(labels))
    for fold in range(folds):
        is_held_out = np.arange(len(labels)) % folds == fold
        weights = fit_logistic(
            features, np.where(is_held_out, np.nan, labels), L2_PENALTY
        )
        predictions[is_held_out] = sigmoid(features.times(weights))[is_held_out]
    return predictions


def fit_toxicity_chain(
    docs: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    max_examples: int = 30_000,
    key: str = "doc_id",
    text: str = "text",
) -> ClassifierChain:
    """Fit a toxicity classifier chain on at most ``max_examples`` documents.

    ``categories`` names the 0/1 columns of ``labels_df``; the last is the overall toxicity label.
    Each ``seed_words`` entry prepends a category whose positive examples are the toxic documents
    containing one of its words. Null labels are skipped. With no examples, every probability is
    0.5, so nothing is rejected at the default threshold.
    """
    toxic_label = element_at("labels", -1)
    words = split(lower("text"), r"[^\p{L}\p{N}]+")
    seed_labels = [
        when(
            toxic_label > 0, arrays_overlap(words, lit(list(seeds))).cast("int")
        ).otherwise(toxic_label)
        for seeds in seed_words.values()
    ]
    examples_df = sample_labelled_documents(
        docs, labels_df, categories, max_examples, key, text
    )
    examples_df = examples_df.withColumn(
        "labels", concat(array(*seed_labels), "labels")
    )
    return fit_chain(examples_df, [*seed_words, *categories])


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add a ``<category>_score`` column per category and a ``rejected`` flag, without a shuffle.

    A document is rejected if its last category's score is strictly above ``threshold``. Null and
    empty texts score the same as texts with no selected terms. Identical texts get equal scores.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {
            f"{name}_score": values
            for name, values in chain.probabilities(texts).items()
        }

    schema = ", ".join(f"`{name}_score` double" for name in chain.categories)
    is_rejected = col(f"`{chain.categories[-1]}_score`") > threshold
    return with_text_metrics(docs, score_batch, schema, text).withColumn(
        "rejected", is_rejected
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Filter out documents rejected by ``score_toxicity``, preserving the input columns."""
    nested_df = docs.select(col(text).alias("text"), struct("*").alias("document"))
    return (
        score_toxicity(nested_df, chain, threshold)
        .where(~col("rejected"))
        .select("document.*")
    )
