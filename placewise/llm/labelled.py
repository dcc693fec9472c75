"""Bounded sampling of labelled documents for classifier training."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, ifnull, lit, xxhash64

from placewise.runtime import scratch_table


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_examples: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``text`` and ``labels``, an array of ``label_cols``.

    Documents are sampled by key hash, so the result is independent of the storage layout. Rows
    with a null key or no labels are skipped. Identical texts are deduplicated so that duplicates
    cannot dominate the sample; conflicting labels resolve to the maximum.
    """
    label_array = array(*(col(column).cast("double") for column in label_cols))
    texts = docs.select(col(key).alias("key"), ifnull(text, lit("")).alias("text"))
    labelled = scratch_table(
        labels.dropna(how="all", subset=list(label_cols))
        .groupBy(col(key).alias("key"))
        .agg(F.max(label_array).alias("labels"))
        .join(texts.select("key").distinct(), "key", "left_semi")
    )
    # Prefilter to about twice the sample size to limit the keys that reach the sort task.
    key_hash = xxhash64("key")
    fraction = (2 * max_examples + 1_000) / max(labelled.count(), 1)
    sampled_keys = (
        labelled.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, "key")
        .limit(max_examples)
    )
    sampled_docs = texts.join(broadcast(sampled_keys), "key")
    deduplicated = sampled_docs.groupBy("key", "labels").agg(
        F.max("text").alias("text")
    )
    return deduplicated.groupBy("text").agg(F.max("labels").alias("labels"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to be finite for one class and 0 for empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
