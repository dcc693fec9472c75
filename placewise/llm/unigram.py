"""Unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from placewise.llm import words as w
from placewise.llm.batches import to_list_array, map_text_batches, with_text_metrics
from placewise.runtime import scratch_table

END_TOKEN = 0
MAX_FREQUENT_TOKENS = 1 << 22


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    buffer = w.TextBuffer(pc.ascii_lower(texts))
    words = buffer.words()
    hashes = buffer.hashes(words).view(np.int64)
    return np.insert(hashes, np.cumsum(words.counts), END_TOKEN), words.counts + 1


def count_unigrams(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Materialize each ``token``'s frequency in all rows (``uses``) and training rows (``count``).

    Texts are split on ASCII whitespace with A-Z lowercased, and an end token is appended to each.
    Rows where ``training`` is null are excluded from the training counts.
    """

    def count_tokens(texts: pa.Array, is_training: pa.Array) -> dict:
        tokens, lengths = _hash_tokens(texts)
        codes, unique_tokens = pd.factorize(tokens)
        is_training = np.repeat(
            is_training.fill_null(False).to_numpy(zero_copy_only=False), lengths
        )
        train_counts = np.bincount(codes[is_training], minlength=len(unique_tokens))
        return {
            "token": unique_tokens,
            "uses": np.bincount(codes),
            "count": train_counts,
        }

    batch_counts_df = map_text_batches(
        docs.select(text, training), count_tokens, "token long, uses long, count long"
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("uses", "count"))
    return scratch_table(batch_counts_df.groupBy("token").agg(*agg_exprs))


def score_unigrams(
    docs: DataFrame, unigrams_df: DataFrame, keep: list[str], text: str = "text"
) -> DataFrame:
    """Return the ``keep`` columns, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    ``base_score`` is the sum of log10((count + 1) / (N + V + 1)) over the tokens, where N is the
    training token count and V is the training vocabulary size. A null or empty text contains only
    the end token. Duplicate rows are preserved.

    Frequent tokens, always fewer than ``MAX_FREQUENT_TOKENS``, use a broadcast lookup. Only rare
    tokens go through a shuffle join, which avoids skewed join keys.
    """
    train_count = col("count")
    agg_exprs = (
        zeroifnull(F.sum("uses")),
        zeroifnull(F.sum(train_count)),
        count_if(train_count > 0),
    )
    num_tokens, num_train_tokens, vocab_size = unigrams_df.agg(*agg_exprs).first()
    is_frequent = col("uses") > num_tokens // MAX_FREQUENT_TOKENS
    frequent_tokens = unigrams_df.where(is_frequent).select("token", "count").toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        pd.Series(
            frequent_tokens["count"].to_numpy(), frequent_tokens["token"].to_numpy()
        )
    )

    def score_frequent_tokens(texts: pa.Array) -> dict:
        tokens, lengths = _hash_tokens(texts)
        indices = broadcast_counts.value.index.get_indexer(tokens)
        is_rare = indices < 0
        counts = np.zeros(len(tokens))
        counts[~is_rare] = broadcast_counts.value.to_numpy()[indices[~is_rare]]
        return {
            "n_tokens": lengths,
            "known": w.sum_by_run(counts > 0, lengths),
            "logs": w.sum_by_run(np.log10(counts + 1), lengths),
            "rare": to_list_array(tokens[is_rare], w.sum_by_run(is_rare, lengths)),
        }

    nested_df = docs.select(col(text).alias("text"), struct(*keep).alias("kept"))
    schema = "n_tokens long, known long, logs double, rare array<long>"
    partial_scores_df = with_text_metrics(
        nested_df, score_frequent_tokens, schema, "text"
    ).drop("text")
    partial_scores_df = scratch_table(
        partial_scores_df.withColumn("row", monotonically_increasing_id())
    )
    rare_scores_df = (
        partial_scores_df.select("row", explode("rare").alias("token"))
        .join(unigrams_df.where(~is_frequent & (train_count > 0)), "token")
        .groupBy("row")
        .agg(
            count("*").alias("more_known"),
            F.sum(log10(train_count + 1)).alias("more_logs"),
        )
    )
    log_count_sum = col("logs") + zeroifnull("more_logs")
    return partial_scores_df.join(rare_scores_df, "row", "left").select(
        "kept.*",
        "n_tokens",
        (col("known") + zeroifnull("more_known")).alias("n_known"),
        lit(num_train_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum
            - col("n_tokens") * math.log10(num_train_tokens + vocab_size + 1)
        ).alias("base_score"),
    )
