"""Jobs that run each corpus operator on the ``documents``, ``labels`` and ``benchmark`` tables."""

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    crc32,
    ifnull,
    length,
    lit,
    sha2,
    sort_array,
    xxhash64,
)

from placewise.llm.context_mixing import EventCosts, fit_context_model
from placewise.llm.decontamination import find_contamination
from placewise.llm.jaccard_join import JaccardJoin
from placewise.llm.mixing import plan_mix
from placewise.llm.quality_classifier import fit_quality_model, score_quality
from placewise.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_quality_trees,
)
from placewise.llm.segments import SharedTokenizer
from placewise.llm.sharding import assign_shards, balance_shards
from placewise.llm.token_counts import count_tokens
from placewise.llm.token_store import write_token_store
from placewise.llm.toxicity import fit_toxicity_chain, score_toxicity
from placewise.llm.unigram import count_unigrams, score_unigrams
from placewise.operators.ordering import with_ordinal
from placewise.runtime import scratch_table
from placewise.sources.folder import Folder
from placewise.sources.tables import read_table

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
RECORD_HEADER_BYTES = 16


def load_tokenizer(spark: SparkSession, path: str | None = None) -> SharedTokenizer:
    """Load the tokenizer at ``path``, or the default one in ``$TOKENIZER_DIR`` if none is given."""
    return SharedTokenizer(
        spark, path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, 2, ... to the sources in code point order, nulls last."""
    sources = with_ordinal(docs.select("source").distinct(), [asc_nulls_last("source")])
    return sources.select("source", ((col("ordinal") - 1) % 3 + 1).alias("weight"))


def store_and_verify(
    docs: DataFrame, tokenizer: SharedTokenizer, folder: Folder
) -> DataFrame:
    """Write a token store, then read every document back through its index and checksum it."""
    store = write_token_store(docs, tokenizer, folder, END_ID)
    return store.fetch(store.keys(docs.sparkSession), packed=True).select(
        col("key").alias("doc_id"),
        "start",
        "n_tokens",
        crc32("ids").alias("ids_crc32"),
        "copy",
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for insults, contempt, threats and overall toxicity."""
    docs = _texts(spark, data_dir)
    chain = fit_toxicity_chain(docs, read_table(spark, data_dir, "labels"))
    score_cols = [f"{category}_score" for category in reversed(chain.categories)]
    return score_toxicity(docs, chain).select(
        "doc_id", col("rejected").alias("toxic"), *score_cols
    )


def source_mix(
    spark: SparkSession, data_dir: str, max_epochs: int = 3, seed: int = 0
) -> DataFrame:
    """Count the words sampled from each document for a mix with cyclic source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs), max_epochs=max_epochs, seed=seed
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_contamination(
    spark: SparkSession, data_dir: str, span: int = 10
) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, and the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(_texts(spark, data_dir), benchmark, span).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag whether it passes the quality rules."""
    docs = _texts(spark, data_dir)
    model = fit_quality_trees(docs, read_table(spark, data_dir, "labels"))
    scored = apply_quality_rules(docs, model)
    return scored.select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "rule_score"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to an indexed token store and return read-back metadata and checksums."""
    folder = Folder.for_job(spark, "stored_tokens", output_dir)
    return store_and_verify(
        _texts(spark, data_dir), load_tokenizer(spark, tokenizer), folder
    )


def similar_documents(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by shingle Jaccard similarity."""
    similarity_join = JaccardJoin(_texts(spark, data_dir), width, threshold)
    return similarity_join.components().select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a context-mixing model and a unigram baseline.

    Both models are trained on six of seven folds of the documents.
    """
    docs = _texts(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = fit_context_model(docs.where(~held_out))
    unigrams = count_unigrams(docs, ~held_out)
    costs = EventCosts.of(docs, model)
    scored = score_unigrams(
        costs.look_up(docs, "rare"), unigrams, ["doc_id", "bits", "rare"]
    )
    return costs.complete(scored, "rare").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on two thirds of the labels."""
    docs = _texts(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_count_trees(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's tokens and build its segment tree for incremental updates."""
    return count_tokens(_texts(spark, data_dir), load_tokenizer(spark, tokenizer))


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 40
) -> DataFrame:
    """Assign documents to shards of similar byte size, with consecutive ``slot`` numbers in each.

    Identical texts are co-located unless their total size exceeds the target shard size. Rerun on
    the same output folder to rebalance or change the number of shards. Assignment depends on the
    stored map, not just the key, so ``grown_shard`` (the assignment with one more shard) is null.
    """
    content = ifnull("text", lit("")).cast("binary")
    size = length(content).cast("long") + RECORD_HEADER_BYTES
    metadata_cols = "doc_id", size.alias("size"), crc32(content).alias("text_crc32")
    text_hash = xxhash64(content).alias("text_hash")
    records = scratch_table(_texts(spark, data_dir).select(*metadata_cols, text_hash))
    folder = Folder.for_job(spark, "document_shards", output_dir) / "shard_maps"
    shard_map = balance_shards(records, col("size"), shards, folder, group="text_hash")
    assigned = with_ordinal(
        assign_shards(records, shard_map), ["virtual_slot", "doc_id"], ["shard"]
    )
    return assigned.select(
        *records.drop("text_hash").columns,
        lit("bytes").alias("law"),
        "shard",
        (col("ordinal") - 1).alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(shard_map.version).alias("map_version"),
    )
