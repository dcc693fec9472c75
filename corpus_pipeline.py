"""Pipeline that turns raw documents into an indexed, training-ready store of token IDs.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's output. All stages but the last preserve the ``documents`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from placewise.llm.decontamination import drop_contaminated
from placewise.llm.jaccard_join import JaccardJoin
from placewise.llm.mixing import mix_sources
from placewise.llm.queries import (
    assign_cyclic_weights,
    load_tokenizer,
    store_and_verify,
)
from placewise.llm.toxicity import drop_toxic, fit_toxicity_chain
from placewise.runtime import scratch_table
from placewise.sources.folder import Folder
from placewise.sources.tables import read_table

TOKEN_STORE_DIR_SETTING = "spark.placewise.tokenStoreDir"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``."""
    train_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_chain(train_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by 5-word shingle Jaccard similarity >= 0.8, keeping each cluster's lowest ID.

    Duplicate rows are reduced to one. Documents with no words never match and are all kept.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).one_per_group()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources (at most 3x) to match weights that cycle through 1, 2 and 3.

    An upsampled document gets one row per copy. Documents with no words add no weight and are
    dropped.
    """
    return mix_sources(docs, assign_cyclic_weights(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token IDs, then read them back and return their locations and checksums.

    The store is written to ``spark.placewise.tokenStoreDir`` if set, otherwise to a new directory
    under the cluster's shared directory. A null text is stored as just the end-of-text token.
    """
    folder = Folder.for_job(
        spark, "corpus_tokens", spark.conf.get(TOKEN_STORE_DIR_SETTING, None)
    )
    return store_and_verify(docs, load_tokenizer(spark), folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
