"""Mix data sources according to target weights, with word-level precision.

Each source's documents are ordered by a seeded hash, and a running total of their word counts
locates the budget cutoff. The cutoff is a threshold on the hash, so the texts are never sorted:
they are only joined to a table with one cutoff per source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    ifnull,
    least,
    lit,
    sequence,
    split,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from placewise.llm.documents import join_findings, word_count
from placewise.operators.ordering import with_running_total
from placewise.operators.skew import join_materialized
from placewise.runtime import scratch_table


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and the words ``taken``.

    ``weights`` has the columns ``source`` and ``weight``. ``budget`` is the total word count to
    allocate and defaults to the corpus size. Each target is capped at ``max_epochs`` times the
    source size, with the excess redistributed by weight. A source contributes as many full epochs
    as its rounded target allows, then a partial epoch in random order until the target is reached.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts
    contribute nothing. Rows with the same source, key and text tie in the ordering; if the cutoff
    falls on them, the remaining words are split equally between them, rounded down.
    """
    source_key = _source_join_key(source)
    size = word_count(text)
    sample_hash = xxhash64(lit(seed), key, text)
    doc_sizes = scratch_table(
        docs.groupBy(source_key.alias("source"), sample_hash.alias("draw")).agg(
            F.sum(size).alias("size"), count("*").alias("copies")
        )
    )
    source_weights = weights.groupBy(source_key.alias("source")).agg(
        F.max("weight").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = scratch_table(source_sizes.join(source_weights, "source", "left"))
    cutoffs = scratch_table(
        _find_epoch_cutoffs(
            doc_sizes, _allocate_source_budgets(sources, budget, max_epochs)
        )
    )

    def build_plan_columns(cutoff: Column) -> dict[str, Column]:
        full_copies = cutoff["epochs"] + (sample_hash < cutoff["draw"]).cast("long")
        remaining_words = when(
            sample_hash == cutoff["draw"], cutoff["words"]
        ).otherwise(0)
        return {
            "size": size,
            "source_size": cutoff["source_size"],
            "target": cutoff["target"],
            "taken": zeroifnull(full_copies * size + remaining_words),
        }

    return join_findings(docs, source_key, cutoffs, build_plan_columns)


def _source_join_key(source: str) -> Column:
    """Encode the source as a non-null join key."""
    return ifnull(concat(lit("="), col(source).cast("string")), lit(""))


def _allocate_source_budgets(
    sources: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing excess from capped sources (water-filling)."""
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        capped_words, uncapped_weight = sources.agg(
            zeroifnull(F.sum(when(is_capped, cap))), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            target = least(weight * words_per_weight, cap)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = (budget - capped_words) / uncapped_weight


def _find_epoch_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's full ``epochs`` and its partial-epoch cutoff (``draw`` and ``words``).

    ``targets`` must be materialized. Row-level running totals are computed only for the range
    slice that contains each source's cutoff.
    """
    budget = F.round("target").cast("long")
    offset = col("weight_before")
    remainder = col("rest")
    targets = targets.withColumn("rest", try_mod(budget, "source_size"))
    doc_sizes = join_materialized(
        doc_sizes, targets.select("source", "rest"), ["source"], "inner"
    )
    cutoffs = (
        with_running_total(
            doc_sizes, ["draw"], col("size"), by=["source", "rest"], marks=[remainder]
        )
        .where((offset <= remainder) & (remainder < offset + col("size")))
        .select(
            "source", "draw", floor((remainder - offset) / col("copies")).alias("words")
        )
    )
    epochs = try_divide(budget - remainder, "source_size").cast("long")
    return (
        targets.withColumn("epochs", epochs)
        .drop("rest")
        .join(cutoffs, "source", "left")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply ``plan_mix`` and return one row for each sampled copy of a document.

    Columns are unchanged, except that the text at a source's budget cutoff is truncated after the
    last allocated word.
    """
    packed = docs.select(source, key, text, struct("*").alias("_document"))
    plan = plan_mix(packed, weights, budget, max_epochs, seed, source, key, text)
    size = col("size")
    allocated = col("taken")
    remaining = col("left")
    remaining_per_copy = when(allocated > 0, sequence(allocated, lit(1), -size))
    copies = plan.select("_document", "size", explode(remaining_per_copy).alias("left"))
    full_text = col("_document")[text]
    truncated = array_join(
        F.slice(split(full_text, r"(?<=\S)(?=\s)"), 1, remaining), ""
    )
    document = col("_document").withField(
        f"`{text}`", when(remaining < size, truncated).otherwise(full_text)
    )
    return copies.select(document.alias("document")).select("document.*")
