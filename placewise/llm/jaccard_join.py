"""Exact Jaccard similarity self-join on documents' word n-gram sets, using prefix trees.

1. Deduplicate identical n-gram sets.
2. Prune sets with too many unshared n-grams to meet the threshold. This removes most sets.
3. Sort each remaining set by global n-gram frequency, rarest first. Similar sets must then share
   an n-gram in their prefixes (the first few n-grams of each).
4. Assign each set to one bounded-size block of sets with a common prefix n-gram, and self-join
   each block using a prefix tree.
5. Probe each set against the trees of other blocks that contain one of its prefix n-grams. When
   only connected components are needed, skip probes that cannot merge components, so the cost of a
   large near-duplicate cluster is roughly linear instead of quadratic. Blocks with too many probes
   for one task are salted: the block is replicated and its probes are split across the replicas.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from placewise.llm import block_join
from placewise.llm import words as w
from placewise.llm.batches import to_list_array, map_text_batches, with_text_metrics
from placewise.llm.components import connected_components
from placewise.llm.documents import row_identity, exclude_documents
from placewise.operators.skew import (
    SALT,
    HotKeys,
    fits_broadcast,
    join_materialized,
    lookup_join,
    salt_hot_keys,
    salted_join,
)
from placewise.runtime import scratch_table

BLOCK_GRAMS = 250_000
MAX_BLOCK_SETS = 1_000
SCOUT_ABOVE_BLOCKS = 16
SCREEN_MARGIN = Fraction(15, 100)


def _build_ngram_sets(
    column: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams (flattened), set size and set hash."""
    texts = w.TextBuffer(pc.ascii_lower(column))
    words = texts.words()
    ngrams, counts = w.hash_shingles(texts.hashes(words), words.counts, width)
    distinct_mask = ~w.flag_duplicates(ngrams, counts)[0]
    ngrams = ngrams[distinct_mask].view(np.int64)
    sizes = w.sum_by_run(distinct_mask, counts)
    return (
        ngrams,
        sizes,
        w.mix64(w.sum_by_run(ngrams, sizes).view(np.uint64)).view(np.int64),
    )


class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words yields a single shingle of all its words. Null texts and texts without words have no
    shingles and never match. The constructor eagerly runs steps 1 to 3 and assigns sets to blocks.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        key: str = "doc_id",
        text: str = "text",
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self._docs = docs
        self._key = key
        self._identity = row_identity(key, text)
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._texts = docs.select(text, key, self._identity).toDF("text", "key", "row")

        def hash_sets(texts: pa.Array) -> dict:
            _, sizes, set_ids = _build_ngram_sets(texts, width)
            return {"set": set_ids, "size": sizes}

        hashed = with_text_metrics(
            self._texts, hash_sets, "set long, size long", "text"
        )
        self._rows = scratch_table(hashed.drop("text"))
        self._sets = (
            self._rows.where(col("size") > 0)
            .groupBy("set", "size")
            .agg(
                F.min("key").alias("key"),
                F.min("row").alias("row"),
                count("*").alias("copies"),
            )
        )
        self._ordered = scratch_table(self._in_global_order(self._screened()))
        self._placed = scratch_table(self._in_blocks())

    def components(self) -> DataFrame:
        """Return each row's key, ``n_shingles``, ``component_id`` and ``representative``.

        ``component_id`` is the minimum key in the row's connected component.
        ``representative`` is the minimum key among rows with an identical set. Null keys are
        ignored unless no other key is available.
        """
        grouped = join_materialized(self._rows, self._groups(), ["set"])
        return grouped.select(
            col("key").alias(self._key),
            col("size").alias("n_shingles"),
            ifnull("component_id", "key").alias("component_id"),
            ifnull("representative", "key").alias("representative"),
        )

    def links(self) -> DataFrame:
        """Return each similar pair of distinct sets once, as representatives and ``similarity``.

        Unlike ``components``, the output can be quadratic in the size of a near-duplicate cluster.
        """
        members = self._placed.withColumn("label", col("set"))
        postings = self._postings(members)
        probes = self._visits(postings, postings).where(col("block") < col("home"))
        probes, build_side = self._shared_out(scratch_table(probes), members)
        entries = self._entries(
            (build_side.where(col(SALT) == 0), block_join.NEWCOMER),
            (build_side.where(col(SALT) > 0), block_join.RESIDENT),
            (probes, block_join.VISITOR),
        )
        pairs = block_join.similar_labels(entries, self._threshold)
        sets = self._sets.select("set", "key", "size")
        overlap = col("overlap")
        return (
            pairs.join(sets.toDF("label", "a", "a_size"), "label")
            .join(sets.toDF("other", "b", "b_size"), "other")
            .select(
                array_sort(array("a", "b")).alias("pair"),
                (overlap / (col("a_size") + col("b_size") - overlap)).alias(
                    "similarity"
                ),
            )
            .select(
                col("pair")[0].alias("first"),
                col("pair")[1].alias("second"),
                "similarity",
            )
        )

    def one_per_group(self) -> DataFrame:
        """Deduplicate the documents, keeping one row with the minimum key per component.

        Columns are unchanged. Documents without words never match, so all of them are kept.
        """
        grouped = join_materialized(self._rows, self._groups(), ["set"], "inner")
        members = scratch_table(grouped.groupBy("label", "key", "row").count())
        first_member = F.min(struct(isnull("key"), "key", "row", "count")).alias(
            "first"
        )
        canonical = (
            members.groupBy("label")
            .agg(first_member)
            .select("first.row", "first.count")
        )
        is_unique = col("count") == 1
        excluded_ids = members.join(
            canonical.where(is_unique), "row", "left_anti"
        ).select("row")
        retained_docs = exclude_documents(
            self._docs, self._identity, scratch_table(excluded_ids)
        )
        duplicate_ids = scratch_table(canonical.where(~is_unique).select("row"))
        if duplicate_ids.isEmpty():
            return retained_docs
        packed = self._docs.select(
            self._identity.alias("row"), struct("*").alias("document")
        )
        deduplicated = join_materialized(
            packed, duplicate_ids, ["row"], "left_semi"
        ).dropDuplicates(["row"])
        return retained_docs.union(deduplicated.select("document.*"))

    def _enough(self, overlap: Column) -> Column:
        """Check whether a set could meet the threshold with ``overlap`` shared n-grams."""
        return (
            overlap * self._threshold.denominator
            >= col("size") * self._threshold.numerator
        )

    def _screened(self) -> DataFrame:
        """Return the ``set``, ``size`` and ``grams`` of candidate sets that may have a match.

        A set can be pruned if more than 1 - threshold of its n-grams occur in no other set, so
        only n-grams in a slightly larger fraction of the hash range are counted across documents.
        False positives are removed later; there are no false negatives.
        """
        width = self._width
        sample_fraction = min(1 - self._threshold + SCREEN_MARGIN, 1)
        max_hash = int(sample_fraction * (2**64 - 1)) - 2**63

        def sample_ngrams(texts: pa.Array) -> dict:
            ngrams, sizes, set_ids = _build_ngram_sets(texts, width)
            in_sample = ngrams <= max_hash
            return {
                "gram": ngrams[in_sample],
                "set": np.repeat(set_ids, sizes)[in_sample],
            }

        def extract_ngrams(texts: pa.Array) -> dict:
            ngrams, sizes, set_ids = _build_ngram_sets(texts, width)
            return {
                "set": set_ids,
                "size": sizes,
                "grams": to_list_array(ngrams, sizes),
            }

        unshared_counts = (
            map_text_batches(
                self._texts.select("text"), sample_ngrams, "gram long, set long"
            )
            .groupBy("gram")
            .agg(F.min("set").alias("set"), F.max("set").alias("last"))
            .where(col("set") == col("last"))
            .groupBy("set")
            .count()
        )
        set_stats = self._sets.join(unshared_counts, "set", "left")
        candidate_ids = set_stats.where(
            self._enough(col("size") - zeroifnull("count"))
        ).select("row")
        texts = join_materialized(
            self._texts, scratch_table(candidate_ids), ["row"], "left_semi"
        )
        schema = "set long, size long, grams array<long>"
        return scratch_table(
            map_text_batches(texts.select("text").distinct(), extract_ngrams, schema)
        )

    def _in_global_order(self, sets: DataFrame) -> DataFrame:
        """Return each ``set`` with its ``size``, ``prefix`` and shared n-grams as sorted ``runs``.

        N-grams that occur in exactly the same sets are collapsed into a run, identified by its
        minimum n-gram. Near-duplicates share only a few runs, regardless of document length.
        """
        postings = sets.select("set", "size", explode("grams").alias("gram"))
        runs = scratch_table(
            postings.groupBy("gram")
            .agg(count("*").alias("sets"), bit_xor("set").alias("holders"))
            .where(col("sets") > 1)
            .groupBy("sets", "holders")
            .agg(F.min("gram").alias("gram"), count("*").alias("length"))
            .drop("holders")
        )
        if fits_broadcast(runs):
            shared_runs = postings.join(broadcast(runs), "gram")
        else:
            hot_keys = HotKeys.find(runs, ["gram"], weight="sets")
            shared_runs = lookup_join(postings, runs, ["gram"], "inner", hot_keys)
        suffix_window = Window.partitionBy("set").orderBy(desc("sets"), desc("gram"))
        return (
            shared_runs.withColumn(
                "in_prefix", self._enough(F.sum("length").over(suffix_window))
            )
            .groupBy("set", "size")
            .agg(
                sort_array(collect_list(struct("sets", "gram", "length"))).alias(
                    "runs"
                ),
                collect_list(when(col("in_prefix"), col("gram"))).alias("prefix"),
                (F.sum(col("sets") * col("length")) / col("size")).alias("typicality"),
            )
            .where(size("prefix") > 0)
        )

    def _in_blocks(self) -> DataFrame:
        """Assign a ``block`` and ``pivot`` to each ``set`` that shares a prefix n-gram.

        The blocking key is the set's most frequent prefix n-gram. Sets with the same key are
        hash-partitioned into as many blocks as needed. These blocks share one pivot: the set with
        the highest ``typicality`` among those with the key in their prefix.
        """
        postings = self._ordered.withColumn("gram", explode("prefix")).drop(
            "runs", "prefix"
        )
        load = F.sum(greatest("size", lit(BLOCK_GRAMS // MAX_BLOCK_SETS)))
        blocking_keys = postings.groupBy("gram").agg(
            count("*").alias("sets"),
            ceil(load / BLOCK_GRAMS).alias("blocks"),
            F.max(struct("typicality", "set"))["set"].alias("pivot"),
        )
        blocking_keys = scratch_table(blocking_keys.where(col("sets") > 1))
        return (
            join_materialized(postings, blocking_keys, ["gram"], "inner")
            .groupBy("set")
            .agg(F.max(struct("sets", "gram", "blocks", "pivot")).alias("home"))
            .withColumn("block", xxhash64("home.gram", pmod("set", "home.blocks")))
            .select("set", "block", "home.blocks", "home.pivot")
        )

    def _entries(self, *parts: tuple[DataFrame, int]) -> DataFrame:
        """Build the block join input from (set, label, block) DataFrames paired with roles."""
        tagged_dfs = (
            df.select("set", "label", "block", lit(role)) for df, role in parts
        )
        entries = reduce(DataFrame.union, tagged_dfs).toDF(
            "set", "label", "block", "role"
        )
        return entries.join(self._ordered, "set")

    def _postings(self, members: DataFrame) -> DataFrame:
        joined = members.join(self._ordered, "set")
        return joined.select("set", "label", "block", explode("prefix").alias("gram"))

    @staticmethod
    def _visits(probes: DataFrame, build_side: DataFrame) -> DataFrame:
        """Pair each probe set once with every ``block`` sharing a prefix n-gram, except ``home``."""
        probes = probes.withColumnRenamed("block", "home")
        blocks = scratch_table(build_side.select("gram", "block").distinct())
        if fits_broadcast(blocks):
            joined = probes.join(broadcast(blocks), "gram")
        else:
            joined = salted_join(
                scratch_table(probes), blocks, ["gram"], spread=["set"]
            )
        cross_block_probes = joined.where(col("block") != col("home"))
        return cross_block_probes.select("set", "label", "home", "block").distinct()

    @staticmethod
    def _shared_out(probes: DataFrame, build_side: DataFrame) -> list[DataFrame]:
        """Salt hot blocks on both sides, giving each replica its own ``block`` ID."""
        sides = salt_hot_keys(probes, build_side, ["block"], spread=["set"])
        return [side.withColumn("block", xxhash64("block", SALT)) for side in sides]

    def _labelled(self) -> DataFrame:
        """Give each ``set`` in a block a ``label`` that identifies its connected component."""
        initial = self._placed.withColumn("label", col("set"))
        pivots = initial.select(
            col("pivot").alias("set"), col("pivot").alias("label"), "block"
        )
        entries = self._entries(
            (pivots.distinct(), block_join.PIVOT),
            (initial.where(col("set") != col("pivot")), block_join.NEWCOMER),
        )
        local_roots = block_join.link_similar_labels(entries, self._threshold)
        relabel_cols = ["set", "block", ifnull("root", "label").alias("label")]
        members = scratch_table(
            initial.join(local_roots, "label", "left").select(*relabel_cols)
        )
        has_hot_keys = not initial.where(col("blocks") > SCOUT_ABOVE_BLOCKS).isEmpty()
        for is_prepass in [True] * has_hot_keys + [False]:
            roots = self._links_between_blocks(members, is_prepass)
            if roots is None:
                break
            members = join_materialized(
                members, roots.toDF("label", "root"), ["label"]
            ).select(*relabel_cols)
        return members

    def _links_between_blocks(
        self, members: DataFrame, is_prepass: bool
    ) -> DataFrame | None:
        """Map labels connected across blocks to their roots, or return None if no probe is needed.

        If two sets share a prefix n-gram but have different labels, at least one lacks that
        n-gram's most frequent label, so only those minority sets need to probe. With
        ``is_prepass``, they probe just one block of the most frequent label, which merges most of
        them before the rest probe all candidate blocks.
        """
        postings = self._postings(members)
        top_label = F.max(struct("sets", "label", "block")).alias("top")
        conflicts = scratch_table(
            postings.groupBy("gram", "label")
            .agg(count("*").alias("sets"), F.min("block").alias("block"))
            .groupBy("gram")
            .agg(count("*").alias("labels"), top_label)
            .where(col("labels") > 1)
            .select("gram", col("top.label").alias("prevailing"), "top.block")
        )
        if conflicts.isEmpty():
            return None
        conflict_postings = join_materialized(
            postings, conflicts.drop("block"), ["gram"], "inner"
        )
        minority_postings = conflict_postings.where(col("label") != col("prevailing"))
        probes = scratch_table(
            self._visits(
                minority_postings, conflicts if is_prepass else conflict_postings
            )
        )
        build_side = members.join(
            probes.select("block").distinct(), "block", "left_semi"
        )
        probes, build_side = self._shared_out(probes, build_side)
        entries = self._entries(
            (build_side, block_join.RESIDENT), (probes, block_join.VISITOR)
        )
        return connected_components(
            block_join.link_similar_labels(entries, self._threshold)
        )

    def _groups(self) -> DataFrame:
        """Return ``set``, ``label``, ``representative`` and ``component_id`` for grouped sets.

        Includes only sets that were assigned a block or occur in more than one row.
        """
        labelled = self._sets.join(self._labelled(), "set", "left")
        sets = scratch_table(
            labelled.where(isnotnull("label") | (col("copies") > 1)).select(
                "set",
                ifnull("label", "set").alias("label"),
                col("key").alias("representative"),
            )
        )
        component_ids = sets.groupBy("label").agg(
            F.min("representative").alias("component_id")
        )
        return join_materialized(sets, scratch_table(component_ids), ["label"])
