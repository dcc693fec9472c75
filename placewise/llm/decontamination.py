"""Detect benchmark contamination in training documents by winnowing, using only built-in functions.

Winnowing selects the k-gram with the minimum hash in each sliding window as a fingerprint
(Schleimer, Wilkerson and Aiken, SIGMOD 2003). A passage of ``span`` words yields the same
fingerprint regardless of its position, so joining on fingerprints finds every shared passage of
that length. Each match is then extended word by word, which also rules out hash collisions.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    explode,
    flatten,
    get,
    ifnull,
    least,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from placewise.functions.scalars import explode_if
from placewise.llm.documents import row_identity, exclude_documents
from placewise.operators.skew import join_materialized, salted_join
from placewise.runtime import scratch_table

# Matches runs of ASCII alphanumeric or non-ASCII characters. Delimiters are listed individually
# so that Java matches them with a lookup table; character ranges would take twice as long.
WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

MAX_BROADCAST_BYTES = 64 << 20
BYTES_PER_STORED_WORD = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = 10,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's key, ``n_words``, ``n_hit``, ``passages`` and ``item_ids``.

    ``benchmark`` has the columns ``item_id`` and ``text``. A word counts as a hit if it is part of
    a match with ``span`` consecutive words of an item, or with an entire shorter item. Case (A-Z)
    and ASCII punctuation are ignored. ``passages`` lists the maximal runs of matched words as
    zero-based ``first`` and ``last`` word positions. ``item_ids`` is sorted.

    Null and empty texts on either side have no words and never match. Items with the same ID
    count as one; an item with a null ID produces hits but is omitted from ``item_ids``. Duplicate
    documents each produce a row.
    """
    findings = scratch_table(
        _summarise_spans(_find_shared_spans(docs, benchmark, span, key, text))
    )
    word_counts = docs.select(
        col(key).alias("key"),
        row_identity(key, text).alias("row"),
        zeroifnull(regexp_count(text, lit(WORD))).cast("long").alias("n_words"),
    )
    return word_counts.join(findings, "row", "left").select(
        col("key").alias(key),
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        ifnull("passages", array()).alias("passages"),
        ifnull("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = 10,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop documents with any ``find_contamination`` hit, leaving the columns unchanged."""
    matched_ids = (
        _find_shared_spans(docs, benchmark, span, key, text).select("row").distinct()
    )
    return exclude_documents(docs, row_identity(key, text), scratch_table(matched_ids))


def _split_words(text: str) -> Column:
    return regexp_extract_all(ifnull(text, lit("")), lit(WORD), 0)


def _find_shared_spans(
    docs: DataFrame, benchmark: DataFrame, span: int, key: str, text: str
) -> DataFrame:
    """Find the word ranges (``first`` to ``last``) that each ``row`` shares with a benchmark item.

    Ranges may overlap. Items shorter than ``span`` need denser fingerprints, so each item is
    bucketed by the largest of span, span / 2, span / 4, ... that does not exceed its length. Only
    non-empty buckets require a pass over the documents.
    """
    if span < 1:
        raise ValueError("span must be at least 1")
    texts = docs.select(
        row_identity(key, text).alias("row"), _split_words(text).alias("words")
    )
    items = benchmark.select("item_id", _split_words("text").alias("words"))
    items = items.withColumn("needed", least(F.size("words"), lit(span)))
    match_lengths = {
        length for (length,) in items.select("needed").distinct().collect()
    }
    bucket_bounds = [span >> shift for shift in range(span.bit_length())]
    buckets: dict[int, list[int]] = {}
    for length in sorted(match_lengths - {0}) or [span]:
        buckets.setdefault(
            max(size for size in bucket_bounds if size <= length), []
        ).append(length)
    span_dfs = (
        _extend_fingerprint_matches(
            texts, items.where(col("needed").isin(lengths)), min_length, max(lengths)
        )
        for min_length, lengths in buckets.items()
    )
    return reduce(DataFrame.union, span_dfs)


def winnow(texts: DataFrame, gram: int, window: int) -> DataFrame:
    """Return one row per fingerprint of ``words``, with its ``hash`` and start index ``place``.

    Texts that share ``gram + window - 1`` consecutive words share a fingerprint within that span.
    Hash ties within a window resolve to the leftmost n-gram. Hashing is case-insensitive.

    Windows are exploded into rows that exist only inside generated code. Higher-order array
    functions would be interpreted, which is several times slower.
    """
    start = col("start")
    max_start = F.size("hashes") - (gram + window - 1)
    word_hashes = {
        f"word{i}": get("hashes", start + i - 1) for i in range(gram + window)
    }
    # A rank packs an n-gram's hash into the high 32 bits and its position into the low 32 bits.
    # The first rank belongs to the previous window.
    ranks = {
        f"rank{i}": shiftleft(xxhash64(*list(word_hashes)[i : i + gram]), 32)
        + (start + i)
        for i in range(window + 1)
    }
    prev, *current = ranks
    min_rank = least(current[0], *current)
    prev_min_rank = least(prev, prev, *current[:-1])
    pos = (min_rank.bitwiseAND(2**32 - 1) - 1).cast("int")
    ngram_hash = xxhash64(
        *(get("hashes", col("place") + offset) for offset in range(gram))
    )
    return (
        texts.withColumn(
            "hashes", transform("words", lambda word: xxhash64(lower(word)))
        )
        .withColumn("start", explode(when(max_start >= 0, sequence(lit(0), max_start))))
        .withColumns(word_hashes)
        .withColumns(ranks)
        .withColumn(
            "place", explode_if((start == 0) | (min_rank != prev_min_rank), pos)
        )
        .select(*texts.columns, "place", ngram_hash.alias("hash"))
    )


def _extend_fingerprint_matches(
    texts: DataFrame, items: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    """Join on fingerprints and extend the matches into spans shared with ``items``.

    Each item requires between ``min_length`` and ``max_length`` matching words. Every window of a
    long passage has its own fingerprint, so a match only needs extending across one window.
    """
    gram = min_length // 2 + 1
    window = min_length - gram + 1
    margin = max_length - gram
    pos = col("place")
    context = array(
        *(get("words", pos + offset) for offset in range(-margin, gram + margin))
    )
    item_index = winnow(items, gram, window).select(
        "hash", "item_id", "needed", context.alias("theirs")
    )
    item_index = scratch_table(item_index.distinct())
    row_bytes = (
        octet_length(array_join("theirs", ""))
        + F.size("theirs") * BYTES_PER_STORED_WORD
    )

    def winnow_with_context(df: DataFrame) -> DataFrame:
        return winnow(df, gram, window).select(
            "hash", "row", "place", context.alias("ours")
        )

    if (item_index.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        hits = winnow_with_context(texts).join(broadcast(item_index), "hash")
    else:
        # Prefilter on hashes alone so that words are shuffled only for documents with a match.
        item_hashes = scratch_table(item_index.select("hash").distinct())
        doc_hashes = winnow(texts, gram, window).select("hash", "row")
        candidate_ids = (
            join_materialized(doc_hashes, item_hashes, ["hash"], "left_semi")
            .select("row")
            .distinct()
        )
        texts = join_materialized(
            texts, scratch_table(candidate_ids), ["row"], "left_semi"
        )
        fingerprints = scratch_table(
            join_materialized(
                winnow_with_context(texts), item_hashes, ["hash"], "left_semi"
            )
        )
        hits = salted_join(fingerprints, item_index, ["hash"], spread=["row", "place"])

    def ascii_lower(word: Column) -> Column:
        return translate(word, string.ascii_uppercase, string.ascii_lowercase)

    def run_length(offsets: range) -> Column:
        matches = (col("agree")[margin + offset].eqNullSafe(True) for offset in offsets)
        return array_position(array(*matches, lit(False)), False) - 1

    first = pos - run_length(range(-1, -margin - 1, -1))
    forward_length = run_length(range(gram + margin))
    matched_span = struct(
        first.alias("first"), (pos + forward_length - 1).alias("last")
    )
    meets_min_length = (forward_length >= gram) & (
        pos + forward_length - first >= col("needed")
    )
    return (
        hits.withColumn(
            "agree",
            zip_with("ours", "theirs", lambda a, b: ascii_lower(a) == ascii_lower(b)),
        )
        .select(
            "row", "item_id", explode_if(meets_min_length, matched_span).alias("span")
        )
        .select("row", "item_id", "span.*")
    )


def _summarise_spans(spans: DataFrame) -> DataFrame:
    """Aggregate spans into one row per contaminated document.

    The collected arrays are bounded by the document length and the benchmark size.
    """
    positions = col("hit")
    span_positions = transform(
        "spans", lambda span: sequence(span["first"], span["last"])
    )

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    return (
        spans.groupBy("row")
        .agg(
            collect_set(struct("first", "last")).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("hit", sort_array(array_distinct(flatten(span_positions))))
        .select(
            "row",
            F.size(positions).cast("long").alias("n_hit"),
            arrays_zip(
                find_boundaries(-1).alias("first"), find_boundaries(1).alias("last")
            ).alias("passages"),
            "item_ids",
        )
    )
