"""Deterministic sampling, train/validation splits and fold assignment.

All randomness comes from hashing the seed with a key, so results are independent of storage layout
and row order, and are stable across task retries.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from placewise.functions.scalars import flag
from placewise.operators.skew import join_materialized, lookup_join
from placewise.runtime import checkpoint

TRAIN, VALIDATION = "train", "validation"

MAX_SORTED_TICKETS = 100_000
BITS_PER_PASS = 12
COPIES_PER_CHUNK = 10_000
SPARE_DEVIATIONS = 6


class Lottery:
    """Exact-size sampler that orders distinct, non-null units by seeded hash without a full sort."""

    def __init__(self, units: DataFrame, seed: int):
        self._draw = xxhash64(lit(seed), *units.columns)
        self._ticket = struct(self._draw.alias("_draw"), *units.columns)
        self.units = checkpoint(units)
        self.size = self.units.count()

    @classmethod
    def of_keys(cls, rows: DataFrame, key: str, seed: int) -> "Lottery":
        """Create a sampler that weights each non-null ``key`` equally, regardless of row count."""
        return cls(rows.select(key).dropna().distinct(), seed)

    def among_first(self, count: int) -> Column:
        """Return a predicate for exactly ``count`` units, usable on any table with their columns.

        Uses radix selection: each pass counts units by a longer hash prefix and keeps the bucket
        containing the cutoff, until that bucket is small enough to sort.
        """
        if not 0 <= count <= self.size:
            raise ValueError(f"cannot draw {count} of {self.size}")
        if count == 0:
            return lit(False)
        bucket_df = self.units
        bucket_size = self.size
        low_bits = 64
        while bucket_size > MAX_SORTED_TICKETS and low_bits >= BITS_PER_PASS:
            low_bits -= BITS_PER_PASS
            hash_prefix = shiftright(self._draw, low_bits)
            for prefix, bucket_size in sorted(
                bucket_df.groupBy(hash_prefix).count().collect()
            ):
                if count <= bucket_size:
                    bucket_df = self.units.where(hash_prefix == prefix)
                    break
                count -= bucket_size
        selected_df = (
            bucket_df.select(self._ticket.alias("ticket"))
            .orderBy("ticket")
            .limit(count)
        )
        cutoff = selected_df.agg(F.max("ticket")).first()[0]
        return self._ticket <= struct(*map(lit, cutoff)).cast(
            selected_df.schema["ticket"].dataType
        )

    def among_first_share(self, fraction: float) -> Column:
        """Return the ``among_first`` predicate for a fraction of the units, rounded up."""
        return self.among_first(math.ceil(Fraction(str(fraction)) * self.size))


def sample_rows(rows: DataFrame, key: str, count: int, seed: int) -> DataFrame:
    """Sample exactly ``count`` rows uniformly without replacement; raise if there are too few.

    ``key`` must be non-null, and rows that share it must be exact duplicates. Each duplicate is a
    separate sampling unit. Only the keys are shuffled, to count duplicates, and only units that
    are candidates for the sample are checkpointed.
    """
    if not 0 <= count <= (total := rows.count()):
        raise ValueError(f"cannot draw {count} of {total}")
    units_df = _number_duplicates(rows, key)
    oversample_fraction = (count + SPARE_DEVIATIONS * (math.sqrt(count) + 10)) / max(
        total, 1
    )
    sampler = Lottery(
        units_df.where(_uniform_hash(seed, *units_df.columns) <= oversample_fraction),
        seed,
    )
    if sampler.size < count:
        sampler = Lottery(units_df, seed)
    sampled_keys_df = sampler.units.where(sampler.among_first(count)).select(key)
    candidates_df = join_materialized(
        rows, checkpoint(sampled_keys_df.distinct()), [key], "left_semi"
    )
    return lookup_join(sampled_keys_df, candidates_df.distinct(), [key]).select(
        *rows.columns
    )


def _uniform_hash(seed: int, *columns: str) -> Column:
    """Return the seeded hash used by ``Lottery``, scaled to [0, 1]."""
    return xxhash64(lit(seed), *columns) / 2.0**64 + 0.5


def _number_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Return one ``(key, _copy)`` row per input row, numbering hot keys across multiple tasks."""
    row_count, start = col("count"), col("_start")
    chunks_df = (
        rows.groupBy(key)
        .count()
        .withColumn(
            "_start", explode(sequence(lit(1), row_count, lit(COPIES_PER_CHUNK)))
        )
    )
    partitioned_df = chunks_df.where(start == 1).union(
        chunks_df.where(start > 1).repartition(key, "_start")
    )
    copy_numbers = sequence(start, least(start + COPIES_PER_CHUNK - 1, row_count))
    return partitioned_df.select(key, explode(copy_numbers).alias("_copy"))


def sample_groups(rows: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Return all rows of exactly ``fraction`` of the groups, rounded up. Only keys are shuffled."""
    is_sampled = Lottery.of_keys(rows, key, seed).among_first_share(fraction)
    return rows.where(isnotnull(key) & is_sampled)


def split_exactly(rows: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Add ``split``: 'validation' for exactly ``fraction`` of the keys, rounded up, else 'train'.

    Rows with a null key are dropped.
    """
    is_validation = Lottery.of_keys(rows, key, seed).among_first_share(fraction)
    split = when(is_validation, VALIDATION).otherwise(TRAIN)
    return rows.where(isnotnull(key)).withColumn("split", split)


def split_by_hash(rows: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Add ``split``, holding out each key with probability ``fraction``. Needs no extra pass."""
    is_validation = _uniform_hash(seed, key) < fraction
    return rows.withColumn("split", when(is_validation, VALIDATION).otherwise(TRAIN))


def assign_balanced_folds(
    rows: DataFrame, key: str, folds: int, seed: int
) -> DataFrame:
    """Add a 0-based ``fold`` column, with key counts per fold differing by at most one.

    Rows with a null key are dropped.
    """
    sampler = Lottery.of_keys(rows, key, seed)
    cutoff_predicates = (
        sampler.among_first(sampler.size * fold // folds) for fold in range(1, folds)
    )
    return rows.where(isnotnull(key)).withColumn(
        "fold", sum(map(flag, cutoff_predicates), lit(0))
    )


def fold_by_hash(key: str, folds: int, seed: int) -> Column:
    """Return a 0-based fold for each key, independent of ``split_by_hash`` with the same seed."""
    return pmod(xxhash64(lit(seed), key, lit("fold")), lit(folds)).cast("int")
