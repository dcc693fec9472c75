"""Aggregates whose results must not depend on summation order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    spark_partition_id,
    stddev_pop,
    try_divide,
    try_sum,
    when,
)

# Scale 24 keeps rounding error far below double precision and leaves 14 integer digits for sums.
EXACT_DECIMAL_TYPE = "decimal(38,24)"
EXACT_DECIMAL_LIMIT = 1e14
# Fallback for larger sums, up to 1e26, where scale 12 still far exceeds double precision.
WIDE_DECIMAL_TYPE = "decimal(38,12)"
WIDE_DECIMAL_LIMIT = 1e26

SKETCH_MERGE_BUCKETS = 512


@dataclass(frozen=True)
class CompositeAggregate:
    """An expression over several aggregates, usable as one in ``agg`` or over a window."""

    formula: Callable[..., Column]
    aggregates: Sequence[Column]

    def alias(self, name: str) -> Column:
        """Return the aliased expression for use in ``agg``."""
        return self.formula(*self.aggregates).alias(name)

    def over(self, window: WindowSpec) -> Column:
        """Return the expression with each aggregate evaluated over ``window``."""
        return self.formula(*(aggregate.over(window) for aggregate in self.aggregates))


Aggregate = Column | CompositeAggregate


def exact_ratio(numerator: Column, denominator: Column | str) -> Column:
    """Divide integers with enough precision for ``exact_mean``; null if the denominator is 0."""
    return try_divide(numerator.cast(EXACT_DECIMAL_TYPE), denominator)


def exact_mean(value: Column) -> CompositeAggregate:
    """Compute the mean in decimal arithmetic and return it as a double.

    Mathematically equal means, such as those of (0.1, 0.2) and (0.15), produce identical doubles
    and therefore tie when ranked. Sums of 1e26 or more fall back to floating-point arithmetic.
    Plain ``avg`` already sums integers and half-integers exactly.
    """

    def mean(
        exact: Column, wide: Column, count: Column, max_abs: Column, approx: Column
    ) -> Column:
        decimal_means = (
            when(max_abs < limit, try_divide(total, count).cast("double"))
            for total, limit in (
                (exact, EXACT_DECIMAL_LIMIT),
                (wide, WIDE_DECIMAL_LIMIT),
            )
        )
        return coalesce(*decimal_means, approx)

    totals = (
        try_sum(value.try_cast(dtype))
        for dtype in (EXACT_DECIMAL_TYPE, WIDE_DECIMAL_TYPE)
    )
    as_double = value.cast("double")
    return CompositeAggregate(
        mean, (*totals, F.count(value), F.max(F.abs(as_double)), avg(as_double))
    )


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either column is constant."""
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    stddev_product = stddev_pop(paired_x) * stddev_pop(paired_y)
    return when(both_vary, try_divide(covar_pop(x, y), stddev_product))


def sketch_merge_bucket() -> Column:
    """Return a grouping key for a two-stage sketch merge, so no single task merges every sketch."""
    return (spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("_lane")
