"""Row-level arithmetic and flags that return null instead of raising when undefined."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bround,
    call_function,
    coalesce,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true where any condition is true, treating null as false."""
    return coalesce(reduce(operator.or_, conditions), lit(False))


def none_of(conditions: Iterable[Column]) -> Column:
    """Negate ``any_of`` as a conjunction, so the optimizer can push down each predicate."""
    return reduce(operator.and_, (~any_of([condition]) for condition in conditions))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return true where the text contains any of the substrings (case-sensitive)."""
    return any_of(text.contains(substring) for substring in substrings)


def matching_rule_names(rules: Mapping[int | str, Column]) -> Column:
    """Return an array of the names of all matching rules, in input order."""
    return array_compact(
        array(*(when(rule, lit(name)) for name, rule in rules.items()))
    )


def first_matching_rule_name(rules: Mapping[int | str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none match."""
    return coalesce(*(when(rule, lit(name)) for name, rule in rules.items()))


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def double(value: float | None) -> Column:
    """Return a literal typed as a double, even when it is null."""
    return lit(value).cast("double")


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based equal-width bin index in ``[low, high]``, or 0 if ``low == high``."""
    bin_index = floor(try_divide(num_bins * (value.cast("double") - low), high - low))
    return least(zeroifnull(bin_index), lit(num_bins - 1)).cast("int")


def r_squared(correlation: Column) -> Column:
    """Return the squared correlation, rounded half-to-even to two decimal places.

    Floating-point error is rounded off first so that exact ties are detected.
    """
    return bround(F.round(F.pow(correlation, 2), 13), 2)


def name_at(index_col: str, names: Iterable[str]) -> Column:
    """Return the element of ``names`` at the zero-based index held in ``index_col``."""
    return get(lit(list(names)), index_col)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_if(condition: Column, value: Column) -> Column:
    """Return a generator column that emits ``value`` for matching rows and drops the rest.

    Use this for predicates over many columns. A regular filter would be pushed down through the
    projections that compute or rename those columns, making query planning very expensive.
    """
    return explode(when(condition, array(value)))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per record of columns or literals."""
    return inline(
        array(
            *(
                struct(*(lit(v).alias(name) for name, v in record.items()))
                for record in records
            )
        )
    )
