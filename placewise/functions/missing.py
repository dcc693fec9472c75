"""Helpers that treat both null and NaN as missing.

Spark orders NaN above every number, so it must be masked.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, isnotnull, isnull, lit, nanvl, when
from pyspark.sql.types import DoubleType, FloatType, StructField


def is_floating(field: StructField) -> bool:
    """Return whether the field is floating-point, and so can hold NaN or infinity."""
    return isinstance(field.dataType, FloatType | DoubleType)


def is_missing(field: StructField) -> Column:
    """Return true where the column is null or NaN."""
    is_null = isnull(field.name)
    return is_null | isnan(field.name) if is_floating(field) else is_null


def any_missing(fields: Iterable[StructField]) -> Column:
    """Return true where any of the columns is null or NaN."""
    return reduce(operator.or_, map(is_missing, fields))


def all_not_null(*columns: str) -> Column:
    """Return true where all of the columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def known(value: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Cast first because abs() overflows on the minimum value of an integer type.
    return when(F.abs(value.cast("double")) < math.inf, value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return finite_or_null(value).otherwise(0)
