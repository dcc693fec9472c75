"""Operators for dropping, listing, masking and filling missing values."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placewise.functions.missing import (
    any_missing,
    finite_or_null,
    is_floating,
    is_missing,
    finite_or_zero,
)
from placewise.functions.scalars import matching_rule_names, explode_if
from placewise.schema import numeric_columns


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null or NaN.

    Unlike ``dropna``, this builds one predicate per column. These can be pushed down to the scan,
    and they avoid an optimizer constraint that doubles with every column renamed upstream.
    """
    return df.where(reduce(operator.and_, (~is_missing(field) for field in df.schema)))


def rows_with_missing(df: DataFrame) -> DataFrame:
    """Return rows containing a null or NaN, listing the affected columns in ``missing_columns``."""
    missing_columns = matching_rule_names(
        {field.name: is_missing(field) for field in df.schema}
    )
    return df.withColumn(
        "missing_columns", explode_if(any_missing(df.schema), missing_columns)
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    return df.withColumns(
        {
            field.name: finite_or_null(col(field.name))
            for field in df.schema
            if is_floating(field)
        }
    )


def fill_with_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null, NaN and infinite values with 0 in ``columns`` (default: all numeric)."""
    columns = numeric_columns(df.schema) if columns is None else columns
    return df.withColumns({name: finite_or_zero(col(name)) for name in columns})
