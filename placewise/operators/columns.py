"""Operators to select, drop, cast, update and unpivot columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode, when

from placewise.functions.missing import known
from placewise.schema import SchemaError


def select_by_position(rows: DataFrame, **positions: int) -> DataFrame:
    """Select and alias columns by zero-based position; -1 is the last column."""
    return rows.select(
        *(rows[position].alias(name) for name, position in positions.items())
    )


def drop_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``SchemaError`` if any do not exist."""
    if missing_columns := [name for name in names if name not in rows.columns]:
        raise SchemaError(f"no such columns: {', '.join(missing_columns)}")
    return rows.drop(*names)


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given types, preserving column order."""
    return rows.withColumns(
        {name: col(name).cast(dtype) for name, dtype in types.items()}
    )


def update_where(rows: DataFrame, condition: Column, **values: Column) -> DataFrame:
    """Set columns where ``condition`` is true. Other rows are unchanged (null in new columns)."""
    return rows.withColumns(
        {
            name: when(condition, value).otherwise(
                col(name) if name in rows.columns else None
            )
            for name, value in values.items()
        }
    )


def unpivot_numeric_columns(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(position, value)`` rows. Values are doubles; NaN becomes null.

    Grouping by position is cheaper than by name; use ``name_at`` to restore the names afterwards.
    """
    values = array(*map(known, columns))
    return rows.select(*keep, posexplode(values).alias("position", "value"))
