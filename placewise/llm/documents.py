"""Helpers to identify documents and join results back to them while preserving their columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_count,
    struct,
    xxhash64,
    zeroifnull,
)

from placewise.operators.skew import join_materialized


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("long")


def row_identity(key: str, text: str) -> Column:
    """Build a short, non-null row ID from the key and a hash of the text."""
    return concat_ws(":", col(key).cast("string"), F.hex(xxhash64(text)))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_findings(
    docs: DataFrame,
    join_key: Column,
    findings: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the columns returned by ``derive_columns``.

    ``findings`` must be a materialized table of scalars whose first column is unique and matches
    ``join_key``. ``derive_columns`` receives the other columns as a struct, null if unmatched.
    """
    key_col = unique_column_name(docs, "link")
    finding_col = unique_column_name(docs, "found")
    findings_key, *value_cols = findings.columns
    lookup = findings.select(
        col(findings_key).alias(key_col), struct(*value_cols).alias(finding_col)
    )
    joined = join_materialized(docs.withColumn(key_col, join_key), lookup, [key_col])
    return joined.withColumns(derive_columns(col(finding_col))).drop(
        key_col, finding_col
    )


def exclude_documents(
    docs: DataFrame, join_key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Anti-join ``docs`` to ``excluded_keys``, a materialized column of distinct join keys."""
    key_col = unique_column_name(docs, "link")
    return join_materialized(
        docs.withColumn(key_col, join_key),
        excluded_keys.toDF(key_col),
        [key_col],
        "left_anti",
    ).drop(key_col)
