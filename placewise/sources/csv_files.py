"""Write CSV files with a header and read them back, resolving columns by name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnan,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import StructField, StructType

from placewise.functions.missing import is_floating
from placewise.functions.scalars import explode_records
from placewise.schema import TEXT, enforce_schema

# Use RFC 4180 quoting and preserve whitespace so that values round-trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Column names in the game's exports that differ from ours by more than case and underscores.
HEADER_ALIASES = {"Id": "player_id"}

# Null markers that other tools write in numeric columns.
NUMERIC_NULL_VALUES = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new folder. Nulls, NaNs and empty strings become empty fields."""
    float_cols = [field.name for field in df.schema if is_floating(field)]
    cleaned_df = df.withColumns(
        {name: when(~isnan(name), df[name]) for name in float_cols}
    )
    cleaned_df.write.csv(path, emptyValue="", lineSep="\n", **CSV_OPTIONS)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field. File splits are scanned in parallel."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).where(quote_count % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read a CSV file or folder using ``schema``, or infer the types if it is omitted.

    Columns are resolved by name, in any order, ignoring case and underscores (``walk_distance`` or
    ``walkDistance``). Integer columns accept values such as 3.0. Missing columns, inconsistent
    headers across files and malformed lines raise an error.

    ``line_breaks`` enables multiline quoted fields, but limits parallelism to one task per file.
    """
    options = {**CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": False}
    if line_breaks:
        header = spark.read.text(path, lineSep="\n").first()
        line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
        options.update(multiLine=True, lineSep=line_sep)
    if schema is None:
        return spark.read.csv(path, inferSchema=True, **options)

    fields_by_name = {_normalize_column_name(field.name): field for field in schema}
    header = spark.read.csv(path, **options).columns
    fields = [
        fields_by_name.get(_normalize_column_name(name), StructField(name, TEXT))
        for name in header
    ]
    raw_schema = StructType([StructField(name, TEXT) for name in header])
    raw_df = spark.read.csv(path, schema=raw_schema, **options).toDF(
        *(field.name for field in fields)
    )
    parsed_cols = {
        field.name: _parse_column(field) for field in fields if field.dataType != TEXT
    }
    typed_df = enforce_schema(raw_df.withColumns(parsed_cols), schema, path)
    # The generator blocks predicate pushdown, which would re-parse a value at every reference.
    return typed_df.select(
        explode_records([{name: col(name) for name in schema.names}])
    )


def _parse_column(field: StructField) -> Column:
    raw_value = col(field.name)
    error_message = concat(
        lit(f"{field.name} is no {field.dataType.simpleString()}: "), raw_value
    )
    return coalesce(
        raw_value.try_cast(field.dataType),
        regexp_replace(raw_value, r"\.0+\z", "").try_cast(field.dataType),
        when(~raw_value.isin(*NUMERIC_NULL_VALUES), raise_error(error_message)),
    )


def _normalize_column_name(name: str) -> str:
    return HEADER_ALIASES.get(name, name).replace("_", "").lower()
