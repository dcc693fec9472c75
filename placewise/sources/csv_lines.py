"""Parse raw export lines (``file_name``, ``line_no``, ``line_text``) into typed player rows.

Spark's CSV reader assumes one column order for all files and does not report why a line is
malformed. Exports vary in column order and data quality, so each line is joined to its own file's
header and validated against it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    array_size,
    bool_and,
    col,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from placewise.functions.scalars import first_matching_rule_name
from placewise.operators.ordering import with_ordinal
from placewise.operators.skew import join_materialized
from placewise.runtime import checkpoint
from placewise.schema import (
    DOUBLE,
    INT,
    LABEL,
    LABELLED_PLAYERS_SCHEMA,
    PLAYERS_SCHEMA,
    numeric_columns,
)

NULL_VALUES = ("", "NA", "NaN")

# A byte-order mark at the start of a line, or a carriage return at its end.
BOM_OR_CR_PATTERN = r"\A\x{FEFF}|\r\z"
# A comma and the field after it. Possessive quantifiers prevent backtracking on long fields.
CSV_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+")*+)'
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"
BIGINT_PATTERN = r"\A-?[0-9]{1,18}\z"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's text files with per-file line numbers. Large files are split across tasks."""
    lines_df = spark.read.text(folder, lineSep="\n").select(
        col("_metadata.file_name"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    numbered_df = with_ordinal(
        lines_df, ["file_block_start", "read_order"], by=["file_name"]
    )
    return numbered_df.select(
        "file_name", col("ordinal").cast(INT).alias("line_no"), "line_text"
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quotes are unbalanced."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    quote_count = length(line) - length(replace(line, lit('"')))
    fields = regexp_extract_all(concat(lit(","), line), lit(CSV_FIELD_PATTERN))
    return when(~line.contains('"'), split(line, ",")).when(
        quote_count % 2 == 0, transform(fields, unquote)
    )


def _split_non_empty_lines(lines_df: DataFrame) -> DataFrame:
    line = regexp_replace("line_text", BOM_OR_CR_PATTERN, "")
    return lines_df.where(line != "").withColumn("fields", split_fields(line))


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    headers_df = _split_non_empty_lines(lines_df.where(col("line_no") == 1))
    return headers_df.select("file_name", col("fields").alias("header"))


def _extract_data_lines(lines_df: DataFrame, file_metadata_df: DataFrame) -> DataFrame:
    """Join the data lines to their file's metadata and split them into fields."""
    data_df = lines_df.where(col("line_no") != 1)
    return _split_non_empty_lines(
        join_materialized(data_df, checkpoint(file_metadata_df), ["file_name"])
    )


def _value(field: Column) -> Column:
    return when(~field.isin(*NULL_VALUES), field)


def _try_cast_field(raw_value: Column, field: StructField) -> Column:
    """Cast a string to the field's data type, returning null for invalid numbers."""
    if field.dataType == INT:
        return when(
            raw_value.rlike(INTEGER_PATTERN),
            substring_index(raw_value, ".", 1).try_cast(INT),
        )
    if field.dataType == DOUBLE:
        return when(raw_value.rlike(DECIMAL_PATTERN), raw_value.cast(DOUBLE))
    return raw_value


def parse_player_lines(lines_df: DataFrame) -> DataFrame:
    """Return one row per data line, with typed player columns and the validation result.

    ``reason`` is null for valid lines. Otherwise it is the first failed check among 'bad_header',
    'field_count', 'bad_number' (``bad_column`` names the leftmost invalid column) and 'no_id'.
    ``labelled`` indicates whether the source file has a label column.
    """
    header = col("header")
    file_metadata_df = _extract_headers(lines_df).select(
        "file_name",
        array_size(header).alias("width"),
        (array_size(array_except(lit(PLAYERS_SCHEMA.names), header)) == 0).alias(
            "usable"
        ),
        array_contains(header, LABEL).alias("labelled"),
        transform(
            lit(LABELLED_PLAYERS_SCHEMA.names),
            lambda name: (array_position(header, name) - 1).cast("int"),
        ).alias("positions"),
    )
    positions = {
        name: col("positions")[i]
        for i, name in enumerate(LABELLED_PLAYERS_SCHEMA.names)
    }
    raw_df = _extract_data_lines(lines_df, file_metadata_df).withColumns(
        {
            f"{name}_text": _value(get("fields", index))
            for name, index in positions.items()
        }
    )
    typed_df = raw_df.withColumns(
        {
            field.name: _try_cast_field(col(f"{field.name}_text"), field)
            for field in LABELLED_PLAYERS_SCHEMA
        }
    )

    cast_errors = [
        when(
            isnotnull(f"{name}_text") & isnull(name),
            struct(positions[name].alias("position"), lit(name).alias("name")),
        )
        for name in numeric_columns(LABELLED_PLAYERS_SCHEMA)
    ]
    reason = first_matching_rule_name(
        {
            "bad_header": ~col("usable").eqNullSafe(True),
            "field_count": ~array_size("fields").eqNullSafe(col("width")),
            "bad_number": isnotnull("malformed"),
            "no_id": isnull("player_id"),
        }
    )
    validated_df = typed_df.withColumn(
        "malformed", least(*cast_errors)["name"]
    ).withColumn("reason", reason)
    return validated_df.select(
        *lines_df.columns,
        "labelled",
        "reason",
        when(col("reason") == "bad_number", col("malformed")).alias("bad_column"),
        *LABELLED_PLAYERS_SCHEMA.names,
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, returning one row per file and column.

    Lines whose field count does not match their header are ignored.
    """
    headers_df = _extract_headers(lines_df)
    field_counts_df = headers_df.select(
        "file_name", array_size("header").alias("width")
    )
    value = _value(col("field"))
    column_stats_df = (
        _extract_data_lines(lines_df, field_counts_df)
        .select(
            "file_name",
            posexplode(when(array_size("fields") == col("width"), col("fields"))).alias(
                "position", "field"
            ),
        )
        .groupBy("file_name", "position")
        .agg(
            count(value).alias("filled"),
            count_if(value.isNull()).alias("empty"),
            bool_and(value.rlike(BIGINT_PATTERN)).alias("whole"),
            bool_and(value.rlike(DECIMAL_PATTERN)).alias("numeric"),
        )
    )
    inferred_type = (
        when(col("whole"), "bigint").when(col("numeric"), "double").otherwise("string")
    )
    return (
        headers_df.select(
            "file_name", posexplode("header").alias("position", "column_name")
        )
        .join(column_stats_df, ["file_name", "position"], "left")
        .select(
            "file_name",
            (col("position") + 1).alias("ordinal"),
            "column_name",
            inferred_type.alias("inferred_type"),
            zeroifnull("filled").alias("filled_fields"),
            zeroifnull("empty").alias("null_fields"),
        )
    )
