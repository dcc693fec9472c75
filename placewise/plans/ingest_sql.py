"""DuckDB SQL equivalent of ``plans.ingest``."""

from placewise.plans.shared_sql import (
    COLUMNS,
    DOUBLE_COLUMNS,
    NUMERIC_COLUMNS,
    TRAINING,
    expand_template,
    union,
)

_INT_COLUMNS = [name for name in NUMERIC_COLUMNS if name not in DOUBLE_COLUMNS]
_STRING_COLUMNS = [name for name in COLUMNS if name not in NUMERIC_COLUMNS]
_NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"

_SPLIT_LINES_CTE = r"""
WITH trimmed AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS body
    FROM player_csv_lines
), split AS (
    SELECT file_name, line_no, line_text,
        CASE WHEN len(string_split(body, '"')) % 2 = 1 THEN list_transform(
            regexp_extract_all(',' || body, ',((?:[^",]|"[^"]*")*)', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) END AS fields
    FROM trimmed WHERE body <> ''
), headers AS (
    SELECT file_name, fields AS names FROM split WHERE line_no = 1
), lines AS (
    SELECT file_name, line_no, line_text, names,
        list_transform(fields, lambda f: CASE WHEN f NOT IN ('', 'NA', 'NaN') THEN f END) AS cells
    FROM split LEFT JOIN headers USING (file_name) WHERE line_no <> 1
)"""

_VALIDATED_LINES_CTE = rf"""{_SPLIT_LINES_CTE}, judged AS (
    SELECT *, list_filter(names, lambda name, i:
            (name IN {tuple(DOUBLE_COLUMNS)} AND NOT regexp_full_match(cells[i], {_NUMBER_PATTERN}))
            OR (name IN {tuple(_INT_COLUMNS)} AND NOT (regexp_full_match(cells[i], '-?[0-9]+(\.0+)?')
                AND try_cast(cells[i] AS DOUBLE) BETWEEN -2147483648 AND 2147483647))
        )[1] AS malformed,
        CASE WHEN NOT coalesce(list_has_all(names, {COLUMNS[:-1]}), false) THEN 'bad_header'
            WHEN len(cells) IS DISTINCT FROM len(names) THEN 'field_count'
            WHEN malformed IS NOT NULL THEN 'bad_number'
            WHEN cells[list_position(names, 'player_id')] IS NULL THEN 'no_id' END AS reason
    FROM lines
)"""

_COLUMN_CASTS = {
    **dict.fromkeys(DOUBLE_COLUMNS, "::DOUBLE"),
    **dict.fromkeys(_INT_COLUMNS, "::DOUBLE::INT"),
}
_TYPED_COLUMNS = (
    f"cells[list_position(names, '{c}')]{_COLUMN_CASTS.get(c, '')} AS {c}"
    for c in COLUMNS
)

INGEST_PLAYER_CSV = f"""{_VALIDATED_LINES_CTE}
SELECT file_name, line_no, {", ".join(_TYPED_COLUMNS)} FROM judged WHERE reason IS NULL
"""

REJECTED_CSV_LINES = f"""{_VALIDATED_LINES_CTE}
SELECT file_name, line_no, reason, CASE WHEN reason = 'bad_number' THEN malformed END AS bad_column,
    line_text
FROM judged WHERE reason IS NOT NULL
"""

INFERRED_CSV_SCHEMA = f"""{_SPLIT_LINES_CTE}
SELECT file_name, ordinal::INT AS ordinal, column_name,
    CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, {_NUMBER_PATTERN})) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cell) AS filled_fields, count(line_no) - count(cell) AS null_fields
FROM (
    SELECT file_name, generate_subscripts(names, 1) AS ordinal, unnest(names) AS column_name
    FROM headers
) LEFT JOIN (
    SELECT file_name, line_no, generate_subscripts(cells, 1) AS ordinal, unnest(cells) AS cell
    FROM lines WHERE len(cells) = len(names)
) USING (file_name, ordinal)
GROUP BY file_name, ordinal, column_name
"""

PLAYER_CSV_ROUND_TRIP = f"SELECT * REPLACE ({expand_template("nullif(#, '') AS #", _STRING_COLUMNS)}) FROM {TRAINING}"

_DOWNCAST_TEMPLATE = """SELECT '#' AS column_name, min(#)::DOUBLE AS min_value, max(#)::DOUBLE AS max_value,
    {} AS stored_type, count(#) AS filled_rows FROM players"""
_INT_TYPE = """CASE WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
    WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
    WHEN min_value = -2147483648 OR max_value = 2147483647 THEN 'bigint' ELSE 'int' END"""
_FLOAT_TYPE = """CASE WHEN greatest(-min_value, max_value) < 3.4028234663852886e38 THEN 'float'
    ELSE 'double' END"""

NARROWED_PLAYER_SNAPSHOT = f"""
WITH players AS {TRAINING}
{union(_DOWNCAST_TEMPLATE.format(_INT_TYPE), _INT_COLUMNS)}
UNION ALL {union(_DOWNCAST_TEMPLATE.format(_FLOAT_TYPE), DOUBLE_COLUMNS)}
"""
