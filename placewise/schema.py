"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
UTC_TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def struct(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by nullable ``columns``."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def numeric_columns(schema: StructType) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


def enforce_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns of ``schema`` in order, or raise ``SchemaError`` with every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    return df if df.columns == schema.names else df.select(*schema.names)


ID_COLUMNS = ("player_id", "group_id", "match_id")
TEAM_KEYS = ("match_id", "group_id")
LABEL = "win_place_perc"

PLAYERS_SCHEMA = struct(
    player_id=TEXT,
    group_id=TEXT,
    match_id=TEXT,
    assists=INT,
    boosts=INT,
    damage_dealt=DOUBLE,
    dbnos=INT,
    headshot_kills=INT,
    heals=INT,
    kill_place=INT,
    kill_points=INT,
    kills=INT,
    kill_streaks=INT,
    longest_kill=DOUBLE,
    match_duration=INT,
    match_type=TEXT,
    max_place=INT,
    num_groups=INT,
    rank_points=INT,
    revives=INT,
    ride_distance=DOUBLE,
    road_kills=INT,
    swim_distance=DOUBLE,
    team_kills=INT,
    vehicle_destroys=INT,
    walk_distance=DOUBLE,
    weapons_acquired=INT,
    win_points=INT,
)
LABELLED_PLAYERS_SCHEMA = struct(PLAYERS_SCHEMA, win_place_perc=DOUBLE)
MEASURES = tuple(numeric_columns(PLAYERS_SCHEMA))

SUBMISSION_SCHEMA = struct(player_id=TEXT, win_place_perc=DOUBLE)
FEED_SCHEMA = struct(
    struct(delivery_id=BIGINT, received_at=UTC_TIME, ended_at=UTC_TIME),
    LABELLED_PLAYERS_SCHEMA,
)
CSV_LINES_SCHEMA = struct(file_name=TEXT, line_no=INT, line_text=TEXT)
RUN_CONFIGS_SCHEMA = struct(config_name=TEXT, model_kind=TEXT, config_json=TEXT)
