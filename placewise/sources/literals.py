"""Create small DataFrames from values computed on the driver."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Iterable], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so that reading it needs no Python worker."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
