"""Column ranges, min-max scaling and numeric type downcasting."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.functions.missing import known
from placewise.functions.scalars import explode_records, double

# Integer and floating-point types with their limits, narrowest first.
TYPE_FAMILIES = (
    {
        "tinyint": np.iinfo(np.int8),
        "smallint": np.iinfo(np.int16),
        "int": np.iinfo(np.int32),
        "bigint": np.iinfo(np.int64),
    },
    {"float": np.finfo(np.float32), "double": np.finfo(np.float64)},
)


def compute_column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``min_value`` and ``max_value``, ignoring missing values."""
    return df.select(
        explode_records(
            {
                "column_name": name,
                "min_value": F.min(known(name)),
                "max_value": F.max(known(name)),
            }
            for name in columns
        )
    )


def min_max_scale(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Scale each column in ``ranges_df`` so that its range maps to [0, 1], without clipping.

    Constant columns are only shifted, so their value becomes 0. Missing values become null.
    """
    return df.withColumns(
        {
            name: (known(name) - double(min_value))
            / (max_value - min_value if max_value != min_value else 1.0)
            for name, min_value, max_value in ranges_df.collect()
        }
    )


def narrowest_type(
    current_type: str, min_value: float | None, max_value: float | None
) -> str:
    """Return the narrowest type in the same family whose limits strictly contain the range."""
    for family in TYPE_FAMILIES:
        if current_type in family and min_value is not None:
            for type_name, limits in family.items():
                if float(limits.min) < min_value and max_value < float(limits.max):
                    return type_name
    return current_type


def infer_narrowest_types(df: DataFrame, ranges_df: DataFrame) -> dict[str, str]:
    """Map each column in ``ranges_df`` to its ``narrowest_type``, for use with ``cast_columns``.

    Only downcast right before writing: floats lose precision and small integers overflow in sums.
    """
    dtypes = dict(df.dtypes)
    return {
        name: narrowest_type(dtypes[name], min_value, max_value)
        for name, min_value, max_value in ranges_df.collect()
    }
