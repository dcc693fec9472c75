"""Tests for column expressions and the small operators built from them."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lit

from placewise.functions.aggregates import exact_mean, exact_ratio, pearson
from placewise.functions.scalars import equal_width_bin, floor_divide, r_squared
from placewise.operators.columns import (
    cast_columns,
    drop_columns,
    select_by_position,
    update_where,
)
from placewise.operators.missing import (
    fill_with_zero,
    nullify_non_finite,
    rows_with_missing,
)
from placewise.operators.ranges import (
    compute_column_ranges,
    narrowest_type,
    min_max_scale,
)
from placewise.schema import SchemaError
from placewise.sources.literals import create_small_df
from tests.support import assert_same_rows, collect_by_key


def evaluate_expression(spark, values, data_type, expression):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_floor_divide_rounds_toward_negative_infinity(spark):
    actual = evaluate_expression(
        spark, [7, -7, -8, 2**62 + 4], "bigint", floor_divide(col("x"), 4)
    )
    assert actual == [1, -2, -2, 2**60 + 1]


def test_r_squared_rounds_half_to_even(spark):
    correlations = [math.sqrt(0.125), math.sqrt(0.375), -1.0, None]
    assert evaluate_expression(spark, correlations, "double", r_squared(col("x"))) == [
        0.12,
        0.38,
        1.0,
        None,
    ]


def test_equal_width_bin_puts_maximum_in_last_bin(spark):
    regular_bin, zero_width_bin = (
        equal_width_bin(col("x"), lit(0), lit(high), 20) for high in (100, 0)
    )
    assert evaluate_expression(spark, [0, 4, 5, 100], "int", regular_bin) == [
        0,
        0,
        1,
        19,
    ]
    assert evaluate_expression(spark, [0], "int", zero_width_bin) == [0]


def test_exact_mean_returns_same_double_for_mathematically_equal_means(spark):
    groups = {"two": [0.1, 0.2], "one": [0.15], "three": [0.05, 0.1, 0.3, None]}
    groups |= {
        "huge": [1e300, 3e300],
        "long": [9e13, 9e13],
        "tiny": [1e-20],
        "none": [None],
    }
    df = create_small_df(
        spark, [(k, x) for k in groups for x in groups[k]], "k string, x double"
    )
    mean = exact_mean(col("x"))
    expected = dict(
        two=0.15, one=0.15, three=0.15, huge=2e300, long=9e13, tiny=1e-20, none=None
    )
    assert collect_by_key(df.groupBy("k").agg(mean.alias("m")), "k", "m") == expected
    assert (
        collect_by_key(df.withColumn("m", mean.over(Window.partitionBy("k"))), "k", "m")
        == expected
    )


def test_exact_mean_of_ratios_preserves_ties(spark):
    ratios = [("a", 1, 3)] * 3 + [
        ("b", 1, 1),
        ("b", 0, 1),
        ("b", 0, 7),
        ("c", 2, 3),
        ("c", 0, 1),
    ]
    df = create_small_df(spark, ratios, "k string, top int, bottom int")
    means_df = df.groupBy("k").agg(
        exact_mean(exact_ratio(col("top"), "bottom")).alias("m")
    )
    assert collect_by_key(means_df, "k", "m") == dict.fromkeys("abc", 1 / 3)


def test_pearson_is_null_when_column_is_constant_over_complete_pairs(spark):
    points = [("ok", 1, 1), ("ok", 2, 5), ("ok", 3, 4)]
    points += [("flat", 7, 1), ("flat", 7, 2), ("flat", 9, None), ("single", 1, 1)]
    df = create_small_df(spark, points, "k string, x int, y int")
    actual = collect_by_key(
        df.groupBy("k").agg(pearson(df.x, df.y).alias("r")), "k", "r"
    )
    assert actual == {"ok": pytest.approx(0.720577), "flat": None, "single": None}


def test_select_by_position_and_cast_columns(spark):
    df = create_small_df(
        spark, [("Rovers", "45", 55.0, 44)], "a string, b string, c double, d int"
    )
    selected_df = cast_columns(
        select_by_position(df, gf=1, points=-1), {"gf": "bigint"}
    )
    assert selected_df.dtypes == [("gf", "bigint"), ("points", "int")]
    assert tuple(selected_df.first()) == (45, 44)


def test_drop_columns_rejects_unknown_column(spark):
    with pytest.raises(SchemaError, match="kils"):
        drop_columns(spark.range(1), "id", "kils")


def test_update_where_reads_original_values(spark):
    df = create_small_df(spark, [(1,), (5,), (None,)], "a int")
    updated_df = update_where(df, df.a > 2, a=lit(0), was=df.a)
    assert_same_rows(updated_df.collect(), [(1, None), (0, 5), (None, None)])


def test_nullify_and_fill_non_finite_values(spark):
    rows = [
        ("a", math.inf, -1),
        ("b", -math.inf, None),
        (None, math.nan, 3),
        ("", 2.5, 0),
    ]
    df = create_small_df(spark, rows, "name string, x double, n int")
    assert [row.x for row in nullify_non_finite(df).collect()] == [
        None,
        None,
        None,
        2.5,
    ]
    expected = [("a", 0.0, -1), ("b", 0.0, 0), (None, 0.0, 3), ("", 2.5, 0)]
    assert_same_rows(fill_with_zero(df).collect(), expected)
    missing = collect_by_key(rows_with_missing(df), "name", "missing_columns")
    assert missing == {"b": ["n"], None: ["name", "x"]}


def test_min_max_scale_uses_fitted_range_without_clipping(spark):
    schema = "x int, flat int, empty double"
    train_df = create_small_df(spark, [(1, 7, None), (3, 7, math.nan)], schema)
    test_df = create_small_df(
        spark, [(2, 7, 1.0), (5, 9, 1.0), (None, 7, None)], schema
    )
    scaled_df = min_max_scale(
        test_df, compute_column_ranges(train_df, train_df.columns)
    )
    assert_same_rows(
        scaled_df.collect(), [(0.5, 0.0, None), (2.0, 2.0, None), (None, 0.0, None)]
    )


@pytest.mark.parametrize(
    ("current", "low", "high", "expected"),
    [
        ("int", -127, 126, "tinyint"),
        ("int", 0, 127, "smallint"),
        ("int", -128, 0, "smallint"),
        ("int", 0, 32767, "int"),
        ("int", 0, 2**31 - 1, "bigint"),
        ("bigint", 0, 2.0**63, "bigint"),
        ("int", None, None, "int"),
        ("double", -1e38, 1e38, "float"),
        ("double", 0, 1e39, "double"),
        ("decimal(9,2)", 0, 1, "decimal(9,2)"),
    ],
)
def test_narrowest_type(current, low, high, expected):
    assert narrowest_type(current, low, high) == expected
