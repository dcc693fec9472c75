"""Group statistics, ranks and joins return the same results regardless of data skew."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from placewise.operators import groups, skew
from placewise.operators.groups import per_group
from placewise.operators.ordering import with_ordinal, with_running_total
from placewise.operators.skew import (
    SALT,
    HotKeys,
    lookup_join,
    salt_hot_keys,
    salted_join,
)
from placewise.operators.wide_ranks import compute_average_ranks
from placewise.plans import ranks, ranks_sql
from placewise.runtime import scratch_table
from placewise.sources.literals import create_small_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    pandas_to_rows,
    get_physical_plan,
)

INPUT_SCHEMA = "id int, shop string, basket int, x double, y double"


@pytest.fixture(scope="module")
def purchases() -> pd.DataFrame:
    """Return skewed data: about a third of the rows in one shop, half of those in one basket."""
    choice = random.Random(1).choice
    values = [0.0, -0.0, 0.0, 1.0, 2.5, -3.0, 8.0, None]
    rows = [
        (
            n,
            choice(["big"] * 5 + [*"abcdefghi", None]),
            choice([0] * 9 + [*range(1, 9), None]),
        )
        + (choice(values), choice(values))
        for n in range(400)
    ]
    pdf = pd.DataFrame(rows, columns=["id", "shop", "basket", "x", "y"])
    return pdf.astype({"basket": "Int32"})


@pytest.fixture(
    params=["all small", "one hot", "too big to broadcast", "too many hot to list"]
)
def any_skew(request, hot_above, monkeypatch, configure):
    """Run the test under each skew-handling strategy of ``per_group``."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    if request.param != "all small":
        hot_above(40)
    if request.param == "too big to broadcast":
        monkeypatch.setattr(skew, "MAX_BROADCAST_CELLS", 0)
    if request.param == "too many hot to list":
        hot_above(5)
        monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)


def test_standings_match_pandas(spark, purchases, any_skew):
    def transform(df, shops):
        return shops.standings(
            shops.rank(df, "y", "y_place"),
            of_group={"shop_total": F.sum("x")},
            of_subgroup={"mean": avg("x"), "best": F.max("y")},
            places={
                "share_place": try_divide("mean", "shop_total"),
                "best_place": col("best"),
            },
        )

    df = create_small_df(spark, pandas_to_rows(purchases), INPUT_SCHEMA)
    result_df = per_group(df, "shop", transform, "basket")

    expected = purchases.assign(
        y_place=purchases.groupby("shop").y.rank(ascending=False),
        shop_total=purchases.groupby("shop").x.transform("sum"),
        mean=purchases.groupby(["shop", "basket"]).x.transform("mean"),
        best=purchases.groupby(["shop", "basket"]).y.transform("max"),
    )
    share = expected["mean"] / expected.shop_total.replace(0, np.nan)
    expected["share_place"] = share.groupby(expected.shop).rank(ascending=False)
    expected["best_place"] = expected.groupby("shop").best.rank(ascending=False)
    assert_same_rows(
        result_df.select(*expected.columns).collect(), pandas_to_rows(expected)
    )


def test_hot_group_ranks_handle_ties_and_special_values_across_blocks(
    spark, hot_above, monkeypatch
):
    hot_above(0)
    monkeypatch.setattr(groups, "SUBGROUPS_PER_BLOCK", 7)
    values = [0.0, -0.0, 1.5, np.inf, -np.inf, np.nan, None, -2.0, 1.5]
    rows = [(n, "ab"[n % 2], values[n % 9]) for n in range(60)] + [(60, "blank", None)]

    def transform(df, shops):
        rank_exprs = {"up": col("best"), "none": lit(None), "down": -col("best")}
        return shops.standings(df, {}, {"best": F.max("x")}, rank_exprs)

    df = create_small_df(spark, rows, "id int, shop string, x double")
    result_df = per_group(df, "shop", transform, "id").select(
        "id", "up", "none", "down"
    )

    pdf = pd.DataFrame(rows, columns=df.columns)
    x = pdf.groupby("shop").x
    expected = pdf[["id"]].assign(
        up=x.rank(ascending=False), none=np.nan, down=x.rank()
    )
    assert_same_rows(result_df.collect(), pandas_to_rows(expected))


def test_hot_group_is_not_shuffled_per_rank_expression(
    spark, hot_above, configure, monkeypatch
):
    df = spark.range(400).selectExpr("id", "'big' AS shop", "id % 10 AS x")
    plans = []
    rank_exprs = {f"place_{n}": col("best") + n for n in range(40)}

    def transform(df, shops):
        return shops.standings(df, {}, {"best": F.max("x")}, rank_exprs)

    def scratch_table_spy(intermediate_df):
        plans.append(get_physical_plan(intermediate_df))
        return scratch_table(intermediate_df)

    hot_above(100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_CELLS", 100)
    monkeypatch.setattr(groups, "scratch_table", scratch_table_spy)
    actual = collect_by_key(per_group(df, "shop", transform, "id"), "id", *rank_exprs)
    assert actual == {n: (380.5 - 40 * (n % 10),) * 40 for n in range(400)}
    plans_above_explode = "".join(plans).split("Generate posexplode")[:-1]
    operator_lists = (
        re.findall(r"Join|\w+Aggregate|Exchange|Sort", part)
        for part in plans_above_explode
    )
    assert {operators[-1] for operators in operator_lists} == {"HashAggregate"}


def test_weighted_ranks_and_ordinals_of_subgroups(spark, either_way):
    members = (
        [("four", 9)] * 4 + [("pair", 5)] * 2 + [("other", 5)] * 2 + [("blank", None)]
    )
    df = create_small_df(
        spark, [("m", *member) for member in members], "m string, t string, x int"
    )

    def transform(df, matches):
        teams_df = matches.subgroups(df, size=count("*"), best=F.max("x"))
        return matches.number(
            matches.rank(teams_df, "best", "place", "size"), [desc("size"), "t"]
        )

    actual = collect_by_key(per_group(df, "m", transform, "t"), "t", "place", "ordinal")
    assert actual == {
        "four": (2.5, 1),
        "other": (6.5, 2),
        "pair": (6.5, 3),
        "blank": (None, 4),
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.floats(width=16), min_size=1, max_size=9), min_size=1, max_size=300
    )
)
def test_average_ranks_match_pandas(value_groups):
    sizes = np.array([len(values) for values in value_groups])
    expected = [pd.Series(values).rank(ascending=False) for values in value_groups]
    actual = compute_average_ranks(np.concatenate(value_groups), sizes)
    np.testing.assert_array_equal(actual, np.concatenate(expected))


def test_running_totals_continue_across_partitions(spark, purchases, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = create_small_df(spark, pandas_to_rows(purchases), INPUT_SCHEMA).select(
        "id", "shop"
    )
    result_df = with_running_total(df, [desc("id")], col("id"), by=["shop"])

    expected = purchases[["id", "shop"]].sort_values("id", ascending=False)
    ids_by_shop = expected.groupby("shop", dropna=False).id
    expected = expected.assign(
        ordinal=ids_by_shop.cumcount() + 1,
        before=ids_by_shop.cumsum() - expected.id,
        total=ids_by_shop.transform("sum"),
    )
    assert_same_rows(result_df.collect(), pandas_to_rows(expected))


@pytest.mark.parametrize("broadcast_cells", [skew.MAX_BROADCAST_CELLS, 0])
def test_running_totals_skip_partitions_without_target_offsets(
    spark, configure, monkeypatch, broadcast_cells
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 24)
    monkeypatch.setattr(skew, "MAX_BROADCAST_CELLS", broadcast_cells)
    df = spark.range(1_200).selectExpr("id", "nullif(id % 2, 0) AS shop")
    target_offsets = [col("weight_total") - 1, col("shop") * 301]
    result_df = with_running_total(df, ["id"], lit(3), ["shop"], target_offsets)

    positions = collect_by_key(
        result_df, "id", "ordinal", "weight_before", "weight_total"
    )
    computed = {
        key: position
        for key, position in positions.items()
        if position != (None, None, 1_800)
    }
    assert result_df.count() == len(positions) == 1_200
    assert computed == {key: (key // 2 + 1, key // 2 * 3, 1_800) for key in computed}
    assert {201, 1_198, 1_199} <= set(computed)
    assert len(computed) <= 200 if broadcast_cells else computed == positions


@pytest.mark.parametrize("broadcast_cells", [skew.MAX_BROADCAST_CELLS, 0])
def test_ordinals_continue_across_partitions(
    spark, purchases, configure, monkeypatch, broadcast_cells
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_CELLS", broadcast_cells)
    df = create_small_df(spark, pandas_to_rows(purchases), INPUT_SCHEMA).select(
        "id", "shop"
    )
    result_df = with_ordinal(df, [desc("id")], by=["shop"])
    assert ("Exchange hashpartitioning" in get_physical_plan(result_df)) == (
        broadcast_cells == 0
    )

    expected = purchases[["id", "shop"]].sort_values("id", ascending=False)
    expected["ordinal"] = expected.groupby("shop", dropna=False).cumcount() + 1
    assert_same_rows(result_df.collect(), pandas_to_rows(expected))


@pytest.mark.parametrize("limit", [50, 5_000])
def test_salting_splits_only_hot_keys_and_preserves_join_result(
    spark, hot_above, limit
):
    hot_above(limit)
    left_df = spark.range(1_500).selectExpr(
        "id", "if(id < 500, 0, nullif(id % 40, 0)) AS key"
    )
    right_df = spark.range(90).selectExpr("id AS entry", "nullif(id % 30, 29) AS key")
    salted_df, replicated_df = salt_hot_keys(left_df, right_df, ["key"], ["id"])
    assert (
        salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0]
        <= 1.5 * limit
    )
    assert replicated_df.count() == 90 + 3 * (499 // limit)
    result_df = salted_join(left_df, right_df, ["key"], ["id"])
    assert_same_rows(result_df.collect(), left_df.join(right_df, "key").collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, purchases, hot_above, how):
    hot_above(20)
    df = create_small_df(spark, pandas_to_rows(purchases), INPUT_SCHEMA)
    lookup_df = create_small_df(
        spark, [("big", 1), ("a", 2), ("i", 3), (None, 4)], "shop string, code int"
    )
    result_df = lookup_join(df, lookup_df, ["shop"], how)
    assert_same_rows(result_df.collect(), df.join(lookup_df, "shop", how).collect())


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(
            spark.range(3), spark.range(3).select(col("id").cast("int")), ["id"]
        )


def test_fits_broadcast_enforces_cell_and_text_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_CELLS", 20)
    monkeypatch.setattr(skew, "MAX_BROADCAST_TEXT_BYTES", 100)
    cases = [(10, 10), (11, 1), (10, 11)]
    cases = [
        spark.range(num_rows).withColumn("text", lit("x" * size))
        for num_rows, size in cases
    ]
    assert list(map(skew.fits_broadcast, cases)) == [True, False, False]


def test_hot_key_filter_is_pushed_down(spark, small_data, hot_above):
    hot_above(120)
    players = spark.read.parquet(f"{small_data}/train_players.parquet")
    hot_keys = HotKeys.find(players, ["match_id"])
    assert f"EqualTo(match_id,{hot_keys.values[0]})" in get_physical_plan(
        players.where(hot_keys.rows)
    )


def test_keys_above_threshold_are_hot(spark, hot_above):
    hot_above(3)
    df = create_small_df(spark, [("a",)] * 3 + [("b",)] * 4 + [(None,)] * 5, "k string")
    assert {row.k for row in df.where(HotKeys.find(df, ["k"]).rows).collect()} == {
        "b",
        None,
    }


def test_hot_group_of_identical_rows_is_spread_across_partitions(
    spark, hot_above, configure
):
    hot_above(1000)
    configure("spark.sql.files.minPartitionNum", 8)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    group_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    df = spark.range(30_000, numPartitions=8).select(
        group_key.alias("g"), lit(1).alias("x")
    )

    def transform(df, group_ops):
        return group_ops.rank(group_ops.attach(df, size=count("*")), "x", "place")

    ranked_df = per_group(df, "g", transform)
    partition_counts_df = ranked_df.groupBy(
        "size", "place", spark_partition_id()
    ).count()
    hot_partitions = partition_counts_df.where(
        "size = 10000 AND place = 5000.5"
    ).collect()
    assert sum(partition["count"] for partition in hot_partitions) == 10_000
    assert max(partition["count"] for partition in hot_partitions) <= 1300
    assert "CartesianProduct" not in get_physical_plan(ranked_df)


def test_team_stat_ranks_partition_count_scales_with_output_rows(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(groups, "FANNED_OUT_ROWS_PER_TASK", 500)
    ranked_df = ranks.team_stat_ranks(spark, small_data)
    assert ranked_df.rdd.getNumPartitions() >= ranked_df.count() / 500 > 8
    assert_matches_sql(ranked_df, ranks_sql.TEAM_STAT_RANKS, small_data)
