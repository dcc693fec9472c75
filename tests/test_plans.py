"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from placewise.catalog import available_jobs
from placewise.operators import groups
from placewise.runtime import scratch_table
from placewise.sources import tables
from tests.support import assert_same_rows, get_physical_plan

JOBS = available_jobs()

EXPECTED_SHUFFLES = {
    "incomplete_rows": 0,
    "outlier_rows": 0,
    "row_features": 0,
    "placement_tiers": 0,
    "whole_match_sample": 0,
    "kill_rank_in_match": 1,
    "team_damage_ranking": 1,
    "team_stat_ranks": 1,
    "team_relative_ranks": 1,
    "match_relative_features": 1,
    "size_adjusted_features": 1,
    "suspect_match_team_sizes": 1,
    "repaired_group_counts": 1,
    "compact_features": 1,
    "training_features": 1,
    "scoring_features": 1,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_single_scan_and_expected_shuffles(spark, small_data, name):
    plan = get_physical_plan(JOBS[name](spark, small_data))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == EXPECTED_SHUFFLES[name]
    assert "Join" not in plan and "BatchEvalPython" not in plan


def test_sort_count_is_independent_of_rank_count(spark, small_data):
    assert (
        get_physical_plan(JOBS["training_features"](spark, small_data)).count(
            "- Sort ["
        )
        == 2
    )


def test_skew_handling_preserves_results_with_bounded_job_count(
    spark, medium_data, hot_above, monkeypatch
):
    expected = JOBS["training_features"](spark, medium_data).collect()
    materialized_columns = []

    def scratch_table_spy(df):
        materialized_columns.append(df.columns)
        return scratch_table(df)

    hot_above(500)
    monkeypatch.setattr(groups, "scratch_table", scratch_table_spy)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "hot")
    features_df = JOBS["training_features"](spark, medium_data)
    assert_same_rows(features_df.collect(), expected)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("hot")) <= 42
    assert (
        len(materialized_columns) <= 6 and "rank_points" not in materialized_columns[0]
    )


@pytest.mark.parametrize("name", ["exact_row_sample", "correction_correlations"])
def test_semi_join_filters_rows_before_aggregation(spark, small_data, name):
    lines = get_physical_plan(JOBS[name](spark, small_data)).splitlines()
    (scan_index,) = (n for n, line in enumerate(lines) if "train_players" in line)
    nearest_operator = next(
        line
        for line in lines[scan_index::-1]
        if re.search("Join|Aggregate|Exchange", line)
    )
    assert "LeftSemi" in nearest_operator


def test_scan_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(JOBS["kill_rank_in_match"](spark, small_data))
    assert "ReadSchema: struct<player_id:string,match_id:string,kills:int>" in plan


def test_filters_are_pushed_down(spark, small_data, configure):
    configure("spark.sql.maxMetadataStringLength", 5000)
    pushed_filters = re.search(
        "PushedFilters: (.*)",
        get_physical_plan(JOBS["two_place_rows"](spark, small_data)),
    )[1]
    assert (
        "In(match_type" in pushed_filters and "EqualTo(max_place,2)" in pushed_filters
    )
    assert "IsNotNull(heals)" in pushed_filters


@pytest.mark.parametrize(
    "name", ["incomplete_rows", "outlier_rows", "compact_features"]
)
def test_renamed_columns_keep_optimizer_constraints_bounded(
    spark, small_data, monkeypatch, name
):
    players = tables.read_training_players(spark, small_data)
    renamed_df = scratch_table(
        players.toDF(*(f"their_{column}" for column in players.columns))
    )
    monkeypatch.setattr(
        tables, "read_table", lambda *_: renamed_df.toDF(*players.columns)
    )
    plan = JOBS[name](spark, small_data)._jdf.queryExecution().optimizedPlan()
    while not plan.children().isEmpty():
        assert plan.constraints().size() < 1000
        plan = plan.children().head()
