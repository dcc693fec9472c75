"""Test quantiles, sketches and correlations against brute-force reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from placewise.operators import blocks
from placewise.operators.correlation import correlate_all, correlate_pairs
from placewise.operators.frequencies import find_frequent_values
from placewise.operators.profile import describe
from placewise.plans import profiling
from placewise.plans.exploration import exploration_report
from placewise.players.ratings import RATINGS
from placewise.sources.folder import Folder
from placewise.sources.literals import create_small_df
from tests.support import (
    assert_same_rows,
    collect_by_key,
    write_input_tables,
    pandas_to_rows,
    read_as_pandas,
    player,
)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_describe_matches_hand_computed_statistics(spark):
    rows = [(1, 5.0, None), (2, None, None), (3, math.nan, math.nan), (4, None, None)]
    df = create_small_df(spark, rows, "four int, one double, none double")
    assert_same_rows(
        describe(df, df.columns).collect(),
        [
            (
                "four",
                4,
                2.5,
                1.25,
                1.25**0.5,
                (5 / 3) ** 0.5,
                1.0,
                1.75,
                2.5,
                3.25,
                4.0,
            ),
            ("one", 1, 5.0, 0.0, 0.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
            ("none", 0, *[None] * 9),
        ],
    )


def test_correlations_use_pairwise_deletion_and_are_stable_with_large_offsets(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 3)
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.integers(0, 50, (600, 3)).astype(float), columns=["a", "b", "c"]
    )
    pdf["b"] += pdf.a
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf["flat_with_a"] = np.where(pdf.a.isna(), pdf.c, 0.1)
    pdf["empty"] = np.nan
    schema = ", ".join(f"{column} double" for column in pdf)
    df = create_small_df(
        spark, pandas_to_rows(pdf.assign(b=pdf.b + 1e7)), schema
    ).repartition(20)

    actual_pdf = correlate_all(df, list(pdf)).toPandas()
    actual_pdf = actual_pdf.pivot(
        index="column_a", columns="column_b", values="correlation"
    )
    np.testing.assert_allclose(
        actual_pdf.loc[list(pdf), list(pdf)], pdf.corr(), atol=1e-9
    )


def test_correlate_pairs_includes_pair_with_no_complete_rows(spark):
    df = create_small_df(spark, [(1, None), (None, 2)], "a int, b int")
    actual_df = correlate_pairs(df, {"apart": ("a", "b")})
    assert collect_by_key(actual_df, "name", "pairs", "mean_value", "correlation") == {
        "apart": (0, None, None)
    }


def test_approximate_quantiles_are_within_their_rank_error(spark, data):
    players_pdf = read_as_pandas(data)
    estimates = profiling.approx_column_quantiles(spark, data).collect()
    assert len(estimates) == 25 * 6
    for column, percentile, count, estimate in estimates:
        values = players_pdf[column].dropna()
        assert count == len(values)
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_frequent_values_match_exact_counts_at_one_percent_threshold(spark, data):
    players_pdf = read_as_pandas(data).convert_dtypes()
    expected = []
    for column in ("match_id", "match_type", "max_place", *RATINGS):
        counts = players_pdf[column].value_counts()
        total = int(counts.sum())
        expected += [
            (column, str(v), total, int(n))
            for v, n in counts.items()
            if n * 100 >= total
        ]
    assert_same_rows(profiling.approx_frequent_values(spark, data).collect(), expected)


def test_frequent_values_of_a_mostly_null_column(spark):
    row_id = col("id")
    df = spark.range(100_000).select(
        when(row_id % 2000 == 0, -1).when(row_id % 25 == 0, row_id).alias("x")
    )
    assert_same_rows(
        find_frequent_values(df, ["x"], 0.01).collect(), [("x", "-1", 4000, 50)]
    )


def test_mode_sizes_are_within_five_percent(spark, data):
    sizes_df = profiling.approx_mode_sizes(spark, data)
    actual = collect_by_key(
        sizes_df, "match_type", "row_count", "matches", "teams", "players"
    )
    mode_groups = read_as_pandas(data).groupby("match_type")
    assert len(actual) == mode_groups.ngroups
    for mode, mode_pdf in mode_groups:
        num_teams = len(mode_pdf[["match_id", "group_id"]].dropna().drop_duplicates())
        exact_counts = (
            mode_pdf.match_id.nunique(),
            num_teams,
            mode_pdf.player_id.nunique(),
        )
        assert actual[mode][0] == len(mode_pdf)
        assert actual[mode][1:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_exploration_rerun_overwrites_previous_report(spark, small_data, tmp_path):
    output_dir = str(tmp_path / "out")
    exploration_report(spark, small_data, output_dir)
    rows = [player(f"p{n}", group_id="crowd") for n in range(5)]
    rows.append(player("unplaced", win_place_perc=None))
    counts_df = exploration_report(
        spark, write_input_tables(tmp_path, train_players=rows), output_dir
    )

    totals = collect_by_key(counts_df.where("section = 'rows'"), "item", "row_count")
    assert totals == {"all": 6, "complete": 5, "standard": 5}
    report_folder = Folder(spark, output_dir) / "report"
    row_counts = {
        name: report_folder.read_table(name).count()
        for name in report_folder.names()
        if name != "counts"
    }
    assert row_counts == {
        "correlations": 625,
        "oversized_teams": 1,
        "rating_contradictions": 0,
        "rating_densities": 4,
        "rating_summaries": 6,
        "standard_rows": 5,
        "unlabelled_rows": 1,
    }
