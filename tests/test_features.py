"""Tests for the feature sets: hand-computed values, invariants and query plan shape."""

import numpy as np
import pytest

from placewise.plans.features import exploratory_features, row_features
from placewise.schema import LABEL, PLAYERS_SCHEMA
from placewise.sources.folder import Folder
from tests.support import collect_by_key, write_input_tables, player

# Team, kills and heals for six players in one match, and each player's expected features.
TEAMS = "aabccc"
KILLS = [4, 0, 2, 2, 1, 0]
HEALS = [0, 2, 4, 1, 2, 3]
EXPECTED_FEATURES = {
    "kill_place_per": [rank / 6 for rank in (1, 5.5, 2.5, 2.5, 4, 5.5)],
    "kill_place_max": [5.5, 5.5, 2.5, 5.5, 5.5, 5.5],
    "kills_mean": [2, 2, 2, 1, 1, 1],
    "kills_mean_place": [2, 2, 2, 5, 5, 5],
    "kills_max_place": [1.5, 1.5, 4.5, 4.5, 4.5, 4.5],
    "kills_per": [kills / 6 for kills in KILLS],
    "heals_per": [0, 1, 2, 0.5, 1, 1.5],
    "heals_per_mean": [0.5, 0.5, 2, 1, 1, 1],
    "heals_per_mean_place": [5.5, 5.5, 1, 3, 3, 3],
    "ride_distance_mean_place": [3.5] * 6,
    "ride_distance_per_mean_place": [0] * 6,
    "walk_distance_value": [3000] * 6,
}


def test_flags_and_ratios_at_boundary_values(spark, tmp_path):
    rows = [
        player(
            "a",
            match_type="normal-squad-fpp",
            match_duration=1624,
            kills=4,
            headshot_kills=2,
        ),
        player("b", match_type="crash", match_duration=1625, kills=4),
        player(
            "c", match_type="duo-fpp", boosts=8, damage_dealt=302.0, longest_kill=53.0
        ),
        player("d", match_type=None, boosts=10, damage_dealt=779.0, longest_kill=239.0),
        player(
            "e", match_type="Solo", boosts=11, damage_dealt=500.0, longest_kill=100.0
        ),
    ]
    features_df = row_features(spark, write_input_tables(tmp_path, train_players=rows))
    columns = ("solo", "duo", "squad", "event", "large_map", "crawling", "headshotrate")
    assert collect_by_key(features_df, "player_id", *columns) == {
        "a": (0, 0, 1, 1, 0, 0, 2),
        "b": (0, 0, 0, 1, 1, 0, 0),
        "c": (0, 1, 0, 0, 0, 1, 0),
        "d": (0, 0, 0, 0, 0, 1, 0),
        "e": (0, 0, 0, 0, 0, 0, 0),
    }


def test_exploratory_features_writes_gap_and_correlation_reports(
    spark, small_data, tmp_path
):
    pdf = exploratory_features(spark, small_data, str(tmp_path)).toPandas()
    reports = Folder(spark, str(tmp_path))
    gaps = reports.read_table("group_gaps").toPandas()
    assert gaps[gaps.stage == "after"].row_count.sum() == len(pdf)
    label_corr_df = reports.read_table("correlations").where(f"column_b = '{LABEL}'")
    correlations = collect_by_key(label_corr_df, "column_a", "correlation")
    assert len(correlations) == 8
    assert correlations == pytest.approx(
        {c: pdf[c].corr(pdf[LABEL]) for c in correlations}
    )
