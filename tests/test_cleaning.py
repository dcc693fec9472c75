"""Test cleaning rules and repairs against hand-computed boundary cases."""

import math

from placewise.plans.cleaning import clean_training_rows, outlier_rows
from placewise.players.cleaning import clean
from placewise.players.repairs import repair_counts
from placewise.sources.folder import Folder
from placewise.sources.literals import create_small_df
from placewise.sources.tables import read_training_players
from tests.support import assert_same_rows, collect_by_key, write_input_tables, player

# Each case: rule number, values that just violate the rule, and an override that just satisfies it.
OUTLIER_BOUNDARY_CASES = [
    (1, {"boosts": 23, "win_place_perc": 0.19}, {"win_place_perc": 0.2}),
    (2, {"win_place_perc": 0.0, "boosts": 5, "heals": 6}, {"heals": 5}),
    (3, {"win_place_perc": 1.0, "walk_distance": 0.0}, {"swim_distance": 0.25}),
    (4, {"kills": 2, "walk_distance": 0.0}, {"kills": 1}),
    (4, {"kills": 2, "walk_distance": 0.0}, {"swim_distance": None}),
    (5, {"weapons_acquired": 31}, {"weapons_acquired": 30}),
    (6, {"weapons_acquired": 0, "win_place_perc": 1.0}, {"win_place_perc": 0.99}),
    (7, {"road_kills": 1}, {"ride_distance": 0.25}),
    (8, {"kills": 1, "damage_dealt": 0.0}, {"kills": 0}),
    (9, {"kills": 16}, {"kills": 15}),
    (9, {"headshot_kills": 8, "kills": None}, {"headshot_kills": 7}),
    (9, {"kill_streaks": 6}, {"kill_streaks": 5}),
    (9, {"longest_kill": 500.25}, {"longest_kill": 500.0}),
    (9, {"longest_kill": 501.0}, {"longest_kill": math.nan}),
    (10, {"dbnos": 7}, {"dbnos": 6}),
    (11, {"revives": 4}, {"revives": 3}),
]

# Inputs: match_type, match_rows, max_place, num_groups. Expected: gap, repaired max_place and num_groups.
REPAIR_CASES = [
    ("solo", 90, 81, 81, 9, 81, 81),
    ("solo", 90, 80, 80, 10, 87, 87),
    ("duo", 91, 41, 41, 4, 41, 41),
    ("duo-fpp", 91, 40, 40, 5, 44, 44),
    ("squad", 96, 37, 31, 7, 37, 31),
    ("squad", 96, 38, 31, 7, 38, 36),
    ("normal-squad-fpp", 96, 45, 32, 8, 20, 20),
    ("squad", 12, 27, 27, 24, -1, -1),
    ("crash", 50, 25, 25, 25, 47, 47),
    ("Squad", 96, 24, 24, 72, 93, 93),
    ("normal-duo-squad", 96, 30, 30, 6, 47, 47),
    ("normal-duo-squad", 96, 32, 32, 8, 20, 20),
    (None, 50, 25, 25, 25, 47, 47),
    ("solo", 50, 25, None, None, 25, None),
]


def test_outlier_rules_at_boundary_values(spark, tmp_path):
    invalid_rows = [
        player(f"bad-{n}", **values)
        for n, (_, values, _) in enumerate(OUTLIER_BOUNDARY_CASES)
    ]
    valid_rows = [
        player(f"ok-{n}", **values | fix)
        for n, (_, values, fix) in enumerate(OUTLIER_BOUNDARY_CASES)
    ]
    outliers_df = outlier_rows(
        spark, write_input_tables(tmp_path, train_players=invalid_rows + valid_rows)
    )
    expected = [
        (f"bad-{n}", rule) for n, (rule, _, _) in enumerate(OUTLIER_BOUNDARY_CASES)
    ]
    assert_same_rows(outliers_df.select("player_id", "rule_no").collect(), expected)


def test_repair_counts(spark):
    input_df = create_small_df(
        spark,
        [(n, *case[:4]) for n, case in enumerate(REPAIR_CASES)],
        "n int, match_type string, match_rows bigint, max_place int, num_groups int",
    )
    actual = collect_by_key(
        repair_counts(input_df), "n", "gap", "max_place", "num_groups"
    )
    assert actual == {n: case[4:] for n, case in enumerate(REPAIR_CASES)}


def test_quarantine_records_rejecting_stage(spark, tmp_path, either_way):
    rows = [
        *[player("copied", match_id="fine", kills=2)] * 3,
        player("ace", match_id="shrunk", kills=2),
        player("bystander", match_id="shrunk"),
        player("cheat", match_id="shrunk", revives=9),
        player("blank", match_id="shrunk", revives=9, heals=None),
    ]
    output_dir = str(tmp_path / "out")
    cleaned_df = clean_training_rows(
        spark, write_input_tables(tmp_path, train_players=rows), output_dir
    )
    assert [row.player_id for row in cleaned_df.collect()] == ["copied"] * 3
    assert collect_by_key(
        Folder(spark, output_dir).read_table("quarantine"), "player_id", "removed_by"
    ) == {
        "ace": "impossible_match",
        "bystander": "impossible_match",
        "cheat": "outlier",
        "blank": "incomplete",
    }


def test_cleaning_is_idempotent(spark, awkward_data):
    cleaned_df = clean(read_training_players(spark, awkward_data))
    assert_same_rows(clean(cleaned_df).collect(), cleaned_df.collect())
