"""Test that upserts and incremental refreshes match a full recomputation across failures and reruns."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placewise.operators import skew
from placewise.operators.copies import split_by_key_uniqueness
from placewise.plans import updates_sql
from placewise.plans.updates import merge_feed_into_players, refresh_team_ranks
from placewise.schema import INT, TEXT, struct
from placewise.sources.folder import Folder
from placewise.sources.keyed_table import KeyedTable
from placewise.sources.literals import create_small_df
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    write_input_tables,
    make_delivery,
    get_file_mtimes,
    player,
    stopping_at,
)


def test_keyed_table_versions_deletes_and_snapshots(spark, tmp_path):
    def make_kv_df(**values):
        return create_small_df(spark, values.items(), "k string, v int")

    folder = Folder(spark, str(tmp_path))
    table = KeyedTable(folder, struct(k=TEXT, v=INT), ["k"], changes_per_snapshot=3)
    assert table.version() is None and table.read().isEmpty()
    table.create(make_kv_df(a=1, b=1), version=7)
    table.upsert(make_kv_df(b=2, c=2), 8)
    table.upsert(make_kv_df(c=None), 9, replacing=make_kv_df(a=0, c=0))
    table.upsert(make_kv_df(d=4), 10)
    table.upsert(make_kv_df(a=5), 11)

    assert (folder / "snapshots").names() == ["10", "7"]
    assert collect_by_key(table.read(), "k", "v") == {"a": 5, "b": 2, "c": None, "d": 4}
    assert collect_by_key(table.read(9), "k", "v") == {"b": 2, "c": None}
    assert {row.k for row in table.changes(after=8, until=10).collect()} == {
        "a",
        "c",
        "d",
    }
    with pytest.raises(ValueError, match="already at version 11"):
        table.upsert(make_kv_df(a=6), 11)


def test_snapshot_rewrites_only_changed_buckets(spark, tmp_path):
    def make_kv_df(*rows):
        return create_small_df(spark, rows, "k int, v int")

    def get_parquet_uris(*folders) -> set[str]:
        return {
            path.as_uri()
            for folder in folders
            for path in Path(folder).rglob("*.parquet")
        }

    folder = Folder(spark, str(tmp_path))
    table = KeyedTable(folder, struct(k=INT, v=INT), ["k"], 1, indexes={"v": []})
    table.create(make_kv_df(*((k, k % 50) for k in range(200))))
    table.upsert(make_kv_df((3, 8)), 1)
    assert [
        len(get_parquet_uris(tmp_path / f"snapshots/{version}/k")) for version in (0, 1)
    ] == [8, 1]
    assert len(get_parquet_uris(tmp_path / "snapshots/1/v")) <= 2
    assert collect_by_key(table.read(), "k", "v") == {k: k % 50 for k in range(200)} | {
        3: 8
    }
    index_lookup_df = table.read(among=make_kv_df((0, 3), (0, 8)).select("v"))
    assert sorted(row.k for row in index_lookup_df.collect()) == [
        3,
        8,
        53,
        58,
        103,
        108,
        153,
        158,
    ]

    assert table.expirable(0) == []
    stale_files = get_parquet_uris(*table.expirable(1))
    assert len(stale_files) == len(
        get_parquet_uris(tmp_path / "snapshots/1", tmp_path / "changes/1")
    )
    assert not stale_files & {*table.read().inputFiles(), *index_lookup_df.inputFiles()}


def test_single_match_refresh_prunes_input_files(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 24)
    training_rows = [player(f"p{n}", match_id=f"m{n // 3}") for n in range(600)]
    output_dir = str(tmp_path / "out")
    refresh_team_ranks(
        spark,
        write_input_tables(tmp_path, train_players=training_rows, player_feed=[]),
        output_dir,
    )
    mtimes_before = get_file_mtimes(output_dir)
    files_read = set()
    original_stored = KeyedTable._stored

    def record_input_files(*args):
        df = original_stored(*args)
        files_read.update(df.inputFiles())
        return df

    feed_rows = [
        make_delivery(n, f"p{n}", match_id="m0", damage_dealt=99.0) for n in range(2)
    ]
    data_dir = write_input_tables(tmp_path, player_feed=feed_rows)
    monkeypatch.setattr(KeyedTable, "_stored", record_input_files)
    ranks_df = refresh_team_ranks(spark, data_dir, output_dir)
    player_files = list(Path(output_dir, "players/snapshots").rglob("*.parquet"))
    assert (
        len([uri for uri in files_read if "/players/" in uri])
        <= 3
        < 40
        < len(player_files)
    )
    assert mtimes_before.items() <= get_file_mtimes(output_dir).items()
    assert_matches_sql(ranks_df, updates_sql.REFRESH_TEAM_RANKS, data_dir)


def test_merge_is_idempotent_and_independent_of_batching(spark, awkward_data, tmp_path):
    training_rows, feed_rows = (
        pq.read_table(f"{awkward_data}/{name}.parquet").to_pylist()
        for name in ("train_players", "player_feed")
    )
    output_dir = tmp_path / "out"
    for n, batch in enumerate([feed_rows[200:], feed_rows[:120], feed_rows[100:220]]):
        data_dir = write_input_tables(
            tmp_path / f"batch-{n}", train_players=training_rows, player_feed=batch
        )
        merged_df = merge_feed_into_players(spark, data_dir, str(output_dir))
    assert_matches_sql(merged_df, updates_sql.MERGE_FEED_INTO_PLAYERS, awkward_data)

    mtimes_before = get_file_mtimes(output_dir)
    merge_feed_into_players(spark, awkward_data, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


def test_refresh_matches_sql_above_broadcast_threshold(
    spark, awkward_data, hot_above, monkeypatch
):
    hot_above(20)
    monkeypatch.setattr(skew, "MAX_BROADCAST_CELLS", 0)
    ranks_df = refresh_team_ranks(spark, awkward_data)
    assert_matches_sql(ranks_df, updates_sql.REFRESH_TEAM_RANKS, awkward_data)


def test_refresh_recomputes_only_affected_matches_after_failure(spark, tmp_path):
    training_rows = [
        player("mover", match_id="left", damage_dealt=90.0),
        player("stayer", match_id="left"),
        player("host", match_id="joined"),
        player("idle", match_id="untouched"),
    ]
    feed_rows = [
        make_delivery(
            1, "mover", match_id="joined", group_id="team-new", damage_dealt=90.0
        )
    ]
    data_dir = write_input_tables(
        tmp_path, train_players=training_rows, player_feed=feed_rows
    )
    output_dir = tmp_path / "out"

    with stopping_at(
        KeyedTable, "upsert", lambda table, *_: "team_ranks" in table.folder.path
    ):
        refresh_team_ranks(spark, data_dir, str(output_dir))
    ranks_df = refresh_team_ranks(spark, data_dir, str(output_dir))
    assert collect_by_key(
        ranks_df, "group_id", "match_id", "damage_mean_place", "refreshed"
    ) == {
        "team-stayer": ("left", 1, True),
        "team-new": ("joined", 1, True),
        "team-host": ("joined", 2, True),
        "team-idle": ("untouched", 1, False),
    }
    written_match_ids = pq.read_table(output_dir / "team_ranks/changes/1")[
        "match_id"
    ].to_pylist()
    assert set(written_match_ids) == {"left", "joined"}

    mtimes_before = get_file_mtimes(output_dir)
    refresh_team_ranks(spark, data_dir, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


def test_split_by_key_uniqueness_isolates_duplicate_keys_when_broadcastable(
    spark, monkeypatch
):
    def collect_split_values() -> list[list[int]]:
        df = create_small_df(
            spark, zip(["a", "b", "b", None, None], range(5)), "k string, v int"
        )
        return [
            sorted(row.v for row in split_df.collect())
            for split_df in split_by_key_uniqueness(df, ["k"])
        ]

    assert collect_split_values() == [[0], [1, 2, 3, 4]]
    monkeypatch.setattr(skew, "MAX_BROADCAST_CELLS", 0)
    assert collect_split_values() == [[], [0, 1, 2, 3, 4]]
