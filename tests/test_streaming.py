"""Test that streaming results match batch results across micro-batches, failures and restarts."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from placewise.catalog import get_equivalent_sql
from placewise.schema import FEED_SCHEMA, LABEL, MEASURES
from placewise.sources.folder import Folder
from placewise.sources.keyed_table import KeyedTable
from placewise.streaming import jobs
from placewise.streaming.feed import (
    TriggerConfig,
    build_append_writer,
    deduplicate_deliveries,
    read_feed,
)
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    make_delivery,
    get_file_mtimes,
    read_as_pandas,
    stopping_at,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("few_trees")

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def append_feed_file(data_dir: Path, rows: list[dict]) -> None:
    feed_dir = data_dir / "player_feed.parquet"
    write_rows(
        feed_dir / f"part-{len(get_file_mtimes(feed_dir))}.parquet", rows, FEED_SCHEMA
    )


def delete_last_commits(output_dir: Path) -> None:
    """Simulate a failure after a batch is written but before it is committed to the checkpoint."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_screen_deliveries,
        jobs.stream_latest_players,
        jobs.stream_match_summary,
        jobs.stream_daily_quality,
    ],
)
def test_stream_matches_sql_with_out_of_order_and_replayed_batches(
    spark, awkward_data, tmp_path, job
):
    feed_rows = pq.read_table(f"{awkward_data}/player_feed.parquet").to_pylist()
    random.Random(2).shuffle(feed_rows)
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    append_feed_file(data_dir, feed_rows[:100])
    append_feed_file(data_dir, feed_rows[100:200])
    job(spark, str(data_dir), str(output_dir), ONE_FILE_PER_BATCH)

    delete_last_commits(output_dir)
    append_feed_file(data_dir, feed_rows[200:] + feed_rows[:50])
    result_df = job(spark, str(data_dir), str(output_dir), ONE_FILE_PER_BATCH)
    assert_matches_sql(result_df, get_equivalent_sql(job), awkward_data)


def test_most_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    append_feed_file(
        tmp_path, [make_delivery(1, "echo")] * 30_000 + [make_delivery(2, "other")]
    )
    stream_df = deduplicate_deliveries(read_feed(spark, str(tmp_path), TriggerConfig()))
    writer = build_append_writer(stream_df, Folder(spark, str(tmp_path)), "out")
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    state_metrics = query.recentProgress[0].stateOperators[0]
    assert (
        state_metrics.numRowsTotal == 2
        and state_metrics.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_latest_players_counts_late_versions_with_only_deduplication_state(
    spark, tmp_path
):
    append_feed_file(
        tmp_path,
        [make_delivery(5, "a", 10, kills=5), make_delivery(6, "b", 10, kills=6)],
    )
    jobs.stream_latest_players(spark, str(tmp_path), str(tmp_path / "out"))
    late_delivery = make_delivery(9, "a", 5, kills=9)
    duplicate_delivery = make_delivery(5, "a", 10, kills=5)
    append_feed_file(
        tmp_path,
        [
            late_delivery,
            duplicate_delivery,
            make_delivery(7, "b", 10, kills=None),
            make_delivery(1, "c"),
        ],
    )
    players_df = jobs.stream_latest_players(spark, str(tmp_path), str(tmp_path / "out"))
    actual = collect_by_key(players_df, "player_id", "delivery_id", "kills", "versions")
    assert actual == {"a": (5, 5, 2), "b": (7, None, 2), "c": (1, 0, 1)}
    state_metadata_df = spark.read.format("state-metadata").load(
        str(tmp_path / "out/players/progress")
    )
    assert [row.operatorName for row in state_metadata_df.collect()] == ["dedupe"]


def test_corrections_lower_maxima_and_remove_empty_matches(spark, tmp_path):
    def run_match_summary():
        return jobs.stream_match_summary(spark, str(tmp_path), str(tmp_path / "out"))

    append_feed_file(
        tmp_path,
        [
            make_delivery(5, "a", 10, kills=9),
            make_delivery(6, "b", 10, match_id="wrong"),
        ],
    )
    assert collect_by_key(run_match_summary(), "match_id", "plausible") == {
        "match": False,
        "wrong": True,
    }

    stale_delivery = make_delivery(9, "a", minute=5, kills=30)
    append_feed_file(
        tmp_path,
        [make_delivery(7, "a", 10, kills=1), make_delivery(1, "b", 20), stale_delivery],
    )
    with stopping_at(
        KeyedTable,
        "upsert",
        lambda table, *_: table.keys == ["match_id"],
        StreamingQueryException,
    ):
        run_match_summary()
    actual = collect_by_key(
        run_match_summary(), "match_id", "players", "max_kills", "plausible"
    )
    assert actual == {"match": (2, 1, True)}


def test_scoring_is_exactly_once_and_reuses_saved_model(spark, medium_data, tmp_path):
    feed_rows = pq.read_table(f"{medium_data}/player_feed.parquet").to_pylist()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    append_feed_file(data_dir, feed_rows[:2000])
    (data_dir / "train_players.parquet").symlink_to(
        f"{medium_data}/train_players.parquet"
    )
    jobs.stream_score_players(spark, str(data_dir), str(output_dir))
    model_mtimes = get_file_mtimes(output_dir / "model")

    delete_last_commits(output_dir)
    append_feed_file(data_dir, feed_rows[1500:])
    scored_pdf = jobs.stream_score_players(
        spark, str(data_dir), str(output_dir)
    ).toPandas()
    assert get_file_mtimes(output_dir / "model") == model_mtimes

    deliveries_pdf = read_as_pandas(medium_data, "player_feed")
    training_pdf = read_as_pandas(medium_data)
    assert sorted(scored_pdf.delivery_id) == sorted(set(deliveries_pdf.delivery_id))
    assert np.isfinite(scored_pdf.prediction).all()
    scored_features_pdf = scored_pdf.merge(
        deliveries_pdf[["delivery_id", *MEASURES]].fillna(0)
    )
    assert (scored_features_pdf.groupby(list(MEASURES)).prediction.nunique() == 1).all()
    holdout_pdf = scored_pdf[
        ~scored_pdf.player_id.isin(training_pdf.player_id)
    ].dropna()
    baseline_mae = (holdout_pdf[LABEL] - training_pdf[LABEL].median()).abs().mean()
    assert (
        holdout_pdf[LABEL] - holdout_pdf.prediction
    ).abs().mean() <= 0.6 * baseline_mae


def test_state_store_defaults_to_rocksdb_unless_configured(spark, small_data):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(config_key, "my.Provider")
    for session in (default_session, custom_session):
        read_feed(session, small_data, TriggerConfig())
    assert (
        "RocksDB" in default_session.conf.get(config_key)
        and custom_session.conf.get(config_key) == "my.Provider"
    )
