"""Streaming jobs that incrementally update stored tables as deliveries arrive.

Each job returns its table once it has caught up with the feed. Rerunning it with the same
``output_dir`` resumes from the checkpoint, so every delivery is processed exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from placewise.functions.missing import any_missing, known
from placewise.functions.scalars import any_of, first_matching_rule_name
from placewise.models.examples import Examples
from placewise.models.model import Model
from placewise.models.recipes import UNSCALED_BOOSTING
from placewise.operators.missing import fill_with_zero, nullify_non_finite
from placewise.players.cleaning import clean, outlier_rules, row_rejection_reason
from placewise.players.deliveries import RECENCY_COLUMNS, get_latest_deliveries
from placewise.players.ratings import contradiction_checks
from placewise.runtime import checkpoint
from placewise.schema import LABEL, LABELLED_PLAYERS_SCHEMA, MEASURES
from placewise.sources.folder import Folder
from placewise.sources.keyed_table import KeyedTable, refresh_groups
from placewise.sources.tables import read_training_players
from placewise.streaming.feed import (
    TriggerConfig,
    build_append_writer,
    deduplicate_deliveries,
    read_feed,
    build_upsert_writer,
)

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def stream_screen_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate each incoming delivery and append it to ``accepted`` or ``quarantine``."""
    folder = Folder.for_job(spark, "stream_screen_deliveries", output_dir)
    verdict = col("verdict")
    validated = (
        read_feed(spark, data_dir, pace)
        .withColumn("verdict", coalesce(row_rejection_reason(), lit("accepted")))
        .withColumn(
            "first_rule",
            when(verdict == "outlier", first_matching_rule_name(outlier_rules())),
        )
    )
    routes = {"accepted": verdict == "accepted", "quarantine": verdict != "accepted"}
    pace.run(
        *(
            build_append_writer(
                deduplicate_deliveries(validated.where(condition)), folder, name
            )
            for name, condition in routes.items()
        )
    )
    accepted, quarantined = (
        folder.read_table(name, validated.schema) for name in routes
    )
    return accepted.union(quarantined).select(
        "delivery_id", "player_id", "verdict", "first_rule"
    )


def stream_latest_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each player's latest record and version count into a stored table.

    The streaming state holds only delivery ids. Each batch is merged with its players' stored rows.
    """
    folder = Folder.for_job(spark, "stream_latest_players", output_dir)
    feed = read_feed(spark, data_dir, pace).select(
        *LABELLED_PLAYERS_SCHEMA.names, *RECENCY_COLUMNS
    )
    deliveries = deduplicate_deliveries(feed).withColumn(
        "versions", lit(1).cast("long")
    )
    players_table = KeyedTable(folder / "players", deliveries.schema, ["player_id"])

    def get_latest_with_version_count(df: DataFrame) -> DataFrame:
        latest = get_latest_deliveries(df, total=F.sum("versions"))
        return latest.withColumn("versions", col("total")).select(*df.columns)

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        if players_table.version() is None:
            return get_latest_with_version_count(batch_df)
        updates = checkpoint(get_latest_with_version_count(batch_df))
        return get_latest_with_version_count(
            updates.unionByName(players_table.read(among=updates.select("player_id")))
        )

    pace.run(build_upsert_writer(deliveries, players_table, merge_batch))
    return players_table.read().drop("received_at")


def stream_match_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each match's player count, kills and plausibility flag as corrections arrive.

    A correction can lower a maximum or move a player to another match, which a running aggregate
    cannot retract. Player rows are therefore stored too, and each batch recomputes affected matches.
    """
    folder = Folder.for_job(spark, "stream_match_summary", output_dir)
    input_columns = ["match_id", "kills", LABEL]
    feed = read_feed(spark, data_dir, pace).select(
        "player_id", *RECENCY_COLUMNS, *input_columns
    )
    latest = get_latest_deliveries(feed).drop(*RECENCY_COLUMNS)
    match_index = {"match_id": input_columns}
    players_table = KeyedTable(
        folder / "players", latest.schema, ["player_id"], indexes=match_index
    )
    matches_table = KeyedTable(
        folder / "matches", _summarise_matches(latest).schema, ["match_id"]
    )

    def refresh_matches() -> None:
        refresh_groups(
            players_table, matches_table, "match_id", input_columns, _summarise_matches
        )

    pace.run(build_upsert_writer(latest, players_table, then=refresh_matches))
    return matches_table.read()


def _summarise_matches(players: DataFrame) -> DataFrame:
    return (
        players.where(isnotnull("match_id"))
        .groupBy("match_id")
        .agg(
            count("*").alias("players"),
            count(known(LABEL)).alias("placed_players"),
            F.max("kills").alias("max_kills"),
            F.sum("kills").alias("total_kills"),
            (count("*") > F.max("kills")).eqNullSafe(True).alias("plausible"),
        )
    )


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count late, incomplete and contradictory deliveries by match end date."""
    folder = Folder.for_job(spark, "stream_daily_quality", output_dir)
    quality_flags = {
        "late": col("received_at") > col("ended_at") + expr(LATENESS_THRESHOLD),
        "incomplete": any_missing(LABELLED_PLAYERS_SCHEMA),
        "contradictory": any_of(contradiction_checks().values()),
    }
    flagged = (
        read_feed(spark, data_dir, pace)
        .where(isnotnull("ended_at"))
        .withColumns({"play_date": col("ended_at").cast("date"), **quality_flags})
    )
    daily_counts = (
        deduplicate_deliveries(
            flagged.select("delivery_id", "play_date", *quality_flags)
        )
        .groupBy("play_date")
        .agg(
            count("*").alias("deliveries"),
            *(count_if(flag).alias(f"{flag}_deliveries") for flag in quality_flags),
        )
    )
    daily_table = KeyedTable(folder / "days", daily_counts.schema, ["play_date"])
    pace.run(build_upsert_writer(daily_counts, daily_table))
    return daily_table.read()


def stream_score_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Predict the placement for each incoming delivery from its raw measures.

    The first run fits and saves the model. Later runs reuse it to keep predictions comparable.
    """
    folder = Folder.for_job(spark, "stream_score_players", output_dir)
    if (model := Model.load(folder)) is None:
        examples = Examples.with_copies(
            clean(read_training_players(spark, data_dir)), MEASURES
        )
        model = Model.fit(UNSCALED_BOOSTING, examples)
        model.save(folder)
    passthrough_columns = ["delivery_id", "player_id", LABEL]
    deliveries = deduplicate_deliveries(
        read_feed(spark, data_dir, pace).select(*passthrough_columns, *MEASURES)
    )
    imputed = fill_with_zero(nullify_non_finite(deliveries), MEASURES)
    predictions = model.predict(imputed).select(*passthrough_columns, "prediction")
    pace.run(build_append_writer(predictions, folder, "predictions"))
    return folder.read_table("predictions", predictions.schema)
