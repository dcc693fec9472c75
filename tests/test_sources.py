"""Tests for input readers and output writers. All file contents are synthetic."""

import math

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import isnull

from placewise.plans.ingest import ingest_player_csv, player_csv_round_trip
from placewise.schema import (
    CSV_LINES_SCHEMA,
    DOUBLE,
    FEED_SCHEMA,
    INT,
    LABEL,
    LABELLED_PLAYERS_SCHEMA,
    PLAYERS_SCHEMA,
    SUBMISSION_SCHEMA,
    SchemaError,
    struct,
)
from placewise.sources.csv_files import read_csv
from placewise.sources.csv_lines import parse_player_lines, split_fields
from placewise.sources.exports import ExportChangedError, ExportStore
from placewise.sources.folder import Folder
from placewise.sources.literals import create_small_df
from placewise.sources.tables import read_table, read_training_players
from tests.support import (
    FEED_START,
    SimulatedJobFailure,
    assert_same_rows,
    collect_by_key,
    write_input_tables,
    make_delivery,
    make_df,
    player,
    stopping_at,
    write_rows,
)

FIELD_SPLIT_CASES = {
    "a,b,": ["a", "b", ""],
    ',"a,b", c ': ["", "a,b", " c "],
    '"say ""hi""","",""""': ['say "hi"', "", '"'],
    'a,"open': None,
    '"' + 'é,""' * 50_000 + '"': ['é,"' * 50_000],
}


def make_export_lines(file_name: str, columns: list[str], *players: dict) -> list[dict]:
    lines = [columns, *([str(row[column]) for column in columns] for row in players)]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": ",".join(fields)}
        for line_no, fields in enumerate(lines, start=1)
    ]


def test_split_fields_handles_quotes_and_empty_fields(spark):
    lines_df = create_small_df(spark, zip(FIELD_SPLIT_CASES), "line string")
    assert (
        collect_by_key(
            lines_df.withColumn("fields", split_fields(lines_df.line)), "line", "fields"
        )
        == FIELD_SPLIT_CASES
    )


def test_parse_player_lines_reports_rejection_reasons(spark):
    lines = make_export_lines(
        "backwards.csv",
        LABELLED_PLAYERS_SCHEMA.names[::-1],
        player("a", kills="3.0", heals="NA"),
        player("b", kills="-2147483648"),
        player("c", kills="2147483648"),
        player("d", assists="x", kills="3.5"),
        player("", walk_distance="1e3"),
        player("NaN"),
        player("g", match_type="a,b"),
    )
    parsed_df = parse_player_lines(make_df(spark, lines, CSV_LINES_SCHEMA))
    assert collect_by_key(parsed_df, "line_no", "reason", "bad_column") == {
        2: (None, None),
        3: (None, None),
        4: ("bad_number", "kills"),
        5: ("bad_number", "kills"),
        6: ("bad_number", "walk_distance"),
        7: ("no_id", None),
        8: ("field_count", None),
    }
    accepted = collect_by_key(
        parsed_df.where(isnull("reason")), "player_id", "kills", "heals"
    )
    assert accepted == {"a": (3, None), "b": (-(2**31), 0)}


def test_ingest_loads_exports_exactly_once_across_failures_and_reruns(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_lines = make_export_lines(
        "train.csv", LABELLED_PLAYERS_SCHEMA.names, player("a"), player("b", kills="?")
    )
    ingest_player_csv(
        spark,
        write_input_tables(tmp_path / "monday", player_csv_lines=initial_lines),
        output_dir,
    )

    all_lines = initial_lines + make_export_lines(
        "score.csv", PLAYERS_SCHEMA.names, player("c")
    )
    updated_data_dir = write_input_tables(
        tmp_path / "tuesday", player_csv_lines=all_lines
    )
    with stopping_at(Folder, "write_table", lambda _, name, df: name == "files"):
        ingest_player_csv(spark, updated_data_dir, output_dir)
    for _ in range(2):
        loaded_df = ingest_player_csv(spark, updated_data_dir, output_dir).select(
            "player_id", LABEL
        )
        assert_same_rows(loaded_df.collect(), [("a", 0.5), ("c", None)])

    store = ExportStore(Folder(spark, output_dir))
    assert LABEL not in store.read("scoring").columns
    quarantined_df = store.read("quarantine").select("file_name", "line_no", "reason")
    assert_same_rows(quarantined_df.collect(), [("train.csv", 3, "bad_number")])


def test_ingest_resumes_appended_export_and_rejects_modified_export(spark, tmp_path):
    def ingest_players(*player_ids: str) -> list[str]:
        lines = make_export_lines(
            "growing.csv", PLAYERS_SCHEMA.names, *map(player, player_ids)
        )
        lines += make_export_lines("steady.csv", PLAYERS_SCHEMA.names, player("z"))
        data_dir = write_input_tables(
            tmp_path / "".join(player_ids), player_csv_lines=lines
        )
        loaded_df = ingest_player_csv(spark, data_dir, str(tmp_path / "out"))
        return sorted(row.player_id for row in loaded_df.collect())

    for player_ids in ("a", "abc", "abcd", "abcd"):
        assert ingest_players(*player_ids) == [*player_ids, "z"]
    for player_ids in ("abXde", "ab", "bacd"):
        with pytest.raises(ExportChangedError, match="loaded: growing.csv$"):
            ingest_players(*player_ids)


def test_ingest_preserves_line_numbers_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    (tmp_path / "player_exports").mkdir()
    for file_name, num_rows in (("long.csv", 400), ("short.csv", 3)):
        lines = make_export_lines(
            file_name,
            PLAYERS_SCHEMA.names,
            *(player(f"{file_name}:{n + 2}") for n in range(num_rows)),
        )
        text = "".join(line["line_text"] + "\r\n" for line in lines)
        (tmp_path / "player_exports" / file_name).write_bytes(text.encode("utf-8-sig"))
    loaded_rows = ingest_player_csv(spark, str(tmp_path)).collect()
    assert len(loaded_rows) == 403
    assert all(row.player_id == f"{row.file_name}:{row.line_no}" for row in loaded_rows)


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        " pad ",
        'a,"b"',
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        '\\"',
        "#1",
        "NaN",
        "null",
    ]
    texts += ["\t", " ", "\n", "컵 🏁", "x" * 100_000, "1e5", "007"]
    texts += ["player_id", "\ufeffmark", "a\0b"]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, 1e7]
    rows = [player(text, match_type=text) for text in texts]
    rows += [player(f"n{number}", damage_dealt=number) for number in numbers]
    incomplete_row = player(
        "gaps", match_type="", group_id=None, kills=None, win_place_perc=math.nan
    )

    data_dir = write_input_tables(tmp_path, train_players=[*rows, incomplete_row])
    output_dir = str(tmp_path / "out")
    expected_df = make_df(
        spark, [*rows, incomplete_row | {"match_type": None, LABEL: None}]
    )
    for actual_df in (
        player_csv_round_trip(spark, data_dir, output_dir),
        read_training_players(spark, output_dir),
    ):
        assert sorted(map(repr, actual_df.collect())) == sorted(
            map(repr, expected_df.collect())
        )


def test_csv_is_splittable_unless_it_has_quoted_line_breaks(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 256)
    path = tmp_path / "submission_template.csv"
    path.write_bytes(b"Id,winPlacePerc\r\n" + b'"a ""b""",0.5\r\n' * 100)
    assert (
        read_table(spark, str(tmp_path), "submission_template").rdd.getNumPartitions()
        > 1
    )
    path.write_bytes(path.read_bytes() + b'"two\r\nlines",1\r\n')
    template_df = read_table(spark, str(tmp_path), "submission_template")
    assert collect_by_key(template_df, "player_id", LABEL) == {
        'a "b"': 0.5,
        "two\r\nlines": 1,
    }


def test_read_table_maps_game_csv_headers_to_schema_columns(spark, tmp_path):
    (tmp_path / "submission_template.csv").write_bytes(
        b"winPlacePerc,note,Id\r\n0.5,x,00e1\r\n"
    )
    template_df = read_table(spark, str(tmp_path), "submission_template")
    assert template_df.first().asDict() == {"player_id": "00e1", LABEL: 0.5}


def test_read_csv_parses_common_numeric_formats_and_null_markers(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    schema = struct(kills=INT, damage=DOUBLE)
    path.write_text("kills,damage\n3.0,1e2\nNA,null\nnan,\n")
    actual_rows = read_csv(spark, str(path), schema).collect()
    assert_same_rows(actual_rows, [(3, 100.0), (None, None), (None, None)])
    path.write_text("kills,damage\n3.5,1\n")
    with pytest.raises(SparkRuntimeException, match="kills is no int: 3.5"):
        read_csv(spark, str(path), schema).collect()


def test_types_are_inferred_without_a_declared_schema(spark, tmp_path):
    (tmp_path / "league_standings.csv").write_text("club,gf,share\nRovers,45,0.5\n")
    league_df = read_table(spark, str(tmp_path), "league_standings")
    assert league_df.dtypes == [("club", "string"), ("gf", "int"), ("share", "double")]


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "b.csv").write_text("player_id,place\na,0.5\n")
    with pytest.raises(SchemaError, match="win_place_perc"):
        read_csv(spark, str(tmp_path), SUBMISSION_SCHEMA)
    (tmp_path / "a.csv").write_text("player_id,win_place_perc\n" + "a,0.5\n" * 9)
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), SUBMISSION_SCHEMA).collect()


def test_read_raises_on_missing_table_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_training_players(spark, str(tmp_path))
    write_rows(tmp_path / "train_players.parquet", [player("a")], PLAYERS_SCHEMA)
    with pytest.raises(
        SchemaError, match="win_place_perc should be double but is absent"
    ):
        read_training_players(spark, str(tmp_path))


def test_ltz_timestamps_are_read_as_utc(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "UTC")
    feed_df = make_df(spark, [make_delivery(1, "a")], FEED_SCHEMA)
    ltz_df = feed_df.withColumn("ended_at", feed_df.ended_at.cast("timestamp_ltz"))
    ltz_df.write.parquet(str(tmp_path / "player_feed.parquet"))
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    assert (
        read_table(spark, str(tmp_path), "player_feed").first().ended_at == FEED_START
    )


def test_failed_write_preserves_existing_table(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_table("numbers", spark.range(3))
    with pytest.raises(SimulatedJobFailure), folder.publishing(
        "numbers"
    ) as staging_folder:
        spark.range(9).write.parquet(staging_folder.path)
        raise SimulatedJobFailure
    assert folder.read_table("numbers").count() == 3
    assert folder.stage("numbers", lambda: spark.range(9)).count() == 3
    assert folder.write_table("numbers", spark.range(5)).count() == 5
    assert folder.names() == ["numbers"]
