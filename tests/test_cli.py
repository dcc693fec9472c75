"""Test the command-line interface and its Spark session helpers."""

import json
from types import SimpleNamespace

import pandas as pd
import pytest

from placewise.catalog import available_jobs
from placewise.cli import main
from placewise.runtime import get_shared_folder


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in available_jobs())


def test_query_accepts_options_and_saves_result(spark, small_data, tmp_path):
    main(
        ["first_players", small_data, "--count", "3", "--save", str(tmp_path / "first")]
    )
    assert list(pd.read_parquet(tmp_path / "first").ordinal) == [1, 2, 3]


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["match_summary", str(tmp_path)])
    assert (
        "neither train_players.parquet nor train_players.csv" in capsys.readouterr().err
    )


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
