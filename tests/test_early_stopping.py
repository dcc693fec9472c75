"""Tests for early stopping, which bins rows once and reports the errors of the selected model."""

import pytest
from pyspark.sql.functions import col, lit, rand

from placewise.models import boosting
from placewise.models.examples import Examples
from placewise.models.recipes import ABSOLUTE_LOSS_BOOSTING
from placewise.schema import ID_COLUMNS, LABEL
from tests.support import counting_jobs


def test_additional_tree_runs_one_job_per_level(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 1_000)
    id_cols = (col("id").cast("string").alias(name) for name in ID_COLUMNS)
    df = spark.range(2_000).select(*id_cols, rand(1).alias("x"), rand(100).alias(LABEL))
    booster = ABSOLUTE_LOSS_BOOSTING.with_params(max_depth=3).estimator(
        "features", LABEL
    )
    rounds = boosting.boost(booster, Examples.prepare(df, ["x"]), None, lit(True))
    next(rounds)
    with counting_jobs(spark) as get_job_count:
        second_round = next(rounds)
    rounds.close()
    assert (
        get_job_count() == int(second_round.nodes["number"][-1]).bit_length() - 1 == 3
    )
