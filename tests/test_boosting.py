"""Test that boosting on binned blocks matches MLlib, is independent of partitioning, and runs few jobs."""

import gc

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD

from placewise.models import boosting
from placewise.models.examples import FEATURES_COL, Examples
from placewise.models.model import Model
from placewise.models.recipes import Recipe
from placewise.schema import ID_COLUMNS, LABEL
from tests.support import collect_by_key, counting_jobs

FEATURES = ["smooth", "steps", "rare", "noise", "constant"]


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    rng, num_rows = np.random.default_rng(7), 3_000
    pdf = pd.DataFrame(
        {name: np.arange(num_rows).astype(str) for name in ID_COLUMNS}
    ).assign(
        smooth=rng.normal(size=num_rows),
        steps=rng.integers(0, 6, num_rows),
        rare=rng.exponential(size=num_rows) * (rng.random(num_rows) < 0.2),
        noise=rng.random(num_rows),
        constant=1.0,
    )
    pdf[LABEL] = np.sin(pdf.smooth) * pdf.steps + pdf.rare + rng.normal(size=num_rows)
    return Examples.prepare(spark.createDataFrame(pdf), FEATURES)


def predictions(scored_df) -> dict:
    return collect_by_key(scored_df, "player_id", "prediction")


@pytest.mark.parametrize(("depth", "bins"), [(0, 32), (4, 8), (10, 32)])
def test_trees_match_mllib(examples, monkeypatch, depth, bins):
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 1_000)
    params = {
        "n_estimators": 3,
        "max_depth": depth,
        "max_bin": bins,
        "min_child_samples": 15,
    }
    recipe = Recipe("boosted", params, scaling=False)
    expected = recipe.estimator(FEATURES_COL, LABEL).fit(examples.rows)
    actual = Model.fit(recipe, examples)
    assert actual.learner.totalNumNodes == expected.totalNumNodes
    assert predictions(actual.predict(examples.rows)) == pytest.approx(
        predictions(expected.transform(examples.rows)), abs=1e-9
    )


def test_subsampled_trees_are_independent_of_partitioning(examples, monkeypatch):
    monkeypatch.setattr(boosting, "EDGE_SAMPLE_ROWS", 500)
    params = {
        "n_estimators": 3,
        "max_depth": 10,
        "subsample": 0.6,
        "colsample_bytree": 0.5,
    }
    recipe = Recipe("boosted", params)
    expected = predictions(Model.fit(recipe, examples).predict(examples.rows))
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 1_000)
    repartitioned = Examples(examples.rows.repartition(5), FEATURES)
    assert (
        predictions(Model.fit(recipe, repartitioned).predict(examples.rows)) == expected
    )


def test_deep_trees_need_fewer_jobs_than_levels(spark, examples, monkeypatch):
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 1_000)
    recipe = Recipe("boosted", {"n_estimators": 4, "max_depth": 17}, scaling=False)
    with counting_jobs(spark) as get_job_count:
        model = Model.fit(recipe, examples)
    assert get_job_count() < sum(tree.depth for tree in model.learner.trees) == 4 * 17


def test_rdds_are_cached_deserialized_to_avoid_decompression(examples, monkeypatch):
    storage_levels, original_persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: storage_levels.append(level) or original_persist(rdd, level),
    )
    Model.fit(Recipe("boosted", {"n_estimators": 2}, scaling=False), examples)
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 3


def test_workers_exclude_loaded_modules_from_gc_between_passes(spark):
    def get_unfrozen_fraction(_) -> float:
        return len(gc.get_objects()) / (len(gc.get_objects()) + gc.get_freeze_count())

    pair_rdd = spark.sparkContext.parallelize([(0, 0), (1, 1)]).partitionBy(2)
    blocks, scores = (
        pair_rdd.map(factory, preservesPartitioning=True)
        for factory in (dict.fromkeys, list)
    )
    assert (
        boosting._with_predictions(blocks, scores).map(get_unfrozen_fraction).max()
        < 0.5
    )


def test_sparse_features_keep_shuffle_size_small(spark, monkeypatch):
    rng = np.random.default_rng(3)
    num_rows = 3_000
    features = [f"rare_{n}" for n in range(60)]
    shape = num_rows, len(features)
    values = rng.integers(1, 30, shape) * (rng.random(shape) < 0.05)
    pdf = pd.DataFrame(values, columns=features).assign(**{LABEL: values[:, 0] / 30})
    pdf = pdf.assign(**dict.fromkeys(ID_COLUMNS, np.arange(num_rows).astype(str)))
    examples = Examples.with_copies(spark.createDataFrame(pdf), features)
    original_partition_by = RDD.partitionBy
    shuffle_sizes = []

    def record_shuffle_size(pair_rdd, *args):
        shuffle_sizes.append(pair_rdd.values().map(len).sum())
        return original_partition_by(pair_rdd, *args)

    monkeypatch.setattr(RDD, "partitionBy", record_shuffle_size)
    Model.fit(Recipe("boosted", {"n_estimators": 1}, scaling=False), examples)
    assert 0 < sum(shuffle_sizes) < values.size / 3
