"""Samples and splits are exact in size, uniform, and deterministic for a given seed."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from placewise.operators import sampling, skew
from placewise.operators.sampling import (
    Lottery,
    assign_balanced_folds,
    sample_groups,
    sample_rows,
)
from placewise.plans import sampling as plans
from placewise.schema import LABEL, MEASURES
from placewise.sources.folder import Folder
from placewise.sources.tables import read_training_players
from tests.support import collect_by_key, read_as_pandas


def row_frequencies(df) -> Counter:
    return Counter(map(repr, df.collect()))


@pytest.mark.parametrize("count", [0, 1, 12_345, 30_000])
def test_hash_sampling_matches_full_sort_and_limit(spark, monkeypatch, count):
    monkeypatch.setattr(sampling, "MAX_SORTED_TICKETS", 2)
    df = spark.range(30_000)
    sample = df.where(Lottery(df, seed=7).among_first(count))
    assert row_frequencies(sample) == row_frequencies(
        df.orderBy(xxhash64(lit(7), "id")).limit(count)
    )


def test_sample_rows_rejects_size_above_row_count(spark):
    with pytest.raises(ValueError, match="cannot draw 4 of 3"):
        sample_rows(spark.range(3), "id", 4, seed=1)


def test_duplicate_rows_are_sampled_independently(
    spark, awkward_data, monkeypatch, hot_above
):
    players = read_training_players(spark, awkward_data)
    sample = plans.exact_row_sample(spark, awkward_data)
    assert sample.count() == players.count() // 2
    assert not row_frequencies(sample) - row_frequencies(players)
    assert 20 <= sample.where("match_id = 'copied'").count() <= 50

    hot_above(10)
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 8)
    monkeypatch.setattr(skew, "MAX_BROADCAST_CELLS", 0)
    repartitioned_df = players.repartition(5, "kills")
    assert row_frequencies(
        sample_rows(repartitioned_df, "player_id", sample.count(), seed=42)
    ) == row_frequencies(sample)
    assert row_frequencies(
        sample_rows(repartitioned_df, "player_id", sample.count(), seed=43)
    ) != row_frequencies(sample)


def test_row_sample_is_proportional_across_matches_and_modes(spark, medium_data):
    players = read_as_pandas(medium_data)
    sample = plans.exact_row_sample(spark, medium_data).toPandas()
    for column in ("match_id", "match_type"):
        expected = players[column].value_counts() * len(sample) / len(players)
        observed = sample[column].value_counts().reindex(expected.index, fill_value=0)
        assert ((observed - expected).abs() <= 6 * expected**0.5)[expected >= 30].all()


def test_match_sample_keeps_all_rows_of_sampled_matches(spark, medium_data):
    players = read_training_players(spark, medium_data)
    sample = plans.whole_match_sample(spark, medium_data)
    sampled_ids = {row.match_id for row in sample.collect()}
    assert len(sampled_ids) == math.ceil(
        read_as_pandas(medium_data).match_id.nunique() / 10
    )
    assert row_frequencies(sample) == row_frequencies(
        players.where(players.match_id.isin(sampled_ids))
    )
    assert row_frequencies(
        sample_groups(players.repartition(3), "match_id", 0.1, seed=42)
    ) == row_frequencies(sample)
    assert row_frequencies(
        sample_groups(players, "match_id", 0.1, seed=1)
    ) != row_frequencies(sample)


def test_sample_groups_returns_exact_fraction(spark):
    assert sample_groups(spark.range(30), "id", 0.1, seed=0).count() == 3


def test_row_split_writes_train_and_validation_sets(spark, awkward_data, tmp_path):
    players = (
        read_as_pandas(awkward_data).dropna().drop_duplicates().set_index("player_id")
    )
    split = plans.validation_split_by_row(spark, awkward_data, str(tmp_path)).toPandas()
    validation = split[split.split == "validation"]
    assert sorted(split.player_id) == sorted(players.index)
    assert len(validation) == math.ceil(len(players) / 10)
    tolerance = 5 * players[LABEL].std() / len(validation) ** 0.5
    assert validation[LABEL].mean() == pytest.approx(
        players[LABEL].mean(), abs=tolerance
    )

    output_dir = Folder(spark, str(tmp_path))
    assert output_dir.read_report("shapes")["validation"] == {
        "rows": len(validation),
        "features": 24,
    }
    for player_id, vector in collect_by_key(
        output_dir.read_table("validation"), "player_id", "features"
    ).items():
        assert list(vector.toArray()) == list(players.loc[player_id, list(MEASURES)])


def test_match_split_keeps_each_match_in_one_split(spark, awkward_data):
    players = read_as_pandas(awkward_data).dropna(subset="match_id")
    split = plans.validation_split_by_match(spark, awkward_data).toPandas()
    assert sorted(split.player_id) == sorted(set(players.player_id))
    assert (split.groupby("match_id").split.nunique() == 1).all()
    num_validation_matches = split[split.split == "validation"].match_id.nunique()
    assert num_validation_matches == math.ceil(players.match_id.nunique() / 10)


@pytest.mark.parametrize("keys", [3, 23])
def test_fold_sizes_differ_by_at_most_one_key(spark, keys):
    df = spark.range(200).select((col("id") % keys).alias("key"))
    assignments = assign_balanced_folds(df, "key", folds=5, seed=1).distinct().collect()
    sizes = [sum(row.fold == fold for row in assignments) for fold in range(5)]
    assert sum(sizes) == len(assignments) == keys
    assert max(sizes) - min(sizes) <= 1
