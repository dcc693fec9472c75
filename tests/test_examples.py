"""Examples are stored as columns and deduplicated without shuffling the unique rows."""

import pytest
from pyspark.ml.feature import MinMaxScaler

from placewise.models.examples import FEATURES_COL, Examples, HoldOut
from placewise.models.model import fit_scaler
from placewise.operators import skew
from tests.support import collect_by_key, make_df, get_physical_plan, player


@pytest.mark.parametrize("broadcast_cells", [0, 100])
def test_prepare_counts_duplicates_on_stored_columns(
    spark, monkeypatch, broadcast_cells
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_CELLS", broadcast_cells)
    df = make_df(
        spark, [player("once", kills=1)] + [player("thrice", match_id=None)] * 3
    )
    features = ["kills", "walk_distance"]
    assert "Exchange" not in get_physical_plan(
        Examples.assemble(df, features, HoldOut())
    )
    prepared_df = Examples.prepare(df, features, keep=["kills"]).rows
    assert (
        prepared_df.inputFiles()
        and "Exchange hashpartitioning" not in get_physical_plan(prepared_df)
    )
    assert prepared_df.count() == 2
    assert collect_by_key(prepared_df, "player_id", "copies", "kills") == {
        "once": (1, 1),
        "thrice": (3, 0),
    }
    assert list(collect_by_key(prepared_df, "player_id", FEATURES_COL)["once"]) == [
        1,
        500,
    ]


@pytest.mark.parametrize("store", [Examples.prepare, Examples.with_copies])
def test_examples_are_stored_as_zstd_parquet(spark, store):
    df = store(make_df(spark, [player("once")]), ["kills"]).rows
    assert any(path.endswith(".zstd.parquet") for path in df.inputFiles())


def test_fit_scaler_matches_mllib_on_columns_or_vectors(spark):
    players = [
        player("low", kills=-3, walk_distance=float("nan"), heals=None),
        player("middle", kills=None, walk_distance=7.5, heals=None),
        player("high", kills=0, walk_distance=9.0, heals=None),
    ]
    examples = Examples.with_copies(
        make_df(spark, players), ["kills", "walk_distance", "heals"]
    )
    expected = MinMaxScaler(inputCol=FEATURES_COL).fit(examples.rows)
    for df in (examples.rows.drop(FEATURES_COL), examples.rows.select(FEATURES_COL)):
        actual = fit_scaler(Examples(df, examples.features))
        assert actual.originalMin == expected.originalMin
        assert actual.originalMax == expected.originalMax


def test_assemble_sets_huge_method_limit_only_when_unset(spark, configure):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    df = make_df(spark, [player("once")])
    configure(conf_key, "20000")
    Examples.assemble(df, ["kills"], HoldOut())
    assert spark.conf.get(conf_key) == "20000"
    spark.conf.unset(conf_key)
    Examples.assemble(df, ["kills"], HoldOut())
    assert spark.conf.get(conf_key) == "8000"
