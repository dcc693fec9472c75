"""Test source mixing against hand-computed targets and verify the output word counts."""

from collections import Counter

import pytest

from placewise.llm import queries
from placewise.llm.mixing import mix_sources, plan_mix
from placewise.sources.literals import create_small_df
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_by_key


def make_weights_df(spark, weights: dict):
    return create_small_df(spark, weights.items(), "source string, weight double")


def test_redistributes_excess_budget_from_capped_sources(spark):
    sources = (
        ["tiny"] + ["small"] * 10 + [None] * 44 + ["large"] * 44 + ["unwanted", "blank"]
    )
    texts = [generate_text(n, 10) for n in range(100)] + [None]
    weights = {"tiny": 3, "small": 3, None: 1, "large": 3, "blank": 1}
    plan_df = plan_mix(
        documents(spark, texts, source=sources), make_weights_df(spark, weights)
    )
    by_source = plan_df.toPandas().fillna({"source": "null"}).groupby("source")
    targets = {
        "tiny": 30,
        "small": 300,
        "null": 167.5,
        "large": 502.5,
        "unwanted": 0,
        "blank": 0,
    }
    assert dict(by_source.target.first()) == pytest.approx(targets)
    assert dict(by_source.taken.sum()) == pytest.approx(targets, abs=0.5)
    assert set(by_source.get_group("large").taken) == {10, 13, 20}


def test_unreachable_budget_is_capped_at_max_epochs(spark):
    docs = documents(spark, ["a b", "c"], source=["one", "two"])
    plan_df = plan_mix(
        docs, make_weights_df(spark, {"one": 1, "two": 5}), budget=99, max_epochs=2
    )
    assert collect_by_key(plan_df, "doc_id", "target", "taken") == {
        0: (4, 4),
        1: (2, 2),
    }


def test_output_word_counts_match_plan(spark, no_broadcasts):
    texts = EDGE_CASE_TEXTS + [f" {generate_text(n, 5 + n)}\n" for n in range(90)]
    sources = [("a", "b", "", None)[n % 4] for n in range(len(texts))]
    docs = with_clashing_columns(documents(spark, texts, source=sources))
    weights = queries.assign_cyclic_weights(docs)
    assert dict(weights.collect()) == {"": 1, "a": 2, "b": 3, None: 1}

    mixed_docs = mix_sources(docs.repartition(5), weights)
    word_counts = Counter()
    assert mixed_docs.columns == docs.columns
    for row in mixed_docs.collect():
        assert (
            texts[row.doc_id].startswith(row.text) and list(row[3:]) == CLASHING_NAMES
        )
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter(
        collect_by_key(plan_mix(docs, weights), "doc_id", "taken")
    )


def test_plan_is_independent_of_partition_count(spark, configure):
    texts = [generate_text(n, n % 7) for n in range(600)]
    docs = documents(
        spark, texts, source=[("hot", "hot", "cold", None)[n % 4] for n in range(600)]
    )
    weights = make_weights_df(spark, {"hot": 1, "cold": 2, None: 3})
    expected = plan_mix(docs, weights).collect()
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 31)
    assert_same_rows(plan_mix(docs, weights).collect(), expected)


def test_duplicate_rows_are_truncated_equally(spark):
    docs = documents(spark, ["a b c d"] * 3, keys=[None] * 3, source=["only"] * 3)
    mixed_docs = mix_sources(docs, make_weights_df(spark, {"only": 1}), budget=19)
    assert Counter(row.text for row in mixed_docs.collect()) == {"a b c d": 3, "a b": 3}


def test_source_mix_meets_targets_and_is_deterministic_per_seed(spark, small_data):
    plan_df = queries.source_mix(spark, small_data)
    plan_pdf = plan_df.toPandas()
    by_source = plan_pdf.groupby("source")
    assert ((by_source.taken.sum() - by_source.target.first()).abs() <= 0.5).all()
    assert by_source.target.first().sum() == pytest.approx(plan_pdf["size"].sum())
    assert (by_source.source_size.first() == by_source["size"].sum()).all()
    assert (plan_pdf.taken <= 3 * plan_pdf["size"]).all()
    assert_same_rows(queries.source_mix(spark, small_data).collect(), plan_df.collect())
    assert queries.source_mix(spark, small_data, seed=1).exceptAll(plan_df).count() > 20
