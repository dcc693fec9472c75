"""Test winnowing-based decontamination against brute-force sliding-window matching."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import split

from placewise.llm import decontamination, queries, queries_sql
from placewise.llm.decontamination import drop_contaminated, find_contamination, winnow
from placewise.sources.literals import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    documents,
    documents_table,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
)

BENCHMARK_WORDS = generate_text(1, 30).split()


def make_benchmark_df(spark, *items):
    return create_small_df(spark, items, "item_id long, text string")


def test_contamination_requires_ten_consecutive_words(spark):
    texts = [
        " ".join(["x", *BENCHMARK_WORDS[3:13], "x"]),
        " ".join(["x", *BENCHMARK_WORDS[3:12], "x", *BENCHMARK_WORDS[13:22]]),
        ",\n".join([*BENCHMARK_WORDS[:11], "x", *BENCHMARK_WORDS[15:]]).upper(),
        None,
    ]
    benchmark = make_benchmark_df(
        spark,
        (10, " ".join(BENCHMARK_WORDS)),
        (9, " ".join(BENCHMARK_WORDS[20:])),
        (8, None),
    )
    actual = (
        find_contamination(documents(spark, texts), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row[1:]) for row in actual] == [
        (12, 10, [(1, 10)], [10]),
        (20, 0, [], []),
        (27, 26, [(0, 10), (12, 26)], [9, 10]),
        (0, 0, [], []),
    ]


@pytest.mark.parametrize("broadcast_bytes", [decontamination.MAX_BROADCAST_BYTES, 0])
def test_short_items_and_tied_hashes_match_reference_sql(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    items = [generate_text(n, n % 24 + 3, vocabulary=2) for n in range(30)] + [
        "ONE",
        "two words",
        "",
        None,
    ]
    items += ["été İstanbul", "again " * 12]
    texts = EDGE_CASE_TEXTS + [
        generate_text(n, rng.randrange(80), rng.choice([2, 3])) for n in range(50, 130)
    ]
    benchmark = pa.table(
        {"item_id": [n % 33 or None for n in range(len(items))], "text": items}
    )
    data_dir = write_corpus_tables(
        tmp_path, documents=documents_table(texts), benchmark=benchmark
    )
    actual = queries.benchmark_contamination(spark, data_dir)
    assert_matches_sql(actual, queries_sql.BENCHMARK_CONTAMINATION, data_dir)


def test_salted_join_finds_passage_shared_by_many_documents_and_items(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
    texts = [
        " ".join([generate_text(n, 20), "x", *BENCHMARK_WORDS[:12] * (n % 3 == 0)])
        for n in range(3, 243)
    ]
    benchmark = make_benchmark_df(
        spark, *((n, " ".join(BENCHMARK_WORDS[: 9 + n])) for n in range(1, 5))
    )
    actual = find_contamination(documents(spark, texts), benchmark)
    expected = {n: (0, []) if n % 3 else (12, [1, 2, 3, 4]) for n in range(240)}
    assert collect_by_key(actual, "doc_id", "n_hit", "item_ids") == expected


def test_benchmark_contamination_matches_reference_sql(spark, small_data):
    actual = queries.benchmark_contamination(spark, small_data)
    assert_matches_sql(actual, queries_sql.BENCHMARK_CONTAMINATION, small_data)


def test_fingerprints_are_sparse_and_cover_every_window(spark):
    words = documents(spark, [generate_text(4, 3_000)]).select(
        split("text", " ").alias("words")
    )
    fingerprints = winnow(words, gram=6, window=5)
    positions = sorted(row.place for row in fingerprints.select("place").collect())
    assert max(b - a for a, b in zip([-1, *positions], [*positions, 3_000 - 5])) <= 5
    assert len(positions) / 3_000 == pytest.approx(2 / 6, abs=0.03)
    assert "Python" not in get_physical_plan(
        fingerprints
    ) and "Exchange" not in get_physical_plan(fingerprints)


def test_drop_contaminated_filters_by_text_regardless_of_key(spark):
    contaminated_text = " ".join(BENCHMARK_WORDS)
    texts = [contaminated_text, "clean", contaminated_text, "clean", "clean", None]
    keys = [1, 1, None, None, None, 2]
    docs = with_clashing_columns(documents(spark, texts, keys))
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark, (0, contaminated_text))
    )
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.collect(),
        [row for row in docs.collect() if row.text != contaminated_text],
    )
    assert drop_contaminated(docs, make_benchmark_df(spark)).count() == len(texts)
