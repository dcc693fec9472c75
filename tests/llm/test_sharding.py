"""Test shard balance, data movement during rebalancing, and shard map versioning."""

import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, pmod, xxhash64

from placewise.llm import queries
from placewise.llm.sharding import (
    ShardMap,
    assign_shards,
    balance_shards,
    find_moved_records,
    write_shards,
)
from placewise.sources.folder import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    documents,
    documents_table,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def loads(df, shard_map) -> list[int]:
    loads_df = assign_shards(df, shard_map).groupBy("shard").agg(F.sum(length("text")))
    return [load for _, load in loads_df.collect()]


def test_rebalancing_limits_data_movement_and_retains_old_versions(spark, tmp_path):
    docs = documents(spark, [generate_text(n, 5 + n % 20) for n in range(2_000)])
    folder = Folder(spark, str(tmp_path))
    size_col = length("text")
    shard_maps = [
        balance_shards(docs, size_col, num_shards, folder)
        for num_shards in (8, 8, 9, 6)
    ]
    for shard_map in shard_maps:
        shard_loads = loads(docs, shard_map)
        assert len(shard_loads) == shard_map.shards and max(shard_loads) <= 1.03 * min(
            shard_loads
        )
    moved_fractions = [
        find_moved_records(docs, *pair).count() / 2_000
        for pair in zip(shard_maps, shard_maps[1:])
    ]
    assert (
        moved_fractions[0] == 0
        and moved_fractions[1] <= 1 / 9 + 0.02
        and moved_fractions[2] <= 3 / 9 + 0.03
    )
    assert (
        ShardMap.load(folder) == shard_maps[-1]
        and ShardMap.load(folder, 1) == shard_maps[0]
    )
    assert "Exchange" not in get_physical_plan(assign_shards(docs, shard_maps[0]))
    with pytest.raises(ValueError, match="cannot make 0 shards"):
        balance_shards(docs, size_col, 0, folder)


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, tmp_path):
    texts = [generate_text(n % 300, 10) for n in range(600)] + [
        "one very common text " * 3
    ] * 300
    texts += EDGE_CASE_TEXTS[:-2]
    data_dir = write_corpus_tables(tmp_path, documents=documents_table(texts))
    result = (
        queries.document_shards(spark, data_dir, shards=8)
        .toPandas()
        .sort_values("doc_id")
    )
    encoded_texts = [(text or "").encode() for text in texts]
    assert list(result["size"]) == [
        len(text_bytes) + 16 for text_bytes in encoded_texts
    ]
    assert list(result.text_crc32) == list(map(zlib.crc32, encoded_texts))
    assert sorted(result.groupby("text_crc32").shard.nunique())[-2:] == [1, 8]
    shards = result.groupby("shard")
    assert shards["size"].sum().max() <= 1.03 * shards["size"].sum().min()
    assert all(
        sorted(shard_rows.slot) == list(range(len(shard_rows)))
        for _, shard_rows in shards
    )


def find_cross_shard_texts(df, shard_map) -> set[str]:
    shard_counts = (
        assign_shards(df, shard_map).groupBy("text").agg(count_distinct("shard"))
    )
    return {text for text, num_shards in shard_counts.collect() if num_shards > 1}


def test_only_hot_key_in_slot_is_split_and_only_while_oversized(spark, tmp_path):
    hot_text = "one very common text " * 3
    docs = documents(
        spark, [generate_text(n % 300, 10) for n in range(600)] + [hot_text] * 300
    )
    folder = Folder(spark, str(tmp_path))
    size_col = length("text")
    assert find_cross_shard_texts(
        docs, balance_shards(docs, size_col, 4, folder, slots=16)
    ) == {hot_text}
    assert (
        find_cross_shard_texts(docs, balance_shards(docs, size_col, 2, folder)) == set()
    )


def test_overloaded_slot_is_rebalanced_without_splitting_small_groups(spark, tmp_path):
    docs = documents(spark, [generate_text(n % 3_000, 10) for n in range(6_000)])
    docs = docs.where(pmod(xxhash64("text"), 32) == 0)
    shard_map = balance_shards(
        docs, length("text"), 2, Folder(spark, str(tmp_path)), slots=32
    )
    min_load, max_load = sorted(loads(docs, shard_map))
    assert (
        find_cross_shard_texts(docs, shard_map) == set() and max_load <= 1.03 * min_load
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    keys = [None, 1] * len(EDGE_CASE_TEXTS)
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS * 2, keys))
    shard_map = balance_shards(
        docs, length("text"), 3, Folder(spark, f"{tmp_path}/maps"), 16
    )
    write_shards(docs, shard_map, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert written_df.where(col("shard") != shard_map.shard()).isEmpty()
    assert_same_rows(written_df.drop("shard", "virtual_slot").collect(), docs.collect())
