"""Test segment encoding, the token store and token count trees against full-text tokenization."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer, pre_tokenizers

from placewise.llm import queries, segments
from placewise.llm.perfect_hash import PerfectHash
from placewise.llm.segments import SegmentEncoder, SharedTokenizer, find_segments
from placewise.llm.token_counts import apply_edits, count_tokens
from placewise.llm.token_store import TokenStore, write_token_store
from placewise.llm.words import TextBuffer
from placewise.sources.folder import Folder
from placewise.sources.literals import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_as_pandas

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'sAé1\u00a0\u2029\u0301\u3000漢😀",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]
EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return tokenizer_file(request.param)


@pytest.fixture(scope="module")
def encoder(path) -> SegmentEncoder:
    return SegmentEncoder(Path(path).read_text())


@pytest.fixture(scope="module")
def whole(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_in_segments(encoder: SegmentEncoder, strings: list) -> list[int]:
    text_buffer = TextBuffer(pa.array(strings, pa.string()), b"")
    return encoder.encode(text_buffer, find_segments(text_buffer)).flatten().to_pylist()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_segment_encoding_matches_full_text_encoding(encoder, whole, strings):
    assert encode_in_segments(encoder, strings) == [
        token_id for text in strings for token_id in whole(text)
    ]


def test_cache_eviction_does_not_affect_encoding(encoder, whole, monkeypatch):
    monkeypatch.setattr(segments, "MAX_CACHE_BYTES", 2_000)
    for text in (generate_text(n, 300, vocabulary=400) for n in range(4)):
        assert encode_in_segments(encoder, [text]) == whole(text)


def test_rejects_tokenizer_that_crosses_segment_boundaries(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(f"{tmp_path}/other.json")
    with pytest.raises(ValueError, match="cross white space or punctuation"):
        SharedTokenizer(spark, f"{tmp_path}/other.json")


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_hash_function_is_perfect_minimal_and_compact(count):
    keys = np.column_stack([np.arange(count) // 2 - 7, np.arange(count) % 2])
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 3.5 * count + 256


def test_store_round_trips_every_document_by_key(spark, path, whole, tmp_path):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(n, n) for n in range(200)]
        + ["first", "first", "no key", "no key"]
    )
    keys = random.Random(1).sample(range(-(2**40), 2**40), len(texts) - 4) + [
        0,
        0,
        None,
        None,
    ]
    docs = with_clashing_columns(documents(spark, texts, keys))
    store_dir = tmp_path / "a store"
    write_token_store(
        docs, SharedTokenizer(spark, path), Folder(spark, str(store_dir)), 2, shards=4
    )
    (store_dir / "ids" / "000001-left-by-a-lost-task.bin").write_bytes(b"junk")

    store = TokenStore(str(store_dir))
    sorted_docs = sorted(zip(keys, texts), key=lambda row: (row[0] is None, row[0]))
    expected = [[*whole(text), 2] for _, text in sorted_docs]
    files = [store_dir / shard["file"] for shard in store.manifest["shards"].values()]
    stored_ids = np.concatenate([np.fromfile(file, "<u2") for file in files])
    assert len(files) == 4 and stored_ids.tolist() == [
        token_id for ids in expected for token_id in ids
    ]
    assert [store.get(key).tolist() for key, _ in sorted_docs] == expected
    assert (
        store.get(0, copy=1).tolist() == [*whole("first"), 2]
        and store.get(0, copy=2) is None
    )

    unknown_keys = spark.range(1, 500).select(
        col("id").alias("key"), lit(0).alias("copy")
    )
    fetched = (
        store.fetch(store.keys(spark).union(unknown_keys)).orderBy("start").collect()
    )
    assert [row.ids for row in fetched] == expected
    assert [row.start for row in fetched] == [0, *accumulate(map(len, expected))][:-1]


def test_task_failures_during_write_do_not_corrupt_store(spark, tmp_path):
    class FailingTokenizer(SharedTokenizer):
        slices = 0

        def encoder(self) -> SegmentEncoder:
            self.slices += 1
            if self.slices == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("stands for a lost executor")
            return SharedTokenizer.encoder(self)

    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    texts = [generate_text(n, 20) for n in range(800)]
    failing_tokenizer = FailingTokenizer(spark, tokenizer_path)
    folder = Folder(spark, str(tmp_path))
    store = write_token_store(
        documents(spark, texts), failing_tokenizer, folder, 2, shards=2
    )
    assert (
        len(list((tmp_path / "ids").iterdir())) == 4
        and len(store.manifest["shards"]) == 2
    )
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    fetched = store.fetch(store.keys(spark)).orderBy("start").collect()
    assert [row.ids for row in fetched] == [
        [*encoding.ids, 2] for encoding in encodings
    ]


def test_store_handles_large_token_ids_and_key_spanning_shards(spark, tmp_path):
    docs = spark.range(60, numPartitions=6).selectExpr("5 AS doc_id", "'' AS text")
    folder = Folder(spark, str(tmp_path))
    store = write_token_store(
        docs, queries.load_tokenizer(spark), folder, 70_000, shards=3
    )
    assert len(store.manifest["shards"]) == 3
    fetched = store.fetch(store.keys(spark)).collect()
    assert_same_rows(fetched, [(5, n, n, 1, [70_000]) for n in range(60)])


def test_stored_tokens_job_matches_tokenizer_output(spark, small_data, path, whole):
    docs = read_as_pandas(small_data, "documents").sort_values("doc_id")
    token_ids = [np.array([*whole(text), 2], "<u4") for text in docs.text]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        docs.doc_id, offsets, map(len, token_ids), map(zlib.crc32, token_ids)
    )
    actual = queries.stored_tokens(spark, small_data, tokenizer=path).drop("copy")
    assert_same_rows(actual.collect(), expected)


def test_token_counts_stay_correct_across_multiple_edit_rounds(spark, path, whole):
    rng = random.Random(4)
    tokenizer = SharedTokenizer(spark, path)

    def make_random_text(num_fragments: int) -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=num_fragments))

    texts = EDGE_CASE_TEXTS + [make_random_text(rng.randrange(900)) for _ in range(150)]
    counts_df = count_tokens(with_clashing_columns(documents(spark, texts)), tokenizer)
    for _ in range(3):
        edit_rows = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(
                rng.randrange(len(text or "") + 1) for _ in range(2 * rng.randrange(4))
            )
            ends = [
                min(b, a + rng.choice([0, 1, 9, 999]))
                for a, b in zip(offsets[::2], offsets[1::2])
            ]
            edits = [
                (a, b, make_random_text(rng.choice([0, 1, 3, 400])))
                for a, b in zip(offsets[::2], ends)
            ]
            edit_rows.append((doc_id, edits))
            for start, end, replacement in reversed(edits):
                text = texts[doc_id] = (
                    (text or "")[:start] + replacement + (text or "")[end:]
                )
        joined_df = counts_df.join(
            create_small_df(spark, edit_rows, f"doc_id long, e {EDITS_SCHEMA}"),
            "doc_id",
        )
        edited_table = apply_edits(joined_df, "e", tokenizer).drop("e").toArrow()
        counts_df = spark.createDataFrame(edited_table).coalesce(2)
        for row in edited_table.to_pylist():
            assert row["text"] == texts[row["doc_id"]]
            assert (row["n_tokens"], row["tree_chars"][1]) == (
                len(whole(row["text"])),
                len(row["text"] or ""),
            )
            for tree in (row["tree_chars"], row["tree_tokens"]):
                assert tree[1 : len(tree) // 2] == [
                    a + b for a, b in zip(tree[2::2], tree[3::2])
                ]


def test_apply_edits_reencodes_locally_and_handles_malformed_edits(spark):
    long_text = generate_text(1, 20_000)
    tokenizer = queries.load_tokenizer(spark)
    malformed_edits = [
        (4, 99, "Z"),
        (-3, 2, None),
        (1, 3, "Y"),
        (None, 1, "?"),
        None,
        (3, None, "+"),
    ]
    rows = [
        (long_text, [(50_000, 50_003, "new")]),
        ("abcdef", malformed_edits),
        (None, None),
        (None, [(0, 0, "x")]),
    ]
    counts_df = count_tokens(
        create_small_df(spark, rows, f"text string, e {EDITS_SCHEMA}"), tokenizer
    )
    actual = apply_edits(counts_df, "e", tokenizer).collect()
    assert 0 < actual[0].reencoded_chars < 300
    assert [row.text for row in actual[1:]] == ["Y+dZ", None, "x"]
    assert [row.n_tokens for row in actual[2:]] == [0, 1]
