"""Test the pipeline stages on injected cases, and every job on edge-case and empty tables."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from placewise.llm import queries
from placewise.llm.token_store import TokenStore
from placewise.runtime import scratch_table
from placewise.sources.tables import read_table
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    documents_table,
    generate_text,
    split_words,
)
from tests.support import submit_for_selected_tests

JOBS = {
    job.__name__: job
    for job in (
        queries.similar_documents,
        queries.toxicity_scores,
        queries.source_mix,
        queries.benchmark_contamination,
        queries.quality_verdicts,
        queries.stored_tokens,
        queries.language_model_scores,
        queries.quality_scores,
        queries.token_count_trees,
        queries.document_shards,
    )
}


def make_input_tables(
    texts: list, keys: list, sources: list, toxic_labels: list, benchmark_texts: list
) -> dict:
    docs = documents_table(texts, keys, lang=[None] * len(texts), source=sources)
    docs = docs.append_column(
        "n_chars", pa.array([text and len(text) or None for text in texts])
    )
    labelled_ids = docs["doc_id"][: len(toxic_labels)]
    labels = pa.array(toxic_labels, pa.int32())
    return {
        "documents": docs,
        "labels": pa.table(
            {"doc_id": labelled_ids, "quality": labels, "toxic": labels}
        ),
        "benchmark": pa.table(
            {"item_id": range(len(benchmark_texts)), "text": benchmark_texts}
        ),
    }


@pytest.fixture(scope="module")
def odd_and_empty(tmp_path_factory) -> tuple[str, str]:
    texts = EDGE_CASE_TEXTS * 2
    keys = [None, *range(len(EDGE_CASE_TEXTS) - 2), 0] * 2
    tables = make_input_tables(
        texts,
        keys,
        [None, "a"] * len(EDGE_CASE_TEXTS),
        [1, 0, None, 1, 0],
        [None, "one"],
    )
    for name in CLASHING_NAMES:
        tables["documents"] = tables["documents"].append_column(
            name, [[name] * len(texts)]
        )
    empty_tables = {name: table.slice(0, 0) for name, table in tables.items()}
    return tuple(
        write_corpus_tables(tmp_path_factory.mktemp("corpus"), **corpus)
        for corpus in (tables, empty_tables)
    )


@pytest.fixture(scope="module")
def odd_runs(request, spark, odd_and_empty):
    def run_job(name: str) -> list[pa.Table]:
        job = JOBS.get(name, corpus_pipeline.run)
        return [job(spark, data_dir).toArrow() for data_dir in odd_and_empty]

    yield from submit_for_selected_tests(request, run_job)


@pytest.mark.parametrize("name", ["pipeline", *JOBS])
def test_jobs_handle_edge_case_and_empty_inputs(odd_runs, name):
    result, empty_result = odd_runs[name].result()
    assert len(empty_result) == 0 and empty_result.schema.types == result.schema.types
    assert len(result) == 2 * len(EDGE_CASE_TEXTS) if name in JOBS else len(result) > 0
    nullable_columns = {"doc_id", "text", "source", "component_id", "grown_shard"}
    assert {
        column for column in result.column_names if result[column].null_count
    } <= nullable_columns


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path, configure):
    # "grumph" is a made-up placeholder for abusive language.
    texts = [generate_text(n, 80) + " grumph grumph" * (n % 8 == 0) for n in range(240)]
    benchmark_text = generate_text(999, 25)
    toxic_ids = set(range(0, 240, 8))
    texts += [
        texts[1],
        f"{texts[2]} extra",
        f"{generate_text(300, 60)} {benchmark_text[: len(benchmark_text) // 2]}",
    ]
    sources = [("a", "b", "c")[n % 3] for n in range(len(texts))]
    labels = [int(n in toxic_ids) for n in range(160)]
    data_dir = write_corpus_tables(
        tmp_path,
        **make_input_tables(
            texts, range(len(texts)), sources, labels, [benchmark_text]
        ),
    )
    configure(corpus_pipeline.TOKEN_STORE_DIR_SETTING, str(tmp_path / "store"))

    results = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(scratch_table(stage(spark, results[-1], data_dir)))
    assert all(docs.dtypes == results[0].dtypes for docs in results[:-1])
    *rows_by_stage, mixed_rows, stored_rows = (docs.collect() for docs in results)
    ids_by_stage = [{row.doc_id for row in rows} for rows in rows_by_stage]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [toxic_ids, {240, 241}, {242}]

    word_counts = Counter()
    for row in mixed_rows:
        assert row.n_chars == len(row.text)
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {"a": 210 * 80 // 6, "b": 210 * 80 // 3, "c": 210 * 80 // 2}
    assert Counter(row.doc_id for row in stored_rows) == Counter(
        row.doc_id for row in mixed_rows
    )
    last_row = stored_rows[-1]
    assert (
        len(TokenStore(str(tmp_path / "store")).get(last_row.doc_id, last_row.copy))
        == last_row.n_tokens
    )


@pytest.fixture(scope="module")
def giant_runs(request, spark, tmp_path_factory):
    large_text = generate_text(1, 400_000)
    benchmark_text = generate_text(2, 12)
    texts = [f"{large_text} {benchmark_text}", large_text, "short"]
    tables = make_input_tables(
        texts, [0, 1, 2], ["a", "b", "a"], [1, 0, 0], [benchmark_text]
    )
    data_dir = write_corpus_tables(tmp_path_factory.mktemp("giant"), **tables)
    yield from submit_for_selected_tests(
        request, lambda name: JOBS[name](spark, data_dir).toPandas()
    )


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("similar_documents", "component_id", [0, 0, 2]),
        ("benchmark_contamination", "n_hit", [12, 0, 0]),
        ("language_model_scores", "n_tokens", [400_013, 400_001, 2]),
        ("quality_verdicts", "n_words", [400_012, 400_000, 1]),
        ("source_mix", "size", [400_012, 400_000, 1]),
    ],
)
def test_large_texts_are_not_truncated(giant_runs, name, column, expected):
    assert list(giant_runs[name].result().sort_values("doc_id")[column]) == expected
