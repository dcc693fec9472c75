"""Test the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from placewise.llm import block_join, jaccard_join, queries, queries_sql
from placewise.llm.components import connected_components
from placewise.llm.jaccard_join import JaccardJoin
from placewise.llm.prefix_tree import PrefixTree
from placewise.sources.literals import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_by_key


def shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(score)
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


def find_component_ids(num_nodes: int, edges) -> list[int]:
    component_ids = list(range(num_nodes))
    for a, b in edges:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if current_id == max_id else current_id
            for current_id in component_ids
        ]
    return component_ids


def make_near_duplicate_texts() -> list[str]:
    """Build a large near-duplicate cluster, an edit chain, overlapping and short texts, and edge cases."""
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"e{rng.randrange(3)}"
        return " ".join(words)

    texts += [
        replace_random_words(generate_text(1, 90), rng.randrange(4)) for _ in range(120)
    ]
    texts.append(generate_text(2, 100))
    for _ in range(25):
        texts.append(replace_random_words(texts[-1], 1))
    texts += [generate_text(n, 30) for n in range(10, 35)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(n, n % 12)}" for n in range(100, 130)
    ]
    texts += [generate_text(n, n % 9, vocabulary=2) for n in range(200, 260)]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)),
        max_size=14,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_matches_brute_force(set_specs, threshold):
    runs_by_set = [
        [(2, run_id, 1 + run_id % 3) for run_id in run_ids] for run_ids, _ in set_specs
    ]
    sizes = [
        sum(run[2] for run in runs) + extra
        for runs, (_, extra) in zip(runs_by_set, set_specs)
    ]
    tree = PrefixTree(
        (run for runs in runs_by_set for run in runs), threshold, lambda a, b: False
    )
    for set_id, runs in enumerate(runs_by_set):
        overlaps = [
            sum(run[2] for run in runs if run in other_runs)
            for other_runs in runs_by_set[:set_id]
        ]
        expected = [
            (other_id, overlap)
            for other_id, overlap in enumerate(overlaps)
            if overlap >= threshold * (sizes[other_id] + sizes[set_id] - overlap)
        ]
        assert sorted(tree.matches(set_id, sizes[set_id], tree.bits(runs))) == expected
        tree.add(set_id, sizes[set_id], tree.bits(runs))


@pytest.mark.parametrize(
    ("width", "threshold", "crowded"), [(3, 0.9, False), (5, 0.8, True)]
)
def test_components_and_links_match_brute_force(
    spark, monkeypatch, hot_above, width, threshold, crowded
):
    if crowded:
        hot_above(20)
        monkeypatch.setattr(jaccard_join, "MAX_BLOCK_SETS", 4)
        monkeypatch.setattr(jaccard_join, "SCOUT_ABOVE_BLOCKS", 2)
    texts = make_near_duplicate_texts()
    sets = [shingle_set(text, width) for text in texts]
    links = brute_force_similar_pairs(sets, threshold)
    canonical_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    similarity_join = JaccardJoin(documents(spark, texts), width, threshold)

    expected_components = zip(
        range(len(sets)),
        map(len, sets),
        find_component_ids(len(sets), links),
        canonical_ids,
    )
    assert_same_rows(similarity_join.components().collect(), expected_components)
    expected_links = [
        (a, b, score)
        for (a, b), score in links.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert len(expected_links) > 100
    assert_same_rows(similarity_join.links().collect(), expected_links)


def test_hot_block_distributes_probes_across_replicas(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(jaccard_join, "MAX_BLOCK_SETS", 10)
    original_similar_labels = block_join.similar_labels
    probe_counts = []

    def record_probe_counts(entries, threshold):
        probes = entries.where(entries.role == block_join.VISITOR)
        probe_counts.extend(
            count for _, count in probes.groupBy("block").count().collect()
        )
        return original_similar_labels(entries, threshold)

    monkeypatch.setattr(block_join, "similar_labels", record_probe_counts)
    texts = [f"{generate_text(1, 60)} own{n}" for n in range(100)]
    actual = JaccardJoin(documents(spark, texts)).links()
    assert_same_rows(
        actual.collect(), [(*pair, 56 / 58) for pair in combinations(range(100), 2)]
    )
    assert sum(probe_counts) > 300 and max(probe_counts) <= 35


def test_similarity_threshold_is_inclusive(spark, no_broadcasts):
    texts = [
        generate_text(5, 12),
        generate_text(5, 11),
        generate_text(6, 11),
        generate_text(6, 10),
        *[generate_text(7, 20)] * 30,
    ]
    components = JaccardJoin(documents(spark, texts), 3, 0.9).components()
    assert collect_by_key(components, "doc_id", "component_id") == dict(
        enumerate([0, 0, 2, 3] + [4] * 30)
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    long_text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (5, other_text),
        (5, other_text),
        (5, "same key"),
    ]
    rows += [(8, None), (9, ""), (None, "no key")]
    keys, texts = map(list, zip(*rows))
    docs = with_clashing_columns(documents(spark, texts, keys))
    deduplicated = JaccardJoin(docs).one_per_group()
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.collect(), [docs.collect()[n] for n in (1, 3, 5, 6, 7, 8)]
    )


def test_connected_components_of_path_star_and_self_loop(spark):
    path_nodes = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (45, 45),
    ]
    component_ids = find_component_ids(100, edges)
    actual = connected_components(create_small_df(spark, edges, "a long, b long"))
    assert_same_rows(
        actual.collect(),
        [(n, root) for n, root in enumerate(component_ids) if n != root],
    )


def test_similar_documents_matches_reference_sql(spark, small_data):
    actual = queries.similar_documents(spark, small_data)
    assert_matches_sql(actual, queries_sql.SIMILAR_DOCUMENTS, small_data)
