import random
from collections import Counter
from itertools import combinations

import pytest

from shardtide.llm.components import connected_components
from shardtide.llm.linking import SLICE_SETTING
from shardtide.llm.near_copies import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from shardtide.scratch import materialize
from tests.helpers import create_df, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    mutate_words,
    find_connected_components,
    create_documents_df,
    generate_text,
    rank,
)


def brute_force_near_dedup(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size, 0) + 1)
        return {tuple(words[start : start + shingle_size]) for start in starts} - {()}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    shingle_sets = [get_shingles(row[1]) for row in rows]
    indices = range(len(rows))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    components = find_connected_components(indices, edges)
    for i, row in enumerate(rows):
        canonical_id = min((rows[j][0] for j in components[i]), key=rank)
        yield row[0], len(shingle_sets[i]), canonical_id, row[0] == canonical_id


def assert_matches_brute_force(spark, rows, shingle_size):
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), MinHashConfig(shingle_size)
    )
    assert collect_multiset(result_df, "*") == Counter(
        brute_force_near_dedup(rows, shingle_size)
    )


def test_handles_edge_cases_transitive_matches_and_pairs_at_threshold(spark):
    words = generate_text("chain", 400).split()
    rows = [
        *EDGE_CASE_ROWS,
        *((100 - step, " ".join(words[8 * step :][:100])) for step in range(20)),
        (1, generate_text(1, 104)),
        (2, generate_text(1, 84).upper()),
        (3, generate_text(3, 104)),
        (4, generate_text(3, 83)),
        (5, "Few words"),
        (6, "few\nWORDS"),
        (7, "few"),
        (8, "É"),
        (9, "é"),
        (990, generate_text("very long", 190_000)),
    ]
    assert_matches_brute_force(spark, rows, 5)


def test_buckets_spanning_many_tiles_match_brute_force(spark):
    rng = random.Random(0)
    text = generate_text("crowd", 60)
    variants = [
        mutate_words(text, *rng.sample(range(60), rng.randrange(6))) for _ in range(150)
    ]
    with settings(spark, {SLICE_SETTING: 4}):
        assert_matches_brute_force(spark, list(enumerate(variants)), 2)


def test_keeps_one_full_row_per_duplicate_group(spark):
    text = generate_text(1, 200)
    docs_df = create_documents_df(
        spark, [(2, text), (2, text), (3, mutate_words(text, 9)), (4, ""), (5, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df, "doc_id", "node") == Counter(
        [(2, "extra"), (4, "extra"), (5, "extra")]
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert_matches_brute_force(spark, [], 5)
    with pytest.raises(ValueError):
        MinHashConfig(threshold=0)


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(300, 400))]
    edges += [(500, 501), (501, 500)]
    edges_df = create_df(spark, "a long, b long", [*edges, (600, 600), (700, None)])
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_multiset(connected_components(edges_df), "*") == Counter(expected)


def test_converged_components_are_skipped_in_later_iterations(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        "shardtide.llm.components.materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    pairs = [(node + 1, node) for node in range(100, 4100, 2)]
    path = [(node + 1, node) for node in range(8)]
    result_df = connected_components(create_df(spark, "a long, b long", pairs + path))
    assert collect_multiset(result_df, "*") == Counter(
        pairs + [(node, 0) for node, _ in path]
    )
    assert sum(df.count() for df in materialized_dfs) < 4 * len(pairs)
