from collections import Counter

import pytest
from pyspark.sql import functions as F

from shardtide.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    rank,
    split,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a b"),
    (2, "a \n b"),
    (3, "ab\t\x0b\r"),
    (4, "A b"),
    (5, "a b"),
    *((n, "a hot group") for n in range(100, 300)),
]


def brute_force_exact_dedup():
    contents = ["".join(split(row[1])) for row in ROWS]
    for row, content in zip(ROWS, contents):
        group = [
            other
            for other, other_content in zip(ROWS, contents)
            if other_content == content
        ]
        canonical = min(
            group, key=lambda candidate: (-len(candidate[1] or ""), rank(candidate[0]))
        )
        yield row[0], canonical[0], len(group), row[:2] == canonical[:2]


@pytest.mark.parametrize(
    "digest",
    [F.md5, lambda content: F.length(content) % 5],
    ids=["strong", "colliding"],
)
def test_groups_by_content_regardless_of_hash_collisions(spark, digest):
    result_df = find_exact_duplicates(
        create_documents_df(spark, ROWS).repartition(5), salts=2, digest=digest
    )
    assert collect_multiset(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(brute_force_exact_dedup())


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {
        (*row[:2], "extra")
        for row, reference in zip(ROWS, brute_force_exact_dedup())
        if reference[-1]
    }
    assert collect_multiset(deduped_df, "doc_id", "text", "digest") == Counter(expected)


def test_duplicate_rows_are_partially_aggregated_before_text_shuffle(spark):
    deduped_df = drop_exact_duplicates(
        create_documents_df(spark, [(None, "a flood")] * 300 + [(1, "another")])
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("Exchange") < plan.index("partial_first")
    assert collect_multiset(deduped_df, "doc_id") == Counter([(None,), (1,)])


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
