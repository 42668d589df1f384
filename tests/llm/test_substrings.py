import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from shardtide.llm import substrings
from shardtide.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
    rank,
    split,
)


def brute_force_substring_dedup(rows, window):
    def sliding_windows(words):
        return enumerate(
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    min_ranks = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: -rank(row[0])):
        min_ranks.update(
            (passage, rank(doc_id)) for _, passage in sliding_windows(split(text))
        )
    for doc_id, text, *_ in rows:
        words = split(text)
        starts = [
            i
            for i, passage in sliding_windows(words)
            if min_ranks[passage] < rank(doc_id)
        ]
        removed_indices = {i + offset for i in starts for offset in range(window)}
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, None if text is None else cleaned_text, len(words), len(
            removed_indices
        )


def assert_matches_brute_force(spark, rows, window):
    cleaned_df = remove_repeated_passages(create_documents_df(spark, rows), window)
    actual = collect_multiset(cleaned_df, "doc_id", "text", "n_words", "n_removed")
    assert actual == Counter(brute_force_substring_dedup(rows, window))


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    unshared_passage = generate_text(3, 60)
    rows = [
        (1, f"{passage} {short_passage}"),
        (2, f"a b {passage.replace(' ', chr(10) + chr(9))} c {short_passage}"),
        (3, f"{unshared_passage} {unshared_passage}"),
    ]
    cleaned_rows = (
        remove_repeated_passages(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_spans for row in cleaned_rows] == [[], [(2, 52)], []]
    assert (cleaned_rows[1].text, cleaned_rows[1].spans) == (
        f"a b c {short_passage}",
        "extra",
    )


def test_edge_cases_and_frequent_passage_match_brute_force(spark):
    shared_passage = generate_text("common", 120)
    rows = [
        (n, f"{generate_text(n, n)} {shared_passage} {generate_text(-n - 0.5, 60 - n)}")
        for n in range(60)
    ]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_ROWS,
            *rows,
            (990, generate_text("very long", 150_000) + " and more"),
        ],
        50,
    )


@pytest.mark.parametrize("window", [1, 11])
def test_overlapping_windows_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(70)))) for n in range(80)]
    assert_matches_brute_force(spark, rows, window)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 50)


def test_frequent_phrase_does_not_skew_buckets(spark):
    texts = [
        f"{generate_text(n, 60)} {generate_text('common', 30)} {generate_text(n + 0.5, 60)}"
        for n in range(50)
    ]
    batch = pa.record_batch({"id": range(50), "fingerprint": range(50), "text": texts})

    def max_bucket_size(frequent_phrases):
        runs = substrings._split_into_runs(
            [batch], 50, 5, SimpleNamespace(value=frequent_phrases)
        )
        return max(
            Counter(pa.concat_batches(list(runs))["bucket"].to_pylist()).values()
        )

    assert max_bucket_size(np.array([], np.uint64)) > 15
    assert (
        max_bucket_size(
            substrings._find_frequent_phrases(
                create_documents_df(spark, enumerate(texts)), 5
            )
        )
        < 5
    )
