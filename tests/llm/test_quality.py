import random
from collections import Counter

import pytest

from shardtide.llm import queries
from shardtide.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
    sample,
    split,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_base_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "#", "<é>", "\n", "\r\n", " ", "\x0b", " ", "😀"]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(150)),
    ]
    actual = collect_multiset(
        evaluate_quality(create_documents_df(spark, rows)),
        "doc_id",
        *BASE_METRIC_COLUMNS,
        "words",
    )
    assert actual == Counter(
        (row[0], *compute_base_metrics(row[1]), "extra") for row in rows
    )


def test_each_default_rule_flags_matching_low_quality_text(spark):
    words = split(generate_text(1, 100))
    lines = [generate_text(n, 20) for n in range(10)]
    texts_by_rule = {
        "": generate_text(1, 50),
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(1, 30)} {generate_text(1, 30)}",
        "word_length": " ".join(word * 3 if len(word) == 6 else word for word in words),
        "symbols": " | ".join(words),
        "digits": " ".join(f"{word} {n:04d}" for n, word in enumerate(words)),
        "few_stop_words": " ".join(word for word in words if len(word) == 6),
        "repeated_lines": "".join(
            f"{line}\nup\n{n}\nhome\n" for n in "ab" for line in ["", ""]
        )
        + generate_text(2, 100),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line} more..." for line in lines),
    }
    results = (
        evaluate_quality(create_documents_df(spark, enumerate(texts_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [",".join(row.failed_rules) for row in results] == list(texts_by_rule)
    assert [row.doc_id for row in results if row.kept] == [0]


def test_custom_rules_use_inclusive_bounds_and_reject_unknown_metrics(spark):
    rules = [QualityRule("stop", "n_stop_words", "n_words", at_least=0.25, at_most=0.5)]
    rows = enumerate(["Och a b c", "och och a b", "och a b c d", "och och a", None])
    docs_df = create_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs_df, rules, stop_words={"och"})
    assert filtered_df.columns == docs_df.columns
    assert set(collect_multiset(filtered_df, "doc_id", "kept")) == {
        (0, "extra"),
        (1, "extra"),
        (4, "extra"),
    }
    with pytest.raises(ValueError, match="n_typos"):
        evaluate_quality(docs_df, [QualityRule("typos", "n_typos", at_most=1)])


def test_filter_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_executed_plan(
        drop_low_quality(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()


def test_quality_results_agree_with_labels(spark, sample_dir):
    labels = dict(sample(sample_dir, "SELECT doc_id, quality FROM labels")[1])
    results = [
        row
        for row in queries.quality_rules(spark, sample_dir).collect()
        if row[0] in labels
    ]
    assert not any(row.kept for row in results if row.base_failed)
    high_quality_passed = [
        row.kept for row in results if labels[row.doc_id] and not row.base_failed
    ]
    low_quality_passed = [row.kept for row in results if not labels[row.doc_id]]
    assert sum(high_quality_passed) >= 0.98 * len(high_quality_passed)
    assert sum(low_quality_passed) <= 0.1 * len(low_quality_passed)
