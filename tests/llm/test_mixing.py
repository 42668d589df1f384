from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from shardtide.llm import mixing, queries
from shardtide.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix
from tests.helpers import get_executed_plan, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
    split,
)


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = dict(zip(names, cycle([5, 2, 1]))), {}
    while True:
        uncapped = [name for name in names if name not in capped]
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_targets_match_reference(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in compute_expected_targets(sizes).items():
        rows, epochs = rows_by_source[name], target / (sizes[name] or 1)
        assert [(r.source_size, r.target) for r in rows] == [
            (sizes[name], pytest.approx(target))
        ] * len(rows)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
        assert all(abs(row.copies - epochs) < 1 for row in rows if row.size)


def test_sampled_source_sizes_approximate_redistributed_targets(spark, sample_dir):
    assert_targets_match_reference(queries.source_mix(spark, sample_dir).collect())


def test_mix_matches_plan_for_edge_cases_regardless_of_partitioning(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, None, "silent"),
        *((n, generate_text(n, 900), "books") for n in range(10, 90)),
    ]
    docs_df = create_documents_df(spark, rows)
    plan = plan_mix(docs_df, queries.TRAINING_MIX).collect()
    assert_targets_match_reference(plan)
    planned_copies = Counter()
    for row in plan:
        planned_copies[row.doc_id, row.size] += row.copies
    mixed_df = mix_sources(docs_df.repartition(3), queries.TRAINING_MIX)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter((row.doc_id, len(split(row.text))) for row in mixed_df.collect())
        == +planned_copies
    )


def test_sampling_selects_smallest_keys_and_favours_high_quality(spark):
    docs_df = create_documents_df(
        spark, [(n, "word") for n in range(3000)] + [(3000, "word", "unwanted")]
    )
    quality = F.lit([9.0, 1.0, None, float("nan"), -1.0])[F.col("doc_id") % 5]
    plan_df = plan_mix(
        docs_df, MixConfig(named_weights({"web": 1}), budget=0.05), quality
    )
    sampled_ids = {row.doc_id for row in plan_df.filter("copies > 0").collect()}
    keys = mixing._compute_sampling_keys(
        docs_df.filter("source = 'web'"), 0, quality, None
    ).collect()
    assert sampled_ids == {
        row.id for row in sorted(keys, key=lambda row: row.log_key)[:150]
    }
    counts_by_quality = Counter(doc_id % 5 for doc_id in sampled_ids)
    assert (
        counts_by_quality.keys() == {0, 1}
        and 4 < counts_by_quality[0] / counts_by_quality[1] < 18
    )
    assert max(Counter(row.slice for row in keys).values()) < len(keys) / 8


@pytest.mark.parametrize("budget", [0.0, 0.37, 1.0, 1.62])
def test_copy_counts_match_full_sort_per_source(spark, budget):
    rows = [(n, "word " * (n % 17), [None, "web", "books"][n % 3]) for n in range(400)]
    docs_df = create_documents_df(spark, [*EDGE_CASE_ROWS, *rows, *[rows[7]] * 200])
    config = MixConfig(named_weights({"web": 3}, default=1), budget)
    plan = plan_mix(docs_df, config).collect()
    remaining_budget = {
        row.source: row.target % row.source_size for row in plan if row.size
    }
    epochs = {row.source: row.target // row.source_size for row in plan if row.size}
    keys_df = mixing._compute_sampling_keys(docs_df, 0, None, None).filter("size > 0")
    expected = Counter()
    for (_, doc_id, source, size), row_count in sorted(
        collect_multiset(
            keys_df, "log_key", "row.doc_id", "origin.source", "size"
        ).items(),
        key=lambda item: item[0][0],
    ):
        expected[
            doc_id,
            size,
            epochs[source] + (size * row_count / 2 < remaining_budget[source]),
        ] += row_count
        remaining_budget[source] -= size * row_count
    assert (
        Counter((row.doc_id, row.size, row.copies) for row in plan if row.size)
        == expected
    )


def test_text_is_shuffled_only_when_sources_exceed_broadcast_threshold(spark):
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, *((n, generate_text(n, 30), "books") for n in range(10, 60))],
    )
    mixed_df = mix_sources(docs_df, queries.TRAINING_MIX)
    assert "ShuffleQueryStage" not in get_executed_plan(mixed_df)
    expected = collect_multiset(mixed_df, "*")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            collect_multiset(mix_sources(docs_df, queries.TRAINING_MIX), "*")
            == expected
        )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert plan_mix(create_documents_df(spark, []), queries.TRAINING_MIX).isEmpty()
    with pytest.raises(ValueError):
        MixConfig(named_weights({}), max_epochs=0)
