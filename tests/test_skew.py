"""Test that skew handling distributes hot groups across tasks without changing results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shardtide.operators import ordered, skew
from tests.helpers import get_executed_plan, create_df, rows, settings, values

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
}


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, half of them in group 0."""
    group_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(60_000, numPartitions=4).withColumn("g", group_key)


@pytest.mark.parametrize("hot_rows", [40, 10**9])
def test_scan_matches_python_reference_per_group(spark, hot_rows):
    rng = random.Random(1)
    group_sizes = {"hot": 5000, "warm": 60, "pair": 2, "single": 1}
    input_rows, expected = [], []
    for group, size in group_sizes.items():
        sort_keys = [None, *sorted(rng.sample(range(-5000, 5000), size - 1))]
        amounts = [rng.randint(-9, 9) for _ in sort_keys]
        sparse_values = [
            rng.randint(1, 999) if rng.random() < 0.005 else None for _ in sort_keys
        ]
        running_maxes = accumulate(
            sparse_values, lambda acc, x: max(acc or 0, x or 0) or None
        )
        input_rows += zip([group] * size, sort_keys, amounts, sparse_values)
        expected += zip(
            [group] * size,
            sort_keys,
            accumulate(amounts),
            running_maxes,
            [None, *amounts],
        )
    rng.shuffle(input_rows)

    with settings(spark, {skew.HOT_GROUP_SETTING: hot_rows}):
        result_df = ordered.scan(
            create_df(spark, "g string, place int, amount int, mark int", input_rows),
            ["g"],
            ["place"],
            total=ordered.running_sum("amount"),
            peak=ordered.running_max("mark"),
            before=ordered.previous("amount"),
        )
    actual = rows(result_df, "g", "place", "total", "peak", "before")
    assert actual == sorted(expected, key=lambda row: row[0])


def test_scan_handles_empty_input(spark, dense_cuts):
    assert (
        ordered.rank(create_df(spark, "g int, x int", []), ["g"], ["x"], "n").count()
        == 0
    )


def test_rank_distributes_hot_group_across_tasks(spark, skewed, dense_cuts):
    with settings(
        spark, {"spark.sql.shuffle.partitions": 12, "spark.sql.adaptive.enabled": False}
    ):
        ranked_df = ordered.rank(skewed, ["g"], ["id"], "n").withColumn(
            "task", F.spark_partition_id()
        )
        hot_rows_by_task = ranked_df.filter("g = 0").groupBy("task")
        task_stats = hot_rows_by_task.agg(
            F.count("*"), F.bool_and(F.col("n") == F.col("id") / 2 + 1)
        ).collect()
    assert all(ranks_match for _, _, ranks_match in task_stats)
    assert max(row_count for _, row_count, _ in task_stats) < 30_000 / 3


def test_slice_filter_keeps_optimized_plan_small(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        boundaries_df = ordered.sample_slice_boundaries(skewed, ["g"], ["id"])
        sliced_df = ordered.assign_slices(skewed, boundaries_df, ["id"], "slice")
    plan = (
        sliced_df.filter("slice = 3")._jdf.queryExecution().optimizedPlan().toString()
    )
    assert len(plan) < 5000


def test_skew_join_splits_hot_key_between_aggregations(spark, skewed, dense_cuts):
    with settings(spark, SKEW_JOIN_CONF):
        with_max_df = skew.with_group_totals(skewed, ["g"], highest=F.max("id"))
        counts_df = with_max_df.groupBy("g").agg(
            F.count_if(F.col("id") < F.col("highest")).alias("below")
        )
        plan = get_executed_plan(counts_df)
        assert values(counts_df.filter("g = 0"), "below") == [29_999]
    assert "skew=true" in plan and "Broadcast" not in plan


def test_small_join_side_is_broadcast_without_shuffle(skewed, dense_cuts):
    joined_df = skew.join_groups(skewed, skewed.groupBy("g").count(), ["g"])
    plan = get_executed_plan(joined_df.filter("id < 9"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_hot_groups_are_detected_by_sampling(spark, skewed, dense_cuts):
    with settings(spark, {skew.HOT_GROUP_SETTING: 5000}):
        assert values(skew.find_hot_groups(skewed, ["g"]), "g") == [0]
        assert skew.find_hot_groups(skewed, ["id"]).isEmpty()


def test_slice_boundaries_are_capped_and_independent_of_row_order(
    spark, skewed, dense_cuts
):
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        input_dfs = skewed, skewed.repartition(3)
        original, repartitioned = (
            rows(ordered.sample_slice_boundaries(df, ["g"], ["id"])) for df in input_dfs
        )
    assert original == repartitioned
    assert sum(len(boundaries) for _, boundaries in original) == 127


def test_materialization_depends_on_plan_not_data_size(spark):
    filtered_df = spark.range(10**12).filter("id > 5")
    distinct_df = spark.range(10).distinct()
    assert skew.materialize_if_needed(filtered_df) is filtered_df
    assert skew.materialize_if_needed(distinct_df).inputFiles()
