"""Joins and group aggregates that stay parallel on skewed data.

One shard or partition key may account for a third of a log. The query plans are the same for any
data size; adaptive query execution (AQE) skips the skew-handling steps when they are not needed.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.options import require_at_least
from shardtide.scratch import materialize

HOT_GROUP_SETTING = "spark.shardtide.hotGroupRows"
HOT_GROUP_ROWS = 200_000
TASK_ROWS_SETTING = "spark.shardtide.rowsPerTask"
TASK_ROWS = 250_000

_HOT_GROUP_SAMPLE_ROWS = 100
# Target task count for a group at the hot group threshold, provided there are idle cores.
_TASKS_PER_HOT_GROUP = 16
_SIMPLE_SCAN_NODES = (
    "LogicalRelation LocalRelation Range Project Filter Generate Union".split()
)


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for cheap reuse, unless its plan is a simple table scan."""
    plan_nodes = [rows._jdf.queryExecution().analyzed()]
    while plan_nodes:
        node = plan_nodes.pop()
        if node.nodeName() not in _SIMPLE_SCAN_NODES:
            return materialize(rows)
        children = node.children()
        plan_nodes += map(children.apply, range(children.size()))
    return rows


def join_groups(
    rows: DataFrame, per_group: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed table to one with a few rows per key.

    `per_group` grows with the data, so a broadcast is never forced. It is materialized first, and
    Spark broadcasts it only if it is small enough, which avoids shuffling `rows`.
    """
    return join_skewed(rows, materialize_if_needed(per_group), on, how)


def join_skewed(
    rows: DataFrame, per_group: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `per_group` so that AQE can split the skewed partitions of `rows`.

    AQE does this only if the join shares no shuffle with an upstream or downstream aggregation,
    which the extra join key ensures.
    """
    key_hash = F.xxhash64(*on).alias("_digest")
    joined = rows.select("*", key_hash).join(
        per_group.select("*", key_hash), ["_digest", *on], how
    )
    return joined.drop("_digest")


def with_group_totals(
    rows: DataFrame, group_cols: list[str], **aggs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The grouping columns must not be null."""
    rows = materialize_if_needed(rows)
    per_group = rows.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return join_skewed(rows, per_group, group_cols)


def get_hot_group_threshold(rows: DataFrame) -> int:
    """Return the row count at which a group is too large for one task."""
    return int(rows.sparkSession.conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))


def estimate_task_count(rows: DataFrame, *others: DataFrame) -> int:
    """Estimate the task count for the combined inputs, keeping rows per task bounded.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count.
    Logs compress so well that one task can end up sorting millions of rows. This triggers a count,
    so the inputs should be cheap to read.
    """
    spark = rows.sparkSession
    combined = rows.select(F.lit(1))
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    require_at_least(TASK_ROWS_SETTING, rows_per_task, 1)
    for other in others:
        combined = combined.union(other.select(F.lit(1)))
    row_count = combined.count()
    target_tasks = ceil(
        row_count * _TASKS_PER_HOT_GROUP / get_hot_group_threshold(rows)
    )
    return max(
        ceil(row_count / rows_per_task),
        min(target_tasks, spark.sparkContext.defaultParallelism),
        1,
    )


def find_hot_groups(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Detect hot keys by sampling. They affect only partitioning, not query results.

    Materialize the output before using it more than once.
    """
    threshold = get_hot_group_threshold(rows)
    sample_threshold = min(_HOT_GROUP_SAMPLE_ROWS, threshold)
    counts = (
        rows.select(*key_cols)
        .sample(sample_threshold / threshold, seed=0)
        .groupBy(*key_cols)
        .count()
    )
    return counts.filter(F.col("count") >= sample_threshold).drop("count")
