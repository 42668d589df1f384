"""Compute the delivery status of each record that a consumer emitted to its processor.

The delivery log has a row for every `emit`, `retry`, `ack` and `fail`. A *delivery* consists of the
rows for one record, epoch and consumer, ordered by `log_pos` and starting at the first emit. It
*settles* at its first ack, or at its first fail once the retry limit is reached, so a limit of 3
allows four attempts. Until then it is *open*. Duplicate rows are counted once.

A retry limit is either an integer or, for per-consumer limits, a column of the log.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shardtide.functions.sequence import sequence_key
from shardtide.operators.ordered import (
    sample_slice_boundaries,
    assign_slices,
    previous,
    running_count,
    scan,
    scan_in_one_task,
)
from shardtide.operators.skew import find_hot_groups, join_groups, estimate_task_count
from shardtide.options import RETRY_LIMIT, require_at_least
from shardtide.schemas import (
    CONSUMER_RECORD_KEY,
    CONSUMER_SHARD_KEY,
    DELIVERY_KEY,
    SHARD_EPOCH_KEY,
    SIGNAL_KEY,
    SUBSCRIPTION_KEY,
)
from shardtide.scratch import materialize

ACKED = "acked"
EXHAUSTED = "exhausted"
RETRY_QUEUED = "retry_queued"
IN_FLIGHT = "in_flight"

# Index of a contiguous range within a consumer's shard. Results are partitioned by consumer, shard
# and slice, so a downstream groupBy that includes these columns avoids another shuffle.
SLICE = "slice"

# Sort by the most selective column first so that most comparisons short-circuit.
_DELIVERY_SORT_COLUMNS = ["sequence_number", *SHARD_EPOCH_KEY, SLICE]


def is_kind(*kinds: str) -> Column:
    """Return whether a delivery log row has one of the given kinds."""
    return F.col("kind").isin(*kinds)


def is_settled() -> Column:
    """Return whether a `compute_record_status` row has a terminal status (acked or exhausted)."""
    return F.col("status").isin(ACKED, EXHAUSTED)


def can_settle(retry_limit: int | Column) -> Column:
    """Return whether a `trace_deliveries` row would settle its delivery if it were still open."""
    require_at_least("retry_limit", retry_limit, 0)
    is_exhausted = is_kind("fail") & (F.col("retries") >= retry_limit)
    return F.col("emitted") & (is_kind("ack") | is_exhausted)


def get_latest_epochs(deliveries: DataFrame) -> DataFrame:
    """Return the latest epoch per consumer and shard, which supersedes earlier in-flight state."""
    return deliveries.groupBy(*CONSUMER_SHARD_KEY).agg(F.max("epoch").alias("epoch"))


def trace_deliveries(
    deliveries: DataFrame,
    retry_limit: int | Column = RETRY_LIMIT,
    epochs: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate the log, optionally filter it to `epochs`, and add delivery state to each row.

    Adds `emitted` (this row or an earlier one is an emit), `is_further_emit`, `retries` (retry
    rows since the first emit, including this one) and `is_late` (the delivery already settled).

    Large shards are split into sequence number ranges (`slice`), and the log is shuffled once by
    slice, with the task count based on its size. A record normally has only a few rows. Hot
    records are processed separately and split by log position instead.
    """
    num_tasks = estimate_task_count(deliveries)

    def trace_by_slice(df: DataFrame) -> DataFrame:
        repartitioned = df.repartition(num_tasks, *CONSUMER_SHARD_KEY, SLICE)
        return _add_delivery_state(repartitioned, retry_limit, scan_in_one_task)

    boundaries = sample_slice_boundaries(
        deliveries, CONSUMER_SHARD_KEY, [sequence_key()], num_tasks
    )
    hot_keys = find_hot_groups(deliveries, CONSUMER_RECORD_KEY)
    if epochs is not None:
        deliveries = join_groups(deliveries, epochs, SHARD_EPOCH_KEY, "left_semi")
    sliced = assign_slices(
        deliveries, boundaries, [sequence_key()], SLICE, tasks=num_tasks
    )
    if hot_keys.isEmpty():
        return trace_by_slice(sliced)
    hot_keys = materialize(hot_keys)
    regular_rows = join_groups(sliced, hot_keys, CONSUMER_RECORD_KEY, "left_anti")
    hot_rows = join_groups(
        sliced, hot_keys, CONSUMER_RECORD_KEY, "left_semi"
    ).distinct()
    return trace_by_slice(regular_rows).unionByName(
        _add_delivery_state(hot_rows, retry_limit, scan)
    )


def _add_delivery_state(
    df: DataFrame, retry_limit: int | Column, scan_fn: Callable[..., DataFrame]
) -> DataFrame:
    scan_args = (_DELIVERY_SORT_COLUMNS, ["log_pos"])
    emit_count = F.col("emits")
    df = (
        scan_fn(
            df,
            *scan_args,
            emits=running_count(is_kind("emit")),
            last_pos=previous("log_pos")
        )
        .filter(~F.col("last_pos").eqNullSafe(F.col("log_pos")))
        .withColumns(
            {
                "emitted": emit_count > 0,
                "is_further_emit": is_kind("emit") & (emit_count > 1),
            }
        )
    )
    df = scan_fn(
        df, *scan_args, retries=running_count(F.col("emitted") & is_kind("retry"))
    )
    is_terminal = can_settle(retry_limit)
    df = scan_fn(df, *scan_args, settlings=running_count(is_terminal))
    return df.withColumns(
        {
            "retries": F.col("retries").cast("int"),
            "is_late": F.col("settlings") > is_terminal.cast("int"),
        }
    ).drop("emits", "last_pos", "settlings")


def _aggregate_per_delivery(
    deliveries: DataFrame, epochs: DataFrame | None = None, **aggregates: Column
) -> DataFrame:
    return (
        trace_deliveries(deliveries, epochs=epochs)
        .filter("emitted")
        .groupBy(*_DELIVERY_SORT_COLUMNS)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(*DELIVERY_KEY, SLICE, *aggregates)
    )


def _first_pos(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("log_pos")))


def _value_at_first_pos(value: Column | str, condition: Column) -> Column:
    return F.min_by(value, F.when(condition, F.col("log_pos")))


def _was_acked(is_terminal: Column) -> Column:
    """Aggregate to true if an ack settled the delivery, false if a fail did, or null if open."""
    return _value_at_first_pos(is_kind("ack"), is_terminal)


def _retries_used(is_terminal: Column) -> Column:
    return F.coalesce(F.min(F.when(is_terminal, F.col("retries"))), F.max("retries"))


def compute_record_status(
    deliveries: DataFrame,
    retry_limit: int | Column = RETRY_LIMIT,
    epochs: DataFrame | None = None,
) -> DataFrame:
    """Return one status row per delivery, optionally limited to `epochs` (see `get_latest_epochs`).

    `status` is `acked`, `exhausted`, `retry_queued` (open, and its last attempt failed) or
    `in_flight`. `retries` counts the retries before settling, and `fails` counts all fail rows.
    `emitted_pos` and `emitted_ts` come from the first emit, `settled_pos` and `settled_ts` from the
    settling row, and `queued_pos` from the fail that enqueued a `retry_queued` delivery.
    """
    is_terminal = can_settle(retry_limit)
    latest_attempt_first = F.struct((-F.col("retries")).alias("rank"), "log_pos")
    aggregated = _aggregate_per_delivery(
        deliveries,
        epochs,
        was_acked=_was_acked(is_terminal),
        retries=_retries_used(is_terminal),
        fails=F.count_if(is_kind("fail")).cast("int"),
        emitted_pos=F.min("log_pos"),
        emitted_ts=F.min_by("logged_ts", "log_pos"),
        settled_pos=_first_pos(is_terminal),
        settled_ts=_value_at_first_pos("logged_ts", is_terminal),
        last_failure=F.min(F.when(is_kind("fail"), latest_attempt_first)),
    )
    was_acked = F.col("was_acked")
    last_failure = F.col("last_failure")
    is_queued = was_acked.isNull() & (-last_failure["rank"] == F.col("retries"))
    status = (
        F.when(was_acked, ACKED)
        .when(~was_acked, EXHAUSTED)
        .when(is_queued, RETRY_QUEUED)
        .otherwise(IN_FLIGHT)
    )
    return aggregated.withColumns(
        {"status": status, "queued_pos": F.when(is_queued, last_failure["log_pos"])}
    ).drop("was_acked", "last_failure")


def group_across_epochs(per_delivery: DataFrame) -> GroupedData:
    """Group per-delivery rows by consumer and record without a shuffle.

    Expects the output of `compute_record_status` or `get_first_responses`.
    """
    return per_delivery.groupBy(*CONSUMER_RECORD_KEY, SLICE)


def get_first_responses(deliveries: DataFrame) -> DataFrame:
    """Return the timestamps of each delivery's first emit, first response and first ack.

    `failed` indicates whether the first response was a fail, and is null if there was no response.
    The retry limit does not affect the result.
    """
    is_response = is_kind("ack", "fail")
    return _aggregate_per_delivery(
        deliveries,
        emitted_ts=F.min_by("logged_ts", "log_pos"),
        answered_ts=_value_at_first_pos("logged_ts", is_response),
        failed=_value_at_first_pos(is_kind("fail"), is_response),
        acked_ts=_value_at_first_pos("logged_ts", is_kind("ack")),
    )


def number_attempts(
    deliveries: DataFrame, retry_limit: int | Column = RETRY_LIMIT
) -> DataFrame:
    """Return the log rows that took effect, with an attempt number that each retry increments."""
    return (
        trace_deliveries(deliveries, retry_limit)
        .filter(F.col("emitted") & ~F.col("is_further_emit") & ~F.col("is_late"))
        .select(*SIGNAL_KEY, "sequence_number", "kind", "retries")
        .withColumn("attempt", F.col("retries") + 1)
    )


def find_ignored_signals(
    deliveries: DataFrame, retry_limit: int | Column = RETRY_LIMIT
) -> DataFrame:
    """Return the log rows that had no effect, with `reason` `not_emitted` or `already_settled`."""
    reason = F.when(~F.col("emitted"), "not_emitted").when(
        F.col("is_late"), "already_settled"
    )
    return (
        trace_deliveries(deliveries, retry_limit)
        .select(*SIGNAL_KEY, "sequence_number", "kind", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def sweep_retry_limits(deliveries: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Simulate delivery outcomes per subscription under each retry limit, in a single pass."""
    outcomes = (
        F.struct(
            F.lit(limit).alias("retry_limit"),
            _was_acked(can_settle(limit)).alias("was_acked"),
            _retries_used(can_settle(limit)).alias("retries"),
        )
        for limit in limits
    )
    was_acked = F.col("was_acked")
    return (
        _aggregate_per_delivery(deliveries, outcomes=F.array(*outcomes))
        .select(*SUBSCRIPTION_KEY, F.inline("outcomes"))
        .groupBy(*SUBSCRIPTION_KEY, "retry_limit")
        .agg(
            F.count_if(was_acked).alias("acked"),
            F.count_if(~was_acked).alias("exhausted"),
            F.count_if(was_acked.isNull()).alias("still_open"),
            F.sum("retries").alias("retries"),
        )
    )
