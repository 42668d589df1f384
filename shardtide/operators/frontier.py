"""Compute the highest safe checkpoint for each shard and find the records blocking it.

Responses can arrive out of order, so the highest acknowledged record is not a safe checkpoint:
restarting from it would lose every open record below it. The *frontier* is the highest settled
sequence number with no open record below it.

`status_df` arguments come from `compute_record_status`, and `runs` from `compute_settled_runs`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.functions.sequence import (
    max_sequence_number,
    is_after,
    min_sequence_number,
    sequence_key,
)
from shardtide.functions.times import as_instant
from shardtide.operators.deliveries import (
    ACKED,
    EXHAUSTED,
    IN_FLIGHT,
    RETRY_QUEUED,
    SLICE,
    is_settled,
)
from shardtide.operators.ordered import (
    running_count,
    running_max,
    running_sum,
    scan,
    scan_in_one_task,
    scan_with_slices,
)
from shardtide.operators.skew import (
    join_groups,
    materialize_if_needed,
    estimate_task_count,
    with_group_totals,
)
from shardtide.options import require_at_least
from shardtide.schemas import (
    CONSUMER_SHARD_KEY,
    DELIVERY_KEY,
    SHARD_EPOCH_KEY,
    SIGNAL_KEY,
    SUBSCRIPTION_KEY,
)

_SLICE_KEY = [SLICE, *SHARD_EPOCH_KEY]


def _compute_slice_runs(status_df: DataFrame) -> DataFrame:
    """Compute runs independently for each slice, reusing the existing partitioning."""
    settled = is_settled()
    details = F.struct("sequence_number", "status", "retries", "fails", "emitted_ts")
    settled_row_number = F.when(settled, F.col("place"))
    return (
        scan_in_one_task(
            status_df,
            _SLICE_KEY,
            [sequence_key()],
            place=running_sum(F.lit(1)),
            run=running_count(~settled),
        )
        .groupBy(*_SLICE_KEY, "run")
        .agg(
            F.first(F.when(~settled, details), ignorenulls=True).alias("opener"),
            F.min_by("sequence_number", settled_row_number).alias("first_settled"),
            F.max_by("sequence_number", settled_row_number).alias("last_settled"),
            F.count_if(settled).alias("records"),
            F.count_if(F.col("status") == ACKED).alias(ACKED),
        )
    )


def compute_settled_runs(status_df: DataFrame) -> DataFrame:
    """Aggregate the deliveries of each shard and epoch into numbered runs, in sequence order.

    Each `run` from 1 onward is one open delivery, with its status columns, and the settled
    deliveries directly after it. Run 0 holds any settled deliveries below the lowest open one.
    A run's settled deliveries are summarized by `first_settled`, `last_settled`, their total count
    (`records`) and their `acked` count.

    Each slice is pre-aggregated within its partition, so only the runs are shuffled.
    """
    slice_runs = _compute_slice_runs(status_df).withColumnRenamed("run", "piece")
    run_number = running_count(F.col("opener").isNotNull())
    return (
        scan(slice_runs, SHARD_EPOCH_KEY, [SLICE, "piece"], run=run_number)
        .groupBy(*SHARD_EPOCH_KEY, "run")
        .agg(
            F.first("opener", ignorenulls=True).alias("opener"),
            min_sequence_number("first_settled").alias("first_settled"),
            max_sequence_number("last_settled").alias("last_settled"),
            F.sum("records").alias("records"),
            F.sum(ACKED).alias(ACKED),
        )
        .select("*", "opener.*")
        .drop("opener")
    )


def _value_for_run(run_number: int, column: str) -> Column:
    return F.max(F.when(F.col("run") == run_number, F.col(column)))


def _frontier() -> Column:
    return _value_for_run(0, "last_settled").alias("frontier")


def _count_held_back() -> Column:
    return F.sum(F.when(F.col("run") > 0, F.col("records")).otherwise(0)).alias(
        "held_back"
    )


def compute_shard_frontiers(status_df: DataFrame) -> DataFrame:
    """Return the `frontier` and `lowest_open` record for each consumer, shard and epoch.

    `emitted` counts all deliveries, `open_records` the open ones, and `held_back` the settled
    ones above the frontier. Only one row per slice is shuffled.
    """
    slice_summaries = (
        _compute_slice_runs(status_df)
        .groupBy(*_SLICE_KEY)
        .agg(
            _frontier(),
            _value_for_run(1, "opener.sequence_number").alias("lowest_open"),
            F.sum("records").alias("settled"),
            F.max("run").alias("open_records"),
            _count_held_back(),
        )
    )
    with_open_counts = scan_in_one_task(
        slice_summaries, SHARD_EPOCH_KEY, [SLICE], opens=running_sum("open_records")
    )
    prior_slices_settled = F.col("opens") == F.col("open_records")
    blocked_count = F.when(prior_slices_settled, F.col("held_back")).otherwise(
        F.col("settled")
    )
    return with_open_counts.groupBy(*SHARD_EPOCH_KEY).agg(
        max_sequence_number(F.when(prior_slices_settled, F.col("frontier"))).alias(
            "frontier"
        ),
        min_sequence_number("lowest_open").alias("lowest_open"),
        F.sum(F.col("settled") + F.col("open_records")).alias("emitted"),
        F.sum("open_records").alias("open_records"),
        F.sum(blocked_count).alias("held_back"),
    )


def compute_frontier_advances(runs: DataFrame, epochs: DataFrame) -> DataFrame:
    """Return the frontier of each of `epochs` before and after `apply_signals` updated `runs`."""
    run_number = F.col("run")
    first_open_run = F.col("barrier")
    with_first_open = with_group_totals(
        runs, SHARD_EPOCH_KEY, barrier=F.min(F.when(~is_settled(), run_number))
    )
    committable_run = F.when(
        first_open_run.isNull() | (run_number < first_open_run), run_number
    )
    advances = with_first_open.groupBy(*SHARD_EPOCH_KEY).agg(
        _frontier().alias("frontier_before"),
        F.max_by(F.coalesce("last_settled", "sequence_number"), committable_run).alias(
            "frontier_after"
        ),
        F.count_if(is_settled()).alias("newly_settled"),
    )
    return epochs.join(advances, SHARD_EPOCH_KEY, "left").drop("epoch").fillna(0)


def build_restart_report(status_df: DataFrame, epochs: DataFrame) -> DataFrame:
    """Report the restart position and the number of records to replay for each of `epochs`."""
    frontiers = epochs.join(compute_shard_frontiers(status_df), SHARD_EPOCH_KEY, "left")
    return frontiers.fillna(0, ["emitted", "open_records", "held_back"]).select(
        *SHARD_EPOCH_KEY,
        F.col("frontier").alias("resume_after"),
        "emitted",
        (F.col("open_records") + F.col("held_back")).alias("read_again"),
        F.col("held_back").alias("already_settled"),
    )


def summarize_shard_progress(runs: DataFrame) -> DataFrame:
    """Return delivery counts by status, the frontier and consumer state size per shard and epoch.

    `tracked` counts one state entry per open delivery and one per settled run blocked by one.
    """
    return runs.groupBy(*SHARD_EPOCH_KEY).agg(
        F.sum(ACKED).alias(ACKED),
        F.sum(F.col("records") - F.col(ACKED)).alias(EXHAUSTED),
        *(
            F.count_if(F.col("status") == name).alias(name)
            for name in (RETRY_QUEUED, IN_FLIGHT)
        ),
        _frontier(),
        (F.max("run") + F.count_if((F.col("run") > 0) & (F.col("records") > 0))).alias(
            "tracked"
        ),
    )


def get_settled_ranges(runs: DataFrame) -> DataFrame:
    """Return each contiguous run of settled deliveries. Sequence number gaps do not split a run."""
    return runs.filter(F.col("records") > 0).select(
        *SHARD_EPOCH_KEY,
        F.col("first_settled").alias("first_sequence_number"),
        F.col("last_settled").alias("last_sequence_number"),
        "records",
        (F.col("run") > 0).alias("behind_open"),
    )


def find_blocking_records(runs: DataFrame) -> DataFrame:
    """Return the lowest open delivery, if any, for each shard and epoch.

    `held_back` counts the settled deliveries above it, and `would_free` counts those that the
    frontier would advance past if it settled.
    """
    blocker_columns = (
        _value_for_run(1, name).alias(name)
        for name in ("sequence_number", "emitted_ts", "fails")
    )
    return (
        runs.filter(F.col("run") > 0)
        .groupBy(*SHARD_EPOCH_KEY)
        .agg(
            *blocker_columns,
            _count_held_back(),
            _value_for_run(1, "records").alias("would_free"),
        )
    )


def get_replay_set(status_df: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the deliveries above the stored checkpoint, which would be replayed after a crash."""
    emitted = status_df.select(*DELIVERY_KEY, is_settled().alias("is_duplicate"))
    return (
        join_groups(emitted, checkpoints, CONSUMER_SHARD_KEY, "left")
        .filter(is_after("sequence_number", "checkpoint_seq"))
        .select(*DELIVERY_KEY, "checkpoint_seq", "is_duplicate")
    )


def build_checkpoint_timeline(status_df: DataFrame) -> DataFrame:
    """Return each frontier advance with its triggering log row, new position and record count.

    The frontier passes a delivery once it and all lower ones have settled. A single advance can
    cover an entire shard, so record counts are pre-aggregated per slice before the shuffle.
    """
    terminal_event = F.struct(
        F.col("settled_pos").isNull().alias("never"),
        F.col("settled_pos").alias("log_pos"),
        F.col("settled_ts").alias("logged_ts"),
    )
    settlements = materialize_if_needed(
        status_df.select(*DELIVERY_KEY, "settled_pos", "settled_ts")
    )
    latest_terminal_event = running_max(terminal_event)
    return (
        scan_with_slices(
            settlements,
            SHARD_EPOCH_KEY,
            [sequence_key()],
            SLICE,
            passed=latest_terminal_event,
        )
        .filter(~F.col("passed.never"))
        .groupBy("passed.log_pos", *_SLICE_KEY)
        .agg(
            max_sequence_number().alias("checkpoint_seq"),
            F.count("*").alias("records_passed"),
            F.max("passed.logged_ts").alias("logged_ts"),
        )
        .repartition(estimate_task_count(settlements), *SIGNAL_KEY)
        .groupBy(*SIGNAL_KEY)
        .agg(
            max_sequence_number("checkpoint_seq").alias("checkpoint_seq"),
            F.sum("records_passed").alias("records_passed"),
            F.max("logged_ts").alias("logged_ts"),
        )
    )


def sweep_commit_intervals(
    timeline: DataFrame, intervals_ms: Sequence[int]
) -> DataFrame:
    """Simulate each commit interval per subscription, given `build_checkpoint_timeline` output.

    `commits` counts the shard checkpoints written. `most_uncommitted` is the maximum number of
    records covered by one commit, all of which would be replayed after a crash just before it.
    """
    for interval_ms in intervals_ms:
        require_at_least("interval_ms", interval_ms, 1)
    period = F.floor(F.unix_millis(as_instant("logged_ts")) / F.col("interval_ms"))
    advances = (
        materialize_if_needed(
            timeline.select(*SHARD_EPOCH_KEY, "logged_ts", "records_passed")
        )
        .withColumn("interval_ms", F.explode(F.lit(list(intervals_ms))))
        .withColumn("period", period)
    )
    commit_key = [*SHARD_EPOCH_KEY, "interval_ms", "period"]
    return (
        advances.repartition(estimate_task_count(advances), *commit_key)
        .groupBy(*commit_key)
        .agg(F.sum("records_passed").alias("covered"))
        .groupBy(*SUBSCRIPTION_KEY, "interval_ms")
        .agg(
            F.sum("covered").alias("records_passed"),
            F.count("*").alias("commits"),
            F.max("covered").alias("most_uncommitted"),
        )
    )


def compute_peak_pending(status_df: DataFrame) -> DataFrame:
    """Return the peak pending delivery count, its first log position and the final count."""
    deltas = F.array(
        F.struct(F.col("emitted_pos").alias("log_pos"), F.lit(1).alias("change")),
        F.struct(F.col("settled_pos").alias("log_pos"), F.lit(-1).alias("change")),
    )
    events = status_df.select(*SHARD_EPOCH_KEY, F.inline(deltas)).filter(
        F.col("log_pos").isNotNull()
    )
    return (
        scan(events, SHARD_EPOCH_KEY, ["log_pos"], pending=running_sum("change"))
        .groupBy(*SHARD_EPOCH_KEY)
        .agg(
            F.max("pending").alias("peak"),
            F.min_by("log_pos", F.struct(-F.col("pending"), "log_pos")).alias(
                "peak_pos"
            ),
            F.sum("change").alias("pending_at_end"),
        )
    )
