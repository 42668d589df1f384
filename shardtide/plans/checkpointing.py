"""Jobs that compute, commit, rewind and migrate checkpoints.

Jobs that commit use `work_dir` as the state directory. If it has no checkpoints yet, the store is
initialized from the `checkpoint_commits` table.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.operators import checkpoints, frontier, legacy_state, positions, signals
from shardtide.operators.records import distinct_records
from shardtide.plans.common import Inputs, resolve_work_dir
from shardtide.schemas import CONSUMER_SHARD_KEY
from shardtide.scratch import materialize
from shardtide.sources.exports import write_report, write_table
from shardtide.sources.state import CheckpointStore


def _open_checkpoint_store(
    spark: SparkSession, inputs: Inputs, state_dir: str
) -> CheckpointStore:
    return CheckpointStore(spark, state_dir).start_from(
        inputs.or_empty("checkpoint_commits")
    )


def _compute_safe_checkpoints(inputs: Inputs) -> DataFrame:
    return checkpoints.get_frontier_checkpoints(
        frontier.compute_shard_frontiers(inputs.current_status())
    )


def restart_replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's resume position and replay counts after a commit and restart."""
    inputs = Inputs(spark, data_dir)
    return frontier.build_restart_report(inputs.current_status(), inputs.current_epochs)


def read_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest commit per consumer and shard, or no rows if there is no history."""
    return checkpoints.get_latest_commits(
        Inputs(spark, data_dir).or_empty("checkpoint_commits")
    )


def checkpoint_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shard's safe checkpoint, falling back to the stored checkpoint."""
    inputs = Inputs(spark, data_dir)
    frontiers = frontier.compute_shard_frontiers(inputs.current_status())
    return checkpoints.get_safe_checkpoints(
        frontiers, inputs.current_epochs, inputs.checkpoints()
    )


def changed_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that `commit_checkpoints` would make."""
    inputs = Inputs(spark, data_dir)
    return checkpoints.get_changed_checkpoints(
        _compute_safe_checkpoints(inputs), inputs.checkpoints()
    )


def commit_checkpoints(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Commit the safe checkpoints that have changed and return the store's latest commits."""
    inputs = Inputs(spark, data_dir)
    store = _open_checkpoint_store(spark, inputs, resolve_work_dir(spark, work_dir))
    store.commit(_compute_safe_checkpoints(inputs))
    return store.latest().drop("committed_ts")


def commit_late_signals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply signals received while consumers were paused and commit the frontiers that advance.

    Signals that match no pending record are written to the `unusable_signals` report.
    """
    inputs = Inputs(spark, data_dir)
    state_dir = resolve_work_dir(spark, work_dir)
    current_runs = materialize(inputs.current_runs())
    late_signals = signals.parse_signals(inputs["late_signals"])
    write_report(
        signals.unusable_signals(late_signals, current_runs),
        state_dir,
        "unusable_signals",
    )

    updated_runs = signals.apply_signals(current_runs, late_signals)
    frontiers = materialize(
        frontier.compute_frontier_advances(updated_runs, inputs.current_epochs)
    )
    advanced = frontiers.filter(
        ~F.col("frontier_after").eqNullSafe(F.col("frontier_before"))
    )
    store = _open_checkpoint_store(spark, inputs, state_dir)
    store.commit(checkpoints.get_frontier_checkpoints(advanced, "frontier_after"))
    return frontiers


def replay_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """List emitted records that would be replayed after a crash, flagging those already settled."""
    inputs = Inputs(spark, data_dir)
    return frontier.get_replay_set(inputs.current_status(), inputs.checkpoints())


def checkpoint_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct when and how far each shard's safe checkpoint advanced."""
    return frontier.build_checkpoint_timeline(Inputs(spark, data_dir).status())


def checkpoint_interval_sweep(
    spark: SparkSession,
    data_dir: str,
    intervals_ms: Sequence[int] = (5_000, 60_000, 300_000),
) -> DataFrame:
    """Compare checkpoint intervals by commit count and worst-case replay after a crash."""
    return frontier.sweep_commit_intervals(
        checkpoint_timeline(spark, data_dir), intervals_ms
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between each stored checkpoint and the end of its shard."""
    inputs = Inputs(spark, data_dir)
    return positions.compute_consumer_lag(
        inputs["log_records"], inputs.subscriptions(), inputs.checkpoints()
    )


def rewind_to_time(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    moment: datetime = datetime(2024, 3, 5),
) -> DataFrame:
    """Rewind checkpoints in a single commit so that all records since `moment` are replayed.

    Checkpoints that had to be cleared are listed in the `cleared_checkpoints` report. This
    library's consumers restart those shards from the oldest record; external consumers must too.
    """
    inputs = Inputs(spark, data_dir)
    state_dir = resolve_work_dir(spark, work_dir)
    store = _open_checkpoint_store(spark, inputs, state_dir)
    rewinds = materialize(
        checkpoints.plan_rewind(store.checkpoints(), inputs["log_records"], moment)
    )
    write_report(
        rewinds.filter(F.col("new_checkpoint").isNull()),
        state_dir,
        "cleared_checkpoints",
    )
    store.commit(
        rewinds.select(
            *CONSUMER_SHARD_KEY, F.col("new_checkpoint").alias("checkpoint_seq")
        )
    )
    return rewinds


def trim_consumed_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write records that any consumer still needs to `trimmed_log` and report the trim counts."""
    inputs = Inputs(spark, data_dir)
    log = inputs["log_records"]
    flagged_log = checkpoints.mark_consumed(log, inputs.checkpoints())
    retained_records = distinct_records(
        flagged_log.filter("is_kept").select(*log.columns)
    )
    write_table(retained_records, f"{resolve_work_dir(spark, work_dir)}/trimmed_log")
    return checkpoints.build_trim_report(flagged_log)


def migrate_legacy_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Import checkpoints from a legacy state store dump for shards without a commit.

    Corrupt nodes are skipped and written to the `corrupt_state_nodes` report.
    """
    inputs = Inputs(spark, data_dir)
    state_dir = resolve_work_dir(spark, work_dir)
    nodes = materialize(legacy_state.parse_state_nodes(inputs["state_nodes"]))
    corrupt_nodes = nodes.filter(F.col("legacy_status") == legacy_state.CORRUPT)
    write_report(
        corrupt_nodes.drop("legacy_status", "legacy_seq"),
        state_dir,
        "corrupt_state_nodes",
    )

    store = _open_checkpoint_store(spark, inputs, state_dir)
    plan = legacy_state.plan_migration(nodes, store.checkpoints())
    store.commit(
        plan.filter("imported").withColumnRenamed("legacy_seq", "checkpoint_seq")
    )
    return plan.join(store.checkpoints(), CONSUMER_SHARD_KEY, "left")


def export_legacy_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    prefix: str = "log_state",
) -> DataFrame:
    """Write the current checkpoints to `state_nodes` in the legacy state store format."""
    nodes = legacy_state.to_state_nodes(Inputs(spark, data_dir).checkpoints(), prefix)
    return write_table(nodes, f"{resolve_work_dir(spark, work_dir)}/state_nodes")
