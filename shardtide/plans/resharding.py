"""Resharding jobs: shard catalog, lineage and consumer shard lists after splits and merges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shardtide.operators import lineage, shards
from shardtide.operators.landing import get_landing_positions
from shardtide.operators.positions import count_unread
from shardtide.plans.common import Inputs, resolve_work_dir
from shardtide.schemas import CONSUMER_RECORD_KEY, CONSUMER_SHARD_KEY
from shardtide.scratch import materialize
from shardtide.sources.exports import write_report
from shardtide.sources.state import CheckpointStore, ShardListStore


def shard_catalog(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one row per shard, with its ordinal within the stream ordered by shard number."""
    return shards.build_shard_catalog(Inputs(spark, data_dir)["shard_listing"], strict)


def pin_shard_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Persist a shard list for each subscription that has none, and return all stored lists."""
    inputs = Inputs(spark, data_dir)
    store = ShardListStore(spark, resolve_work_dir(spark, work_dir)).start_from(
        inputs["pinned_shards"]
    )
    previous_lists = store.lists()
    store.pin(inputs["subscriptions"], inputs["shard_listing"])
    return shards.flag_new_shards(store.lists(), previous_lists).withColumnRenamed(
        "is_new", "newly_pinned"
    )


def reactivate_after_reshard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh each subscription's shard list, assign shards to tasks and resolve start positions.

    The positions are written to the `start_positions` report. Checkpoints are left unchanged,
    even for shards that are no longer listed.
    """
    inputs = Inputs(spark, data_dir)
    state_dir = resolve_work_dir(spark, work_dir)
    subscriptions = inputs.subscriptions()
    listing = inputs["shard_listing"]
    shard_list_store = ShardListStore(spark, state_dir).start_from(
        inputs["pinned_shards"]
    )
    checkpoint_store = CheckpointStore(spark, state_dir).start_from(
        inputs["checkpoint_commits"]
    )
    start_positions = materialize(
        shards.plan_restart(
            subscriptions,
            listing,
            shard_list_store.lists(),
            checkpoint_store.checkpoints(),
        ).select(
            *CONSUMER_RECORD_KEY, "task_index", "is_new", "checkpoint_seq", "seek_type"
        )
    )
    write_report(start_positions, state_dir, "start_positions")
    shard_list_store.refresh(subscriptions, listing)
    return count_unread(inputs["log_records"], start_positions).drop("sequence_number")


def reshard_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each stored shard list against the listing, marking shards as added, removed or kept."""
    inputs = Inputs(spark, data_dir)
    return shards.diff_shard_lists(inputs["pinned_shards"], inputs["shard_listing"])


def reshard_backlog_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the backlog that `LATEST` consumers would skip in shards without a checkpoint."""
    inputs = Inputs(spark, data_dir)
    return shards.compute_backlog_at_risk(
        inputs.subscriptions(),
        inputs["shard_listing"],
        inputs["pinned_shards"],
        inputs.checkpoints(),
        inputs["log_records"],
    )


def rebalance_load(
    spark: SparkSession, data_dir: str, task_counts: Sequence[int] = (2, 4, 8, 16)
) -> DataFrame:
    """Compute per-reader load if a stream's shards were rebalanced for each of `task_counts`."""
    inputs = Inputs(spark, data_dir)
    return shards.compute_reader_loads(
        inputs["shard_listing"], inputs["log_records"], task_counts
    )


def drained_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the closed shards that each subscription has fully consumed."""
    inputs = Inputs(spark, data_dir)
    landing_positions = get_landing_positions(inputs["fetch_status"])
    return shards.flag_drained_shards(
        inputs.subscriptions(), landing_positions, inputs.checkpoints()
    )


def shard_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct children of every listed shard."""
    return lineage.get_shard_children(Inputs(spark, data_dir)["shard_listing"])


def shard_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive ancestors of each shard."""
    return lineage.get_shard_ancestors(Inputs(spark, data_dir)["shard_listing"])


def shard_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shards into independently readable families, and compute each shard's generation."""
    return lineage.compute_shard_families(Inputs(spark, data_dir)["shard_listing"])


def readable_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the shards that each subscription can read now without violating parent-first order."""
    inputs = Inputs(spark, data_dir)
    drain_status = drained_shards(spark, data_dir).select(
        *CONSUMER_SHARD_KEY, "drained"
    )
    return lineage.flag_readable_shards(
        inputs["subscriptions"], inputs["shard_listing"], drain_status
    )


def parent_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each partition key's records in parent-first order across splits and merges."""
    inputs = Inputs(spark, data_dir)
    return lineage.rank_parent_first(inputs.record_keys(), inputs["shard_listing"])
