"""DataFrame operations on consumer checkpoints.

A checkpoint is the sequence number after which a consumer resumes a shard. A *checkpoints* table
has one `checkpoint_seq` per consumer and shard, null if unset. A *commits* table holds the
checkpoint history, in which the highest `commit_id` is current.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.functions.columns import empty_as_null, is_true
from shardtide.functions.sequence import (
    max_sequence_number,
    is_after,
    min_sequence_number,
    sequence_key,
)
from shardtide.operators.positions import find_first_record_since
from shardtide.operators.records import distinct_records, with_payload_sizes
from shardtide.operators.skew import join_groups, materialize_if_needed
from shardtide.schemas import CONSUMER_SHARD_KEY, RECORD_KEY, SHARD_KEY, SHARD_EPOCH_KEY


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit for each consumer and shard, with the commit count in `commits`.

    A cleared checkpoint is null; it never falls back to an earlier one.
    """
    return commits.groupBy(*CONSUMER_SHARD_KEY).agg(
        empty_as_null(F.max_by("checkpoint_seq", "commit_id")).alias("checkpoint_seq"),
        F.max("commit_id").alias("commit_id"),
        F.max_by("committed_ts", "commit_id").alias("committed_ts"),
        F.count_distinct("commit_id").alias("commits"),
    )


def get_stored_checkpoints(commits: DataFrame) -> DataFrame:
    """Return the current checkpoint for each consumer and shard."""
    return get_latest_commits(commits).select(*CONSUMER_SHARD_KEY, "checkpoint_seq")


def get_frontier_checkpoints(
    frontiers: DataFrame, frontier_col: str = "frontier"
) -> DataFrame:
    """Convert frontiers to checkpoints, skipping shards that have no frontier to commit."""
    return frontiers.filter(F.col(frontier_col).isNotNull()).select(
        *CONSUMER_SHARD_KEY, F.col(frontier_col).alias("checkpoint_seq")
    )


def get_safe_checkpoints(
    frontiers: DataFrame, epochs: DataFrame, stored_checkpoints: DataFrame
) -> DataFrame:
    """Return each shard's frontier in the given epoch, falling back to its stored checkpoint.

    `origin` indicates which source was used.
    """
    origin = (
        F.when(F.col("frontier").isNotNull(), "frontier")
        .when(F.col("checkpoint_seq").isNotNull(), "stored")
        .otherwise("none")
    )
    return (
        epochs.join(frontiers, SHARD_EPOCH_KEY, "left")
        .join(stored_checkpoints, CONSUMER_SHARD_KEY, "full")
        .select(
            *SHARD_EPOCH_KEY,
            F.coalesce("frontier", "checkpoint_seq").alias("checkpoint_seq"),
            origin.alias("origin"),
        )
    )


def get_changed_checkpoints(
    checkpoints: DataFrame, stored_checkpoints: DataFrame
) -> DataFrame:
    """Return checkpoints that differ as strings from the stored ones; `moves_back` flags rewinds."""
    old_seq = F.col("old_checkpoint")
    new_seq = F.col("new_checkpoint")
    return (
        checkpoints.withColumnRenamed("checkpoint_seq", "new_checkpoint")
        .join(
            stored_checkpoints.withColumnRenamed("checkpoint_seq", "old_checkpoint"),
            CONSUMER_SHARD_KEY,
            "left",
        )
        .filter(~new_seq.eqNullSafe(old_seq))
        .select(*CONSUMER_SHARD_KEY, old_seq, new_seq)
        .withColumn(
            "moves_back", is_true(old_seq.isNotNull() & is_after(old_seq, new_seq))
        )
    )


def plan_rewind(
    checkpoints: DataFrame, records: DataFrame, rewind_ts: datetime
) -> DataFrame:
    """Return the checkpoint rewinds needed to replay all records since `rewind_ts`.

    `new_checkpoint` is the last record before the shard's first one since `rewind_ts`, or null if
    there is none. `records_reopened` counts the records to be replayed. Computing it takes an extra
    scan of the records, which Spark prunes if the column is unused.
    """
    targets = materialize_if_needed(find_first_record_since(records, rewind_ts))
    record_keys = records.select(*RECORD_KEY)
    is_before_target = sequence_key() < sequence_key("first_number")
    new_checkpoints = (
        join_groups(record_keys, targets, SHARD_KEY)
        .filter(is_before_target)
        .groupBy(*SHARD_KEY)
        .agg(max_sequence_number().alias("new_checkpoint"))
    )
    checkpoints_to_rewind = materialize_if_needed(
        checkpoints.withColumnRenamed("checkpoint_seq", "old_checkpoint")
        .join(targets, SHARD_KEY)
        .filter(sequence_key("old_checkpoint") >= sequence_key("first_number"))
    )
    checkpoint_key = [*SHARD_KEY, "old_checkpoint"]
    reopened_counts = (
        join_groups(record_keys, checkpoints_to_rewind, SHARD_KEY)
        .filter(~is_before_target & ~is_after("sequence_number", "old_checkpoint"))
        .groupBy(*checkpoint_key)
        .agg(F.count_distinct("sequence_number").alias("records_reopened"))
    )
    return (
        checkpoints_to_rewind.select("consumer", *checkpoint_key)
        .distinct()
        .join(new_checkpoints, SHARD_KEY, "left")
        .join(reopened_counts, checkpoint_key, "left")
        .select(
            *CONSUMER_SHARD_KEY, "old_checkpoint", "new_checkpoint", "records_reopened"
        )
    )


def compute_trim_points(checkpoints: DataFrame) -> DataFrame:
    """Return each shard's lowest checkpoint as `trim_through`.

    A shard is included only if every consumer of the stream has a checkpoint for it.
    """
    consumer_counts = checkpoints.groupBy("stream_name").agg(
        F.count_distinct("consumer").alias("readers")
    )
    per_shard = checkpoints.groupBy(*SHARD_KEY).agg(
        F.count("checkpoint_seq").alias("readers"),
        min_sequence_number("checkpoint_seq").alias("trim_through"),
    )
    return per_shard.join(consumer_counts, ["stream_name", "readers"]).select(
        *SHARD_KEY, "trim_through"
    )


def mark_consumed(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Add each shard's `trim_through` and an `is_kept` flag for records a consumer still needs."""
    return join_groups(
        records, compute_trim_points(checkpoints), SHARD_KEY, "left"
    ).withColumn("is_kept", is_after("sequence_number", "trim_through"))


def build_trim_report(marked_records: DataFrame) -> DataFrame:
    """Summarise what a trim removes and retains per shard, given the output of `mark_consumed`."""
    is_kept = F.col("is_kept")
    return (
        with_payload_sizes(marked_records)
        .select(*RECORD_KEY, "trim_through", "is_kept", "payload_bytes")
        .transform(distinct_records)
        .groupBy(*SHARD_KEY, "trim_through")
        .agg(
            F.count_if(~is_kept).alias("removed_records"),
            F.count_if(is_kept).alias("kept_records"),
            F.sum(F.when(is_kept, 0).otherwise(F.col("payload_bytes"))).alias(
                "removed_bytes"
            ),
        )
    )
