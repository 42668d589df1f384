"""Select the next batch of records to deliver to a processor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.functions.sequence import max_sequence_number, sequence_key
from shardtide.operators.deliveries import RETRY_QUEUED
from shardtide.operators.ordered import limit_per_group, rank
from shardtide.operators.positions import to_positions_after, seek
from shardtide.operators.records import join_records, distinct_records
from shardtide.operators.shards import number_shards
from shardtide.operators.skew import join_groups, materialize_if_needed
from shardtide.options import MAX_RECORDS, option_or_default
from shardtide.schemas import (
    CONSUMER_RECORD_KEY,
    CONSUMER_SHARD_KEY,
    DELIVERY_KEY,
    RECORD_KEY,
    SHARD_KEY,
    SHARD_EPOCH_KEY,
    SUBSCRIPTION_KEY,
)


def take_per_shard(records: DataFrame, limit: int | Column = MAX_RECORDS) -> DataFrame:
    """Return each shard's first `limit` distinct records by sequence number, ranked in `take_rank`.

    If `records` has a `consumer` column, the limit applies per consumer and shard.
    """
    group_key = CONSUMER_SHARD_KEY if "consumer" in records.columns else SHARD_KEY
    return limit_per_group(records, group_key, [sequence_key()], limit, "take_rank")


def take_round_robin(records: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` records of each stream, taken round-robin across its shards.

    `turn` is the record's rank within its shard, and `take_rank` its rank in the stream's batch.
    """
    # Every shard contributes a record in the first round, so shards beyond the limit can be pruned.
    shards = number_shards(records.select(*SHARD_KEY).distinct()).filter(
        F.col("ordinal") < limit
    )
    candidates = distinct_records(join_groups(records, shards, SHARD_KEY))
    ranked_per_shard = limit_per_group(
        candidates, SHARD_KEY, [sequence_key()], limit, "turn"
    )
    batch = limit_per_group(
        ranked_per_shard, ["stream_name"], ["turn", "ordinal"], limit, "take_rank"
    )
    return batch.drop("ordinal")


def get_retry_queue(status: DataFrame) -> DataFrame:
    """Return the deliveries queued for retry, with `queue_rank` in failure order per shard."""
    queued = status.filter(F.col("status") == RETRY_QUEUED).select(
        *DELIVERY_KEY, "retries", "queued_pos"
    )
    return rank(queued, SHARD_EPOCH_KEY, ["queued_pos"], "queue_rank").withColumn(
        "queue_rank", F.col("queue_rank").cast("int")
    )


def get_retry_batch(status: DataFrame, records: DataFrame) -> DataFrame:
    """Join the retry queue to the original records and add the `next_attempt` number."""
    queue = get_retry_queue(status).withColumn("next_attempt", F.col("retries") + 2)
    return join_records(queue, records)


def get_next_batch(
    status: DataFrame, records: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return the next records to deliver per consumer and shard, up to `max_records`.

    Queued retries come first, in failure order, followed by the records after the highest sequence
    number emitted so far. `status` must contain only one epoch per consumer and shard.
    """
    status = materialize_if_needed(status.select(*CONSUMER_RECORD_KEY, "queued_pos"))
    emitted_through = status.groupBy(*CONSUMER_SHARD_KEY).agg(
        max_sequence_number().alias("emitted_through")
    )
    new_records = seek(
        records.select(*RECORD_KEY),
        to_positions_after(emitted_through, "emitted_through"),
    )
    is_retry = F.col("queued_pos").isNotNull()
    pending = (
        status.filter(is_retry)
        .unionByName(new_records.select(*CONSUMER_RECORD_KEY), allowMissingColumns=True)
        .join(
            subscriptions.select(*SUBSCRIPTION_KEY, "max_records"),
            SUBSCRIPTION_KEY,
            "left",
        )
    )
    order_by = [~is_retry, "queued_pos", sequence_key()]
    limit = option_or_default("max_records")
    batch = limit_per_group(pending, CONSUMER_SHARD_KEY, order_by, limit, "batch_rank")
    return batch.select(*CONSUMER_RECORD_KEY, is_retry.alias("is_retry"), "batch_rank")
