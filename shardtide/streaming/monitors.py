"""Stateful streaming views of a record log and its deliveries.

By default there is no watermark: late rows are never dropped, and state is retained for every row
or key. With a `watermark_delay`, such as `"6 hours"`, expired state is evicted and rows older than
the watermark are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shardtide.functions.sequence import sequence_key
from shardtide.functions.times import as_instant, as_utc
from shardtide.operators.deliveries import is_kind
from shardtide.operators.records import with_payload_sizes
from shardtide.schemas import RECORD_KEY, SHARD_KEY, SIGNAL_KEY, SUBSCRIPTION_KEY
from shardtide.sources.journal import UpsertTable
from shardtide.streaming.queries import EVERY_MINUTE, Trigger, start_foreach_batch


def deduplicate_stream(
    df: DataFrame, key_cols: list[str], time_col: str, watermark_delay: str | None
) -> DataFrame:
    """Keep the first row seen for each key, replacing `time_col` with `event_time`."""
    event_time_df = df.withColumn("event_time", as_instant(time_col)).drop(time_col)
    if watermark_delay is None:
        return event_time_df.dropDuplicates(key_cols)
    return event_time_df.withWatermark(
        "event_time", watermark_delay
    ).dropDuplicatesWithinWatermark(key_cols)


def shard_throughput(
    records: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Aggregate distinct records and payload bytes per shard and arrival minute (`minute_start`)."""
    payload_sizes = (
        with_payload_sizes(records)
        .select(*RECORD_KEY, "payload_bytes", "arrival_ts")
        .dropna()
    )
    return (
        deduplicate_stream(payload_sizes, RECORD_KEY, "arrival_ts", watermark_delay)
        .groupBy(*SHARD_KEY, F.window("event_time", "1 minute"))
        .agg(
            F.count("*").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.max("payload_bytes").alias("largest_payload"),
        )
        .withColumn("window", as_utc("window.start"))
        .withColumnRenamed("window", "minute_start")
    )


def failure_rates(
    deliveries: DataFrame,
    window_duration: str = "15 minutes",
    slide_duration: str = "5 minutes",
    watermark_delay: str | None = None,
) -> DataFrame:
    """Count distinct delivery log rows by kind for each subscription and sliding window.

    `failure_rate` is `fails / (acks + fails)`.
    """
    count_col_by_kind = {
        "emit": "emits",
        "retry": "retries",
        "ack": "acks",
        "fail": "fails",
    }
    signals = deliveries.select(*SIGNAL_KEY, "kind", "logged_ts")
    return (
        deduplicate_stream(signals, SIGNAL_KEY, "logged_ts", watermark_delay)
        .groupBy(
            *SUBSCRIPTION_KEY, F.window("event_time", window_duration, slide_duration)
        )
        .agg(
            *(
                F.count_if(is_kind(kind)).alias(name)
                for kind, name in count_col_by_kind.items()
            )
        )
        .withColumn("window", as_utc("window.start"))
        .withColumnRenamed("window", "period_start")
        .withColumn(
            "failure_rate", F.try_divide("fails", F.col("acks") + F.col("fails"))
        )
    )


def latest_per_key(records: DataFrame) -> DataFrame:
    """Return the latest record per stream and partition key. A null `arrival_ts` sorts as oldest."""
    sort_key = F.struct("arrival_ts", "shard_id", sequence_key())
    record = F.struct("shard_id", "sequence_number", "arrival_ts", "record_data")
    return (
        records.groupBy("stream_name", "partition_key")
        .agg(F.max_by(record, sort_key).alias("newest"))
        .select("stream_name", "partition_key", "newest.*")
    )


def start_streaming_upsert(
    table: UpsertTable,
    aggregates: DataFrame,
    state_path: str,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting each batch's changed rows.

    Replaying a batch is idempotent because it upserts the same rows.
    """
    return start_foreach_batch(
        aggregates, lambda updates, batch_id: table.upsert(updates), state_path, trigger
    )
