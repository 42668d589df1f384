"""Jobs that read a landed log: full scans, seeks and bounded batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.functions.sequence import checked_sequence_key
from shardtide.operators import batches, positions, records
from shardtide.options import MAX_RECORDS
from shardtide.plans.common import Inputs, resolve_work_dir
from shardtide.schemas import CONSUMER_RECORD_KEY, RECORD_KEY, SHARD_KEY
from shardtide.sources.exports import write_table
from shardtide.sources.state import TipStore

_SEEK_OUTPUT_COLUMNS = ["request_id", "sequence_number", *SHARD_KEY, "partition_key"]


def read_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each shard's record count, bytes, sequence number range and arrival time range."""
    return records.summarize_shards(Inputs(spark, data_dir)["log_records"])


def sequence_sort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sequence number with a lexicographically sortable key."""
    inputs = Inputs(spark, data_dir)
    landed = inputs["log_records"].select("sequence_number")
    requested = inputs["seek_requests"].select("sequence_number")
    return (
        landed.union(requested)
        .dropna()
        .distinct()
        .withColumn("seq_key", checked_sequence_key())
    )


def seek_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from each seek request's position onward."""
    inputs = Inputs(spark, data_dir)
    return positions.seek(inputs.keyed_log(), inputs["seek_requests"]).select(
        *_SEEK_OUTPUT_COLUMNS
    )


def seek_latest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """For each `LATEST` request, return the records after the shard's tip as of the request time.

    A tip is persisted when it is first resolved, so late-arriving records cannot change it.
    """
    inputs = Inputs(spark, data_dir)
    store = TipStore(spark, resolve_work_dir(spark, work_dir))
    tips = store.resolve(inputs["seek_requests"], inputs["log_records"])
    return positions.seek(
        inputs.record_keys(), positions.to_positions_after(tips, "tip_sequence_number")
    ).select(*_SEEK_OUTPUT_COLUMNS, "tip_sequence_number")


def validate_positions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each seek request, reporting the reason if it cannot be served."""
    inputs = Inputs(spark, data_dir)
    return positions.validate_positions(
        inputs["seek_requests"], inputs["shard_listing"], inputs["log_records"], strict
    ).select("request_id", "verdict", "tip_sequence_number")


def resume_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that each subscription would read if it started now."""
    inputs = Inputs(spark, data_dir)
    unread = positions.get_unread_records(
        inputs.keyed_log(), inputs.subscriptions(), inputs.checkpoints()
    )
    return unread.select(
        *CONSUMER_RECORD_KEY,
        "partition_key",
        F.col("checkpoint_seq").alias("resumed_after"),
    )


def take_per_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's next fetch: its first `max_records` unread records per shard."""
    inputs = Inputs(spark, data_dir)
    unread = positions.get_unread_records(
        inputs.keyed_log(), inputs.subscriptions(), inputs.checkpoints()
    )
    return batches.take_per_shard(
        unread.select(*CONSUMER_RECORD_KEY, "partition_key", "max_records"),
        F.col("max_records"),
    ).drop("max_records")


def fair_take(spark: SparkSession, data_dir: str, limit: int = 5000) -> DataFrame:
    """Read up to `limit` records per stream, round-robin across its shards."""
    return batches.take_round_robin(Inputs(spark, data_dir).record_keys(), limit)


def next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each running consumer's next batch: queued retries first, then new records."""
    inputs = Inputs(spark, data_dir)
    return batches.get_next_batch(
        inputs.current_status(), inputs["log_records"], inputs["subscriptions"]
    )


def order_shard_records(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    page_size: int = MAX_RECORDS,
) -> DataFrame:
    """Write the log to `ordered_log`, deduplicated, sorted within each shard and paginated."""
    ordered = records.order_records(Inputs(spark, data_dir)["log_records"], page_size)
    written = write_table(ordered, f"{resolve_work_dir(spark, work_dir)}/ordered_log")
    return written.select(*RECORD_KEY, "partition_key", "record_rank", "page_no")


def order_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find records with a lower sequence number than the shard's previously fetched record."""
    return records.find_order_violations(Inputs(spark, data_dir)["log_records"], strict)
