"""Jobs for delivery attempts, retries and dead letters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shardtide.functions.payloads import payload_hex
from shardtide.operators import batches, deliveries, frontier, processing
from shardtide.operators import dead_letters as letters
from shardtide.operators.processing import Processor
from shardtide.operators.records import join_records, distinct_records
from shardtide.options import RETRY_LIMIT
from shardtide.plans.common import Inputs, growing_buffer_processor, resolve_work_dir
from shardtide.schemas import CONSUMER_RECORD_KEY, DELIVERY_KEY, RECORD_KEY
from shardtide.scratch import materialize
from shardtide.sources.dead_letter_queue import DeadLetterQueue
from shardtide.sources.exports import write_table


def record_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each emitted record's status: acked, exhausted, queued for retry or in flight."""
    status = Inputs(spark, data_dir).status()
    return status.select(
        *DELIVERY_KEY, "status", "retries", "queued_pos", "settled_pos"
    )


def number_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an attempt number to each delivery log row that took effect."""
    return deliveries.number_attempts(Inputs(spark, data_dir)["deliveries"])


def ignored_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivery log rows that were ignored because they arrived too early or too late."""
    return deliveries.find_ignored_signals(Inputs(spark, data_dir)["deliveries"])


def shard_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's delivery counts by status, along with its frontier and state size."""
    return frontier.summarize_shard_progress(
        frontier.compute_settled_runs(Inputs(spark, data_dir).status())
    )


def settled_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each shard's settled deliveries into sequence number ranges."""
    return frontier.get_settled_ranges(
        frontier.compute_settled_runs(Inputs(spark, data_dir).status())
    )


def blocking_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the record blocking each shard's checkpoint and how much settling it would unblock."""
    inputs = Inputs(spark, data_dir)
    blockers = frontier.find_blocking_records(inputs.current_runs())
    return join_records(blockers, inputs.record_keys(), "left").select(
        *blockers.columns, "partition_key"
    )


def peak_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of pending records per shard, for sizing a pending-record limit."""
    return frontier.compute_peak_pending(Inputs(spark, data_dir).status())


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records queued for retry, in failure order within each shard."""
    return batches.get_retry_queue(Inputs(spark, data_dir).status())


def retry_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the partition key and payload of each record to retry in the current epochs."""
    inputs = Inputs(spark, data_dir)
    return batches.get_retry_batch(
        inputs.current_status(), inputs["log_records"]
    ).select(
        *DELIVERY_KEY, "queue_rank", "next_attempt", "partition_key", payload_hex()
    )


def retry_limit_sweep(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = (0, 1, 2, 3)
) -> DataFrame:
    """Evaluate the delivery log under each retry limit to compare skipped records and retries."""
    return deliveries.sweep_retry_limits(Inputs(spark, data_dir)["deliveries"], limits)


def process_with_retry(
    spark: SparkSession,
    data_dir: str,
    processor: Processor | None = None,
    retry_limit: int = RETRY_LIMIT,
) -> DataFrame:
    """Run a processor over the log, retrying only failed records, and return every attempt."""
    log = distinct_records(Inputs(spark, data_dir)["log_records"])
    attempts = processing.process_with_retry(
        log,
        processor or growing_buffer_processor(),
        retry_limit,
        store=lambda df: materialize(processing.drop_accepted_payloads(df)),
    )
    return attempts.select(
        *RECORD_KEY,
        "attempt",
        processing.dispatch_kind().alias("sent_as"),
        processing.response_kind().alias("answer"),
        "is_final",
    )


def dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write records that exhausted their retries, including payloads, to `dead_letters`."""
    inputs = Inputs(spark, data_dir)
    exhausted_records = letters.dead_letters(inputs.status(), inputs["log_records"])
    output = write_table(
        exhausted_records, f"{resolve_work_dir(spark, work_dir)}/dead_letters"
    )
    return output.select(
        *DELIVERY_KEY, "retries", "failed_ts", "partition_key", payload_hex()
    )


def redrive_dead_letters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    processor: Processor | None = None,
    retry_limit: int = RETRY_LIMIT,
) -> DataFrame:
    """Enqueue dead letters that no epoch processed and redrive them with a corrected processor."""
    inputs = Inputs(spark, data_dir)
    queue = DeadLetterQueue(
        spark, f"{resolve_work_dir(spark, work_dir)}/dead_letter_queue"
    )
    queue.add(
        letters.find_unprocessed_dead_letters(inputs.status(), inputs["log_records"])
    )
    outcomes = queue.redrive(processor or growing_buffer_processor(), retry_limit)
    return outcomes.select(*CONSUMER_RECORD_KEY, "outcome", "attempts")
