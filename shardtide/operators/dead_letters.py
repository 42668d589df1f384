"""Find and redrive dead letters: records skipped after reaching the retry limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.operators.deliveries import ACKED, EXHAUSTED, group_across_epochs
from shardtide.operators.processing import Processor, process_with_retry
from shardtide.operators.records import join_records
from shardtide.operators.schemes import ERROR
from shardtide.options import RETRY_LIMIT
from shardtide.schemas import CONSUMER_RECORD_KEY, DELIVERY_KEY, RECORD_KEY

RECOVERED = "recovered"


def _with_payloads(failed_records: DataFrame, records: DataFrame) -> DataFrame:
    payloads = records.select(*RECORD_KEY, "partition_key", "record_data")
    return join_records(failed_records, payloads, "left").select(
        *failed_records.columns, "partition_key", "record_data"
    )


def dead_letters(status: DataFrame, records: DataFrame) -> DataFrame:
    """Return every exhausted delivery, with its partition key and payload if still in the log."""
    exhausted = status.filter(F.col("status") == EXHAUSTED).select(
        *DELIVERY_KEY, "retries", F.col("settled_ts").alias("failed_ts")
    )
    return _with_payloads(exhausted, records)


def find_unprocessed_dead_letters(status: DataFrame, records: DataFrame) -> DataFrame:
    """Return one dead letter per consumer and record that was exhausted and not acked in any epoch."""
    unprocessed = (
        group_across_epochs(status)
        .agg(
            *(
                F.bool_or(F.col("status") == name).alias(name)
                for name in (ACKED, EXHAUSTED)
            )
        )
        .filter(F.col(EXHAUSTED) & ~F.col(ACKED))
        .select(*CONSUMER_RECORD_KEY)
    )
    return _with_payloads(unprocessed, records)


def redrive(
    failed_records: DataFrame, processor: Processor, retry_limit: int = RETRY_LIMIT
) -> DataFrame:
    """Reprocess dead letters, adding the number of new `attempts` and their `outcome`.

    The outcome is `recovered`, `dead`, or `missing` if the source record was not found.
    """
    has_record = F.col("partition_key").isNotNull()
    reprocessed = (
        process_with_retry(failed_records.filter(has_record), processor, retry_limit)
        .filter("is_final")
        .select(
            *failed_records.columns,
            F.when(F.col(ERROR).isNull(), RECOVERED).otherwise("dead").alias("outcome"),
            F.col("attempt").alias("attempts"),
        )
    )
    missing = failed_records.filter(~has_record).select("*", F.lit("missing"), F.lit(0))
    return reprocessed.union(missing)
