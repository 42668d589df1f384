"""Jobs that audit consumer history for data loss, duplicates and ordering violations."""

from pyspark.sql import DataFrame, SparkSession

from shardtide.operators import audits
from shardtide.operators.positions import to_positions_after
from shardtide.plans.common import Inputs, resolve_work_dir
from shardtide.schemas import RECORD_KEY
from shardtide.scratch import materialize
from shardtide.sources.exports import write_report


def lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records at or before a stored checkpoint that were never settled."""
    inputs = Inputs(spark, data_dir)
    return audits.find_lost_records(
        inputs["log_records"], inputs.checkpoints(), inputs.status()
    )


def landing_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find records that were fetched or emitted but never landed.

    Also write the `refetch_positions` report, with a seek position for each gap in a shard that is
    still listed.
    """
    inputs = Inputs(spark, data_dir)
    tables = ("log_records", "deliveries", "fetch_status", "shard_listing")
    gaps = materialize(audits.find_landing_gaps(*(inputs[table] for table in tables)))
    positions = to_positions_after(gaps.filter("refetchable"), "landed_before")
    positions = positions.select(
        *RECORD_KEY, "seek_type", "first_missing", "last_missing"
    )
    write_report(positions, resolve_work_dir(spark, work_dir), "refetch_positions")
    return gaps


def duplicate_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that a consumer successfully processed more than once because of restarts."""
    return audits.find_duplicate_processing(Inputs(spark, data_dir).status())


def resent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that a producer resent, causing every consumer to reprocess them."""
    return audits.find_resent_payloads(Inputs(spark, data_dir)["log_records"])


def restart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each shard's epochs, with the preceding downtime and the reprocessed record count."""
    return audits.build_restart_history(Inputs(spark, data_dir).status())


def unsafe_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits after which a crash would have lost records."""
    inputs = Inputs(spark, data_dir)
    return audits.find_unsafe_commits(inputs["checkpoint_commits"], inputs.status())


def checkpoint_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound or cleared a checkpoint, and count the records each reopened."""
    inputs = Inputs(spark, data_dir)
    return audits.find_checkpoint_rewinds(
        inputs["checkpoint_commits"], inputs["log_records"]
    )


def key_order_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that were acked after a later record with the same partition key."""
    inputs = Inputs(spark, data_dir)
    return audits.find_key_order_violations(inputs.status(), inputs["log_records"])
