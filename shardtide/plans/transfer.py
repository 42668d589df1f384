"""Jobs that ingest a log from its source service and export it to downstream tools."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shardtide.functions.payloads import payload_hex
from shardtide.operators import landing
from shardtide.operators.positions import to_positions_after
from shardtide.operators.shards import get_listed_shards, build_shard_catalog
from shardtide.plans.common import Inputs, resolve_work_dir
from shardtide.schemas import RECORD_KEY, SHARD_KEY
from shardtide.sources import exports
from shardtide.sources.landed_log import FetchStatusTable, LandedLog
from shardtide.sources.recorded import RecordedService
from shardtide.sources.service import Service, poll_to_end
from shardtide.sources.table_service import TableService


def _create_replay_service(inputs: Inputs) -> Service:
    return TableService(inputs["fetch_pages"], inputs["shard_listing"])


def list_service_shards(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Page through the shard list of every declared stream, and build the catalog from it.

    The default service reads `shard_listing`.
    """
    inputs = Inputs(spark, data_dir)
    return build_shard_catalog(
        (service or _create_replay_service(inputs)).list_shards(inputs["log_streams"])
    )


def land_from_service(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Run ingestion once: list the shards, fetch the open ones and append to `landed_log`.

    Return the records fetched from the service. The default service replays `fetch_pages`.
    """
    inputs = Inputs(spark, data_dir)
    log = LandedLog(spark, f"{resolve_work_dir(spark, work_dir)}/landed_log")
    log.start_from(inputs["log_records"]).status.start_from(inputs["fetch_status"])
    log.ingest(service or _create_replay_service(inputs), inputs["log_streams"])
    fetched = log.records().dropna(subset="page_id")
    return fetched.select(*RECORD_KEY, "partition_key", payload_hex(), "fetch_pos")


def fetch_shards(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Poll each shard from its last landed position through a client, and return the new records.

    The default service replays `fetch_pages`. Errors are written to the `failed_fetches` report,
    where `is_last` marks those that left a shard incompletely fetched.
    """
    inputs = Inputs(spark, data_dir)
    service = service or RecordedService(inputs["fetch_pages"])
    landing_positions = landing.get_landing_positions(inputs["fetch_status"])
    shards = get_listed_shards(inputs["fetch_pages"]).join(
        landing_positions, SHARD_KEY, "full"
    )
    poll_results = poll_to_end(
        service, to_positions_after(shards, "last_sequence_number")
    )
    responses = reduce(DataFrame.union, poll_results)
    failures = landing.build_failure_report(responses)
    exports.write_report(failures, resolve_work_dir(spark, work_dir), "failed_fetches")
    return landing.get_fetched_records(responses, landing_positions).select(
        *RECORD_KEY, "partition_key", payload_hex(), "fetch_rank"
    )


def ingest_fetch_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge one run's raw responses into `landed_log`, a copy of the log, and return the result."""
    inputs = Inputs(spark, data_dir)
    log = LandedLog(spark, f"{resolve_work_dir(spark, work_dir)}/landed_log")
    log.start_from(inputs["log_records"]).merge(inputs["fetch_pages"])
    return log.records().select(
        *RECORD_KEY, "partition_key", payload_hex(), "arrival_ts", "page_id"
    )


def advance_fetch_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append a new run to `fetch_status` with each shard's position after the fetch responses."""
    inputs = Inputs(spark, data_dir)
    status = FetchStatusTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/fetch_status"
    )
    status.start_from(inputs["fetch_status"]).advance(inputs["fetch_pages"])
    return status.last_run().drop("run_id")


def fetch_error_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shard's streaks of consecutive failed fetch runs."""
    return landing.find_error_streaks(Inputs(spark, data_dir)["fetch_status"])


def export_records_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the log to `records_json` as JSON Lines, and read it back."""
    path = f"{resolve_work_dir(spark, work_dir)}/records_json"
    exports.write_json_lines(Inputs(spark, data_dir)["log_records"], path)
    return exports.read_json_lines(spark, path)


def split_log_by_shard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, buckets: int = 2
) -> DataFrame:
    """Bucket the log by shard into `buckets` datasets under `buckets/`, and read them back."""
    inputs = Inputs(spark, data_dir)
    path = f"{resolve_work_dir(spark, work_dir)}/buckets"
    exports.write_buckets(inputs["log_records"], inputs["shard_listing"], path, buckets)
    return exports.read_buckets(spark, path).select(
        *RECORD_KEY, "partition_key", "bucket"
    )
