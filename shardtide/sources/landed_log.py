"""A Parquet copy of a remote log, ingested incrementally from fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.functions.sequence import sequence_key
from shardtide.operators import landing
from shardtide.operators.positions import to_positions_after
from shardtide.operators.records import (
    distinct_records,
    push_down_key_ranges,
    sort_by_sequence_key,
)
from shardtide.operators.shards import get_listed_shards
from shardtide.schemas import (
    KEYED_LOG_SCHEMA,
    SEQ_KEY,
    SHARD_KEY,
    TABLE_SCHEMAS,
    TRIM_HORIZON,
)
from shardtide.scratch import scratch_scope
from shardtide.sources.journal import BATCH, Journal, UpsertTable
from shardtide.sources.ledger import Ledger
from shardtide.sources.service import Service, summarize_poll, poll_to_end

_PAGE_KEY_SCHEMA = "stream_name string, shard_id string, page_id bigint"
_RECORDS_SCHEMA = f"{KEYED_LOG_SCHEMA}, page_id bigint"
QUARANTINE_SCHEMA = (
    f"{_PAGE_KEY_SCHEMA}, place int, sequence_number string, partition_key string, record_data binary,"
    " arrival_ts timestamp_ntz, rejection string"
)
_FAILURES_SCHEMA = f"{_PAGE_KEY_SCHEMA}, fetch_error string"
_STATUS_SCHEMA = f"{TABLE_SCHEMAS['fetch_status']}, pages bigint, failed_pages bigint"
_ITERATORS_SCHEMA = "stream_name string, shard_id string, iterator string"


class FetchStatusTable:
    """Tracks shard positions after each landing run. A batch's number is its highest run ID."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._journal = Journal(spark, path)

    def start_from(self, fetch_status: DataFrame) -> "FetchStatusTable":
        """Seed a new table with historical runs. No-op if the table is already initialized."""
        if not self._journal.batches():
            last_run_id = fetch_status.agg(F.max("run_id")).first()[0]
            with self._journal.publish(last_run_id or 0) as batch:
                batch.write("runs", fetch_status)
        return self

    def runs(self) -> DataFrame:
        """Return the status rows for all runs."""
        return self._journal.read("runs", _STATUS_SCHEMA).drop(BATCH)

    def last_run(self) -> DataFrame:
        """Return the latest batch, which is enough to resume as runs carry every shard forward."""
        return self._journal.read_batch(
            "runs", _STATUS_SCHEMA, self._journal.last_number()
        )

    def advance(self, pages: DataFrame) -> None:
        """Advance the shard positions past `pages` and append them as the next run."""
        positions = landing.advance_positions(
            self.last_run().drop("pages", "failed_pages"), pages
        )
        with self._journal.publish() as batch:
            batch.write(
                "runs",
                positions.withColumn("run_id", F.lit(batch.number).cast("bigint")),
            )


class LandedLog:
    """Stores landed records, along with quarantined entries and failed pages."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._journal = Journal(spark, f"{path}/runs")
        self._ledger = Ledger(
            self._journal, "records", _RECORDS_SCHEMA, SHARD_KEY, maxima=["fetch_pos"]
        )
        self.status = FetchStatusTable(spark, f"{path}/status")
        self._iterators = UpsertTable(
            spark, f"{path}/iterators", _ITERATORS_SCHEMA, SHARD_KEY
        )

    def start_from(self, records: DataFrame) -> "LandedLog":
        """Seed a new log with existing records. No-op if the log is already initialized."""
        if not self._journal.batches():
            seed_records = distinct_records(records).withColumn(
                "page_id", F.lit(None).cast("bigint")
            )
            with self._journal.publish(1) as batch:
                self._ledger.record(
                    batch, sort_by_sequence_key(seed_records), last_batch=None
                )
        return self

    @property
    def records_pattern(self) -> str:
        """The glob pattern from which consumers can stream the records."""
        return self._journal.pattern("records")

    def records(self) -> DataFrame:
        """Return one row per record with its source `page_id`, which is null for seeded records."""
        return self._journal.read("records", _RECORDS_SCHEMA).drop(BATCH, SEQ_KEY)

    def quarantine(self) -> DataFrame:
        """Return the rejected entries with their source page and rejection reason."""
        return self._journal.read("quarantine", QUARANTINE_SCHEMA).drop(BATCH)

    def failures(self) -> DataFrame:
        """Return the failed pages with their fetch errors."""
        return self._journal.read("failures", _FAILURES_SCHEMA).drop(BATCH)

    def merge(self, pages: DataFrame) -> None:
        """Merge one run of pages into the log atomically and idempotently.

        Reads of existing records are pruned to the batches and key ranges that overlap the pages.
        """
        last_batch = self._journal.last_number()
        page_key = [*SHARD_KEY, "page_id"]
        valid_entries = landing.get_valid_entries(pages)
        key_ranges = valid_entries.groupBy(*SHARD_KEY).agg(
            F.min(sequence_key()).alias("from_key"),
            F.max(sequence_key()).alias("to_key"),
        )
        existing_records = push_down_key_ranges(
            self._ledger.near(valid_entries, last_batch), key_ranges
        )
        new_records = landing.get_new_records(
            pages, existing_records, self._ledger.spans(last_batch)
        )
        rejected = landing.get_rejected_entries(pages)
        rejected = rejected.join(self.quarantine(), [*page_key, "place"], "left_anti")
        failed_pages = landing.get_failed_pages(pages).join(
            self.failures(), page_key, "left_anti"
        )
        with self._journal.publish((last_batch or 0) + 1) as batch:
            staged_tables = [
                self._ledger.record(
                    batch, sort_by_sequence_key(new_records), last_batch
                ),
                batch.write("quarantine", rejected),
                batch.write("failures", failed_pages),
            ]
            if all(df.isEmpty() for df in staged_tables):
                batch.abandon()

    def ingest(
        self, service: Service, streams: DataFrame, initial_position: str = TRIM_HORIZON
    ) -> None:
        """Ingest the streams' open shards until each is caught up, is closed or has failed.

        Each shard resumes from its stored iterator, falling back to the position after its last
        record and then to `initial_position`. Positions advance only after a poll's records are
        committed, so a crash replays at most one poll.
        """
        with scratch_scope(streams.sparkSession):
            open_shards = (
                get_listed_shards(service.list_shards(streams))
                .join(
                    landing.get_landing_positions(self.status.last_run()),
                    SHARD_KEY,
                    "left",
                )
                .filter(~F.col("end_of_shard").eqNullSafe(True))
                .join(self._iterators.current(), SHARD_KEY, "left")
                .withColumn("initial_position", F.lit(initial_position))
            )
            positions = to_positions_after(
                open_shards, "last_sequence_number", "initial_position"
            )
            for pages in poll_to_end(service, positions):
                with scratch_scope(streams.sparkSession):
                    self.merge(pages)
                    self.status.advance(pages)
                    self._iterators.upsert(summarize_poll(pages))
