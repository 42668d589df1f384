"""Decode and process batches of records, and write the results to the output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.operators.landing import DEDUP_ORDER
from shardtide.operators.processing import (
    Processor,
    decode_then,
    build_delivery_log,
    process_with_retry,
    drop_accepted_payloads,
)
from shardtide.operators.schemes import ERROR, KEYED_SCHEME, Scheme
from shardtide.schemas import TABLE_SCHEMAS
from shardtide.sources.journal import BATCH, PendingBatch, Journal
from shardtide.sources.tables import Schema, to_struct_type, create_empty_df

_RECORD_SCHEMA = (
    "consumer string, stream_name string, shard_id string, sequence_number string,"
    " partition_key string, record_data binary, arrival_ts timestamp_ntz, epoch int, run bigint"
)
_COPY_ORDER_FIELD = f"{DEDUP_ORDER} struct<page_id:bigint, place:int>"
# Input schema for a scheme. A processor also receives the decoded fields and `attempt`.
DELIVERED_RECORD_SCHEMA = f"{_RECORD_SCHEMA}, retry_limit int, {_COPY_ORDER_FIELD}"
# Columns that uniquely identify a row in one consumer's output.
RECORD_COPY_SCHEMA = f"stream_name string, shard_id string, sequence_number string, epoch int, {_COPY_ORDER_FIELD}"
_DEAD_LETTER_SCHEMA = (
    f"{_RECORD_SCHEMA}, {_COPY_ORDER_FIELD}, attempts int, {ERROR} string"
)


class ConsumerOutput:
    """An output directory holding each batch's accepted records, dead letters and delivery log."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scheme: Scheme = KEYED_SCHEME,
        processor: Processor | None = None,
        folder_per_consumer: bool = False,
    ) -> None:
        self.journal = Journal(spark, path)
        self._scheme = scheme
        self._process = decode_then(scheme, processor)
        self._can_fail = scheme.can_fail or processor is not None
        self._partition_by = ["consumer"] if folder_per_consumer else []
        # Plan against an empty DataFrame to catch scheme or processor errors before reading any data.
        self._record_schema = self._accepted(
            self._try_once(create_empty_df(spark, DELIVERED_RECORD_SCHEMA))
        ).schema

    def records(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Return the accepted records with their decoded fields and number of `attempts`."""
        return self._in_force("records", self._record_schema, batch_ids)

    def dead_letters(self) -> DataFrame:
        """Return the records that exhausted their retries, with their payload and last `error`."""
        return self._in_force("dead_letters", _DEAD_LETTER_SCHEMA)

    def deliveries(self) -> DataFrame:
        """Return every emit, retry, ack and fail. Nothing is logged if processing cannot fail."""
        return self.journal.read("deliveries", TABLE_SCHEMAS["deliveries"])

    def settled(self, batch_id: int) -> DataFrame:
        """Return the `RECORD_COPY_SCHEMA` columns of a published batch's records and dead letters."""
        accepted = self.journal.read_batch("records", RECORD_COPY_SCHEMA, batch_id)
        if self.journal.has(batch_id, "dead_letters"):
            return accepted.union(
                self.journal.read_batch("dead_letters", RECORD_COPY_SCHEMA, batch_id)
            )
        return accepted

    def deliver(
        self, pending_batch: PendingBatch, records: DataFrame, start_pos: int = 0
    ) -> DataFrame:
        """Process deduplicated records until each is accepted or dead-lettered.

        Each attempt is written once, directly to its target table in `pending_batch`. Returns each
        record's final attempt; the result is valid only until the batch is published.
        """
        records = records.to(to_struct_type(DELIVERED_RECORD_SCHEMA))
        if not self._can_fail:
            accepted = self._accepted(self._try_once(records))
            written = pending_batch.write("records", accepted, self._partition_by)
            return written.withColumn(ERROR, F.lit(None).cast("string"))

        target_table = (
            F.when(F.col(ERROR).isNull(), "records")
            .when(F.col("is_final"), "dead_letters")
            .otherwise("retries")
        )

        def write_attempt(processed: DataFrame) -> DataFrame:
            if "record_data" not in self._scheme.schema.names:
                processed = drop_accepted_payloads(processed)
            renamed = processed.withColumnRenamed("attempt", "attempts")
            written = pending_batch.sort_into(target_table, renamed, self._partition_by)
            return written.withColumnRenamed("attempts", "attempt")

        attempts = process_with_retry(
            records, self._process, F.col("retry_limit"), write_attempt
        )
        pending_batch.keep("records", "dead_letters")
        pending_batch.write("deliveries", build_delivery_log(attempts, start_pos))
        return attempts.filter("is_final").withColumnRenamed("attempt", "attempts")

    def supersede(self, pending_batch: PendingBatch, record_copies: DataFrame) -> None:
        """Exclude rows of earlier batches from the output once `pending_batch` is published."""
        if not record_copies.isEmpty():
            pending_batch.write(
                "superseded", record_copies.to(to_struct_type(RECORD_COPY_SCHEMA))
            )

    def _in_force(
        self, table: str, schema: Schema, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        df = self.journal.read(table, schema, batch_ids)
        if batch_ids is not None:
            return df
        superseded = self.journal.read("superseded", RECORD_COPY_SCHEMA).drop(BATCH)
        return df.join(superseded, superseded.columns, "left_anti").select(*df.columns)

    def _try_once(self, records: DataFrame) -> DataFrame:
        processed = self._process(records.withColumn("attempt", F.lit(1)))
        return processed.withColumnRenamed("attempt", "attempts")

    def _accepted(self, final_attempts: DataFrame) -> DataFrame:
        internal_cols = {"record_data", "retry_limit", "attempt_ts", "is_final", ERROR}
        return final_attempts.filter(F.col(ERROR).isNull()).drop(
            *internal_cols - set(self._scheme.schema.names)
        )
