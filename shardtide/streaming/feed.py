"""An exactly-once record feed built from at-least-once consumer deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shardtide.functions.identifiers import message_id
from shardtide.functions.sequence import sequence_key
from shardtide.operators.deliveries import is_kind
from shardtide.operators.records import (
    distinct_records,
    push_down_key_ranges,
    sort_by_sequence_key,
    with_payload_sizes,
)
from shardtide.operators.skew import join_groups
from shardtide.schemas import CONSUMER_RECORD_KEY, RECORD_KEY, SHARD_KEY
from shardtide.scratch import materialize
from shardtide.sources.journal import BATCH, Journal
from shardtide.streaming.monitors import deduplicate_stream
from shardtide.streaming.queries import EVERY_MINUTE, Trigger, start_foreach_batch

_FEED_SCHEMA = (
    "consumer string, stream_name string, shard_id string, sequence_number string,"
    " message_id string, partition_key string, payload_bytes int"
)


class RecordFeed:
    """Appends each record once per consumer, on its first delivery."""

    def __init__(self, spark: SparkSession, output: str, state: str) -> None:
        self._journal = Journal(spark, output)
        self._state = state

    def rows(self) -> DataFrame:
        """Return the feed. Partition key and payload size are null for records missing from the log."""
        return self._journal.read("feed", _FEED_SCHEMA).drop(BATCH)

    def start(
        self,
        deliveries: DataFrame,
        records: DataFrame,
        trigger: Trigger = EVERY_MINUTE,
        watermark_delay: str | None = None,
    ) -> StreamingQuery:
        """Start a query that deduplicates the delivery log stream and enriches it from `records`.

        The lookup table is sorted by key once, so each batch reads only the key ranges it covers.
        """
        metadata = with_payload_sizes(records).select(
            *RECORD_KEY, "partition_key", "payload_bytes"
        )
        metadata = materialize(
            sort_by_sequence_key(
                metadata.repartitionByRange(*SHARD_KEY, sequence_key())
            )
        )
        delivery_attempts = deliveries.filter(is_kind("emit", "retry"))
        first_deliveries = deduplicate_stream(
            delivery_attempts, CONSUMER_RECORD_KEY, "logged_ts", watermark_delay
        )

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            # Replayed batches must also be evaluated so that the streaming state is updated.
            batch = materialize(batch)
            if not self._journal.has(batch_id):
                with self._journal.publish(batch_id) as pending_batch:
                    pending_batch.write("feed", _enrich_batch(batch, metadata))

        return start_foreach_batch(
            first_deliveries.select(*CONSUMER_RECORD_KEY),
            append_batch,
            self._state,
            trigger,
        )


def _enrich_batch(batch: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add record metadata and message IDs, reading only the batch's narrow key range in each shard."""
    key = sequence_key()
    bounds = F.min(key).alias("from_key"), F.max(key).alias("to_key")
    key_ranges = materialize(batch.groupBy(*SHARD_KEY).agg(*bounds))
    metadata_in_range = (
        join_groups(push_down_key_ranges(metadata, key_ranges), key_ranges, SHARD_KEY)
        .filter(key.between(F.col("from_key"), F.col("to_key")))
        .drop("from_key", "to_key")
    )
    enriched = batch.join(distinct_records(metadata_in_range), RECORD_KEY, "left")
    return enriched.withColumn("message_id", message_id())
