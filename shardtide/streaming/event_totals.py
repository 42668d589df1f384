"""A consumer application that aggregates deduplicated JSON events into hourly totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shardtide.functions.sequence import sequence_key
from shardtide.functions.times import hour_start
from shardtide.operators.processing import accept_if
from shardtide.operators.schemes import json_scheme, filter_by_payload_format
from shardtide.options import ConsumerOptions
from shardtide.schemas import TRIM_HORIZON
from shardtide.scratch import materialize
from shardtide.sources.carried import CarriedTable
from shardtide.sources.journal import Journal
from shardtide.sources.ledger import Ledger
from shardtide.streaming.backlog import Source
from shardtide.streaming.consumer import Consumer

_EVENT_SCHEME = json_scheme(
    "event_id bigint, event_type string, amount double", {"event_type": "type"}
)
_GROUP_KEY = ["stream_name", "hour_start", "event_type"]
_GROUP_KEY_SCHEMA = "stream_name string, hour_start timestamp_ntz, event_type string"
# The ledger looks up events by ID, offset to form an unsigned `sequence_number`.
_EVENT_KEY = ["stream_name", "sequence_number"]
_EVENTS_SCHEMA = (
    f"{_GROUP_KEY_SCHEMA}, amount double, sequence_number string,"
    " precedence struct<untimed:boolean, arrival_ts:timestamp_ntz, shard_id:string, key:string>"
)
_PARTIAL_SUMS_SCHEMA = (
    f"{_GROUP_KEY_SCHEMA}, magnitude double, events bigint, amount double"
)
_INFINITY = float("inf")


class EventTotals:
    """Counts and sums events from JSON streams by arrival hour and event type.

    Events are deduplicated by `event_id`, keeping the earliest arrival. If that record is ingested
    after a later duplicate, the duplicate is retracted from the totals. Each batch's totals are
    published atomically, after its quarantined records and before its checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: str,
        state: str,
        options: ConsumerOptions = ConsumerOptions(
            initial_position=TRIM_HORIZON, retry_limit=0
        ),
    ) -> None:
        require_event_id = accept_if(
            F.col("event_id").isNotNull(), otherwise="no integer event_id"
        )
        self.consumer = Consumer(
            spark,
            name,
            f"{output}/events",
            state,
            options,
            _EVENT_SCHEME,
            require_event_id,
        )
        self._journal = Journal(spark, f"{output}/totals")
        self._counted = Ledger(
            self._journal, "counted", _EVENTS_SCHEMA, ["stream_name"]
        )
        self._sums = CarriedTable(
            self._journal, "sums", _PARTIAL_SUMS_SCHEMA, ["stream_name", "hour_start"]
        )

    def start(
        self, log_path: str, streams: DataFrame, drain: bool = False
    ) -> StreamingQuery:
        """Consume the Parquet log at `log_path`, keeping only streams that `streams` declares as JSON."""
        source = Source(
            log_path,
            to_records=lambda df: filter_by_payload_format(df, streams, "json"),
        )
        return self.consumer.start(source, drain=drain, before_commit=self._count)

    def totals(self) -> DataFrame:
        """Return the `events` count and total `amount` per stream, hour and event type.

        `amount` is null if no event in the group has one.
        """
        infinite_amount = F.when(F.abs("magnitude") == _INFINITY, F.col("magnitude"))
        return (
            self._sums.read(self._journal.last_number())
            .groupBy(*_GROUP_KEY)
            .agg(
                F.sum("events").alias("events"),
                F.sum(infinite_amount.otherwise(F.col("amount"))).alias("amount"),
            )
        )

    def quarantine(self) -> DataFrame:
        """Return records that are not valid events, with their payload and the reason in `error`."""
        return self.consumer.output.dead_letters()

    def _count(self, batch_id: int) -> None:
        if self._journal.has(batch_id):
            return
        previous_batch_id = batch_id - 1 if batch_id else None
        incoming = materialize(
            _deduplicate_events(
                _extract_events(self.consumer.output.records([batch_id]))
            )
        )
        duplicates = self._counted.near(incoming, previous_batch_id).join(
            incoming, _EVENT_KEY, "left_semi"
        )
        existing = _deduplicate_events(duplicates).withColumnRenamed(
            "event", "displaced"
        )
        takes_precedence = F.col("displaced").isNull() | (
            F.col("event") < F.col("displaced")
        )
        upserts = materialize(
            incoming.join(existing, _EVENT_KEY, "left").filter(takes_precedence)
        )
        added = upserts.select("event.*")
        retracted = upserts.dropna(subset="displaced").select("displaced.*")
        deltas = _to_partial_sums(added, 1).union(_to_partial_sums(retracted, -1))

        buckets = self._sums.touched_by(deltas, previous_batch_id)
        sums = (
            deltas.unionByName(self._sums.read(previous_batch_id, buckets))
            .groupBy(*_GROUP_KEY, "magnitude")
            .agg(F.sum("events").alias("events"), F.sum("amount").alias("amount"))
        )
        with self._journal.publish(batch_id) as pending_batch:
            self._counted.record(pending_batch, added, previous_batch_id)
            self._sums.replace(
                pending_batch,
                sums.filter(F.col("events") > 0),
                previous_batch_id,
                buckets,
            )


def _extract_events(records: DataFrame) -> DataFrame:
    is_timestamp_missing = F.col("arrival_ts").isNull().alias("untimed")
    precedence = F.struct(
        is_timestamp_missing, "arrival_ts", "shard_id", sequence_key().alias("key")
    )
    return records.select(
        "stream_name",
        hour_start("arrival_ts").alias("hour_start"),
        "event_type",
        "amount",
        F.expr(f"string(event_id + {2**63}BD)").alias("sequence_number"),
        precedence.alias("precedence"),
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the first `event` struct in `precedence` order for each stream and event ID."""
    event = F.struct("precedence", *_GROUP_KEY, "amount", "sequence_number")
    return events.groupBy(*_EVENT_KEY).agg(F.min(event).alias("event"))


def _to_partial_sums(events: DataFrame, sign: int) -> DataFrame:
    """Convert events to signed count and amount deltas, bucketed by magnitude.

    Summing each magnitude separately avoids losing small amounts to floating-point error when a
    very large amount is retracted.
    """
    amount = F.col("amount")
    magnitude = F.when(F.abs(amount).isin(0, _INFINITY), amount).otherwise(
        F.floor(F.log2(F.abs(amount)) / 8)
    )
    return events.select(
        *_GROUP_KEY,
        magnitude.alias("magnitude"),
        F.lit(sign).cast("bigint").alias("events"),
        (sign * amount).alias("amount"),
    )
