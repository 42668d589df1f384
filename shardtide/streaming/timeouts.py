"""Alerts for deliveries with no ack or fail. One unanswered record blocks its shard's checkpoint."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shardtide.functions.columns import is_true
from shardtide.operators.answers import find_unanswered_deliveries
from shardtide.operators.deliveries import is_kind
from shardtide.schemas import DELIVERY_KEY, SHARD_EPOCH_KEY, SIGNAL_KEY, TABLE_SCHEMAS
from shardtide.scratch import materialize
from shardtide.sources.journal import DELETED, Journal, UpsertTable
from shardtide.sources.ledger import Ledger
from shardtide.streaming.queries import EVERY_MINUTE, Trigger, start_foreach_batch


class TimeoutMonitor:
    """Maintains `alerts`: the emits and retries that received no ack or fail within the timeout.

    An alert is raised once the stream's event time passes the delivery's deadline. If a response
    logged within the timeout arrives later, the alert is retracted, so the final result does not
    depend on input order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        timeout: timedelta = timedelta(seconds=30),
    ) -> None:
        if timeout <= timedelta(0):
            raise ValueError(f"timeout must be positive, not {timeout}")
        self.alerts = UpsertTable(
            spark, output, TABLE_SCHEMAS["deliveries"], SIGNAL_KEY
        )
        self._state = state
        self._journal = Journal(spark, f"{state}/waits")
        self._answers = Ledger(
            self._journal, "answers", TABLE_SCHEMAS["deliveries"], SHARD_EPOCH_KEY
        )
        self._timeout = timeout

    def start(
        self, deliveries: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start monitoring a delivery log stream, resuming from the stored state."""
        return start_foreach_batch(deliveries, self._advance, self._state, trigger)

    def close_waits(self) -> None:
        """At the end of the input, raise alerts for pending deliveries that have not yet timed out."""
        self.alerts.upsert(self._waiting(self._journal.last_number()))

    def _waiting(self, batch_id: int | None) -> DataFrame:
        return self._journal.read_batch(
            "waiting", TABLE_SCHEMAS["deliveries"], batch_id
        )

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        if self._journal.has(batch_id):
            return
        previous_batch_id = batch_id - 1 if batch_id else None
        delivery_attempts = batch.filter(is_kind("emit", "retry"))
        max_event_time = batch.agg(F.max("logged_ts")).scalar()
        is_overdue = is_true(F.col("logged_ts") + self._timeout < max_event_time)

        # Write alerts before the state, so a crash in between only causes them to be upserted again.
        with self._journal.publish(batch_id) as pending_batch:
            responses = self._answers.record(
                pending_batch, batch.filter(is_kind("ack", "fail")), previous_batch_id
            )
            alerts_to_recheck = materialize(
                self.alerts.current(among=responses.select(*DELIVERY_KEY))
            )
            unanswered = find_unanswered_deliveries(
                delivery_attempts.unionByName(
                    self._waiting(previous_batch_id)
                ).unionByName(alerts_to_recheck),
                responses.union(
                    self._answers.near(delivery_attempts, previous_batch_id)
                ),
                self._timeout,
            )
            unanswered = materialize(unanswered.withColumn("is_overdue", is_overdue))
            pending_batch.write(
                "waiting", unanswered.filter("NOT is_overdue").drop("is_overdue")
            )
            raised = (
                unanswered.filter("is_overdue")
                .drop("is_overdue")
                .withColumn(DELETED, F.lit(False))
            )
            retracted = alerts_to_recheck.join(
                unanswered, SIGNAL_KEY, "left_anti"
            ).withColumn(DELETED, F.lit(True))
            self.alerts.upsert(raised.unionByName(retracted))
