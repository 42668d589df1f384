"""Running all the consumers of a subscriptions table together, each with its own options."""

import logging
import math
from collections.abc import Callable, Iterator
from time import monotonic, sleep

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.functions.columns import is_true
from shardtide.functions.sequence import max_sequence_number, is_after
from shardtide.operators.landing import (
    deduplicate_entries,
    get_rejected_entries,
    get_valid_entries,
)
from shardtide.operators.positions import (
    seek_from_earliest,
    to_positions_after,
    start_positions,
)
from shardtide.operators.processing import Processor
from shardtide.operators.records import order_records, get_shard_tips
from shardtide.operators.schemes import ERROR, KEYED_SCHEME, Scheme
from shardtide.operators.skew import join_groups
from shardtide.options import require_at_least, resolve_subscriptions
from shardtide.schemas import (
    CONSUMER_RECORD_KEY,
    CONSUMER_SHARD_KEY,
    LATEST,
    SHARD_KEY,
    SUBSCRIPTION_KEY,
    TRIM_HORIZON,
)
from shardtide.scratch import new_intermediate_path, materialize, scratch_scope
from shardtide.sources.journal import BATCH, Journal, UpsertTable
from shardtide.sources.landed_log import QUARANTINE_SCHEMA
from shardtide.sources.service import Service, summarize_poll
from shardtide.sources.state import CheckpointStore, ShardListStore
from shardtide.streaming.output import ConsumerOutput

_log = logging.getLogger(__name__)

_CONSUMER_SHARD_SCHEMA = "consumer string, stream_name string, shard_id string"
_PROGRESS_SCHEMA = f"{_CONSUMER_SHARD_SCHEMA}, acked bigint, exhausted bigint, attempts bigint, checkpoint_seq string"
# A subscription whose stream had no records yet has one row without a shard.
_TIPS_SCHEMA = f"{_CONSUMER_SHARD_SCHEMA}, tip_sequence_number string"
# An iterator is good only while the checkpoint at which it was stored is still in force.
_CURSORS_SCHEMA = (
    f"{_CONSUMER_SHARD_SCHEMA}, iterator string, stored_at string, end_of_shard boolean, is_idle boolean,"
    " fetch_error string, failed_fetches bigint, possible_gap boolean"
)
_CHUNK_ROWS_PER_CORE = 100_000


class Subscribers:
    """The valid subscriptions of a table, run as one Spark job on one output and state folder.

    `invalid` lists the others with their `problem`; they are logged and not run. The valid ones
    share all of the cluster's tasks, so their `task_count` sets no limit here.
    """

    def __init__(
        self,
        subscriptions: DataFrame,
        output: str,
        state: str,
        scheme: Scheme = KEYED_SCHEME,
        processor: Processor | None = None,
    ) -> None:
        spark = self._spark = subscriptions.sparkSession
        resolved = resolve_subscriptions(subscriptions)
        self.state = state
        self.valid = resolved.filter(F.col("problem").isNull()).drop("problem")
        self.invalid = resolved.filter(F.col("problem").isNotNull()).select(
            *SUBSCRIPTION_KEY, "problem"
        )
        self.output = ConsumerOutput(
            spark, output, scheme, processor, folder_per_consumer=True
        )
        self.checkpoint_store = CheckpointStore(spark, state)
        self._tips = UpsertTable(
            spark, f"{state}/subscription_tips", _TIPS_SCHEMA, CONSUMER_SHARD_KEY
        )
        self._committed = Journal(spark, f"{output}/_committed")
        for subscription in self.invalid.toLocalIterator():
            _log.warning("not running %s on %s: %s", *subscription)

    def progress(self) -> DataFrame:
        """Per consumer and shard, the records settled over all runs and the highest of them."""
        return (
            self.output.journal.read("progress", _PROGRESS_SCHEMA)
            .groupBy(*CONSUMER_SHARD_KEY)
            .agg(
                *(
                    F.sum(count).alias(count)
                    for count in ("acked", "exhausted", "attempts")
                ),
                max_sequence_number("checkpoint_seq").alias("checkpoint_seq"),
            )
        )

    def checkpoints(self) -> DataFrame:
        """The checkpoints to resume from, once any commit that a crash prevented is made up."""
        self.commit()
        return self.checkpoint_store.checkpoints()

    def positions(self, shards: DataFrame) -> tuple[int | None, DataFrame]:
        """The commit in force, and where it lets each subscription start on these shards.

        A shard whose checkpoint a rewind has cleared starts at its oldest record.
        """
        self.commit()
        commit_id, in_force = self.checkpoint_store.in_force()
        initial = F.when(F.col("is_reset"), TRIM_HORIZON).otherwise(
            F.col("initial_position")
        )
        starts = start_positions(shards, self.valid, in_force)
        starts = starts.withColumn("initial_position", initial)
        return commit_id, to_positions_after(
            starts, "checkpoint_seq", otherwise="initial_position"
        )

    def catch_up(self, records: DataFrame, portion_records: int | None = None) -> None:
        """Process a landed log from every consumer's checkpoints to its end.

        `LATEST` is the end of the log at a subscription's first run. The backlog is taken in
        portions of about `portion_records`, by default in proportion to the cores, and a crash
        repeats one portion at most. A subscription commits whenever its `checkpoint_interval_ms`
        has passed at the end of a portion, and after the last one.
        """
        cores = self._spark.sparkContext.defaultParallelism
        portion_records = (
            _CHUNK_ROWS_PER_CORE * cores if portion_records is None else portion_records
        )
        require_at_least("portion_records", portion_records, 1)
        with scratch_scope(self._spark):
            commit_id, positions = self.positions(records.select(*SHARD_KEY).distinct())
            tip = F.when(F.col("seek_type") == LATEST, F.col("tip_sequence_number"))
            starts = materialize(
                positions.join(
                    self._stored_tips(records), CONSUMER_SHARD_KEY, "left"
                ).withColumn("start_after", F.coalesce("checkpoint_seq", tip))
            )
            readers = starts.select(*CONSUMER_SHARD_KEY, "start_after", "retry_limit")
            began, elapsed_ms = monotonic(), 0
            for part in _split_into_chunks(records, starts, portion_records):
                with scratch_scope(self._spark):
                    offered = join_groups(part, readers, SHARD_KEY)
                    unread = offered.filter(is_after("sequence_number", "start_after"))
                    self.deliver(unread, commit_id)
                    before_ms, elapsed_ms = elapsed_ms, 1000 * (monotonic() - began)
                    self._commit_due(
                        _count_checkpoint_intervals(before_ms)
                        < _count_checkpoint_intervals(elapsed_ms)
                    )
            self.commit()

    def deliver(self, records: DataFrame, commit_id: int | None) -> None:
        """Settle and publish distinct records that have a `consumer` and a `retry_limit`.

        `commit_id` is the one that came with the `positions` from which they were read.
        """
        with self.output.journal.publish() as draft:
            # Every batch starts with nothing in flight, so it is an epoch.
            run = F.lit(draft.number)
            final = self.output.deliver(
                draft, records.withColumns({"epoch": run, "run": run})
            )
            progress = final.groupBy(*CONSUMER_SHARD_KEY).agg(
                F.count_if(F.col(ERROR).isNull()).alias("acked"),
                F.count(ERROR).alias("exhausted"),
                F.sum("attempts").alias("attempts"),
                max_sequence_number().alias("checkpoint_seq"),
            )
            draft.write("progress", progress)
            draft.write("invalid_subscriptions", self.invalid)
            draft.write_note("commit_id", commit_id)

    def commit(self) -> None:
        """Commit the checkpoints of all that has been published."""
        for number in self._commit_due(F.lit(True)):
            self._committed.mark(number)

    def _commit_due(self, is_due: Column) -> range:
        """Commit for some subscriptions. Returns the batches that not all had committed."""
        journal = self.output.journal
        pending = range(self._committed.next_number(), journal.next_number())
        if pending:
            reached = (
                journal.read("progress", _PROGRESS_SCHEMA, pending)
                .join(self.valid.filter(is_due), SUBSCRIPTION_KEY, "left_semi")
                .groupBy(*CONSUMER_SHARD_KEY)
                .agg(max_sequence_number("checkpoint_seq").alias("checkpoint_seq"))
            )
            self.checkpoint_store.advance(
                reached, journal.read_note("commit_id", pending[0])
            )
        return pending

    def _stored_tips(self, records: DataFrame) -> DataFrame:
        """What `LATEST` means for each subscription, after resolving it for the new ones."""

        def new_tips(known: DataFrame, number: int) -> DataFrame:
            latest = self.valid.filter(F.col("initial_position") == LATEST)
            new = latest.join(known, SUBSCRIPTION_KEY, "left_anti")
            return new.join(get_shard_tips(records), "stream_name", "left")

        self._tips.update(new_tips)
        return self._tips.current()


def _count_checkpoint_intervals(elapsed_ms: float) -> Column:
    return F.floor(elapsed_ms / F.col("checkpoint_interval_ms"))


def _split_into_chunks(
    records: DataFrame, starts: DataFrame, size: int
) -> Iterator[DataFrame]:
    """The distinct records that some consumer has to read, in parts that keep each shard's order.

    They are stored once, however many consumers there are. A shard's fetches, of its readers' least
    `max_records`, are spread evenly over the portions, and never divided.
    """
    unread = seek_from_earliest(records, to_positions_after(starts, "start_after"))
    fetch_sizes = starts.groupBy(*SHARD_KEY).agg(
        F.min("max_records").alias("fetch_size")
    )
    shards = materialize(
        unread.groupBy(*SHARD_KEY).count().join(fetch_sizes, SHARD_KEY)
    )
    portions = math.ceil((shards.agg(F.sum("count")).first()[0] or 0) / size)
    if not portions:
        return
    fetch = F.floor((F.col("record_rank") - 1) / F.col("fetch_size"))
    fetches = F.ceil(F.col("count") / F.col("fetch_size"))
    stagger = F.pmod(F.xxhash64(*SHARD_KEY), F.lit(portions))
    placed = join_groups(order_records(unread), shards, SHARD_KEY).select(
        *unread.columns, F.floor((fetch * portions + stagger) / fetches).alias(BATCH)
    )
    spark = records.sparkSession
    parts = Journal(spark, new_intermediate_path(spark))
    placed.write.partitionBy(BATCH).parquet(parts.path)
    for number in parts.batches():
        yield spark.read.schema(unread.schema).parquet(f"{parts.path}/{BATCH}={number}")


class LiveSubscribers:
    """Feeds `Subscribers` straight from a service, poll after poll, without landing the log.

    `cursors` keeps each shard's iterator between polls. That is what holds a `LATEST` start in
    place until the shard's first record gives it a checkpoint. A shard that had nothing, or failed,
    rests for the service's `idle_backoff_ms` while the busy ones are polled on.
    """

    def __init__(self, subscribers: Subscribers, service: Service) -> None:
        self._spark = subscribers.valid.sparkSession
        self._subscribers = subscribers
        self._service = service
        self._quarantine = Journal(
            self._spark, f"{subscribers.output.journal.path}/_quarantine"
        )
        self._resting_until = -math.inf
        self._is_behind = False
        self.shard_lists = ShardListStore(self._spark, subscribers.state)
        self.cursors = UpsertTable(
            self._spark,
            f"{subscribers.state}/cursors",
            _CURSORS_SCHEMA,
            CONSUMER_SHARD_KEY,
        )

    def quarantine(self) -> DataFrame:
        """The entries that were no valid records, with their page and the reason."""
        return self._quarantine.read(
            "entries", f"consumer string, {QUARANTINE_SCHEMA}"
        ).drop(BATCH)

    def run(
        self, drain: bool = False, should_stop: Callable[[], bool] = lambda: False
    ) -> None:
        """Refresh the shard lists and poll until told to stop.

        With `drain`, stop as soon as every shard is caught up, closed or has failed.
        """
        self.refresh_shards()
        self._resting_until = -math.inf
        while not should_stop():
            is_busy = self.poll()
            if drain and not self._is_behind:
                return
            if not is_busy:
                sleep(self._service.options.idle_backoff_ms / 1000)

    def refresh_shards(self) -> None:
        """Replace the stored shard lists with the service's, as is needed after a reshard."""
        subscriptions = self._subscribers.valid
        with scratch_scope(self._spark):
            self.shard_lists.refresh(
                subscriptions, self._service.list_shards(subscriptions)
            )

    def poll(self) -> bool:
        """Fetch the shards that are due, and deliver and commit what came.

        Returns whether any shard gave records or has more to give.
        """
        wakes_idle_shards = monotonic() >= self._resting_until
        with scratch_scope(self._spark):
            commit_id, starts = self._subscribers.positions(self.shard_lists.lists())
            positions = materialize(self._due(starts, wakes_idle_shards))
            replies = self._service.poll(positions)
            if wakes_idle_shards:
                self._resting_until = (
                    monotonic() + self._service.options.idle_backoff_ms / 1000
                )

            bounds = positions.select(
                *CONSUMER_SHARD_KEY, "checkpoint_seq", "retry_limit"
            )
            fresh = join_groups(
                get_valid_entries(replies, "consumer"), bounds, CONSUMER_SHARD_KEY
            ).filter(is_after("sequence_number", "checkpoint_seq"))
            moved = materialize(_advance_cursors(positions, replies, fresh))
            flags = moved.agg(F.bool_or("has_records"), F.bool_or("has_more")).first()
            has_records, self._is_behind = map(bool, flags)
            with self._quarantine.publish() as draft:
                if draft.write(
                    "entries", get_rejected_entries(replies, "consumer")
                ).isEmpty():
                    draft.abandon()
            if has_records:
                self._subscribers.deliver(
                    deduplicate_entries(fresh, CONSUMER_RECORD_KEY), commit_id
                )
                self._subscribers.commit()
            self.cursors.upsert(moved.filter("is_changed"))
        return has_records or self._is_behind

    def _due(self, starts: DataFrame, wakes_idle_shards: bool) -> DataFrame:
        stored = self.cursors.current()
        cursor = F.struct(*stored.drop(*CONSUMER_SHARD_KEY).columns).alias("cursor")
        is_current = F.col("cursor.stored_at").eqNullSafe(F.col("checkpoint_seq"))
        rests = F.col("cursor.end_of_shard") | F.col("cursor.is_idle") & (
            not wakes_idle_shards
        )
        return (
            starts.join(
                stored.select(*CONSUMER_SHARD_KEY, cursor), CONSUMER_SHARD_KEY, "left"
            )
            .filter(~is_true(is_current & rests))
            .withColumn("iterator", F.when(is_current, F.col("cursor.iterator")))
        )


def _advance_cursors(
    positions: DataFrame, replies: DataFrame, fresh: DataFrame
) -> DataFrame:
    """The cursors after a poll, with `has_records`, `has_more` and whether each `is_changed`."""
    reached = fresh.groupBy(*CONSUMER_SHARD_KEY).agg(
        max_sequence_number().alias("reached")
    )
    has_records = F.col("reached").isNotNull()
    moved = (
        summarize_poll(replies)
        .join(
            positions.select(*CONSUMER_SHARD_KEY, "checkpoint_seq", "cursor"),
            CONSUMER_SHARD_KEY,
        )
        .join(reached, CONSUMER_SHARD_KEY, "left")
        .withColumns(
            {
                "has_records": has_records,
                "stored_at": F.coalesce("reached", "checkpoint_seq"),
                "is_idle": ~has_records & ~F.col("has_more"),
                "failed_fetches": F.col("failed_fetches")
                + F.coalesce("cursor.failed_fetches", F.lit(0)),
                "possible_gap": F.col("possible_gap")
                | is_true(F.col("cursor.possible_gap")),
            }
        )
    )
    now = F.struct(*positions.schema["cursor"].dataType.names)
    return moved.withColumn("is_changed", ~now.eqNullSafe(F.col("cursor")))
