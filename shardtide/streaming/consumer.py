"""A consumer that streams a landed log, processes each record once and checkpoints its shards."""

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shardtide.functions.columns import is_true
from shardtide.functions.sequence import max_sequence_number, is_after, sequence_key
from shardtide.operators.landing import DEDUP_ORDER, deduplicate_entries
from shardtide.operators.processing import Processor
from shardtide.operators.records import distinct_records, get_shard_tips
from shardtide.operators.routing import repartition_by_key
from shardtide.operators.schemes import KEYED_SCHEME, Scheme
from shardtide.operators.shards import get_listed_shards
from shardtide.operators.skew import join_groups
from shardtide.options import ConsumerOptions
from shardtide.schemas import LATEST, RECORD_KEY, SHARD_KEY
from shardtide.scratch import materialize, scratch_scope
from shardtide.sources.journal import Journal
from shardtide.sources.ledger import Ledger
from shardtide.sources.state import CheckpointStore, ShardListStore
from shardtide.sources.tables import default_batch_bytes
from shardtide.streaming.backlog import (
    SOURCE_FILE,
    Backlog,
    Source,
    get_file_boundary_records,
    get_source_files,
)
from shardtide.streaming.output import RECORD_COPY_SCHEMA, ConsumerOutput
from shardtide.streaming.queries import (
    AVAILABLE_NOW,
    processing_time_trigger,
    start_foreach_batch,
    splitting_hot_keys,
)

# `since` is the epoch of a shard's last reset. Deduplication ignores records processed before it.
_START_POSITIONS_SCHEMA = "stream_name string, shard_id string, resumed_after string, start_after string, since int"
_PROCESSED_SCHEMA = f"{RECORD_COPY_SCHEMA}, since int"
_DEDUP_KEY = [*RECORD_KEY, "since"]
_FIRST_EPOCH = 1
_POSITIONS_PER_BATCH = 2**36
# A hot key may account for a third of a batch, and key routing sends all of it to one worker.
_TASKS_PER_ROUTED_BATCH = 3


class _Epoch(NamedTuple):
    """A pass over the log, with its first output batch number and its starting commit id."""

    number: int
    first_batch: int
    commit_id: int | None


class Consumer:
    """A named log consumer with its own output directory and a shared state directory.

    Each micro-batch is filtered to unprocessed records, which are decoded and processed until all
    reach a terminal state. The output is then published atomically, and only after that are the
    checkpoints committed. If a batch is replayed after a crash and its output already exists, only
    the commit is repeated. A late record that lands behind its shard's checkpoint is still
    processed, and does not rewind the checkpoint.

    If checkpoints were reset externally, for example by a rewind, the next start begins a new
    epoch. The reset shards are read from their new checkpoints, and all others resume as usual.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: str,
        state: str,
        options: ConsumerOptions = ConsumerOptions(),
        scheme: Scheme = KEYED_SCHEME,
        processor: Processor | None = None,
    ) -> None:
        if not name:
            raise ValueError("a consumer needs a name")
        self.name = name
        self.options = options
        if options.route_by_key:
            scheme = _with_key_routing(scheme, options.task_count)
        self.output = ConsumerOutput(spark, output, scheme, processor)
        self.checkpoint_store = CheckpointStore(spark, state)
        self.shard_lists = ShardListStore(spark, state)
        self._spark = spark
        self._home = f"{state}/consumer-{quote(name, safe='')}"
        self._epochs = Journal(spark, f"{self._home}/epochs")
        self._runs = Journal(spark, f"{self._home}/runs")
        processed_journal = Journal(spark, f"{self._home}/handled")
        self._handled = Ledger(
            processed_journal, "records", _PROCESSED_SCHEMA, [*SHARD_KEY, "since"]
        )
        if (
            not self._epochs.has(_FIRST_EPOCH)
            and self.output.journal.last_number() is not None
        ):
            raise ValueError(
                f"{output} is the output of another consumer or state folder"
            )

    def checkpoints(self) -> DataFrame:
        """Return this consumer's current checkpoints."""
        return self.checkpoint_store.checkpoints().filter(
            F.col("consumer") == self.name
        )

    def resumptions(self) -> DataFrame:
        """Return the `resumed_after` checkpoint, if any, for each `epoch` and shard."""
        start_positions = self._epochs.read("starts", _START_POSITIONS_SCHEMA)
        return start_positions.select(
            *SHARD_KEY, F.col("batch").cast("int").alias("epoch"), "resumed_after"
        )

    def start(
        self,
        source: Source,
        listing: DataFrame | None = None,
        drain: bool = False,
        log_so_far: DataFrame | None = None,
        before_commit: Callable[[int], object] = lambda batch_number: None,
    ) -> StreamingQuery:
        """Start a run, resuming from the stored state.

        Args:
            source: The files to stream. Checkpoints never advance past a pending record in them.
            listing: The current shards. If given, they replace the stored shard lists.
            drain: Whether to stop after processing the currently available data.
            log_so_far: The records used to resolve `LATEST`. Defaults to those in the source.
            before_commit: Called with each published batch number, and again on crash replay.
        """
        options = self.options
        to_records = source.to_records
        source = replace(
            source, to_records=lambda df: self._in_own_streams(to_records(df))
        )
        if log_so_far is None:
            log_so_far = source.landed_or_none(self._spark)
        epoch = self._current_epoch(log_so_far)
        if listing is not None:
            self._refresh_shards(listing)
        run_id = self._runs.mark()
        backlog = Backlog(self._spark, source)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            batch_number = epoch.first_batch + batch_id
            # Every action rescans the batch, including payloads, so get its files and sequence
            # ranges in one pass. The very first batch has no earlier ranges to compare against.
            bounds = get_file_boundary_records(batch) if batch_number else batch
            if not self._handled.journal.has(batch_number):
                if not self.output.journal.has(batch_number):
                    self._deliver(batch, bounds, batch_number, epoch, run_id)
                self._remember(batch_number, epoch)
            before_commit(batch_number)
            backlog.advance(
                bounds, lambda landed: self._waiting(landed, batch_number, epoch)
            )
            self._commit(
                backlog.below(self._handled.spans(batch_number), "high"), epoch
            )

        num_tasks = (
            _TASKS_PER_ROUTED_BATCH if options.route_by_key else options.task_count
        )
        max_bytes = options.max_batch_bytes or default_batch_bytes(
            self._spark, num_tasks
        )
        trigger = (
            AVAILABLE_NOW
            if drain
            else processing_time_trigger(options.checkpoint_interval_ms)
        )
        checkpoint_dir = f"{self._home}/epoch-{epoch.number}"
        return start_foreach_batch(
            source.stream(self._spark, max_bytes),
            process_batch,
            checkpoint_dir,
            trigger,
        )

    def start_on_log(
        self, source: str, listing: DataFrame | None = None, drain: bool = False
    ) -> StreamingQuery:
        """Start a run on the Parquet log at `source`, a file, directory or glob pattern."""
        return self.start(Source(source), listing, drain)

    def drain(self, source: str, listing: DataFrame | None = None) -> None:
        """Process all available data in the Parquet log at `source`, then stop cleanly."""
        self.start_on_log(source, listing, drain=True).awaitTermination()

    def _in_own_streams(self, df: DataFrame) -> DataFrame:
        stream_name = self.options.stream_name
        return (
            df
            if stream_name is None
            else df.filter(F.col("stream_name") == stream_name)
        )

    def _refresh_shards(self, listing: DataFrame) -> None:
        """Refresh the shard lists, scanning the listing once since it may be as large as a log."""
        with scratch_scope(self._spark):
            shards = materialize(get_listed_shards(self._in_own_streams(listing)))
            streams = shards.select("stream_name").distinct()
            self.shard_lists.refresh(
                streams.withColumn("consumer", F.lit(self.name)), shards
            )

    def _current_epoch(self, log_so_far: DataFrame) -> _Epoch:
        """Return the stored epoch, or begin one on the first start or after a checkpoint reset."""
        commit_id, checkpoints = self.checkpoint_store.in_force()
        checkpoints = checkpoints.filter(F.col("consumer") == self.name)
        last_epoch = self._epochs.last_number()
        if last_epoch is None:
            return self._begin(
                _Epoch(_FIRST_EPOCH, 0, commit_id), checkpoints, self._tips(log_so_far)
            )

        epoch = _Epoch(*self._epochs.read_note("epoch", last_epoch))
        checkpoints = checkpoints.withColumn(
            "is_reset", CheckpointStore.is_reset_after(epoch.commit_id)
        )
        if checkpoints.filter("is_reset").isEmpty():
            return epoch
        # The old epoch will not replay its last batch, which a crash may have left out of the ledger.
        last_recorded_batch = self._handled.journal.last_number()
        next_batch = 0 if last_recorded_batch is None else last_recorded_batch + 1
        if self.output.journal.has(next_batch):
            self._remember(next_batch, epoch)
            next_batch += 1
        return self._begin(
            _Epoch(last_epoch + 1, next_batch, commit_id),
            checkpoints,
            self._starts(epoch),
        )

    def _tips(self, log_so_far: DataFrame) -> DataFrame:
        """Return the start positions to use for shards without a checkpoint."""
        starts_at_latest = F.lit(self.options.initial_position == LATEST)
        tips = get_shard_tips(self._in_own_streams(log_so_far).filter(starts_at_latest))
        return tips.toDF(*SHARD_KEY, "start_after").withColumn(
            "since", F.lit(_FIRST_EPOCH)
        )

    def _begin(
        self, epoch: _Epoch, checkpoints: DataFrame, prior_positions: DataFrame
    ) -> _Epoch:
        """Persist a new epoch. A checkpoint reset to null restarts from the oldest record."""
        checkpoint = F.col("checkpoint_seq")
        is_inherited = checkpoint.isNotNull() & (epoch.number == _FIRST_EPOCH)
        use_checkpoint = is_true(F.col("is_reset") | is_inherited)
        start_positions = checkpoints.join(prior_positions, SHARD_KEY, "full").select(
            *SHARD_KEY,
            checkpoint.alias("resumed_after"),
            F.when(use_checkpoint, checkpoint)
            .otherwise(F.col("start_after"))
            .alias("start_after"),
            F.when(use_checkpoint, epoch.number)
            .otherwise(F.col("since"))
            .alias("since"),
        )
        with self._epochs.publish(epoch.number) as staged_batch:
            staged_batch.write("starts", start_positions)
            staged_batch.write_note("epoch", epoch)
        return epoch

    def _starts(self, epoch: _Epoch) -> DataFrame:
        return self._epochs.read_batch(
            "starts", _START_POSITIONS_SCHEMA, epoch.number
        ).drop("resumed_after")

    def _with_starts(self, df: DataFrame, epoch: _Epoch) -> DataFrame:
        return join_groups(df, self._starts(epoch), SHARD_KEY, "left").fillna(
            {"since": _FIRST_EPOCH}
        )

    def _after_start(self, df: DataFrame, epoch: _Epoch) -> DataFrame:
        joined = self._with_starts(df, epoch)
        return joined.filter(is_after("sequence_number", "start_after")).drop(
            "start_after"
        )

    def _deliver(
        self,
        batch: DataFrame,
        bounds: DataFrame,
        batch_number: int,
        epoch: _Epoch,
        run_id: int,
    ) -> None:
        """Publish the records in a batch that no earlier batch has processed.

        `bounds` covers the same sequence number range per shard as the batch.

        Duplicates from raw pages may differ, and the earliest received takes precedence. If it is
        read after a later duplicate, it is also delivered and supersedes that one in the output.
        """
        batch = self._after_start(batch, epoch).drop(SOURCE_FILE)
        bounds = self._with_starts(bounds, epoch)
        processed = self._handled.near(
            bounds, batch_number - 1 if batch_number else None, trim=True
        )
        unprocessed = _filter_unprocessed(batch, processed)
        has_dedup_order = DEDUP_ORDER in batch.columns
        context_cols = {
            "consumer": F.lit(self.name),
            "epoch": F.lit(epoch.number),
            "run": F.lit(run_id),
            "retry_limit": F.lit(self.options.retry_limit),
        }
        records = (
            deduplicate_entries(unprocessed, RECORD_KEY)
            if has_dedup_order
            else distinct_records(unprocessed)
        )
        if self.options.task_count and not self.options.route_by_key:
            records = records.repartition(self.options.task_count, *RECORD_KEY)
        with splitting_hot_keys(batch), self.output.journal.publish(
            batch_number
        ) as staged_batch:
            self.output.deliver(
                staged_batch,
                records.withColumns(context_cols),
                batch_number * _POSITIONS_PER_BATCH,
            )
            if has_dedup_order:
                self.output.supersede(
                    staged_batch, processed.join(unprocessed, _DEDUP_KEY, "left_semi")
                )

    def _remember(self, batch_number: int, epoch: _Epoch) -> None:
        """Record an output batch's keys in the state directory, so the batch can be archived."""
        completed = self._with_starts(self.output.settled(batch_number), epoch)
        with self._handled.journal.publish(batch_number) as staged_batch:
            self._handled.record(
                staged_batch, completed, batch_number - 1 if batch_number else None
            )

    def _waiting(self, landed: DataFrame, last_batch: int, epoch: _Epoch) -> DataFrame:
        """Return unprocessed rows past the checkpoints, including the lowest per shard and file.

        A shard's boundary records in a file suffice, unless one duplicates a processed record.
        """
        uncommitted = (
            join_groups(
                self._after_start(landed, epoch), self.checkpoints(), SHARD_KEY, "left"
            )
            .filter(is_after("sequence_number", "checkpoint_seq"))
            .select(*RECORD_KEY, "since", SOURCE_FILE)
        )
        bounds = get_file_boundary_records(uncommitted, "since")
        file_shard_key = [SOURCE_FILE, *SHARD_KEY]
        if bounds.isEmpty():
            return bounds
        processed = self._handled.near(bounds, last_batch, trim=True)
        overlaps = materialize(
            bounds.join(processed, _DEDUP_KEY, "left_semi").select(*file_shard_key)
        )
        files_to_rescan = get_source_files(overlaps)
        if not files_to_rescan:
            return bounds
        rescanned = uncommitted.filter(F.col(SOURCE_FILE).isin(files_to_rescan))
        unprocessed = _filter_unprocessed(
            join_groups(rescanned, overlaps, file_shard_key, "left_semi"), processed
        )
        return bounds.join(overlaps, file_shard_key, "left_anti").unionByName(
            unprocessed
        )

    def _commit(self, processed_ranges: DataFrame, epoch: _Epoch) -> None:
        checkpoints = (
            self._with_starts(
                processed_ranges.withColumnRenamed("since", "handled_since"), epoch
            )
            .filter(F.col("handled_since") == F.col("since"))
            .groupBy(F.lit(self.name).alias("consumer"), *SHARD_KEY)
            .agg(max_sequence_number("high").alias("checkpoint_seq"))
        )
        self.checkpoint_store.advance(checkpoints, epoch.commit_id)


def _filter_unprocessed(df: DataFrame, processed: DataFrame) -> DataFrame:
    """Drop rows processed since their shard's last reset, unless only a later duplicate was.

    `since` never decreases, so it need not be a join key. Joining on the record key alone avoids
    another shuffle when the result is deduplicated.
    """
    join_conditions = [df[column] == processed[column] for column in RECORD_KEY]
    join_conditions.append(processed["since"] >= df["since"])
    if DEDUP_ORDER in df.columns:
        join_conditions.append(processed[DEDUP_ORDER] <= df[DEDUP_ORDER])
    return df.join(processed, join_conditions, "left_anti")


def _with_key_routing(scheme: Scheme, num_workers: int | None) -> Scheme:
    """Wrap a scheme to decode while records are evenly distributed, then repartition by key."""

    def decode_and_route(records: DataFrame) -> DataFrame:
        routed = repartition_by_key(scheme.decode(records), num_workers)
        return routed.sortWithinPartitions(*SHARD_KEY, sequence_key())

    return replace(scheme, decode=decode_and_route)
