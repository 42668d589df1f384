"""A consumer that preserves record order per partition key across shard splits and merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.functions.sequence import max_sequence_number
from shardtide.operators.lineage import WAITING
from shardtide.operators.ordered import running_sum, scan
from shardtide.operators.positions import seek_from_earliest, to_positions_after
from shardtide.operators.records import order_records
from shardtide.operators.skew import join_groups
from shardtide.schemas import RECORD_KEY, SHARD_KEY
from shardtide.scratch import scratch_scope
from shardtide.sources.journal import Journal
from shardtide.sources.state import CheckpointStore
from shardtide.sources.tables import to_struct_type

_RECORDS_SCHEMA = (
    "stream_name string, shard_id string, sequence_number string, partition_key string,"
    " record_data binary, arrival_ts timestamp_ntz, output_pos bigint"
)
_PROGRESS_SCHEMA = (
    "consumer string, stream_name string, shard_id string, checkpoint_seq string"
)
_POSITIONS_PER_RUN = 2**42


class OrderedConsumer:
    """Writes a log with an `output_pos` that orders every shard after all its ancestors.

    Each shard is assigned a range of positions in generation order, so all shards can be written
    in parallel and no child has to wait for its parent's task. A run's records are published
    atomically, followed by its checkpoints in a single commit.
    """

    def __init__(self, spark: SparkSession, name: str, output: str, state: str) -> None:
        self.name = name
        self.checkpoint_store = CheckpointStore(spark, state)
        self._journal = Journal(spark, output)

    def records(self) -> DataFrame:
        """Return the records written by all runs."""
        return self._journal.read("records", _RECORDS_SCHEMA)

    def checkpoints(self) -> DataFrame:
        """Return this consumer's current checkpoints."""
        return self.checkpoint_store.checkpoints().filter(
            F.col("consumer") == self.name
        )

    def run(self, records: DataFrame, shard_states: DataFrame) -> None:
        """Write the records after each shard's checkpoint, skipping shards in the `WAITING` state.

        `shard_states` is the output of `lineage.compute_shard_states`. A shard without a checkpoint
        starts at its oldest record.
        """
        with scratch_scope(records.sparkSession):
            self._commit()
            commit_id, checkpoints = self.checkpoint_store.in_force()
            consumer_checkpoints = checkpoints.filter(F.col("consumer") == self.name)
            ready_shards = shard_states.filter(F.col("state") != WAITING).join(
                consumer_checkpoints, SHARD_KEY, "left"
            )
            unread = seek_from_earliest(
                records, to_positions_after(ready_shards, "checkpoint_seq")
            )
            shard_counts = (
                unread.select(*RECORD_KEY)
                .distinct()
                .groupBy(F.lit(self.name).alias("consumer"), *SHARD_KEY)
                .agg(
                    F.count("*").alias("records"),
                    max_sequence_number().alias("checkpoint_seq"),
                )
                .join(shard_states, SHARD_KEY)
            )
            order_cols = ["generation", "shard_id"]
            position_ranges = scan(
                shard_counts,
                ["stream_name"],
                order_cols,
                through=running_sum("records"),
            )
            with self._journal.publish() as pending_batch:
                position_ranges = pending_batch.write("progress", position_ranges)
                if position_ranges.isEmpty():
                    pending_batch.abandon()
                    return
                run_offset = (pending_batch.number - 1) * _POSITIONS_PER_RUN
                shard_offset = run_offset + F.col("through") - F.col("records")
                output_df = join_groups(
                    order_records(unread), position_ranges, SHARD_KEY
                )
                output_df = output_df.withColumn(
                    "output_pos", shard_offset + F.col("record_rank")
                )
                pending_batch.write(
                    "records", output_df.to(to_struct_type(_RECORDS_SCHEMA))
                )
                pending_batch.write_note("commit_id", commit_id)
            self._commit()

    def _commit(self) -> None:
        """Commit the last run's checkpoints. This is a no-op if they are already committed."""
        last_batch_id = self._journal.last_number()
        if last_batch_id is not None:
            new_checkpoints = self._journal.read_batch(
                "progress", _PROGRESS_SCHEMA, last_batch_id
            )
            self.checkpoint_store.advance(
                new_checkpoints, self._journal.read_note("commit_id", last_batch_id)
            )
