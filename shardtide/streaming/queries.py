"""Helpers for configuring and starting streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shardtide.options import DEFAULTS
from shardtide.scratch import is_local_mode, scratch_scope, setting

Trigger = Mapping[str, object]

# Operator state has one entry per record or key, so store it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()

STATE_STORES_SETTING = "spark.shardtide.stateStores"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def processing_time_trigger(interval_ms: int) -> Trigger:
    """Return a trigger that starts a micro-batch every `interval_ms` until the query is stopped."""
    return {"processingTime": f"{interval_ms} milliseconds"}


EVERY_MINUTE = processing_time_trigger(DEFAULTS["checkpoint_interval_ms"])
# Process all currently available data in as many micro-batches as needed, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def _start(
    spark: SparkSession, writer: DataStreamWriter, state_path: str, trigger: Trigger
) -> StreamingQuery:
    """Start or resume a query whose checkpoint location is under `state_path`.

    State store settings that are unset in the session get defaults for this query only. The query
    copies the session configuration when it starts.
    """
    writer = writer.option("checkpointLocation", f"{state_path}/progress").trigger(
        **trigger
    )
    with _query_start_lock, ExitStack() as stack:
        for name, value in _STATE_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                stack.enter_context(setting(spark, name, value))
        if num_stores := _get_state_store_count(spark):
            stack.enter_context(setting(spark, _SHUFFLE_PARTITIONS_SETTING, num_stores))
        return writer.start()


def _get_state_store_count(spark: SparkSession) -> int | None:
    """Return the number of state stores, or None to use the shuffle partition count.

    The number is fixed when a query first starts, so the core count is a reasonable default only
    if it cannot change.
    """
    if configured_count := spark.conf.get(STATE_STORES_SETTING, None):
        return int(configured_count)
    if spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None and is_local_mode(
        spark
    ):
        return spark.sparkContext.defaultParallelism
    return None


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    state_path: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID, then release intermediate results.

    After a crash, the last batch is replayed with the same ID.
    """

    def process_in_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(df.sparkSession):
            process_batch(batch, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_in_scope)
    return _start(df.sparkSession, writer, state_path, trigger)


@contextmanager
def batch_in_tasks(batch: DataFrame, tasks: int) -> Iterator[None]:
    """Use at least `tasks` shuffle partitions for a micro-batch, coalescing only small ones.

    Unlike `repartition`, this still allows broadcast joins and skew join optimization. Each stream
    runs in its own session, so other queries are unaffected.
    """
    spark = batch.sparkSession
    num_partitions = max(tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
    with (
        setting(spark, _SHUFFLE_PARTITIONS_SETTING, num_partitions),
        setting(
            spark,
            _ADVISORY_PARTITION_SIZE_SETTING,
            spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING, None) or "8m",
        ),
    ):
        yield


@contextmanager
def splitting_hot_keys(batch: DataFrame) -> Iterator[None]:
    """Force skew join optimization for a micro-batch, even if it adds a shuffle."""
    with setting(batch.sparkSession, _FORCE_SKEW_JOIN_SETTING, "true"):
        yield


def write_to_sink(
    df: DataFrame,
    sink_format: str,
    path: str | None,
    state_path: str,
    trigger: Trigger = EVERY_MINUTE,
    **options: str,
) -> StreamingQuery:
    """Append a stream to one of Spark's sinks, such as `parquet`, `json` or `console`."""
    writer = df.writeStream.format(sink_format).options(**options)
    if path is not None:
        writer = writer.option("path", path)
    return _start(df.sparkSession, writer, state_path, trigger)
