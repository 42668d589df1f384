"""End-to-end consumer jobs that run until all available input is processed.

`work_dir` is the state directory, which these jobs can share with each other and with the
checkpointing jobs. Each job writes to `output/<name>` under it and resumes when rerun.
"""

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.functions.payloads import payload_bytes, payload_hex
from shardtide.operators.checkpoints import plan_rewind
from shardtide.operators.deliveries import ACKED, EXHAUSTED
from shardtide.operators.landing import get_valid_entries
from shardtide.operators.lineage import compute_shard_states
from shardtide.operators.processing import Processor
from shardtide.operators.schemes import FLAT_SCHEME, TEXT_SCHEME, Scheme
from shardtide.operators.shards import compute_shard_coverage
from shardtide.operators.skew import join_groups
from shardtide.options import RETRY_LIMIT, ConsumerOptions
from shardtide.plans.common import Inputs, growing_buffer_processor, resolve_work_dir
from shardtide.schemas import CONSUMER_SHARD_KEY, RECORD_KEY, SHARD_KEY, TRIM_HORIZON
from shardtide.scratch import materialize
from shardtide.sources.journal import BATCH
from shardtide.sources.service import Service
from shardtide.sources.state import CheckpointStore
from shardtide.sources.table_service import TableService
from shardtide.streaming.backlog import SOURCE_FILE, Source
from shardtide.streaming.consumer import Consumer
from shardtide.streaming.event_totals import EventTotals
from shardtide.streaming.ordered_consumer import OrderedConsumer
from shardtide.streaming.subscriptions import LiveSubscribers, Subscribers

_INJECTED_FAILURE_MESSAGE = "failure injected by the recovery drill"


def _resolve_output_and_state_dirs(
    spark: SparkSession, work_dir: str | None, name: str
) -> tuple[str, str]:
    state_dir = resolve_work_dir(spark, work_dir)
    return f"{state_dir}/output/{name}", state_dir


def consume_text_log(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    name: str = "text-reader",
    options: ConsumerOptions = ConsumerOptions(
        initial_position=TRIM_HORIZON, route_by_key=True
    ),
) -> DataFrame:
    """Stream the log from its oldest record, route it by key and write it out as text."""
    output_dir, state_dir = _resolve_output_and_state_dirs(spark, work_dir, name)
    consumer = Consumer(spark, name, output_dir, state_dir, options, TEXT_SCHEME)
    consumer.drain(Inputs(spark, data_dir).path("log_records"))
    return consumer.output.records().select(*RECORD_KEY, "partition_key", "text")


def consume_from_latest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    name: str = "tail-reader",
) -> DataFrame:
    """Start at the end of the landed log and convert later fetch responses to keyed tuples."""
    inputs = Inputs(spark, data_dir)
    consumer = Consumer(
        spark, name, *_resolve_output_and_state_dirs(spark, work_dir, name)
    )
    fetch_source = Source(
        inputs.path("fetch_pages"),
        "fetch_pages",
        lambda pages: get_valid_entries(pages, SOURCE_FILE),
    )
    consumer.start(
        fetch_source, drain=True, log_so_far=inputs["log_records"]
    ).awaitTermination()
    return consumer.output.records().select(
        *RECORD_KEY, "partition_key", payload_hex("record.record_data")
    )


def consume_with_retries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    name: str = "retrying-reader",
    scheme: Scheme = FLAT_SCHEME,
    processor: Processor | None = None,
    retry_limit: int = RETRY_LIMIT,
) -> DataFrame:
    """Stream the log through a processor, retrying failures, and return each record's outcome."""
    output_dir, state_dir = _resolve_output_and_state_dirs(spark, work_dir, name)
    options = ConsumerOptions(initial_position=TRIM_HORIZON, retry_limit=retry_limit)
    consumer = Consumer(
        spark,
        name,
        output_dir,
        state_dir,
        options,
        scheme,
        processor or growing_buffer_processor(),
    )
    consumer.drain(Inputs(spark, data_dir).path("log_records"))

    def label_outcome(df: DataFrame, outcome: str) -> DataFrame:
        return df.select(
            *RECORD_KEY, "partition_key", F.lit(outcome).alias("outcome"), "attempts"
        )

    outcomes = label_outcome(consumer.output.records(), ACKED).union(
        label_outcome(consumer.output.dead_letters(), EXHAUSTED)
    )
    return join_groups(
        outcomes, consumer.checkpoints().drop("consumer"), SHARD_KEY, "left"
    )


def consume_after_rewind(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    name: str = "rewound-reader",
    moment: datetime = datetime(2024, 3, 5),
) -> DataFrame:
    """Consume the log, rewind to `moment`, and restart to replay from there in a new epoch.

    The restarted consumer uses the default options and relies only on the stored state.
    """
    inputs = Inputs(spark, data_dir)
    output_dir, state_dir = _resolve_output_and_state_dirs(spark, work_dir, name)
    options = ConsumerOptions(initial_position=TRIM_HORIZON)
    initial_consumer = Consumer(
        spark, name, output_dir, state_dir, options, FLAT_SCHEME
    )
    initial_consumer.drain(inputs.path("log_records"))
    rewinds = plan_rewind(initial_consumer.checkpoints(), inputs["log_records"], moment)
    initial_consumer.checkpoint_store.commit(
        rewinds.select(
            *CONSUMER_SHARD_KEY, F.col("new_checkpoint").alias("checkpoint_seq")
        )
    )

    restarted_consumer = Consumer(
        spark, name, output_dir, state_dir, scheme=FLAT_SCHEME
    )
    restarted_consumer.drain(inputs.path("log_records"))
    return (
        join_groups(
            restarted_consumer.output.records(),
            restarted_consumer.resumptions(),
            [*SHARD_KEY, "epoch"],
            "left",
        )
        .transform(
            join_groups,
            restarted_consumer.checkpoints().drop("consumer"),
            SHARD_KEY,
            "left",
        )
        .select(
            *RECORD_KEY, "epoch", "partition_key", "resumed_after", "checkpoint_seq"
        )
    )


def consume_event_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    name: str = "event-totals",
) -> DataFrame:
    """Decode the JSON streams, deduplicate events, and maintain hourly totals per event type."""
    inputs = Inputs(spark, data_dir)
    application = EventTotals(
        spark, name, *_resolve_output_and_state_dirs(spark, work_dir, name)
    )
    query = application.start(
        inputs.path("log_records"), inputs["log_streams"], drain=True
    )
    query.awaitTermination()
    return application.totals()


def consume_through_reshards(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    name: str = "ordered-reader",
) -> DataFrame:
    """Consume the log across splits and merges, processing each shard after all its ancestors.

    A shard is blocked while any ancestor is still open. Returns a per-shard output summary.
    """
    inputs = Inputs(spark, data_dir)
    log = inputs.keyed_log()
    shards = materialize(
        compute_shard_states(inputs["shard_listing"], log, inputs["fetch_status"])
    )
    consumer = OrderedConsumer(
        spark, name, *_resolve_output_and_state_dirs(spark, work_dir, name)
    )
    consumer.run(log, shards)
    output_stats = (
        consumer.records()
        .groupBy(*SHARD_KEY)
        .agg(
            F.count("*").alias("records"),
            F.min("output_pos").alias("first_pos"),
            F.max("output_pos").alias("last_pos"),
        )
    )
    return (
        shards.join(output_stats, SHARD_KEY, "left")
        .join(consumer.checkpoints(), SHARD_KEY, "left")
        .fillna(0, ["records"])
        .select(
            *SHARD_KEY, "state", "records", "checkpoint_seq", "first_pos", "last_pos"
        )
    )


class _FailingStore(CheckpointStore):
    """A fault-injection store that raises whenever there is a checkpoint to advance."""

    def advance(self, checkpoints: DataFrame, started_at: int | None) -> None:
        if not checkpoints.isEmpty():
            raise OSError(_INJECTED_FAILURE_MESSAGE)


def consume_crash_recovery(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    name: str = "recovery-drill",
) -> DataFrame:
    """Simulate a consumer crash between an output write and its checkpoint commit, then restart.

    Returns a per-shard summary of the final output, including the number of replayed records.
    """
    log_path = Inputs(spark, data_dir).path("log_records")
    output_dir, state_dir = _resolve_output_and_state_dirs(spark, work_dir, name)
    options = ConsumerOptions(initial_position=TRIM_HORIZON)

    failing_consumer = Consumer(
        spark, name, output_dir, state_dir, options, FLAT_SCHEME
    )
    failing_consumer.checkpoint_store = _FailingStore(spark, state_dir)
    uncommitted_batches = []
    try:
        failing_consumer.drain(log_path)
    except StreamingQueryException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
        uncommitted_batches = failing_consumer.output.journal.batches()[-1:]

    restarted_consumer = Consumer(
        spark, name, output_dir, state_dir, options, FLAT_SCHEME
    )
    restarted_consumer.drain(log_path)
    return (
        restarted_consumer.output.records()
        .groupBy(*SHARD_KEY)
        .agg(
            F.count("*").alias("output_rows"),
            F.sum(payload_bytes()).alias("payload_bytes"),
            F.count_if(F.col(BATCH).isin(uncommitted_batches)).alias(
                "replayed_records"
            ),
        )
        .join(restarted_consumer.checkpoints(), SHARD_KEY, "left")
        .select(
            *SHARD_KEY,
            "output_rows",
            "payload_bytes",
            "checkpoint_seq",
            "replayed_records",
        )
    )


def validate_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subscription's resolved options, any `problem`, and shard counts before startup.

    Zero listed shards may indicate a misspelt stream name. Shards without a checkpoint will start
    at the initial position.
    """
    inputs = Inputs(spark, data_dir)
    return compute_shard_coverage(
        inputs.subscriptions(), inputs["shard_listing"], inputs.checkpoints()
    )


def _subscribers(
    spark: SparkSession,
    inputs: Inputs,
    work_dir: str | None,
    processor: Processor | None,
) -> Subscribers:
    output_dir, state_dir = _resolve_output_and_state_dirs(
        spark, work_dir, "subscriptions"
    )
    subscribers = Subscribers(
        inputs["subscriptions"], output_dir, state_dir, FLAT_SCHEME, processor
    )
    subscribers.checkpoint_store.start_from(inputs.or_empty("checkpoint_commits"))
    return subscribers


def consume_subscriptions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    processor: Processor | None = None,
    records_per_batch: int | None = None,
) -> DataFrame:
    """Run every valid subscription from its checkpoints to the end of the landed log."""
    inputs = Inputs(spark, data_dir)
    subscribers = _subscribers(
        spark, inputs, work_dir, processor or growing_buffer_processor()
    )
    subscribers.catch_up(inputs.keyed_log(), records_per_batch)
    return subscribers.progress()


def consume_live_service(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    service: Service | None = None,
    processor: Processor | None = None,
) -> DataFrame:
    """Consume directly from a service until every valid subscription has caught up.

    The default service reads `shard_listing` and `fetch_pages`. Returns the settled record counts,
    checkpoint and fetch status for each polled shard.
    """
    inputs = Inputs(spark, data_dir)
    subscribers = _subscribers(spark, inputs, work_dir, processor)
    service = service or TableService(inputs["fetch_pages"], inputs["shard_listing"])
    live_subscribers = LiveSubscribers(subscribers, service)
    live_subscribers.shard_lists.start_from(inputs.or_empty("pinned_shards"))
    live_subscribers.run(drain=True)
    return (
        live_subscribers.cursors.current()
        .join(subscribers.progress().drop("checkpoint_seq"), CONSUMER_SHARD_KEY, "left")
        .join(subscribers.checkpoints(), CONSUMER_SHARD_KEY, "left")
        .fillna(0, [ACKED, EXHAUSTED])
        .select(
            *CONSUMER_SHARD_KEY,
            ACKED,
            EXHAUSTED,
            "checkpoint_seq",
            "end_of_shard",
            "failed_fetches",
            "fetch_error",
            "possible_gap",
        )
    )
