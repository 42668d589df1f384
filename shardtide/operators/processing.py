"""Record processing with per-record error handling and retries.

Spark retries tasks, not rows, so failures must be represented as data. A *processor* takes a
DataFrame of records with an `attempt` column and returns every record with an `error` column,
where null acknowledges the record. It may add other columns.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardtide.errors import DataError
from shardtide.functions.columns import is_true
from shardtide.functions.sequence import sequence_key
from shardtide.functions.times import utc_now
from shardtide.operators.deliveries import ACKED, EXHAUSTED
from shardtide.operators.ordered import rank
from shardtide.operators.schemes import ERROR, Scheme, apply_scheme
from shardtide.operators.user_code import call_per_record
from shardtide.options import RETRY_LIMIT, require_at_least
from shardtide.schemas import DELIVERY_KEY, SHARD_EPOCH_KEY
from shardtide.scratch import materialize

Processor = Callable[[DataFrame], DataFrame]


def accept_if(condition: Column, otherwise: str) -> Processor:
    """Return a processor that acks records matching `condition` and fails the rest.

    `otherwise` is the error message. A null condition fails its record, so use Spark's `try_`
    functions for expressions that could raise.
    """
    return lambda records: records.withColumn(
        ERROR, F.when(~is_true(condition), otherwise)
    )


def python_processor(
    func: Callable[..., Sequence | None],
    input_cols: Sequence[str],
    result_schema: str | None = None,
) -> Processor:
    """Return a processor that calls `func` with each record's `input_cols`.

    An exception fails the record. `result_schema` is a DDL string describing the values that
    `func` returns. Spark reruns lost tasks, so side effects have at-least-once semantics.
    """

    def process(records: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(result_schema) if result_schema else StructType()
        return call_per_record(records, func, input_cols, schema, ERROR)

    return process


def decode_then(scheme: Scheme, processor: Processor | None) -> Processor:
    """Return a processor that decodes first. Undecodable records fail with their decode error."""

    def process(records: DataFrame) -> DataFrame:
        decoded = apply_scheme(records, scheme)
        if not scheme.can_fail:
            decoded = decoded.withColumn(ERROR, F.lit(None).cast("string"))
        if processor is None:
            return decoded
        return (
            processor(decoded.withColumn("_decode_error", F.col(ERROR)))
            .withColumn(ERROR, F.coalesce("_decode_error", ERROR))
            .drop("_decode_error")
        )

    return process


def process_with_retry(
    records: DataFrame,
    processor: Processor,
    retry_limit: int | Column = RETRY_LIMIT,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Process records until each is acked or has had `retry_limit` + 1 attempts.

    Returns the processor's row for every attempt, with `attempt`, `attempt_ts` and `is_final`.
    Each retry processes only the records that failed the previous pass. `store` materializes each
    pass and returns a table containing it, so actions on the result never rerun the processor.
    `retry_limit` may be a column of `records`. Raises `DataError` if the processor changes the
    row count.
    """
    require_at_least("retry_limit", retry_limit, 0)
    is_final = F.col(ERROR).isNull() | ~is_true(F.col("attempt") <= retry_limit)
    attempt_results: list[DataFrame] = []
    input_metrics = Observation()
    pending = records.observe(input_metrics, F.count("*"))
    expected_count = None
    while expected_count != 0:
        attempt = len(attempt_results) + 1
        batch = pending.withColumns(
            {"attempt": F.lit(attempt), "attempt_ts": utc_now()}
        )
        processed = store(processor(batch).withColumn("is_final", is_final))
        processed = processed.filter(F.col("attempt") == attempt)
        output_count, retry_count = processed.agg(
            F.count("*"), F.count_if(~F.col("is_final"))
        ).first()
        if expected_count is None:
            # The observed count avoids a second scan, but double-counts if a stage is rerun.
            counts_match = output_count and list(input_metrics.get.values()) == [
                output_count
            ]
            expected_count = output_count if counts_match else records.count()
        if output_count != expected_count:
            raise DataError(
                f"the processor got {expected_count} records but answered {output_count}"
            )
        attempt_results.append(processed)
        pending = processed.filter(~F.col("is_final")).select(*records.columns)
        expected_count = retry_count
    return reduce(DataFrame.unionByName, attempt_results)


def drop_accepted_payloads(attempts: DataFrame) -> DataFrame:
    """Set `record_data` to null for acked attempts, since only failed payloads are needed again."""
    has_failed = F.col(ERROR).isNotNull()
    return attempts.withColumn("record_data", F.when(has_failed, F.col("record_data")))


def dispatch_kind() -> Column:
    """Return the dispatch kind: `emit` for the first attempt, `retry` for later ones."""
    return F.when(F.col("attempt") == 1, "emit").otherwise("retry")


def response_kind() -> Column:
    """Return an attempt's response kind: `ack` or `fail`."""
    return F.when(F.col(ERROR).isNull(), "ack").otherwise("fail")


def final_status() -> Column:
    """Return a record's status after its final attempt: `acked` or `exhausted`."""
    return F.when(F.col(ERROR).isNull(), ACKED).otherwise(EXHAUSTED)


def build_delivery_log(attempts: DataFrame, first_pos: int = 0) -> DataFrame:
    """Convert attempts with `consumer` and `epoch` columns to delivery log rows.

    Each shard's rows are numbered from `first_pos`, ordered by attempt and then sequence number.
    """
    event_kinds = F.array(dispatch_kind(), response_kind()).alias("kinds")
    attempt_events = attempts.select(
        *DELIVERY_KEY, "attempt", "attempt_ts", event_kinds
    )
    return (
        rank(attempt_events, SHARD_EPOCH_KEY, ["attempt", sequence_key()], "place")
        .select("*", F.posexplode("kinds").alias("step", "kind"))
        .select(
            *DELIVERY_KEY,
            (first_pos + 2 * (F.col("place") - 1) + F.col("step")).alias("log_pos"),
            "kind",
            F.col("attempt_ts").alias("logged_ts"),
        )
    )
