"""Ack and fail signals that arrive as message IDs, separately from the delivery log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.errors import require_no_violations
from shardtide.functions.identifiers import message_sequence_number, message_shard_id
from shardtide.functions.sequence import is_sequence_number
from shardtide.operators.deliveries import (
    ACKED,
    EXHAUSTED,
    RETRY_QUEUED,
    is_settled,
    is_kind,
)
from shardtide.options import RETRY_LIMIT
from shardtide.schemas import CONSUMER_RECORD_KEY


def parse_signals(signals: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate signals and parse `shard_id` and `sequence_number` from each message ID.

    `well_formed` is false if the ID cannot identify a record. If `strict` is set, raise
    `DataError` on any malformed ID.
    """
    has_valid_seq = is_sequence_number("sequence_number", max_digits=None)
    parsed = (
        signals.dropDuplicates(["signal_id"])
        .withColumns(
            {
                "shard_id": message_shard_id(),
                "sequence_number": message_sequence_number(),
            }
        )
        .withColumn("well_formed", F.col("shard_id").isNotNull() & has_valid_seq)
    )
    if strict:
        require_no_violations(
            parsed.filter(~F.col("well_formed")), "malformed message id"
        )
    return parsed


def unusable_signals(signals: DataFrame, status: DataFrame) -> DataFrame:
    """Return the parsed signals that match no open delivery, with a `reason`.

    The reason is `malformed`, or `no_open_delivery` if the record was never emitted or has settled.
    """
    reason = F.when(F.col("well_formed"), "no_open_delivery").otherwise("malformed")
    return signals.join(
        status.filter(~is_settled()), CONSUMER_RECORD_KEY, "left_anti"
    ).select(
        "signal_id",
        "consumer",
        "stream_name",
        "message_id",
        "kind",
        reason.alias("reason"),
    )


def apply_signals(
    status: DataFrame, signals: DataFrame, retry_limit: int = RETRY_LIMIT
) -> DataFrame:
    """Update each delivery's status by applying the parsed signals in `signal_id` order.

    Message IDs do not include an epoch, so `status` must contain only one epoch per consumer and
    shard. Only open deliveries change, so it can also be the output of `compute_settled_runs`.
    """
    signal_summary = signals.groupBy(*CONSUMER_RECORD_KEY).agg(
        F.min_by(is_kind("fail"), "signal_id").alias("fails_first"),
        F.bool_or(is_kind("ack")).alias("has_ack"),
    )
    new_status = (
        F.when(is_settled() | F.col("has_ack").isNull(), F.col("status"))
        .when(F.col("fails_first") & (F.col("retries") >= retry_limit), EXHAUSTED)
        .when(F.col("has_ack"), ACKED)
        .otherwise(RETRY_QUEUED)
    )
    joined = status.join(signal_summary, CONSUMER_RECORD_KEY, "left")
    return joined.withColumn("status", new_status).select(*status.columns)
