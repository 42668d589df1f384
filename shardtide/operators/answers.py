"""Match delivery attempts to the responses (ack or fail) logged within a timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.functions.times import as_instant
from shardtide.operators.deliveries import is_kind
from shardtide.operators.ordered import running_max, scan
from shardtide.operators.skew import join_groups
from shardtide.schemas import DELIVERY_KEY
from shardtide.scratch import materialize


def find_unanswered_deliveries(
    attempts: DataFrame, responses: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return the distinct attempts with no response for the same delivery within the timeout.

    Both inputs are rows of the delivery log. A response must have a higher `log_pos`. Its timestamp
    may be up to `timeout` before or after the attempt's, because clocks can move backwards. Nearly
    every attempt matches its delivery's latest response, so only the rest need a range search.
    """
    latest_responses = responses.groupBy(*DELIVERY_KEY).agg(
        F.max("log_pos").alias("last_pos"),
        F.max_by("logged_ts", "log_pos").alias("last_ts"),
    )
    matches_latest = (F.col("last_pos") > F.col("log_pos")) & (
        F.abs(F.col("last_ts") - F.col("logged_ts")) <= timeout
    )
    unmatched = materialize(
        attempts.join(latest_responses, DELIVERY_KEY, "left")
        .filter(~matches_latest.eqNullSafe(True))
        .select(*attempts.columns)
        .distinct()
    )
    candidate_responses = join_groups(
        responses, unmatched.select(*DELIVERY_KEY).distinct(), DELIVERY_KEY, "left_semi"
    )
    return _find_unanswered_in_range(unmatched, candidate_responses.distinct(), timeout)


def _find_unanswered_in_range(
    attempts: DataFrame, responses: DataFrame, timeout: timedelta
) -> DataFrame:
    """Find unanswered attempts using the highest response `log_pos` in each one's time range.

    To avoid comparing all pairs within a delivery, time is bucketed into blocks as wide as the
    range around an attempt, so each range spans a suffix of one block and a prefix of the next.
    A forward running maximum per block covers the prefix, and a backward one covers the suffix.
    """
    timeout_micros = timeout // timedelta(microseconds=1)
    is_response = is_kind("ack", "fail")
    direction = F.col("direction")
    offset_micros = F.when(is_response, 0).otherwise(direction * timeout_micros)
    shifted_micros = F.unix_micros(as_instant("logged_ts")) + offset_micros
    bidirectional_events = (
        attempts.unionByName(responses)
        .withColumn("direction", F.explode(F.lit([1, -1])))
        .withColumns(
            {
                "block": shifted_micros - F.pmod(shifted_micros, 2 * timeout_micros),
                "along": direction * shifted_micros,
            }
        )
    )
    scanned = scan(
        bidirectional_events,
        [*DELIVERY_KEY, "direction", "block"],
        ["along", ~is_response, "log_pos"],
        highest_answer=running_max(F.when(is_response, F.col("log_pos"))),
    )
    return (
        scanned.filter(~is_response)
        .groupBy(*attempts.columns)
        .agg(F.count_if(F.col("highest_answer") > F.col("log_pos")).alias("answered"))
        .filter(F.col("answered") == 0)
        .drop("answered")
    )
