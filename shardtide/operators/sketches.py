"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.functions.times import (
    EPOCH,
    truncate_to_day,
    elapsed_ms,
    hour_start,
    timestamp,
)
from shardtide.operators.deliveries import get_first_responses
from shardtide.schemas import SUBSCRIPTION_KEY

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# The error of a frequent-items sketch is less than 4 / (tracked keys) of the row count.
_TRACKED_PER_HOT_KEY = 100
# The rank error of a quantile is at most 1 / accuracy of the row count.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def distinct_keys(records: DataFrame) -> DataFrame:
    """Estimate each stream's distinct partition keys at the `hour`, `day` and `all` grains.

    The log is scanned once into hourly sketches, which are merged for the coarser grains. Records
    without an arrival time count only toward `all`, whose `period_start` is the Unix epoch.
    """
    hour = F.col("hour")
    period_starts = {
        "hour": hour,
        "day": truncate_to_day(hour),
        "all": timestamp(EPOCH),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    # Hash the keys first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("partition_key"), _DISTINCT_PRECISION)
    return (
        records.groupBy("stream_name", hour_start("arrival_ts").alias("hour"))
        .agg(sketch.alias("sketch"))
        .select("stream_name", "sketch", F.inline(F.array(*periods)))
        .filter(F.col("period_start").isNotNull())
        .groupBy("stream_name", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"))
    )


def find_hot_keys(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Find keys with at least `share` of their stream's rows and estimate their `key_rows`.

    There are no false negatives, and no key with less than half that share is returned.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, not {share!r}")
    max_hot_keys = math.ceil(1 / share)
    candidates = F.call_function(
        "approx_top_k",
        F.col("partition_key"),
        F.lit(2 * max_hot_keys),
        F.lit(_TRACKED_PER_HOT_KEY * max_hot_keys),
    )
    return (
        records.groupBy("stream_name")
        .agg(F.count("*").alias("stream_rows"), candidates.alias("candidates"))
        .select("*", F.inline("candidates").alias("partition_key", "key_rows"))
        .filter(F.col("key_rows") >= 0.75 * share * F.col("stream_rows"))
        .select("stream_name", "partition_key", "stream_rows", "key_rows")
    )


def estimate_ack_latency(deliveries: DataFrame) -> DataFrame:
    """Estimate p50, p95, p99 and max latency from first emit to first ack, per subscription."""
    quantiles = F.percentile_approx(
        "latency", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_first_responses(deliveries)
        .filter(F.col("acked_ts").isNotNull())
        .withColumn("latency", elapsed_ms("emitted_ts", "acked_ts"))
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            F.count("*").alias("measured"),
            F.max("latency").alias("max_ms"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
