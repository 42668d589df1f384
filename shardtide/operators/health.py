"""Compute baselines for each shard and its consumers, and detect hourly anomalies.

Traffic is scored per shard. Responses, failures and commits are scored per consumer against the
incoming records, so a dead consumer is detected even if a healthy one reads the same shard.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.functions.columns import is_true
from shardtide.functions.times import elapsed_ms, hour_start
from shardtide.operators.deliveries import is_kind
from shardtide.operators.ordered import previous, scan
from shardtide.operators.skew import join_groups, join_skewed
from shardtide.schemas import (
    CONSUMER_SHARD_KEY,
    RECORD_KEY,
    SHARD_KEY,
    SIGNAL_KEY,
    SUBSCRIPTION_KEY,
)
from shardtide.scratch import materialize

_HOUR_MS = 3_600_000
_COUNT_COLUMNS = ("records", "acks", "fails", "commits")
# Shards with fewer active hours than this fall back to the stream-level baseline.
_MIN_SHARD_BASELINE_HOURS = 4
# Weight, in responses, of the subscription's failure rate as a prior for each shard's rate.
_PRIOR_RESPONSE_COUNT = 20
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the standard deviation of log hourly traffic, even for very stable shards.
_MIN_TRAFFIC_SPREAD = 0.5
# Retries of one record tend to fail together, so failure counts have more than binomial variance.
_FAILURE_OVERDISPERSION = 3
# Some lag is normal, so a consumer only needs to respond to this fraction of an hour's records.
_MIN_PROCESSING_RATIO = 0.5


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _sum_hourly_counts(dfs: list[DataFrame]) -> DataFrame:
    by_hour = _union(dfs).groupBy(*CONSUMER_SHARD_KEY, "hour_start")
    return by_hour.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)).fillna(0)


def aggregate_hourly_activity(
    records: DataFrame, deliveries: DataFrame, commits: DataFrame
) -> DataFrame:
    """Count `acks`, `fails` and `commits` per consumer, shard and hour.

    The shard's `records` count is in a separate row with a null consumer.
    """

    def to_hourly_events(
        df: DataFrame, key_columns: list[str], ts_column: str, **counts: Column
    ) -> DataFrame:
        timestamped = df.filter(F.col(ts_column).isNotNull())
        deduplicated = timestamped.select(
            *key_columns, hour_start(ts_column).alias("hour_start")
        ).distinct()
        return deduplicated.withColumns(
            {name: count.cast("int") for name, count in counts.items()}
        )

    responses = deliveries.filter(is_kind("ack", "fail"))
    response_flags = {"acks": is_kind("ack"), "fails": is_kind("fail")}
    return _sum_hourly_counts(
        [
            to_hourly_events(records, RECORD_KEY, "arrival_ts", records=F.lit(1)),
            to_hourly_events(
                responses, [*SIGNAL_KEY, "kind"], "logged_ts", **response_flags
            ),
            to_hourly_events(
                commits,
                [*CONSUMER_SHARD_KEY, "commit_id"],
                "committed_ts",
                commits=F.lit(1),
            ),
        ]
    )


def compute_shard_baselines(traffic: DataFrame) -> DataFrame:
    """Compute each shard's traffic baseline. `baseline` gives its level: `shard` or `stream`.

    Uses quartiles because they are robust to outliers.
    """
    quartiles = F.percentile_approx(F.log("records"), [0.25, 0.5, 0.75])
    shard_stats = traffic.groupBy(*SHARD_KEY).agg(
        F.count("*").alias("busy_hours"),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        quartiles.alias("own"),
    )
    stream_stats = traffic.groupBy("stream_name").agg(
        quartiles.alias("common"), F.max("hour_start").alias("stream_end")
    )
    has_enough_history = F.col("busy_hours") >= _MIN_SHARD_BASELINE_HOURS
    baseline_quartiles = F.when(has_enough_history, F.col("own")).otherwise(
        F.col("common")
    )
    log_stddev = F.greatest(
        (baseline_quartiles[2] - baseline_quartiles[0]) / _NORMAL_IQR,
        F.lit(_MIN_TRAFFIC_SPREAD),
    )
    baseline_columns = {
        "baseline": F.when(has_enough_history, "shard").otherwise("stream"),
        "usual_records": F.exp(baseline_quartiles[1]),
        "traffic_spread": log_stddev,
    }
    return (
        join_skewed(shard_stats, stream_stats, ["stream_name"])
        .withColumns(baseline_columns)
        .drop("own", "common")
    )


def _build_anomaly_struct(
    anomaly: str, observed: Column, expected: Column, score: Column
) -> Column:
    return F.struct(
        F.lit(anomaly).alias("anomaly"),
        observed.cast("bigint").alias("observed"),
        expected.cast("double").alias("expected"),
        score.alias("score"),
    )


def _shortfall_score(observed: Column, expected: Column) -> Column:
    """Return the shortfall's z-score. The square root of a Poisson count has a stddev near 0.5."""
    return 2 * (F.sqrt(expected) - F.sqrt(observed))


def _hours_between(start: Column | str, end: Column | str) -> Column:
    return (elapsed_ms(start, end) / _HOUR_MS).cast("bigint")


def _detect_traffic_anomalies(traffic: DataFrame, baselines: DataFrame) -> DataFrame:
    records = F.col("records")
    expected_records = F.col("usual_records")
    score = F.log(records / expected_records) / F.col("traffic_spread")
    candidates = F.array(
        _build_anomaly_struct("traffic_spike", records, expected_records, score),
        _build_anomaly_struct("traffic_drop", records, expected_records, -score),
    )
    with_baselines = join_groups(traffic, baselines, SHARD_KEY)
    return with_baselines.select(
        *SHARD_KEY, "hour_start", F.inline(candidates), "baseline"
    )


def _detect_consumer_anomalies(
    traffic: DataFrame, consumer_activity: DataFrame
) -> DataFrame:
    """Score each consumer hourly on every shard of its stream, starting at its first active hour.

    The hours before its first activity on a given shard are scored as a single period.
    """
    records, acks, fails, commits = map(F.col, _COUNT_COLUMNS)
    responses = acks + fails
    subscription_stats = consumer_activity.groupBy(*SUBSCRIPTION_KEY).agg(
        F.min("hour_start").alias("first_hour"),
        F.sum(responses).alias("all_answers"),
        F.sum(fails).alias("all_fails"),
    )
    subscription_stats = materialize(subscription_stats)
    baselines = consumer_activity.groupBy(*CONSUMER_SHARD_KEY).agg(
        F.min("hour_start").alias("taken_up"),
        F.sum(responses).alias("own_answers"),
        F.sum(fails).alias("own_fails"),
        F.percentile_approx(F.when(acks > 0, commits), 0.5).alias("usual_commits"),
        F.try_divide(F.sum(commits), F.sum(acks)).alias("commits_per_ack"),
    )
    subscribed_traffic = join_skewed(
        traffic.drop("consumer"), subscription_stats, ["stream_name"]
    )
    hourly_counts = _sum_hourly_counts(
        [
            subscribed_traffic.filter(F.col("hour_start") >= F.col("first_hour")),
            consumer_activity,
        ]
    )

    prior_rate = (F.col("all_fails") - fails + 1) / (
        F.col("all_answers") - responses + 2
    )
    failure_rate = (F.col("own_fails") - fails + _PRIOR_RESPONSE_COUNT * prior_rate) / (
        F.col("own_answers") - responses + _PRIOR_RESPONSE_COUNT
    )
    expected_fails = responses * failure_rate
    failure_score = (fails - expected_fails) / F.sqrt(
        _FAILURE_OVERDISPERSION * (expected_fails + 1)
    )
    expected_commits = F.least(
        "usual_commits", F.greatest(acks, records) * F.col("commits_per_ack")
    )
    candidates = F.array(
        _build_anomaly_struct(
            "consumer_stall",
            responses,
            records,
            _shortfall_score(responses, _MIN_PROCESSING_RATIO * records),
        ),
        _build_anomaly_struct("failure_burst", fails, expected_fails, failure_score),
        _build_anomaly_struct(
            "checkpoint_stall",
            commits,
            expected_commits,
            _shortfall_score(commits, expected_commits),
        ),
    )
    hourly_counts = hourly_counts.join(baselines, CONSUMER_SHARD_KEY, "left")
    has_started = is_true(F.col("hour_start") >= F.col("taken_up"))
    with_baselines = join_skewed(
        hourly_counts.filter(has_started), subscription_stats, SUBSCRIPTION_KEY
    )
    hourly_scores = with_baselines.select(
        *CONSUMER_SHARD_KEY, "hour_start", F.inline(candidates)
    )
    return _union(
        [hourly_scores, _detect_unread_periods(hourly_counts.filter(~has_started))]
    )


def _detect_unread_periods(hourly_counts: DataFrame) -> DataFrame:
    records, zero = F.sum("records"), F.lit(0)
    candidate = _build_anomaly_struct(
        "unread_shard",
        zero,
        records,
        _shortfall_score(zero, _MIN_PROCESSING_RATIO * records),
    )
    periods = hourly_counts.groupBy(*CONSUMER_SHARD_KEY).agg(
        F.min("hour_start").alias("hour_start"),
        (_hours_between(F.min("hour_start"), F.max("hour_start")) + 1).alias("hours"),
        candidate.alias("finding"),
    )
    return periods.select(*CONSUMER_SHARD_KEY, "hour_start", "hours", "finding.*")


def _detect_traffic_gaps(
    traffic: DataFrame, baselines: DataFrame, fetch_stats: DataFrame
) -> DataFrame:
    """Score gaps between a shard's active hours and, if it is open, up to the stream's last one."""
    baselines = baselines.join(fetch_stats, SHARD_KEY, "left").withColumn(
        "end_hour",
        F.when(F.col("closed"), F.col("last_hour")).otherwise(F.col("stream_end")),
    )
    boundaries = (
        traffic.select(*SHARD_KEY, "hour_start")
        .union(baselines.select(*SHARD_KEY, "end_hour"))
        .distinct()
    )
    gaps = (
        scan(boundaries, SHARD_KEY, ["hour_start"], last_busy=previous("hour_start"))
        .withColumn("hours", _hours_between("last_busy", "hour_start") - 1)
        .filter(F.col("hours") > 0)
    )
    gap_hours = F.col("hours")
    other_hours = _hours_between("first_hour", "end_hour") + 1 - gap_hours
    idle_probability = (other_hours - F.col("busy_hours") + 1) / (other_hours + 2)
    # Convert the probability of this many consecutive idle hours to an approximate z-score.
    score = F.sqrt(-2 * gap_hours * F.log(idle_probability))
    expected = gap_hours * (1 - idle_probability) * F.col("usual_records")
    return join_skewed(gaps, baselines, SHARD_KEY).select(
        *SHARD_KEY,
        (F.col("last_busy") + F.make_dt_interval(hours=F.lit(1))).alias("hour_start"),
        "hours",
        F.inline(F.array(_build_anomaly_struct("silence", F.lit(0), expected, score))),
        "baseline",
    )


def detect_shard_anomalies(
    activity: DataFrame, fetch_status: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Return the periods (`hours` from `hour_start`) in which a shard deviated from its baseline.

    `anomaly` is `traffic_spike`, `traffic_drop` or `silence`, which have a `baseline`, or
    `unread_shard`, `consumer_stall`, `failure_burst` or `checkpoint_stall`, which have a
    `consumer`. `score` is an approximate z-score of the `observed` count against the `expected`
    count, and is at least `threshold`. The shard's `fetch_error_rate` helps distinguish an idle
    producer from a shard that cannot be fetched.
    """
    activity = materialize(activity)
    traffic = activity.filter("consumer IS NULL")
    consumer_activity = activity.filter("consumer IS NOT NULL")
    baselines = materialize(compute_shard_baselines(traffic))
    fetch_stats = materialize(
        fetch_status.dropDuplicates([*SHARD_KEY, "run_id"])
        .groupBy(*SHARD_KEY)
        .agg(
            F.bool_or("end_of_shard").alias("closed"),
            (F.count("fetch_error") / F.count("*")).alias("fetch_error_rate"),
        )
    )
    candidates = _union(
        [
            _detect_consumer_anomalies(traffic, consumer_activity),
            _detect_traffic_anomalies(traffic, baselines),
            _detect_traffic_gaps(traffic, baselines, fetch_stats),
        ]
    )
    detail_columns = [
        "hours",
        "anomaly",
        "observed",
        "expected",
        "score",
        "baseline",
        "fetch_error_rate",
    ]
    return (
        candidates.filter(F.col("score") >= threshold)
        .fillna(1, ["hours"])
        .join(fetch_stats, SHARD_KEY, "left")
        .select(*SHARD_KEY, "consumer", "hour_start", *detail_columns)
    )
