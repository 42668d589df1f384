import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shardtide.operators import health, models, sketches
from shardtide.plans import insights
from shardtide.plans.common_sql import CONSUMER_RECORD, DELIVERY, RECORD, RECORDS, STEPS
from shardtide.sources.tables import Tables
from tests.helpers import (
    NOON,
    assert_matches_sql,
    create_df,
    append_to_table,
    run_duckdb_query,
    record,
    rows,
    values,
)

FIRST_DELAY_MS = (
    "greatest(arg_min(epoch_us(logged_ts) - epoch_us(emitted_ts), log_pos), 0) // 1000"
)
EXAMPLES_SQL = f"""
WITH {STEPS}
SELECT {CONSUMER_RECORD}, arg_min(kind, log_pos) = 'fail' AS failed,
       {FIRST_DELAY_MS} AS answer_ms
FROM (FROM steps QUALIFY epoch = min(epoch) OVER (PARTITION BY {CONSUMER_RECORD}))
SEMI JOIN log_records USING ({RECORD})
WHERE kind IN ('ack', 'fail')
GROUP BY ALL"""
IS_HELD_OUT = "right(sequence_number, 1) IN ('0', '1')"


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_each_key_routes_to_one_worker_across_streams(spark, data_dir):
    routed_df = insights.route_by_partition_key(spark, data_dir, workers=3)
    expected_sql = f"""
        WITH {RECORDS}
        SELECT stream_name, partition_key, count(*) AS records, count(DISTINCT shard_id) AS shards,
               sum(bytes) AS payload_bytes, 1 AS workers
        FROM records GROUP BY ALL"""
    assert_matches_sql(routed_df.drop("worker"), data_dir, expected_sql)
    assignments = set(rows(routed_df, "partition_key", "worker"))
    assert len(assignments) == len(dict(assignments))
    assert set(dict(assignments).values()) == {0, 1, 2}


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    _, exact = run_duckdb_query(
        data_dir,
        """SELECT stream_name, grain,
                  if(grain = 'all', TIMESTAMP '1970-01-01',
                     date_trunc(if(grain = 'hour', 'hour', 'day'), arrival_ts)) AS period_start,
                  count(DISTINCT partition_key)
           FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM log_records)
           WHERE period_start IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    estimated = rows(insights.approx_distinct_keys(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], 0.05, 2
    )


def assert_hot_keys(hot_keys_df, exact_counts):
    """Check hot keys against `exact_counts`, which maps (stream, key) to (key_rows, stream_rows)."""
    reported = {(stream, key): counts for stream, key, *counts in rows(hot_keys_df)}
    assert reported and set(reported) <= set(exact_counts)
    for key, (key_rows, stream_rows) in exact_counts.items():
        if key in reported:
            assert key_rows >= 0.005 * stream_rows
            assert reported[key] == [
                stream_rows,
                pytest.approx(key_rows, abs=0.005 * stream_rows),
            ]
        else:
            assert key_rows < 0.01 * stream_rows


def test_hot_key_estimates_are_within_error_bounds(spark, data_dir):
    _, exact = run_duckdb_query(
        data_dir,
        """SELECT stream_name, partition_key, count(*),
                  sum(count(*)) OVER (PARTITION BY stream_name)
           FROM log_records GROUP BY stream_name, partition_key""",
    )
    assert_hot_keys(
        insights.approx_hot_keys(spark, data_dir), {row[:2]: row[2:] for row in exact}
    )


def test_sketches_stay_accurate_when_key_cardinality_exceeds_capacity(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 100 == 0, "exactly one percent")
        .when(row_id % 250 == 1, "too rare")
        .when(row_id % 4 == 2, "a quarter")
        .otherwise(row_id.cast("string"))
    )
    log_df = spark.range(200_000, numPartitions=4).select(
        F.lit("s").alias("stream_name"),
        key.alias("partition_key"),
        F.lit(None).cast("timestamp_ntz").alias("arrival_ts"),
    )
    repeated_key_counts = rows(
        log_df.groupBy("partition_key").count().where("count > 1")
    )
    assert_hot_keys(
        sketches.find_hot_keys(log_df),
        {("s", key): (n, 200_000) for key, n in repeated_key_counts},
    )
    exact = log_df.distinct().count()
    assert values(sketches.distinct_keys(log_df), "distinct_keys") == [
        pytest.approx(exact, 0.05)
    ]


def test_latency_quantiles_are_within_rank_error_bounds(spark, data_dir):
    _, latency_rows = run_duckdb_query(
        data_dir,
        f"""WITH {STEPS}
            SELECT consumer, stream_name,
                   {FIRST_DELAY_MS}
            FROM steps WHERE kind = 'ack' GROUP BY {DELIVERY} ORDER BY ALL""",
    )
    latencies = defaultdict(list)
    for *subscription, latency in latency_rows:
        latencies[tuple(subscription)].append(latency)
    estimated = rows(insights.approx_ack_latency(spark, data_dir))
    assert [row[:4] for row in estimated] == [
        (*subscription, len(sorted_latencies), sorted_latencies[-1])
        for subscription, sorted_latencies in latencies.items()
    ]
    for row in estimated:
        sorted_latencies, count = latencies[row[:2]], row[2]
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            ranks = [
                rank
                for rank, latency in enumerate(sorted_latencies, 1)
                if latency == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def assert_scores_holdout_set(scored_df, data_dir, label):
    holdout_sql = (
        f"SELECT {CONSUMER_RECORD}, {label} FROM ({EXAMPLES_SQL}) WHERE {IS_HELD_OUT}"
    )
    assert_matches_sql(scored_df.drop("risk", "predicted_ms"), data_dir, holdout_sql)


def test_risk_model_ranks_holdout_failures_and_scores_new_records_after_reload(
    spark, sample_dir, odd_dir, folder
):
    scored_df = insights.failure_risk_model(spark, sample_dir, folder)
    assert_scores_holdout_set(scored_df, sample_dir, "failed")
    holdout_pdf = pd.DataFrame(
        rows(scored_df, "failed", "risk"), columns=["failed", "risk"]
    )
    failures = holdout_pdf.failed.sum()
    successes = (~holdout_pdf.failed).sum()
    rank_sum = holdout_pdf.risk.rank()[holdout_pdf.failed].sum()
    roc_auc = (rank_sum - failures * (failures + 1) / 2) / (failures * successes)
    assert roc_auc > 0.75
    assert holdout_pdf.risk.mean() == pytest.approx(holdout_pdf.failed.mean(), abs=0.02)

    unseen_df = models.extract_payload_features(Tables(spark, odd_dir)["log_records"])
    loaded_model = PipelineModel.load(f"{folder}/failure_risk_model")
    risk_df = models.score_failure_risk(
        loaded_model, unseen_df.withColumn("consumer", F.lit(""))
    )
    assert all(0 <= risk <= 1 for risk in values(risk_df, "risk"))


def test_response_time_model_beats_median_baseline_on_holdout_set(spark, sample_dir):
    scored_df = insights.answer_time_model(spark, sample_dir)
    assert_scores_holdout_set(scored_df, sample_dir, "answer_ms")
    _, [(median,)] = run_duckdb_query(
        sample_dir,
        f"SELECT median(answer_ms) FROM ({EXAMPLES_SQL}) WHERE NOT {IS_HELD_OUT}",
    )

    def mean_absolute_log_error(pairs):
        return statistics.mean(
            abs(math.log1p(actual) - math.log1p(predicted))
            for actual, predicted in pairs
        )

    predictions = rows(scored_df, "answer_ms", "predicted_ms")
    assert mean_absolute_log_error(predictions) < 0.8 * mean_absolute_log_error(
        (actual, median) for actual, _ in predictions
    )


def test_holdout_labels_do_not_leak_into_risk_scores(spark, odd_dir, folder):
    flipped_labels_sql = f"""
        SELECT * REPLACE (CASE WHEN NOT {IS_HELD_OUT} THEN kind WHEN kind = 'ack' THEN 'fail'
                               WHEN kind = 'fail' THEN 'ack' ELSE kind END AS kind)
        FROM deliveries"""
    append_to_table(
        folder, "deliveries", run_duckdb_query(odd_dir, flipped_labels_sql)[1]
    )
    append_to_table(
        folder, "log_records", run_duckdb_query(odd_dir, "FROM log_records")[1]
    )
    original_df, flipped_df = (
        insights.failure_risk_model(spark, input_dir) for input_dir in (odd_dir, folder)
    )
    assert_scores_holdout_set(original_df, odd_dir, "failed")
    assert values(flipped_df, "risk") == pytest.approx(
        values(original_df, "risk"), abs=1e-12
    )


def test_model_falls_back_to_prior_without_training_examples(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    examples_df = models.build_training_examples(
        tables["deliveries"], tables["log_records"]
    )
    prior_model = models.fit_response_time(examples_df.limit(0))
    predictions = values(
        models.score_response_time(prior_model, examples_df), "predicted_ms"
    )
    assert predictions == [pytest.approx(1000, 0.01)] * len(predictions)


def test_detects_injected_anomalies_and_ignores_noise(spark):
    rng = random.Random(2)

    def generate_activity(shard, hours=range(48), **anomalous_counts):
        for hour in hours:
            records = rng.randint(80, 120)
            baseline_counts = {
                "records": records,
                "acks": records,
                "fails": rng.randint(1, 8),
                "commits": rng.randint(25, 35),
            }
            counts = (
                {**baseline_counts, **anomalous_counts}
                if hour == 20
                else baseline_counts
            )
            records, *consumer_counts = counts.values()
            yield None, "s", shard, NOON + timedelta(hours=hour), records, 0, 0, 0
            yield "c", "s", shard, NOON + timedelta(hours=hour), 0, *consumer_counts

    hourly_rows = [
        *generate_activity("steady"),
        *generate_activity("spike", records=2000, acks=2000),
        *generate_activity("drop", records=3),
        *generate_activity("failing", fails=70),
        *generate_activity("stalled", commits=0),
        *generate_activity("gap", [*range(20), *range(25, 48)]),
        *generate_activity("stopped", range(20)),
        *generate_activity("closed", range(20)),
        *generate_activity("young", [19, 20], records=2000, acks=2000),
    ]
    schema = (
        "consumer string, stream_name string, shard_id string, hour_start timestamp_ntz,"
        " records bigint, acks bigint, fails bigint, commits bigint"
    )
    closed_shard_rows = [
        ("s", shard, 1, None, True, None) for shard in ("closed", "young")
    ]
    fetch_status_df = create_df(spark, "fetch_status", closed_shard_rows)
    anomalies_df = health.detect_shard_anomalies(
        create_df(spark, schema, hourly_rows), fetch_status_df
    )
    assert set(values(anomalies_df, "hour_start")) == {NOON + timedelta(hours=20)}
    assert rows(anomalies_df, "shard_id", "anomaly", "hours") == [
        ("drop", "traffic_drop", 1),
        ("failing", "failure_burst", 1),
        ("gap", "silence", 5),
        ("spike", "traffic_spike", 1),
        ("stalled", "checkpoint_stall", 1),
        ("stopped", "silence", 27),
        ("young", "traffic_spike", 1),
    ]


def test_flags_stalled_consumers_unread_shard_and_spike_on_new_shard(spark, folder):
    log_rows, ack_rows, commit_rows = [], [], []

    def simulate_shard(stream, shard, records_per_hour, **active_hours):
        for hour, record_count in records_per_hour.items():
            ts, sequence_numbers = NOON + timedelta(hours=hour), range(
                hour * 1000, hour * 1000 + record_count
            )
            log_rows.extend(
                record(n, shard=shard, stream=stream, arrival=ts)
                for n in sequence_numbers
            )
            for consumer in (
                consumer for consumer, hours in active_hours.items() if hour in hours
            ):
                ack_rows.extend(
                    (consumer, stream, shard, 0, str(n), n, "ack", ts)
                    for n in sequence_numbers
                )
                commit_rows.append(
                    (consumer, stream, shard, str(sequence_numbers[-1]), hour, ts)
                )

    steady_traffic = dict.fromkeys(range(8), 30)
    simulate_shard("alone", "old", steady_traffic, dead=range(6))
    simulate_shard("alone", "overlooked", steady_traffic)
    simulate_shard(
        "shared", "old", steady_traffic, healthy=range(8), stalled=[0, 1, 2, 4, 5, 6, 7]
    )
    simulate_shard("shared", "young", {7: 900}, healthy=[7], stalled=[7])
    tables = {
        "log_records": log_rows,
        "deliveries": ack_rows,
        "checkpoint_commits": commit_rows,
    }
    for table_name, table_rows in {**tables, "fetch_status": []}.items():
        append_to_table(folder, table_name, table_rows)
    anomalies_df = insights.shard_health_anomalies(spark, folder)
    hour = F.hour("hour_start") - NOON.hour
    assert rows(anomalies_df, "consumer", "shard_id", hour, "anomaly", "baseline") == [
        (None, "young", 7, "traffic_spike", "stream"),
        ("dead", "old", 6, "consumer_stall", None),
        ("dead", "old", 7, "consumer_stall", None),
        ("dead", "overlooked", 0, "unread_shard", None),
        ("stalled", "old", 3, "consumer_stall", None),
    ]


def test_hourly_activity_counts_duplicate_rows_once(spark, data_dir):
    tables = Tables(spark, data_dir)
    activity_df = health.aggregate_hourly_activity(
        tables["log_records"], tables["deliveries"], tables["checkpoint_commits"]
    )
    expected_sql = """
        SELECT consumer, stream_name, shard_id, date_trunc('hour', moment) AS hour_start,
               count_if(kind = 'record') AS records, count_if(kind = 'ack') AS acks,
               count_if(kind = 'fail') AS fails, count_if(kind = 'commit') AS commits
        FROM (SELECT *, arrival_ts AS moment, 'record' AS kind FROM log_records
              UNION BY NAME SELECT *, logged_ts AS moment FROM deliveries
              UNION BY NAME SELECT *, committed_ts AS moment, 'commit' AS kind
              FROM checkpoint_commits)
        WHERE moment IS NOT NULL AND kind NOT IN ('emit', 'retry') GROUP BY ALL"""
    assert_matches_sql(activity_df, data_dir, expected_sql)
    scores = values(
        health.detect_shard_anomalies(activity_df, tables["fetch_status"]), "score"
    )
    assert all(3 <= score < math.inf for score in scores)
