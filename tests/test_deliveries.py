import random

import pytest
from pyspark.sql import functions as F

from shardtide.errors import DataError
from shardtide.operators import batches, deliveries, frontier, signals
from shardtide.operators.skew import HOT_GROUP_SETTING
from tests.helpers import (
    LOW_SKEW_THRESHOLD_CONF,
    create_df,
    rows,
    settings,
    parse_delivery_trace,
    values,
)

# Each case is (trace, expected frontier, queued record count, tracked entry count).
TRACES = [
    ("e1 e2 e3 e4 f1", None, 1, 4),
    ("e1 e2 e3 e4 f1 a1 a3", "1", 0, 3),
    ("e1 e2 e3 e4 f1 a1 a3 f2 r2 f2 r2 f2 r2", "1", 0, 3),
    ("e1 e2 e3 e4 f1 a1 a3 f2 r2 f2 r2 f2 r2 f2", "3", 0, 1),
    ("e1 e2 e3 e4 f1 a1 a3 f2 r2 f2 r2 f2 r2 f2 a4", "4", 0, 0),
    ("e1", None, 0, 1),
    ("e1 a1", "1", 0, 0),
    ("e1 f1", None, 1, 1),
    ("e1 f1 r1 f1 r1 f1 r1 f1 r1", "1", 0, 0),
    ("e1 e2 e3 a2 a1", "2", 0, 1),
    ("e1 e2 a1", "1", 0, 1),
    ("e1 e2 e3 a3 a2", None, 0, 2),
    ("e1 e2 e3 a2", None, 0, 3),
    ("e1 e2 a2", None, 0, 2),
    ("e1 e2 e3 e4 a2 a4 a3", None, 0, 2),
    ("e1 e2 e3 e4 a2 a3", None, 0, 3),
    ("e1 e2 e3 a2 a3", None, 0, 2),
    ("a01 e01 a02", None, 0, 1),
    ("e01 e02 e03 a02 a01", "02", 0, 1),
    ("e01 e02 a01", "01", 0, 1),
    ("e01 e02 e03 e04 a01 a03 a04", "01", 0, 2),
    ("e01 e02 e03 e04 a01 a03 a04 a02", "04", 0, 0),
    ("e01 f01 r01", None, 0, 1),
    ("e101 e125 e132 a125 a101", "125", 0, 1),
    ("e9 e10 a10", None, 0, 2),
]


def create_deliveries_df(spark, *traces):
    """Create a deliveries DataFrame with one shard per trace, using the trace as the shard ID."""
    return create_df(
        spark,
        "deliveries",
        [row for trace in traces for row in parse_delivery_trace(trace, shard=trace)],
    )


@pytest.mark.parametrize(
    "plans", [{}, LOW_SKEW_THRESHOLD_CONF], ids=["whole", "sliced"]
)
def test_frontier_queue_and_tracked_entries_for_known_traces(spark, plans):
    log_df = create_deliveries_df(
        spark, "f01 r01 f02", *(trace for trace, *_ in TRACES)
    )
    with settings(spark, plans):
        status_df = deliveries.compute_record_status(log_df.union(log_df))
        runs_df = frontier.compute_settled_runs(status_df)
    progress_df = frontier.summarize_shard_progress(runs_df)
    assert rows(
        progress_df, "shard_id", "frontier", "retry_queued", "tracked"
    ) == sorted(TRACES)
    frontiers = rows(
        frontier.compute_shard_frontiers(status_df), "shard_id", "frontier"
    )
    assert frontiers == [expected[:2] for expected in sorted(TRACES)]


def replay_trace(trace, retry_limit):
    """Replay one record's signals in order and return (status, retries, queued_pos, settled_pos)."""
    status, retries, queued_pos = None, 0, None
    for position, (kind, _) in enumerate(trace.split()):
        if status is None:
            status = "in_flight" if kind == "e" else None
        elif kind == "a":
            return "acked", retries, None, position
        elif kind == "f" and retries >= retry_limit:
            return "exhausted", retries, None, position
        elif kind == "f" and status == "in_flight":
            status, queued_pos = "retry_queued", position
        elif kind == "r":
            status = "in_flight"
            retries = retries + 1
            queued_pos = None
    return status, retries, queued_pos, None


def assert_status_matches_replay(spark, retry_limit):
    rng = random.Random(retry_limit)
    tokens = ["e1", "e1", "r1", "r1", "r1", "f1", "f1", "f1", "a1"]
    traces = sorted(
        {" ".join(rng.choices(tokens, k=rng.randint(1, 14))) for _ in range(400)}
    )
    log_df = create_deliveries_df(spark, *traces)
    status_df = deliveries.compute_record_status(
        log_df.union(log_df.filter("log_pos % 3 = 0")), retry_limit
    )
    actual = rows(
        status_df, "shard_id", "status", "retries", "queued_pos", "settled_pos"
    )
    assert actual == [
        (trace, *replay_trace(trace, retry_limit)) for trace in traces if "e1" in trace
    ]


@pytest.mark.parametrize("retry_limit", [0, 1, 3])
def test_status_matches_replay_for_random_signals(spark, retry_limit):
    assert_status_matches_replay(spark, retry_limit)


def test_status_matches_replay_for_skewed_deliveries(spark, dense_cuts):
    with settings(spark, {HOT_GROUP_SETTING: 10}):
        assert_status_matches_replay(spark, retry_limit=2)


def test_supports_per_shard_retry_limit(spark):
    log_df = create_df(
        spark,
        "deliveries",
        parse_delivery_trace("e1 f1", shard="0")
        + parse_delivery_trace("e1 f1", shard="1"),
    )
    status_df = deliveries.compute_record_status(
        log_df.withColumn("retry_limit", F.col("shard_id").cast("int")),
        F.col("retry_limit"),
    )
    assert rows(status_df, "shard_id", "status") == [
        ("0", "exhausted"),
        ("1", "retry_queued"),
    ]


def test_rejects_negative_retry_limit(spark):
    with pytest.raises(ValueError, match="retry_limit"):
        deliveries.compute_record_status(create_deliveries_df(spark, "e1"), -1)


def test_ignored_signals(spark):
    ignored_df = deliveries.find_ignored_signals(
        create_deliveries_df(spark, "a1 e1 e1 a1 f1 e1")
    )
    expected = [(0, "not_emitted"), (4, "already_settled"), (5, "already_settled")]
    assert rows(ignored_df, "log_pos", "reason") == expected


def test_attempt_increments_on_retry_but_not_on_failure(spark):
    attempts_df = deliveries.number_attempts(
        create_deliveries_df(spark, "r1 e1 f1 e1 r1 a1 r1")
    )
    assert rows(attempts_df, "log_pos", "attempt") == [(1, 1), (2, 1), (4, 2), (5, 2)]


def test_retry_queue_is_ordered_by_first_failure(spark):
    queue_df = batches.get_retry_queue(
        deliveries.compute_record_status(create_deliveries_df(spark, "e1 e2 f2 f1 f2"))
    )
    assert rows(queue_df, "queue_rank", "sequence_number") == [(1, "2"), (2, "1")]


def test_unsettled_record_in_earlier_epoch_does_not_block_frontier(spark):
    log_df = create_df(
        spark,
        "deliveries",
        parse_delivery_trace("e1 e2 a2") + parse_delivery_trace("e1 e2 a1 a2", epoch=1),
    )
    status_df = deliveries.compute_record_status(
        log_df, epochs=deliveries.get_latest_epochs(log_df)
    )
    assert rows(frontier.compute_shard_frontiers(status_df), "epoch", "frontier") == [
        (1, "2")
    ]


def test_checkpoint_timeline_matches_frontier_of_each_log_prefix(spark):
    acks = [f"a{number}" for number in range(1, 15)]
    random.Random(5).shuffle(acks)
    tokens = [f"e{number}" for number in range(1, 15)] + acks
    prefix_rows = [
        row
        for end in range(len(tokens))
        for row in parse_delivery_trace(" ".join(tokens[: end + 1]), epoch=end)
    ]
    status_df = deliveries.compute_record_status(
        create_df(spark, "deliveries", prefix_rows)
    )
    first_reached_df = (
        frontier.compute_shard_frontiers(status_df)
        .groupBy("frontier")
        .agg(F.min("epoch"))
    )
    timeline_df = frontier.build_checkpoint_timeline(
        status_df.filter(F.col("epoch") == len(tokens) - 1)
    )
    assert rows(timeline_df, "checkpoint_seq", "log_pos") == rows(
        first_reached_df.dropna()
    )


def create_late_signals_df(spark, *responses):
    signal_rows = [
        (signal_id, "c", "s", *response) for signal_id, response in enumerate(responses)
    ]
    return create_df(spark, "late_signals", signal_rows)


def test_late_signals_are_applied_in_order_or_reported_as_unusable(spark):
    log_df = create_df(
        spark, "deliveries", parse_delivery_trace("e1 r1 r1 r1 e2 r2 r2 r2 e3 e4 a4 e5")
    )
    status_df = deliveries.compute_record_status(log_df)
    parsed_df = signals.parse_signals(
        create_late_signals_df(
            spark,
            ("shard-1:1", "fail"),
            ("shard-1:1", "ack"),
            ("shard-1:2", "ack"),
            ("shard-1:2", "fail"),
            ("shard-1:3", "fail"),
            ("shard-1:4", "fail"),
            ("shard-1:05", "ack"),
            ("shard-1", "ack"),
        )
    )
    updated = rows(
        signals.apply_signals(status_df, parsed_df), "sequence_number", "status"
    )
    assert [row[1] for row in updated] == [
        "exhausted",
        "acked",
        "retry_queued",
        "acked",
        "in_flight",
    ]
    unusable = rows(
        signals.unusable_signals(parsed_df, status_df), "signal_id", "reason"
    )
    assert unusable == [
        (5, "no_open_delivery"),
        (6, "no_open_delivery"),
        (7, "malformed"),
    ]


def test_strict_parsing_fails_on_malformed_id(spark):
    assert values(
        signals.parse_signals(create_late_signals_df(spark, ("a:1", "ack")), True),
        "shard_id",
    ) == ["a"]
    with pytest.raises(DataError, match="a:1x"):
        signals.parse_signals(
            create_late_signals_df(spark, ("a:1x", "ack")), strict=True
        )
