from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shardtide.operators.processing import accept_if
from shardtide.plans import checkpointing, consuming, consuming_sql
from shardtide.plans.common_sql import CONSUMER_SHARD, ENTRIES, STORED
from shardtide.sources.client import FetchOptions, IteratorExpired
from shardtide.sources.service import RemoteService
from shardtide.streaming.subscriptions import LiveSubscribers, Subscribers
from tests.helpers import (
    NOON,
    assert_matches_sql,
    create_df,
    append_to_table,
    record,
    rows,
    values,
)
from tests.stub_service import StubClient


def make_subscribers(spark, folder, subscriptions, processor=None):
    subscriptions_df = create_df(spark, "subscriptions", subscriptions)
    return Subscribers(
        subscriptions_df, f"{folder}/output", f"{folder}/state", processor=processor
    )


def test_catch_up_uses_per_subscription_retry_limit_and_is_idempotent(
    spark, folder, caplog
):
    retry_limits = {"patient": 1, "hasty": 0, "broken": -1}
    subscriptions = [
        (consumer, "s", "TRIM_HORIZON", limit)
        for consumer, limit in retry_limits.items()
    ]
    accept_second_attempt = accept_if(F.col("attempt") == 2, "not yet")
    subscribers = make_subscribers(spark, folder, subscriptions, accept_second_attempt)
    assert "broken on s: retry_limit must be at least 0" in caplog.text

    for _ in range(2):
        subscribers.catch_up(create_df(spark, "log_records", [record(7)]))
    assert rows(subscribers.output.records(), "consumer", "attempts") == [
        ("patient", 2)
    ]
    assert rows(subscribers.output.dead_letters(), "consumer", "error") == [
        ("hasty", "not yet")
    ]
    commits = rows(subscribers.checkpoint_store.history(), "consumer", "checkpoint_seq")
    assert commits == [("hasty", "7"), ("patient", "7")]
    assert Path(folder, "output/batch=1/table=records/consumer=patient").is_dir()


def test_restart_recovers_failed_commit_without_duplicate_output(spark, folder):
    log_df = create_df(spark, "log_records", [record(7)])
    subscriptions = [("c", "s", "TRIM_HORIZON")]
    failing = make_subscribers(spark, folder, subscriptions)
    failing.checkpoint_store.advance = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        failing.catch_up(log_df)

    restarted = make_subscribers(spark, folder, subscriptions)
    restarted.catch_up(log_df)
    assert restarted.output.records().count() == 1
    assert rows(restarted.checkpoints()) == [("c", "s", "shard-1", "7")]


def test_latest_subscriptions_read_only_new_records_after_first_run(spark, folder):
    subscribers = make_subscribers(spark, folder, [("tail", "s"), ("tail", "empty")])
    later_records = [
        record(4),
        record(6),
        record(1, shard="new"),
        record(2, stream="empty"),
    ]
    for log_records in ([record(5)], [record(5), *later_records]):
        subscribers.catch_up(create_df(spark, "log_records", log_records))
    assert values(subscribers.output.records(), "sequence_number") == ["1", "2", "6"]


def test_crash_replays_one_batch_and_commit_interval_is_per_subscription(spark, folder):
    log_df = create_df(spark, "log_records", [record(seq) for seq in range(1, 5)])
    commit_intervals = {"eager": 1, "calm": 10**9}
    subscriptions = [
        (consumer, "s", "TRIM_HORIZON", 0, 2, ms)
        for consumer, ms in commit_intervals.items()
    ]
    crash_expr = F.when(
        F.col("sequence_number") == "4", F.raise_error(F.lit("disk full"))
    ).isNull()
    failing = make_subscribers(
        spark, folder, subscriptions, accept_if(crash_expr, "never")
    )
    with pytest.raises(Exception, match="disk full"):
        failing.catch_up(log_df, portion_records=2)
    assert rows(failing.checkpoint_store.history(), "consumer", "checkpoint_seq") == [
        ("eager", "2")
    ]

    restarted = make_subscribers(spark, folder, subscriptions)
    restarted.catch_up(log_df, portion_records=2)
    assert values(restarted.output.records(), "sequence_number") == list("11223344")
    assert values(restarted.checkpoints(), "checkpoint_seq") == ["4", "4"]


def test_rewind_reprocesses_only_records_from_target_time(spark, folder):
    append_to_table(folder, "subscriptions", [("c", "s", "TRIM_HORIZON")])
    append_to_table(
        folder,
        "log_records",
        [record(n, arrival=NOON + timedelta(hours=n - 2)) for n in (1, 2)],
    )
    consuming.consume_subscriptions(spark, folder, folder)
    checkpointing.rewind_to_time(spark, folder, folder, moment=NOON)
    progress_df = consuming.consume_subscriptions(spark, folder, folder)
    assert rows(progress_df, "acked", "checkpoint_seq") == [(3, "2")]


def test_live_consumers_receive_records_after_checkpoint_exactly_once(spark, odd_dir):
    expected_sql = f"""
        WITH {ENTRIES}, {STORED}
        SELECT {CONSUMER_SHARD}, count(DISTINCT sequence_number) AS acked,
               last(sequence_number ORDER BY n, sequence_number) AS checkpoint_seq
        FROM ({consuming_sql.VALIDATE_SUBSCRIPTIONS}) JOIN entries USING (stream_name)
        SEMI JOIN shard_listing USING (stream_name, shard_id)
        LEFT JOIN stored USING ({CONSUMER_SHARD})
        WHERE problem IS NULL AND partition_key IS NOT NULL AND n > coalesce(checkpoint_n, '')
        GROUP BY {CONSUMER_SHARD}"""
    report_df = consuming.consume_live_service(spark, odd_dir).filter("acked > 0")
    delivered_df = report_df.select(
        "consumer", "stream_name", "shard_id", "acked", "checkpoint_seq"
    )
    assert assert_matches_sql(delivered_df, odd_dir, expected_sql) > 0


def make_stub_service(shards, faults=None):
    options = FetchOptions(listing_page_size=1, idle_backoff_ms=250)
    return RemoteService(lambda: StubClient(shards, ["closed"], faults), options)


def test_live_consumers_persist_cursors_between_polls(spark, folder):
    subscribers = make_subscribers(
        spark, folder, [("old", "s", "TRIM_HORIZON"), ("tail", "s")]
    )
    initial = LiveSubscribers(
        subscribers, make_stub_service({"a": [1], "b": [1], "closed": [1]})
    )
    initial.refresh_shards()
    assert initial.poll()

    # The closed shard no longer exists in the service, so polling it again would fail.
    faults = {"b/1": [IteratorExpired()]}
    resumed = LiveSubscribers(
        subscribers, make_stub_service({"a": [1, 2], "b": [1]}, faults)
    )
    assert resumed.poll()
    assert rows(
        subscribers.output.records(), "consumer", "shard_id", "sequence_number"
    ) == [
        ("old", "a", "1"),
        ("old", "a", "2"),
        ("old", "b", "1"),
        ("old", "closed", "1"),
        ("tail", "a", "2"),
    ]


def test_each_subscription_fetches_with_its_own_record_limit(spark, folder):
    record_limits = {"small": 1, "large": 2}
    subscriptions = [
        (consumer, "s", "TRIM_HORIZON", None, limit)
        for consumer, limit in record_limits.items()
    ]
    subscribers = make_subscribers(spark, folder, subscriptions)
    single_page_service = RemoteService(
        lambda: StubClient({"a": [1, 2, 3]}), FetchOptions(max_pages=1)
    )
    live = LiveSubscribers(subscribers, single_page_service)
    live.refresh_shards()
    live.poll()
    assert dict(rows(subscribers.progress(), "consumer", "acked")) == record_limits


def test_idle_consumer_backs_off_and_persists_possible_gap_flag(
    spark, folder, monkeypatch
):
    sleep_calls = []
    monkeypatch.setattr("shardtide.streaming.subscriptions.sleep", sleep_calls.append)
    subscribers = make_subscribers(spark, folder, [("tail", "s")])
    expiring = LiveSubscribers(
        subscribers, make_stub_service({"a": [1]}, {"a/1": [IteratorExpired()]})
    )
    expiring.run(should_stop=lambda: bool(sleep_calls))
    assert sleep_calls == [0.25]

    healthy = LiveSubscribers(subscribers, make_stub_service({"a": [1]}))
    assert not healthy.poll()
    cursors = rows(
        healthy.cursors.current(), "iterator", "failed_fetches", "possible_gap"
    )
    assert cursors == [("a/1", 1, True)]
    assert healthy.cursors.last_number() == 1


def test_drain_skips_empty_pages_and_quarantines_invalid_entries(spark, folder):
    subscribers = make_subscribers(spark, folder, [("c", "s", "TRIM_HORIZON", None, 1)])
    sparse_shards = {"a": [*[None] * 120, "made-up mangled number", 7]}
    live = LiveSubscribers(subscribers, make_stub_service(sparse_shards))
    live.run(drain=True)
    assert values(subscribers.output.records(), "sequence_number") == ["7"]
    assert rows(live.quarantine(), "consumer", "rejection") == [
        ("c", "bad_sequence_number")
    ]


def test_idle_shard_backs_off_while_busy_shard_is_polled(spark, folder):
    options = FetchOptions(max_pages=1, idle_backoff_ms=10**9)
    service = RemoteService(
        lambda: StubClient({"busy": [None] * 3, "idle": []}), options
    )
    polled_shards, original_poll = [], service.poll
    service.poll = lambda positions: polled_shards.append(
        values(positions, "shard_id")
    ) or original_poll(positions)
    subscribers = make_subscribers(spark, folder, [("c", "s", "TRIM_HORIZON", None, 2)])
    LiveSubscribers(subscribers, service).run(drain=True)
    assert polled_shards == [["busy", "idle"], ["busy"]]
