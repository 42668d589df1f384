"""End-to-end tests of log consumers. Payloads are synthetic and some are deliberately malformed."""

import json
from collections import defaultdict
from datetime import timedelta

import pytest

from shardtide.plans import consuming, reading_sql, resharding_sql
from shardtide.streaming.event_totals import EventTotals
from shardtide.streaming.ordered_consumer import OrderedConsumer
from tests.helpers import NOON, append_to_table, run_duckdb_query, record, rows, values


def parse_event(payload):
    try:
        event = json.loads((payload or b"").decode(), parse_constant=int)
    except ValueError:
        return None
    has_id = isinstance(event, dict) and type(event.get("event_id")) is int
    return event if has_id and -(2**63) <= event["event_id"] < 2**63 else None


def assert_totals_match_reference(totals_df, data_dir):
    ordered_records_sql = """
        SELECT stream_name, date_trunc('hour', arrival_ts), record_data
        FROM log_records JOIN log_streams USING (stream_name) WHERE payload_format = 'json'
        ORDER BY arrival_ts NULLS LAST, shard_id, lpad(sequence_number, 129, '0')"""
    events, groups = {}, defaultdict(list)
    for stream, hour, payload in run_duckdb_query(data_dir, ordered_records_sql)[1]:
        if event := parse_event(payload):
            events.setdefault((stream, event["event_id"]), (hour, event))
    for (stream, _), (hour, event) in events.items():
        event_type = event["type"] if isinstance(event.get("type"), str) else None
        groups[stream, hour, event_type].append(event.get("amount"))

    def aggregate_amounts(amounts):
        numeric_amounts = [amount for amount in amounts if type(amount) in (int, float)]
        return len(amounts), (
            pytest.approx(sum(numeric_amounts)) if numeric_amounts else None
        )

    actual = totals_df.collect()
    assert len(actual) == len(groups) > 0
    assert {row[:3]: row[3:] for row in actual} == {
        key: aggregate_amounts(groups[key]) for key in groups
    }


def test_sample_log_totals_match_reference(spark, sample_dir):
    assert_totals_match_reference(
        consuming.consume_event_totals(spark, sample_dir), sample_dir
    )


def test_late_duplicate_with_earlier_timestamp_replaces_counted_event(spark, folder):
    def make_event(sequence_number, event_id, amount, hour_offset):
        payload = f'{{"event_id":{event_id},"type":"sale","amount":{amount}}}'.encode()
        return record(
            sequence_number,
            payload,
            arrival=hour_offset and NOON + timedelta(hours=hour_offset),
        )

    append_to_table(folder, "log_streams", [("s", "json"), ("other", "text")])
    first_batch = [
        make_event(1, 1, 1.5, 2),
        make_event(2, -2, "1e300", 2),
        make_event(3, 3, "1e999", 2),
    ]
    first_batch += [
        make_event(4, 4, 4, None),
        record(5, b"{}"),
        record(6, b"["),
        record(7, stream="other"),
    ]
    second_batch = [
        *first_batch,
        make_event(8, -2, 2, 1),
        make_event(9, 3, '"x"', 1),
        make_event(10, 4, "null", 3),
    ]
    for batch in (first_batch, [*second_batch, make_event(11, 1, 99, 5)]):
        append_to_table(folder, "log_records", batch)
        assert_totals_match_reference(
            consuming.consume_event_totals(spark, folder, folder), folder
        )

    application = EventTotals(
        spark, "event-totals", f"{folder}/output/event-totals", folder
    )
    application._count(1)
    assert_totals_match_reference(application.totals(), folder)
    assert rows(application.quarantine(), "record_data", "error") == [
        (b"[", "not one JSON object"),
        (b"{}", "no integer event_id"),
    ]
    assert values(application.consumer.checkpoints(), "checkpoint_seq") == ["11"]


def test_sample_log_shards_are_consumed_after_their_ancestors(spark, sample_dir):
    def query_by_shard(sql):
        return {row[:2]: row[2:] for row in run_duckdb_query(sample_dir, sql)[1]}

    select_keys = "SELECT stream_name, shard_id"
    listed_shards = query_by_shard(f"{select_keys} FROM shard_listing").keys()
    open_shards = (
        listed_shards
        - query_by_shard(f"{select_keys} FROM fetch_status WHERE end_of_shard").keys()
    )
    log_summary = query_by_shard(
        f"{select_keys}, records, last_sequence_number FROM ({reading_sql.READ_LOG_SUMMARY})"
    )
    ancestors = defaultdict(list)
    for stream, child, ancestor, *_ in run_duckdb_query(
        sample_dir, resharding_sql.SHARD_ANCESTORS
    )[1]:
        ancestors[stream, child].append((stream, ancestor))

    report_df = consuming.consume_through_reshards(spark, sample_dir)
    actual = {row[:2]: row for row in report_df.collect()}
    assert actual.keys() == log_summary.keys() | listed_shards
    for key, row in actual.items():
        is_blocked = any(ancestor in open_shards for ancestor in ancestors[key])
        assert row.state == (
            "waiting" if is_blocked else "open" if key in open_shards else "drained"
        )
        assert row[3:5] == (
            log_summary[key] if key in log_summary and not is_blocked else (0, None)
        )
        if row.records:
            end_positions = (
                actual[ancestor].last_pos or 0
                for ancestor in ancestors[key]
                if ancestor in actual
            )
            assert (
                max(end_positions, default=0)
                < row.first_pos
                == row.last_pos - row.records + 1
            )


def test_child_shard_is_consumed_from_oldest_record_after_parent_closes(spark, folder):
    append_to_table(
        folder, "shard_listing", [("s", "parent"), ("s", "child", "parent", "expired")]
    )
    append_to_table(
        folder, "log_records", [record(n, shard="child") for n in (10, 9, 9)]
    )
    for run_id, parent_closed in [(1, False), (2, True)]:
        append_to_table(folder, "log_records", [record(run_id, shard="parent")])
        append_to_table(
            folder,
            "fetch_status",
            [("s", "parent", run_id, str(run_id), parent_closed)],
        )
        report_df = consuming.consume_through_reshards(spark, folder, folder)
        assert dict(rows(report_df, "shard_id", "records")) == {
            "parent": run_id,
            "child": 2 * parent_closed,
        }
    consumer = OrderedConsumer(
        spark, "ordered-reader", f"{folder}/output/ordered-reader", folder
    )
    output_rows = rows(consumer.records(), "output_pos", "sequence_number")
    assert [sequence_number for _, sequence_number in output_rows] == [
        "1",
        "2",
        "9",
        "10",
    ]
