"""Test that streaming results match batch results regardless of input batching or order."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shardtide.schemas import SHARD_KEY
from shardtide.sources.journal import UpsertTable
from shardtide.sources.tables import Tables, stream_table
from shardtide.streaming import monitors
from shardtide.streaming.queries import (
    AVAILABLE_NOW,
    batch_in_tasks,
    start_foreach_batch,
)
from shardtide.streaming.timeouts import TimeoutMonitor
from tests.helpers import (
    NOON,
    append_to_table,
    record,
    rows,
    parse_delivery_trace,
    values,
)


def delete_last_commit(work_dir):
    """Delete the last checkpoint commit to simulate a pre-commit crash and force a batch replay."""
    (commits_dir,) = Path(work_dir).glob("state/*/progress/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_alert_is_raised_on_timeout_and_retracted_by_late_arriving_ack(spark, folder):
    monitor = TimeoutMonitor(spark, f"{folder}/alerts", f"{folder}/state")

    def ingest_and_get_alerts(signals):
        append_to_table(folder, "deliveries", signals)
        monitor.start(
            Tables(spark, folder).stream("deliveries"), AVAILABLE_NOW
        ).awaitTermination()
        return values(monitor.alerts.current(), "sequence_number")

    assert ingest_and_get_alerts(
        parse_delivery_trace("e1") + parse_delivery_trace("e2", first_pos=31)
    ) == ["1"]
    assert ingest_and_get_alerts(parse_delivery_trace("a1", first_pos=30)) == []
    monitor.close_waits()
    assert values(monitor.alerts.current(), "sequence_number") == ["2"]


def test_watermark_drops_late_rows(spark, folder):
    minutes_by_batch = [[0, 60], [61], [1, 59]]
    for batch_minutes in minutes_by_batch:
        records = [
            record(n, arrival=NOON + timedelta(minutes=n)) for n in batch_minutes
        ]
        append_to_table(folder, "log_records", records)
        throughput_df = monitors.shard_throughput(
            Tables(spark, folder).stream("log_records"), "10 minutes"
        )
        table = UpsertTable(
            spark, f"{folder}/table", throughput_df.schema, [*SHARD_KEY, "minute_start"]
        )
        monitors.start_streaming_upsert(
            table, throughput_df, f"{folder}/state", AVAILABLE_NOW
        ).awaitTermination()
    expected_window_starts = [NOON + timedelta(minutes=n) for n in (0, 59, 60, 61)]
    assert values(table.current(), "minute_start") == expected_window_starts
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_shuffle_partition_override_applies_only_to_batch_session(spark, folder):
    log_path = append_to_table(folder, "deliveries", parse_delivery_trace("e1 a1"))
    conf_key = "spark.sql.shuffle.partitions"
    observed_values = []

    def process_batch(batch_df, _):
        with batch_in_tasks(batch_df, 50):
            observed_values.append(
                (batch_df.sparkSession.conf.get(conf_key), spark.conf.get(conf_key))
            )

    stream_df = stream_table(spark, "deliveries", log_path)
    start_foreach_batch(
        stream_df, process_batch, f"{folder}/state", AVAILABLE_NOW
    ).awaitTermination()
    assert observed_values == [("50", "3")]
