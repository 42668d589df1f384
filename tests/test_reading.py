from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shardtide.errors import DataError
from shardtide.operators import batches, positions, records, routing
from shardtide.options import resolve_subscriptions
from shardtide.plans import reading
from tests.helpers import NOON, create_df, append_to_table, record, rows, values

CHECKPOINTS_SCHEMA = (
    "consumer string, stream_name string, shard_id string, checkpoint_seq string"
)


def create_seek_requests_df(spark, *seek_positions):
    request_rows = [
        (index, "s", "shard-1", *position, NOON)
        for index, position in enumerate(seek_positions)
    ]
    return create_df(spark, "seek_requests", request_rows)


@pytest.fixture
def log(spark):
    return create_df(spark, "log_records", [record(seq) for seq in (99, 125, 125, 132)])


def test_seek_boundaries(spark, log):
    requests_df = create_seek_requests_df(
        spark,
        ("AT_SEQUENCE_NUMBER", "0125"),
        ("AFTER_SEQUENCE_NUMBER", "125"),
        ("AT_SEQUENCE_NUMBER", "126"),
        ("TRIM_HORIZON", "ignored"),
        ("AFTER_SEQUENCE_NUMBER", "132"),
        ("AFTER_SEQUENCE_NUMBER", "-1"),
        ("LATEST", "0"),
    )
    actual = rows(
        positions.seek(log, requests_df),
        "request_id",
        F.col("sequence_number").cast("int"),
    )
    assert actual == [
        (0, 125),
        (0, 132),
        (1, 132),
        (2, 132),
        (3, 99),
        (3, 125),
        (3, 132),
    ]


def test_late_arriving_record_does_not_change_persisted_tip(spark, folder):
    append_to_table(
        folder, "seek_requests", [(1, "s", "shard-1", "LATEST", None, NOON)]
    )
    append_to_table(
        folder,
        "log_records",
        [record(1), record(9, arrival=NOON + timedelta(seconds=1))],
    )
    columns = ["request_id", "tip_sequence_number", "sequence_number"]
    assert rows(reading.seek_latest(spark, folder, f"{folder}/work"), *columns) == [
        (1, "1", "9")
    ]

    append_to_table(
        folder, "seek_requests", [(2, "s", "shard-1", "LATEST", None, NOON)]
    )
    append_to_table(folder, "log_records", [record(5)])
    rerun_rows = rows(reading.seek_latest(spark, folder, f"{folder}/work"), *columns)
    assert rerun_rows == [(1, "1", "5"), (1, "1", "9"), (2, "5", "9")]


def test_strict_validation_raises_on_invalid_position(spark, log):
    listing_df = create_df(spark, "shard_listing", [("s", "shard-1")])
    at_tip_df, beyond_tip_df = (
        create_seek_requests_df(spark, ("AT_SEQUENCE_NUMBER", seq))
        for seq in ("132", "133")
    )
    assert values(
        positions.validate_positions(at_tip_df, listing_df, log, True), "verdict"
    ) == ["ok"]
    with pytest.raises(DataError, match="beyond_tip"):
        positions.validate_positions(beyond_tip_df, listing_df, log, strict=True)


def test_initial_position_applies_only_without_checkpoint(spark):
    shards = ["committed", "cleared", "new"]
    log_df = create_df(
        spark,
        "log_records",
        [record(n, shard=shard) for shard in shards for n in (1, 2)],
    )
    subscriptions_df = create_df(
        spark, "subscriptions", [("old", "s", "TRIM_HORIZON"), ("tail", "s")]
    )
    checkpoints = [
        (consumer, "s", *position)
        for consumer in ("old", "tail")
        for position in zip(shards, ["1", None])
    ]
    unread_df = positions.get_unread_records(
        log_df,
        resolve_subscriptions(subscriptions_df),
        create_df(spark, CHECKPOINTS_SCHEMA, checkpoints),
    )
    assert rows(unread_df.groupBy("consumer", "shard_id").count()) == [
        ("old", "cleared", 2),
        ("old", "committed", 1),
        ("old", "new", 2),
        ("tail", "committed", 1),
    ]


def test_bounded_reads(spark):
    shard_sizes = {"shard-10": 12, "shard-2": 1, "shard-4": 2}
    log_rows = [
        record(n, shard=shard)
        for shard, size in shard_sizes.items()
        for n in range(size)
    ]
    log_df = create_df(spark, "log_records", log_rows)

    limited_df = batches.take_per_shard(log_df, 3).filter("shard_id = 'shard-10'")
    assert rows(limited_df, "take_rank", "sequence_number") == [
        (1, "0"),
        (2, "1"),
        (3, "2"),
    ]
    expected_order = [
        "shard-2",
        "shard-4",
        "shard-10",
        "shard-4",
        "shard-10",
        "shard-10",
    ]
    for limit in (2, 6):
        actual = rows(
            batches.take_round_robin(log_df.union(log_df), limit),
            "take_rank",
            "shard_id",
        )
        assert actual == list(enumerate(expected_order[:limit], 1))


def test_order_check_compares_only_adjacent_records_in_fetch_order(spark):
    def create_log_df(*sequence_numbers):
        log_rows = [
            record(seq, fetch_pos=pos) for pos, seq in enumerate(sequence_numbers)
        ]
        return create_df(spark, "log_records", log_rows)

    assert values(
        records.find_order_violations(create_log_df(9, 10, 7, 8)), "sequence_number"
    ) == ["7"]
    assert records.find_order_violations(
        create_log_df(*range(1, 15)), strict=True
    ).isEmpty()
    with pytest.raises(DataError, match="out of order"):
        records.find_order_violations(create_log_df(10, 9), strict=True)


def test_ordered_log_files_are_sorted_by_shard_and_sequence_number(
    spark, folder, dense_cuts
):
    append_to_table(
        folder,
        "log_records",
        [record(n * 37 % 500, b"%d" % n, f"s-{n % 2}") for n in range(500)],
    )
    ordered_df = reading.order_shard_records(spark, folder, folder, page_size=100)
    assert rows(ordered_df.groupBy("page_no").count()) == [(0, 200), (1, 200), (2, 100)]
    rows_by_file = [
        pq.read_table(path).to_pylist()
        for path in Path(folder).glob("ordered_log/*.parquet")
    ]
    assert (
        len({row["record_data"] for file_rows in rows_by_file for row in file_rows})
        == 500
    )
    for file_rows in rows_by_file:
        sort_keys = [
            (row["shard_id"], int(row["sequence_number"])) for row in file_rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_repartition_routes_each_key_to_its_assigned_worker(spark):
    log_rows = [
        record(n, key=f"k{n % 20}", shard=f"s{n % 3}", stream=f"t{n % 7}")
        for n in range(200)
    ]
    routed_df = routing.repartition_by_key(
        routing.assign_workers(create_df(spark, "log_records", log_rows), 5), 5
    )
    assignments = set(
        rows(routed_df, "partition_key", "worker", F.spark_partition_id())
    )
    assert len(assignments) == 20
    assert all(worker == partition for _, worker, partition in assignments)
    assert len({worker for _, worker, _ in assignments}) > 1
