from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from shardtide.operators import landing
from shardtide.operators.positions import seek
from shardtide.plans import transfer
from shardtide.sources import exports
from shardtide.sources.client import FetchOptions, IteratorExpired, ServiceError
from shardtide.sources.landed_log import LandedLog
from shardtide.sources.recorded import RecordedService
from shardtide.sources.service import POSITIONS_SCHEMA, RemoteService
from shardtide.sources.tables import read_keyed_log, read_table
from tests.helpers import (
    get_executed_plan,
    create_df,
    append_to_table,
    run_duckdb_query,
    record,
    rows,
    settings,
    values,
)
from tests.stub_service import StubClient


def make_page(page_id, *entries, shard="shard-1", error=None):
    return (page_id, "s", shard, list(entries), False, error)


def make_entry(sequence_number, data=b"x", key="k"):
    return (sequence_number, key, data, None)


def test_merge_writes_records_quarantine_and_failures_idempotently(spark, folder):
    log = LandedLog(spark, folder)
    log.start_from(
        create_df(spark, "log_records", [record(1, b"landed", fetch_pos=40)] * 2)
    )
    # Synthetic fetch pages, some with deliberately malformed entries.
    pages = [
        make_page(
            2,
            make_entry("3", b"second copy"),
            make_entry("2"),
            None,
            make_entry("4", key=None),
            make_entry("5x"),
        ),
        make_page(1, make_entry("1", b"again"), make_entry("3", b"first copy")),
        make_page(3, make_entry("6"), error="timeout"),
        make_page(4, make_entry("1"), shard="shard-2"),
    ]
    for _ in range(2):
        log.merge(create_df(spark, "fetch_pages", pages * 2))
        columns = ["shard_id", "fetch_pos", "sequence_number", "record_data", "page_id"]
        assert rows(log.records(), *columns) == [
            ("shard-1", 40, "1", b"landed", None),
            ("shard-1", 41, "3", b"first copy", 1),
            ("shard-1", 42, "2", b"x", 2),
            ("shard-2", 1, "1", b"x", 4),
        ]
        assert rows(log.quarantine(), "page_id", "place", "rejection") == [
            (2, 2, "null_entry"),
            (2, 3, "no_partition_key"),
            (2, 4, "bad_sequence_number"),
        ]
        assert rows(log.failures(), "page_id", "fetch_error") == [(3, "timeout")]
    assert len(list(Path(folder, "runs").iterdir())) == 2


def test_ingest_lands_each_record_once_despite_service_errors(spark, folder):
    log = LandedLog(spark, folder)
    streams_df = create_df(spark, "log_streams", [("s",)])
    options = FetchOptions(
        max_records=2, max_pages=3, max_failures=2, error_backoff_ms=0
    )

    def ingest(shards, faults):
        log.ingest(
            RemoteService(lambda: StubClient(shards, ["closed"], faults), options),
            streams_df,
        )
        status_df = log.status.last_run()
        return rows(
            status_df, "shard_id", "last_sequence_number", "fetch_error", "pages"
        )

    shards = {"busy": [8, 9, 10, 11, 12, 13], "closed": [1], "down": [5]}
    faults = {
        "busy/2": [IteratorExpired()],
        "down/0": [ServiceError("unavailable")] * 2,
    }
    assert ingest(shards, faults) == [
        ("busy", "13", None, 4),
        ("closed", "1", None, 1),
        ("down", None, "unavailable", 2),
    ]
    assert ingest({**shards, "busy": [*shards["busy"], 14], "new": [7]}, {}) == [
        ("busy", "14", None, 1),
        ("closed", "1", None, 0),
        ("down", "5", None, 1),
        ("new", "7", None, 1),
    ]
    landed_df = read_table(spark, "log_records", log.records_pattern)
    assert sorted(map(int, values(landed_df, "sequence_number"))) == [
        1,
        5,
        *range(7, 15),
    ]
    assert values(log.status.runs(), "run_id") == [1] * 3 + [2] * 4


def write_empty_tables(data_dir):
    for table in ("log_records", "fetch_status", "fetch_pages"):
        append_to_table(data_dir, table, [])
    append_to_table(data_dir, "log_streams", [("s",)])


def test_fetch_continues_past_page_limit_and_reports_incomplete_shard(spark, folder):
    write_empty_tables(folder)
    append_to_table(
        folder,
        "fetch_status",
        [("s", shard, 1, None, False) for shard in ("long", "down")],
    )
    shards = {"long": list(range(1, 1501)), "down": [1]}
    faults = {
        "long/1000": [ServiceError("busy")],
        "down/0": [ServiceError("unavailable")] * 2,
    }
    options = FetchOptions(max_records=10, max_failures=2, error_backoff_ms=0)
    service = RemoteService(lambda: StubClient(shards, faults=faults), options)
    fetched_df = transfer.fetch_shards(spark, folder, folder, service)
    assert rows(fetched_df, "fetch_rank", "sequence_number") == [
        (n, str(n)) for n in shards["long"]
    ]
    report_df = spark.read.parquet(f"{folder}/reports/failed_fetches")
    assert rows(report_df, "shard_id", "is_last") == [
        ("down", False),
        ("down", True),
        ("long", False),
    ]


def test_replayed_failures_preserve_page_ids(spark, sample_dir, folder):
    transfer.fetch_shards(spark, sample_dir, folder)
    report_df = spark.read.parquet(f"{folder}/reports/failed_fetches")
    failures_sql = "SELECT DISTINCT page_id, fetch_error FROM fetch_pages WHERE fetch_error IS NOT NULL"
    assert rows(report_df, "page_id", "fetch_error") == sorted(
        run_duckdb_query(sample_dir, failures_sql)[1]
    )


def test_landing_reads_record_after_many_empty_pages(spark, folder):
    write_empty_tables(folder)
    sparse_service = RemoteService(
        lambda: StubClient({"a": [*[None] * 120, 7]}), FetchOptions(1)
    )
    landed_df = transfer.land_from_service(spark, folder, folder, sparse_service)
    assert values(landed_df, "sequence_number") == ["7"]


def test_ingest_from_latest_persists_position_and_seek_pushes_down_filter(
    spark, folder
):
    log = LandedLog(spark, folder)
    streams_df = create_df(spark, "log_streams", [("s",)])
    for sequence_numbers in ([1], [1, 9, 10]):
        log.ingest(
            RemoteService(lambda: StubClient({"a": sequence_numbers})),
            streams_df,
            "LATEST",
        )
    assert values(log.records(), "sequence_number") == ["10", "9"]

    position_df = create_df(
        spark, POSITIONS_SCHEMA, [(None, "s", "a", "AFTER_SEQUENCE_NUMBER", "9")]
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        result_df = seek(read_keyed_log(spark, log.records_pattern), position_df)
        assert "GreaterThanOrEqual(seq_key,0019 )" in get_executed_plan(result_df)
    assert values(result_df, "sequence_number") == ["10"]


def test_chunked_replay_preserves_page_order(spark):
    errors = {3: "iterator_expired", 4: "throttled", 19: "timeout"}
    pages = [
        make_page(n * 3, make_entry(str(n // 2), b"%d" % n), error=errors.get(n))
        for n in range(20)
    ]
    service = RecordedService(create_df(spark, "fetch_pages", pages), part_bytes=1500)
    responses_df = service.poll(
        create_df(spark, POSITIONS_SCHEMA, [(None, "s", "shard-1", "TRIM_HORIZON")])
    )
    assert [error for _, error in rows(responses_df, "page_id", "fetch_error")] == [
        errors.get(n) for n in range(20)
    ]
    fetched_df = landing.get_fetched_records(
        responses_df, create_df(spark, "fetch_status", [])
    )
    source_page_indexes = [
        int(data) for _, data in rows(fetched_df, "fetch_rank", "record_data")
    ]
    assert source_page_indexes == [0, 2, 5, 6, 8, 10, 12, 14, 16, 18]

    _, iterator = rows(responses_df, "page_id", "next_iterator")[-1]
    resume_position_df = create_df(
        spark,
        POSITIONS_SCHEMA,
        [(None, "s", "shard-1", "TRIM_HORIZON", None, iterator)],
    )
    assert service.poll(resume_position_df).isEmpty()


def test_default_service_joins_tables_and_resumes_after_any_response(spark):
    expired = "iterator_expired"
    pages = [
        make_page(1, make_entry("1"), error=expired),
        make_page(2, make_entry("2")),
        make_page(3, error=expired),
    ]
    listing_df = create_df(
        spark, "shard_listing", [("s", "shard-1"), ("other", "shard-1")] * 2
    )
    tables = {
        "fetch_pages": create_df(spark, "fetch_pages", pages * 2),
        "shard_listing": listing_df,
    }
    service = transfer._create_replay_service(tables)
    shards_df = service.list_shards(create_df(spark, "log_streams", [("s",)]))
    assert values(shards_df, "stream_name") == ["s"]

    responses_df = service.poll(
        create_df(spark, POSITIONS_SCHEMA, [(None, "s", "shard-1", "LATEST")])
    )
    assert rows(responses_df, "page_id", "possible_gap") == [
        (1, True),
        (2, False),
        (3, False),
    ]
    _, iterator = rows(responses_df, "page_id", "next_iterator")[1]
    resume_position_df = create_df(
        spark,
        POSITIONS_SCHEMA,
        [(None, "s", "shard-1", "TRIM_HORIZON", None, iterator)],
    )
    assert values(service.poll(resume_position_df), "page_id") == [3]


def test_buckets_contain_whole_shards_with_payloads(spark, folder):
    shards = ["shardId-10", "shardId-2", "shardId-4", "shardId-11"]
    log_df = create_df(
        spark, "log_records", [record(1, shard=shard) for shard in [*shards, "expired"]]
    )
    listing_df = create_df(spark, "shard_listing", [("s", shard) for shard in shards])
    exports.write_buckets(log_df, listing_df, f"{folder}/split", buckets=3)
    rows_by_bucket = {
        path.name: rows(spark.read.parquet(str(path)), "shard_id", "record_data")
        for path in Path(folder).glob("split/bucket=*")
    }
    assert rows_by_bucket == {
        "bucket=0": [("shardId-11", b"x"), ("shardId-2", b"x")],
        "bucket=1": [("shardId-4", b"x")],
        "bucket=2": [("shardId-10", b"x")],
        "bucket=unlisted": [("expired", b"x")],
    }


def test_export_does_not_overwrite_existing_directory(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.write_json_lines(create_df(spark, "log_records", [record(1)]), folder)
