"""Test physical plan properties, such as shuffle counts and column pruning, that matter at scale."""

import re

import pytest

from shardtide.operators.checkpoints import plan_rewind
from shardtide.operators.records import order_records
from shardtide.plans import (
    auditing,
    checkpointing,
    decoding,
    delivery,
    insights,
    reading,
)
from shardtide.sources.tables import Tables
from tests.helpers import NOON, create_df, append_to_table, record, rows


def get_physical_plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return {column for scan in scans for column in re.findall(r"(\w+)#", scan)}


def stored_without_payloads(table):
    assert "record_data" not in table.columns
    return table


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (decoding.flat_tuples, 0),
        (decoding.decode_json_payloads, 1),
        (decoding.decode_csv_payloads, 1),
        (delivery.record_status, 1),
        (delivery.number_attempts, 1),
        (delivery.ignored_signals, 1),
        (delivery.retry_limit_sweep, 2),
        (auditing.duplicate_processing, 1),
        (insights.approx_hot_keys, 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    spark, sample_dir, dense_cuts, job, shuffles
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        reading.resume_records,
        reading.next_batch,
        reading.order_violations,
        insights.shard_key_skew,
    ],
)
def test_position_and_key_jobs_prune_payload_column(
    spark, sample_dir, monkeypatch, job
):
    # Disable materialization so the plan includes the source table scans.
    monkeypatch.setattr("shardtide.operators.skew.materialize", stored_without_payloads)
    scanned_columns = get_scanned_columns(get_physical_plan(job(spark, sample_dir)))
    assert "sequence_number" in scanned_columns and "record_data" not in scanned_columns


def test_json_payload_is_parsed_once_and_not_shuffled(spark, sample_dir):
    plan = get_physical_plan(decoding.decode_json_payloads(spark, sample_dir))
    assert plan.count("regexp_replace") == 1
    assert "record_data" not in plan[: plan.index("Exchange hashpartitioning")]


def test_run_aggregation_reuses_record_status_partitioning(
    spark, sample_dir, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        "shardtide.operators.skew.materialize",
        lambda df: materialized_dfs.append(df) or df,
    )
    delivery.shard_progress(spark, sample_dir)
    assert [
        get_physical_plan(df).count("Exchange hashpartitioning")
        for df in materialized_dfs
    ] == [1]


def test_order_records_shuffles_payloads_once(spark, sample_dir):
    plan = get_physical_plan(order_records(Tables(spark, sample_dir)["log_records"]))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert ["record_data" in columns for columns in scans] == [
        True,
        False,
        False,
        False,
    ]
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


@pytest.fixture
def rewinds(spark, folder):
    records = [
        record(1, arrival=None),
        record(2),
        record(2),
        record("03"),
        record(7, shard="b"),
    ]
    append_to_table(
        folder,
        "log_records",
        [*records, record(8, shard=None), record(9, shard="c", arrival=None)],
    )
    commits = [("c", "shard-1", "3")] * 2 + [
        (None, "shard-1", "2"),
        ("behind", "shard-1", "1"),
    ]
    commits += [("c", "b", "70"), ("new", "b", None), ("c", None, "8"), ("c", "c", "9")]
    commits_df = create_df(
        spark,
        "checkpoint_commits",
        [(consumer, "s", *position) for consumer, *position in commits],
    )
    return plan_rewind(commits_df, Tables(spark, folder)["log_records"], NOON)


def test_rewind_skips_extra_log_scan_when_count_is_unused(rewinds):
    def count_log_scans(table):
        scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(table))
        return sum("sequence_number" in columns for columns in scans)

    assert (
        count_log_scans(rewinds),
        count_log_scans(rewinds.drop("records_reopened")),
    ) == (2, 1)


def test_rewind_lists_each_affected_checkpoint_once_despite_nulls_and_duplicates(
    rewinds,
):
    assert rows(rewinds.drop("stream_name")) == [
        (None, "shard-1", "2", "1", 1),
        ("c", "b", "70", None, 1),
        ("c", "shard-1", "3", "1", 2),
    ]


def test_checkpoint_frontier_spark_job_count_is_bounded(spark, sample_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "frontier")
    try:
        checkpointing.checkpoint_frontier(spark, sample_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("frontier")) <= 16
