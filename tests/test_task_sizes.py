"""Test that task counts scale with log size, even when the session has few shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from shardtide.operators import ordered, skew
from shardtide.operators.frontier import sweep_commit_intervals
from shardtide.operators.records import join_records
from shardtide.schemas import RECORD_KEY, SHARD_EPOCH_KEY
from shardtide.sources.tables import Tables
from tests.helpers import NOON, append_to_table, record, settings, parse_delivery_trace

SHARDS, RECORDS, TASK_ROWS = 40, 10, 40


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("log")
    shards = [f"shard-{n}" for n in range(SHARDS)]
    trace = " ".join(f"e{n} {'a' if n else 'f'}{n}" for n in range(RECORDS))
    append_to_table(
        folder,
        "deliveries",
        [row for shard in shards for row in parse_delivery_trace(trace, shard)],
    )
    append_to_table(
        folder,
        "log_records",
        [record(n, shard=s) for s in shards for n in range(RECORDS)],
    )
    base_commit = {
        "consumer": "c",
        "stream_name": "s",
        "commit_id": 1,
        "committed_ts": NOON,
    }
    commits = [
        {**base_commit, "shard_id": shard, "checkpoint_seq": "5"} for shard in shards
    ]
    append_to_table(folder, "checkpoint_commits", commits)
    return str(folder)


def count_tasks_per_stage(spark, action):
    """Return the task count of each stage run by `action`.

    Includes streaming jobs, which run in their own job group.
    """
    tracker = spark.sparkContext.statusTracker()

    def run_marker_job():
        spark.range(1, numPartitions=1).collect()
        return max(tracker.getJobIdsForGroup())

    start_job_id = run_marker_job()
    action()
    jobs = filter(
        None, map(tracker.getJobInfo, range(start_job_id + 1, run_marker_job() + 1))
    )
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [stage.numTasks for stage in stages if stage and stage.numCompletedTasks]


def test_slice_count_scales_when_tasks_exceed_shuffle_partitions(spark, dense_cuts):
    shard_df = spark.range(20_000).selectExpr("0 g", "id")
    with settings(
        spark, {"spark.sql.shuffle.partitions": 1, skew.TASK_ROWS_SETTING: 2500}
    ):
        num_tasks = skew.estimate_task_count(shard_df)
        boundaries = ordered.sample_slice_boundaries(shard_df, ["g"], ["id"], num_tasks)
        sliced_df = ordered.assign_slices(
            shard_df, boundaries, ["id"], "slice", tasks=num_tasks
        )
    assert (num_tasks, sliced_df.agg({"slice": "max"}).first()[0]) == (8, 1023)


def max_rows_per_partition(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_join_records_limits_rows_per_task(spark, log_dir):
    log_df = Tables(spark, log_dir)["log_records"]
    with settings(spark, {skew.TASK_ROWS_SETTING: TASK_ROWS}):
        assert (
            max_rows_per_partition(join_records(log_df.select(*RECORD_KEY), log_df))
            <= TASK_ROWS
        )


def test_join_records_handles_lookup_slot_collisions(spark, log_dir, monkeypatch):
    monkeypatch.setattr("shardtide.operators.records._LOOKUP_SLOTS", 2)
    log_df = Tables(spark, log_dir)["log_records"].select(*RECORD_KEY, "partition_key")
    expected_df = log_df.filter("sequence_number = '3'")
    actual_rows = join_records(
        expected_df.select(*RECORD_KEY), log_df.union(log_df)
    ).collect()
    assert len(actual_rows) == SHARDS and sorted(actual_rows) == sorted(
        expected_df.collect()
    )


def test_sweep_task_count_scales_with_timeline_rows_and_intervals(spark):
    timeline_df = spark.range(400, numPartitions=1).selectExpr(
        *(f"'one' {name}" for name in SHARD_EPOCH_KEY),
        "timestamp_ntz'2024-01-01' + id * interval 1 second logged_ts",
        "1 records_passed",
    )
    with settings(spark, {skew.TASK_ROWS_SETTING: TASK_ROWS}):
        sweep_df = sweep_commit_intervals(timeline_df, [1000, 2000])
        assert (
            max(count_tasks_per_stage(spark, sweep_df.collect)) == 2 * 400 // TASK_ROWS
        )
    assert sorted(row.commits for row in sweep_df.collect()) == [200, 400]
