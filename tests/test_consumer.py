import os
from pathlib import Path
from shutil import copytree, ignore_patterns
from unittest.mock import Mock, patch

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shardtide.operators.deliveries import compute_record_status
from shardtide.operators.frontier import compute_shard_frontiers
from shardtide.operators.processing import accept_if, python_processor
from shardtide.operators.schemes import TEXT_SCHEME, Scheme, delimited_scheme
from shardtide.options import ConsumerOptions
from shardtide.plans import consuming, consuming_sql, reading_sql
from shardtide.scratch import materialize
from shardtide.sources.state import CheckpointStore
from shardtide.sources.tables import BATCH_BYTES_SETTING
from shardtide.streaming.backlog import Source
from shardtide.streaming.consumer import Consumer
from shardtide.streaming.output import ConsumerOutput
from tests.helpers import (
    assert_matches_sql,
    create_df,
    append_to_table,
    record,
    rows,
    settings,
    values,
)


def make_consumer(
    spark, folder, name="c", scheme=TEXT_SCHEME, processor=None, **options
):
    options = ConsumerOptions(**{"initial_position": "TRIM_HORIZON", **options})
    output_dir = f"{folder}/output-{name}"
    state_dir = f"{folder}/state"
    return Consumer(spark, name, output_dir, state_dir, options, scheme, processor)


def append_log_records(folder, *sequence_numbers, shard="shard-1"):
    return append_to_table(
        folder, "log_records", [record(seq, shard=shard) for seq in sequence_numbers]
    )


def collect_output(consumer, column="run"):
    return rows(consumer.output.records(), column, F.col("sequence_number").cast("int"))


def commits(store):
    return [seq for _, seq in rows(store.history(), "commit_id", "checkpoint_seq")]


def make_failing_scheme(failing_seq):
    def decode(log_df):
        text = F.when(
            F.col("sequence_number") == str(failing_seq),
            F.raise_error(F.lit("disk full")),
        )
        return log_df.withColumn("text", text.cast("string"))

    return Scheme("text string", decode)


def reset(consumer, **checkpoints):
    changes = [("c", "s", shard, seq) for shard, seq in checkpoints.items()]
    spark = consumer.output.journal.spark
    consumer.checkpoint_store.commit(create_df(spark, "checkpoint_commits", changes))


def make_row_counter(spark, column="partition_key"):
    """Return an accumulator and a pass-through filter that increments it on every row read.

    `column` must not be a join key, or Spark also pushes the filter to the other side of the join.
    """
    rows_read = spark.sparkContext.accumulator(0)
    count_read_udf = F.udf(
        lambda value: rows_read.add(1) or True, "boolean", useArrow=False
    )
    return rows_read, lambda df: df.filter(count_read_udf(column))


def find_payload_shuffles_by_record(df):
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    shuffle_count = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange" and "binary" in node.schema().catalogString():
            shuffle_count += "sequence_number" in node.outputPartitioning().toString()
        nodes += map(node.children().apply, range(node.children().size()))
    return shuffle_count


def test_drops_duplicates_and_keeps_late_records_across_restarts(spark, folder):
    for sequence_numbers, checkpoint in [
        ((2, 9, 9), "9"),
        ((9, 10), "10"),
        ((2, 5), "10"),
        ((), "10"),
    ]:
        consumer = make_consumer(spark, folder)
        consumer.drain(append_log_records(folder, *sequence_numbers))
        assert values(consumer.checkpoints(), "checkpoint_seq") == [checkpoint]
    assert collect_output(consumer) == [(1, 2), (1, 9), (2, 10), (3, 5)]


def test_checkpoint_waits_for_lower_sequence_numbers_in_unread_files(spark, folder):
    for sequence_numbers in [(1, 2), (8, 9), (3, 4), (5, 9)]:
        source = append_log_records(folder, *sequence_numbers)

    failing_consumer = make_consumer(
        spark, folder, scheme=make_failing_scheme(5), max_batch_bytes=1
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        failing_consumer.drain(source)
    assert commits(failing_consumer.checkpoint_store) == ["2", "4"]

    restarted_consumer = make_consumer(spark, folder, max_batch_bytes=1)
    restarted_consumer.drain(source)
    assert commits(restarted_consumer.checkpoint_store) == ["2", "4", "9"]
    assert collect_output(restarted_consumer) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (1, 8),
        (1, 9),
        (2, 5),
    ]


@pytest.mark.parametrize("cap", [None, 1])
def test_replayed_batch_defers_commit_for_lower_sequence_numbers_arriving_after_crash(
    spark, folder, cap
):
    for sequence_numbers in [(8, 9), (3, 4)]:
        failing_consumer = make_consumer(
            spark,
            folder,
            scheme=make_failing_scheme(sequence_numbers[0]),
            max_batch_bytes=cap,
        )
        with pytest.raises(StreamingQueryException, match="disk full"):
            failing_consumer.drain(append_log_records(folder, *sequence_numbers))
    assert (
        collect_output(failing_consumer),
        commits(failing_consumer.checkpoint_store),
    ) == ([(2, 8), (2, 9)], [])


def test_commit_waits_for_lower_sequence_numbers_arriving_mid_batch(spark, folder):
    def write_late_records(batch_id):
        if batch_id == 1:
            (file,) = Path(append_log_records(f"{folder}/elsewhere", 3, 4)).iterdir()
            Path(source, "100% late.parquet").write_bytes(file.read_bytes())

    append_log_records(folder, 1)
    source = append_log_records(folder, 8, 9)
    consumer = make_consumer(spark, folder, max_batch_bytes=1)
    consumer.start(
        Source(source), drain=True, before_commit=write_late_records
    ).awaitTermination()
    assert commits(consumer.checkpoint_store) == ["1"]
    consumer.drain(source)
    assert commits(consumer.checkpoint_store) == ["1", "9"]


def test_overlapping_batch_shuffles_payloads_once(spark, folder):
    append_log_records(folder, 1, 3)
    consumer = make_consumer(spark, folder, max_batch_bytes=1)
    shuffle_counts = []
    original_deliver = consumer.output.deliver

    def deliver_spy(draft, records, first_pos):
        shuffle_counts.append(find_payload_shuffles_by_record(records))
        return original_deliver(draft, records, first_pos)

    consumer.output.deliver = deliver_spy
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        consumer.drain(append_log_records(folder, 2, 2, 3, 4))
    assert shuffle_counts == [1, 1]
    assert collect_output(consumer, "batch") == [(0, 1), (0, 3), (1, 2), (1, 4)]


def test_backlog_is_read_once(spark, folder):
    append_log_records(folder, 1)
    rows_read, count_reads = make_row_counter(spark)
    consumer = make_consumer(
        spark, folder, scheme=make_failing_scheme(2), max_batch_bytes=1
    )
    original_waiting = consumer._waiting
    consumer._waiting = lambda df, *args: original_waiting(count_reads(df), *args)
    with pytest.raises(StreamingQueryException, match="disk full"):
        consumer.drain(append_log_records(folder, 2, 3, 4))
    assert rows_read.value == 3


def test_checkpoint_waits_for_new_record_between_duplicates_in_unread_file(
    spark, folder
):
    append_log_records(folder, 1, 9)
    (first_file,) = Path(folder, "log_records.parquet").iterdir()
    first_file.rename(first_file.with_name("100% first.parquet"))
    source = append_log_records(folder, 1, 5, 9)
    (second_file,) = Path(source).glob("part*")
    second_file.rename(second_file.with_name("100% second.parquet"))

    failing_consumer = make_consumer(
        spark, folder, scheme=make_failing_scheme(5), max_batch_bytes=1
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        failing_consumer.drain(source)
    assert (
        collect_output(failing_consumer),
        commits(failing_consumer.checkpoint_store),
    ) == ([(1, 1), (1, 9)], [])


def test_deduplicates_across_batches_with_nulls_and_empty_files(spark, folder):
    null_record = record(2, None, key=None, arrival=None)
    empty_record = record("010", b"")
    for records in [
        [null_record, empty_record, null_record],
        [],
        [empty_record, null_record, record(7, shard=None)],
        [empty_record],
    ]:
        source = append_to_table(folder, "log_records", records)
    consumer = make_consumer(spark, folder, max_batch_bytes=1)
    consumer.drain(source)
    actual = rows(consumer.output.records(), "sequence_number", "partition_key", "text")
    assert actual == [("010", "k", ""), ("2", None, None), ("7", "k", "x")]
    assert rows(consumer.checkpoints(), "shard_id", "checkpoint_seq") == [
        (None, "7"),
        ("shard-1", "010"),
    ]


def test_archiving_old_output_does_not_cause_duplicates(spark, folder):
    make_consumer(spark, folder).drain(append_log_records(folder, 1, 2))
    copytree(
        f"{folder}/output-c", f"{folder}/recent", ignore=ignore_patterns("batch=0")
    )
    consumer = Consumer(
        spark, "c", f"{folder}/recent", f"{folder}/state", scheme=TEXT_SCHEME
    )
    consumer.drain(append_log_records(folder, 1, 3))
    assert collect_output(consumer) == [(2, 3)]


def test_running_consumer_tails_log_in_size_limited_batches(spark, folder):
    source = append_log_records(folder, 1)
    consumer = make_consumer(
        spark, folder, checkpoint_interval_ms=50, max_batch_bytes=1
    )
    query = consumer.start_on_log(source)
    try:
        query.processAllAvailable()
        append_log_records(folder, 2)
        append_log_records(folder, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(consumer.output.records(), "batch") == [0, 1, 2]
    assert values(consumer.checkpoints(), "checkpoint_seq") == ["3"]


def test_latest_position_is_resolved_once_and_consumers_are_isolated(spark, folder):
    source = append_log_records(folder, 5)
    make_consumer(spark, folder, "tail/1", initial_position="LATEST").drain(source)
    other_consumer = make_consumer(spark, folder, "other")
    other_consumer.drain(source)
    append_log_records(folder, 4, 6)
    append_log_records(folder, 1, shard="shard-2")

    tail_consumer = make_consumer(spark, folder, "tail/1", initial_position="LATEST")
    tail_consumer.drain(source)
    assert collect_output(tail_consumer) == [(2, 1), (2, 6)]
    assert rows(other_consumer.checkpoints()) == [("other", "s", "shard-1", "5")]
    with pytest.raises(ValueError, match="another consumer"):
        Consumer(
            spark, "intruder", other_consumer.output.journal.path, f"{folder}/state"
        )


def test_restart_redelivers_only_records_after_rewound_checkpoints(spark, folder):
    def restart_consumer():
        return make_consumer(spark, folder, initial_position="LATEST")

    def append_to_shards(shards, *sequence_numbers):
        return append_to_table(
            folder,
            "log_records",
            [record(n, shard=s) for s in shards for n in sequence_numbers],
        )

    restart_consumer().drain(append_to_shards(["back", "cleared", "kept", "quiet"], 1))
    restart_consumer().drain(append_to_shards(["back", "cleared", "kept"], 2, 4))
    reset(restart_consumer(), back="2", cleared=None)
    source = append_to_shards(["kept"], 3)
    for _ in range(2):
        restart_consumer().drain(source)
    second_epoch_df = restart_consumer().output.records().filter("epoch = 2")
    actual = [
        "".join(row) for row in rows(second_epoch_df, "shard_id", "sequence_number")
    ]
    assert actual == ["back4", "cleared1", "cleared2", "cleared4", "kept3"]
    assert values(restart_consumer().checkpoints(), "checkpoint_seq") == ["4"] * 3


def test_rewind_after_crash_does_not_replay_other_shards(spark, folder):
    source = append_to_table(
        folder, "log_records", [record(n, shard=s) for s in "ab" for n in (1, 2)]
    )
    failing_consumer = make_consumer(spark, folder)
    failing_consumer._remember = Mock(side_effect=OSError("power cut"))
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_consumer.drain(source)
    reset(failing_consumer, a="1")
    make_consumer(spark, folder).drain(source)
    assert collect_output(failing_consumer, "epoch") == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (2, 2),
    ]
    assert values(failing_consumer.checkpoints(), "checkpoint_seq") == ["2", "2"]


def test_restart_discovers_new_shards_and_scales_out_workers(spark, folder):
    def add_task_id(log_df):
        return accept_if(F.lit(True), "never")(
            log_df.withColumn("task", F.spark_partition_id())
        )

    for shard, num_workers in [("shard-1", 2), ("shard-2", 4)]:
        records = [record(seq, shard=shard, key=f"k{seq % 30}") for seq in range(90)]
        routing_options = {"task_count": num_workers, "route_by_key": True}
        consumer = make_consumer(
            spark, folder, processor=add_task_id, **routing_options
        )
        listing_df = create_df(spark, "shard_listing", [("s", shard)])
        consumer.drain(append_to_table(folder, "log_records", records * 2), listing_df)

        assert values(consumer.shard_lists.lists(), "shard_id") == [shard]
        output_df = consumer.output.records().filter(F.col("shard_id") == shard)
        assignments = rows(output_df, "partition_key", "task")
        assert (len(assignments), len(set(assignments))) == (90, 30)
        assert {task for _, task in assignments} == set(range(num_workers))


def test_restart_reads_current_batch_twice_and_older_files_once(spark, folder):
    make_consumer(spark, folder).drain(append_log_records(folder, 1, 2))
    rows_read, count_reads = make_row_counter(spark)
    source = Source(append_log_records(folder, 1, 2, 3, 4, 5), to_records=count_reads)
    consumer = make_consumer(spark, folder)
    consumer.start(source, drain=True).awaitTermination()
    assert rows_read.value == 2 * 5 + 2
    assert collect_output(consumer) == [(1, 1), (1, 2), (2, 3), (2, 4), (2, 5)]


def test_shard_listing_with_nulls_and_duplicates_is_read_once(spark, folder):
    source = append_log_records(folder, 1)
    rows_read, count_reads = make_row_counter(spark, "parent_shard_id")
    shards = [("s", "a"), ("s", "a"), ("s", None), (None, "b"), ("other", "c")]
    listing_path = append_to_table(folder, "shard_listing", shards)
    consumer = make_consumer(spark, folder)
    consumer.drain(source, count_reads(spark.read.parquet(listing_path)))
    assert rows_read.value == len(shards)
    expected = [("c", "other", "c"), ("c", "s", None), ("c", "s", "a")]
    assert rows(consumer.shard_lists.lists()) == expected

    consumer.drain(source, create_df(spark, "shard_listing", []))
    assert rows(consumer.shard_lists.lists()) == expected


def test_accepted_payload_is_written_once(spark, folder):
    payload = b"written exactly once"
    append_to_table(folder, "log_records", [record(1, payload), record(2, b"x" * 300)])
    materialize_spy = Mock(wraps=materialize)
    with patch("shardtide.operators.skew.materialize", materialize_spy):
        consuming.consume_with_retries(spark, folder, f"{folder}/work")
    assert not any(
        "record_data" in call.args[0].columns for call in materialize_spy.call_args_list
    )
    reader = spark.read.schema("record_data binary").option("recursiveFileLookup", True)
    stored_df = reader.parquet(f"{folder}/work/output").dropna()
    assert values(stored_df, "record_data") == [payload, b"x" * 300]


def test_user_code_failures_are_dead_lettered_and_checkpoint_advances(spark, folder):
    def fail_until_attempt(needed, attempt):
        if attempt < needed:
            raise TimeoutError("busy")

    payloads = [b"a,1", b"b,2", b"c,3", b"not delimited"]
    source = append_to_table(
        folder,
        "log_records",
        [record(*seq_and_payload) for seq_and_payload in enumerate(payloads)],
    )
    scheme = delimited_scheme("name string, needed int")
    processor = python_processor(fail_until_attempt, ["needed", "attempt"])
    consumer = make_consumer(spark, folder, "c", scheme, processor, retry_limit=1)
    consumer.drain(source)

    assert rows(consumer.output.records(), "name", "attempts") == [("a", 1), ("b", 2)]
    assert rows(consumer.output.dead_letters(), "record_data", "attempts", "error") == [
        (b"c,3", 2, "TimeoutError: busy"),
        (b"not delimited", 2, "not 2 fields"),
    ]
    status_df = compute_record_status(consumer.output.deliveries(), retry_limit=1)
    assert rows(compute_shard_frontiers(status_df), "frontier", "emitted") == [("3", 4)]
    assert values(consumer.checkpoints(), "checkpoint_seq") == ["3"]


def test_worker_crash_in_every_task_does_not_duplicate_output(spark, folder):
    def crash_on_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    consumer = make_consumer(
        spark, folder, processor=python_processor(crash_on_first_attempt, [])
    )
    consumer.drain(append_log_records(folder, 1, 2, 3))
    assert collect_output(consumer, "attempts") == [(1, 1), (1, 2), (1, 3)]


def test_consumes_single_stream_from_log_partitioned_by_shard(spark, folder):
    records = [
        record(1, shard="007"),
        record(2, shard="shard-2"),
        record(3, stream="other"),
    ]
    log_df = create_df(spark, "log_records", records)
    log_df.write.partitionBy("stream_name", "shard_id").parquet(f"{folder}/log")
    consumer = make_consumer(spark, folder, stream_name="s")
    consumer.drain(f"{folder}/log")
    assert rows(consumer.checkpoints()) == [
        ("c", "s", "007", "1"),
        ("c", "s", "shard-2", "2"),
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_crash_before_commit_does_not_duplicate_output(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    recovered_df = consuming.consume_crash_recovery(spark, data_dir)
    expected_sql = f"""
        SELECT stream_name, shard_id, records AS output_rows, payload_bytes,
               last_sequence_number AS checkpoint_seq, records AS replayed_records
        FROM ({reading_sql.READ_LOG_SUMMARY})"""
    assert_matches_sql(recovered_df, data_dir, expected_sql)


def test_replayed_commit_preserves_commit_history(spark, folder):
    for sequence_numbers in [(1, 2), (2, 3)]:
        append_log_records(folder, *sequence_numbers)
        recovered_df = consuming.consume_crash_recovery(spark, folder, f"{folder}/work")
    assert rows(recovered_df, "output_rows", "checkpoint_seq", "replayed_records") == [
        (3, "3", 1)
    ]
    history_df = CheckpointStore(spark, f"{folder}/work").history()
    assert rows(history_df, "commit_id", "checkpoint_seq") == [(1, "2"), (2, "3")]


def test_deduplication_keeps_first_copy_when_pages_arrive_out_of_order(spark, folder):
    append_log_records(folder, 1)
    for page_id in (2, 1, 3):
        entries = [(seq, "k", b"page %d" % page_id, None) for seq in ("1", "2")]
        append_to_table(
            folder, "fetch_pages", [(page_id, "s", "shard-1", entries, False, None)]
        )
        result_df = consuming.consume_from_latest(spark, folder, f"{folder}/work")
    assert assert_matches_sql(result_df, folder, consuming_sql.CONSUME_FROM_LATEST) == 1
    assert (
        ConsumerOutput(spark, f"{folder}/work/output/tail-reader").records().count()
        == 1
    )


def test_checkpoint_waits_for_lower_sequence_numbers_in_unread_pages(spark, folder):
    append_log_records(folder, 1)
    for page_id, sequence_numbers in enumerate(["89", "34", "5"]):
        entries = [(seq, "k", b"x", None) for seq in sequence_numbers]
        append_to_table(
            folder, "fetch_pages", [(page_id, "s", "shard-1", entries, False, None)]
        )
    with settings(spark, {BATCH_BYTES_SETTING: 1}):
        consuming.consume_from_latest(spark, folder, f"{folder}/work")
    assert commits(CheckpointStore(spark, f"{folder}/work")) == ["4", "9"]


def test_rejects_empty_consumer_name(spark, folder):
    with pytest.raises(ValueError, match="name"):
        make_consumer(spark, folder, name="")
