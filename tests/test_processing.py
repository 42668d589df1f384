import pytest
from pyspark.sql import functions as F

from shardtide.errors import DataError
from shardtide.operators import processing
from shardtide.operators.deliveries import find_ignored_signals, compute_record_status
from shardtide.operators.processing import (
    accept_if,
    process_with_retry,
    python_processor,
)
from shardtide.operators.schemes import delimited_scheme
from shardtide.sources.dead_letter_queue import DeadLetterQueue
from tests.helpers import create_df, record, rows, values


@pytest.fixture
def log(spark):
    """Return records whose sequence number is the attempt on which they first succeed."""
    return create_df(spark, "log_records", [record(1), record(2), record(9)])


def make_flaky_processor():
    return accept_if(
        F.col("attempt") >= F.col("sequence_number").cast("int"), "too early"
    )


def test_retries_only_failed_records_and_runs_each_attempt_once(log, tmp_path):
    def process(sequence_number, attempt):
        (tmp_path / f"{sequence_number}-{attempt}").touch(exist_ok=False)
        if attempt < int(sequence_number):
            raise RuntimeError("too early")
        return (int(sequence_number) * 10,)

    processor = python_processor(process, ["sequence_number", "attempt"], "result int")
    attempts_df = process_with_retry(log, processor, retry_limit=2)
    expected_error = "RuntimeError: too early"
    assert rows(
        attempts_df, "sequence_number", "attempt", "result", "error", "is_final"
    ) == [
        ("1", 1, 10, None, True),
        ("2", 1, None, expected_error, False),
        ("2", 2, 20, None, True),
        ("9", 1, None, expected_error, False),
        ("9", 2, None, expected_error, False),
        ("9", 3, None, expected_error, True),
    ]
    assert attempts_df.filter("error IS NULL").count() == 2
    assert len(list(tmp_path.iterdir())) == 6


def test_zero_retry_limit_runs_one_attempt(log):
    attempts_df = process_with_retry(log, make_flaky_processor(), retry_limit=0)
    assert rows(attempts_df, "attempt", "is_final") == [(1, True)] * 3


def test_empty_input_produces_no_attempts(log):
    assert process_with_retry(log.limit(0), make_flaky_processor()).count() == 0


def test_raises_when_processor_drops_records(log):
    def drop_failed_records(df):
        return make_flaky_processor()(df).filter("error IS NULL")

    with pytest.raises(DataError, match="got 3 records but answered 1"):
        process_with_retry(log, drop_failed_records)


def test_undecodable_record_fails_without_calling_processor(spark, tmp_path):
    log_df = create_df(
        spark, "log_records", [record(1, b"a,1"), record(2, b"no comma")]
    )
    processor = python_processor(
        lambda sequence_number: (tmp_path / sequence_number).touch(),
        ["sequence_number"],
    )
    decoding_processor = processing.decode_then(
        delimited_scheme("name string, size int"), processor
    )
    attempts_df = process_with_retry(log_df, decoding_processor, retry_limit=0)
    assert rows(attempts_df, "size", "error") == [(None, "not 2 fields"), (1, None)]
    assert [path.name for path in tmp_path.iterdir()] == ["1"]


def test_delivery_log_reproduces_processing_outcomes(log):
    assigned_df = log.withColumns({"consumer": F.lit("c"), "epoch": F.lit(0)})
    signals_df = processing.build_delivery_log(
        process_with_retry(assigned_df, make_flaky_processor()), first_pos=100
    )
    assert values(signals_df, "log_pos") == list(range(100, 114))
    expected = [("1", "acked", 0), ("2", "acked", 1), ("9", "exhausted", 3)]
    assert (
        rows(compute_record_status(signals_df), "sequence_number", "status", "retries")
        == expected
    )
    assert find_ignored_signals(signals_df).isEmpty()


def test_redrive_moves_only_recovered_records_and_is_idempotent(spark, folder):
    dead_letters_df = create_df(
        spark, "log_records", [record(2), record(9), record(1, None, key=None)]
    )
    dead_letters_df = dead_letters_df.withColumn("consumer", F.lit("c"))
    queue = DeadLetterQueue(spark, folder)
    unrecovered = [("1", "missing", 0), ("9", "dead", 2)]

    for expected in (sorted([*unrecovered, ("2", "recovered", 2)]), unrecovered):
        queue.add(dead_letters_df)
        outcomes_df = queue.redrive(make_flaky_processor(), retry_limit=1)
        assert rows(outcomes_df, "sequence_number", "outcome", "attempts") == expected
        assert values(queue.waiting.current(), "sequence_number") == ["1", "9"]
        assert rows(queue.recovered.history(), "sequence_number", "record_data") == [
            ("2", b"x")
        ]
