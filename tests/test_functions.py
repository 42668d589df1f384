import base64
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardtide.functions import identifiers, payloads, sequence, times
from tests.helpers import create_df


def evaluate(spark, data_type, inputs, expression):
    df = create_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


padded_numbers = st.builds(
    lambda num_zeros, number: "0" * num_zeros + str(number),
    st.integers(0, 3),
    st.integers(0, 10**129),
)


@settings(max_examples=10, deadline=None, database=None)
@given(numbers=st.lists(padded_numbers, min_size=20, max_size=60))
def test_sequence_keys_preserve_numeric_order(spark, numbers):
    keys = dict(
        zip(numbers, evaluate(spark, "string", numbers, sequence.sequence_key("x")))
    )
    assert sorted(numbers, key=keys.get) == sorted(numbers, key=int)
    assert len(set(keys.values())) == len(set(map(int, numbers)))


def test_checked_sequence_key_is_null_for_invalid_input(spark):
    invalid = [None, "", "12x", "12\n", " 1", "-1", "+1", "\u0669", "1" * 1000]
    inputs = ["000", "01", "10", *invalid]
    keys = evaluate(spark, "string", inputs, sequence.checked_sequence_key("x"))
    assert keys == ["000", "0011", "00210"] + [None] * len(invalid)


def test_min_and_max_sequence_numbers_preserve_zero_padding(spark):
    df = create_df(spark, "n string", [("9",), ("09",), ("010",), ("10",), (None,)])
    assert tuple(
        df.agg(
            sequence.min_sequence_number("n"), sequence.max_sequence_number("n")
        ).first()
    ) == ("09", "10")


def test_shard_number_is_parsed_from_second_field(spark):
    shard_ids = [
        "a-007-9",
        "a-2147483647",
        "a-2147483648",
        "a-+1",
        "a- 1",
        "a--1",
        "a",
        "a-" + "0" * 30,
    ]
    shard_numbers = evaluate(spark, "string", shard_ids, identifiers.shard_number("x"))
    assert shard_numbers == [7, 2147483647, None, None, None, None, None, 0]


def test_shards_sort_by_number_and_then_by_id(spark):
    shard_ids = [
        "shardId-02",
        "shardId-2",
        "shardId-4",
        "shardId-10",
        "z-2147483647",
        "imported",
        "x-y",
    ]
    keys = evaluate(spark, "string", shard_ids, identifiers.shard_sort_key("x"))
    assert keys == sorted(set(keys))


def test_message_id_fields(spark):
    fields = F.struct(
        identifiers.message_shard_id("x"), identifiers.message_sequence_number("x")
    )
    parsed = evaluate(
        spark, "string", ["s-0:12", "s-0", ":12", "s-0:012:extra", None], fields
    )
    assert parsed == [
        ("s-0", "12"),
        ("s-0", None),
        (None, "12"),
        ("s-0", "012"),
        (None, None),
    ]


def test_payload_text_requires_valid_utf8(spark):
    # Synthetic corrupt payloads: invalid continuation byte, surrogate, overlong encoding, truncated sequence.
    corrupt = [b"\xc3\x28", b"\xed\xa0\x80", b"\xc0\xaf", b"a\xe2\x82"]
    inputs = [b"\xc3\xa9", b"", b"\xef\xbb\xbf\x00 ", None, *corrupt]
    decoded = evaluate(spark, "binary", inputs, payloads.payload_text("x"))
    assert decoded == ["\u00e9", "", "\ufeff\x00 ", None, None, None, None, None]


def test_base64_has_no_line_breaks(spark):
    payload = bytes(range(256))
    encoded = evaluate(
        spark, "binary", [payload, b"", None], payloads.payload_base64("x")
    )
    assert encoded == [base64.b64encode(payload).decode(), "", None]


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    dst_overlap_ts = datetime(2024, 11, 3, 1, 30)
    timestamps = [
        dst_gap_ts,
        dst_overlap_ts,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]

    def evaluate_on_timestamps(expression):
        return evaluate(spark, "timestamp_ntz", timestamps, expression)

    assert evaluate_on_timestamps(times.as_utc(times.as_instant("x"))) == timestamps
    assert evaluate_on_timestamps(F.unix_micros(times.as_instant("x")))[2] == -1
    expected_hours = [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert evaluate_on_timestamps(times.hour_start("x")) == expected_hours


def test_elapsed_ms_is_truncated_and_never_negative(spark):
    start = datetime(2024, 3, 10, 1)
    end_times = [
        start + timedelta(hours=3, microseconds=1999),
        start - timedelta(seconds=1),
        None,
    ]
    tz_aware_start = datetime(2024, 3, 10, 2, tzinfo=timezone(timedelta(hours=1)))
    elapsed = times.elapsed_ms(times.timestamp(tz_aware_start), "x")
    assert evaluate(spark, "timestamp_ntz", end_times, elapsed) == [10_800_001, 0, None]
