"""Test decoders against plain Python reference implementations. Malformed payloads are synthetic."""

import json
import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from shardtide.operators import schemes
from shardtide.operators.schemes import apply_scheme
from shardtide.plans import decoding
from tests.helpers import create_df, append_to_table, run_duckdb_query, record, rows
from tests.odd_tables import encode_frame

EVENT = b'{"event_id":12,"type":"a\\"\\u00e9","amount":-1.5e2,"client":{"build":3},"n":[{},null]}'
JSON_EDGE_CASES = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"12",
        b'""',
        b'"{}"',
        b"[]",
        b"[{}]",
        b"{}",
        b" \r\n\t{}\n",
    ),
    *(
        b"{}{}",
        b"{},{}",
        b"{} x",
        b"{}}",
        b"{}}}",
        b'{},"end":{}}}',
        b'{},"x":{}',
        b"{}\x00",
    ),
    *(
        b"\xef\xbb\xbf{}",
        b"\x0c{}",
        b"{'type':'a'}",
        b'{type:"a"}',
        b'{"a":1,}',
        b'{"a":/**/1}',
    ),
    *(
        b'{"a":01}',
        b'{"a":.5}',
        b'{"a":1.}',
        b'{"a":+1}',
        b'{"a":NaN}',
        b'{"amount":-Infinity}',
    ),
    *(
        b'{"a":"\t"}',
        b'{"type":"\n"}',
        b'{"a":"\\x"}',
        b'{"a":"\\u12"}',
        b'{"a":"\xc3\x28"}',
    ),
    b'{"event_id":1,"event_id":"2","type":1,"type":"b","amount":1,"amount":null}',
    b'{"client":{"build":1},"client":5}',
    b'{"client":{"build":"1","build":2}}',
    b'{"client":"{\\"build\\":1}"}',
    b'{"client":[{"build":1}],"Type":"a","\\u0074ype":"b","corrupt":"x"}',
    b'{"event_id":9223372036854775807,"client":{"build":2147483648},"amount":1e400}',
    b'{"event_id":9223372036854775808,"client":{"build":-2147483648},"amount":"Infinity"}',
    b'{"event_id":1.0,"client":{"build":1e2},"amount":123456789012345678901234567890}',
    b'{"event_id":true,"type":{"a":"b"},"amount":"1"}',
    b'{"event_id":-0,"type":"","amount":0.1}',
    b'{"type":"' + b'\\"' * 50_000 + b'"}',
    b'{"type":"' + b'\\"' * 50_000,
]


def expected_event(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def int_or_none(value, bits):
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    try:
        event = json.loads((payload or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        event = None
    if not isinstance(event, dict):
        return False, None, None, None, None
    event_type = event.get("type")
    amount = event.get("amount")
    client = event.get("client")
    return (
        True,
        int_or_none(event.get("event_id"), 63),
        event_type if isinstance(event_type, str) else None,
        float(amount) if type(amount) in (int, float) else None,
        int_or_none(client.get("build"), 31) if isinstance(client, dict) else None,
    )


def expected_frame(payload):
    payload = payload or b""
    sample_count = int.from_bytes(payload[5:7])
    checks = {
        "bad_length": len(payload) == 11 + 2 * sample_count,
        "bad_version": payload[:1] == b"\x01",
        "bad_checksum": payload[-4:] == struct.pack(">I", zlib.crc32(payload[:-4])),
    }
    for error_code, passed in checks.items():
        if not passed:
            return error_code, None, None, None, None, None
    samples = sorted(sample for (sample,) in struct.iter_unpack(">h", payload[7:-4]))
    min_max = (samples[0], samples[-1]) if samples else (None, None)
    return "ok", int.from_bytes(payload[1:5]), sample_count, sum(samples), *min_max


def generate_mutations(payload, alphabet, count):
    rng = random.Random(0)
    for _ in range(count):
        mutated = bytearray(payload)
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(mutated))
            mutated[start : start + rng.randint(0, 2)] = rng.choices(
                alphabet, k=rng.randint(0, 2)
            )
        yield bytes(mutated)


def assert_decodes_like(spark, job, reference_decoder, data_dir, payload_format):
    _, records = run_duckdb_query(
        data_dir,
        "SELECT DISTINCT stream_name, shard_id, sequence_number, record_data FROM log_records"
        f" JOIN log_streams USING (stream_name) WHERE payload_format = '{payload_format}'"
        " ORDER BY ALL",
    )
    actual = rows(job(spark, data_dir))
    assert len(actual) == len(records) > 0
    for row, (*key, payload) in zip(actual, records):
        assert row == (*key, *reference_decoder(payload)), payload


def write_log(data_dir, payload_format, payloads):
    append_to_table(
        data_dir,
        "log_streams",
        [("s", payload_format), ("other", payload_format.upper())],
    )
    records = [record(seq, payload) for seq, payload in enumerate(payloads)]
    append_to_table(
        data_dir, "log_records", [*records, records[0], record(1, stream="other")]
    )


def test_json_decoding_matches_reference_on_sample_data(spark, sample_dir):
    assert_decodes_like(
        spark, decoding.decode_json_payloads, expected_event, sample_dir, "json"
    )


def test_json_edge_cases_and_mutations(spark, folder):
    write_log(
        folder,
        "json",
        [*JSON_EDGE_CASES, *generate_mutations(EVENT, b'{}[]",:\\ 01.e-\n', 4000)],
    )
    assert_decodes_like(
        spark, decoding.decode_json_payloads, expected_event, folder, "json"
    )


def test_frame_decoding_matches_reference_on_sample_data(spark, sample_dir):
    assert_decodes_like(
        spark, decoding.decode_binary_frames, expected_frame, sample_dir, "frame"
    )


def test_frame_edge_cases_and_mutations(spark, folder):
    max_length_frame = encode_frame([-32768] * 65535)
    edge_cases = [
        None,
        b"",
        encode_frame([]),
        max_length_frame,
        encode_frame([], version=0),
    ]
    write_log(
        folder,
        "frame",
        [*edge_cases, *generate_mutations(encode_frame([5, -7]), range(3), 300)],
    )
    assert_decodes_like(
        spark, decoding.decode_binary_frames, expected_frame, folder, "frame"
    )


def decode(spark, scheme, *payloads):
    log_df = create_df(
        spark,
        "log_records",
        [record(*indexed_payload) for indexed_payload in enumerate(payloads)],
    )
    decoded_rows = rows(
        apply_scheme(log_df, scheme), "sequence_number", *scheme.schema.names, "error"
    )
    return [row[1:] for row in decoded_rows]


def test_json_scheme_decodes_nested_paths_and_booleans(spark):
    scheme = schemes.json_scheme("ok boolean, deep int", paths={"deep": "a.b.c"})
    assert decode(
        spark, scheme, b'{"ok":false,"a":{"b":{"c":4}}}', b'{"ok":"true"}', None
    ) == [
        (False, 4, None),
        (None, None, None),
        (None, None, "no payload"),
    ]


def test_delimiter_is_not_treated_as_regex(spark):
    scheme = schemes.delimited_scheme("name string, size int", delimiter="|")
    assert decode(spark, scheme, b"a|1", b"|x", b"a|1|") == [
        ("a", 1, None),
        (None, None, None),
        (None, None, "not 2 fields"),
    ]


def test_python_decoder_errors_are_isolated_per_record(spark):
    decoder_outputs = {
        b"good": (7,),
        b"wrong type": ("7",),
        b"too big": (2**40,),
        b"too many": (1, 2),
    }
    scheme = schemes.python_scheme("size int", lambda payload: decoder_outputs[payload])
    valid_row, *failed_rows = decode(spark, scheme, *decoder_outputs, b"unknown")
    assert valid_row == (7, None)
    assert [(size, bool(error)) for size, error in failed_rows] == [(None, True)] * 4
    assert failed_rows[-1][1] == "KeyError: b'unknown'"


def test_scheme_output_must_match_declared_schema(spark):
    scheme = schemes.Scheme(
        "size bigint", lambda df: df.withColumn("size", F.lit("large"))
    )
    with pytest.raises(TypeError, match="declares"):
        apply_scheme(create_df(spark, "log_records", []), scheme)
