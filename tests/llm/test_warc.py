"""WARC read and write tests using synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import io
from collections import Counter
from contextlib import suppress
from itertools import accumulate
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark import TaskContext

from shardtide.llm import warc, warc_format
from shardtide.llm.warc import describe_pages, quarantined_gaps, read_warc, write_warc
from shardtide.llm.warc_format import Gap, Record, serialise_record, recover_records
from tests.helpers import create_df
from tests.llm.corpus import collect_multiset, generate_text

PAGES_SCHEMA = "page_id long, url string, html string, payload string, id string"
PAYLOADS = [generate_text(n, 30).encode() for n in range(3)]


def make_gzip_member(payload):
    return serialise_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:test>"}, payload, 1
    )


GZIP_MEMBERS = [make_gzip_member(payload) for payload in PAYLOADS]
UNCOMPRESSED_RECORDS = [gzip.decompress(member) for member in GZIP_MEMBERS]


def read(content):
    entries = list(recover_records(io.BytesIO(content), len(content)))
    payloads = [entry.payload for entry in entries if isinstance(entry, Record)]
    return payloads, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.mark.parametrize(
    "parts", [GZIP_MEMBERS, UNCOMPRESSED_RECORDS], ids=["gzip", "plain"]
)
def test_truncation_at_any_offset_drops_only_the_truncated_record(parts):
    first, middle, last = parts
    for length in range(1, len(middle)):
        payloads, gaps = read(first + middle[:length] + last)
        assert payloads == PAYLOADS[::2]
        assert [gap[:2] for gap in gaps] == [(len(first), len(first) + length)]


@pytest.mark.parametrize(
    "parts", [GZIP_MEMBERS, UNCOMPRESSED_RECORDS], ids=["gzip", "plain"]
)
def test_bit_flip_never_yields_corrupt_payload(parts):
    start, end, _ = accumulate(map(len, parts))
    for offset in range(start, end):
        content = bytearray(b"".join(parts))
        content[offset] ^= 0x04
        payloads, gaps = read(bytes(content))
        actual = (payloads, [gap[:2] for gap in gaps])
        assert actual in [(PAYLOADS, []), (PAYLOADS[::2], [(start, end)])]


def test_gaps_report_failure_reason():
    corrupt_content_by_reason = {
        "no_record_start": b"junk \x1f\x8b\x08 WARC/1.1\r\n" * 2000,
        "corrupt_member": GZIP_MEMBERS[0][:-8] + bytes(8),
        "bad_header": UNCOMPRESSED_RECORDS[0].replace(
            b"Content-Length: ", b"Content-Length: -"
        ),
        "wrong_length": UNCOMPRESSED_RECORDS[0].replace(
            PAYLOADS[0], PAYLOADS[0] + b"more"
        ),
        "wrong_digest": UNCOMPRESSED_RECORDS[0].replace(
            PAYLOADS[0], PAYLOADS[0].upper()
        ),
        "truncated_record": UNCOMPRESSED_RECORDS[0].replace(
            b"Content-Length: ", b"Content-Length: 99999"
        ),
        "truncated_member": GZIP_MEMBERS[0][:30],
    }
    payloads, gaps = read(GZIP_MEMBERS[1].join(corrupt_content_by_reason.values()))
    assert payloads == [PAYLOADS[1]] * 6
    assert [(gap.reason, gap.end - gap.start) for gap in gaps] == [
        (reason, len(content)) for reason, content in corrupt_content_by_reason.items()
    ]


def test_archive_nested_in_payload_is_not_parsed_as_records():
    assert read(
        gzip.decompress(make_gzip_member(UNCOMPRESSED_RECORDS[0] + GZIP_MEMBERS[1]))
    ) == ([UNCOMPRESSED_RECORDS[0] + GZIP_MEMBERS[1]], [])


def test_streams_single_large_gzip_member(monkeypatch):
    monkeypatch.setattr(warc_format, "_TRUSTED_BYTES", 1000)
    payloads, gaps = read(
        gzip.compress(
            b"".join(
                [
                    *UNCOMPRESSED_RECORDS * 200,
                    UNCOMPRESSED_RECORDS[0][:-50],
                    *UNCOMPRESSED_RECORDS * 200,
                ]
            )
        )
    )
    assert (payloads, len(gaps)) == (PAYLOADS * 400, 1)


def test_edge_case_pages_round_trip_with_revisits_resolved(spark, folder):
    multibyte_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_text(1, 300_000)
    pages = [
        (5, "http://a.test/5", multibyte_html, 2),
        (2, "http://a.test/\r\nWARC-Type: forged", multibyte_html, None),
        (2, None, multibyte_html, None),
        (None, "http://a.test/ü", multibyte_html, 2),
        *[(6, "", multibyte_html, 2)] * 2,
        *(
            (n, None, html, None)
            for n, html in enumerate([short_html, short_html, None, "", long_html], 10)
        ),
        (20, "http://a.test/20", "\r\n\r\nWARC/1.1\r\n\x00", None),
    ]
    path = f"{folder}/my 100% archive"
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(*page[:3], "extra", "extra") for page in pages]
    )
    assert write_warc(pages_df, path) == len(pages)
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        )
        for page_id, _, html, original_id in pages
        for payload, record_type in [
            ((html or "").encode(), "revisit" if original_id else "response")
        ]
    ]
    assert collect_multiset(describe_pages(read_warc(spark, path)), "*") == Counter(
        expected
    )
    assert quarantined_gaps(read_warc(spark, path)).isEmpty()


def test_write_task_is_atomic_and_idempotent(tmp_path, monkeypatch):
    monkeypatch.setattr(TaskContext, "get", lambda: Mock(partitionId=lambda: 7))
    page = {"id": 1, "fingerprint": 1, "page_id": 1, "url": None, "original": None}

    def run_task(should_fail):
        def generate_batches():
            for payload in PAYLOADS:
                yield pa.RecordBatch.from_pylist([{**page, "payload": payload}])
                if should_fail:
                    raise OSError("lost on purpose")

        with suppress(OSError):
            list(
                warc._write_file(
                    generate_batches(),
                    f"file:{tmp_path}/part",
                    "2024-03-04T00:00:00Z",
                    1,
                )
            )
        return [read(path.read_bytes()) for path in tmp_path.glob("[!_]*")]

    assert run_task(should_fail=True) == []
    assert (
        run_task(should_fail=False) == run_task(should_fail=False) == [(PAYLOADS, [])]
    )


def test_directory_read_quarantines_gaps(spark, tmp_path):
    (tmp_path / "broken.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + b"junk" + GZIP_MEMBERS[1]
    )
    (tmp_path / "empty.warc").touch()
    entries_df = read_warc(spark, str(tmp_path))
    assert [row.payload for row in entries_df.collect()] == [
        PAYLOADS[0],
        None,
        PAYLOADS[1],
    ]
    (gap,) = quarantined_gaps(entries_df).collect()
    assert gap.path.endswith("broken.warc.gz")
    assert gap[1:] == (
        len(GZIP_MEMBERS[0]),
        len(GZIP_MEMBERS[0]) + 4,
        "no_record_start",
    )


def test_empty_input(spark, folder):
    assert write_warc(create_df(spark, PAGES_SCHEMA, []), f"{folder}/none") == 0
    assert describe_pages(read_warc(spark, f"{folder}/none")).isEmpty()
