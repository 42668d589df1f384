"""A small edge-case dataset covering all tables.

All data is synthetic, including the corrupted payloads, ids and sequence numbers. Timestamps
and positions are drawn from small pools so that ties are common.
"""

import random
import struct
import zlib
from datetime import datetime, timedelta

from tests.helpers import append_to_table

STREAM_FORMATS = {
    "events": "json",
    "meters": "csv",
    "probes": "frame",
    "unused": None,
    "loud": "JSON",
}
LIVE_STREAMS = ["events", "meters", "probes"]
# Each shard with its two parents. `shard-99` and `shard-77` have expired.
LINEAGE = [
    ("shard-0", None, None),
    ("shard-1", None, None),
    ("shard-2", "shard-0", None),
    ("shard-10", "shard-0", None),
    ("shard-02-b", "shard-1", "shard-2"),
    ("imported", "shard-02-b", None),
    ("shard-2147483648", "shard-10", "shard-99"),
    ("shard-+3", None, "shard-1"),
    ("shard-2147483647", "imported", "imported"),
]
BUSY_SHARDS = ["shard-0", "shard-2", "shard-10", "imported", "shard-77"]
SEQUENCE_NUMBERS = [
    "0",
    "1",
    "02",
    "9",
    "10",
    "0011",
    "99",
    "100",
    "9" * 19,
    "1" + "0" * 40,
    "9" * 129,
]
PARTITION_KEYS = [
    "k",
    "K",
    "k ",
    "",
    "\u00e9",
    "e\u0301",
    "\uffff",
    "\U0001f6a7",
    'a"\n\\b',
    "x" * 256,
]
MIDNIGHT = datetime(2024, 3, 5)
TIMESTAMPS = [
    *(
        MIDNIGHT + timedelta(seconds=offset)
        for offset in (-3600, -30, -1e-6, 0, 1e-3, 30, 30.000001)
    ),
    datetime(2024, 3, 10, 2, 30, 0, 999999),
]
SUBSCRIPTIONS = [
    ("billing", "events", "TRIM_HORIZON", 3, 2, 1000, 3),
    ("billing", "meters", None, None, None, None, None),
    ("Billing", "events", "TRIM_HORIZON", 0, None, None, 1),
    ("alerts", "events", "LATEST", 5, 1, None, 4),
    ("alerts", "probes", "trim_horizon", 1, 0, None, 0),
    ("idle", "meters", "TRIM_HORIZON", -1, -5, 0, None),
    ("idle", "retired", "TRIM_HORIZON", None, None, None, None),
]
CONSUMER_STREAMS = [
    ("billing", "events"),
    ("billing", "meters"),
    ("alerts", "events"),
    ("gone", "probes"),
]


def encode_frame(samples, version=1, probe_id=2**32 - 1):
    body = struct.pack(
        f">BIH{len(samples)}h", version, probe_id, len(samples), *samples
    )
    return body + struct.pack(">I", zlib.crc32(body))


GENERIC_PAYLOADS = [
    None,
    b"",
    b"\xc3\x28",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
    "\ufeff\x00\ufffd".encode(),
]
GENERIC_PAYLOADS += [b"p" * size for size in (256, 257, 1024, 1025, 1500, 70_000)]
PAYLOADS = {
    "events": [
        b'{"event_id":1,"type":" A","amount":1.5e3,"client":{"build":7}}',
        b"[1]",
        b"{}x",
    ],
    "meters": [
        b"m1,2024-03-10T02:30:00,-1.250, note\n",
        b",2024-02-30T00:00:00,1.,",
        b'"m,2024-02-29T23:59:60,1234567890,"',
        b"m,2024-03-04 09:05:00,123456789.123,\xc3\xa9",
        b"m,0000-01-01T00:00:00,+1,n",
        b"m,2024-03-04T24:00:00,0.1234,n",
        b"m,1582-10-10T00:00:00,-0,n",
        b"a,b,c",
        b"a,b,c,d,",
    ],
    "probes": [
        encode_frame([]),
        encode_frame([-32768, 32767]),
        encode_frame([1], version=2),
    ],
}
MALFORMED_SEQUENCE_NUMBERS = [
    None,
    "",
    "-1",
    "+9",
    " 9",
    "9\n",
    "\u0669",
    "1e3",
    "1" * 130,
    "1" * 1000,
]


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_log_records(rng):
    for stream in LIVE_STREAMS:
        for shard in BUSY_SHARDS:
            for sequence_number in rng.sample(
                SEQUENCE_NUMBERS, rng.randint(6, len(SEQUENCE_NUMBERS))
            ):
                payload = rng.choice(rng.choice([GENERIC_PAYLOADS, PAYLOADS[stream]]))
                partition_key = rng.choice(["k", rng.choice(PARTITION_KEYS)])
                arrival_ts = rng.choice([None, *TIMESTAMPS])
                yield stream, shard, sequence_number, partition_key, payload, rng.randint(
                    -2, 6
                ), arrival_ts


def _generate_deliveries(rng):
    event_patterns = ["ea"] * 8 + [
        "efra",
        "efrfrfrf",
        "efrfrfrfa",
        "errrf",
        "efrfrfr",
        "eff",
        "e",
        "aef",
    ]
    event_types = {"e": "emit", "r": "retry", "a": "ack", "f": "fail"}
    for consumer, stream in CONSUMER_STREAMS:
        for shard in [*BUSY_SHARDS[1:], "shard-1"]:
            for epoch in rng.sample(range(4), rng.randint(1, 3)):
                pending_events = {
                    sequence_number: list(
                        rng.choice([*event_patterns, rng.choices("erraff", k=9)])
                    )
                    for sequence_number in rng.sample(
                        SEQUENCE_NUMBERS, rng.choice([1, 7, 10])
                    )
                }
                if rng.random() < 0.1:
                    pending_events = {"1": ["a"]}
                position = rng.choice([-5, 2**62])
                while pending_events:
                    sequence_number = rng.choice(list(pending_events))
                    position += rng.randint(1, 3)
                    event_type = event_types[pending_events[sequence_number].pop(0)]
                    yield consumer, stream, shard, epoch, sequence_number, position, event_type, rng.choice(
                        TIMESTAMPS
                    )
                    if not pending_events[sequence_number]:
                        del pending_events[sequence_number]


def _generate_checkpoint_commits(rng):
    checkpoints = [*SEQUENCE_NUMBERS, "2", "010", "50", "", None]
    for consumer, stream in CONSUMER_STREAMS:
        for shard in [*BUSY_SHARDS, "shard-99"]:
            for commit_id in rng.sample(range(40), rng.choice([0, 1, 5, 12])):
                yield consumer, stream, shard, rng.choice(
                    checkpoints
                ), commit_id, rng.choice(TIMESTAMPS)


def _generate_fetch_status(rng):
    for stream in LIVE_STREAMS:
        for shard in [*BUSY_SHARDS[:4], "shard-1", "shard-99"]:
            sequence_numbers = rng.choice([[None], [None, *SEQUENCE_NUMBERS[:5]]])
            for run_id in rng.sample(range(20), rng.randint(1, 8)):
                error = rng.choice([None, None, "throttled", "timeout", ""])
                yield stream, shard, run_id, rng.choice(
                    sequence_numbers
                ), rng.random() < 0.12, error


def _generate_fetch_pages(rng):
    def generate_entry(stream):
        sequence_number = rng.choice(
            rng.choice(
                [
                    SEQUENCE_NUMBERS,
                    SEQUENCE_NUMBERS,
                    ["010", "5", "05"],
                    MALFORMED_SEQUENCE_NUMBERS,
                ]
            )
        )
        payload = rng.choice(GENERIC_PAYLOADS[:7] + PAYLOADS[stream])
        fields = (
            sequence_number,
            rng.choice([None, *PARTITION_KEYS]),
            payload,
            rng.choice([None, *TIMESTAMPS]),
        )
        return None if rng.random() < 0.1 else fields

    for page_id in rng.sample(range(-20, 500), 90):
        stream, shard = rng.choice(LIVE_STREAMS), rng.choice(
            [*BUSY_SHARDS, "shard-1", "shard-+3"]
        )
        entries = [generate_entry(stream) for _ in range(rng.choice([0, 2, 7]))]
        error = rng.choice([None] * 6 + ["iterator_expired", "throttled", ""])
        entries = None if rng.random() < 0.1 else entries
        yield page_id, stream, shard, entries, rng.random() < 0.1, error


def _generate_seek_requests(rng):
    seek_types = [
        "TRIM_HORIZON",
        "LATEST",
        "AT_SEQUENCE_NUMBER",
        "AFTER_SEQUENCE_NUMBER",
    ] * 3
    for request_id in range(150):
        yield (
            request_id,
            rng.choice([*LIVE_STREAMS * 3, None]),
            rng.choice([*BUSY_SHARDS * 2, "shard-1", "SHARD-0", None]),
            rng.choice([*seek_types, "latest", None]),
            rng.choice(
                rng.choice(
                    [
                        SEQUENCE_NUMBERS,
                        ["0" * 900 + "10", "50", "9" * 999],
                        MALFORMED_SEQUENCE_NUMBERS,
                    ]
                )
            ),
            rng.choice(TIMESTAMPS),
        )


def _generate_late_signals(rng):
    for signal_id in range(400):
        shard = rng.choice(BUSY_SHARDS)
        sequence_number = rng.choice(SEQUENCE_NUMBERS)
        edge_case_ids = [
            None,
            "",
            shard,
            f":{sequence_number}",
            f"{shard}:",
            f"{shard}:0{sequence_number}",
            f"{shard}:1\n",
        ]
        ids = [f"{shard}:{sequence_number}"] * 3 + [
            f"{shard}:{sequence_number}:again",
            rng.choice(edge_case_ids),
        ]
        yield signal_id, *rng.choice(CONSUMER_STREAMS), rng.choice(ids), rng.choice(
            ["ack", "fail"]
        )


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    shard_listing = [(stream, *shard) for stream in LIVE_STREAMS for shard in LINEAGE]
    pinned_subscriptions = [*CONSUMER_STREAMS[1:], ("idle", "retired")]
    pinned_shards = [
        (*subscription, shard)
        for subscription in pinned_subscriptions
        for shard in BUSY_SHARDS
    ]
    state_nodes = [("/old/gone/events/shard-0/state", '{"checkpoint":"7"}', MIDNIGHT)]
    for table, rows in {
        "log_streams": list(STREAM_FORMATS.items()),
        "subscriptions": SUBSCRIPTIONS,
        "seek_requests": list(_generate_seek_requests(rng)),
        "state_nodes": state_nodes,
        "shard_listing": _add_duplicates(rng, shard_listing),
        "pinned_shards": _add_duplicates(rng, pinned_shards),
        "log_records": _add_duplicates(rng, list(_generate_log_records(rng))),
        "deliveries": _add_duplicates(rng, list(_generate_deliveries(rng))),
        "checkpoint_commits": _add_duplicates(
            rng, list(_generate_checkpoint_commits(rng))
        ),
        "fetch_status": _add_duplicates(rng, list(_generate_fetch_status(rng))),
        "fetch_pages": _add_duplicates(rng, list(_generate_fetch_pages(rng))),
        "late_signals": _add_duplicates(rng, list(_generate_late_signals(rng))),
    }.items():
        append_to_table(data_dir, table, rows[::2])
        append_to_table(data_dir, table, rows[1::2])
