from datetime import datetime, timedelta, timezone
from unittest.mock import Mock

import pytest

from shardtide.sources.client import (
    Entry,
    FetchOptions,
    InvalidRequest,
    IteratorExpired,
    Page,
    ServiceError,
    Shard,
    read_listing,
    read_shard,
)
from shardtide.sources.sdk_client import SdkClient
from tests.stub_service import StubClient

OPTIONS = FetchOptions(max_records=2, max_failures=3, listing_page_size=2)
TRIM_HORIZON_POSITION = ("TRIM_HORIZON", None)


@pytest.fixture(autouse=True)
def pauses(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr("shardtide.sources.client.sleep", sleep_durations.append)
    return sleep_durations


def read(client, position=TRIM_HORIZON_POSITION, shard="a"):
    return list(read_shard(client, "s", shard, position, None, OPTIONS))


def summarize_responses(responses):
    return [
        response.fetch_error
        or [int(entry.sequence_number) for entry in response.entries]
        for response in responses
    ]


def test_expired_iterator_resumes_after_last_record():
    client = StubClient(
        {"a": [101, 125, 132]}, closed="a", faults={"a/2": [IteratorExpired()]}
    )
    responses = read(client)
    assert summarize_responses(responses) == [[101, 125], "iterator_expired", [132]]
    assert client.seeks == [TRIM_HORIZON_POSITION, ("AFTER_SEQUENCE_NUMBER", "125")]
    assert [response.end_of_shard for response in responses] == [False, False, True]
    assert not any(response.possible_gap for response in responses)


def test_latest_iterator_expiring_before_first_record_flags_possible_gap():
    client = StubClient({"a": [1]}, faults={"a/1": [IteratorExpired()]})
    assert [response.possible_gap for response in read(client, ("LATEST", None))] == [
        True,
        False,
    ]


def test_failed_fetch_retries_from_same_position_with_backoff(pauses):
    errors = [ServiceError("busy")] * 2
    client = StubClient({"a": [1, 2, 3]}, faults={"a/0": errors, "a/2": errors})
    assert summarize_responses(read(client)) == [
        "busy",
        "busy",
        [1, 2],
        "busy",
        "busy",
        [3],
    ]
    assert client.seeks == [TRIM_HORIZON_POSITION]
    assert pauses == [0.5] * 4


def test_read_stops_after_max_failures_and_preserves_iterator():
    responses = read(StubClient({"a": [1]}, faults={"a/0": [ServiceError("down")] * 9}))
    assert summarize_responses(responses) == ["down"] * 3
    assert responses[-1].next_iterator == "a/0"


def test_read_stopped_by_page_limit_sets_has_more():
    client = StubClient({"a": [1, 2, 3]})
    options = FetchOptions(max_records=1, max_pages=2)
    assert [
        r.has_more
        for r in read_shard(client, "s", "a", TRIM_HORIZON_POSITION, None, options)
    ] == [True, True]
    assert [
        r.has_more
        for r in read_shard(client, "s", "a", TRIM_HORIZON_POSITION, "a/2", options)
    ] == [False]


def test_sdk_client_propagates_programming_errors():
    sdk = Mock(
        **{
            "get_records.side_effect": [
                TypeError("bad call"),
                TimeoutError("slow link"),
            ]
        }
    )
    with pytest.raises(TypeError):
        SdkClient(sdk).fetch("here", 1)
    with pytest.raises(ServiceError, match="TimeoutError: slow link"):
        SdkClient(sdk).fetch("here", 1)


def test_invalid_seek_is_not_retried():
    assert summarize_responses(read(StubClient({}), shard="missing")) == [
        "unknown_shard"
    ]


def test_listing_paginates_and_never_returns_partial_results():
    shards = dict.fromkeys("abcde", [])
    flaky_client = StubClient(shards, faults={"b": [ServiceError("throttled")] * 2})
    assert [
        shard.shard_id for shard in read_listing(flaky_client, "s", OPTIONS)
    ] == list("abcde")
    failing_client = StubClient(shards, faults={"b": [ServiceError("down")] * 3})
    with pytest.raises(ServiceError, match="down"):
        list(read_listing(failing_client, "s", OPTIONS))


def test_sdk_client_translates_requests_and_responses():
    sdk = Mock()
    sdk.describe_stream.return_value = {
        "StreamDescription": {
            "Shards": [{"ShardId": "b", "ParentShardId": "a"}],
            "HasMoreShards": True,
        }
    }
    sdk.get_shard_iterator.return_value = {"ShardIterator": "here"}
    arrival_ts = datetime(2024, 3, 4, 13, tzinfo=timezone(timedelta(hours=1)))
    fields = {"SequenceNumber": "7", "PartitionKey": "k", "Data": b"x"}
    sdk.get_records.side_effect = [
        {"Records": [], "NextShardIterator": "on", "MillisBehindLatest": 5},
        {"Records": [], "NextShardIterator": "on", "MillisBehindLatest": 0},
        {"Records": [{**fields, "ApproximateArrivalTimestamp": arrival_ts}]},
    ]
    client = SdkClient(sdk)

    assert client.list_shards("s", None, 10) == ([Shard("b", "a")], True)
    sdk.describe_stream.assert_called_with(StreamName="s", Limit=10)
    assert client.seek("s", "b", "LATEST", None) == "here"
    assert [client.fetch("here", 10) for _ in range(3)] == [
        Page([], "on"),
        Page([], "on", caught_up=True),
        Page(
            [Entry("7", "k", b"x", datetime(2024, 3, 4, 12))], None, end_of_shard=True
        ),
    ]


@pytest.mark.parametrize(
    ("code", "expected"),
    [
        ("ExpiredIteratorException", IteratorExpired),
        ("InvalidArgumentException", InvalidRequest),
        ("LimitExceededException", ServiceError),
    ],
)
def test_sdk_client_translates_errors(code, expected):
    sdk_error = RuntimeError()
    sdk_error.response = {"Error": {"Code": code}}
    with pytest.raises(ServiceError) as exc_info:
        SdkClient(Mock(**{"get_records.side_effect": sdk_error})).fetch("here", 1)
    assert exc_info.type is expected
