"""A `ShardClient` adapter for a cloud SDK's stream client.

It has been tested against stubs only, not against a live service.
"""

from collections.abc import Sequence
from datetime import UTC
from typing import Any

from shardtide.sources.client import (
    Entry,
    InvalidRequest,
    IteratorExpired,
    Page,
    ServiceError,
    Shard,
)

# Service error codes for expired iterators and non-retryable requests.
_EXPIRED_ITERATOR_CODE = "ExpiredIteratorException"
_INVALID_REQUEST_CODES = ("InvalidArgumentException", "ResourceNotFoundException")
# Retrying cannot fix these. SDKs do not use these types for network or service errors.
_PROGRAMMING_ERRORS = (
    AssertionError,
    AttributeError,
    LookupError,
    NameError,
    TypeError,
)


class SdkClient:
    """Adapts any object with `describe_stream`, `get_shard_iterator` and `get_records` methods."""

    def __init__(self, sdk: Any) -> None:
        self._sdk = sdk

    def list_shards(
        self, stream_name: str, after: str | None, limit: int
    ) -> tuple[Sequence[Shard], bool]:
        stream_description = self._call(
            "describe_stream",
            StreamName=stream_name,
            ExclusiveStartShardId=after,
            Limit=limit,
        )["StreamDescription"]
        shards = [
            Shard(
                shard["ShardId"],
                shard.get("ParentShardId"),
                shard.get("AdjacentParentShardId"),
            )
            for shard in stream_description["Shards"]
        ]
        return shards, stream_description["HasMoreShards"]

    def seek(
        self,
        stream_name: str,
        shard_id: str,
        seek_type: str,
        sequence_number: str | None,
    ) -> str:
        return self._call(
            "get_shard_iterator",
            StreamName=stream_name,
            ShardId=shard_id,
            ShardIteratorType=seek_type,
            StartingSequenceNumber=sequence_number,
        )["ShardIterator"]

    def fetch(self, iterator: str, limit: int) -> Page:
        response = self._call("get_records", ShardIterator=iterator, Limit=limit)
        entries = [_parse_entry(record) for record in response["Records"]]
        next_iterator = response.get("NextShardIterator")
        lag_ms = response.get("MillisBehindLatest")
        caught_up = not entries if lag_ms is None else lag_ms == 0
        return Page(entries, next_iterator, next_iterator is None, caught_up)

    def _call(self, operation: str, **params: Any) -> dict:
        method = getattr(self._sdk, operation)
        try:
            return method(
                **{name: value for name, value in params.items() if value is not None}
            )
        except _PROGRAMMING_ERRORS:
            raise
        except Exception as error:
            details = (getattr(error, "response", None) or {}).get("Error", {})
            code = details.get("Code", f"{type(error).__name__}: {error}")
            if code == _EXPIRED_ITERATOR_CODE:
                raise IteratorExpired() from error
            raise (InvalidRequest if code in _INVALID_REQUEST_CODES else ServiceError)(
                code
            ) from error


def _parse_entry(record: dict) -> Entry:
    arrival_ts = record.get("ApproximateArrivalTimestamp")
    arrival_ts_utc = arrival_ts and arrival_ts.astimezone(UTC).replace(tzinfo=None)
    return Entry(
        record["SequenceNumber"], record["PartitionKey"], record["Data"], arrival_ts_utc
    )
