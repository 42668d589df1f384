"""The client interface for a remote log service, with pagination and retry logic.

The library stores no credentials and opens no connections. Region, credentials and timeouts
are configured on the client, which the user creates on the executors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from time import sleep
from typing import NamedTuple, Protocol

from shardtide.options import MAX_RECORDS, require_at_least
from shardtide.schemas import AFTER_SEQUENCE_NUMBER, LATEST


class ServiceError(Exception):
    """A service call failed but may succeed on retry. The message is reported as `fetch_error`."""


class IteratorExpired(ServiceError):
    """The shard iterator has expired, and a new one must be requested with `seek`."""

    REASON = "iterator_expired"

    def __init__(self, reason: str = REASON) -> None:
        super().__init__(reason)


class InvalidRequest(ServiceError):
    """A non-retryable error: the service rejected the stream, shard or position."""


class Shard(NamedTuple):
    """An entry in a stream's shard listing."""

    shard_id: str
    parent_shard_id: str | None = None
    adjacent_parent_shard_id: str | None = None


class Entry(NamedTuple):
    """A raw record returned by the service. `arrival_ts` is a naive UTC datetime."""

    sequence_number: str | None
    partition_key: str | None
    record_data: bytes | None
    arrival_ts: datetime | None = None


class Page(NamedTuple):
    """The result of one fetch. `caught_up` means the shard currently has no more records."""

    entries: Sequence[Entry | None]
    next_iterator: str | None
    end_of_shard: bool = False
    caught_up: bool = False


class ShardClient(Protocol):
    """The client interface for a sharded log service. Any method may raise `ServiceError`."""

    def list_shards(
        self, stream_name: str, after: str | None, limit: int
    ) -> tuple[Sequence[Shard], bool]:
        """Return up to `limit` shards following the shard ID `after`, and whether more remain."""

    def seek(
        self,
        stream_name: str,
        shard_id: str,
        seek_type: str,
        sequence_number: str | None,
    ) -> str:
        """Return a shard iterator for the given position."""

    def fetch(self, iterator: str, limit: int) -> Page:
        """Fetch up to `limit` records, starting at the iterator's position."""


@dataclass(frozen=True)
class FetchOptions:
    """Pagination, retry and backoff options for reading from a service.

    Attributes:
        max_records: Maximum records requested per fetch.
        max_pages: Maximum successful fetches per shard per poll. The next poll resumes from there.
        max_failures: Consecutive failures after which a shard is deferred to the next poll, or a
            shard listing is aborted.
        listing_page_size: Maximum shards requested per listing call.
        error_backoff_ms: Delay after a failed call.
        idle_backoff_ms: Delay before polling a shard again after it returned no records.
    """

    max_records: int = MAX_RECORDS
    max_pages: int = 100
    max_failures: int = 5
    listing_page_size: int = 1000
    error_backoff_ms: int = 500
    idle_backoff_ms: int = 500

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            require_at_least(name, value, 0 if name.endswith("_ms") else 1)


class FetchResponse(NamedTuple):
    """The result of one fetch attempt on a shard, with the iterator to resume from, if any.

    `possible_gap` is set when an iterator expired at `LATEST` before its first record: with no
    sequence number to resume after, records that arrived in the meantime are skipped. `has_more`
    is set when the fetch succeeded and the shard is neither closed nor caught up.
    """

    entries: Sequence[Entry | None]
    end_of_shard: bool
    fetch_error: str | None
    next_iterator: str | None
    possible_gap: bool = False
    has_more: bool = False


def read_shard(
    client: ShardClient,
    stream_name: str,
    shard_id: str,
    position: tuple[str, str | None],
    iterator: str | None,
    options: FetchOptions,
) -> Iterator[FetchResponse]:
    """Fetch pages until the shard is closed or caught up, or a failure or page limit is reached.

    Reading starts from `iterator` if given, otherwise from `position`. A retryable failure yields
    no records and reuses the iterator. An expired iterator is replaced by one positioned after
    the last fetched record. If `max_pages` cuts the read short, the last response sets `has_more`.
    """
    failure_count = page_count = 0
    while failure_count < options.max_failures and page_count < options.max_pages:
        try:
            iterator = iterator or client.seek(stream_name, shard_id, *position)
            page = client.fetch(iterator, options.max_records)
        except InvalidRequest as error:
            yield FetchResponse((), False, str(error), None)
            return
        except IteratorExpired as error:
            failure_count, iterator = failure_count + 1, None
            yield FetchResponse(
                (), False, str(error), None, possible_gap=position[0] == LATEST
            )
        except ServiceError as error:
            failure_count += 1
            yield FetchResponse((), False, str(error), iterator)
            sleep(options.error_backoff_ms / 1000)
        else:
            failure_count, page_count, iterator = 0, page_count + 1, page.next_iterator
            if last_sequence_number := _get_last_sequence_number(page.entries):
                position = (AFTER_SEQUENCE_NUMBER, last_sequence_number)
            has_more = iterator is not None and not page.caught_up
            yield FetchResponse(
                page.entries, page.end_of_shard, None, iterator, has_more=has_more
            )
            if not has_more:
                return


def _get_last_sequence_number(entries: Sequence[Entry | None]) -> str | None:
    sequence_numbers = (
        entry.sequence_number or "" for entry in reversed(entries) if entry
    )
    return next(
        (seq for seq in sequence_numbers if seq.isascii() and seq.isdigit()), None
    )


def read_listing(
    client: ShardClient, stream_name: str, options: FetchOptions
) -> Iterator[Shard]:
    """Paginate through all shards of a stream. Raises rather than truncating the listing."""
    last_shard_id = None
    has_more = True
    failure_count = 0
    while has_more:
        try:
            shards, has_more = client.list_shards(
                stream_name, last_shard_id, options.listing_page_size
            )
            if has_more and not shards:
                raise ServiceError("the shard listing does not advance")
        except ServiceError as error:
            failure_count += 1
            if (
                isinstance(error, InvalidRequest)
                or failure_count == options.max_failures
            ):
                raise
            sleep(options.error_backoff_ms / 1000)
        else:
            yield from shards
            last_shard_id, failure_count = shards[-1].shard_id if shards else None, 0
