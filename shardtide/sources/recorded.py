"""Replay recorded service responses through the connector to reproduce or simulate a run."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.functions.payloads import payload_bytes
from shardtide.operators.ordered import rank, running_sum, scan
from shardtide.operators.skew import join_groups
from shardtide.schemas import SHARD_KEY, TABLE_SCHEMAS
from shardtide.sources.client import (
    Entry,
    FetchOptions,
    IteratorExpired,
    Page,
    ServiceError,
    Shard,
)
from shardtide.sources.service import (
    POSITIONS_SCHEMA,
    Request,
    list_streams,
    poll_shards,
)
from shardtide.sources.tables import to_struct_type

# Large recordings are split into parts of roughly this size and replayed in parallel.
PART_BYTES = 4 * 2**20
_PART_SHARDS = 10_000
_OVERHEAD_BYTES = 256
_NEXT_PAGE = "next"


class PlaybackClient:
    """A `ShardClient` that replays the recorded responses attached to a single request."""

    def __init__(self, request: Request) -> None:
        self._shards = [Shard(**shard) for shard in request.get("shards", ())]
        self._pages = iter(request.get("pages", ()))

    def list_shards(
        self, stream_name: str, after: str | None, limit: int
    ) -> tuple[Sequence[Shard], bool]:
        remaining = [
            shard for shard in self._shards if after is None or shard.shard_id > after
        ]
        return remaining[:limit], len(remaining) > limit

    def seek(
        self,
        stream_name: str,
        shard_id: str,
        seek_type: str,
        sequence_number: str | None,
    ) -> str:
        return _NEXT_PAGE

    def fetch(self, iterator: str, limit: int) -> Page:
        page = next(self._pages)
        if page["fetch_error"] == IteratorExpired.REASON:
            raise IteratorExpired()
        if page["fetch_error"] is not None:
            raise ServiceError(page["fetch_error"])
        entries = [entry and Entry(**entry) for entry in page["entries"] or ()]
        return Page(entries, _NEXT_PAGE, page["end_of_shard"])


class RecordedService:
    """A `Service` backed by DataFrames of recorded pages and shard listings.

    A poll replays all pages after the page ID in a position's iterator, so each is replayed once.
    If `listing` is omitted, shards are derived from the pages and have no parent information.
    """

    options = FetchOptions(
        max_pages=sys.maxsize, max_failures=sys.maxsize, error_backoff_ms=0
    )

    def __init__(
        self,
        pages: DataFrame,
        listing: DataFrame | None = None,
        part_bytes: int = PART_BYTES,
    ) -> None:
        self._listing = (
            pages.to(to_struct_type(TABLE_SCHEMAS["shard_listing"]))
            if listing is None
            else listing
        )
        self._pages = pages
        self._part_bytes = part_bytes

    def list_shards(self, streams: DataFrame) -> DataFrame:
        shards = self._listing.join(streams, "stream_name", "left_semi").dropDuplicates(
            SHARD_KEY
        )
        requests = (
            rank(shards, ["stream_name"], ["shard_id"], "place")
            .groupBy(
                "stream_name", F.floor(F.col("place") / _PART_SHARDS).alias("part")
            )
            .agg(F.sort_array(F.collect_list(F.struct(*Shard._fields))).alias("shards"))
        )
        return list_streams(requests, lambda: PlaybackClient, self.options)

    def poll(self, positions: DataFrame) -> DataFrame:
        positions = positions.to(to_struct_type(POSITIONS_SCHEMA))
        entry_bytes = F.aggregate(
            "entries",
            F.lit(0).cast("bigint"),
            lambda acc, entry: acc
            + _OVERHEAD_BYTES
            + payload_bytes(entry["record_data"]),
        )
        pages = self._pages.dropDuplicates([*SHARD_KEY, "page_id"]).withColumn(
            "page_bytes", _OVERHEAD_BYTES + F.coalesce(entry_bytes, F.lit(0))
        )
        pages = scan(
            pages, SHARD_KEY, ["page_id"], bytes_through=running_sum("page_bytes")
        )
        last_replayed_page_id = F.col("iterator").try_cast("bigint")
        page_struct = F.struct("page_id", "entries", "end_of_shard", "fetch_error")
        part_id = F.floor(F.col("bytes_through") / self._part_bytes)
        requests = (
            join_groups(pages, positions, SHARD_KEY)
            .filter(
                last_replayed_page_id.isNull()
                | (F.col("page_id") > last_replayed_page_id)
            )
            .groupBy(*positions.columns, part_id.alias("part"))
            .agg(F.sort_array(F.collect_list(page_struct)).alias("pages"))
            .withColumn("page_ids", F.col("pages.page_id"))
        )
        responses = poll_shards(requests, lambda: PlaybackClient, self.options)
        last_page_id = self._pages.agg(F.max("page_id")).first()[0]
        end_position_cols = {
            "next_iterator": F.lit(last_page_id).cast("string"),
            "has_more": F.lit(False),
        }
        return responses.withColumns(end_position_cols)
