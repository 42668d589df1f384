"""List and fetch remote shards on the executors, with positions and responses as DataFrames."""

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import cache
from itertools import count
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shardtide.functions.sequence import max_sequence_number, is_sequence_number
from shardtide.schemas import (
    AFTER_SEQUENCE_NUMBER,
    CONSUMER_SHARD_KEY,
    SHARD_KEY,
    TABLE_SCHEMAS,
)
from shardtide.scratch import materialize, ship_package
from shardtide.sources.client import FetchOptions, ShardClient, read_listing, read_shard
from shardtide.sources.tables import to_struct_type

# `consumer` and the last two columns are optional. An iterator takes precedence over the seek
# position, and `max_records` overrides the service's option.
POSITIONS_SCHEMA = (
    "consumer string, stream_name string, shard_id string, seek_type string,"
    " sequence_number string, iterator string, max_records int"
)
RESPONSES_SCHEMA = (
    f"consumer string, {TABLE_SCHEMAS['fetch_pages']}, next_iterator string, possible_gap boolean,"
    " has_more boolean"
)

Request = dict[str, Any]
# Called once per task. Returns a function that maps each request to its client.
ClientFactory = Callable[[], Callable[[Request], ShardClient]]

_ITEMS_PER_ARROW_BATCH = 1000


class Service(Protocol):
    """A sharded log that can be listed and polled."""

    options: FetchOptions

    def list_shards(self, streams: DataFrame) -> DataFrame:
        """Return the shard listing for every `stream_name` in `streams`."""

    def poll(self, positions: DataFrame) -> DataFrame:
        """Fetch from each `POSITIONS_SCHEMA` row independently; return `RESPONSES_SCHEMA` rows."""


class RemoteService:
    """A service backed by a user-supplied client. `connect` is called once per task that needs one.

    Shards can only be read sequentially, so each shard is read by a single task, with at most
    `options.max_pages` fetches per poll.
    """

    def __init__(
        self, connect: Callable[[], ShardClient], options: FetchOptions = FetchOptions()
    ) -> None:
        def client_factory() -> Callable[[Request], ShardClient]:
            get_client = cache(connect)
            return lambda request: get_client()

        self._clients = client_factory
        self.options = options

    def list_shards(self, streams: DataFrame) -> DataFrame:
        return list_streams(
            streams.select("stream_name").distinct(), self._clients, self.options
        )

    def poll(self, positions: DataFrame) -> DataFrame:
        # Start page ids at the current time in microseconds so that they increase across polls.
        first_page_id = F.lit(time.time_ns() // 1000)
        requests = positions.to(to_struct_type(POSITIONS_SCHEMA)).withColumn(
            "first_page_id", first_page_id
        )
        return poll_shards(requests, self._clients, self.options)


def summarize_poll(responses: DataFrame) -> DataFrame:
    """Summarize a poll per consumer and shard, with its last `iterator`, error and `has_more`."""
    return responses.groupBy(*CONSUMER_SHARD_KEY).agg(
        F.max_by("next_iterator", "page_id").alias("iterator"),
        F.max_by("has_more", "page_id").alias("has_more"),
        F.max_by("fetch_error", "page_id").alias("fetch_error"),
        F.bool_or("end_of_shard").alias("end_of_shard"),
        F.count("fetch_error").alias("failed_fetches"),
        F.bool_or("possible_gap").alias("possible_gap"),
    )


def poll_to_end(service: Service, positions: DataFrame) -> Iterator[DataFrame]:
    """Yield the responses of each poll until every shard is closed, caught up or has failed.

    Requires one position per shard. An abandoned shard ends with an error response.
    """
    positions = positions.to(to_struct_type(POSITIONS_SCHEMA))
    while True:
        responses = service.poll(positions)
        yield responses
        unfinished = (
            summarize_poll(responses).where("has_more").select(*SHARD_KEY, "iterator")
        )
        if unfinished.isEmpty():
            return
        # Advance the seek position too, as a fallback in case the iterator expires.
        seq_numbers = responses.select(
            *SHARD_KEY, F.explode("entries.sequence_number").alias("number")
        )
        valid_seqs = seq_numbers.where(is_sequence_number("number"))
        max_seqs = valid_seqs.groupBy(*SHARD_KEY).agg(
            max_sequence_number("number").alias("reached")
        )
        joined = (
            positions.drop("iterator")
            .join(unfinished, SHARD_KEY)
            .join(max_seqs, SHARD_KEY, "left")
        )
        seek_type = F.when(F.col("reached").isNotNull(), AFTER_SEQUENCE_NUMBER)
        position_cols = {
            "seek_type": F.coalesce(seek_type, "seek_type"),
            "sequence_number": F.coalesce("reached", "sequence_number"),
        }
        positions = materialize(joined.withColumns(position_cols).drop("reached"))


def list_streams(
    requests: DataFrame, client_factory: ClientFactory, options: FetchOptions
) -> DataFrame:
    """Page through the shard list of each request's `stream_name`."""

    def fetch_listing(client: ShardClient, request: Request) -> Iterator[dict]:
        for shard in read_listing(client, request["stream_name"], options):
            yield {"stream_name": request["stream_name"], **shard._asdict()}

    return _execute_requests(
        requests, client_factory, fetch_listing, TABLE_SCHEMAS["shard_listing"]
    )


def poll_shards(
    requests: DataFrame, client_factory: ClientFactory, options: FetchOptions
) -> DataFrame:
    """Fetch from each position, numbering responses by `page_ids` or from `first_page_id` up."""

    def fetch_pages(client: ShardClient, request: Request) -> Iterator[dict]:
        shard = {name: request[name] for name in SHARD_KEY}
        position = (request["seek_type"], request["sequence_number"])
        request_options = replace(
            options, max_records=request["max_records"] or options.max_records
        )
        responses = read_shard(
            client, *shard.values(), position, request["iterator"], request_options
        )
        for page_id, response in zip(
            request.get("page_ids") or count(request["first_page_id"]), responses
        ):
            yield {
                "consumer": request["consumer"],
                "page_id": page_id,
                **shard,
                **response._asdict(),
            }

    return _execute_requests(requests, client_factory, fetch_pages, RESPONSES_SCHEMA)


def _execute_requests(
    requests: DataFrame,
    client_factory: ClientFactory,
    handler: Callable[[ShardClient, Request], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run the requests on the executors, materializing the results so that each is sent once."""
    spark = requests.sparkSession
    ship_package(spark)
    arrow_schema = to_arrow_schema(to_struct_type(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_client = client_factory()
        rows, item_count = [], 0
        for request in (request for batch in batches for request in batch.to_pylist()):
            for row in handler(get_client(request), request):
                rows.append(row)
                item_count += 1 + len(row.get("entries", ()))
                if item_count >= _ITEMS_PER_ARROW_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, item_count = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    repartitioned = requests.repartition(spark.sparkContext.defaultParallelism)
    return materialize(repartitioned.mapInArrow(process_partition, schema))
