"""A service that reads its shard listing and responses from tables instead of a client."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.operators.skew import join_groups
from shardtide.schemas import CONSUMER_SHARD_KEY, LATEST, SHARD_KEY, TABLE_SCHEMAS
from shardtide.scratch import materialize
from shardtide.sources.client import FetchOptions, IteratorExpired
from shardtide.sources.service import POSITIONS_SCHEMA, RESPONSES_SCHEMA
from shardtide.sources.tables import to_struct_type


class TableService:
    """A `Service` that joins its `listing` to streams and its `pages` to positions.

    The pages are responses received after reading started, so `LATEST` positions get them too. An
    iterator is the id of the last page read, and a poll returns all later pages.
    """

    options = FetchOptions()

    def __init__(self, pages: DataFrame, listing: DataFrame) -> None:
        self._pages = pages
        self._listing = listing

    def list_shards(self, streams: DataFrame) -> DataFrame:
        shards = self._listing.join(streams, "stream_name", "left_semi").dropDuplicates(
            SHARD_KEY
        )
        return shards.select(*to_struct_type(TABLE_SCHEMAS["shard_listing"]).names)

    def poll(self, positions: DataFrame) -> DataFrame:
        pages = self._pages.dropDuplicates([*SHARD_KEY, "page_id"])
        page_id = F.col("page_id")
        last_read_id = F.col("iterator").try_cast("bigint")
        unread = join_groups(
            pages, positions.to(to_struct_type(POSITIONS_SCHEMA)), SHARD_KEY
        )
        unread = materialize(
            unread.filter(last_read_id.isNull() | (page_id > last_read_id))
        )

        is_success = F.col("fetch_error").isNull()
        has_valid_seq = F.exists(
            "entries", lambda entry: entry["sequence_number"].rlike(r"^[0-9]+\z")
        )
        first_data_pages = unread.groupBy(*CONSUMER_SHARD_KEY).agg(
            F.min(F.when(is_success & has_valid_seq, page_id)).alias("first_filled")
        )
        # Wrap the join key in a struct to make it null-safe, since `consumer` may be null.
        join_key = F.struct(*CONSUMER_SHARD_KEY).alias("reader")
        first_data_pages = first_data_pages.select(join_key, "first_filled")
        responses = join_groups(
            unread.select("*", join_key), first_data_pages, ["reader"]
        ).withColumns(
            {
                "entries": F.coalesce(F.when(is_success, F.col("entries")), F.array()),
                "end_of_shard": is_success & F.col("end_of_shard"),
                "next_iterator": page_id.cast("string"),
                "possible_gap": F.col("fetch_error").eqNullSafe(IteratorExpired.REASON)
                & F.col("seek_type").eqNullSafe(LATEST)
                & (F.col("first_filled").isNull() | (page_id < F.col("first_filled"))),
                "has_more": F.lit(False),
            }
        )
        return materialize(responses.select(*to_struct_type(RESPONSES_SCHEMA).names))
