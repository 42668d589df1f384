"""Operators on the landed log. Rows with the same record key are duplicates."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.errors import require_no_violations
from shardtide.functions.payloads import payload_bytes, payload_text
from shardtide.functions.sequence import (
    max_sequence_number,
    min_sequence_number,
    sequence_key,
)
from shardtide.operators.ordered import previous, rank_distinct, scan
from shardtide.operators.skew import (
    materialize_if_needed,
    estimate_task_count,
    with_group_totals,
)
from shardtide.options import MAX_RECORDS, require_at_least
from shardtide.schemas import RECORD_KEY, SEQ_KEY, SHARD_KEY

_MAX_PUSHED_RANGES = 64
# Number of hash buckets for lookup keys, which bounds the broadcast size in `join_records`.
_LOOKUP_SLOTS = 2**20


def distinct_records(records: DataFrame) -> DataFrame:
    """Deduplicate rows by record key."""
    return records.dropDuplicates(RECORD_KEY)


def with_payload_sizes(records: DataFrame) -> DataFrame:
    """Replace each payload with its length, `payload_bytes`, to reduce shuffle size."""
    return records.withColumn("payload_bytes", payload_bytes()).drop("record_data")


def join_records(df: DataFrame, records: DataFrame, how: str = "inner") -> DataFrame:
    """Join `df` to the deduplicated records on the record key.

    The log is prefiltered to the hash buckets of the keys in `df`, so a small lookup shuffles few
    unrelated payloads. A large lookup retains most of the log, so the partition count is based on
    the full input size.
    """
    df = materialize_if_needed(df)
    num_partitions = estimate_task_count(records, df)
    bucket = F.pmod(F.xxhash64(*RECORD_KEY), F.lit(_LOOKUP_SLOTS))
    lookup_buckets = df.select(bucket.alias("_slot")).distinct()
    candidates = records.join(
        F.broadcast(lookup_buckets), bucket == F.col("_slot"), "left_semi"
    )
    deduplicated = distinct_records(candidates.repartition(num_partitions, *RECORD_KEY))
    return df.repartition(num_partitions, *RECORD_KEY).join(
        deduplicated, RECORD_KEY, how
    )


def sort_by_sequence_key(records: DataFrame) -> DataFrame:
    """Add `seq_key` and sort within partitions so that `push_down_key_ranges` can skip data."""
    return records.withColumn(SEQ_KEY, sequence_key()).sortWithinPartitions(
        *SHARD_KEY, SEQ_KEY
    )


def push_down_key_ranges(records: DataFrame, key_ranges: DataFrame) -> DataFrame:
    """Push per-shard key ranges, `from_key` to `to_key`, down to the Parquet scan.

    Joins are not pushed down, so each stream's ranges are widened to literal bounds. The result is
    a superset of the requested ranges. A table without a stored `seq_key` is returned unfiltered.
    """
    if SEQ_KEY not in records.columns:
        return records
    stream, shard, key = map(F.col, [*SHARD_KEY, SEQ_KEY])
    bounds = key_ranges.groupBy(
        F.pmod(F.xxhash64(stream), F.lit(_MAX_PUSHED_RANGES))
    ).agg(
        F.array(F.min(stream), F.max(stream)).alias("streams"),
        F.array(F.min(shard), F.max(shard)).alias("shards"),
        F.array(F.min("from_key"), F.max("to_key")).alias("keys"),
    )
    predicates = (
        stream.between(*streams)
        & shard.between(*shards)
        & (key.isNull() | key.between(*keys))
        for _, streams, shards, keys in bounds.collect()
    )
    return records.filter(reduce(or_, predicates, F.lit(False))).drop(SEQ_KEY)


def summarize_shards(records: DataFrame) -> DataFrame:
    """Return row and distinct record counts, bytes, and sequence and arrival ranges per shard."""
    return (
        records.groupBy(*RECORD_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.first(payload_bytes()).alias("payload_bytes"),
            F.first("arrival_ts").alias("arrival_ts"),
        )
        .groupBy(*SHARD_KEY)
        .agg(
            F.sum("copies").alias("landed_rows"),
            F.count("*").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
            min_sequence_number().alias("first_sequence_number"),
            max_sequence_number().alias("last_sequence_number"),
            F.min("arrival_ts").alias("first_arrival_ts"),
            F.max("arrival_ts").alias("last_arrival_ts"),
        )
    )


def get_shard_tips(records: DataFrame) -> DataFrame:
    """Return the highest sequence number of each shard as `tip_sequence_number`."""
    return records.groupBy(*SHARD_KEY).agg(
        max_sequence_number().alias("tip_sequence_number")
    )


def build_text_report(records: DataFrame) -> DataFrame:
    """Count null, empty, invalid UTF-8 and valid text payloads per shard."""
    size = F.col("size")
    characters = F.col("characters")
    payload_lengths = records.select(
        *RECORD_KEY,
        F.octet_length("record_data").alias("size"),
        F.length(payload_text()).alias("characters"),
    )
    return (
        distinct_records(payload_lengths)
        .groupBy(*SHARD_KEY)
        .agg(
            F.count_if(size.isNull()).alias("null_payloads"),
            F.count_if(size == 0).alias("empty_payloads"),
            F.count_if((size > 0) & characters.isNull()).alias("invalid_payloads"),
            F.count_if(characters > 0).alias("text_payloads"),
            F.coalesce(F.sum(characters), F.lit(0)).alias("text_characters"),
        )
    )


def order_records(records: DataFrame, page_size: int = MAX_RECORDS) -> DataFrame:
    """Deduplicate records and add a 1-based `record_rank` and 0-based `page_no` per shard.

    Within each output partition, each shard's records are in sequence order.
    """
    require_at_least("page_size", page_size, 1)
    ranked = rank_distinct(records, SHARD_KEY, sequence_key(), "record_rank")
    return ranked.withColumn("page_no", F.expr(f"(record_rank - 1) div {page_size}"))


def find_order_violations(records: DataFrame, strict: bool = False) -> DataFrame:
    """Find records with a lower sequence number than the shard's previously fetched record.

    If `strict` is set, raise `DataError` on any violation.
    """
    fetched = distinct_records(records.select(*RECORD_KEY, "fetch_pos"))
    previous_record = previous(F.struct("sequence_number", "fetch_pos"))
    violations = (
        scan(fetched, SHARD_KEY, ["fetch_pos", sequence_key()], before=previous_record)
        .filter(sequence_key() < sequence_key("before.sequence_number"))
        .select(
            *RECORD_KEY,
            "fetch_pos",
            F.col("before.sequence_number").alias("previous_sequence_number"),
            F.col("before.fetch_pos").alias("previous_fetch_pos"),
        )
    )
    if strict:
        require_no_violations(violations, "record fetched out of order")
    return violations


def compute_key_skew(records: DataFrame) -> DataFrame:
    """Compute each shard's share of its stream's records and its most frequent partition key."""
    per_key = (
        distinct_records(records)
        .groupBy(*SHARD_KEY, "partition_key")
        .agg(F.count("*").alias("key_records"))
    )
    count_desc_order = F.struct(-F.col("key_records"), "partition_key")
    per_shard = per_key.groupBy(*SHARD_KEY).agg(
        F.sum("key_records").alias("records"),
        F.count("*").alias("distinct_keys"),
        F.min_by("partition_key", count_desc_order).alias("top_key"),
        F.max("key_records").alias("top_key_records"),
    )
    return (
        with_group_totals(per_shard, ["stream_name"], stream_records=F.sum("records"))
        .withColumn("stream_share", F.col("records") / F.col("stream_records"))
        .drop("stream_records")
    )
