"""Extract records and per-shard landing positions from raw service responses (pages)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.functions.sequence import (
    MAX_RECORD_DIGITS,
    max_sequence_number,
    is_after,
    is_sequence_number,
    sequence_key,
)
from shardtide.operators.ordered import rank, running_count, scan
from shardtide.operators.skew import join_groups, materialize_if_needed
from shardtide.schemas import RECORD_KEY, SHARD_KEY

# An entry's position as (page_id, index in the page). Deduplication keeps the lowest value.
DEDUP_ORDER = "copy_order"

_PAGE_KEY = [*SHARD_KEY, "page_id"]
_ENTRY_FIELDS = ["sequence_number", "partition_key", "record_data", "arrival_ts"]


def _is_successful_fetch() -> Column:
    return F.col("fetch_error").isNull()


def _has_valid_sequence_number() -> Column:
    return is_sequence_number("sequence_number", MAX_RECORD_DIGITS)


def explode_page_entries(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode successful pages into one row per entry. Supports batch and streaming DataFrames.

    `rejection` is null for a valid record, otherwise `null_entry`, `no_partition_key` or
    `bad_sequence_number`. `extra_columns` lists additional page columns to pass through.
    """
    rejection_reason = (
        F.when(F.col("entry").isNull(), "null_entry")
        .when(F.col("partition_key").isNull(), "no_partition_key")
        .when(~_has_valid_sequence_number(), "bad_sequence_number")
    )
    return (
        pages.filter(_is_successful_fetch())
        .select(
            *extra_columns, *_PAGE_KEY, F.posexplode("entries").alias("place", "entry")
        )
        .select("*", "entry.*")
        .select(
            *extra_columns,
            *SHARD_KEY,
            *_ENTRY_FIELDS,
            F.struct("page_id", "place").alias(DEDUP_ORDER),
            rejection_reason.alias("rejection"),
        )
    )


def get_valid_entries(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid records from `explode_page_entries`, including duplicates."""
    return (
        explode_page_entries(pages, *extra_columns)
        .filter(F.col("rejection").isNull())
        .drop("rejection")
    )


def get_rejected_entries(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct invalid rows from `explode_page_entries`, with their page and index."""
    return (
        explode_page_entries(pages, *extra_columns)
        .filter(F.col("rejection").isNotNull())
        .select(
            *extra_columns, *SHARD_KEY, f"{DEDUP_ORDER}.*", *_ENTRY_FIELDS, "rejection"
        )
        .dropDuplicates([*extra_columns, *_PAGE_KEY, "place"])
    )


def get_failed_pages(pages: DataFrame) -> DataFrame:
    """Return the distinct failed pages with their errors."""
    return (
        pages.filter(~_is_successful_fetch())
        .select(*_PAGE_KEY, "fetch_error")
        .distinct()
    )


def build_failure_report(pages: DataFrame) -> DataFrame:
    """Return failed pages. `is_last` flags a shard's last page, meaning its fetch is incomplete."""
    last_pages = pages.groupBy(*SHARD_KEY).agg(F.max("page_id").alias("last_page_id"))
    failures = get_failed_pages(pages).join(last_pages, SHARD_KEY)
    is_last = F.col("page_id") == F.col("last_page_id")
    return failures.select(*_PAGE_KEY, "fetch_error", is_last.alias("is_last"))


def deduplicate_entries(entries: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate entries by `key_columns`, keeping the first one received."""
    value_columns = [column for column in entries.columns if column not in key_columns]
    return (
        entries.groupBy(*key_columns)
        .agg(F.min_by(F.struct(*value_columns), DEDUP_ORDER).alias("first"))
        .select(*key_columns, "first.*")
    )


def get_fetched_records(pages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return deduplicated records above each shard's `last_sequence_number`, with `fetch_rank`."""
    entries = (
        explode_page_entries(pages)
        .filter(_has_valid_sequence_number())
        .drop("rejection")
    )
    new_entries = (
        join_groups(
            entries,
            positions.select(*SHARD_KEY, "last_sequence_number"),
            SHARD_KEY,
            "left",
        )
        .filter(is_after("sequence_number", "last_sequence_number"))
        .drop("last_sequence_number")
    )
    order_by = [sequence_key(), "sequence_number"]
    return rank(
        deduplicate_entries(new_entries, RECORD_KEY), SHARD_KEY, order_by, "fetch_rank"
    )


def get_new_records(
    pages: DataFrame, landed_records: DataFrame, used_positions: DataFrame
) -> DataFrame:
    """Return the valid records in `pages` not yet in `landed_records`, with their source `page_id`.

    `fetch_pos` is assigned in the order received, after the shard's maximum in `used_positions`.
    """
    incoming = materialize_if_needed(
        deduplicate_entries(get_valid_entries(pages), RECORD_KEY)
    )
    # The log is much larger than one run, so semi-join it against the run rather than the reverse.
    existing_keys = (
        landed_records.select(*RECORD_KEY)
        .join(incoming, RECORD_KEY, "left_semi")
        .distinct()
    )
    new_records = rank(
        incoming.join(existing_keys, RECORD_KEY, "left_anti"),
        SHARD_KEY,
        [DEDUP_ORDER],
        "received",
    )
    last_positions = used_positions.groupBy(*SHARD_KEY).agg(
        F.max("fetch_pos").alias("last_pos")
    )
    return join_groups(new_records, last_positions, SHARD_KEY, "left").select(
        *RECORD_KEY,
        "partition_key",
        "record_data",
        (F.coalesce("last_pos", F.lit(0)) + F.col("received")).alias("fetch_pos"),
        "arrival_ts",
        f"{DEDUP_ORDER}.page_id",
    )


def get_landing_positions(fetch_status: DataFrame) -> DataFrame:
    """Return each shard's highest landed sequence number, end-of-shard flag and last run error."""
    return fetch_status.groupBy(*SHARD_KEY).agg(
        max_sequence_number("last_sequence_number").alias("last_sequence_number"),
        F.bool_or("end_of_shard").alias("end_of_shard"),
        F.max_by("fetch_error", "run_id").alias("fetch_error"),
    )


def advance_positions(fetch_status: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the landing positions after a new run, with its `pages` and `failed_pages` counts.

    Positions never decrease, and failed pages do not advance them.
    """
    previous_status = fetch_status.withColumn(
        "recency", F.array(F.lit(0), "run_id")
    ).drop("run_id")
    page_status = pages.dropDuplicates(_PAGE_KEY).select(
        *_PAGE_KEY,
        (_is_successful_fetch() & F.col("end_of_shard")).alias("end_of_shard"),
        "fetch_error",
        F.array(F.lit(1), "page_id").alias("recency"),
    )
    sequence_numbers = get_valid_entries(pages).select(
        *SHARD_KEY, F.col("sequence_number").alias("last_sequence_number")
    )
    return (
        previous_status.unionByName(page_status, allowMissingColumns=True)
        .unionByName(sequence_numbers, allowMissingColumns=True)
        .groupBy(*SHARD_KEY)
        .agg(
            max_sequence_number("last_sequence_number").alias("last_sequence_number"),
            F.bool_or("end_of_shard").alias("end_of_shard"),
            F.max_by("fetch_error", "recency").alias("fetch_error"),
            F.count("page_id").alias("pages"),
            F.count_if(F.col("page_id").isNotNull() & ~_is_successful_fetch()).alias(
                "failed_pages"
            ),
        )
    )


def find_error_streaks(fetch_status: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed runs per shard, with its recovery run, if any."""
    runs = fetch_status.select(*SHARD_KEY, "run_id", "fetch_error").distinct()
    failed_run_id = F.when(~_is_successful_fetch(), F.col("run_id"))
    # Gaps and islands: a streak and its recovery run share the same count of prior successful runs.
    prior_successes = F.col("good_runs") - _is_successful_fetch().cast("int")
    return (
        scan(
            runs, SHARD_KEY, ["run_id"], good_runs=running_count(_is_successful_fetch())
        )
        .groupBy(*SHARD_KEY, prior_successes.alias("streak"))
        .agg(
            F.min(failed_run_id).alias("first_run_id"),
            F.max(failed_run_id).alias("last_run_id"),
            F.count(failed_run_id).alias("failed_runs"),
            F.max_by("fetch_error", failed_run_id).alias("last_error"),
            F.max(F.when(_is_successful_fetch(), F.col("run_id"))).alias(
                "recovered_run_id"
            ),
        )
        .filter(F.col("failed_runs") > 0)
        .drop("streak")
    )
