"""Read a log from a requested position or a consumer's checkpoint."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.errors import require_no_violations
from shardtide.functions.sequence import (
    checked_sequence_key,
    min_sequence_number,
    sequence_key,
)
from shardtide.functions.times import elapsed_ms, timestamp
from shardtide.operators.ordered import running_max, scan
from shardtide.operators.records import (
    get_shard_tips,
    push_down_key_ranges,
    with_payload_sizes,
)
from shardtide.operators.skew import join_groups, materialize_if_needed
from shardtide.schemas import (
    AFTER_SEQUENCE_NUMBER,
    AT_SEQUENCE_NUMBER,
    CONSUMER_RECORD_KEY,
    CONSUMER_SHARD_KEY,
    LATEST,
    RECORD_KEY,
    SHARD_KEY,
    TRIM_HORIZON,
)

# Sorts before every sequence key. Appending it to a key gives a string between it and the next key.
_KEY_SUCCESSOR_SUFFIX = " "
_MAX_KEY_SENTINEL = ":"


def _to_start_keys(positions: DataFrame) -> DataFrame:
    """Return the seekable positions, with their inclusive lower-bound key as `from_key`."""
    seek_type = F.col("seek_type")
    key = checked_sequence_key()
    from_key = (
        F.when(seek_type == TRIM_HORIZON, _KEY_SUCCESSOR_SUFFIX)
        .when(seek_type == AT_SEQUENCE_NUMBER, key)
        .when(
            seek_type == AFTER_SEQUENCE_NUMBER,
            F.concat(key, F.lit(_KEY_SUCCESSOR_SUFFIX)),
        )
    )
    start_keys = positions.withColumn("from_key", from_key).drop(
        "seek_type", "sequence_number"
    )
    return start_keys.dropna(subset=["from_key", *SHARD_KEY])


def _filter_by_lower_bounds(records: DataFrame, start_keys: DataFrame) -> DataFrame:
    lower_bounds = materialize_if_needed(
        start_keys.groupBy(*SHARD_KEY).agg(F.min("from_key").alias("from_key"))
    )
    records = push_down_key_ranges(
        records, lower_bounds.withColumn("to_key", F.lit(_MAX_KEY_SENTINEL))
    )
    filtered = join_groups(records, lower_bounds, SHARD_KEY).filter(
        sequence_key() >= F.col("from_key")
    )
    return filtered.select(*records.columns)


def seek_from_earliest(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the rows that `seek` would select for any of the positions, including duplicates."""
    return _filter_by_lower_bounds(records, _to_start_keys(positions))


def seek(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the distinct records that each position selects, with the position's other columns.

    A position is a shard, a `seek_type` and a `sequence_number`. `TRIM_HORIZON` selects the whole
    shard, `AT_SEQUENCE_NUMBER` the records at or after that number, and `AFTER_SEQUENCE_NUMBER`
    those strictly after it. The number need not match a record. Malformed positions select no
    records. Neither does `LATEST`, because a table has no rows past its end; see `resolve_latest`.

    Records below a shard's lowest position are filtered out before any shuffle or join fan-out.
    """
    start_keys = materialize_if_needed(_to_start_keys(positions))
    candidates = _filter_by_lower_bounds(records, start_keys).dropDuplicates(RECORD_KEY)
    joined = join_groups(
        candidates.withColumn("seq_key", sequence_key()), start_keys, SHARD_KEY
    )
    return joined.filter(F.col("seq_key") >= F.col("from_key")).drop(
        "seq_key", "from_key"
    )


def to_positions_after(
    df: DataFrame, sequence_col: str, otherwise: str | None = None
) -> DataFrame:
    """Convert rows to positions just after the sequence number in `sequence_col`.

    Where it is null, fall back to the seek type in the column `otherwise`, or to `TRIM_HORIZON`
    if no column is given.
    """
    fallback = F.col(otherwise) if otherwise else F.lit(TRIM_HORIZON)
    seek_type = F.when(
        F.col(sequence_col).isNotNull(), AFTER_SEQUENCE_NUMBER
    ).otherwise(fallback)
    return df.withColumns(
        {"seek_type": seek_type, "sequence_number": F.col(sequence_col)}
    )


def resolve_latest(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Resolve each `LATEST` request to `tip_sequence_number`, its shard's tip as of `requested_ts`.

    Requests and arrivals are unioned into one timeline per shard to avoid comparing each request
    with every record. The tip is null if no records had arrived yet.
    """
    latest_requests = (
        requests.filter(F.col("seek_type") == LATEST)
        .dropna(subset=SHARD_KEY)
        .select("request_id", *SHARD_KEY, F.col("requested_ts").alias("moment"))
    )
    arrivals = records.select(*RECORD_KEY, F.col("arrival_ts").alias("moment")).dropna()
    arrivals = join_groups(
        arrivals, latest_requests.select(*SHARD_KEY).distinct(), SHARD_KEY, "left_semi"
    )
    is_request = F.col("request_id").isNotNull()
    timeline = scan(
        arrivals.distinct().unionByName(latest_requests, allowMissingColumns=True),
        SHARD_KEY,
        ["moment", is_request, "sequence_number"],
        tip=running_max(F.struct(sequence_key(), "sequence_number")),
    )
    return timeline.filter(is_request).select(
        "request_id",
        *SHARD_KEY,
        F.col("tip.sequence_number").alias("tip_sequence_number"),
    )


def find_first_record_since(records: DataFrame, start_time: datetime) -> DataFrame:
    """Return each shard's lowest sequence number that arrived at or after `start_time`.

    The output column is `first_number`.
    """
    return (
        records.filter(F.col("arrival_ts") >= timestamp(start_time))
        .groupBy(*SHARD_KEY)
        .agg(min_sequence_number().alias("first_number"))
    )


def validate_positions(
    positions: DataFrame, listing: DataFrame, records: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the shard's `tip_sequence_number` and a validation result, `verdict`, to each position.

    `verdict` is `unknown_shard`, `malformed`, `beyond_tip` or `ok`. With `strict`, any result
    other than `ok` raises a `DataError`.
    """
    listed_shards = listing.select(*SHARD_KEY, F.lit(True).alias("listed")).distinct()
    seek_type = F.col("seek_type")
    key = checked_sequence_key()
    has_sequence_number = (
        seek_type.isin(AT_SEQUENCE_NUMBER, AFTER_SEQUENCE_NUMBER) & key.isNotNull()
    )
    verdict = (
        F.when(F.col("listed").isNull(), "unknown_shard")
        .when(seek_type.isin(TRIM_HORIZON, LATEST), "ok")
        .when(has_sequence_number & (key <= sequence_key("tip_sequence_number")), "ok")
        .when(has_sequence_number, "beyond_tip")
        .otherwise("malformed")
    )
    validated = (
        positions.join(listed_shards, SHARD_KEY, "left")
        .join(get_shard_tips(records), SHARD_KEY, "left")
        .withColumn("verdict", verdict)
        .drop("listed")
    )
    if strict:
        require_no_violations(
            validated.filter(F.col("verdict") != "ok"), "unusable position"
        )
    return validated


def start_positions(
    shards: DataFrame, subscriptions: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Return the start position of each resolved subscription on each of its stream's `shards`.

    A subscription resumes after its checkpoint, or starts at its initial position if it has none.
    If `shards` has a `consumer` column, each shard is joined to that consumer only.
    """
    join_keys = [
        column for column in ("consumer", "stream_name") if column in shards.columns
    ]
    consumer_shards = shards.join(subscriptions, join_keys).join(
        checkpoints, CONSUMER_SHARD_KEY, "left"
    )
    return to_positions_after(
        consumer_shards, "checkpoint_seq", otherwise="initial_position"
    )


def get_unread_records(
    records: DataFrame, subscriptions: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Return each subscription's unread records, with its options and checkpoint.

    A `LATEST` consumer with no checkpoint for a shard skips its backlog and gets no records.
    """
    shards = records.select(*SHARD_KEY).distinct()
    return seek(records, start_positions(shards, subscriptions, checkpoints))


def count_unread(records: DataFrame, start_positions: DataFrame) -> DataFrame:
    """Add `records_to_read` to the output of `start_positions`."""
    positions = start_positions.select(*CONSUMER_RECORD_KEY, "seek_type")
    counts = (
        seek(records.select(*RECORD_KEY), positions)
        .groupBy(*CONSUMER_SHARD_KEY)
        .agg(F.count("*").alias("records_to_read"))
    )
    return start_positions.join(counts, CONSUMER_SHARD_KEY, "left").fillna(
        0, ["records_to_read"]
    )


def compute_consumer_lag(
    records: DataFrame, subscriptions: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Compute each checkpoint's lag behind its shard's tip, in records, bytes and milliseconds.

    Without a checkpoint the whole shard counts as backlog, regardless of the initial position.
    """
    shards = records.groupBy(*SHARD_KEY).agg(F.max("arrival_ts").alias("newest_ts"))
    consumer_shards = materialize_if_needed(
        start_positions(shards, subscriptions, checkpoints)
    )
    positions = to_positions_after(consumer_shards, "checkpoint_seq").select(
        *CONSUMER_RECORD_KEY, "seek_type"
    )
    backlog = (
        seek(with_payload_sizes(records), positions)
        .groupBy(*CONSUMER_SHARD_KEY)
        .agg(
            F.count("*").alias("lag_records"),
            F.sum("payload_bytes").alias("lag_bytes"),
            F.min("arrival_ts").alias("oldest_waiting_ts"),
        )
    )
    return (
        consumer_shards.join(backlog, CONSUMER_SHARD_KEY, "left")
        .fillna(0, ["lag_records", "lag_bytes"])
        .select(
            *CONSUMER_SHARD_KEY,
            "checkpoint_seq",
            "lag_records",
            "lag_bytes",
            "oldest_waiting_ts",
            elapsed_ms("oldest_waiting_ts", "newest_ts").alias("lag_ms"),
        )
    )
