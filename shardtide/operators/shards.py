"""The shards of a stream: their order, their readers, and what changes when it is resharded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.errors import require_no_violations
from shardtide.functions.identifiers import shard_number, shard_sort_key
from shardtide.functions.sequence import is_after
from shardtide.operators.ordered import rank
from shardtide.operators.positions import start_positions
from shardtide.operators.records import distinct_records, summarize_shards
from shardtide.operators.skew import join_groups, materialize_if_needed
from shardtide.options import require_at_least
from shardtide.schemas import CONSUMER_SHARD_KEY, LATEST, SHARD_KEY, SUBSCRIPTION_KEY


def get_listed_shards(listing: DataFrame) -> DataFrame:
    """The distinct shards of a listing, without their parents."""
    return listing.select(*SHARD_KEY).distinct()


def number_shards(shards: DataFrame) -> DataFrame:
    """Add `ordinal` to distinct shards: their place in the stream by shard number, from 0."""
    return rank(shards, ["stream_name"], [shard_sort_key()], "ordinal").withColumn(
        "ordinal", (F.col("ordinal") - 1).cast("int")
    )


def build_shard_catalog(listing: DataFrame, strict: bool = False) -> DataFrame:
    """One row per listed shard, with its `shard_number` and `ordinal`.

    Ids without a number come last. With `strict`, they raise a `DataError`.
    """
    shards = listing.dropDuplicates(SHARD_KEY).withColumn(
        "shard_number", shard_number()
    )
    if strict:
        require_no_violations(
            shards.filter(F.col("shard_number").isNull()), "shard id without a number"
        )
    return number_shards(shards)


def round_robin_reader(readers: int | Column) -> Column:
    """The reader, from 0, that gets a numbered shard when the shards are dealt out in order."""
    return F.col("ordinal") % readers


def assign_buckets(records: DataFrame, listing: DataFrame, buckets: int) -> DataFrame:
    """Distinct records with the `bucket` of their shard; null if the shard is not listed."""
    require_at_least("buckets", buckets, 1)
    dealt = number_shards(get_listed_shards(listing)).select(
        *SHARD_KEY, round_robin_reader(buckets).alias("bucket")
    )
    return join_groups(distinct_records(records), dealt, SHARD_KEY, "left")


def compute_reader_loads(
    listing: DataFrame, records: DataFrame, task_counts: Sequence[int]
) -> DataFrame:
    """The shards, records and bytes of every reader, idle ones included, for each reader count."""
    for task_count in task_counts:
        require_at_least("task_count", task_count, 1)
    each_count = F.explode(F.lit(list(task_counts))).alias("task_count")
    busy = (
        number_shards(get_listed_shards(listing))
        .join(summarize_shards(records), SHARD_KEY, "left")
        .select(*SHARD_KEY, "ordinal", "records", "payload_bytes", each_count)
        .withColumn("task_index", round_robin_reader(F.col("task_count")))
    )
    every_reader = (
        listing.select("stream_name")
        .distinct()
        .select("stream_name", each_count)
        .withColumn(
            "task_index", F.explode(F.sequence(F.lit(0), F.col("task_count") - 1))
        )
    )
    return (
        busy.unionByName(every_reader, allowMissingColumns=True)
        .groupBy("stream_name", "task_count", "task_index")
        .agg(
            F.count("shard_id").alias("shards"),
            F.sum("records").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
        .fillna(0)
    )


def diff_shard_lists(pinned: DataFrame, listing: DataFrame) -> DataFrame:
    """Compare stored shard lists with the listing: each shard is `added`, `removed` or `kept`."""
    current = get_listed_shards(listing).join(
        pinned.select(*SUBSCRIPTION_KEY).distinct(), "stream_name"
    )
    change = (
        F.when(F.col("pinned").isNull(), "added")
        .when(F.col("listed").isNull(), "removed")
        .otherwise("kept")
    )
    return (
        pinned.distinct()
        .withColumn("pinned", F.lit(True))
        .join(current.withColumn("listed", F.lit(True)), CONSUMER_SHARD_KEY, "full")
        .select(*CONSUMER_SHARD_KEY, change.alias("change"))
    )


def flag_new_shards(shards: DataFrame, pinned: DataFrame) -> DataFrame:
    """Add `is_new` to consumers' shards: whether the consumer's pinned list lacks the shard."""
    known = pinned.select(*CONSUMER_SHARD_KEY, F.lit(False).alias("is_new")).distinct()
    return shards.join(known, CONSUMER_SHARD_KEY, "left").fillna(True, ["is_new"])


def plan_restart(
    subscriptions: DataFrame,
    listing: DataFrame,
    pinned: DataFrame,
    checkpoints: DataFrame,
) -> DataFrame:
    """The `start_positions` on the listed shards, with `task_index` and whether each `is_new`."""
    starts = start_positions(
        number_shards(get_listed_shards(listing)), subscriptions, checkpoints
    )
    return flag_new_shards(starts, pinned).withColumn(
        "task_index", round_robin_reader(F.col("task_count"))
    )


def compute_shard_coverage(
    subscriptions: DataFrame, listing: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Add how many `listed_shards` each subscription has, and how many `checkpointed_shards`."""
    counts = (
        start_positions(get_listed_shards(listing), subscriptions, checkpoints)
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            F.count("*").alias("listed_shards"),
            F.count("checkpoint_seq").alias("checkpointed_shards"),
        )
    )
    return subscriptions.join(counts, SUBSCRIPTION_KEY, "left").fillna(0)


def compute_backlog_at_risk(
    subscriptions: DataFrame,
    listing: DataFrame,
    pinned: DataFrame,
    checkpoints: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """What consumers that have run before would skip by starting a shard at `LATEST`."""
    running = subscriptions.join(
        pinned.select(*SUBSCRIPTION_KEY).distinct(), SUBSCRIPTION_KEY
    )
    starts = start_positions(get_listed_shards(listing), running, checkpoints)
    skipped = materialize_if_needed(
        flag_new_shards(starts.filter(F.col("seek_type") == LATEST), pinned)
    )
    backlog = join_groups(records, get_listed_shards(skipped), SHARD_KEY, "left_semi")
    return (
        skipped.join(summarize_shards(backlog), SHARD_KEY, "left")
        .select(
            *CONSUMER_SHARD_KEY,
            "is_new",
            F.col("records").alias("backlog_records"),
            F.col("payload_bytes").alias("backlog_bytes"),
        )
        .fillna(0)
    )


def flag_drained_shards(
    subscriptions: DataFrame, landed: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Whether each subscription has `drained` each shard: it is closed and consumed to its end.

    `landed` is the result of `landing_positions`.
    """
    last = F.col("last_sequence_number")
    caught_up = last.isNull() | ~is_after(last, "checkpoint_seq")
    return start_positions(landed, subscriptions, checkpoints).select(
        *CONSUMER_SHARD_KEY,
        F.col("end_of_shard").alias("closed"),
        last,
        "checkpoint_seq",
        (F.col("end_of_shard") & caught_up).alias("drained"),
    )
