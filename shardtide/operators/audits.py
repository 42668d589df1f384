"""Audit consumer delivery guarantees: detect data loss, duplicates and unsafe checkpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.functions.columns import empty_as_null
from shardtide.functions.payloads import payload_bytes
from shardtide.functions.sequence import (
    max_sequence_number,
    is_after,
    min_sequence_number,
    sequence_key,
)
from shardtide.functions.times import elapsed_ms
from shardtide.operators.deliveries import (
    ACKED,
    SLICE,
    group_across_epochs,
    is_settled,
    is_kind,
)
from shardtide.operators.ordered import (
    previous,
    running_count,
    running_max,
    scan,
    scan_in_one_task,
)
from shardtide.operators.records import distinct_records
from shardtide.operators.skew import (
    join_groups,
    join_skewed,
    materialize_if_needed,
    estimate_task_count,
)
from shardtide.schemas import (
    CONSUMER_RECORD_KEY,
    CONSUMER_SHARD_KEY,
    DELIVERY_KEY,
    RECORD_KEY,
    SHARD_KEY,
    SHARD_EPOCH_KEY,
)
from shardtide.scratch import materialize

_COMMIT_KEY = [*CONSUMER_SHARD_KEY, "commit_id"]
_BLOCK_KEY = [*CONSUMER_SHARD_KEY, "level", "block"]


def find_lost_records(
    records: DataFrame, checkpoints: DataFrame, status: DataFrame
) -> DataFrame:
    """Return the records at or below a consumer's checkpoint that it has not settled in any epoch.

    `reason` is `left_open` if the record was emitted, otherwise `never_emitted`.
    """
    checkpointed = (
        join_groups(
            records.select(*RECORD_KEY, "partition_key"), checkpoints, SHARD_KEY
        )
        .filter(~is_after("sequence_number", "checkpoint_seq"))
        .select(*CONSUMER_RECORD_KEY, "partition_key")
    )
    delivered = materialize_if_needed(
        status.select(*CONSUMER_RECORD_KEY, is_settled().alias("settled"))
    )
    settled = F.col("settled")
    return (
        checkpointed.unionByName(delivered, allowMissingColumns=True)
        .repartition(estimate_task_count(checkpointed, delivered), *CONSUMER_RECORD_KEY)
        .groupBy("sequence_number", *CONSUMER_SHARD_KEY)
        .agg(
            F.max("partition_key").alias("partition_key"),
            F.bool_or(settled).alias("settled"),
        )
        .filter(F.col("partition_key").isNotNull() & ~settled.eqNullSafe(True))
        .withColumn(
            "reason", F.when(settled.isNull(), "never_emitted").otherwise("left_open")
        )
        .select(*CONSUMER_RECORD_KEY, "partition_key", "reason")
    )


def find_landing_gaps(
    records: DataFrame,
    deliveries: DataFrame,
    fetch_status: DataFrame,
    shard_listing: DataFrame,
) -> DataFrame:
    """Return the ranges of fetched or emitted sequence numbers missing from the landed log.

    Sequence numbers are sparse, so only a fetch or emit proves that a missing record exists.
    `landed_before` and `landed_after` are the gap's neighbours in the log. A gap is `refetchable`
    if its shard is still listed.
    """
    landed = F.col("landed")

    def select_sequence_numbers(df: DataFrame, seq_col: str, alias: str) -> DataFrame:
        return df.select(
            *SHARD_KEY, sequence_key(seq_col).alias("key"), F.col(seq_col).alias(alias)
        )

    emitted = select_sequence_numbers(
        deliveries.filter(is_kind("emit")), "sequence_number", "emitted"
    )
    last_fetched = select_sequence_numbers(
        fetch_status, "last_sequence_number", "fetched"
    ).dropna()
    landed_records = select_sequence_numbers(records, "sequence_number", "landed")
    observed_seq = F.coalesce(F.max("emitted"), F.max("fetched"))
    missing = materialize(
        emitted.unionByName(last_fetched, allowMissingColumns=True)
        .unionByName(landed_records, allowMissingColumns=True)
        .groupBy("key", *SHARD_KEY)
        .agg(observed_seq.alias("missing"), F.max(landed).alias("landed"))
        .filter(landed.isNull())
    )
    affected_shard_records = join_groups(
        landed_records, missing.select(*SHARD_KEY).distinct(), SHARD_KEY, "left_semi"
    )
    timeline = scan(
        missing.unionByName(
            affected_shard_records.distinct(), allowMissingColumns=True
        ),
        SHARD_KEY,
        ["key"],
        landed_so_far=running_count(landed.isNotNull()),
        before=previous(F.struct(landed)),
    )
    # A gap and the landed record that ends it have the same number of landed records before them.
    gaps = (
        timeline.filter(landed.isNull() | F.col("before.landed").isNull())
        .groupBy(
            *SHARD_KEY,
            (F.col("landed_so_far") - landed.isNotNull().cast("int")).alias("gap"),
        )
        .agg(
            min_sequence_number("missing").alias("first_missing"),
            max_sequence_number("missing").alias("last_missing"),
            F.count("missing").alias("missing_records"),
            F.max("before.landed").alias("landed_before"),
            F.max(landed).alias("landed_after"),
        )
        .filter(F.col("missing_records") > 0)
        .drop("gap")
    )
    listed_shards = shard_listing.select(
        *SHARD_KEY, F.lit(True).alias("refetchable")
    ).distinct()
    return join_skewed(gaps, listed_shards, SHARD_KEY, "left").fillna(False)


def find_duplicate_processing(status: DataFrame) -> DataFrame:
    """Return the records that a consumer acked in more than one epoch."""
    return (
        group_across_epochs(status.filter(F.col("status") == ACKED))
        .agg(
            F.count("*").cast("int").alias("times_acked"),
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
            F.min_by("settled_ts", "epoch").alias("first_ack_ts"),
            F.max_by("settled_ts", "epoch").alias("last_ack_ts"),
        )
        .filter(F.col("times_acked") > 1)
        .drop(SLICE)
    )


def find_resent_payloads(records: DataFrame) -> DataFrame:
    """Return the records that duplicate an earlier record's partition key and non-empty payload.

    Producer retries write these under new sequence numbers, so checkpoints cannot filter them out.
    The original is the first to arrive, and `delay_ms` is the time between the two arrivals.
    """
    digest = F.unhex(F.sha2("record_data", 256)).alias("digest")
    digests = materialize_if_needed(
        records.filter(payload_bytes() > 0).select(
            *RECORD_KEY, "partition_key", "arrival_ts", digest
        )
    )
    arrival_order = F.struct(
        F.col("arrival_ts").isNull(),
        "arrival_ts",
        "shard_id",
        sequence_key(),
        "sequence_number",
    )
    dedup_key = ["digest", "stream_name", "partition_key"]
    originals = (
        digests.groupBy(*dedup_key)
        .agg(F.min(arrival_order).alias("original"), F.max(arrival_order).alias("last"))
        .filter(F.col("original") != F.col("last"))
        .drop("last")
    )
    return (
        join_groups(digests, originals, dedup_key)
        .filter(arrival_order != F.col("original"))
        .transform(distinct_records)
        .select(
            *RECORD_KEY,
            "partition_key",
            F.col("original.shard_id").alias("original_shard_id"),
            F.col("original.sequence_number").alias("original_sequence_number"),
            elapsed_ms("original.arrival_ts", "arrival_ts").alias("delay_ms"),
        )
    )


def build_restart_history(status: DataFrame) -> DataFrame:
    """Summarise delivery activity and restart overhead for each shard and epoch.

    `repeated` counts the deliveries already emitted in an earlier epoch. `pause_ms` is the time
    from the previous epoch's last emit or settlement to this epoch's first emit.
    """
    with_previous_epoch = scan_in_one_task(
        status,
        ["sequence_number", *CONSUMER_SHARD_KEY, SLICE],
        ["epoch"],
        last_epoch=previous("epoch"),
    )
    epochs = with_previous_epoch.groupBy(*SHARD_EPOCH_KEY).agg(
        F.min("emitted_ts").alias("started_ts"),
        F.max(F.greatest("emitted_ts", "settled_ts")).alias("ended_ts"),
        F.count("*").alias("emitted"),
        F.count_if(F.col("settled_ts").isNull()).alias("left_open"),
        F.count("last_epoch").alias("repeated"),
    )
    return scan(
        epochs, CONSUMER_SHARD_KEY, ["epoch"], stopped_ts=previous("ended_ts")
    ).select(*epochs.columns, elapsed_ms("stopped_ts", "started_ts").alias("pause_ms"))


def find_key_order_violations(status: DataFrame, records: DataFrame) -> DataFrame:
    """Return the deliveries that were acked after a later record with the same partition key.

    `overtaken_by` is the highest sequence number already acked for that key.
    """
    acked = (
        status.filter(F.col("status") == ACKED)
        .select(
            *DELIVERY_KEY, "settled_pos", (F.col("retries") > 0).alias("was_retried")
        )
        .join(
            distinct_records(records.select(*RECORD_KEY, "partition_key")), RECORD_KEY
        )
    )
    highest_acked = running_max(F.struct(sequence_key(), "sequence_number"))
    return (
        scan(
            acked,
            ["partition_key", *SHARD_EPOCH_KEY],
            ["settled_pos"],
            leader=highest_acked,
        )
        .withColumn("overtaken_by", F.col("leader.sequence_number"))
        .filter(F.col("overtaken_by") != F.col("sequence_number"))
        .select(*DELIVERY_KEY, "partition_key", "overtaken_by", "was_retried")
    )


def _deduplicate_commits(commits: DataFrame) -> DataFrame:
    return commits.dropDuplicates(_COMMIT_KEY).withColumn(
        "checkpoint_seq", empty_as_null("checkpoint_seq")
    )


def find_checkpoint_rewinds(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the commits that moved a checkpoint back (`rewind`) or removed it (`clear`).

    `records_reopened` is the difference between the ranks of the two checkpoints among the
    shard's records, which avoids comparing each commit with every record.
    """
    history = _deduplicate_commits(commits).select(*_COMMIT_KEY, "checkpoint_seq")
    old_seq = F.col("previous_checkpoint")
    new_seq = F.col("checkpoint_seq")
    rewinds = materialize_if_needed(
        scan(
            history,
            CONSUMER_SHARD_KEY,
            ["commit_id"],
            before=previous(F.struct(new_seq)),
        )
        .select(
            *_COMMIT_KEY,
            F.col("before.checkpoint_seq").alias("previous_checkpoint"),
            new_seq,
        )
        .filter(old_seq.isNotNull() & is_after(old_seq, new_seq))
    )
    endpoint_pair = F.array(
        F.struct(sequence_key(old_seq).alias("seq_key"), F.lit(1).alias("sign")),
        F.struct(sequence_key(new_seq).alias("seq_key"), F.lit(-1).alias("sign")),
    )
    endpoints = rewinds.select("*", F.inline(endpoint_pair)).filter(
        F.col("seq_key").isNotNull()
    )
    record_keys = records.select(*SHARD_KEY, sequence_key().alias("seq_key"))
    record_keys = join_groups(
        record_keys, rewinds.select(*SHARD_KEY).distinct(), SHARD_KEY, "left_semi"
    ).distinct()
    is_endpoint = F.col("sign").isNotNull()
    ranked = scan(
        record_keys.unionByName(endpoints, allowMissingColumns=True),
        SHARD_KEY,
        ["seq_key", is_endpoint],
        records_through=running_count(~is_endpoint),
    )
    change_type = F.when(new_seq.isNull(), "clear").otherwise("rewind")
    return (
        ranked.filter(is_endpoint)
        .groupBy(*_COMMIT_KEY, change_type.alias("change"), old_seq, new_seq)
        .agg(F.sum(F.col("sign") * F.col("records_through")).alias("records_reopened"))
    )


def find_unsafe_commits(commits: DataFrame, status: DataFrame) -> DataFrame:
    """Return the commits whose checkpoint covered records that were unsettled at commit time.

    Comparing each commit with each record of its shard would be quadratic. Instead, the shard's
    commits are ranked by time, so each record is unsettled over a range of ranks. That range is
    decomposed into a few aligned blocks of size 1, 2, 4, ... (dyadic intervals), and a commit is
    matched with records only in the one block of each size that contains it.
    """
    commits = _deduplicate_commits(commits).filter(F.col("checkpoint_seq").isNotNull())
    timeline = materialize(_build_commit_timeline(commits, status))
    is_commit = F.col("commit_id").isNotNull()

    record_blocks = timeline.filter(~is_commit).select(
        *CONSUMER_RECORD_KEY,
        F.inline(_aligned_blocks(F.col("place"), F.col("end_place"))),
    )
    blocks = materialize_if_needed(
        record_blocks.groupBy(*_BLOCK_KEY).agg(
            min_sequence_number().alias("lowest_open")
        )
    )
    levels = blocks.select(*CONSUMER_SHARD_KEY, "level").distinct()
    commit_blocks = (
        join_groups(timeline.filter(is_commit), levels, CONSUMER_SHARD_KEY)
        .withColumn("block", _shift_right(F.col("place") - 1, F.col("level")))
        .transform(join_groups, blocks, _BLOCK_KEY)
        .select(*_BLOCK_KEY, "commit_id", "sequence_number", "lowest_open")
    )
    with_open_counts = scan(
        record_blocks.unionByName(commit_blocks, allowMissingColumns=True),
        _BLOCK_KEY,
        [sequence_key(), "commit_id"],
        passed=running_count(~is_commit),
    )
    return (
        with_open_counts.filter(is_commit & (F.col("passed") > 0))
        .groupBy(*_COMMIT_KEY, F.col("sequence_number").alias("checkpoint_seq"))
        .agg(
            F.sum("passed").alias("open_records"),
            min_sequence_number("lowest_open").alias("lowest_open"),
        )
    )


def _build_commit_timeline(commits: DataFrame, status: DataFrame) -> DataFrame:
    """Build a shared timeline of commits and the records they may have checkpointed prematurely.

    For a commit, `sequence_number` is its checkpoint and `place` is its 1-based rank by time.
    A record was unsettled at the commits ranked in the interval (`place`, `end_place`].
    """
    is_commit = F.col("commit_id").isNotNull()
    commit_events = commits.select(
        *_COMMIT_KEY,
        F.col("checkpoint_seq").alias("sequence_number"),
        F.col("committed_ts").alias("start_ts"),
        F.col("committed_ts").alias("end_ts"),
    )
    record_intervals = group_across_epochs(status).agg(
        F.min("emitted_ts").alias("start_ts"), F.min("settled_ts").alias("end_ts")
    )
    # On equal timestamps, records sort before commits because their commit id is null.
    tiebreakers = ["commit_id", "sequence_number"]
    ranked_by_end = scan(
        record_intervals.unionByName(commit_events, allowMissingColumns=True),
        CONSUMER_SHARD_KEY,
        [F.col("end_ts").isNull(), "end_ts", *tiebreakers],
        end_place=running_count(is_commit),
        last_commit_ts=running_max(F.when(is_commit, F.col("end_ts"))),
        highest_committed=running_max(F.when(is_commit, sequence_key())),
    )
    candidates = ranked_by_end.filter(
        (F.col("last_commit_ts") >= F.col("start_ts"))
        & (F.col("highest_committed") >= sequence_key())
    )
    return scan(
        candidates.select(*CONSUMER_RECORD_KEY, "commit_id", "start_ts", "end_place"),
        CONSUMER_SHARD_KEY,
        ["start_ts", *tiebreakers],
        place=running_count(is_commit),
    )


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)


def _aligned_blocks(start: Column, end: Column) -> Column:
    """Return the minimal set of aligned blocks covering the half-open range [`start`, `end`).

    Block b at level l covers [b * 2**l, (b + 1) * 2**l).
    """

    def get_blocks_at_level(level: Column) -> Column:
        start_block = _shift_right(start - 1, level) + 1
        end_block = _shift_right(end, level)

        def get_unpaired_block(boundary: Column, block: Column) -> Column:
            fields = F.struct(level.alias("level"), block.alias("block"))
            return F.when((start_block < end_block) & (boundary % 2 == 1), fields)

        return F.array(
            get_unpaired_block(start_block, start_block),
            get_unpaired_block(end_block, end_block - 1),
        )

    levels = F.sequence(F.lit(0), F.length(F.bin(end - start)) - 1)
    return F.array_compact(F.flatten(F.transform(levels, get_blocks_at_level)))
