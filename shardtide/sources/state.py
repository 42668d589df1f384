"""Consumer state stored in a shared directory: checkpoints, shard lists and resolved tips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.functions.columns import empty_as_null, is_true
from shardtide.functions.times import utc_now
from shardtide.operators.checkpoints import get_changed_checkpoints
from shardtide.operators.positions import resolve_latest
from shardtide.operators.shards import get_listed_shards
from shardtide.schemas import CONSUMER_SHARD_KEY, SUBSCRIPTION_KEY, TABLE_SCHEMAS
from shardtide.sources.journal import BATCH, DELETED, UpsertTable

_TIPS_SCHEMA = (
    "request_id bigint, stream_name string, shard_id string, tip_sequence_number string"
)


class CheckpointStore:
    """An append-only store of checkpoint commits for all consumers.

    A missing directory means that there are no checkpoints. An unreadable file is an error, because
    treating it as no checkpoint would make a consumer silently skip or reprocess data.

    Consumers call `advance`. A checkpoint set with `commit` is a *reset*, from which the consumer
    must restart.
    """

    def __init__(self, spark: SparkSession, state: str) -> None:
        self._table = UpsertTable(
            spark,
            f"{state}/checkpoints",
            f"{TABLE_SCHEMAS['checkpoint_commits']}, is_reset boolean",
            CONSUMER_SHARD_KEY,
            version="commit_id",
        )

    def start_from(self, commits: DataFrame) -> "CheckpointStore":
        """Seed a new store with existing commits. No-op if the store is already in use."""
        if self._table.is_new():
            max_commit_id = commits.agg(F.max("commit_id")).first()[0]
            if max_commit_id is not None:
                self._table.write(commits, max_commit_id)
        return self

    def history(self) -> DataFrame:
        """Return all commits."""
        return self._table.history().drop(BATCH, DELETED, "is_reset")

    def latest(self) -> DataFrame:
        """Return the latest commit for each consumer and shard."""
        latest = self._table.current().drop("is_reset")
        return latest.withColumn("checkpoint_seq", empty_as_null("checkpoint_seq"))

    def checkpoints(self) -> DataFrame:
        """Return the current checkpoint for each consumer and shard that has a commit."""
        return _select_checkpoints(self._table.current())

    def in_force(self) -> tuple[int | None, DataFrame]:
        """Return the last commit id and the checkpoints as of it, with `commit_id` and `is_reset`."""
        commit_id = self._table.last_number()
        return commit_id, _select_checkpoints(
            self._table.as_of(commit_id), "commit_id", "is_reset"
        )

    @staticmethod
    def is_reset_after(commit_id: int | None) -> Column:
        """Return a predicate matching `in_force` rows that were reset after `commit_id`."""
        is_later = F.lit(True) if commit_id is None else F.col("commit_id") > commit_id
        return is_true(F.col("is_reset") & is_later)

    def commit(self, checkpoints: DataFrame) -> int | None:
        """Upsert the changed checkpoints under a single new commit id.

        A lower checkpoint rewinds its shard and a null one clears it. Returns the commit id, or
        None if nothing changed.
        """

        def build_commit(current: DataFrame, commit_id: int) -> DataFrame:
            changed = get_changed_checkpoints(checkpoints, _select_checkpoints(current))
            return _to_commit_rows(changed, commit_id, is_reset=True)

        return self._table.update(build_commit)

    def advance(self, checkpoints: DataFrame, started_at: int | None) -> int | None:
        """Like `commit`, for a consumer that loaded its positions from the commit `started_at`.

        Never rewinds a checkpoint or overwrites one that was reset after that commit.
        """

        def build_commit(current: DataFrame, commit_id: int) -> DataFrame:
            resets = current.filter(self.is_reset_after(started_at))
            changed = get_changed_checkpoints(checkpoints, _select_checkpoints(current))
            allowed = changed.filter("NOT moves_back").join(
                resets, CONSUMER_SHARD_KEY, "left_anti"
            )
            return _to_commit_rows(allowed, commit_id, is_reset=False)

        return self._table.update(build_commit)


def _select_checkpoints(latest: DataFrame, *extra_cols: str) -> DataFrame:
    checkpoint = empty_as_null("checkpoint_seq").alias("checkpoint_seq")
    return latest.select(*CONSUMER_SHARD_KEY, checkpoint, *extra_cols)


def _to_commit_rows(changed: DataFrame, commit_id: int, is_reset: bool) -> DataFrame:
    return changed.select(
        *CONSUMER_SHARD_KEY,
        F.col("new_checkpoint").alias("checkpoint_seq"),
        F.lit(commit_id).alias("commit_id"),
        utc_now().alias("committed_ts"),
        F.lit(is_reset).alias("is_reset"),
    )


class ShardListStore:
    """Stores one shard list per consumer and stream, giving a consumer's workers a consistent view.

    Each update affects only the lists of the given subscriptions, and returns the new table
    version, or None if nothing changed.
    """

    def __init__(self, spark: SparkSession, state: str) -> None:
        self._table = UpsertTable(
            spark,
            f"{state}/shard_lists",
            TABLE_SCHEMAS["pinned_shards"],
            CONSUMER_SHARD_KEY,
        )

    def start_from(self, pinned: DataFrame) -> "ShardListStore":
        """Seed a new store with existing shard lists. No-op if the store is already in use."""
        if self._table.is_new():
            self._table.upsert(pinned.distinct())
        return self

    def lists(self) -> DataFrame:
        """Return one row per consumer and pinned shard."""
        return self._table.current()

    def pin(self, subscriptions: DataFrame, listing: DataFrame) -> int | None:
        """Store the listed shards for subscriptions that have no list yet (first write wins)."""

        def get_missing_lists(current: DataFrame, version: int) -> DataFrame:
            pinned = current.select(*SUBSCRIPTION_KEY).distinct()
            return _get_subscribed_shards(
                subscriptions.join(pinned, SUBSCRIPTION_KEY, "left_anti"), listing
            )

        return self._table.update(get_missing_lists)

    def refresh(self, subscriptions: DataFrame, listing: DataFrame) -> int | None:
        """Replace the subscriptions' lists with the listed shards."""
        return self._replace(
            subscriptions, _get_subscribed_shards(subscriptions, listing)
        )

    def clear(self, subscriptions: DataFrame) -> int | None:
        """Delete the subscriptions' lists, so that the next `pin` stores new ones."""
        return self._replace(subscriptions, self.lists().limit(0))

    def _replace(
        self, subscriptions: DataFrame, target_shards: DataFrame
    ) -> int | None:
        def compute_diff(current: DataFrame, version: int) -> DataFrame:
            existing_shards = current.join(subscriptions, SUBSCRIPTION_KEY, "left_semi")
            return (
                existing_shards.withColumn(DELETED, F.lit(True))
                .unionByName(target_shards.withColumn(DELETED, F.lit(False)))
                .groupBy(*CONSUMER_SHARD_KEY)
                .agg(F.bool_or(DELETED).alias(DELETED), F.count("*").alias("sides"))
                .filter(F.col("sides") == 1)
            )

        return self._table.update(compute_diff)


def _get_subscribed_shards(subscriptions: DataFrame, listing: DataFrame) -> DataFrame:
    return (
        get_listed_shards(listing)
        .join(subscriptions, "stream_name")
        .select(*CONSUMER_SHARD_KEY)
    )


class TipStore:
    """Stores the shard tip for each `LATEST` seek request. A resolved tip never changes."""

    def __init__(self, spark: SparkSession, state: str) -> None:
        self._table = UpsertTable(spark, f"{state}/tips", _TIPS_SCHEMA, ["request_id"])

    def resolve(self, requests: DataFrame, records: DataFrame) -> DataFrame:
        """Return the tips of the `LATEST` requests, resolving and storing any new ones first."""
        self._table.update(
            lambda current, version: resolve_latest(
                requests.join(current, "request_id", "left_anti"), records
            )
        )
        return self._table.current().join(requests, "request_id", "left_semi")
