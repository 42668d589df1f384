"""Whitespace-insensitive exact deduplication, using only built-in Spark functions.

Duplicates are aggregated in three stages: per task, per salt (a subset of the tasks), and across
all salts. Every stage groups by the full content as well as its digest. However many duplicates a
text has, the second stage receives one row per task and the third one row per salt.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardtide.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITE_SPACE,
    restore_original_id,
    filter_documents_by_key,
    key_columns,
    text_or_empty,
)
from shardtide.options import require_at_least
from shardtide.scratch import materialize

Digest = Callable[[Column], Column]


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = 256, digest: Digest = _sha256
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps its longest original text, with ties broken by smallest id. Null, empty and
    blank texts form one group. `digest` only routes rows, so hash collisions never merge groups.

    Null ids sort last. Duplicate rows are all counted and get the same result. Texts of any length
    and empty inputs are supported. Other columns are ignored.

    Returns:
        One row per input row, with `doc_id`, `keep_id` (the id of the group's kept document),
        `group_size` in rows, the `kept` flag and the content `digest`.
    """
    hashed_docs = _normalise_and_hash(docs, digest)
    groups = _aggregate_duplicate_groups(hashed_docs, salts)
    non_colliding_groups = groups.filter(F.col("content").isNull()).drop("content")
    members = hashed_docs.drop("content").join(non_colliding_groups, "digest", "left")

    # The full content only needs to be shuffled again to resolve digest collisions.
    colliding_groups = groups.filter(F.col("content").isNotNull())
    if not colliding_groups.isEmpty():
        colliding_members = hashed_docs.join(
            colliding_groups, ["digest", "content"]
        ).drop("content")
        members = members.filter(F.col("winner").isNotNull()).unionByName(
            colliding_members
        )
    return members.select(
        restore_original_id(F.col("id")).alias("doc_id"),
        restore_original_id(F.col("winner.id")).alias("keep_id"),
        "group_size",
        (F.struct(*DOC_KEY_COLUMNS) == F.col("winner")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = 256) -> DataFrame:
    """Return the kept row of each `find_exact_duplicates` group, with all input columns."""
    return filter_documents_by_key(
        docs,
        _aggregate_duplicate_groups(_normalise_and_hash(docs, _sha256), salts).select(
            "winner.*"
        ),
    )


def _normalise_and_hash(docs: DataFrame, digest: Digest) -> DataFrame:
    content = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITE_SPACE, text_or_empty()
    )
    return docs.select(
        *key_columns(),
        F.length(text_or_empty()).alias("length"),
        content.alias("content")
    ).withColumn("digest", digest(F.col("content")))


def _aggregate_duplicate_groups(hashed_docs: DataFrame, salts: int) -> DataFrame:
    """Return each group's `digest`, `winner` and `group_size`, plus `content` on digest collisions."""
    require_at_least("salts", salts, 1)
    sort_key = F.struct((-F.col("length")).alias("shortness"), *DOC_KEY_COLUMNS)
    # The salt is constant within a task, so partial aggregation emits one row per distinct content.
    salted_groups = (
        hashed_docs.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("copies"))
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"))
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    return materialize(
        groups.select(
            "digest",
            F.when(has_collision, F.col("content")).alias("content"),
            F.col("best").dropFields("shortness").alias("winner"),
            "group_size",
        )
    )
