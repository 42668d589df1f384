"""Shard lineage across splits and merges.

A shard with one parent came from a split, and one with two parents from a merge. Expired parents
are still referenced by their children but are no longer listed. Lineages can be deep, so the
traversals here use path doubling instead of following one edge per iteration.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.errors import DataError
from shardtide.functions.columns import is_true
from shardtide.functions.identifiers import shard_sort_key
from shardtide.functions.sequence import sequence_key
from shardtide.operators.ordered import rank, running_count, scan
from shardtide.operators.records import distinct_records
from shardtide.operators.shards import get_listed_shards
from shardtide.operators.skew import join_groups, join_skewed, with_group_totals
from shardtide.schemas import CONSUMER_SHARD_KEY, SHARD_KEY, SUBSCRIPTION_KEY
from shardtide.scratch import materialize

WAITING = "waiting"

_ANCESTOR_KEY = ["stream_name", "ancestor_shard_id"]


def _get_parent_edges(listing: DataFrame) -> DataFrame:
    """Return one row per shard and parent, as a path of `distance` 1 to `ancestor_shard_id`."""
    parent_ids = F.array_compact(F.array("parent_shard_id", "adjacent_parent_shard_id"))
    return listing.select(
        *SHARD_KEY,
        F.explode(parent_ids).alias("ancestor_shard_id"),
        F.lit(1).alias("distance"),
    ).distinct()


def _as_ancestors(shards: DataFrame) -> DataFrame:
    return shards.withColumnRenamed("shard_id", "ancestor_shard_id")


def get_shard_children(listing: DataFrame) -> DataFrame:
    """Return each listed shard with its children in `splits_into` and `merges_into`.

    A merge is included only if both of its parents are listed.
    """
    shards = get_listed_shards(listing)
    parent_cols = ["parent_shard_id", "adjacent_parent_shard_id"]
    children = listing.dropDuplicates(SHARD_KEY).filter(
        F.col("parent_shard_id").isNotNull()
    )
    child = F.struct(shard_sort_key(), "shard_id").alias("child")

    splits = (
        children.filter(F.col("adjacent_parent_shard_id").isNull())
        .select("stream_name", F.col("parent_shard_id").alias("shard_id"), child)
        .groupBy(*SHARD_KEY)
        .agg(F.sort_array(F.collect_list("child"))["shard_id"].alias("splits_into"))
    )
    for parent_col in parent_cols:
        listed_parents = shards.withColumnRenamed("shard_id", parent_col)
        children = children.join(
            listed_parents, ["stream_name", parent_col], "left_semi"
        )
    merges = (
        children.select(
            "stream_name", F.explode(F.array(*parent_cols)).alias("shard_id"), child
        )
        .groupBy(*SHARD_KEY)
        .agg(F.min("child")["shard_id"].alias("merges_into"))
    )
    return (
        shards.join(splits, SHARD_KEY, "left")
        .join(merges, SHARD_KEY, "left")
        .withColumn(
            "splits_into", F.coalesce("splits_into", F.array().cast("array<string>"))
        )
    )


def _expand_paths_by_doubling(
    edges: DataFrame, prune: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Extend ancestor paths by path doubling until none can be extended.

    Each iteration joins the paths whose length equals the current search depth to the known paths
    from their endpoints, doubling the depth. `prune` receives all paths and the new depth, and
    returns the paths to keep.
    """
    paths, depth = materialize(edges), 1
    edge_count = paths.count()
    while not (frontier := paths.filter(F.col("distance") == depth)).isEmpty():
        if depth > edge_count:
            raise DataError("the parent links of the shard listing form a cycle")
        ancestor_paths = paths.toDF(*_ANCESTOR_KEY, "end_shard_id", "further")
        extended_paths = frontier.join(ancestor_paths, _ANCESTOR_KEY).select(
            *SHARD_KEY, "end_shard_id", F.col("distance") + F.col("further")
        )
        depth *= 2
        paths = materialize(
            prune(paths.union(extended_paths), depth).select(*paths.columns)
        )
    return paths


def _find_all_ancestors(edges: DataFrame) -> DataFrame:
    def keep_shortest_paths(paths: DataFrame, depth: int) -> DataFrame:
        return paths.groupBy(*SHARD_KEY, "ancestor_shard_id").agg(
            F.min("distance").alias("distance")
        )

    return _expand_paths_by_doubling(edges, keep_shortest_paths)


def get_shard_ancestors(listing: DataFrame) -> DataFrame:
    """Return one row per shard and ancestor, with the minimum `distance` and `ancestor_listed`."""
    listed_shards = _as_ancestors(get_listed_shards(listing)).withColumn(
        "ancestor_listed", F.lit(True)
    )
    return (
        join_groups(
            _find_all_ancestors(_get_parent_edges(listing)),
            listed_shards,
            _ANCESTOR_KEY,
            "left",
        )
        .select(*SHARD_KEY, "ancestor_shard_id", "distance", "ancestor_listed")
        .fillna(False)
    )


def compute_shard_generations(listing: DataFrame) -> DataFrame:
    """Return each non-root shard's `generation` and `root`, based on its longest ancestor path.

    Only frontier paths and each shard's longest completed path are kept, so a chain of n shards
    needs about n rows, compared with n * n / 2 for the full transitive closure.
    """
    return _find_longest_paths(_get_parent_edges(listing))


def _find_longest_paths(edges: DataFrame) -> DataFrame:
    longest_path = F.max(F.struct("distance", "ancestor_shard_id")).alias("path")

    def keep_frontier_and_longest(paths: DataFrame, depth: int) -> DataFrame:
        frontier_end = F.when(F.col("distance") == depth, F.col("ancestor_shard_id"))
        return (
            paths.groupBy(*SHARD_KEY, frontier_end)
            .agg(longest_path)
            .select(*SHARD_KEY, "path.*")
        )

    return (
        _expand_paths_by_doubling(edges, keep_frontier_and_longest)
        .groupBy(*SHARD_KEY)
        .agg(longest_path)
        .select(*SHARD_KEY, "path.*")
        .toDF(*SHARD_KEY, "generation", "root")
    )


def _count_ancestors(
    shards: DataFrame, listing: DataFrame, scope: list[str], condition: Column
) -> DataFrame:
    """Add `waiting_for`: the count of distinct ancestors in `shards` that match `condition`.

    Ancestors are counted separately per `scope`. A *chain* is an unbranched path of shards,
    identified by its first shard. Within a chain, a running count is enough. An ancestor in
    another chain implies that its whole chain is ancestral, so the transitive closure is computed
    over chains rather than shards.
    """
    edges = materialize(_get_parent_edges(listing))

    def find_degree_one_nodes(node_key: list[str]) -> DataFrame:
        return edges.groupBy(*node_key).count().filter(F.col("count") == 1)

    chain_edges = edges.join(
        find_degree_one_nodes(_ANCESTOR_KEY), _ANCESTOR_KEY, "left_semi"
    )
    chain_edges = chain_edges.join(
        find_degree_one_nodes(SHARD_KEY), SHARD_KEY, "left_semi"
    ).select(*edges.columns)
    chains = materialize(_find_longest_paths(chain_edges))

    def assign_chains(df: DataFrame, shard_col: str) -> DataFrame:
        join_keys = ["stream_name", shard_col]
        joined = df.join(chains.toDF(*join_keys, "place", "chain"), join_keys, "left")
        return joined.fillna(0, ["place"]).withColumn(
            "chain", F.coalesce("chain", shard_col)
        )

    branch_edges = assign_chains(
        edges.join(chains, SHARD_KEY, "left_anti"), "ancestor_shard_id"
    )
    chain_ancestors = _find_all_ancestors(
        branch_edges.select(*SHARD_KEY, "chain", "distance").toDF(*edges.columns)
    )
    chain_shards = materialize(assign_chains(shards, "shard_id"))
    chain_counts = (
        chain_shards.filter(condition)
        .groupBy(*scope, F.col("chain").alias("ancestor_shard_id"))
        .count()
    )
    inherited_counts = (
        join_skewed(chain_ancestors, chain_counts, _ANCESTOR_KEY)
        .groupBy(*scope, F.col("shard_id").alias("chain"))
        .agg(F.sum("count").alias("inherited"))
    )
    running_counts = scan(
        chain_shards, [*scope, "chain"], ["place"], so_far=running_count(condition)
    )
    ancestor_count = (
        F.col("so_far") - condition.cast("int") + F.coalesce("inherited", F.lit(0))
    )
    return join_skewed(
        running_counts, inherited_counts, [*scope, "chain"], "left"
    ).select(*shards.columns, ancestor_count.alias("waiting_for"))


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (`stream_name`, `high`, `low`) until each connected component is a star.

    In the result, every node except its component's minimum appears once as `high`, with that
    minimum as `low`. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014).
    """
    node_key = ["stream_name", "node"]
    while True:
        edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
        directed_edges = edges.toDF(*node_key, "other")
        symmetric_edges = directed_edges.union(
            edges.select("stream_name", "low", "high")
        )
        unconverged_nodes = (
            symmetric_edges.groupBy(*node_key)
            .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
            .filter((F.col("least") < F.col("node")) & (F.col("degree") > 1))
        )
        if unconverged_nodes.isEmpty():
            return edges
        large_star = (
            with_group_totals(symmetric_edges, node_key, least=F.min("other"))
            .filter(F.col("other") > F.col("node"))
            .select("stream_name", "other", F.least("node", "least"))
            .toDF(*node_key, "other")
        )
        edges = (
            with_group_totals(large_star, node_key, least=F.min("other"))
            .select("stream_name", F.explode(F.array("node", "other")), "least")
            .toDF(*edges.columns)
        )


def compute_shard_families(listing: DataFrame) -> DataFrame:
    """Return every listed or referenced shard with its `generation`, family and `is_leaf` flag.

    A family is a connected component of the lineage graph, identified by its minimum shard id.
    Each shard belongs to its root's family, so components are computed only over the roots that
    merges connect.
    """
    edges = _get_parent_edges(listing)
    parents = edges.select(*_ANCESTOR_KEY, F.lit(False))
    shards = materialize(
        listing.select(*SHARD_KEY, F.lit(True).alias("is_leaf"))
        .union(parents)
        .groupBy(*SHARD_KEY)
        .agg(F.bool_and("is_leaf").alias("is_leaf"))
        .join(compute_shard_generations(listing), SHARD_KEY, "left")
        .fillna(0, ["generation"])
        .withColumn("root", F.coalesce("root", "shard_id"))
    )
    roots = shards.select(*SHARD_KEY, "root")
    root_components = _find_connected_components(
        edges.join(roots, SHARD_KEY)
        .join(roots.toDF(*_ANCESTOR_KEY, "parent_root"), _ANCESTOR_KEY)
        .select(
            "stream_name",
            F.greatest("root", "parent_root").alias("high"),
            F.least("root", "parent_root").alias("low"),
        )
    ).toDF("stream_name", "root", "family")
    members = shards.join(root_components, ["stream_name", "root"], "left").withColumn(
        "family", F.coalesce("family", "root")
    )
    return with_group_totals(
        members,
        ["stream_name", "family"],
        family_id=F.min("shard_id"),
        family_size=F.count("*"),
    ).select(*SHARD_KEY, "generation", "family_id", "family_size", "is_leaf")


def flag_readable_shards(
    subscriptions: DataFrame, listing: DataFrame, drain_status: DataFrame
) -> DataFrame:
    """Flag the listed shards each subscription can read when ancestors must be drained first.

    `drain_status` is the output of `flag_drained_shards`. `waiting_for` counts the listed
    ancestors that are not drained, and `state` is `drained`, `ready` or `waiting`.
    """
    consumer_shards = (
        get_listed_shards(listing)
        .join(subscriptions.select(*SUBSCRIPTION_KEY), "stream_name")
        .join(
            drain_status.select(*CONSUMER_SHARD_KEY, "drained"),
            CONSUMER_SHARD_KEY,
            "left",
        )
        .fillna(False)
    )
    state = (
        F.when(F.col("drained"), "drained")
        .when(F.col("waiting_for") == 0, "ready")
        .otherwise(WAITING)
    )
    ancestor_counts = _count_ancestors(
        consumer_shards, listing, SUBSCRIPTION_KEY, ~F.col("drained")
    )
    return ancestor_counts.select(
        *CONSUMER_SHARD_KEY, state.alias("state"), "waiting_for"
    )


def compute_shard_states(
    listing: DataFrame, records: DataFrame, fetch_status: DataFrame
) -> DataFrame:
    """Return the read `state` and `generation` of every shard in `listing` or `records`.

    `state` is `waiting` while an ancestor can still receive records. Otherwise it is `drained` for
    a shard that has ended or expired, and `open` for the rest.
    """
    ended_shards = fetch_status.filter("end_of_shard").select(
        *SHARD_KEY, "end_of_shard"
    )
    shards = (
        listing.select(*SHARD_KEY, F.lit(True).alias("listed"))
        .union(records.select(*SHARD_KEY, F.lit(False)))
        .unionByName(ended_shards, allowMissingColumns=True)
        .groupBy(*SHARD_KEY)
        .agg(
            F.bool_or("listed").alias("listed"),
            F.bool_or("end_of_shard").alias("ended"),
        )
        .dropna(subset="listed")
    )
    is_open = F.col("listed") & ~is_true(F.col("ended"))
    state = (
        F.when(F.col("waiting_for") > 0, WAITING)
        .when(is_open, "open")
        .otherwise("drained")
    )
    return (
        _count_ancestors(shards, listing, ["stream_name"], is_open)
        .join(compute_shard_generations(listing), SHARD_KEY, "left")
        .fillna(0, ["generation"])
        .select(*SHARD_KEY, state.alias("state"), "generation")
    )


def rank_parent_first(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Deduplicate records and add their shard's `generation` and their `key_rank`.

    The rank restores each partition key's order across reshards: earlier generations first.
    """
    generations = compute_shard_generations(listing).drop("root")
    with_generation = join_groups(
        distinct_records(records), generations, SHARD_KEY, "left"
    )
    return rank(
        with_generation.fillna(0, ["generation"]),
        ["partition_key", "stream_name"],
        ["generation", "shard_id", sequence_key()],
        "key_rank",
    )
