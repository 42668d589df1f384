"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step uses an
aggregation and a join instead of collecting adjacency lists, so nodes can have any degree.
Components that have converged to a star are excluded from later iterations, so only the few that
converge slowly are reprocessed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.operators.skew import join_skewed
from shardtide.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node in the two-column edge list `links` with its connected component.

    Self-loops and edges with a null endpoint are ignored.

    Returns:
        `node` and `component`, the smallest reachable node. That root node has no row of its own.
    """
    src, dst = links.columns
    edges_df = links.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges_df = materialize(edges_df.filter(F.col("high") != F.col("low")).distinct())
    converged_dfs = []
    while not (non_star_df := materialize(_find_non_star_nodes(edges_df))).isEmpty():
        large_star_df = materialize(_large_star(edges_df, non_star_df))
        converged_dfs.append(large_star_df.filter("is_settled").drop("is_settled"))
        edges_df = materialize(_small_star(large_star_df.filter(~F.col("is_settled"))))
    if converged_dfs:
        edges_df = materialize(reduce(DataFrame.union, converged_dfs, edges_df))
    return edges_df.toDF("node", "component")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame, non_star_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    An edge is marked `is_settled` if neither its lower endpoint nor any neighbour of that endpoint
    is in `non_star_df`.
    """
    adjacent_df = join_skewed(
        edges_df, non_star_df.select(F.col("node").alias("high")), ["high"]
    )
    candidates_df = non_star_df.toDF("low", "least").union(
        adjacent_df.select("low", "low")
    )
    min_node_df = candidates_df.groupBy("low").agg(F.min("least").alias("least"))
    return join_skewed(edges_df, min_node_df, ["low"], "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnull("least").alias("is_settled"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_skewed(edges_df, _min_neighbours(edges_df), ["high"])
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _find_non_star_nodes(edges_df: DataFrame) -> DataFrame:
    """Find nodes with a smaller neighbour and degree above one, which cannot occur in a star.

    Returns:
        `node` and `least`, its smallest neighbour.
    """
    endpoints_df = edges_df.select(
        "low", F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"),
        F.count("*").alias("n"),
        F.min("low").alias("least"),
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("n") > 1)).select(
        "node", "least"
    )
