"""Connected components of orders linked by shared reviews, computed by graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from marketloom.functions.numeric import total
from marketloom.operators.joins import join_lookup
from marketloom.operators.reviews import review_order_pairs
from marketloom.sources.dataset import Dataset
from marketloom.sources.workspace import materialize


def order_groups(data: Dataset) -> DataFrame:
    """Assign each reviewed order to a group, with the group's order and review counts.

    Two orders are in the same group if a chain of shared reviews, of any length, connects them.
    The group ID is the smallest ``order_id`` in the group.
    """
    # Linking a review's orders to its smallest order_id connects them without generating all pairs.
    shared_reviews = (
        data.reviews.groupBy("review_id")
        .agg(F.min("order_id").alias("anchor"), F.max("order_id").alias("last"))
        .filter(col("anchor") < col("last"))
    )
    edges = materialize(
        join_lookup(data.reviews, shared_reviews, "review_id")
        .filter(col("order_id") != col("anchor"))
        .select("review_id", "order_id", "anchor")
        .distinct()
    )
    labels = connected_components(edges.drop("review_id")).toDF("order_id", "component")

    review_counts = materialize(
        review_order_pairs(data).groupBy("order_id").agg(count("*").alias("reviews"))
    )
    # Each edge represents a review that has already been counted for its anchor order.
    duplicate_counts = edges.groupBy("order_id").agg(count("*").alias("repeats"))
    groups = (
        labels.join(review_counts, "order_id")
        .join(duplicate_counts, "order_id", "left")
        .groupBy("component")
        .agg(
            F.min("order_id").alias("group_id"),
            count("*").alias("group_orders"),
            (F.sum("reviews") - total("repeats")).alias("group_reviews"),
        )
    )
    return review_counts.join(
        join_lookup(labels, groups, "component"), "order_id", "left"
    ).select(
        "order_id",
        coalesce("group_id", "order_id").alias("group_id"),
        coalesce("group_orders", lit(1)).alias("group_orders"),
        coalesce("group_reviews", "reviews").alias("group_reviews"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for all nodes in ``edges``, labelling components by a member node.

    Each iteration merges nodes into neighbours and keeps only edges between different merged nodes.
    The graph shrinks by a constant fraction each time, so a chain of ``n`` nodes takes
    ``O(log n)`` iterations, and a fully contracted component needs no further work.
    """
    edges = edges.toDF("a", "b")
    merge_maps = []
    while not merge_maps or not edges.isEmpty():
        merge_map = materialize(_find_merge_targets(edges, seed=len(merge_maps)))
        merge_maps.append(merge_map)
        relabelled_edges = edges.join(merge_map.toDF("a", "x"), "a").join(
            merge_map.toDF("b", "y"), "b"
        )
        remaining_edges = relabelled_edges.filter(col("x") != col("y"))
        edges = materialize(
            remaining_edges.select(
                least("x", "y").alias("a"), greatest("x", "y").alias("b")
            ).distinct()
        )

    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        resolved = join_lookup(
            merge_map, labels.toDF("target", "final"), "target", "left"
        )
        labels = resolved.select("node", coalesce("final", "target").alias("target"))
    return materialize(labels.toDF("node", "component"))


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, target``, mapping each node to the node it merges into.

    The target is the lowest-ranked of the node, its lowest-ranked neighbour and that neighbour's
    lowest-ranked neighbour. Ranks are rehashed in each iteration, so ID ordering cannot slow the
    contraction. Looking two hops ahead lets all leaves of a star merge into one target at once.
    """

    def rank(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("hash"), col(node_col).alias("id")
        )

    bidirectional_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_neighbours = bidirectional_edges.groupBy("node").agg(
        F.min(rank("neighbour"))["id"].alias("next")
    )
    two_hop_paths = join_lookup(
        min_neighbours, min_neighbours.toDF("next", "after_next"), "next"
    )
    target = least(rank("node"), rank("next"), rank("after_next"))["id"]
    return two_hop_paths.select("node", target.alias("target"))
