"""Connected components over integer ids, by contracting a bounded number of edges per task."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, stack

from marketloom.llm.shingles import HASH_MULTIPLIER
from marketloom.llm.workers import prepare_workers
from marketloom.operators.joins import join_lookup
from marketloom.sources.workspace import materialize

EDGE_SCHEMA = "a long, b long"


def find_connected_components(
    edges: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Return ``node, component`` for every edge endpoint, labelled by the smallest node id.

    Each iteration range-partitions the edges, about ``links_per_task`` per partition, which also
    splits up high-degree nodes. Each task contracts its local components, and the edges between
    different contracted nodes carry over to the next iteration. The final iteration runs once the
    remaining edges fit in one partition.
    """
    prepare_workers(edges.sparkSession)
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while (num_partitions := math.ceil(edges.count() / links_per_task)) > 1:
        mapping = materialize(_merge(edges, num_partitions, seed=len(mappings) + 1))
        mappings.append(mapping)
        labelled_edges = join_lookup(edges, mapping.toDF("a", "x"), "a")
        labelled_edges = join_lookup(labelled_edges, mapping.toDF("b", "y"), "b")
        cross_edges = labelled_edges.filter(col("x") != col("y"))
        edges = materialize(
            cross_edges.select(
                least("x", "y").alias("a"), greatest("x", "y").alias("b")
            ).distinct()
        )

    labels = edges.coalesce(1).mapInArrow(_contract_edges, "node long, component long")
    for mapping in reversed(mappings):
        resolved = join_lookup(
            mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(labels)


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges ``(src[i], dst[i])``."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _merge(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Contract the graph once and return ``node, component``, labelled by the smallest member."""
    symmetric_edges = edges.select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
    local_labels = symmetric_edges.repartitionByRange(
        num_partitions, "a", "b"
    ).mapInArrow(partial(_contract_edges, seed=seed), "node long, component long")
    # Range partitioning relies on sampling, so materialise the result before reading it twice.
    assignments = materialize(
        local_labels.groupBy("node").agg(F.min("component").alias("component"))
    )
    min_nodes = assignments.groupBy("component").agg(F.min("node").alias("name"))
    return join_lookup(assignments, min_nodes, "component").select(
        "node", col("name").alias("component")
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int = 0
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to a representative of its partition-local component.

    The representative is the smallest node or, with a nonzero ``seed``, a pseudo-random one, so
    that no ordering of the ids can slow convergence.
    """
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, endpoint_indices = np.unique(
        np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
    )
    if seed:
        hashes = (nodes.astype(np.uint64) + np.uint64(seed)) * HASH_MULTIPLIER
        permutation = ((hashes ^ (hashes >> 32)) * HASH_MULTIPLIER).argsort()
        nodes = nodes[permutation]
        endpoint_indices = permutation.argsort()[endpoint_indices]
    root = find_local_components(len(nodes), *endpoint_indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
