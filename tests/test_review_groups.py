"""Tests for grouping orders that share reviews, on graph topologies that are hard to contract."""

import random
from itertools import pairwise

import pytest

from marketloom.operators.review_groups import connected_components, order_groups
from marketloom.sources.workspace import create_small_dataframe
from tests.datasets import make_dataset
from tests.support import assert_rows_equal


def reference_components(edges: list[tuple]) -> set[frozenset]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in components.values()}.values()
    }


def make_sparse_graph() -> list[tuple]:
    rng = random.Random(0)
    return [(rng.randrange(2000), rng.randrange(2000)) for _ in range(1100)]


@pytest.mark.parametrize(
    "edges",
    [
        list(pairwise(range(3000))),
        [(7, leaf) for leaf in range(3000)],
        make_sparse_graph(),
    ],
    ids=["chain", "star", "sparse"],
)
def test_connected_components_match_reference(spark, edges):
    labels_df = connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    )
    nodes_by_component = {}
    for node, component in labels_df.collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )


def test_order_groups_count_distinct_orders_and_reviews(spark):
    review_order_pairs = ["xc", "xb", "xb", "yb", "yd", "zd", "ba", "ce", "de"]
    dataset = make_dataset(
        spark, order_reviews=[(i, *pair) for i, pair in enumerate(review_order_pairs)]
    )
    connected_rows = [(order_id, "b", 3, 3) for order_id in "bcd"]
    assert_rows_equal(
        order_groups(dataset), [*connected_rows, ("a", "a", 1, 1), ("e", "e", 1, 2)]
    )
