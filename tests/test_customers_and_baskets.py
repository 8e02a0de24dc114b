"""Tests for the customer feature table and co-purchase pairs."""

import random
from collections import Counter
from datetime import datetime
from itertools import permutations

import pytest
from pyspark.errors import AnalysisException

from marketloom.operators import customers
from marketloom.operators.baskets import co_purchase_pairs
from tests.datasets import make_dataset
from tests.support import assert_rows_equal, count_shuffled_rows


def make_basket_dataset(spark, baskets):
    items = [
        (str(n), 1, product) for n, basket in enumerate(baskets) for product in basket
    ]
    return make_dataset(spark, order_items=items)


def test_customer_features_count_each_order_once(tiny):
    jan_1 = datetime(2018, 1, 1)
    jan_10 = datetime(2018, 1, 10)
    expected = [
        (
            "c1",
            "alfa",
            "SP",
            jan_1,
            datetime(2018, 2, 15),
            0,
            2,
            4,
            2,
            90,
            9,
            4,
            0,
            0.5,
            4.5,
            0,
        ),
        (
            "c2",
            "delta",
            "RJ",
            datetime(2018, 1, 12),
            datetime(2018, 1, 20),
            26,
            3,
            2,
            2,
            36,
            4,
        )
        + (5 / 3, 1 / 3, 0, 12, 2),
        ("c3", None, None, jan_10, jan_10, 36, 1, 1, 1, 50, 5, None, None, None, 6, 0),
    ]
    assert_rows_equal(customers.training_table(tiny), expected)
    without_city = tiny.replacing({"customers": tiny.customers.drop("customer_city")})
    with pytest.raises(AnalysisException, match="customer_city"):
        customers.training_table(without_city)


def test_confidence_and_lift(spark):
    data = make_basket_dataset(spark, ["aab", "abc", "a", "c", ["d", None], [None]])
    expected = [("a", "b", 2, 3, 2, 2 / 3, 5 / 3), ("b", "a", 2, 2, 3, 1, 5 / 3)]
    assert_rows_equal(co_purchase_pairs(data), expected)


@pytest.mark.parametrize("least", [1, 3])
def test_basket_pruning_preserves_all_frequent_pairs(spark, least):
    rng = random.Random(0)
    baskets = [
        rng.sample("abcdefghijklmnopqrst", rng.choice([1, 2, 3, 3, 9]))
        for _ in range(50)
    ]
    counts = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    result = co_purchase_pairs(make_basket_dataset(spark, baskets), least).collect()
    assert {row[:2]: row.pair_orders for row in result} == {
        pair: count for pair, count in counts.items() if count >= least
    }


def test_large_basket_is_not_exploded_into_all_pairs(spark):
    products = [f"p{i}" for i in range(3000)]
    data = make_basket_dataset(
        spark, [products, *zip(products[::2], products[1::2], strict=True)]
    )
    result = co_purchase_pairs(data)
    assert count_shuffled_rows(result) < 50_000 and result.count() == 3000
