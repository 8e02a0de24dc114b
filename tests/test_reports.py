"""Tests for the dashboard reports, using small synthetic tables and hand-computed results."""

from datetime import date

import pytest

from marketloom.plans import exploration, reports
from tests.datasets import TINY_TABLES, write_dataset
from tests.support import assert_rows_equal
from tests.test_features import ONE_DEGREE_KM

# Seller "back" sells in January, is inactive for three months and returns in May.
HISTORY_TABLES = {
    "market_orders": [
        ("jan1", "c", None, "01-01"),
        ("jan2", "c", "canceled", "01-31 23:59:59"),
        ("feb", "c", None, "02-01"),
        ("may", "c", None, "05-15"),
        ("undated", "c"),
    ],
    "order_items": [
        *[("jan1", 1, "p", "back", None, 10)] * 2,
        ("jan2", 1, "p", "back", None, 5),
        ("may", 1, "p", "back", None, 7),
        ("jan2", 2, "p", "once", None, 1),
        ("feb", 1, "p", "newer", None, None),
        ("undated", 1, "p", "never", None, 99),
        ("feb", 2, "p", None, None, 99),
    ],
    "order_reviews": [(0, "a", "jan1", 5), (1, "b", "jan1", 1), (2, "c", "jan2", 2)],
}


def month_start(month: int) -> date:
    return date(2018, month, 1)


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes the tiny dataset with the given tables overridden."""
    return lambda **overrides: write_dataset(tmp_path, TINY_TABLES | overrides)


def test_monthly_summary_counts_each_order_once(spark, stored):
    orders = [
        *TINY_TABLES["market_orders"],
        ("bare", None, None, "04-30"),
        ("undated", "c1", "delivered"),
    ]
    assert_rows_equal(
        reports.monthly_marketplace_summary(spark, stored(market_orders=orders)),
        [
            (month_start(1), 5, 3, 3, 146, 15, 3, 1, 7.5, 2.5),
            (month_start(2), 1, 1, 1, 30, 3, 0, 0, None, 3),
            (month_start(4), 1, 0, 0, 0, 0, 0, 0, None, None),
        ],
    )


def test_route_without_coordinates_is_excluded_only_from_distance(spark, stored):
    items = [
        *TINY_TABLES["order_items"],
        ("o2", 2, "p4", "s3", None, 1, 7),
        ("o2", 3, "p4", "s3"),
    ]
    assert_rows_equal(
        reports.state_route_summary(spark, stored(order_items=items)),
        [
            ("SP", "SP", 2, 1, 1, 4.5, 0, 0),
            ("RJ", "SP", 1, 1, 4, 4.5, 0, 3 * ONE_DEGREE_KM),
            ("SP", "RJ", 1, 1, 2, 12, 1, 2 * ONE_DEGREE_KM),
            ("MG", "RJ", 2, 1, 7, 12, 1, None),
        ],
    )


def test_top_products_breaks_tie_at_rank_ten_by_smaller_id(spark, stored):
    prices = dict(
        zip("abcdefghikj", [20, 15, 14, 12, 10, 9, 7, 5, 4, 2, 2], strict=True)
    )
    data_dir = stored(
        products=[
            *[(product_id, "casa") for product_id in prices],
            ("free", "jogos"),
            ("unsold", "casa"),
        ],
        order_items=[
            *[
                ("o1", 1, product_id, "s", None, price)
                for product_id, price in prices.items()
            ],
            ("o2", 1, "a"),
            ("o4", 1, "free"),
        ],
    )
    lower_ranked_rows = [
        ("home", rank, product_id, prices[product_id], 1, prices[product_id] / 100, 5)
        for rank, product_id in enumerate("bcdefghij", start=2)
    ]
    assert_rows_equal(
        reports.category_top_products(spark, data_dir),
        [
            ("home", 1, "a", 20, 2, 0.2, 3),
            *lower_ranked_rows,
            ("games", 1, "free", 0, 1, None, None),
        ],
    )


def test_returning_seller_stays_in_original_cohort(spark, stored):
    assert_rows_equal(
        reports.seller_cohort_retention(spark, stored(**HISTORY_TABLES)),
        [
            (month_start(1), 0, 2, 2, 1, 26),
            (month_start(1), 4, 1, 2, 0.5, 7),
            (month_start(2), 0, 1, 1, 1, 0),
        ],
    )


def test_inactive_months_are_gap_filled_and_advance_trailing_window(spark, stored):
    assert_rows_equal(
        reports.seller_monthly_trend(spark, stored(**HISTORY_TABLES)),
        [
            ("back", month_start(1), 2, 25, None, 25, 3.5),
            ("back", month_start(2), 0, 0, -25, 25, 3.5),
            ("back", month_start(3), 0, 0, 0, 25, 3.5),
            ("back", month_start(4), 0, 0, 0, 0, None),
            ("back", month_start(5), 1, 7, 7, 7, None),
            ("once", month_start(1), 1, 1, None, 1, 2),
            ("newer", month_start(2), 1, 0, None, 0, None),
        ],
    )


def test_deadline_compliance_uses_earliest_deadline_with_inclusive_bound(spark, stored):
    deadlines = [
        ("o1", "01-01 12:00"),
        ("o1", "01-09"),
        ("o2", "01-17"),
        ("o3", "01-01"),
    ]
    items = [(order_id, 1, "p", "s1", deadline) for order_id, deadline in deadlines]
    items += [("o4", 1, "p", "s1", None), ("o2", 2, "p", "s2", "01-19")]
    assert_rows_equal(
        reports.seller_deadline_compliance(spark, stored(order_items=items)),
        [("s1", 2, 2, 1, 1.25, 1, 0), ("s2", 1, 0, 0, None, 0, 1)],
    )


def test_median_review_length_is_interpolated_for_even_count(spark, stored):
    reviews = [
        (0, "a", "o1", 5, "title only", None),
        (1, "b", "o2", 5, None, "📦📦"),
        (2, "b", "o3", 1, None, "an edit that does not count"),
        (3, "c", "o2", 5, None, "12345"),
        (4, "d", "o3", 5, None, "x" * 13),
        (5, "unscored", "o1", None, None, "text"),
    ]
    assert_rows_equal(
        exploration.category_review_lengths(spark, stored(order_reviews=reviews)),
        [("home", 5, 4, 0.75, 5, 3.5), ("books", 5, 1, 0, 0, 0)],
    )


def test_categorical_profile_keeps_top_ten_values_with_ties_in_code_point_order(
    spark, tmp_path
):
    cities = ["z", "z", "", "A", *"abcdefgh", None, None]
    data_dir = write_dataset(
        tmp_path, {"sellers": [(str(i), 1, city) for i, city in enumerate(cities)]}
    )
    single_occurrence_rows = [
        ("seller_city", rank, city, 1, 1 / 12, 2, 11)
        for rank, city in enumerate(["", "A", *"abcdefg"], start=2)
    ]
    assert_rows_equal(
        exploration.categorical_profile(spark, data_dir),
        [("seller_city", 1, "z", 2, 2 / 12, 2, 11), *single_occurrence_rows],
    )


def test_validation_counts_null_duplicate_and_orphan_keys(spark, stored):
    items = [*TINY_TABLES["order_items"], ("O1", 1, None, "s9"), ("O1", 2, "p1 ", "s9")]
    assert_rows_equal(
        exploration.dataset_validation(spark, stored(order_items=items)),
        [
            ("market_orders", "order_id", 6, 0, 6, 0, None),
            ("market_orders", "customer_id", 6, 0, 3, 2, 0),
            ("order_items", "order_id", 9, 0, 6, 2, 2),
            ("order_items", "product_id", 9, 1, 5, 2, 1),
            ("order_items", "seller_id", 9, 0, 4, 3, 2),
            ("order_reviews", "review_id", 6, 0, 5, 1, None),
            ("order_reviews", "order_id", 6, 0, 5, 1, 0),
            ("products", "product_id", 5, 0, 5, 0, None),
            ("products", "product_category_name", 5, 0, 4, 1, 1),
            (
                "product_category_name_translation",
                "product_category_name",
                3,
                0,
                3,
                0,
                None,
            ),
            ("sellers", "seller_id", 4, 0, 4, 0, None),
            ("sellers", "seller_zip_code_prefix", 4, 0, 3, 1, 1),
            ("customers", "customer_id", 3, 0, 3, 0, None),
            ("customers", "customer_zip_code_prefix", 3, 0, 3, 0, 1),
        ],
    )
