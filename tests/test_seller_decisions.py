"""Edge-case tests for billing scenarios and seller history."""

from decimal import Decimal

from pyspark.sql.functions import col

from marketloom.operators.profit import BillingModel, profit_what_if, removal_impact
from marketloom.operators.seller_history import (
    revenue_concentration,
    point_in_time_delivery_history,
)
from tests.datasets import make_dataset
from tests.support import assert_rows_equal


def test_what_if_uses_custom_billing_model(tiny):
    billing = BillingModel(income=col("exact_revenue") - 20, cost=col("one_star") * 30)
    assert_rows_equal(
        profit_what_if(tiny, billing),
        [
            (0, None, None, -4, False),
            (1, "s1", -44, 40, True),
            (2, "s3", 0, 40, False),
            (3, "s2", 40, 0, False),
        ],
    )
    expected = [("home", 1, 1, 2, 2, 66, 66), ("books", 1, 0, 1, 0, 90, 0)]
    assert_rows_equal(removal_impact(tiny, billing), expected)


def test_best_scenario_removes_no_sellers_when_none_are_unprofitable(tiny):
    billing = BillingModel.from_rates(Decimal("0.1"), Decimal(20), Decimal(0))
    assert_rows_equal(
        profit_what_if(tiny, billing).filter("is_best"), [(0, None, None, 97.6, True)]
    )


def test_revenue_shares_are_null_when_total_revenue_is_zero(spark):
    items = [("o", 1, "p", "b", None, 5), ("o", 1, "p", "a", None, -5)]
    ranked_df = revenue_concentration(
        make_dataset(spark, market_orders=[("o",)], order_items=items)
    )
    assert_rows_equal(ranked_df, [("b", 5, 1, 0.5, 5, None), ("a", -5, 2, 1, 0, None)])


def test_delivery_lookback_excludes_purchase_time_and_includes_ninety_day_bound(spark):
    purchase_times = {
        "same instant": "01-03",
        "just after": "01-03 00:00:00.000001",
        "ninety days": "04-03",
        "too old": "04-03 00:00:00.000001",
    }
    orders = [
        ("past", "c", "delivered", "01-01", None, None, "01-03", "01-02"),
        ("backwards", "c", "delivered", "01-02", None, None, "01-01", "01-02"),
        *[
            (order_id, "c", "shipped", purchased_at)
            for order_id, purchased_at in purchase_times.items()
        ],
    ]
    items = [(order[0], 1, "p", "s") for order in orders] * 2
    assert_rows_equal(
        point_in_time_delivery_history(
            make_dataset(spark, market_orders=orders, order_items=items)
        ).drop("seller_id"),
        [
            *[
                (order_id, 0, 0, None, 0)
                for order_id in ("past", "backwards", "same instant")
            ],
            ("just after", 1, 1, 2, 1),
            ("ninety days", 1, 1, 2, 1),
            ("too old", 1, 1, 2, 0),
        ],
    )
