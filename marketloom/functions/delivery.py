"""Column expressions for delivery timestamps and durations in the orders table."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, struct, when

from marketloom.functions.clock import days_between

PURCHASE_TIME_COL = "order_purchase_timestamp"
CARRIER_TIME_COL = "order_delivered_carrier_date"
DELIVERY_TIME_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

DELIVERED_STATUS = "delivered"

# Maps each duration name to its (start, end) timestamp columns.
DURATION_BOUNDS = {
    "wait_time": (PURCHASE_TIME_COL, DELIVERY_TIME_COL),
    "expected_wait_time": (PURCHASE_TIME_COL, ESTIMATED_DELIVERY_COL),
    "delay_vs_expected": (ESTIMATED_DELIVERY_COL, DELIVERY_TIME_COL),
    "seller_to_carrier": (PURCHASE_TIME_COL, CARRIER_TIME_COL),
    "carrier_to_customer": (CARRIER_TIME_COL, DELIVERY_TIME_COL),
}


def is_delivered() -> Column:
    """Return whether the status is exactly ``delivered``; other spellings do not match."""
    return col("order_status") == DELIVERED_STATUS


def is_late() -> Column:
    """Return whether delivery was strictly after the estimate; null if either timestamp is null."""
    return col(DELIVERY_TIME_COL) > col(ESTIMATED_DELIVERY_COL)


def has_duration_timestamps() -> Column:
    """Return whether all timestamps used by :func:`order_duration_columns` are set; never null."""
    return (
        col(PURCHASE_TIME_COL).isNotNull()
        & col(DELIVERY_TIME_COL).isNotNull()
        & col(ESTIMATED_DELIVERY_COL).isNotNull()
    )


def update_version(update: Column | None = None) -> Column:
    """Return the sort key for an order's updates: ``updated_at``, then ``update_id``.

    Both fields are read from the ``update`` struct if given, otherwise from top-level columns.
    """
    field_names = ["updated_at", "update_id"]
    return struct(
        field_names
        if update is None
        else [update[name].alias(name) for name in field_names]
    )


def wait_days() -> Column:
    """Return the signed number of days from purchase to delivery."""
    return days_between(PURCHASE_TIME_COL, DELIVERY_TIME_COL)


def expected_wait_days() -> Column:
    """Return the signed number of days from purchase to the estimated delivery."""
    return days_between(PURCHASE_TIME_COL, ESTIMATED_DELIVERY_COL)


def signed_delay_days() -> Column:
    """Return the days from estimated to actual delivery, negative for early deliveries."""
    return days_between(ESTIMATED_DELIVERY_COL, DELIVERY_TIME_COL)


def delay_days() -> Column:
    """Return the days late: 0 if on time, and null (not 0) if either timestamp is null."""
    return when(~is_late(), 0.0).otherwise(signed_delay_days())


def order_duration_columns() -> list[Column]:
    """Return the three per-order duration columns, aliased to their feature names."""
    return [
        wait_days().alias("wait_time"),
        expected_wait_days().alias("expected_wait_time"),
        delay_days().alias("delay_vs_expected"),
    ]


def delivery_counts() -> list[Column]:
    """Return aggregate expressions that count delivered orders and late deliveries."""
    return [
        count_if(is_delivered()).alias("delivered_count"),
        count_if(is_delivered() & is_late()).alias("late_count"),
    ]
