"""Order-level features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from marketloom.functions.delivery import (
    DELIVERED_STATUS,
    has_duration_timestamps,
    is_delivered,
    order_duration_columns,
)
from marketloom.functions.numeric import sum_money, total
from marketloom.functions.stars import star_flags
from marketloom.functions.text import review_text
from marketloom.operators.distances import mean_distance, build_routes
from marketloom.operators.lookups import items_sold_column, order_lines
from marketloom.operators.ordering import first_per_key
from marketloom.sources.dataset import Dataset
from marketloom.sources.schemas import ROW_NUMBER_COL

# Numeric columns of the feature table built with distances, excluding the review columns.
NUMERIC_FEATURES = (
    "wait_time",
    "expected_wait_time",
    "delay_vs_expected",
    "number_of_items",
    "number_of_sellers",
    "revenue",
    "freight_value",
    "distance_km",
)


def delivery_times(data: Dataset, delivered_only: bool = True) -> DataFrame:
    """Return each order's actual wait, expected wait and delay in fractional days, with its status.

    An early delivery has a delay of 0. A duration is null if either of its timestamps is null.
    """
    orders = data.orders.filter(is_delivered()) if delivered_only else data.orders
    return orders.select("order_id", *order_duration_columns(), "order_status")


def first_reviews(data: Dataset) -> DataFrame:
    """Return the star flags, score and text of each order's first review in export order."""
    reviews = data.reviews.withColumn("review_all", review_text())
    first_per_order = first_per_key(
        reviews, "order_id", ROW_NUMBER_COL, ["review_score", "review_all"]
    )
    return first_per_order.select(
        "order_id", *star_flags(), "review_score", "review_all"
    )


def item_counts(data: Dataset, corrected: bool = False) -> DataFrame:
    """Compute ``number_of_items`` for each order.

    By default this is the sum of ``order_item_id``, as in the feature table, so units numbered
    1, 2 and 3 give 6. With ``corrected`` it is the count of non-null ``order_item_id`` values.
    """
    item_count = count("order_item_id") if corrected else total("order_item_id")
    return data.order_items.groupBy("order_id").agg(item_count.alias("number_of_items"))


def seller_counts(data: Dataset) -> DataFrame:
    """Count the distinct sellers in each order."""
    seller_count = count_distinct("seller_id").alias("number_of_sellers")
    return data.order_items.groupBy("order_id").agg(seller_count)


def revenue_and_freight(data: Dataset) -> DataFrame:
    """Compute each order's total price and total freight."""
    return data.order_items.groupBy("order_id").agg(
        sum_money("price").alias("revenue"),
        sum_money("freight_value").alias("freight_value"),
    )


def training_table(
    data: Dataset,
    delivered_only: bool = True,
    with_distance: bool = False,
    corrected: bool = False,
) -> DataFrame:
    """Build the order feature table from all features above, dropping orders that lack any of them.

    No column is ever null. :func:`marketloom.operators.quality.training_exclusions` reports on
    the excluded orders.

    Args:
        delivered_only: Keep only orders whose status is exactly ``delivered``.
        with_distance: Add ``distance_km`` and drop orders that cannot be geocoded.
        corrected: Count units for ``number_of_items``; see :func:`item_counts`.
    """
    status_filter = (
        is_delivered() if delivered_only else col("order_status").isNotNull()
    )
    orders = data.orders.filter(status_filter & has_duration_timestamps())
    durations = orders.select("order_id", *order_duration_columns(), "order_status")
    reviews = first_reviews(data).filter(col("review_score").isNotNull())
    lines = order_lines(data, "seller_id")
    if not with_distance:
        baskets = lines.groupBy("order_id").agg(*_basket_aggregates(corrected))
        return durations.join(reviews, "order_id").join(baskets, "order_id")

    # Orders are joined to their lines anyway, so pass the order columns through the aggregation.
    passthrough_aggs = {name: F.max(name) for name in durations.columns[1:]}
    if delivered_only:
        # Aggregating a string column would force a sort aggregate instead of a hash aggregate.
        passthrough_aggs["order_status"] = lit(DELIVERED_STATUS)
    orders_with_customer = orders.select(
        "order_id", "customer_id", *order_duration_columns(), "order_status"
    )
    baskets = (
        build_routes(data, lines, orders_with_customer)
        .groupBy("order_id")
        .agg(
            *[expr.alias(name) for name, expr in passthrough_aggs.items()],
            *_basket_aggregates(corrected),
            mean_distance().alias("distance_km"),
        )
        .filter(col("distance_km").isNotNull())
    )
    output_cols = dict.fromkeys(
        [*durations.columns, *reviews.columns, *baskets.columns]
    )
    return baskets.join(reviews, "order_id").select(*output_cols)


def _basket_aggregates(corrected: bool) -> list[Column]:
    """Return the aggregate expressions over an order's lines (one line per seller)."""
    return [
        total(items_sold_column(corrected)).alias("number_of_items"),
        count("seller_id").alias("number_of_sellers"),
        sum_money("price_sum").alias("revenue"),
        sum_money("freight_sum").alias("freight_value"),
    ]
