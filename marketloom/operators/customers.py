"""Customer-level features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, when

from marketloom.functions.clock import days_between
from marketloom.functions.delivery import (
    PURCHASE_TIME_COL,
    delay_days,
    is_delivered,
    wait_days,
)
from marketloom.functions.numeric import sum_money, null_to_zero, safe_divide
from marketloom.functions.stars import has_stars
from marketloom.operators.lookups import (
    orders_with_purchase_month,
    first_review_scores,
    order_lines,
)
from marketloom.sources.dataset import Dataset


def training_table(data: Dataset) -> DataFrame:
    """Build the customer feature table: location, recency, orders, spend, reviews and delivery times.

    There is one row per customer with an order that has a purchase time, even if the customer is
    missing from the customers table. Recency is relative to the latest purchase in the dataset.
    Each order counts once in each mean, using its first review. Only wait time and delay are
    restricted to delivered orders.
    """
    orders = orders_with_purchase_month(data).filter(col("customer_id").isNotNull())
    reviewed_order_count = count("is_reviewed")
    mean_aggs = {
        "review_score": avg("review_score"),
        "share_of_one_stars": safe_divide(count_if(has_stars(1)), reviewed_order_count),
        "share_of_five_stars": safe_divide(
            count_if(has_stars(5)), reviewed_order_count
        ),
        "wait_time": avg(when(is_delivered(), wait_days())),
        "delay_vs_expected": avg(when(is_delivered(), delay_days())),
    }
    order_features = (
        orders.join(
            first_review_scores(data).withColumn("is_reviewed", lit(True)),
            "order_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(
            F.min(PURCHASE_TIME_COL).alias("first_order"),
            F.max(PURCHASE_TIME_COL).alias("last_order"),
            count("*").alias("order_count"),
            *[expr.alias(name) for name, expr in mean_aggs.items()],
        )
    )
    item_aggs = {
        "item_rows": F.sum("units"),
        "seller_count": count_distinct("seller_id"),
        "revenue": sum_money("price_sum"),
        "freight_value": sum_money("freight_sum"),
    }
    item_features = (
        order_lines(data, "seller_id")
        .join(orders, "order_id")
        .groupBy("customer_id")
        .agg(*[expr.alias(name) for name, expr in item_aggs.items()])
    )
    [latest_purchase_time] = data.orders.agg(
        F.max(PURCHASE_TIME_COL).cast("string")
    ).first()
    locations = data.customers.select("customer_id", "customer_city", "customer_state")
    return (
        order_features.join(item_features, "customer_id", "left")
        .join(locations, "customer_id", "left")
        .withColumn("latest", lit(latest_purchase_time).cast("timestamp_ntz"))
        .select(
            *locations.columns,
            "first_order",
            "last_order",
            days_between("last_order", "latest").alias("recency_days"),
            "order_count",
            *[null_to_zero(name).alias(name) for name in item_aggs],
            *mean_aggs,
        )
    )
