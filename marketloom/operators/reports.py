"""Dashboard metrics by month, route and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, when

from marketloom.functions.clock import month_start
from marketloom.functions.delivery import (
    delivery_counts,
    is_delivered,
    is_late,
    wait_days,
)
from marketloom.functions.numeric import (
    sum_money,
    null_to_zero,
    safe_divide,
    total,
    weighted_mean,
)
from marketloom.operators.distances import mean_distance, build_routes
from marketloom.operators.joins import join_lookup
from marketloom.operators.lookups import (
    orders_with_purchase_month,
    first_review_scores,
    order_lines,
    product_categories,
    product_lines,
    seller_lines,
)
from marketloom.operators.ordering import top_n_per_group
from marketloom.sources.dataset import Dataset
from marketloom.sources.workspace import checkpoint


def monthly_summary(data: Dataset) -> DataFrame:
    """Aggregate order, customer, seller, revenue, delivery and review metrics by purchase month.

    Means weight every order equally, regardless of how many items or reviews it has.
    """
    orders = orders_with_purchase_month(data)
    order_metrics = (
        orders.join(first_review_scores(data), "order_id", "left")
        .groupBy("month")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            *delivery_counts(),
            avg(when(is_delivered(), wait_days())).alias("mean_wait_time"),
            avg("review_score").alias("mean_review_score"),
        )
    )
    item_metrics = (
        order_lines(data, "seller_id")
        .join(orders, "order_id")
        .groupBy("month")
        .agg(
            count_distinct("seller_id").alias("seller_count"),
            sum_money("price_sum").alias("revenue"),
            sum_money("freight_sum").alias("freight_value"),
        )
    )
    return order_metrics.join(item_metrics, "month", "left").select(
        month_start(col("month")).alias("purchase_month"),
        "order_count",
        "customer_count",
        *[
            null_to_zero(name).alias(name)
            for name in ("seller_count", "revenue", "freight_value")
        ],
        "delivered_count",
        "late_count",
        "mean_wait_time",
        "mean_review_score",
    )


def route_summary(data: Dataset) -> DataFrame:
    """Aggregate delivered units' volume, freight, wait time, lateness and distance by state pair."""
    units = col("units")
    delivered_orders = data.orders.filter(is_delivered()).select(
        "order_id",
        "customer_id",
        wait_days().alias("wait"),
        is_late().cast("int").alias("late"),
    )
    return (
        build_routes(data, seller_lines(data), delivered_orders)
        .filter(col("seller_state").isNotNull() & col("customer_state").isNotNull())
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum(units).alias("item_rows"),
            count_distinct("order_id").alias("order_count"),
            safe_divide(F.sum("freight_sum"), F.sum("freighted_units")).alias(
                "mean_freight"
            ),
            weighted_mean(col("wait"), units).alias("mean_wait_time"),
            weighted_mean(col("late"), units).alias("late_share"),
            mean_distance().alias("mean_distance_km"),
        )
    )


def top_products(data: Dataset, per_category: int = 10) -> DataFrame:
    """Return each category's top products by revenue, with their revenue share and review score."""
    product_sales = (
        join_lookup(product_lines(data), first_review_scores(data), "order_id", "left")
        .groupBy("product_id")
        .agg(
            total("price_sum").alias("revenue"),
            count("*").alias("n_orders"),
            avg("review_score").alias("review_score"),
        )
    )
    products = checkpoint(product_sales.join(product_categories(data), "product_id"))
    category_totals = products.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    highest_revenue_first = [desc("revenue"), "product_id"]
    return (
        top_n_per_group(
            products, "category", highest_revenue_first, per_category, "product_rank"
        )
        .join(category_totals, "category")
        .select(
            "category",
            "product_rank",
            "product_id",
            col("revenue").cast("double"),
            "n_orders",
            safe_divide(col("revenue"), col("category_revenue")).alias("revenue_share"),
            "review_score",
        )
    )
