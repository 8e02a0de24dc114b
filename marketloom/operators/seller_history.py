"""Seller analytics: revenue concentration, cohort retention, trends and delivery history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from marketloom.functions.clock import (
    SECONDS_PER_DAY,
    days_between,
    month_start,
    seconds_between,
)
from marketloom.functions.delivery import (
    CARRIER_TIME_COL,
    DELIVERY_TIME_COL,
    PURCHASE_TIME_COL,
    is_delivered,
    is_late,
)
from marketloom.functions.numeric import sum_money, null_to_zero, safe_divide, total
from marketloom.operators.joins import join_lookup
from marketloom.operators.lookups import (
    orders_with_purchase_month,
    first_review_scores,
    seller_lines,
)
from marketloom.operators.ordering import with_running_totals
from marketloom.sources.dataset import Dataset


def revenue_concentration(data: Dataset) -> DataFrame:
    """Rank all sellers by descending revenue, with cumulative shares of sellers and revenue."""
    seller_revenue = (
        seller_lines(data)
        .join(data.orders, "order_id", "left_semi")
        .groupBy("seller_id")
        .agg(total("price_sum").alias("revenue"))
    )
    ranked = with_running_totals(
        seller_revenue,
        order_by=[desc("revenue"), "seller_id"],
        totals={"seller_rank": lit(1), "cumulative_revenue": col("revenue")},
    )
    market_totals = struct(
        count("*").alias("sellers"), F.sum("revenue").alias("revenue")
    )
    return ranked.withColumn("market", ranked.agg(market_totals).scalar()).select(
        "seller_id",
        col("revenue").cast("double"),
        "seller_rank",
        safe_divide(col("seller_rank"), col("market.sellers")).alias("seller_share"),
        col("cumulative_revenue").cast("double"),
        safe_divide(col("cumulative_revenue"), col("market.revenue")).alias(
            "cumulative_share"
        ),
    )


def cohort_retention(data: Dataset) -> DataFrame:
    """Compute monthly seller retention and revenue, with cohorts defined by month of first sale."""
    seller_months = (
        seller_lines(data)
        .join(orders_with_purchase_month(data), "order_id")
        .groupBy("seller_id", "month")
        .agg(F.sum("price_sum").alias("revenue"))
    )
    # Partitions of both windows hold one row per calendar month, regardless of sales volume.
    cohorts = (
        seller_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("seller_id"))
        )
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(count("*").alias("active_sellers"), sum_money("revenue").alias("revenue"))
        .withColumn(
            "cohort_size", F.max("active_sellers").over(Window.partitionBy("cohort"))
        )
    )
    return cohorts.select(
        month_start(col("cohort")).alias("cohort_month"),
        "months_since",
        "active_sellers",
        "cohort_size",
        (col("active_sellers") / col("cohort_size")).alias("retention"),
        "revenue",
    )


def monthly_trend(data: Dataset) -> DataFrame:
    """Compute monthly and rolling 3-month metrics for each seller.

    Covers every month from the seller's first sale to its last, including months with no sales.
    """
    orders = orders_with_purchase_month(data).join(
        first_review_scores(data), "order_id", "left"
    )
    aggregations = {
        "order_count": count("*"),
        "revenue": F.sum("price_sum"),
        "scores": count("review_score"),
        "score_sum": F.sum("review_score"),
    }
    # Window partitions hold one row per calendar month, regardless of sales volume.
    seller_window = Window.partitionBy("seller_id").orderBy("month")
    rolling_window = seller_window.rowsBetween(-2, Window.currentRow)
    month, revenue = col("month"), col("revenue")
    active_months = (
        join_lookup(seller_lines(data), orders, "order_id")
        .groupBy("seller_id", "month")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .withColumn(
            "idle_after", null_to_zero(lead(month).over(seller_window) - month - 1)
        )
    )
    all_months = (
        active_months.withColumn("idle", explode(sequence(lit(0), "idle_after")))
        .withColumn("month", month + col("idle"))
        .withColumns(
            {
                name: null_to_zero(when(col("idle") == 0, col(name)))
                for name in aggregations
            }
        )
    )
    rolling_score = safe_divide(
        F.sum("score_sum").over(rolling_window), F.sum("scores").over(rolling_window)
    )
    return all_months.select(
        "seller_id",
        month_start(month).alias("purchase_month"),
        "order_count",
        revenue.cast("double"),
        (revenue - lag(revenue).over(seller_window))
        .cast("double")
        .alias("revenue_change"),
        F.sum(revenue).over(rolling_window).cast("double").alias("revenue_3m"),
        rolling_score.alias("review_score_3m"),
    )


def deadline_compliance(data: Dataset) -> DataFrame:
    """Compute how often each seller misses its shipping deadline and how often delivery is late.

    This separates late deliveries the seller may have caused from those it shipped on time. Only
    delivered orders with a carrier timestamp and a deadline are included. If a seller has several
    deadlines for an order, the earliest is used.
    """
    deadlines = (
        data.order_items.dropna(subset=["seller_id", "shipping_limit_date"])
        .groupBy("order_id", "seller_id")
        .agg(F.min("shipping_limit_date").alias("deadline"))
    )
    delivered_orders = data.orders.filter(
        is_delivered() & col(CARRIER_TIME_COL).isNotNull()
    )
    overrun_days = days_between("deadline", CARRIER_TIME_COL)
    missed_deadline = overrun_days > 0
    return (
        deadlines.join(delivered_orders, "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("order_count"),
            count_if(missed_deadline).alias("missed_deadlines"),
            (count_if(missed_deadline) / count("*")).alias("missed_share"),
            avg(when(missed_deadline, overrun_days)).alias("mean_overrun_days"),
            count_if(is_late() & missed_deadline).alias("late_after_miss"),
            count_if(is_late() & ~missed_deadline).alias("late_without_miss"),
        )
    )


def point_in_time_delivery_history(data: Dataset, recent_days: int = 90) -> DataFrame:
    """For each order and seller, aggregate the seller's deliveries strictly before the purchase.

    To avoid a self-join, each order emits up to three events on its seller's timeline: purchase,
    delivery, and expiry of that delivery from the ``recent_days`` lookback window. The running
    totals at each purchase event give the point-in-time metrics.
    """
    has_valid_delivery = is_delivered() & (
        col(DELIVERY_TIME_COL) >= col(PURCHASE_TIME_COL)
    )
    purchase = _timeline_event(col(PURCHASE_TIME_COL), is_purchase=True)
    delivery = _timeline_event(
        col(DELIVERY_TIME_COL),
        deliveries=1,
        late=is_late().cast("int"),
        wait=seconds_between(PURCHASE_TIME_COL, DELIVERY_TIME_COL),
        recent=1,
    )
    expiry = _timeline_event(
        col(DELIVERY_TIME_COL) + make_dt_interval(lit(recent_days)), recent=-1
    )
    order_events = when(
        has_valid_delivery, array(purchase, delivery, expiry)
    ).otherwise(array(purchase))
    seller_orders = seller_lines(data).join(
        orders_with_purchase_month(data), "order_id"
    )
    history = with_running_totals(
        seller_orders.select("seller_id", "order_id", inline(order_events)),
        # Purchases sort first, so their totals exclude deliveries and expiries at the same timestamp.
        order_by=["time", desc("is_purchase"), "order_id"],
        totals={
            "prior_deliveries": col("deliveries"),
            "prior_late": col("late"),
            "prior_seconds": col("wait"),
            "recent_deliveries": col("recent"),
        },
        group_by=["seller_id"],
    )
    mean_wait_days = (
        safe_divide(col("prior_seconds"), col("prior_deliveries")) / SECONDS_PER_DAY
    )
    return history.filter("is_purchase").select(
        "order_id",
        "seller_id",
        "prior_deliveries",
        "prior_late",
        mean_wait_days.alias("prior_wait_time"),
        "recent_deliveries",
    )


def _timeline_event(
    timestamp: Column, is_purchase: bool = False, **deltas: Column | int
) -> Column:
    """Build an event struct with a timestamp and the deltas it adds to the running totals."""
    delta_cols = [
        lit(deltas.get(name, 0)).alias(name)
        for name in ("deliveries", "late", "wait", "recent")
    ]
    return struct(
        timestamp.alias("time"), lit(is_purchase).alias("is_purchase"), *delta_cols
    )
