"""Seller-level features.

Except in :func:`seller_locations`, sellers are derived from order items with a matching order.
Sellers without sales are excluded, while those missing from the sellers table are still included.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count, count_if, lit, when

from marketloom.functions.clock import SECONDS_PER_DAY, seconds_between
from marketloom.functions.delivery import (
    PURCHASE_TIME_COL,
    DURATION_BOUNDS,
    is_delivered,
)
from marketloom.functions.numeric import sum_money, safe_divide, total, weighted_mean
from marketloom.functions.stars import has_stars
from marketloom.operators.joins import join_lookup
from marketloom.operators.lookups import (
    first_review_scores,
    items_sold_column,
    seller_lines,
)
from marketloom.sources.dataset import Dataset

DAYS_PER_MONTH = 30

_TRAINING_COLUMNS = (
    "seller_id",
    "first_order",
    "last_order",
    "months_on_platform",
    "order_count_x",
    "total_items_sold",
    "revenue",
    "items_per_order",
    "revenue_per_order",
    "one_star",
    "five_star",
    "review_score",
    "order_count_y",
    "share_of_one_stars",
    "share_of_five_stars",
    "seller_city",
    "seller_state",
    *DURATION_BOUNDS,
)


def seller_locations(data: Dataset) -> DataFrame:
    """Return the city and state of every seller in the sellers table."""
    return data.sellers.select("seller_id", "seller_city", "seller_state")


def delivery_times(data: Dataset, delivered_only: bool = True) -> DataFrame:
    """Compute each seller's mean delivery durations in days, weighted by units sold.

    Early deliveries count as negative delays. ``seller_to_carrier`` is measured from the purchase
    time, not the approval time.
    """
    orders = data.orders.filter(is_delivered()) if delivered_only else data.orders
    order_lines = seller_lines(data).join(orders, "order_id")
    return order_lines.groupBy("seller_id").agg(*_mean_duration_aggs(col("units")))


def active_dates(data: Dataset) -> DataFrame:
    """Compute each seller's first and last purchase time and tenure in months (at least 1).

    A month is 30 days, and tenure is rounded half to even.
    """
    order_lines = seller_lines(data).join(data.orders, "order_id")
    return _with_tenure(order_lines.groupBy("seller_id").agg(*_purchase_range_aggs()))


def sales(data: Dataset, corrected: bool = False) -> DataFrame:
    """Compute each seller's order count, plus items and revenue in total and per order.

    By default ``total_items_sold`` sums item sequence numbers. With ``corrected`` it counts units.
    """
    order_lines = seller_lines(data).join(data.orders, "order_id", "left_semi")
    return order_lines.groupBy("seller_id").agg(*_sales_aggs("order_count", corrected))


def review_shares(data: Dataset, corrected: bool = False) -> DataFrame:
    """Compute each seller's mean review score and one-star and five-star counts and shares.

    By default every unit sold is paired with every review of its order, an unreviewed unit counts
    as one pair with a null score, and ``order_count`` is the number of pairs. With ``corrected``
    each reviewed order counts once, using its first review, and unreviewed sellers are excluded.
    """
    return (
        _join_items_with_review_stats(data, corrected)
        .groupBy("seller_id")
        .agg(*_review_aggs("order_count", corrected))
        .filter(col("order_count") > 0)
    )


def compute_seller_features(data: Dataset, corrected: bool = False) -> DataFrame:
    """Compute all aggregate seller features, plus ``exact_revenue`` as a decimal for billing.

    Returns one row per seller with a non-null purchase time, in a single pass over the items.
    """
    features = (
        _join_items_with_review_stats(data, corrected)
        .groupBy("seller_id")
        .agg(
            *_purchase_range_aggs(),
            *_sales_aggs("order_count_x", corrected),
            *_review_aggs("order_count_y", corrected),
            *_mean_duration_aggs(when(is_delivered(), col("units"))),
            total("price_sum").alias("exact_revenue"),
        )
    )
    return _with_tenure(features)


def training_table(data: Dataset, corrected: bool = False) -> DataFrame:
    """Build the seller feature table: tenure, sales, reviews, location and delivery durations.

    Durations cover delivered orders only. ``order_count_x`` is the ``order_count`` from
    :func:`sales`, and ``order_count_y`` is the one from :func:`review_shares`. ``corrected``
    applies the corrections of both.
    """
    features = compute_seller_features(data, corrected).join(
        seller_locations(data), "seller_id", "left"
    )
    return features.select(*_TRAINING_COLUMNS)


def _join_items_with_review_stats(data: Dataset, corrected: bool) -> DataFrame:
    """Join seller order lines to their orders and per-order review aggregates.

    Multiplying units by these aggregates gives the counts over all (unit, review) pairs while
    avoiding a many-to-many join.
    """
    reviews = first_review_scores(data) if corrected else data.reviews
    review_stats = reviews.groupBy("order_id").agg(
        count("*").alias("reviews"),
        count("review_score").alias("scores"),
        F.sum("review_score").alias("score_sum"),
        count_if(has_stars(1)).alias("ones"),
        count_if(has_stars(5)).alias("fives"),
    )
    orders = data.orders.join(review_stats, "order_id", "left")
    return join_lookup(seller_lines(data), orders, "order_id")


def _purchase_range_aggs() -> list[Column]:
    return [
        F.min(PURCHASE_TIME_COL).alias("first_order"),
        F.max(PURCHASE_TIME_COL).alias("last_order"),
    ]


def _with_tenure(sellers: DataFrame) -> DataFrame:
    months = seconds_between("first_order", "last_order") / (
        DAYS_PER_MONTH * SECONDS_PER_DAY
    )
    sellers_with_dates = sellers.filter(col("first_order").isNotNull())
    return sellers_with_dates.withColumn("months_on_platform", bround(months + 1))


def _sales_aggs(count_alias: str, corrected: bool) -> list[Column]:
    order_count = count("*")
    items_sold = total(items_sold_column(corrected))
    revenue = sum_money("price_sum")
    return [
        order_count.alias(count_alias),
        items_sold.alias("total_items_sold"),
        revenue.alias("revenue"),
        (items_sold / order_count).alias("items_per_order"),
        (revenue / order_count).alias("revenue_per_order"),
    ]


def _review_aggs(count_alias: str, corrected: bool) -> list[Column]:
    weight = lit(1) if corrected else col("units")
    pair_count = total(weight * coalesce("reviews", lit(0 if corrected else 1)))
    one_star_count = total(weight * col("ones"))
    five_star_count = total(weight * col("fives"))
    score_sum = F.sum(weight * col("score_sum").cast("double"))
    return [
        one_star_count.alias("one_star"),
        five_star_count.alias("five_star"),
        safe_divide(score_sum, F.sum(weight * col("scores"))).alias("review_score"),
        pair_count.alias(count_alias),
        safe_divide(one_star_count, pair_count).alias("share_of_one_stars"),
        safe_divide(five_star_count, pair_count).alias("share_of_five_stars"),
    ]


def _mean_duration_aggs(weight: Column) -> list[Column]:
    """Build the weighted mean aggregate of each delivery duration, in days.

    Whole seconds sum exactly, so the results do not depend on row order.
    """
    return [
        (weighted_mean(seconds_between(start, end), weight) / SECONDS_PER_DAY).alias(
            name
        )
        for name, (start, end) in DURATION_BOUNDS.items()
    ]
