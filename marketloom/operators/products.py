"""Product-level and category-level features.

Sales metrics count every order item. Review and wait time metrics count each order once per product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, min_by

from marketloom.functions.delivery import is_delivered, wait_days
from marketloom.functions.numeric import (
    sum_money,
    nan_to_null,
    null_to_zero,
    safe_divide,
)
from marketloom.functions.stars import has_stars
from marketloom.operators.joins import join_lookup, union_by_name
from marketloom.operators.lookups import (
    category_translations,
    first_review_scores,
    product_categories,
    product_lines,
)
from marketloom.sources.dataset import Dataset
from marketloom.sources.schemas import PRODUCTS, ROW_NUMBER_COL

_WEIGHT_COL = "product_weight_g"
_DIMENSION_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")
_REVIEW_COLUMNS = ("share_of_five_stars", "share_of_one_stars", "review_score")


def product_attributes(data: Dataset) -> DataFrame:
    """Return every product with its English category, mass in kilograms and volume in litres.

    These replace their source columns. All other product columns pass through.
    """
    return _with_product_attributes(data, data.with_further_columns(PRODUCTS))


def sales(data: Dataset, corrected: bool = False) -> DataFrame:
    """Compute orders, units, mean price and revenue for every catalogue product, sold or not.

    By default revenue is estimated as order count times mean price, which omits additional units in
    the same order. With ``corrected`` it is the sum of the prices.
    """
    sales_totals = product_lines(data).groupBy("product_id").agg(*_sales_aggregates())
    product_ids = data.products.select("product_id")
    return product_ids.join(sales_totals, "product_id", "left").select(
        "product_id", *_sales_features(corrected)
    )


def review_shares(data: Dataset) -> DataFrame:
    """Compute star shares and mean score per product, using each reviewed order's first review."""
    reviewed_lines = join_lookup(
        product_lines(data), first_review_scores(data), "order_id"
    )
    return reviewed_lines.groupBy("product_id").agg(*_review_aggregates(count("*")))


def wait_times(data: Dataset) -> DataFrame:
    """Compute the mean days from purchase to delivery over each product's delivered orders."""
    delivered_lines = product_lines(data).join(_delivered_wait_times(data), "order_id")
    return delivered_lines.groupBy("product_id").agg(
        avg("wait_time").alias("wait_time")
    )


def training_table(data: Dataset, corrected: bool = False) -> DataFrame:
    """Build the feature table of all catalogue products: attributes, reviews, sales and wait time."""
    return _with_order_history(data, product_attributes(data), corrected)


def category_summary(data: Dataset, corrected: bool = False) -> DataFrame:
    """Aggregate the product feature table by English category, weighting all products equally.

    By default an order counts once for each of its products, and revenue is the mean of the mean
    prices times the units sold. With ``corrected`` both are computed from the order items.
    """
    summary = roll_up(
        _with_order_history(
            data, _with_product_attributes(data, data.products), corrected=False
        )
    )
    if not corrected:
        return summary

    corrected_totals = (
        data.order_items.join(product_categories(data), "product_id")
        .groupBy("category")
        .agg(
            count_distinct("order_id").alias("orders"),
            sum_money("price").alias("sales"),
        )
    )
    return (
        summary.join(corrected_totals, "category", "left")
        .withColumns(
            {
                "total_orders": null_to_zero("orders"),
                "total_revenue": null_to_zero("sales"),
            }
        )
        .drop("orders", "sales")
    )


def roll_up(product_table: DataFrame) -> DataFrame:
    """Compute the default :func:`category_summary` from an existing product feature table."""
    return (
        product_table.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(
            avg("product_mass_kg").alias("mean_product_mass"),
            avg("volume_litres").alias("mean_product_volume_litres"),
            avg("review_score").alias("mean_review_score"),
            avg("wait_time").alias("mean_wait_time"),
            F.sum("n_orders").alias("total_orders"),
            F.sum("n_items_sold").alias("total_items_sold"),
            avg("share_of_one_stars").alias("mean_share_of_one_stars"),
            avg("share_of_five_stars").alias("mean_share_of_five_stars"),
            avg("mean_price").alias("mean_price"),
        )
        .withColumn("total_revenue", col("mean_price") * col("total_items_sold"))
    )


def _with_product_attributes(data: Dataset, products: DataFrame) -> DataFrame:
    length, height, width = (nan_to_null(name) for name in _DIMENSION_COLUMNS)
    return (
        products.join(category_translations(data), "product_category_name", "left")
        .withColumns(
            {
                "product_mass_kg": nan_to_null(_WEIGHT_COL) / 1000,
                "volume_litres": length * height * width / 1000,
            }
        )
        .drop(ROW_NUMBER_COL, "product_category_name", _WEIGHT_COL, *_DIMENSION_COLUMNS)
    )


def _with_order_history(
    data: Dataset, products: DataFrame, corrected: bool
) -> DataFrame:
    """Add review, sales and wait time features with one scan of the items and one join to orders."""
    order_outcomes = (
        union_by_name(
            [
                data.reviews.select("order_id", ROW_NUMBER_COL, "review_score"),
                _delivered_wait_times(data),
            ]
        )
        .groupBy("order_id")
        .agg(
            F.min(ROW_NUMBER_COL).alias("first_review"),
            min_by("review_score", ROW_NUMBER_COL).alias("review_score"),
            F.max("wait_time").alias("wait_time"),
        )
    )
    product_metrics = (
        join_lookup(product_lines(data), order_outcomes, "order_id", "left")
        .groupBy("product_id")
        .agg(
            *_review_aggregates(count("first_review")),
            *_sales_aggregates(),
            avg("wait_time").alias("wait_time"),
        )
    )
    return products.join(product_metrics, "product_id", "left").select(
        products["*"], *_REVIEW_COLUMNS, *_sales_features(corrected), "wait_time"
    )


def _delivered_wait_times(data: Dataset) -> DataFrame:
    return data.orders.filter(is_delivered()).select(
        "order_id", wait_days().alias("wait_time")
    )


def _review_aggregates(reviewed_order_count: Column) -> list[Column]:
    """Return the review aggregate expressions over order lines.

    An order whose first review has a null score still counts as reviewed.
    """
    return [
        safe_divide(count_if(has_stars(5)), reviewed_order_count).alias(
            "share_of_five_stars"
        ),
        safe_divide(count_if(has_stars(1)), reviewed_order_count).alias(
            "share_of_one_stars"
        ),
        avg("review_score").alias("review_score"),
    ]


def _sales_aggregates() -> list[Column]:
    """Return the sales aggregate expressions over a product's lines (one line per order)."""
    return [
        count("*").alias("n_orders"),
        F.sum("numbered_units").alias("n_items_sold"),
        F.sum("priced_units").alias("priced_units"),
        F.sum("price_sum").alias("price_sum"),
    ]


def _sales_features(corrected: bool) -> list[Column]:
    """Derive sales features from the :func:`_sales_aggregates` columns (null for unsold products)."""
    mean_price = safe_divide(col("price_sum"), col("priced_units"))
    revenue = (
        null_to_zero("price_sum").cast("double")
        if corrected
        else col("n_orders") * mean_price
    )
    return [
        null_to_zero("n_orders").alias("n_orders"),
        null_to_zero("n_items_sold").alias("n_items_sold"),
        mean_price.alias("mean_price"),
        revenue.alias("total_revenue"),
    ]
