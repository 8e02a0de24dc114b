"""Narrow intermediate tables that several operators join to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from marketloom.functions.clock import month_index
from marketloom.functions.delivery import PURCHASE_TIME_COL
from marketloom.operators.ordering import first_per_key
from marketloom.sources.dataset import Dataset
from marketloom.sources.schemas import ROW_NUMBER_COL

UNKNOWN_STATE = "unknown"


def order_lines(data: Dataset, group_col: str) -> DataFrame:
    """Aggregate items to one row per order and ``group_col`` (seller or product), keeping null keys.

    Joining lines instead of items shuffles less data and reduces skew from orders with many units.
    Spark prunes the aggregates that a query does not use, along with their source columns.
    """
    return data.order_items.groupBy("order_id", group_col).agg(
        count("*").alias("units"),
        count("order_item_id").alias("numbered_units"),
        F.sum("order_item_id").alias("item_number_sum"),
        count("price").alias("priced_units"),
        F.sum("price").alias("price_sum"),
        count("freight_value").alias("freighted_units"),
        F.sum("freight_value").alias("freight_sum"),
    )


def seller_lines(data: Dataset) -> DataFrame:
    """Return :func:`order_lines` by seller, excluding null ``seller_id``."""
    return order_lines(data, "seller_id").filter(col("seller_id").isNotNull())


def product_lines(data: Dataset) -> DataFrame:
    """Return :func:`order_lines` by product, excluding null ``product_id``."""
    return order_lines(data, "product_id").filter(col("product_id").isNotNull())


def items_sold_column(corrected: bool) -> str:
    """Return the name of the :func:`order_lines` column used for "items sold".

    The feature tables sum ``order_item_id``, so units numbered 1, 2 and 3 count as 6. The corrected
    metric counts them as 3.
    """
    return "numbered_units" if corrected else "item_number_sum"


def orders_with_purchase_month(data: Dataset) -> DataFrame:
    """Return the orders that have a purchase time, with its month index as ``month``."""
    dated_orders = data.orders.filter(col(PURCHASE_TIME_COL).isNotNull())
    return dated_orders.withColumn("month", month_index(PURCHASE_TIME_COL))


def first_review_scores(data: Dataset) -> DataFrame:
    """Return ``order_id, review_score`` for each order's first review, even if the score is null."""
    return first_per_key(data.reviews, "order_id", ROW_NUMBER_COL, ["review_score"])


def category_translations(data: Dataset) -> DataFrame:
    """Map each source ``product_category_name`` to its English ``category``."""
    english_name = col("product_category_name_english").alias("category")
    return data.translations.select("product_category_name", english_name)


def product_categories(data: Dataset) -> DataFrame:
    """Return ``product_id, category`` for the catalogue products that have an English category."""
    return (
        data.products.join(category_translations(data), "product_category_name")
        .filter(col("category").isNotNull())
        .select("product_id", "category")
    )


def with_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_state`` to batch or streaming orders, defaulting to ``unknown``."""
    states = customers.select("customer_id", "customer_state")
    return orders.join(states, "customer_id", "left").fillna(
        {"customer_state": UNKNOWN_STATE}
    )
