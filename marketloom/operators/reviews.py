"""Review-level features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketloom.functions.text import message_length
from marketloom.operators.joins import union_by_name
from marketloom.operators.lookups import product_categories
from marketloom.operators.ordering import first_per_key
from marketloom.sources.dataset import Dataset
from marketloom.sources.schemas import ROW_NUMBER_COL


def deduplicate_reviews(reviews: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the first row per ``review_id`` in export order, dropping later duplicates and edits."""
    return first_per_key(reviews, "review_id", ROW_NUMBER_COL, columns)


def message_lengths(data: Dataset) -> DataFrame:
    """Return each review's message length and score. An edited review has a row per variant."""
    length = message_length().alias("length_review")
    return data.reviews.select("review_id", length, "review_score").distinct()


def review_order_pairs(data: Dataset) -> DataFrame:
    """Return the distinct non-null ``review_id, order_id`` pairs."""
    # Downstream joins would each push down a different part of this filter. Applying all of it
    # here lets them reuse one scan and shuffle.
    linked_reviews = data.reviews.filter(
        col("review_id").isNotNull() & col("order_id").isNotNull()
    )
    return linked_reviews.select("review_id", "order_id").distinct()


def order_categories(data: Dataset) -> DataFrame:
    """Return distinct ``order_id, category`` pairs, with a null category for uncategorised items."""
    items = data.order_items.filter(col("order_id").isNotNull())
    categorised_items = items.join(product_categories(data), "product_id", "left")
    return categorised_items.select("order_id", "category").distinct()


def reviews_with_categories(data: Dataset) -> DataFrame:
    """Join each review to every English category in its order, without choosing a main category.

    An order with items but no review appears with a null ``review_id``.
    """
    return _join_order_categories(data, review_order_pairs(data))


def training_table(data: Dataset) -> DataFrame:
    """Build the review feature table.

    Combines :func:`reviews_with_categories` with each variant from :func:`message_lengths`.
    """
    # Join lengths first, so that unreviewed orders cannot cause skew on a null join key.
    return _join_order_categories(
        data, review_order_pairs(data).join(message_lengths(data), "review_id")
    )


def _join_order_categories(data: Dataset, reviews: DataFrame) -> DataFrame:
    """Left join order categories to reviews, as the union of an inner join and an anti join.

    An order has few categories but any number of reviews, and Spark can split a skewed key on the
    right side of an inner join but not of a left join.
    """
    categories = order_categories(data)
    reviewed = categories.join(reviews, "order_id")
    # The count makes Spark reuse the shared review-order pairs instead of rescanning the reviews.
    review_counts = (
        review_order_pairs(data).groupBy("order_id").count().filter(col("count") > 0)
    )
    unreviewed = categories.join(review_counts, "order_id", "left_anti")
    keys = ["review_id", "order_id"]
    category = col("category").alias("product_category_name")
    return union_by_name([reviewed, unreviewed]).select(
        *keys, category, *reviews.drop(*keys).columns
    )
