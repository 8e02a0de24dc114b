"""Review score analysis by delivery delay, message length and terms used."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    when,
)

from marketloom.functions.delivery import (
    DELIVERY_TIME_COL,
    ESTIMATED_DELIVERY_COL,
    delay_days,
    is_delivered,
)
from marketloom.functions.numeric import total, weighted_mean
from marketloom.functions.stars import has_stars, has_valid_score
from marketloom.functions.text import (
    MESSAGE_COL,
    TITLE_COL,
    message_length,
    tokenize_review,
)
from marketloom.operators.joins import join_lookup
from marketloom.operators.lookups import first_review_scores
from marketloom.operators.profiling import median_from_counts
from marketloom.operators.reviews import (
    order_categories,
    review_order_pairs,
    deduplicate_reviews,
)
from marketloom.sources.dataset import Dataset


def score_by_delay(data: Dataset) -> DataFrame:
    """Aggregate first-review scores of delivered orders by days late, rounding partial days up."""
    delivered_orders = data.orders.filter(
        is_delivered()
        & col(DELIVERY_TIME_COL).isNotNull()
        & col(ESTIMATED_DELIVERY_COL).isNotNull()
    ).select("order_id", ceil(delay_days()).cast("int").alias("days_late"))
    order_count = count("*")
    return (
        delivered_orders.join(first_review_scores(data), "order_id")
        .filter(col("review_score").isNotNull())
        .groupBy("days_late")
        .agg(
            order_count.alias("order_count"),
            avg("review_score").alias("mean_review_score"),
            (count_if(has_stars(1)) / order_count).alias("share_of_one_stars"),
            (count_if(has_stars(5)) / order_count).alias("share_of_five_stars"),
        )
    )


def lengths_by_category(data: Dataset) -> DataFrame:
    """Aggregate message lengths by category and score, counting each review once per category."""
    length = col("length")
    review_count = col("count")
    review_lengths = deduplicate_reviews(
        data.reviews.withColumn("length", message_length()), ["review_score", "length"]
    ).filter(col("review_score").isNotNull())
    review_categories = (
        order_categories(data)
        .filter(col("category").isNotNull())
        .join(review_order_pairs(data), "order_id")
        .select("review_id", "category")
        .distinct()
    )
    keys = ["category", "review_score"]
    length_counts = (
        join_lookup(review_categories, review_lengths, "review_id")
        .groupBy(*keys, "length")
        .count()
    )
    # Window partitions hold one row per distinct length, regardless of the number of reviews.
    window = Window.partitionBy(*keys)
    cumulative_counts = length_counts.withColumns(
        {
            "so_far": F.sum(review_count).over(window.orderBy(length)),
            "all": F.sum(review_count).over(window),
        }
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum(review_count).alias("review_count"),
        (total(when(length > 0, review_count)) / F.sum(review_count)).alias(
            "share_with_message"
        ),
        weighted_mean(length, review_count).alias("mean_length"),
        median_from_counts("length", col("so_far"), col("all")).alias("median_length"),
    )


def terms_by_score(data: Dataset) -> DataFrame:
    """Compute counts and mean score of the rated reviews containing each term, however rare."""
    return (
        deduplicate_reviews(data.reviews, ["review_score", TITLE_COL, MESSAGE_COL])
        .filter(has_valid_score() & coalesce(TITLE_COL, MESSAGE_COL).isNotNull())
        .select(
            "review_score", explode(array_distinct(tokenize_review())).alias("term")
        )
        .groupBy("term")
        .agg(
            count("*").alias("review_count"),
            count_if(has_stars(1)).alias("one_star"),
            count_if(has_stars(5)).alias("five_star"),
            avg("review_score").alias("mean_review_score"),
        )
    )
