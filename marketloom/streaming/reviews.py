"""Streaming queries over reviews.

``folder`` is the output directory. For ``interval``, see :func:`marketloom.streaming.runtime.start`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from marketloom.functions.clock import SECONDS_PER_DAY, seconds_between
from marketloom.functions.delivery import (
    PURCHASE_TIME_COL,
    is_delivered,
    is_late,
    signed_delay_days,
)
from marketloom.functions.stars import NEGATIVE_SCORES, star_flags
from marketloom.functions.text import review_text
from marketloom.sources.files import StoragePath
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.schemas import ROW_NUMBER_COL
from marketloom.streaming.runtime import (
    StreamingTable,
    foreach_batch_exactly_once,
    aggregate_with_new_flag,
    add_stored_value,
    start,
)


def first_reviews(
    reviews: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Maintain each order's review count and the features of its first review in export order."""
    table = KeyedTable(reviews.sparkSession, folder, ["order_id"])
    review_cols = [ROW_NUMBER_COL, "review_score", "review_all"]
    # Any row can be the first review, but only a new review increments the count. Keying the state
    # by order and review keeps each entry small, regardless of how many reviews an order has.
    flagged_reviews = aggregate_with_new_flag(
        reviews.withColumn("review_all", review_text()),
        ["order_id", "review_id"],
        F.min(struct(review_cols)).alias("first"),
    )

    def merge_with_stored(updates: DataFrame) -> DataFrame:
        first_review = least(
            struct(review_cols), col("stored").dropFields("review_count")
        )
        review_count = add_stored_value("review_count").alias("review_count")
        return (
            updates.select("order_id", first_review.alias("first"), review_count)
            .select("order_id", "first.*", "review_count")
            .select(
                "order_id",
                ROW_NUMBER_COL,
                *star_flags(),
                *review_cols[1:],
                "review_count"
            )
        )

    def upsert_batch(batch: DataFrame, label: str) -> None:
        updates = batch.groupBy("order_id").agg(
            F.min("first").alias("first"), count_if("is_new").alias("review_count")
        )
        table.update(
            updates.select("order_id", "first.*", "review_count"),
            merge_with_stored,
            label,
        )

    return StreamingTable(
        foreach_batch_exactly_once(flagged_reviews, table, upsert_batch, interval),
        table.read,
    )


def late_delivery_alerts(
    orders: DataFrame,
    reviews: DataFrame,
    folder: str,
    interval: str | None = None,
    within_days: int = 90,
    spread: int = 8,
) -> StreamingTable:
    """Append one alert per negative review of a late delivery, regardless of which arrives first.

    Only late orders and negative reviews are held in the stream-stream join state.

    Args:
        within_days: Maximum number of days between the purchase and the review.
        spread: Number of salt buckets for the reviews of one order. Each late order is replicated
            that many times in the state. Must not change when the stream is restarted.
    """
    late_orders = orders.filter(
        is_delivered() & is_late() & col(PURCHASE_TIME_COL).isNotNull()
    ).select(
        "order_id",
        PURCHASE_TIME_COL,
        signed_delay_days().alias("delay_vs_expected"),
        explode(sequence(lit(0), lit(spread - 1))).alias("salt"),
    )
    review_cols = [
        ROW_NUMBER_COL,
        "review_id",
        "order_id",
        "review_score",
        "review_creation_date",
    ]
    salt = pmod(F.hash(ROW_NUMBER_COL), spread).alias("salt")
    negative_reviews = reviews.filter(
        col("review_score").isin(*NEGATIVE_SCORES)
    ).select(*review_cols, salt)
    seconds_to_review = seconds_between(PURCHASE_TIME_COL, "review_creation_date")
    alerts = (
        negative_reviews.join(late_orders, ["order_id", "salt"])
        .filter(seconds_to_review.between(0, within_days * SECONDS_PER_DAY))
        .select(*review_cols, "delay_vs_expected")
    )
    spark = alerts.sparkSession
    # The file sink records each batch's files in its metadata log, and readers see only those files.
    output_path = StoragePath(spark, folder) / "alerts"
    writer = alerts.writeStream.format("parquet").option("path", output_path.location)
    query = start(spark, writer, folder, interval)
    return StreamingTable(
        query, lambda: spark.read.schema(alerts.schema).parquet(output_path.location)
    )
