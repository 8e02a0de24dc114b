"""Seller sessionization: group sales into sessions (spells) separated by inactivity gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, unix_date

from marketloom.functions.clock import SECONDS_PER_DAY, seconds_between
from marketloom.functions.delivery import PURCHASE_TIME_COL
from marketloom.functions.numeric import total
from marketloom.sources.dataset import Dataset

# An inactivity gap of more than this many days ends a session.
GAP_DAYS = 30

# Revenue as a decimal, so that it stays exact across repeated session merges.
EXACT_REVENUE_COL = "_exact_revenue"


def active_spells(data: Dataset, gap_days: int = GAP_DAYS) -> DataFrame:
    """Return each seller's sessions with their first and last purchase time, units and revenue."""
    partial_sessions = build_partial_sessions(data.order_items, data.orders, gap_days)
    return merge_sessions(partial_sessions, gap_days).drop(EXACT_REVENUE_COL)


def build_partial_sessions(
    items: DataFrame, orders: DataFrame, gap_days: int
) -> DataFrame:
    """Pre-aggregate items into one partial session per seller and ``gap_days`` tumbling window.

    No gap within a window is long enough to end a session, so the final result is unaffected. With
    the default gap, even the busiest seller is reduced to about 12 rows per year before sorting.
    """
    purchases = orders.select("order_id", PURCHASE_TIME_COL).filter(
        col(PURCHASE_TIME_COL).isNotNull()
    )
    time_bucket = floor(unix_date(col(PURCHASE_TIME_COL).cast("date")) / gap_days)
    return (
        items.filter(col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(count("*").alias("units"), F.sum("price").alias("price_sum"))
        .join(purchases, "order_id")
        .groupBy("seller_id", time_bucket.alias("period"))
        .agg(
            F.min(PURCHASE_TIME_COL).alias("spell_start"),
            F.max(PURCHASE_TIME_COL).alias("spell_end"),
            F.sum("units").alias("item_rows"),
            total("price_sum").cast("decimal(38,2)").alias(EXACT_REVENUE_COL),
        )
        .drop("period")
    )


def merge_sessions(sessions: DataFrame, gap_days: int) -> DataFrame:
    """Merge each seller's sessions that overlap or are at most ``gap_days`` apart.

    The input may contain both partial and previously merged sessions.
    """
    seller_window = Window.partitionBy("seller_id").orderBy("spell_start")
    preceding_window = seller_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_session = (
        seconds_between("sold_until", "spell_start") > gap_days * SECONDS_PER_DAY
    )
    return (
        sessions.withColumn("sold_until", F.max("spell_end").over(preceding_window))
        .withColumn("spell", count_if(is_new_session).over(seller_window))
        .groupBy("seller_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("item_rows").alias("item_rows"),
            F.sum(EXACT_REVENUE_COL).cast("double").alias("revenue"),
            F.sum(EXACT_REVENUE_COL).alias(EXACT_REVENUE_COL),
        )
        .drop("spell")
    )
