"""Streaming jobs for orders and order updates.

``folder`` is the output directory. For ``interval``, see :mod:`marketloom.streaming.runtime`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, max_by, when

from marketloom.functions.clock import SECONDS_PER_DAY, seconds_between
from marketloom.functions.delivery import (
    DELIVERY_TIME_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TIME_COL,
    delay_days,
    delivery_counts,
    is_delivered,
    update_version,
    wait_days,
)
from marketloom.functions.numeric import safe_divide, total
from marketloom.operators.joins import join_lookup
from marketloom.operators.lookups import with_customer_state
from marketloom.sources.keyed_table import KeyedTable
from marketloom.streaming.runtime import (
    StreamingTable,
    upsert_running_totals,
    foreach_batch_exactly_once,
    add_stored_value,
    deduplicate_stream,
)


def order_state(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Maintain each order's latest status, wait, delay, version count and first delivery report.

    Updates are deduplicated, and an out-of-order update never overwrites a newer version.
    """
    table = KeyedTable(updates.sparkSession, folder, ["order_id"])
    versions_df = updates.select(
        "order_id",
        "update_id",
        "updated_at",
        "order_status",
        wait_days().alias("wait_time"),
        delay_days().alias("delay_vs_expected"),
    )
    state_cols = versions_df.columns[1:]
    first_delivered_col = "first_reported_delivered"

    def merge_state(state_df: DataFrame) -> DataFrame:
        stored = col("stored")
        is_stale = update_version() < update_version(stored)
        latest_values = {
            c: when(is_stale, stored[c]).otherwise(col(c)) for c in state_cols
        }
        return state_df.withColumns(
            {
                **latest_values,
                "version_count": add_stored_value("version_count"),
                first_delivered_col: least(
                    first_delivered_col, stored[first_delivered_col]
                ),
            }
        )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        state_df = batch_df.groupBy("order_id").agg(
            *[max_by(c, update_version()).alias(c) for c in state_cols],
            count("*").alias("version_count"),
            F.min(when(is_delivered(), col("updated_at"))).alias(first_delivered_col),
        )
        table.update(state_df, merge_state, label)

    return StreamingTable(
        foreach_batch_exactly_once(
            deduplicate_stream(versions_df), table, upsert_batch, interval
        ),
        table.read,
    )


def daily_orders(
    orders: DataFrame, customers: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Maintain order, delivery and late-delivery metrics by purchase date and customer state."""
    table = KeyedTable(orders.sparkSession, folder, ["purchase_date", "customer_state"])
    wait_seconds = when(
        is_delivered(), seconds_between(PURCHASE_TIME_COL, DELIVERY_TIME_COL)
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        # Filter to the batch's customers first so a small batch avoids shuffling the whole table.
        batch_customers_df = join_lookup(
            customers, batch_df.select("customer_id").distinct(), "customer_id"
        )
        daily_totals_df = (
            with_customer_state(batch_df, batch_customers_df)
            .groupBy(
                col(PURCHASE_TIME_COL).cast("date").alias("purchase_date"),
                "customer_state",
            )
            .agg(
                count("*").alias("order_count"),
                *delivery_counts(),
                count(wait_seconds).alias("_waits"),
                total(wait_seconds).alias("_wait_seconds"),
            )
        )
        mean_wait_days = (
            safe_divide(col("_wait_seconds"), col("_waits")) / SECONDS_PER_DAY
        )
        upsert_running_totals(
            daily_totals_df, table, {"mean_wait_time": mean_wait_days}, label
        )

    projected_df = orders.select(
        "customer_id",
        "order_status",
        PURCHASE_TIME_COL,
        DELIVERY_TIME_COL,
        ESTIMATED_DELIVERY_COL,
    )
    query = foreach_batch_exactly_once(
        projected_df.filter(col(PURCHASE_TIME_COL).isNotNull()),
        table,
        upsert_batch,
        interval,
    )
    return StreamingTable(query, lambda: table.read().drop("_waits", "_wait_seconds"))
