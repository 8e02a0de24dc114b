"""Streaming seller aggregations over order items. Orders are a static lookup table.

``folder`` is the output directory. For ``interval``, see :func:`marketloom.streaming.runtime.start`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, struct

from marketloom.functions.numeric import total
from marketloom.operators import spells
from marketloom.sources.keyed_table import KeyedTable
from marketloom.streaming.runtime import (
    StreamingTable,
    upsert_running_totals,
    foreach_batch_exactly_once,
    deduplicate_stream,
)


def running_sales(
    items: DataFrame, orders: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Maintain each seller's exact order count, unit count and revenue. Duplicate rows count once."""
    table = KeyedTable(items.sparkSession, folder, ["seller_id"])
    # Explode each row into two events: the unit sold, and a (seller, order) marker with a null
    # unit. A single deduplication pass then yields both the new units and the new orders.
    unit = struct(
        [name for name in items.columns if name not in ("seller_id", "order_id")]
    )
    events = items.filter(col("seller_id").isNotNull()).select(
        "seller_id", "order_id", explode(array(unit, lit(None))).alias("unit")
    )

    def upsert_batch(batch: DataFrame, label: str) -> None:
        aggregates = {
            "order_count": count_if(col("unit").isNull()),
            "unit_count": count("unit"),
            "_exact_revenue": F.sum("unit.price"),
        }
        sales = (
            batch.groupBy("seller_id", "order_id")
            .agg(*[expr.alias(name) for name, expr in aggregates.items()])
            # Unlike a semi join, an inner join lets Spark broadcast the batch side when it is small.
            .join(orders.select("order_id"), "order_id")
            .groupBy("seller_id")
            .agg(*[total(name).alias(name) for name in aggregates])
        )
        revenue = col("_exact_revenue").cast("double")
        derived_cols = {
            "revenue": revenue,
            "revenue_per_order": revenue / col("order_count"),
        }
        upsert_running_totals(sales, table, derived_cols, label)

    query = foreach_batch_exactly_once(
        deduplicate_stream(events), table, upsert_batch, interval
    )
    return StreamingTable(query, lambda: table.read().drop("_exact_revenue"))


def active_spells(
    items: DataFrame,
    orders: DataFrame,
    folder: str,
    interval: str | None = None,
    gap_days: int = spells.GAP_DAYS,
) -> StreamingTable:
    """Maintain each seller's activity sessions. A late-arriving row can merge two sessions.

    The output table is the only state: each batch is merged with the stored sessions of the sellers
    it contains. Without a watermark, Spark's built-in session windows would rewrite every session
    in every batch.
    """
    table = KeyedTable(items.sparkSession, folder, ["seller_id", "spell_start"])

    def upsert_batch(batch: DataFrame, label: str) -> None:
        partial_sessions = spells.build_partial_sessions(batch, orders, gap_days)
        stored_sessions = None
        if table.exists():
            stored_sessions = table.read(matching=batch.select("seller_id").distinct())
            partial_sessions = partial_sessions.unionByName(
                stored_sessions.select(partial_sessions.columns)
            )
        table.merge(
            spells.merge_sessions(partial_sessions, gap_days), stored_sessions, label
        )

    query = foreach_batch_exactly_once(
        items.select("order_id", "seller_id", "price"), table, upsert_batch, interval
    )
    return StreamingTable(query, lambda: table.read().drop(spells.EXACT_REVENUE_COL))
