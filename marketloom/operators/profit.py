"""What-if analysis of removing unprofitable sellers from the marketplace."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, struct, when

from marketloom.functions.numeric import sum_money, null_to_zero, total
from marketloom.operators import sellers
from marketloom.operators.joins import join_lookup, union_by_name
from marketloom.operators.lookups import product_categories
from marketloom.operators.ordering import with_running_totals
from marketloom.sources.dataset import Dataset


@dataclass(frozen=True)
class BillingModel:
    """The marketplace's income and cost per seller.

    Both are expressions over the columns of
    :func:`marketloom.operators.sellers.compute_seller_features`, and null is treated as 0. Use
    decimal types if sellers with equal profit must tie exactly.
    """

    income: Column
    cost: Column

    @classmethod
    def from_rates(
        cls, commission: Decimal, monthly_fee: Decimal, one_star_cost: Decimal
    ) -> "BillingModel":
        """Build a model from a revenue commission, a monthly fee and a cost per one-star review."""
        months = col("months_on_platform").cast("int")
        return cls(
            income=col("exact_revenue") * commission + months * monthly_fee,
            cost=col("one_star") * one_star_cost,
        )


def seller_profits(data: Dataset, billing: BillingModel) -> DataFrame:
    """Return ``seller_id, profit`` for every seller with a dated sale."""
    profit = null_to_zero(billing.income) - null_to_zero(billing.cost)
    return sellers.compute_seller_features(data).select(
        "seller_id", profit.alias("profit")
    )


def profit_what_if(data: Dataset, billing: BillingModel) -> DataFrame:
    """Compute the profit after removing the ``k`` least profitable sellers, for every ``k`` from 0.

    ``is_best`` marks the smallest ``k`` that maximises the remaining profit.
    """
    profit = col("profit")
    removals = with_running_totals(
        seller_profits(data, billing),
        order_by=["profit", "seller_id"],
        totals={"k": lit(1), "removed_so_far": profit},
    )
    # Only removing a seller with negative profit raises the total, so the best k is their count.
    market_totals = struct(
        total(profit).alias("profit"), count_if(profit < 0).alias("best_k")
    )
    baseline = removals.sparkSession.range(1, numPartitions=1).toDF("k")
    remaining_profit = col("market.profit") - null_to_zero("removed_so_far")
    return (
        union_by_name([baseline, removals])
        .withColumn("market", removals.agg(market_totals).scalar())
        .select(
            "k",
            col("seller_id").alias("removed_seller_id"),
            profit.cast("double").alias("removed_profit"),
            remaining_profit.cast("double").alias("remaining_profit"),
            (col("k") == col("market.best_k")).alias("is_best"),
        )
    )


def removal_impact(data: Dataset, billing: BillingModel) -> DataFrame:
    """Compute the sellers, products and revenue lost per category by removing unprofitable sellers.

    A product is lost only if all of its sellers are removed.
    """
    unprofitable_sellers = (
        seller_profits(data, billing)
        .filter(col("profit") < 0)
        .select("seller_id", lit(True).alias("dropped"))
    )
    product_seller_revenue = (
        data.order_items.groupBy("product_id", "seller_id")
        .agg(F.sum("price").alias("revenue"))
        .join(product_categories(data), "product_id")
    )
    is_lost = col("dropped").isNotNull()
    # Grouping sets produce one row per seller in a category and one per product in a single pass.
    subtotals = (
        join_lookup(product_seller_revenue, unprofitable_sellers, "seller_id", "left")
        .groupingSets(
            [["category", "seller_id"], ["category", "product_id"]],
            "category",
            "seller_id",
            "product_id",
        )
        .agg(
            bool_and(is_lost).alias("lost"),
            F.sum("revenue").alias("revenue"),
            F.sum(when(is_lost, col("revenue"))).alias("revenue_lost"),
        )
    )
    is_seller = col("seller_id").isNotNull()
    is_product = col("product_id").isNotNull()
    return subtotals.groupBy("category").agg(
        count_if(is_seller).alias("seller_count"),
        count_if(is_seller & col("lost")).alias("sellers_dropped"),
        count_if(is_product).alias("product_count"),
        count_if(is_product & col("lost")).alias("products_lost"),
        sum_money(when(is_product, col("revenue"))).alias("revenue"),
        sum_money(when(is_product, col("revenue_lost"))).alias("revenue_lost"),
    )
