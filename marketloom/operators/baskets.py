"""Market basket analysis of co-purchased products. A basket is an order's set of distinct products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    lit,
    stack,
    when,
)

from marketloom.operators.joins import join_lookup
from marketloom.operators.ordering import top_n_per_group
from marketloom.sources.dataset import Dataset
from marketloom.sources.workspace import materialize


def co_purchase_pairs(data: Dataset, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, in both directions.

    ``confidence`` is the share of the product's baskets that also contain the other product.
    ``lift`` is the confidence divided by the other product's share of all baskets.

    Prefix filtering keeps the counts exact without expanding a very large basket into all of its
    pairs. If two products share ``min_baskets`` baskets, the smallest of those is not among the
    ``min_baskets - 1`` largest baskets of either product. Each product's largest baskets are
    therefore deferred: candidate pairs are generated from the remaining baskets, and the deferred
    baskets are checked only for those candidates.
    """
    if min_baskets < 1:
        raise ValueError("A pair must share at least one basket")
    basket_items = materialize(
        data.order_items.select("order_id", "product_id").dropna().distinct()
    )
    basket_sizes = basket_items.groupBy("order_id").count()
    by_size_desc = [desc("count"), "order_id"]
    items_with_size = join_lookup(basket_items, basket_sizes, "order_id")
    deferred_baskets = (
        top_n_per_group(
            items_with_size, "product_id", by_size_desc, min_baskets - 1, "rank"
        )
        .groupBy("product_id")
        .agg(collect_list("order_id").alias("aside"))
    )
    frequent_products = materialize(
        basket_items.groupBy("product_id")
        .count()
        .filter(col("count") >= min_baskets)
        .join(deferred_baskets, "product_id", "left")
        .withColumn("aside", coalesce("aside", array()))
    )

    is_deferred = array_contains("aside", col("order_id"))
    remaining_items = (
        join_lookup(basket_items, frequent_products, "product_id")
        .filter(~is_deferred)
        .select(basket_items.columns)
    )
    candidate_pairs = (
        remaining_items.toDF("order_id", "a")
        .join(remaining_items.toDF("order_id", "b"), "order_id")
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("met"))
    )
    for side in "ab":
        candidate_pairs = join_lookup(
            candidate_pairs,
            frequent_products.toDF(side, f"{side}_orders", f"{side}_aside"),
            side,
        )
    # A basket deferred for one product counts towards the pair if it contains the other product.
    other_product = when(
        array_contains("a_aside", col("order_id")), col("b")
    ).otherwise(col("a"))
    pair_cols = ["a", "b", "a_orders", "b_orders"]
    both_directions = stack(lit(2), *pair_cols, "b", "a", "b_orders", "a_orders")
    output_cols = ["product_id", "other_product_id", "product_orders", "other_orders"]
    confidence = col("pair_orders") / col("product_orders")
    lift = confidence * basket_sizes.count() / col("other_orders")
    return (
        candidate_pairs.withColumn(
            "order_id", explode_outer(array_union("a_aside", "b_aside"))
        )
        .withColumn("product_id", other_product)
        .join(
            basket_items.withColumn("is_shared", lit(True)),
            ["order_id", "product_id"],
            "left",
        )
        .groupBy(pair_cols)
        .agg((F.max("met") + count("is_shared")).alias("pair_orders"))
        .filter(col("pair_orders") >= min_baskets)
        .select("pair_orders", both_directions.alias(*output_cols))
        .select(*output_cols[:2], "pair_orders", *output_cols[2:])
        .withColumns({"confidence": confidence, "lift": lift})
    )
