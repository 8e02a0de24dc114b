"""Approximate statistics from mergeable sketches, which are shuffled instead of the raw rows.

Sketches are merged in two stages, first by salt (shared by a range of adjacent partitions) and then
across salts, so that no single task receives a sketch from every partition of a large table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from marketloom.functions.clock import month_label, year_label
from marketloom.functions.delivery import DELIVERY_TIME_COL, is_delivered, wait_days
from marketloom.operators.lookups import (
    orders_with_purchase_month,
    product_categories,
    product_lines,
    with_customer_state,
)
from marketloom.operators.profiling import fill_missing_features, unpivot_numeric
from marketloom.sources.dataset import Dataset

ALL_TIME = "all"

_PARTITIONS_PER_SALT = 500
# 2**15 HyperLogLog registers give a standard error of 0.6% on distinct counts.
_HLL_BITS = 15
# KLL quantile sketch size: the normalised rank error is below 0.0008 with 99% confidence.
_KLL_SIZE = 4000
# A frequent-items sketch tracking m items over N rows has a count error below this factor * N / m.
_FREQUENT_ITEMS_ERROR = 2.7


def approximate_profile(tables: Sequence[DataFrame]) -> DataFrame:
    """Profile every column with exact counts and approximate distinct counts and quartiles."""
    value = col("value")
    partial_aggs = _group_by_with_salt(unpivot_numeric(tables), "feature").agg(
        count(value).alias("value_count"),
        count_if(value.isNull()).alias("null_count"),
        _distinct_sketch("value").alias("distinct"),
        kll_sketch_agg_double(value, _KLL_SIZE).alias("ranks"),
    )
    merged = partial_aggs.groupBy("feature").agg(
        F.sum("value_count").alias("value_count"),
        F.sum("null_count").alias("null_count"),
        _distinct_estimate("distinct").alias("distinct_estimate"),
        kll_merge_agg_double("ranks", _KLL_SIZE).alias("ranks"),
    )
    quartiles = _percentiles("ranks", "value_count", (25, 50, 75))
    stats = fill_missing_features(tables, merged.withColumns(quartiles).drop("ranks"))
    return stats.fillna(0, ["value_count", "null_count", "distinct_estimate"])


def wait_quantiles(
    data: Dataset, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate wait time percentiles of delivered orders per customer state, monthly and overall."""
    delivered = orders_with_purchase_month(data).filter(
        is_delivered() & col(DELIVERY_TIME_COL).isNotNull()
    )
    partial_aggs = _group_by_with_salt(
        with_customer_state(delivered, data.customers), "customer_state", "month"
    ).agg(
        count("*").alias("order_count"),
        kll_sketch_agg_double(wait_days(), _KLL_SIZE).alias("ranks"),
    )
    periods = array(month_label(col("month")), lit(ALL_TIME))
    return (
        partial_aggs.withColumn("period", explode(periods))
        .groupBy("customer_state", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            kll_merge_agg_double("ranks", _KLL_SIZE).alias("ranks"),
        )
        .withColumns(_percentiles("ranks", "order_count", percentiles))
        .drop("ranks")
    )


def approximate_category_counts(data: Dataset) -> DataFrame:
    """Count units and estimate distinct orders and customers per category.

    Results are rolled up by month, by year and overall. Unit counts are exact.
    """
    order_lines = (
        product_lines(data)
        .join(orders_with_purchase_month(data), "order_id")
        .join(product_categories(data), "product_id")
    )
    partial_aggs = _group_by_with_salt(order_lines, "category", "month").agg(
        F.sum("units").alias("item_rows"),
        _distinct_sketch("order_id").alias("orders"),
        _distinct_sketch("customer_id").alias("customers"),
    )
    periods = array(month_label(col("month")), year_label(col("month")), lit(ALL_TIME))
    return (
        partial_aggs.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            _distinct_estimate("orders").alias("orders_estimate"),
            _distinct_estimate("customers").alias("customers_estimate"),
        )
    )


def approximate_top_products(data: Dataset, share: float = 0.001) -> DataFrame:
    """Find products with at least ``share`` of all units sold, without shuffling by product ID.

    The sketch never undercounts, and it overcounts by less than ``share / 4`` of all units. There
    are therefore no false negatives, and no product below ``0.75 * share`` is returned.
    """
    max_items_tracked = lit(math.ceil(4 * _FREQUENT_ITEMS_ERROR / share))
    top_k = lit(math.ceil(2 / share))
    items = data.order_items.filter(col("product_id").isNotNull())
    partial_aggs = _group_by_with_salt(items).agg(
        count("*").alias("units"),
        call_function(
            "approx_top_k_accumulate", col("product_id"), max_items_tracked
        ).alias("sketch"),
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged = partial_aggs.groupBy(lit(ALL_TIME)).agg(
        F.sum("units").alias("total_units"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_products = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return merged.select(
        inline(top_products).alias("product_id", "units_estimate"), "total_units"
    ).filter(col("units_estimate") / col("total_units") >= share)


def _group_by_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    salt = floor(spark_partition_id() / _PARTITIONS_PER_SALT)
    return df.withColumn("_lane", salt).groupBy(*keys, "_lane")


def _distinct_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch does not support doubles and ignores empty strings.
    """
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_BITS
    )


def _distinct_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def _percentiles(
    sketch_col: str, count_col: str, percentiles: Sequence[int]
) -> dict[str, Column]:
    return {
        f"p{percentile}": when(
            col(count_col) > 0,
            kll_sketch_get_quantile_double(sketch_col, lit(percentile / 100)),
        )
        for percentile in percentiles
    }
