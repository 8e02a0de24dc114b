"""Exact exploratory statistics: profiles, histograms and correlations.

Each aggregates to value counts first, so that a heavily skewed value is reduced to a single row
before any sort.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    isnan,
    rint,
    sqrt,
    when,
)

from marketloom.concurrency import run_concurrently
from marketloom.functions.numeric import (
    clamp,
    nan_to_null,
    safe_divide,
    total,
    weighted_mean,
)
from marketloom.operators.joins import union_by_name
from marketloom.operators.moments import compute_moments
from marketloom.operators.ordering import with_running_totals, top_n_per_group
from marketloom.sources.workspace import checkpoint, materialize, create_small_dataframe

# Values are rounded to this many decimals before ranking, so floating-point error cannot break ties.
RANK_DECIMALS = 6
# Broadcast a column's rank lookup if it has at most this many distinct values (16 bytes each).
_BROADCAST_RANKS = 500_000


def unpivot_numeric(tables: Sequence[DataFrame]) -> DataFrame:
    """Unpivot the tables to ``feature, value`` rows, casting to double and replacing NaN with null."""
    return union_by_name(
        _unpivot_columns(
            table.select([nan_to_null(name).alias(name) for name in table.columns])
        )
        for table in tables
    )


def fill_missing_features(tables: Sequence[DataFrame], stats: DataFrame) -> DataFrame:
    """Return the per-feature statistics, adding a row of nulls for each column of an empty table."""
    names = [(name,) for table in tables for name in table.columns]
    features = create_small_dataframe(stats.sparkSession, names, "feature string")
    return features.join(stats, "feature", "left")


def median_from_counts(
    value_col: str, rows_so_far: Column, total_rows: Column
) -> Column:
    """Build an aggregate for the exact median from distinct values and their cumulative counts."""
    lower = F.min(when(2 * rows_so_far >= total_rows, col(value_col)))
    upper = F.min(when(2 * rows_so_far > total_rows, col(value_col)))
    return lower / 2 + upper / 2


def numeric_profile(tables: Sequence[DataFrame]) -> DataFrame:
    """Compute counts, range, mean, sample standard deviation and median for every column."""
    value = col("value")
    non_null_count = when(value.isNotNull(), col("count"))
    value_counts = with_running_totals(
        unpivot_numeric(tables).groupBy("feature", "value").count(),
        order_by=["value"],
        totals={"rows_so_far": non_null_count},
        group_by=["feature"],
    )
    # Clamping makes the mean of a constant column exact, so its standard deviation is exactly 0.
    mean = clamp(weighted_mean(value, non_null_count), F.min(value), F.max(value))
    feature_means = value_counts.groupBy("feature").agg(
        total(non_null_count).alias("values"), mean.alias("mean")
    )
    n_values = F.max("values")
    sum_of_squares = F.sum(non_null_count * (value - col("mean")) ** 2)
    stats = (
        # The broadcast side has one row per profiled column.
        value_counts.join(broadcast(feature_means), "feature")
        .groupBy("feature")
        .agg(
            n_values.alias("value_count"),
            (F.sum("count") - n_values).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max("mean").alias("mean_value"),
            sqrt(safe_divide(sum_of_squares, n_values - 1)).alias("stddev_value"),
            median_from_counts("value", col("rows_so_far"), col("values")).alias(
                "median_value"
            ),
        )
    )
    count_cols = ["value_count", "null_count", "distinct_count"]
    return fill_missing_features(tables, stats).fillna(0, count_cols)


def categorical_profile(tables: Sequence[DataFrame], top: int = 10) -> DataFrame:
    """Return the most frequent values of each string column, with its null and distinct counts."""
    is_null = col("value").isNull()
    value_counts = (
        union_by_name(_unpivot_columns(table) for table in tables)
        .groupBy("feature", "value")
        .count()
    )
    column_stats = value_counts.groupBy("feature").agg(
        total(when(~is_null, col("count"))).alias("filled"),
        total(when(is_null, col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
    )
    # Null is ranked last and dropped afterwards, so that both branches share one shuffle.
    most_common_first = [is_null, desc("count"), "value"]
    return (
        top_n_per_group(value_counts, "feature", most_common_first, top, "value_rank")
        .filter(~is_null)
        .join(column_stats, "feature")
        .select(
            "feature",
            "value_rank",
            col("value").alias("feature_value"),
            col("count").alias("row_count"),
            safe_divide(col("count"), col("filled")).alias("share"),
            "null_count",
            "distinct_count",
        )
    )


def histograms(tables: Sequence[DataFrame], bin_widths: Mapping[str, int]) -> DataFrame:
    """Compute row counts and cumulative shares in fixed-width bins for every column."""

    def bin_start(name: str) -> Column:
        start = floor(col(name) / bin_widths[name]).cast("bigint") * bin_widths[name]
        return when(~isnan(name), start).alias(name)

    bins = (
        union_by_name(
            _unpivot_columns(table.select([bin_start(name) for name in table.columns]))
            for table in tables
        )
        .groupBy("feature", col("value").alias("bin_start"))
        .agg(count("value").alias("row_count"))
        .filter(col("row_count") > 0)
    )
    # Window partitions hold one row per bin, regardless of the input size.
    feature_window = Window.partitionBy("feature")
    cumulative_count = F.sum("row_count").over(feature_window.orderBy("bin_start"))
    return bins.withColumn(
        "cumulative_share", cumulative_count / F.sum("row_count").over(feature_window)
    )


def correlations(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations over rows with no missing features."""
    names = sorted(features)
    spark = table.sparkSession
    complete_rows = materialize(
        table.select([nan_to_null(name).alias(name) for name in names]).dropna()
    )
    value_moments, rank_moments = run_concurrently(
        spark,
        [
            lambda: compute_moments(complete_rows, names),
            lambda: compute_moments(checkpoint(average_ranks(complete_rows)), names),
        ],
    )
    pairs = [
        (
            names[i],
            names[j],
            value_moments.count,
            value_moments.correlation(i, j),
            rank_moments.correlation(i, j),
        )
        for i, j in combinations(range(len(names)), 2)
    ]
    schema = "feature_a string, feature_b string, n_rows bigint, pearson double, spearman double"
    return create_small_dataframe(spark, pairs, schema)


def average_ranks(df: DataFrame) -> DataFrame:
    """Replace each value with its rank within its column. Ties get the mean of their ranks."""
    names = df.columns
    ranked = df.select(
        [rint(col(name) * 10**RANK_DECIMALS).alias(name) for name in names]
    )
    value_counts = with_running_totals(
        _unpivot_columns(ranked).groupBy("feature", "value").count(),
        order_by=["value"],
        totals={"last_rank": col("count")},
        group_by=["feature"],
    )
    mean_rank = col("last_rank") - (col("count") - 1) / 2
    ranks = materialize(
        value_counts.select("feature", "value", mean_rank.alias("_rank"))
    )
    distinct_counts = dict(ranks.groupBy("feature").count().collect())
    for name in names:
        lookup = ranks.filter(col("feature") == name).select(
            col("value").alias(name), "_rank"
        )
        if distinct_counts.get(name, 0) <= _BROADCAST_RANKS:
            lookup = broadcast(lookup)
        ranked = ranked.join(lookup, name).drop(name).withColumnRenamed("_rank", name)
    return ranked.select(names)


def _unpivot_columns(table: DataFrame) -> DataFrame:
    return table.unpivot([], table.columns, "feature", "value")
