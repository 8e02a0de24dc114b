"""Exploratory queries: data quality checks, profiles, distributions and review score analysis."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.delivery import (
    is_delivered,
    order_duration_columns,
    signed_delay_days,
    wait_days,
)
from marketloom.functions.text import message_length
from marketloom.operators import (
    orders,
    profiling,
    quality,
    review_groups,
    review_insights,
    sketches,
    zip_medians,
)
from marketloom.sources.dataset import Dataset, load_parquet_dataset

HISTOGRAM_WIDTHS = {
    "wait_time": 1,
    "signed_delay": 1,
    "price": 10,
    "freight_value": 5,
    "length_review": 20,
}


def dataset_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each table's schema, then report nulls, duplicates and orphans per key column."""
    data = load_parquet_dataset(spark, data_dir)
    quality.validate_schemas(data)
    return quality.key_report(data)


def order_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and out-of-sequence order timestamps that would distort waits and delays."""
    return quality.timestamp_violations(load_parquet_dataset(spark, data_dir))


def order_training_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order excluded from the order feature table, with the reason."""
    return quality.training_exclusions(load_parquet_dataset(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric columns and delivery durations.

    Covers counts, range, mean, dispersion and median.
    """
    return profiling.numeric_profile(
        _select_numeric_columns(load_parquet_dataset(spark, data_dir))
    )


def feature_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles of the numeric columns and delivery durations.

    Uses sketches to avoid shuffling raw values.
    """
    return sketches.approximate_profile(
        _select_numeric_columns(load_parquet_dataset(spark, data_dir))
    )


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent statuses, categories, cities and states, with their shares."""
    data = load_parquet_dataset(spark, data_dir)
    tables = [
        data.orders.select("order_status"),
        data.products.select("product_category_name"),
        data.sellers.select("seller_city", "seller_state"),
        data.customers.select("customer_city", "customer_state"),
    ]
    return profiling.categorical_profile(tables, top=10)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of wait time, delay, price, freight and review length."""
    data = load_parquet_dataset(spark, data_dir)
    delivered = data.orders.filter(is_delivered())
    tables = [
        delivered.select(
            wait_days().alias("wait_time"), signed_delay_days().alias("signed_delay")
        ),
        data.order_items.select("price", "freight_value"),
        data.reviews.select(message_length().alias("length_review")),
    ]
    return profiling.histograms(tables, HISTOGRAM_WIDTHS)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations among numeric order features and review score."""
    training_df = orders.training_table(
        load_parquet_dataset(spark, data_dir), with_distance=True
    )
    return profiling.correlations(
        training_df, [*orders.NUMERIC_FEATURES, "review_score"]
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise review scores by delivery delay in days."""
    return review_insights.score_by_delay(load_parquet_dataset(spark, data_dir))


def category_review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise review message length by category and score."""
    return review_insights.lengths_by_category(load_parquet_dataset(spark, data_dir))


def review_terms_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every term used in reviews, with the scores of the reviews that contain it."""
    return review_insights.terms_by_score(load_parquet_dataset(spark, data_dir))


def review_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of orders linked by shared reviews, where a review is counted more than once."""
    return review_groups.order_groups(load_parquet_dataset(spark, data_dir))


def zip_median_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip prefix's geometric median, which unlike the mean is robust to outliers."""
    return zip_medians.compute_geometric_medians(load_parquet_dataset(spark, data_dir))


def _select_numeric_columns(data: Dataset) -> list[DataFrame]:
    return [
        data.order_items.select("order_item_id", "price", "freight_value"),
        data.reviews.select("review_score"),
        data.products.drop("product_id", "product_category_name"),
        data.orders.select(order_duration_columns()),
    ]
