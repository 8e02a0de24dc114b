"""Predefined regression, prediction and clustering queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketloom.models import (
    delivery,
    effects,
    linear,
    logistic,
    segments,
    sentiment,
    topics,
)
from marketloom.operators import orders, reviews, sellers
from marketloom.sources.dataset import load_parquet_dataset

# Predictive models are trained on data before this timestamp and score the data from then on.
CUTOFF = datetime(2023, 7, 1)

_DIAGNOSTICS = ("t_value", "variance_inflation")


def feature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of order review score on wait time."""
    training_df = orders.training_table(load_parquet_dataset(spark, data_dir))
    return linear.fit_least_squares(training_df, "review_score", ["wait_time"]).drop(
        *_DIAGNOSTICS
    )


def review_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress review score on all standardised order features to compare their effect sizes."""
    training_df = orders.training_table(
        load_parquet_dataset(spark, data_dir), with_distance=True
    )
    return linear.fit_least_squares(
        training_df, "review_score", orders.NUMERIC_FEATURES, standardise=True
    )


def star_rating_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regressions of one- and five-star ratings on wait time, delay and seller count."""
    return logistic.fit_logistic_regressions(
        orders.training_table(load_parquet_dataset(spark, data_dir)),
        targets=["dim_is_one_star", "dim_is_five_star"],
        features=["wait_time", "delay_vs_expected", "number_of_sellers"],
    )


def category_wait_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress review score on wait time per category to show where waiting lowers scores most."""
    data = load_parquet_dataset(spark, data_dir)
    categories = reviews.order_categories(data).filter(col("category").isNotNull())
    training_df = orders.training_table(data).join(categories, "order_id")
    return linear.fit_lines_by_group(
        training_df, "category", target="review_score", feature="wait_time"
    )


def seller_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress seller review score on handling time, transit time, tenure and order value.

    Sellers are weighted by order count.
    """
    coefficients = linear.fit_least_squares(
        sellers.compute_seller_features(load_parquet_dataset(spark, data_dir)),
        target="review_score",
        features=[
            "seller_to_carrier",
            "carrier_to_customer",
            "months_on_platform",
            "revenue_per_order",
        ],
        weight="order_count_x",
    )
    return coefficients.drop(*_DIAGNOSTICS)


def seller_product_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seller and product effects on review scores, each controlling for the other."""
    return effects.fit_seller_and_product_effects(
        load_parquet_dataset(spark, data_dir), penalty=10.0
    )


def wait_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the wait time of each order placed since the cutoff."""
    return delivery.forecast_waits(load_parquet_dataset(spark, data_dir), CUTOFF)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of late delivery for each order placed since the cutoff."""
    return delivery.late_risks(load_parquet_dataset(spark, data_dir), CUTOFF)


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each review that was written since the cutoff or has no date."""
    return sentiment.score_reviews(load_parquet_dataset(spark, data_dir), CUTOFF)


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into five segments by volume, tenure, review score and wait time."""
    return segments.cluster_sellers(load_parquet_dataset(spark, data_dir), segments=5)


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from negative reviews, with the topic distribution per seller and product."""
    return topics.complaint_topics(load_parquet_dataset(spark, data_dir))
