"""Feature tables and their components, per order, product, category, seller, review and customer."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import (
    customers,
    distances,
    orders,
    products,
    reviews,
    sellers,
)
from marketloom.sources.dataset import load_parquet_dataset


def order_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivered-order feature table: durations, first review, items, sellers, amounts."""
    return orders.training_table(load_parquet_dataset(spark, data_dir))


def order_training_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order feature table for all statuses, excluding orders with missing features."""
    return orders.training_table(
        load_parquet_dataset(spark, data_dir), delivered_only=False
    )


def order_training_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivered-order feature table with the mean seller-to-customer distance."""
    return orders.training_table(
        load_parquet_dataset(spark, data_dir), with_distance=True
    )


def order_training_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivered-order feature table with unit counts instead of summed item numbers."""
    return orders.training_table(load_parquet_dataset(spark, data_dir), corrected=True)


def order_timedeltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual wait time, expected wait time and delay of each delivered order."""
    return orders.delivery_times(load_parquet_dataset(spark, data_dir))


def order_timedeltas_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual wait time, expected wait time and delay of orders in any status."""
    return orders.delivery_times(
        load_parquet_dataset(spark, data_dir), delivered_only=False
    )


def order_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first review of each order, with its star rating flags and text."""
    return orders.first_reviews(load_parquet_dataset(spark, data_dir))


def order_num_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each order's item sequence numbers, which the feature table uses as its item count."""
    return orders.item_counts(load_parquet_dataset(spark, data_dir))


def order_num_items_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the units in each order."""
    return orders.item_counts(load_parquet_dataset(spark, data_dir), corrected=True)


def order_num_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct sellers in each order."""
    return orders.seller_counts(load_parquet_dataset(spark, data_dir))


def order_revenue_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total price and total freight of each order."""
    return orders.revenue_and_freight(load_parquet_dataset(spark, data_dir))


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each zip prefix."""
    return distances.zip_centroids(load_parquet_dataset(spark, data_dir))


def item_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seller-to-customer distance in kilometres for every unit sold."""
    return distances.item_distances(load_parquet_dataset(spark, data_dir))


def order_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's mean seller-to-customer distance in kilometres."""
    return distances.order_distances(load_parquet_dataset(spark, data_dir))


def product_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product feature table: listing, category, size, review shares, sales, wait time."""
    return products.training_table(load_parquet_dataset(spark, data_dir))


def product_training_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product feature table with revenue as the sum of prices."""
    return products.training_table(
        load_parquet_dataset(spark, data_dir), corrected=True
    )


def product_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its English category name, mass and volume."""
    return products.product_attributes(load_parquet_dataset(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed product's orders, units, mean price and revenue estimated from them."""
    return products.sales(load_parquet_dataset(spark, data_dir))


def product_sales_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed product's sales metrics with revenue as the sum of prices."""
    return products.sales(load_parquet_dataset(spark, data_dir), corrected=True)


def product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reviewed product's mean score and shares of five-star and one-star orders."""
    return products.review_shares(load_parquet_dataset(spark, data_dir))


def product_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wait time for each delivered product."""
    return products.wait_times(load_parquet_dataset(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the product feature table by English category name."""
    return products.category_summary(load_parquet_dataset(spark, data_dir))


def category_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category summary with distinct order counts and revenue as the sum of prices."""
    return products.category_summary(
        load_parquet_dataset(spark, data_dir), corrected=True
    )


def seller_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller feature table: tenure, sales, review shares, location, delivery durations."""
    return sellers.training_table(load_parquet_dataset(spark, data_dir))


def seller_training_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller feature table with unit counts and each reviewed order counted once."""
    return sellers.training_table(load_parquet_dataset(spark, data_dir), corrected=True)


def seller_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and state of every seller in the sellers table."""
    return sellers.seller_locations(load_parquet_dataset(spark, data_dir))


def seller_timedeltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's mean delivery durations over delivered orders."""
    return sellers.delivery_times(load_parquet_dataset(spark, data_dir))


def seller_timedeltas_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's mean delivery durations over orders in any status."""
    return sellers.delivery_times(
        load_parquet_dataset(spark, data_dir), delivered_only=False
    )


def seller_active_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's first and last sale time and tenure in months."""
    return sellers.active_dates(load_parquet_dataset(spark, data_dir))


def seller_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's orders, summed item numbers and revenue, in total and per order."""
    return sellers.sales(load_parquet_dataset(spark, data_dir))


def seller_sales_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's orders, unit count and revenue, in total and per order."""
    return sellers.sales(load_parquet_dataset(spark, data_dir), corrected=True)


def seller_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller review metrics, pairing each unit sold with every review of its order."""
    return sellers.review_shares(load_parquet_dataset(spark, data_dir))


def seller_reviews_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller review metrics, counting each reviewed order once."""
    return sellers.review_shares(load_parquet_dataset(spark, data_dir), corrected=True)


def review_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review feature table: orders, categories, message length and score."""
    return reviews.training_table(load_parquet_dataset(spark, data_dir))


def review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's message length and score."""
    return reviews.message_lengths(load_parquet_dataset(spark, data_dir))


def review_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to the English name of every product category in its order."""
    return reviews.reviews_with_categories(load_parquet_dataset(spark, data_dir))


def customer_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer feature table: location, recency, orders, spend, reviews, durations."""
    return customers.training_table(load_parquet_dataset(spark, data_dir))
