"""Reporting queries for dashboards and seller management decisions."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import (
    baskets,
    profit,
    reports,
    seller_history,
    sketches,
    spells,
)
from marketloom.operators.profit import BillingModel
from marketloom.sources.dataset import load_parquet_dataset

# Billing rates used by the what-if reports.
STANDARD_RATES = {
    "commission": Decimal("0.10"),
    "monthly_fee": Decimal(20),
    "one_star_cost": Decimal(100),
}


def monthly_marketplace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise orders, customers, sellers, revenue, deliveries and satisfaction per month."""
    return reports.monthly_summary(load_parquet_dataset(spark, data_dir))


def state_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, freight, wait time, lateness and distance by seller and customer state."""
    return reports.route_summary(load_parquet_dataset(spark, data_dir))


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return reports.top_products(load_parquet_dataset(spark, data_dir), per_category=10)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return baskets.co_purchase_pairs(
        load_parquet_dataset(spark, data_dir), min_baskets=2
    )


def wait_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 wait times per customer state, monthly and overall."""
    return sketches.wait_quantiles(load_parquet_dataset(spark, data_dir))


def category_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per category, by month, by year and overall."""
    return sketches.approximate_category_counts(load_parquet_dataset(spark, data_dir))


def top_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.1% of all units sold, using approximate counts."""
    return sketches.approximate_top_products(
        load_parquet_dataset(spark, data_dir), share=0.001
    )


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue to show how concentrated it is among the largest."""
    return seller_history.revenue_concentration(load_parquet_dataset(spark, data_dir))


def seller_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue over time for each monthly cohort of new sellers."""
    return seller_history.cohort_retention(load_parquet_dataset(spark, data_dir))


def seller_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics per seller, with rolling three-month revenue and review score."""
    return seller_history.monthly_trend(load_parquet_dataset(spark, data_dir))


def seller_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery history of each order's sellers as of the purchase time."""
    return seller_history.point_in_time_delivery_history(
        load_parquet_dataset(spark, data_dir), recent_days=90
    )


def seller_deadline_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed shipping deadlines per seller, and late deliveries with and without a miss."""
    return seller_history.deadline_compliance(load_parquet_dataset(spark, data_dir))


def seller_active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each seller's stored order items, splitting on inactivity gaps over 30 days."""
    return spells.active_spells(load_parquet_dataset(spark, data_dir))


def seller_profit_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute marketplace profit after removing the k least profitable sellers, for every k."""
    billing = BillingModel.from_rates(**STANDARD_RATES)
    return profit.profit_what_if(load_parquet_dataset(spark, data_dir), billing)


def seller_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-category impact of removing loss-making sellers."""
    billing = BillingModel.from_rates(**STANDARD_RATES)
    return profit.removal_impact(load_parquet_dataset(spark, data_dir), billing)
