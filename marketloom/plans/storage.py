"""Jobs that write tables and return the written data or a summary of it.

If ``output_dir`` is omitted, a job writes to a scratch directory that exists for the lifetime of
the Spark application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketloom.jobs import csv_intake, feature_build, order_updates
from marketloom.operators import audits
from marketloom.operators.joins import union_by_name
from marketloom.sources import csv_records, schemas
from marketloom.sources.csv_export import write_csv_table
from marketloom.sources.csv_folder import read_csv_table
from marketloom.sources.csv_text import SUFFIX
from marketloom.sources.dataset import load_parquet_dataset
from marketloom.sources.workspace import create_scratch_dir


def feature_tables_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five feature tables and return row counts, null counts and sums per column."""
    output_dir = output_dir or create_scratch_dir(spark, "features")
    return audits.nulls_and_sums(
        feature_build.build_feature_tables(spark, data_dir, output_dir)
    )


def table_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the reviews to CSV and read them back, treating only empty fields as null."""
    path = (
        f"{output_dir or create_scratch_dir(spark, 'export')}/{schemas.REVIEWS}{SUFFIX}"
    )
    write_csv_table(
        load_parquet_dataset(spark, data_dir).reviews, path, schemas.ROW_NUMBER_COL
    )
    return read_csv_table(
        spark, path, schemas.TABLES[schemas.REVIEWS], missing_marks=("",)
    )


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw review records, quarantine malformed ones and return the typed reviews."""
    records = load_parquet_dataset(spark, data_dir)[schemas.REVIEW_RECORDS]
    ingest_result = csv_intake.ingest_reviews(
        records, output_dir or create_scratch_dir(spark, "reviews")
    )
    return ingest_result.accepted.drop("record_no")


def order_csv_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw order records, quarantine invalid ones and return each one's validation status."""
    records = load_parquet_dataset(spark, data_dir)[schemas.ORDER_RECORDS]
    ingest_result = csv_intake.ingest_orders(
        records, output_dir or create_scratch_dir(spark, "orders")
    )
    accepted = ingest_result.accepted.withColumn("verdict", lit(csv_records.OK))
    return union_by_name([ingest_result.rejected.drop("csv_text"), accepted])


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update log in batches into a stored copy of the orders and return that table."""
    data = load_parquet_dataset(spark, data_dir)
    table = order_updates.get_or_create_orders_table(
        data, output_dir or create_scratch_dir(spark, "orders")
    )
    for batch in order_updates.split_update_log(data.order_updates, count=2):
        order_updates.merge_order_updates(table, batch)
    return table.read()


def order_training_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored order feature table from the update log and return it."""
    data = load_parquet_dataset(spark, data_dir)
    table = order_updates.get_or_create_order_features(
        data, output_dir or create_scratch_dir(spark, "features")
    )
    changed_orders = order_updates.get_latest_versions(data.order_updates)
    order_updates.refresh_order_features(table, data, changed_orders)
    return table.read()
