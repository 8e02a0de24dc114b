"""CSV ingestion jobs that validate the input once and write it as typed tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from marketloom.concurrency import run_concurrently
from marketloom.operators import orders
from marketloom.operators.quality import with_null_key_check
from marketloom.sources import csv_records, schemas
from marketloom.sources.csv_folder import read_csv_table
from marketloom.sources.csv_records import ValidatedRecords
from marketloom.sources.csv_text import SUFFIX
from marketloom.sources.dataset import Dataset, table_path
from marketloom.sources.files import StoragePath
from marketloom.sources.schemas import DatasetError
from marketloom.sources.workspace import checkpoint, create_scratch_dir, store


def convert_csv_tables(
    spark: SparkSession,
    csv_dir: str,
    parquet_dir: str,
    table_names: Sequence[str] = schemas.CORE_TABLES,
    multi_line: bool = True,
) -> Dataset:
    """Parse exported CSV tables once and write each as ``NAME.parquet``, overwriting old output.

    Every field is parsed, so a malformed value or a null key fails the job even if no feature uses
    it. If ``multi_line`` is false, each line is treated as one record.
    """

    def convert_table(name: str) -> DataFrame:
        source_path = table_path(StoragePath(spark, csv_dir), name, SUFFIX)
        df = read_csv_table(
            spark, source_path.location, schemas.TABLES[name], multi_line=multi_line
        )
        target_path = StoragePath(spark, parquet_dir) / f"{name}.parquet"
        return store(with_null_key_check(df, name), target_path)

    converted_tables = run_concurrently(
        spark, [partial(convert_table, name) for name in table_names]
    )
    return Dataset(dict(zip(table_names, converted_tables, strict=True)))


def build_order_features_from_csv(
    spark: SparkSession,
    csv_dir: str,
    delivered_only: bool = True,
    with_distance: bool = False,
) -> DataFrame:
    """Build the order feature table from a directory of exported CSV tables."""
    table_names = [schemas.ORDERS, schemas.ITEMS, schemas.REVIEWS]
    if with_distance:
        table_names += [schemas.SELLERS, schemas.CUSTOMERS, schemas.GEOLOCATION]
    dataset = convert_csv_tables(
        spark, csv_dir, create_scratch_dir(spark, "typed-tables"), table_names
    )
    return orders.training_table(dataset, delivered_only, with_distance)


def ingest_reviews(records: DataFrame, output_dir: str) -> ValidatedRecords:
    """Validate a batch of raw reviews and write the ``accepted`` and ``quarantine`` tables."""
    return _write_classified_records(
        checkpoint(csv_records.classify_reviews(records)), output_dir
    )


def ingest_orders(
    records: DataFrame, output_dir: str, strict: bool = False
) -> ValidatedRecords:
    """Validate a batch of raw orders and write the ``accepted`` and ``quarantine`` tables.

    With ``strict``, a malformed timestamp raises :class:`DatasetError` before either is written.
    """
    classified = checkpoint(csv_records.classify_orders(records))
    if strict:
        bad_timestamps = classified.filter(col("verdict") == csv_records.BAD_TIMESTAMP)
        bad_count, first_record_no = bad_timestamps.agg(
            count("*"), F.min("record_no")
        ).first()
        if bad_count:
            raise DatasetError(
                f"unreadable timestamps in {bad_count} records, first number {first_record_no}"
            )
    return _write_classified_records(classified, output_dir)


def _write_classified_records(
    classified: DataFrame, output_dir: str
) -> ValidatedRecords:
    spark = classified.sparkSession
    root = StoragePath(spark, output_dir)
    accepted, rejected = csv_records.split_by_verdict(classified)
    write_tasks = [
        partial(store, accepted, root / "accepted"),
        partial(store, rejected, root / "quarantine"),
    ]
    return ValidatedRecords(*run_concurrently(spark, write_tasks))
