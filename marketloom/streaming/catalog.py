"""Registry of streaming jobs and their input tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from marketloom.sources import schemas
from marketloom.sources.dataset import Dataset
from marketloom.sources.files import StoragePath
from marketloom.streaming import orders, reviews, sellers
from marketloom.streaming.runtime import (
    FILES_PER_BATCH,
    StreamingTable,
    read_table_stream,
)


class StreamJob(NamedTuple):
    """A streaming job's entry point, streaming source tables and static lookup tables."""

    start: Callable[..., StreamingTable]
    arriving: tuple[str, ...]
    lookups: tuple[str, ...] = ()


STREAMS = {
    "order_state": StreamJob(orders.order_state, (schemas.ORDER_UPDATES,)),
    "daily_orders": StreamJob(
        orders.daily_orders, (schemas.ORDERS,), (schemas.CUSTOMERS,)
    ),
    "first_reviews": StreamJob(reviews.first_reviews, (schemas.REVIEWS,)),
    "late_delivery_alerts": StreamJob(
        reviews.late_delivery_alerts, (schemas.ORDERS, schemas.REVIEWS)
    ),
    "running_sales": StreamJob(
        sellers.running_sales, (schemas.ITEMS,), (schemas.ORDERS,)
    ),
    "active_spells": StreamJob(
        sellers.active_spells, (schemas.ITEMS,), (schemas.ORDERS,)
    ),
}


def start_stream(
    spark: SparkSession,
    name: str,
    landing_folder: str,
    lookups: Dataset,
    output_folder: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingTable:
    """Start or resume a streaming job that reads Parquet files from ``landing_folder/TABLE``."""
    job = STREAMS[name]
    landing_path = StoragePath(spark, landing_folder)
    streams = [
        read_table_stream(
            spark, (landing_path / table).location, table, files_per_batch
        )
        for table in job.arriving
    ]
    return job.start(
        *streams, *[lookups[table] for table in job.lookups], output_folder, interval
    )
