"""Restartable job that builds and writes all feature tables."""

import hashlib
import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.concurrency import run_concurrently
from marketloom.operators import orders, products, quality, reviews, sellers
from marketloom.sources import schemas
from marketloom.sources.dataset import Dataset, load_parquet_dataset, table_path
from marketloom.sources.files import StoragePath
from marketloom.sources.workspace import store

logger = logging.getLogger(__name__)

# Tables built concurrently from the input dataset.
FEATURE_TABLES = {
    "order_training": orders.training_table,
    "product_training": products.training_table,
    "seller_training": sellers.training_table,
    "review_training": reviews.training_table,
}

# Tables derived from a stored feature table, as name -> (source table, transform).
DERIVED_TABLES = {"category_summary": ("product_training", products.roll_up)}

INPUT_TABLES = (
    schemas.ORDERS,
    schemas.ITEMS,
    schemas.REVIEWS,
    schemas.PRODUCTS,
    schemas.TRANSLATIONS,
    schemas.SELLERS,
)

# Marker file in the output directory: the id of the build in progress, or empty once it completes.
_OPEN_BUILD = "_OPEN_BUILD"
# Marker file in each table directory: the id of the build that finished writing the table.
_BUILT_BY = "_BUILT_BY"


def build_feature_tables(
    spark: SparkSession, input_folder: str, output_folder: str
) -> dict[str, DataFrame]:
    """Validate a Parquet dataset, write its five feature tables and return the stored tables.

    If the previous run was interrupted and the input is unchanged, its completed tables are
    reused. Otherwise all five are overwritten.

    Raises:
        DatasetError: If a table violates its declared schema or keys. Raised before any write.
    """
    dataset = load_parquet_dataset(spark, input_folder)
    quality.validate_schemas(dataset, INPUT_TABLES, optional_too=False)
    quality.validate_keys(dataset, INPUT_TABLES)

    output = StoragePath(spark, output_folder)
    build_id = _get_or_create_build_id(
        output, _compute_input_fingerprint(StoragePath(spark, input_folder))
    )

    def load_or_build(
        name: str, transform: Callable, source: Dataset | DataFrame
    ) -> DataFrame:
        table_dir = output / name
        if (table_dir / _BUILT_BY).read_text() == build_id:
            logger.info("Keeping %s from the interrupted run", name)
            return spark.read.parquet(table_dir.pattern)
        logger.info("Building %s", name)
        stored_df = store(transform(source), table_dir)
        (table_dir / _BUILT_BY).write_text(build_id)
        return stored_df

    build_tasks = [
        partial(load_or_build, name, transform, dataset)
        for name, transform in FEATURE_TABLES.items()
    ]
    tables = dict(
        zip(FEATURE_TABLES, run_concurrently(spark, build_tasks), strict=True)
    )
    for name, (source_name, transform) in DERIVED_TABLES.items():
        tables[name] = load_or_build(name, transform, tables[source_name])
    (output / _OPEN_BUILD).write_text("")
    return tables


def _compute_input_fingerprint(input_dir: StoragePath) -> str:
    paths = [table_path(input_dir, name, ".parquet") for name in INPUT_TABLES]
    manifest = "\n".join(f"{path.location} {path.stamp()}" for path in paths)
    return hashlib.sha256(manifest.encode()).hexdigest()


def _get_or_create_build_id(output: StoragePath, fingerprint: str) -> str:
    """Return the id of the unfinished build with this input fingerprint, or record a new id."""
    marker = output / _OPEN_BUILD
    build_id = marker.read_text() or ""
    if not build_id.startswith(fingerprint):
        build_id = f"{fingerprint}-{uuid.uuid4().hex}"
        marker.write_text(build_id)
    return build_id
