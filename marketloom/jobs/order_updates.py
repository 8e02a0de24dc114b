"""Incrementally merge order updates into stored tables without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from marketloom.functions.delivery import update_version
from marketloom.operators import orders
from marketloom.operators.joins import join_lookup
from marketloom.sources import schemas
from marketloom.sources.dataset import Dataset
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.workspace import materialize

_ORDER_COLUMNS = list(schemas.TABLES[schemas.ORDERS].columns)


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order as a whole row, so updates can set values to null."""
    payload = struct(*_ORDER_COLUMNS[1:], "update_id", "updated_at")
    latest = updates.groupBy("order_id").agg(
        max_by(payload, update_version()).alias("latest")
    )
    return latest.select("order_id", "latest.*")


def split_update_log(updates: DataFrame, count: int) -> list[DataFrame]:
    """Split the log into batches by ``update_id`` range, so a failure loses at most one batch."""
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    range_size = (max_id - min_id) // count + 1
    return [
        updates.filter(
            col("update_id").between(start, min(start + range_size - 1, max_id))
        )
        for start in range(min_id, max_id + 1, range_size)
    ]


def get_or_create_orders_table(dataset: Dataset, path: str) -> KeyedTable:
    """Return the stored orders table, initialising it from the dataset if it does not exist."""
    table = KeyedTable(dataset.orders.sparkSession, path, ["order_id"])
    if not table.exists():
        null_version_columns = {
            "update_id": lit(None).cast("bigint"),
            "updated_at": lit(None).cast("timestamp_ntz"),
        }
        table.replace(
            dataset.orders.select(_ORDER_COLUMNS).withColumns(null_version_columns)
        )
    return table


def merge_order_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert the order versions in a batch that are newer than the stored ones.

    The merge is idempotent, so batches may overlap, repeat or arrive out of order. To recover from
    a failure, rerun the batch.
    """
    stored = col("stored")
    is_newer = stored["update_id"].isNull() | (
        update_version() > update_version(stored)
    )
    table.update(
        get_latest_versions(updates), lambda versions: versions.filter(is_newer)
    )


def get_or_create_order_features(dataset: Dataset, path: str) -> KeyedTable:
    """Return the stored order feature table, building it from the dataset if it does not exist."""
    table = KeyedTable(dataset.orders.sparkSession, path, ["order_id"])
    if not table.exists():
        table.replace(
            orders.training_table(dataset).withColumn("refreshed", lit(False))
        )
    return table


def refresh_order_features(
    table: KeyedTable, dataset: Dataset, changed_orders: DataFrame
) -> None:
    """Recompute features for the changed orders only, and mark them as ``refreshed``.

    Orders that qualify for the feature table are upserted; those that no longer do are deleted.

    Args:
        changed_orders: The current version of each changed order; see :func:`get_latest_versions`.
    """
    changed_df = materialize(changed_orders.select(_ORDER_COLUMNS))
    affected_dataset = dataset.replacing(
        {
            schemas.ORDERS: changed_df,
            schemas.ITEMS: join_lookup(
                dataset.order_items, changed_df, "order_id", "left_semi"
            ),
            schemas.REVIEWS: join_lookup(
                dataset.reviews, changed_df, "order_id", "left_semi"
            ),
        }
    )
    table.merge(
        orders.training_table(affected_dataset).withColumn("refreshed", lit(True)),
        changed_df,
    )


def apply_order_updates(dataset: Dataset, updates: DataFrame, output_dir: str) -> None:
    """Apply a batch of updates to the ``orders`` and ``order_training`` tables in ``output_dir``.

    Features are recomputed from the latest stored versions rather than from the batch, so a stale,
    late-arriving update changes neither table.
    """
    root = output_dir.rstrip("/")
    orders_table = get_or_create_orders_table(dataset, f"{root}/orders")
    features_table = get_or_create_order_features(dataset, f"{root}/order_training")
    merge_order_updates(orders_table, updates)
    updated_order_ids = materialize(updates.select("order_id").distinct())
    refresh_order_features(
        features_table, dataset, orders_table.read(matching=updated_order_ids)
    )
