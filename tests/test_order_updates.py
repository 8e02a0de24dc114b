"""Tests for upserting order updates into the orders table and refreshing its feature table."""

import random

from marketloom import load_parquet_dataset
from marketloom.jobs import order_updates
from marketloom.plans import sql_definition, storage
from tests.datasets import make_edge_case_tables, make_dataframe
from tests.support import assert_matches_sql, assert_rows_equal


def test_updates_are_idempotent_and_independent_of_batch_order(
    spark, awkward_dir, tmp_path
):
    dataset = load_parquet_dataset(spark, awkward_dir)
    updates = make_edge_case_tables()["order_updates"]
    random.Random(1).shuffle(updates)
    for batch in updates[200:], updates[:120], updates[100:250], updates[200:]:
        order_updates.apply_order_updates(
            dataset, make_dataframe(spark, "order_updates", batch), str(tmp_path)
        )

    orders = order_updates.get_or_create_orders_table(dataset, str(tmp_path / "orders"))
    assert_matches_sql(orders.read(), sql_definition("orders_upsert"), awkward_dir)
    features = order_updates.get_or_create_order_features(
        dataset, str(tmp_path / "order_training")
    )
    assert_matches_sql(
        features.read(), sql_definition("order_training_refresh"), awkward_dir
    )


def test_rerun_completes_interrupted_upsert(spark, market, market_dir, tmp_path):
    first_batch = order_updates.split_update_log(market.order_updates, 3)[0]
    table = order_updates.get_or_create_orders_table(market, str(tmp_path))
    order_updates.merge_order_updates(table, first_batch)
    resumed_df = storage.orders_upsert(spark, market_dir, str(tmp_path))
    assert_matches_sql(resumed_df, sql_definition("orders_upsert"), market_dir)


def test_batches_contain_each_update_exactly_once(spark):
    update_ids = [-(2**63), -1, 0, 0, 5, 2**63 - 1]
    updates_df = make_dataframe(
        spark, "order_updates", [(update_id, "01-01", "o") for update_id in update_ids]
    )
    batches = order_updates.split_update_log(updates_df, 4)
    assert (
        sorted(row.update_id for batch in batches for row in batch.collect())
        == update_ids
    )


def test_refresh_inserts_and_deletes_without_rewriting_table(spark, tiny, tmp_path):
    table = order_updates.get_or_create_order_features(tiny, str(tmp_path))
    original_files = set(table.read().inputFiles())
    changed_orders = [
        ("o2", "c2", "canceled", "01-16", None, None, "01-28", "01-26"),
        ("o3", "c1", "delivered", "02-15", None, None, "02-20", "02-23"),
    ]
    order_updates.refresh_order_features(
        table, tiny, make_dataframe(spark, "market_orders", changed_orders)
    )
    actual_df = table.read().select("order_id", "wait_time", "refreshed")
    assert_rows_equal(actual_df, [("o1", 4.5, False), ("o3", 5, True)])
    assert original_files < set(table.read().inputFiles())
