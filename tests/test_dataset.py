"""Tests for Dataset table access, Parquet loading and schema validation."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from marketloom import Dataset, load_parquet_dataset
from marketloom.plans import exploration, features, reports
from marketloom.sources.schemas import CORE_TABLES, TABLES, DatasetError
from tests.datasets import TINY_TABLES, make_arrow_table, write_dataset
from tests.support import assert_rows_equal


def write_dataset_without_columns(output_dir, table: str, *columns: str) -> str:
    """Write the tiny dataset with the given columns missing from one table."""
    data_dir = write_dataset(output_dir, TINY_TABLES)
    arrow_table = make_arrow_table(table, TINY_TABLES[table])
    renamed = arrow_table.rename_columns(
        {column: f"old_{column}" for column in columns}
    )
    pq.write_table(renamed, output_dir / f"{table}.parquet")
    return data_dir


def test_loads_all_tables_with_declared_schemas(tiny):
    assert set(tiny) == set(TABLES)
    assert all(tiny[name].schema == spec.schema for name, spec in TABLES.items())


def test_loads_orders_from_either_table_name(spark, tiny, tmp_path):
    tiny.orders.limit(1).write.parquet(str(tmp_path / "orders.parquet"))
    assert load_parquet_dataset(spark, str(tmp_path)).orders.count() == 1
    tiny.orders.write.parquet(str(tmp_path / "market_orders.parquet"))
    assert load_parquet_dataset(spark, str(tmp_path)).orders.count() == 6


def test_missing_table_error_includes_table_name():
    assert "sellers" not in Dataset({})
    with pytest.raises(DatasetError, match="no table 'sellers'"):
        Dataset({}).sellers.count()


def test_replacing_table_does_not_mutate_original_dataset(tiny):
    updated = tiny.replacing({"sellers": tiny.sellers.limit(1)})
    assert (
        updated.sellers.count(),
        tiny.sellers.count(),
        updated.products.count(),
    ) == (1, 4, 5)


def test_tables_can_be_queried_with_sql(spark, tiny):
    tiny.create_views()
    count_df = spark.sql(
        "SELECT count(*) FROM order_items JOIN sellers USING (seller_id)"
    )
    assert_rows_equal(count_df, [(7,)])


@pytest.mark.parametrize("table", CORE_TABLES)
def test_validation_reports_all_missing_columns(spark, tmp_path, table):
    columns = TABLES[table].columns
    with pytest.raises(DatasetError) as exc_info:
        exploration.dataset_validation(
            spark, write_dataset_without_columns(tmp_path, table, *columns)
        )
    assert str(exc_info.value).split("; ") == [
        f"{table} lacks {column}" for column in columns
    ]


@pytest.mark.parametrize(
    ("table", "column"), [("order_items", "price"), ("order_reviews", "row_idx")]
)
def test_missing_required_column_error_includes_column_name(
    spark, tmp_path, table, column
):
    with pytest.raises(DatasetError, match=f"^{table} lacks {column}$"):
        features.order_training(
            spark, write_dataset_without_columns(tmp_path, table, column)
        )


def test_missing_optional_column_fails_only_dependent_queries(spark, tmp_path):
    data_dir = write_dataset_without_columns(tmp_path, "customers", "customer_state")
    assert features.order_training_distance(spark, data_dir).count() == 2
    with pytest.raises(AnalysisException, match="customer_state"):
        reports.state_route_summary(spark, data_dir)


def test_partition_column_is_not_treated_as_missing(spark, tiny, tmp_path):
    data_dir = tmp_path / "a b"
    tiny.sellers.write.partitionBy("seller_state").parquet(
        str(data_dir / "sellers.parquet")
    )
    sellers = load_parquet_dataset(spark, str(data_dir)).sellers
    assert_rows_equal(sellers, tiny.sellers.collect())
