"""Tests for the restartable feature table build and its data quality checks."""

import pytest
from pyspark.sql.functions import lit

from marketloom.jobs import feature_build
from marketloom.jobs.feature_build import FEATURE_TABLES, build_feature_tables
from marketloom.operators import orders, products, quality
from marketloom.sources.schemas import DatasetError
from tests.datasets import TINY_TABLES, make_dataset, write_dataset
from tests.support import assert_rows_equal


@pytest.fixture
def build(spark, tmp_path, monkeypatch):
    """Provide a function that runs the build and returns the names of the tables it computed.

    Pass ``fail_at`` to simulate an interruption at that table.
    """

    def run_build(input_dir: str, fail_at: str | None = None) -> set[str]:
        computed_tables = set()

        def make_spy(name):
            def compute(dataset):
                if name == fail_at:
                    raise InterruptedError
                computed_tables.add(name)
                return FEATURE_TABLES[name](dataset)

            return compute

        spies = {name: make_spy(name) for name in FEATURE_TABLES}
        monkeypatch.setattr(feature_build, "FEATURE_TABLES", spies)
        build_feature_tables(spark, input_dir, str(tmp_path / "out"))
        return computed_tables

    return run_build


def test_restart_rebuilds_only_incomplete_tables(
    spark, tiny, tiny_dir, tmp_path, build
):
    assert build(tiny_dir) == set(FEATURE_TABLES)
    with pytest.raises(InterruptedError):
        build(tiny_dir, fail_at="seller_training")
    assert build(tiny_dir) == {"seller_training"}
    for name, compute in {
        **FEATURE_TABLES,
        "category_summary": products.category_summary,
    }.items():
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / "out" / name)), compute(tiny).collect()
        )
    assert build(tiny_dir) == set(FEATURE_TABLES)


def test_restart_rebuilds_all_tables_when_input_changes(tmp_path, build):
    input_dir = write_dataset(tmp_path / "in", TINY_TABLES)
    with pytest.raises(InterruptedError):
        build(input_dir, fail_at="seller_training")
    write_dataset(
        tmp_path / "in", {**TINY_TABLES, "order_items": TINY_TABLES["order_items"][:2]}
    )
    assert build(input_dir) == set(FEATURE_TABLES)


@pytest.mark.parametrize(
    ("table", "row", "complaint"),
    [
        ("products", ("p1",), "products.product_id is repeated in 2 rows"),
        ("sellers", (None,), "sellers.seller_id is null in 1 rows"),
        ("order_items", (None,), "order_items.order_id is null in 1 rows"),
        ("order_reviews", (0, "r", "o"), "order_reviews.row_idx is repeated in 2 rows"),
    ],
)
def test_null_or_duplicate_keys_fail_before_writing_output(
    tmp_path, build, table, row, complaint
):
    with pytest.raises(DatasetError, match=f"^{complaint}$"):
        build(
            write_dataset(
                tmp_path / "in", {**TINY_TABLES, table: [*TINY_TABLES[table], row]}
            )
        )
    assert not (tmp_path / "out").exists()


def test_schema_validation_reports_all_errors(spark):
    dataset = make_dataset(spark, sellers=[], order_items=[])
    dataset = dataset.replacing(
        {
            "sellers": dataset.sellers.drop("seller_city"),
            "order_items": dataset.order_items.withColumn("price", lit("9.90")),
        }
    )
    with pytest.raises(DatasetError) as exc_info:
        quality.validate_schemas(dataset, ["sellers", "order_items", "products"])
    assert str(exc_info.value).split("; ") == [
        "sellers lacks seller_city",
        "order_items.price is string, not decimal(18,2)",
        "products is missing",
    ]


def test_every_order_is_in_training_table_or_exclusions(market):
    source_dfs = market.orders, market.order_items, market.reviews
    all_order_ids = {
        row.order_id for df in source_dfs for row in df.select("order_id").collect()
    }
    covered_df = orders.training_table(market).select("order_id")
    covered_df = covered_df.union(
        quality.training_exclusions(market).select("order_id")
    )
    assert_rows_equal(covered_df, [(order_id,) for order_id in all_order_ids])
