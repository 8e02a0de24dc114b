"""Shared test helpers for creating a Spark session, loading datasets and comparing results."""

import os
from collections.abc import Iterable
from pathlib import Path
from string import Template

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from marketloom import build_session
from marketloom.plans import sql_definition
from marketloom.sources.schemas import TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local session in a DST time zone, to catch results that depend on the time zone."""
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        # On tiny tables, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tests", "local[*]", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_dataset_dir(name: str) -> str:
    """Return the directory of a stored test dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match as multisets, comparing floats within ``tolerance``."""

    def sort_rows(rows: Iterable) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            non_numeric = [
                repr(value) for value in row if not isinstance(value, int | float)
            ]
            return non_numeric, [
                float(f"{value:.7g}") for value in row if isinstance(value, int | float)
            ]

        return sorted(map(tuple, rows), key=sort_key)

    actual_rows = sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in actual_row
            ]
            assert approx_row == list(
                expected_row
            ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as ``sql`` run in DuckDB on the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows_equal(df, expected.fetchall(), tolerance=1e-7)


def sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB, expanding each ``$name`` to the library's SQL definition of that name."""
    template = Template(sql)
    subqueries = {
        name: f"({sql_definition(name)})" for name in template.get_identifiers()
    }
    with connect_duckdb(data_dir) as connection:
        return connection.sql(template.substitute(subqueries)).df()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(plan) -> int:
        if "QueryStage" in plan.nodeName():
            return sum_shuffle_records(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the total number of rows read by its scans."""

    def sum_scan_rows(plan) -> int:
        if "QueryStage" in plan.nodeName():
            return sum_scan_rows(plan.plan())
        if plan.nodeName().startswith("Scan"):
            return plan.metrics().apply("numOutputRows").value()
        children = plan.children()
        return sum(sum_scan_rows(children.apply(i)) for i in range(children.size()))

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())
