"""Shared fixtures: the Spark session and common test datasets."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from marketloom import Dataset, load_parquet_dataset
from marketloom.session import temporary_settings
from tests.datasets import (
    TINY_TABLES,
    make_edge_case_tables,
    make_extreme_value_tables,
    write_dataset,
)
from tests.support import create_local_session, get_dataset_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides the Spark config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Disable partition coalescing and auto-broadcast joins so small data is planned like large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("tiny"), TINY_TABLES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("extreme"), make_extreme_value_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def market_dir() -> str:
    return get_dataset_dir("sf0.01")


@pytest.fixture(params=["market_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the stored marketplace dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny(spark, tiny_dir) -> Dataset:
    return load_parquet_dataset(spark, tiny_dir)


@pytest.fixture(scope="session")
def market(spark, market_dir) -> Dataset:
    return load_parquet_dataset(spark, market_dir)
