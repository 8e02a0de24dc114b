"""Predefined queries. Each takes a SparkSession and a Parquet directory and returns a DataFrame.

They run the generic operators, models and jobs with the marketplace's default settings. Where a
query can be expressed in plain SQL, ``sql/NAME.sql`` holds the reference it is tested against.
"""

import inspect
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from marketloom.plans import exploration, features, modelling, reports, storage

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files(__name__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (features, exploration, reports, modelling, storage)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a reference SQL file exists for ``name``."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def sql_definition(name: str) -> str:
    """Return the reference DuckDB SQL for ``name``, which runs against the stored tables.

    Each ``$other`` placeholder is expanded recursively into a subquery from ``other.sql``.
    """
    template = Template((_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))
    subqueries = {
        identifier: f"(\n{sql_definition(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.substitute(subqueries)
