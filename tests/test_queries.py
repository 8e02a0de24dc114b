"""Tests for the built-in queries against their reference SQL and on empty tables."""

import pytest

from marketloom.plans import all_queries, has_sql, sql_definition
from tests.support import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# These queries describe columns or scenarios, so they return rows even when every input table is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "dataset_validation": 14,
    "feature_correlations": 36,
    "feature_profile": 14,
    "feature_profile_approx": 14,
    "feature_tables_build": 66,
    "seller_profit_what_if": 1,
}


@pytest.mark.parametrize("name", QUERIES)
def test_preserves_schema_on_empty_input(spark, empty_dir, tiny_dir, name):
    empty_result = QUERIES[name](spark, empty_dir)
    tiny_result = QUERIES[name](spark, tiny_dir)
    assert empty_result.dtypes == tiny_result.dtypes
    assert (
        len(empty_result.collect())
        == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        <= len(tiny_result.collect())
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name.endswith("_training")]
)
def test_feature_tables_match_reference_sql_on_boundary_values(
    spark, extreme_dir, name
):
    assert_matches_sql(
        QUERIES[name](spark, extreme_dir), sql_definition(name), extreme_dir
    )
