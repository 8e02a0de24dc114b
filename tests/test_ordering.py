"""Tests for running totals and row numbers when groups span multiple partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when

from marketloom.operators.ordering import (
    with_row_number,
    with_running_totals,
    top_n_per_group,
)
from tests.support import assert_rows_equal, get_final_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    """Return skewed data (half the rows in one group) with a null group, tied scores and some null amounts."""
    id_col = col("id")
    return spark.range(2000, numPartitions=5).select(
        id_col,
        when(id_col % 2 == 0, 0).when(id_col % 3 != 0, id_col % 41).alias("group"),
        (id_col % 4).alias("score"),
        when(id_col % 5 != 0, id_col - 900).alias("amount"),
    )


@pytest.mark.parametrize("group_by", [[], ["group"]])
def test_running_totals_match_window_functions(rows, group_by):
    order_by = [desc("score"), "id"]
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    expected = rows.select(
        "*", row_number().over(window), coalesce(F.sum("amount").over(window), lit(0))
    )
    totals = {"rank": lit(1), "so_far": col("amount")}
    assert_rows_equal(
        with_running_totals(rows, order_by, totals, group_by), expected.collect()
    )


def test_row_numbers_are_contiguous_with_duplicates_and_empty_partitions(rows):
    duplicates_df = rows.filter(~col("id").between(400, 1199)).select("score")
    assert sorted(
        row.n for row in with_row_number(duplicates_df, "n").collect()
    ) == list(range(1200))


def test_row_numbers_follow_sort_order(rows):
    numbered_df = with_row_number(rows.repartition(7), "n", [desc("id")])
    assert_rows_equal(
        numbered_df.select("id", "n"), [(i, 1999 - i) for i in range(2000)]
    )


def test_top_n_applies_partial_limit_before_shuffle(rows):
    top_df = top_n_per_group(rows, "score", ["id"], 2, "rank")
    assert "row_number(), 2, Partial" in get_final_plan(top_df)
    assert_rows_equal(top_df.select("id", "rank"), [(i, i // 4 + 1) for i in range(8)])
