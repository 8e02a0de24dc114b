"""Tests for the lifecycle and cleanup of intermediate tables on shared storage."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from marketloom.sources.files import StoragePath
from marketloom.sources.workspace import run_stages, materialize, get_shared_dir
from tests.support import assert_rows_equal


def list_scratch_tables(spark) -> set[Path]:
    return set(Path(get_shared_dir(spark)).glob("table-*"))


def test_run_stages_cleans_up_intermediate_tables_and_keeps_input_and_result(spark):
    input_df = materialize(spark.range(3))
    existing_tables = list_scratch_tables(spark)
    table_counts = []

    def double_ids(df):
        doubled_df = materialize(df.withColumn("id", 2 * col("id")))
        table_counts.append(len(list_scratch_tables(spark) - existing_tables))
        return doubled_df

    assert_rows_equal(run_stages(input_df, [double_ids] * 4), [(0,), (16,), (32,)])
    assert (
        table_counts == [1, 2, 2, 2]
        and len(list_scratch_tables(spark) - existing_tables) == 1
    )
    assert_rows_equal(input_df, [(0,), (1,), (2,)])


def test_table_materialized_after_failed_stage_is_not_deleted_by_later_stages(spark):
    with pytest.raises(ZeroDivisionError):
        run_stages(spark.range(1), [lambda df: 1 / 0])
    materialized_df = materialize(spark.range(2))
    run_stages(materialized_df, [lambda df: df] * 2)
    assert_rows_equal(materialized_df, [(0,), (1,)])


def test_release_does_not_delete_non_temporary_directory(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    StoragePath(spark, str(tmp_path)).release_temporary_folder()
    assert (tmp_path / "kept.txt").exists()
