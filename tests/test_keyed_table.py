"""Tests for KeyedTable upserts, deletes, compaction and commits."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, raise_error

from marketloom.sources.files import StoragePath
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.workspace import create_small_dataframe
from tests.support import assert_rows_equal, count_shuffled_rows


@pytest.fixture
def rows(spark):
    return lambda **values: create_small_dataframe(
        spark, list(values.items()), "key string, value int"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    keyed_table.replace(rows(a=1, b=2, c=3))
    return keyed_table


def test_merge_inserts_updates_and_deletes_rows(spark, tmp_path, table, rows):
    table.merge(rows(a=None, d=4), deletes=rows(a=0, b=0, unknown=0))
    assert_rows_equal(table.read(), [("a", None), ("c", 3), ("d", 4)])
    table.merge(rows(b=5), deletes=rows(d=0))
    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert_rows_equal(reopened.read(), [("a", None), ("b", 5), ("c", 3)])


def test_read_snapshot_is_isolated_from_later_writes(table, rows):
    snapshot_df = table.read()
    table.merge(rows(a=9))
    table.compact()
    assert_rows_equal(snapshot_df, [("a", 1), ("b", 2), ("c", 3)])


def test_repeated_merges_trigger_compaction(table, rows):
    for value in range(3):
        table.merge(rows(a=value), label=f"batch-{value}")
    assert_rows_equal(table.read(), [("a", 2), ("b", 2), ("c", 3)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert len(table.superseded_folders()) == 4
    assert table.last_label() == "batch-2"


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(PySparkException):
        table.merge(
            rows(a=9).withColumn("value", raise_error("lost").cast("int")), label="x"
        )
    assert table.last_label() == ""
    assert_rows_equal(table.read(), [("a", 1), ("b", 2), ("c", 3)])


def test_uncommitted_rows_are_never_visible(table, rows, monkeypatch):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "write_text", raise_interrupted)
        table.merge(rows(z=9))
    table.merge(rows(a=7))
    assert_rows_equal(table.read(), [("a", 7), ("b", 2), ("c", 3)])


def test_compaction_without_commit_marker_is_ignored(tmp_path, table, rows):
    (tmp_path / "_commits-000000001").mkdir()
    table.merge(rows(a=7))
    table.compact()
    assert_rows_equal(table.read(), [("a", 7), ("b", 2), ("c", 3)])


def test_latest_commit_lookup_does_not_scan_full_history(spark, tmp_path, monkeypatch):
    for generation in range(1, 301):
        commit_dir = tmp_path / f"_commits-{generation:09}"
        commit_dir.mkdir()
        (commit_dir / f"{generation:09}-full-batch-{generation}").touch()
    opened_paths = []
    original_open = StoragePath._open
    monkeypatch.setattr(
        StoragePath,
        "_open",
        lambda path: opened_paths.append(path) or original_open(path),
    )
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert table.last_label() == "batch-300" and len(opened_paths) < 40
    opened_paths.clear()
    assert table.last_label() == "batch-300" and len(opened_paths) == 2


def test_small_update_does_not_shuffle_existing_rows(spark, table, rows):
    table.replace(spark.range(50_000).selectExpr("'k' || id AS key", "1 AS value"))
    table.merge(rows(k1=2))
    shuffled_row_counts = []

    def add_stored_value(batch_df):
        shuffled_row_counts.append(count_shuffled_rows(batch_df))
        return batch_df.withColumn("value", expr("value + coalesce(stored.value, 0)"))

    table.update(
        rows(k1=10, k2=10, new=10).groupBy("key").agg(F.max("value").alias("value")),
        add_stored_value,
    )
    assert shuffled_row_counts[0] < 20
    assert_rows_equal(
        table.read().filter("value > 1"), [("k1", 12), ("k2", 11), ("new", 10)]
    )


def test_read_raises_before_first_commit(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path), ["key"]).read()
