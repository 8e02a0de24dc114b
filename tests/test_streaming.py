"""Streaming tests that stop each query after every input batch and replay its last micro-batch on restart."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from marketloom import Dataset
from marketloom.streaming.catalog import STREAMS, start_stream
from marketloom.streaming.runtime import STATE_SETTINGS
from tests.datasets import TINY_TABLES, make_arrow_table, make_dataset
from tests.support import assert_rows_equal


def remove_last_batch_commit(output_dir: Path) -> None:
    """Simulate a crash between writing a micro-batch's output and committing it to the checkpoint."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.fixture
def run(spark, tmp_path, configure):
    """Return a function that runs a stream over batches of {table: rows} and returns its final table."""
    configure({"spark.sql.shuffle.partitions": 2})
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"

    def run_stream(stream_name: str, *batches: dict, lookups: Dataset | None = None):
        for table in STREAMS[stream_name].arriving:
            (landing_dir / table).mkdir(parents=True)
        for batch_index, batch in enumerate(batches):
            if batch_index:
                remove_last_batch_commit(output_dir)
            for table, rows in batch.items():
                pq.write_table(
                    make_arrow_table(table, rows),
                    landing_dir / table / f"{batch_index}.parquet",
                )
            result_df = start_stream(
                spark, stream_name, str(landing_dir), lookups, str(output_dir)
            ).result()
        return result_df

    return run_stream


def test_order_state_ignores_duplicates_and_stale_versions(spark, run):
    latest = (7, "03-03", "a", "c", None, "01-01", None, None, "01-05", "01-04")
    same_timestamp = (6, "03-03", "a", "c", "delivered")
    stale = (9, "03-01", "a", "c", "delivered")
    other_order = (1, "03-01", "b", "c", "shipped")
    result_df = run(
        "order_state",
        {"order_updates": [latest, other_order, other_order]},
        {"order_updates": [same_timestamp, stale, latest]},
    )
    assert_rows_equal(
        result_df,
        [
            ("a", 7, datetime(2018, 3, 3), None, 4, 1, 3, datetime(2018, 3, 1)),
            ("b", 1, datetime(2018, 3, 1), "shipped", None, None, 1, None),
        ],
    )
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_daily_orders_aggregates_late_rows_by_event_date(run, tiny):
    late_rows = [
        (
            "x",
            "c1",
            "delivered",
            "01-01 23:59:59",
            None,
            None,
            "01-03 11:59:59",
            "01-02",
        ),
        ("y", "c1", "delivered", None),
        ("z", "nobody", None, "01-01"),
    ]
    batches = {"market_orders": TINY_TABLES["market_orders"][:3]}, {
        "market_orders": late_rows
    }
    assert_rows_equal(
        run("daily_orders", *batches, lookups=tiny),
        [
            (date(2018, 1, 1), "SP", 2, 2, 1, 3),
            (date(2018, 1, 1), "unknown", 1, 0, 0, None),
            (date(2018, 1, 16), "RJ", 1, 1, 1, 12),
            (date(2018, 2, 15), "SP", 1, 0, 0, None),
        ],
    )


def test_first_reviews_handles_out_of_order_row_with_existing_review_id(run):
    result_df = run(
        "first_reviews",
        {
            "order_reviews": [
                (8, "r", "a", 5, "edited"),
                (9, "s", "a", 1),
                (4, "r", "b", 1),
            ]
        },
        {"order_reviews": [(2, "r", "a", None, "", None)]},
    )
    assert_rows_equal(
        result_df, [("a", 2, 0, 0, None, "", 2), ("b", 4, 0, 1, 1, "no review", 1)]
    )


@pytest.mark.parametrize(
    ("name", "table", "row", "count"),
    [
        (
            "first_reviews",
            "order_reviews",
            lambda i, key: (i, "r", f"o{key}"),
            "review_count",
        ),
        (
            "order_state",
            "order_updates",
            lambda i, key: (key, "03-01", f"o{key}"),
            "version_count",
        ),
    ],
)
def test_hot_key_is_partially_aggregated_before_shuffle(
    spark, tmp_path, name, table, row, count
):
    (tmp_path / table).mkdir()
    rows = [row(i, i if i % 3 else 0) for i in range(900)]
    pq.write_table(make_arrow_table(table, rows), tmp_path / table / "0.parquet")
    stream = start_stream(spark, name, str(tmp_path), None, str(tmp_path / "output"))
    assert_rows_equal(stream.result().groupBy(count).count(), [(1, 601)])
    pre_shuffle_plan = stream.query._jsq.explainInternal(False).rpartition("Exchange")[
        2
    ]
    assert re.search(r"Aggregate.*partial_min", pre_shuffle_plan)


def test_stream_fails_when_batch_timestamp_does_not_advance(run, tiny, monkeypatch):
    monkeypatch.setattr(F, "current_timestamp", lambda: timestamp_seconds(lit(1)))
    batch = {"order_items": [("o1", 1, "p1", "s1", None, 10, 1)]}
    with pytest.raises(
        StreamingQueryException, match="clock did not advance for batch 1"
    ):
        run("running_sales", batch, batch, lookups=tiny)


def test_alerts_are_emitted_once_regardless_of_arrival_order(run):
    def make_order(order_id: str, status: str, delivered_at: str) -> tuple:
        return order_id, "c", status, "01-01", None, None, delivered_at, "01-10"

    first_batch = {
        "market_orders": [
            make_order("a", "delivered", "01-12"),
            make_order("timely", "delivered", "01-10"),
        ],
        "order_reviews": [
            (0, "r0", "b", 1, None, None, "01-01"),
            (1, "r1", "a", 2, None, None, "01-20"),
        ],
    }
    second_batch = {
        "market_orders": [
            make_order("b", "delivered", "01-11"),
            make_order("lost", "canceled", "01-12"),
        ],
        "order_reviews": [
            (2, "r1", "a", 2, None, None, "04-01"),
            (3, "too late", "a", 1, None, None, "04-01 00:00:01"),
            (4, "undated", "a", 1),
            (5, "content", "a", 3, None, None, "01-20"),
            (6, "r6", "timely", 1, None, None, "01-20"),
            (7, "r7", "lost", 1, None, None, "01-20"),
        ],
    }
    assert_rows_equal(
        run("late_delivery_alerts", first_batch, second_batch),
        [
            (0, "r0", "b", 1, datetime(2018, 1, 1), 1),
            (1, "r1", "a", 2, datetime(2018, 1, 20), 2),
            (2, "r1", "a", 2, datetime(2018, 4, 1), 2),
        ],
    )


def test_running_sales_deduplicates_items_and_orders_across_batches(run, tiny):
    item = ("o1", 1, "p1", "s1", None, 10, 1)
    null_item = ("o2", None, None, "s2")
    second_batch_rows = [
        item,
        null_item,
        ("o1", 2, "p1", "s1", None, 5, 1),
        ("o2", 1, "p1", "s1", None, 3, 1),
    ]
    invalid_rows = [
        ("unknown", 1, "p1", "s1", None, 99, 1),
        ("o1", 1, "p1", None, None, 99, 1),
    ]
    batches = {"order_items": [item, item, null_item]}, {
        "order_items": second_batch_rows + invalid_rows
    }
    result_df = run("running_sales", *batches, lookups=tiny)
    assert_rows_equal(result_df, [("s1", 2, 3, 18, 9), ("s2", 1, 1, 0, 0)])


def test_late_row_merges_two_sessions(spark, run):
    purchase_times = {
        "a": "01-01",
        "b": "01-31",
        "c": "03-02",
        "d": "04-01 00:00:00.000001",
    }
    lookups = make_dataset(
        spark,
        market_orders=[
            (order_id, "c", None, ts) for order_id, ts in purchase_times.items()
        ],
    )

    def make_items(seller_id: str, order_ids: str) -> list[tuple]:
        return [(order_id, 1, "p", seller_id, None, 10) for order_id in order_ids]

    batches = [
        make_items("s", "cd") + make_items("t", "a"),
        make_items("s", "aa"),
        make_items("s", "b"),
    ]
    result_df = run(
        "active_spells", *[{"order_items": rows} for rows in batches], lookups=lookups
    )
    jan_first = datetime(2018, 1, 1)
    after_session_gap = datetime(2018, 4, 1, microsecond=1)
    assert_rows_equal(
        result_df,
        [
            ("s", jan_first, datetime(2018, 3, 2), 4, 40),
            ("s", after_session_gap, after_session_gap, 1, 10),
            ("t", jan_first, jan_first, 1, 10),
        ],
    )


def test_stream_with_trigger_interval_stays_active_and_readable(spark, tiny, tmp_path):
    landing_dir = tmp_path / "order_items"
    landing_dir.mkdir()
    output_dir = str(tmp_path / "output")
    stream = start_stream(
        spark, "active_spells", str(tmp_path), tiny, output_dir, "100 milliseconds"
    )
    try:
        for count, item in enumerate(TINY_TABLES["order_items"][:2], start=1):
            # Input files must appear atomically, so write to a staging path and then rename.
            pq.write_table(
                make_arrow_table("order_items", [item]), tmp_path / "next.parquet"
            )
            (tmp_path / "next.parquet").rename(landing_dir / f"{count}.parquet")
            # The first call can return after a directory listing that started before the file arrived.
            stream.query.processAllAvailable()
            stream.query.processAllAvailable()
            assert_rows_equal(
                stream.read().select("seller_id", "item_rows"), [("s1", count)]
            )
        assert stream.query.isActive
    finally:
        stream.query.stop()
