"""Tests for raw CSV ingestion against Python's parser. The corrupt records are synthetic."""

import csv
import io
import random
import re
from datetime import datetime

import pytest
from marketloom.jobs.csv_intake import ingest_orders, ingest_reviews
from marketloom.sources.schemas import DatasetError
from tests.datasets import make_dataframe
from tests.support import assert_rows_equal


def parse_timestamp(field: str | None) -> datetime | None:
    if field is not None and not re.fullmatch(
        r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", field
    ):
        raise ValueError(field)
    return field and datetime.fromisoformat(field)


def test_malformed_reviews_are_quarantined_with_raw_text(spark, tmp_path):
    malformed_cases = [
        ("blank", None),
        ("blank", ""),
        ("field_count", " "),
        ("field_count", "1,r,o,5,,"),
        ("field_count", "1,r,o,5,,,,"),
        ("no_row_number", ",review_id,order_id,review_score,title,message,date"),
        ("no_row_number", "-1,r,o,5,,,"),
        ("no_row_number", "9223372036854775808,r,o,5,,,"),
        *[
            ("bad_value", f"1,r,o,{score},,,")
            for score in ("five", "4.5", " 4", "+4", '"4\n"')
        ],
        ("bad_value", "1,r,o,2147483648,,,"),
        *[
            ("bad_value", f"1,r,o,5,,,{timestamp}")
            for timestamp in (
                "2023-02-29",
                "0000-01-01",
                "2023-1-2",
                "2023-01-02T03:04:05",
            )
        ],
        *[
            ("bad_value", f"1,r,o,5,,,2023-01-02 {t}")
            for t in ("24:00:00", "23:59:60", "03:04")
        ],
    ]
    valid_record = "007,NA,,010,,,2023-03-12 02:30:00"
    records = enumerate(
        [text for _, text in malformed_cases] + [valid_record, valid_record]
    )
    ingest_reviews(make_dataframe(spark, "review_csv", records), str(tmp_path))

    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows_equal(
        quarantine_df,
        [(record_no, *case) for record_no, case in enumerate(malformed_cases)],
    )
    accepted_df = spark.read.parquet(str(tmp_path / "accepted")).drop("record_no")
    assert_rows_equal(
        accepted_df, [(7, None, None, 10, None, None, datetime(2023, 3, 12, 2, 30))] * 2
    )


def test_order_deduplication_keeps_first_valid_record(spark, tmp_path):
    records = [(9, "0,a,late,,,,,,"), (2, "0,a,c,,never,,,,"), (5, "x,a,early,,,,,,")]
    result = ingest_orders(make_dataframe(spark, "order_csv", records), str(tmp_path))
    assert_rows_equal(
        result.accepted.select("record_no", "customer_id"), [(5, "early")]
    )
    assert_rows_equal(
        result.rejected.drop("csv_text"), [(2, "bad_timestamp"), (9, "repeated_key")]
    )


def test_strict_mode_fails_before_writing(spark, tmp_path):
    records_df = make_dataframe(
        spark, "order_csv", [(1, "0,a,c,,,,,,"), (4, "0,b,c,,31/12/2023,,,,")]
    )
    with pytest.raises(DatasetError, match="first number 4"):
        ingest_orders(records_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    assert (
        ingest_orders(records_df.limit(1), str(tmp_path), strict=True).accepted.count()
        == 1
    )
