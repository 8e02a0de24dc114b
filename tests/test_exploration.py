"""Edge-case tests for profiles, ranks and review statistics, with hand-computed expected values."""

import pytest

from marketloom.operators import profiling, quality, review_insights
from marketloom.sources.workspace import create_small_dataframe
from tests.datasets import NAN, make_dataset
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_numeric_profile_handles_even_count_single_value_constant_and_null_columns(
    spark,
):
    rows = [
        (1, 7, 0.1, NAN),
        (2, None, 0.1, None),
        (4, NAN, 0.1, None),
        (9, None, None, None),
    ]
    df = create_small_dataframe(
        spark, rows, "even double, single double, flat double, missing double"
    )
    assert_rows_equal(
        profiling.numeric_profile([df]),
        [
            ("even", 4, 0, 4, 1, 9, 4, (38 / 3) ** 0.5, 3),
            ("single", 1, 3, 1, 7, 7, 7, None, 7),
            ("flat", 3, 1, 1, 0.1, 0.1, 0.1, 0, 0.1),
            ("missing", 0, 4, 0, None, None, None, None, None),
        ],
    )


def test_histogram_floors_values_to_bin_start(spark):
    df = create_small_dataframe(
        spark, [(-0.5,), (0,), (4.99,), (5,), (None,), (NAN,)], "x double"
    )
    expected = [("x", -5, 1, 0.25), ("x", 0, 2, 0.75), ("x", 5, 1, 1)]
    assert_rows_equal(profiling.histograms([df], {"x": 5}), expected)


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_ties_get_average_rank_with_and_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(profiling, "_BROADCAST_RANKS", broadcast_limit)
    rows = [(0.1 + 0.2, 0.0), (0.3, -0.0), (9, -1e-9), (-9, 5)]
    ranks = profiling.average_ranks(
        create_small_dataframe(spark, rows, "a double, b double")
    )
    assert_rows_equal(ranks, [(2.5, 2), (2.5, 2), (4, 2), (1, 4)])


def test_rank_correlation_is_one_for_monotonic_and_null_for_constant_columns(spark):
    df = create_small_dataframe(
        spark, [(x, x * x, 0.1) for x in range(3)], "a int, b int, c double"
    )
    assert_rows_equal(
        profiling.correlations(df, ["c", "b", "a"]),
        [
            ("a", "b", 3, (12 / 13) ** 0.5, 1),
            ("a", "c", 3, None, None),
            ("b", "c", 3, None, None),
        ],
    )


def test_terms_normalize_case_and_unicode_but_preserve_accents(spark):
    # Synthetic review text.
    reviews = [
        (0, "a", "o", 5, "CAF\u00c9", "caf\u00e9,cafe2go📦go"),
        (1, "b", "o", 1, None, "cafe\u0301"),
        (2, "a", "o", 1, "edited"),
        (3, "c", "o", 10, "unrated"),
    ]
    assert_rows_equal(
        review_insights.terms_by_score(make_dataset(spark, order_reviews=reviews)),
        [("caf\u00e9", 2, 1, 1, 3), ("cafe", 1, 0, 1, 5), ("go", 1, 0, 1, 5)],
    )


def test_delay_rounds_up_to_whole_days(spark):
    delivery_times = ["01-09", "01-10", "01-10 00:00:01", "01-11"]
    dataset = make_dataset(
        spark,
        market_orders=[
            (ts, "c", "delivered", None, None, None, ts, "01-10")
            for ts in delivery_times
        ],
        order_reviews=[(i, "r", ts, i + 1) for i, ts in enumerate(delivery_times)],
    )
    assert_rows_equal(
        review_insights.score_by_delay(dataset),
        [(0, 2, 1.5, 0.5, 0), (1, 2, 3.5, 0, 0)],
    )


def test_reports_multiple_violations_per_order_and_allows_equal_timestamps(spark):
    orders = [
        ("instant", "c", "delivered", *["01-05"] * 5),
        ("muddled", "c", None, "01-05", None, "01-04 12:00", "01-03", None),
    ]
    assert_rows_equal(
        quality.timestamp_violations(make_dataset(spark, market_orders=orders)).select(
            "fault", "gap_days"
        ),
        [
            ("no_estimate", None),
            ("carrier_before_purchase", 0.5),
            ("delivery_before_purchase", 2),
            ("delivery_before_carrier", 1.5),
        ],
    )
