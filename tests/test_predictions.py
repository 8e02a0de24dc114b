"""Tests for holdout accuracy and temporal data leakage in the predictive models."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from marketloom.functions.clock import timestamp_ntz_literal
from marketloom.functions.delivery import (
    CARRIER_TIME_COL,
    DELIVERY_TIME_COL,
    PURCHASE_TIME_COL,
)
from marketloom.models.delivery import forecast_waits, late_risks
from marketloom.models.sentiment import score_reviews
from marketloom.plans import modelling
from marketloom.plans.modelling import CUTOFF
from tests.datasets import make_dataset
from tests.support import assert_rows_equal, sql_to_pandas, get_dataset_dir

TEST_ORDERS_SQL = (
    f"FROM $order_days WHERE order_purchase_timestamp >= '{CUTOFF}' ORDER BY order_id"
)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores[labels.notna()].rank()
    is_positive = labels.dropna() == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_wait_forecast_beats_median_baseline(spark, scale):
    data_dir = get_dataset_dir(scale)
    train_sql = f"FROM $order_days WHERE order_status = 'delivered' AND {DELIVERY_TIME_COL} < '{CUTOFF}'"
    median = sql_to_pandas(data_dir, train_sql).wait_time.median()
    result = modelling.wait_time_forecast(spark, data_dir).toPandas()
    mae = (result.predicted_wait - result.wait_time).abs().mean()
    assert mae <= 0.75 * (median - result.wait_time).abs().mean()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_risk_meets_auc_threshold_and_is_calibrated(spark, scale):
    result = modelling.late_delivery_risk(spark, get_dataset_dir(scale)).toPandas()
    assert roc_auc(result.late_probability, result.is_late) >= 0.72
    assert result.late_probability.mean() == pytest.approx(
        result.is_late.mean(), abs=0.03
    )


def test_scores_all_holdout_orders(spark, data_dir):
    test_orders = sql_to_pandas(data_dir, TEST_ORDERS_SQL)
    is_delivered = test_orders.order_status == "delivered"
    waits = modelling.wait_time_forecast(spark, data_dir).orderBy("order_id").toPandas()
    risks = modelling.late_delivery_risk(spark, data_dir).orderBy("order_id").toPandas()
    assert list(waits.order_id) == list(risks.order_id) == list(test_orders.order_id)
    assert waits.predicted_wait.between(0, 1000).all()
    assert risks.late_probability.between(0, 1).all()
    np.testing.assert_allclose(
        waits.wait_time, test_orders.wait_time.where(is_delivered)
    )
    is_late = np.sign(test_orders.signed_delay.where(is_delivered)).clip(lower=0)
    np.testing.assert_allclose(risks.is_late, is_late)


@pytest.mark.parametrize("model", [forecast_waits, late_risks])
def test_post_purchase_data_does_not_leak_into_predictions(market, model):
    is_holdout = col(PURCHASE_TIME_COL) >= timestamp_ntz_literal(CUTOFF)
    past_timestamp = timestamp_ntz_literal(datetime(2022, 1, 1))
    overrides = dict.fromkeys(
        ["order_approved_at", CARRIER_TIME_COL, DELIVERY_TIME_COL], past_timestamp
    )
    modified_orders = market.orders.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in {**overrides, "order_status": "delivered"}.items()
        }
    )
    expected = [row[:2] for row in model(market, CUTOFF).collect()]
    actual = model(
        market.replacing({"market_orders": modified_orders}), CUTOFF
    ).collect()
    assert_rows_equal([row[:2] for row in actual], expected)


def test_forecast_learns_per_state_effects_at_high_cardinality(spark):
    states = range(400)
    fast_delivery = "01-03"
    slow_delivery = "01-21"
    train_orders = [
        (
            f"{state}-{n}",
            str(state),
            "delivered",
            "01-01",
            None,
            None,
            slow_delivery if state % 2 else fast_delivery,
        )
        for state in states
        for n in range(6)
    ]
    dataset = make_dataset(
        spark,
        market_orders=train_orders
        + [(str(state), str(state), "created", "07-01") for state in states],
        customers=[(str(state), None, None, f"state {state}") for state in states],
        **dict.fromkeys(["order_items", "sellers", "geolocation"], ()),
    )
    result = forecast_waits(dataset, datetime(2018, 6, 1)).select(
        "order_id", "predicted_wait"
    )
    assert_rows_equal(
        result,
        [(str(state), 20 if state % 2 else 2) for state in states],
        tolerance=0.02,
    )


def test_models_return_no_rows_with_insufficient_training_data(tiny):
    assert forecast_waits(tiny, datetime(2018, 1, 2)).isEmpty()
    single_on_time_order_cutoff = datetime(2018, 1, 9)
    assert late_risks(tiny, single_on_time_order_cutoff).isEmpty()
    assert_rows_equal(
        forecast_waits(tiny, single_on_time_order_cutoff).select("predicted_wait"),
        [(4.5,)] * 5,
    )


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.88), ("sf0.1", 0.9)])
def test_sentiment_meets_auc_threshold(spark, scale, least):
    result = modelling.review_sentiment(spark, get_dataset_dir(scale)).toPandas()
    assert roc_auc(result.positive_probability, result.is_positive) >= least


def test_scores_all_holdout_texts_and_gives_duplicates_equal_scores(spark, data_dir):
    test_reviews = sql_to_pandas(
        data_dir,
        f"""
        SELECT review_id, [review_comment_title, review_comment_message]::TEXT AS text,
            CASE WHEN review_score IN (4, 5) THEN 1 WHEN review_score IN (1, 2) THEN 0 END AS label
        FROM $original_reviews
        WHERE concat(review_comment_title, review_comment_message) <> ''
            AND coalesce(review_creation_date >= '{CUTOFF}', true)
        ORDER BY review_id
        """,
    )
    result = modelling.review_sentiment(spark, data_dir).orderBy("review_id").toPandas()
    assert list(result.review_id) == list(test_reviews.review_id)
    np.testing.assert_allclose(result.is_positive, test_reviews.label.astype(float))
    assert result.positive_probability.between(0, 1).all()
    assert (result.positive_probability.groupby(test_reviews.text).nunique() == 1).all()


def test_sentiment_scoring_uses_full_text_and_ignores_star_rating(spark):
    # Synthetic review text.
    train_reviews = [
        (0, "a", "o", 5, "Great", "box", "01-01"),
        (1, "b", "o", 1, "awful", "box", "01-01"),
    ]
    test_reviews = [
        (2, "kind", "o", 1, None, "box " * 9000 + "GREAT", "06-01"),
        (3, "unkind", "o", 5, "awful", None, None),
        (4, "unseen", "o", 5, "📦", "zzz", "06-01"),
    ]
    cutoff = datetime(2018, 6, 1)
    scored_df = score_reviews(
        make_dataset(spark, order_reviews=train_reviews + test_reviews), cutoff
    )
    positive_score, negative_score, unseen_score = (
        row.positive_probability for row in sorted(scored_df.collect())
    )
    assert negative_score < unseen_score == 0.5 < positive_score
    assert score_reviews(
        make_dataset(spark, order_reviews=train_reviews[:1] + test_reviews), cutoff
    ).isEmpty()
