"""Tests for seller segmentation and complaint topic modelling."""

import random
from itertools import product

import numpy as np
import pytest

from marketloom.models.segments import cluster_sellers
from marketloom.models.topics import UNSPECIFIC_TOPIC, complaint_topics
from marketloom.plans import modelling
from tests.datasets import make_dataset
from tests.support import assert_rows_equal, sql_to_pandas, get_dataset_dir

FEATURE_COLUMNS = ["z_orders", "z_months", "z_score", "z_wait"]


def test_segments_converge_on_standardised_features(spark, data_dir):
    assert_segments_converged(spark, data_dir)


def test_segments_converge_with_thousands_of_sellers(spark):
    assert_segments_converged(spark, get_dataset_dir("sf0.1"))


def assert_segments_converged(spark, data_dir: str) -> None:
    features = sql_to_pandas(
        data_dir,
        """
        SELECT ln(order_count_x), months_on_platform, review_score, wait_time FROM $seller_training
        WHERE review_score IS NOT NULL AND wait_time IS NOT NULL ORDER BY seller_id
        """,
    )
    result = modelling.seller_segments(spark, data_dir).orderBy("seller_id").toPandas()
    points = result[FEATURE_COLUMNS].to_numpy()
    np.testing.assert_allclose(
        points, (features - features.mean()) / features.std(), atol=1e-9
    )

    assert set(result.segment) == set(range(5))
    centroids = result.groupby("segment")[FEATURE_COLUMNS].mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == result.segment) >= 0.99
    assert (
        squared_distances[np.arange(len(points)), result.segment].sum()
        <= 0.55 * (points**2).sum()
    )


@pytest.mark.parametrize("rare", [0, 2, 4])
def test_each_distinct_point_gets_own_segment_despite_duplicates(spark, rare):
    scores = [5] * 300 + [4, 3, 1000, 10**6][:rare]
    ids = [str(i) for i in range(len(scores))]
    data = make_dataset(
        spark,
        market_orders=[
            (n, "c", "delivered", "01-01", None, None, "01-04 02:24") for n in ids
        ],
        order_items=[(n, 1, "p", n) for n in ids],
        order_reviews=[(int(n), n, n, scores[int(n)]) for n in ids],
    )
    result = cluster_sellers(data).toPandas()
    assert (
        result.segment.nunique()
        == len(result.groupby(["z_score", "segment"]))
        == rare + 1
    )
    assert not result[["z_orders", "z_months", "z_wait"]].to_numpy().any()


def test_synthetic_topics_are_recovered_and_attributed_to_sellers(spark):
    # The reviews are synthetic: each seller's reviews are sampled from its own vocabulary.
    keywords = {
        "slow": ["late", "waiting", "weeks", "delay"],
        "careless": ["broken", "cracked", "dented", "torn"],
        "liked": ["lovely", "perfect"],
        "vague": ["the"],
    }
    rng = random.Random(0)
    sellers = ["slow", "careless", "liked", "liked"] * 60 + ["vague"]
    texts = [
        " ".join(["the", "parcel", *rng.choices(keywords[name], k=5)])
        for name in sellers
    ]
    data = make_dataset(
        spark,
        order_items=[(f"o{n}", 1, "p", name) for n, name in enumerate(sellers)] * 2,
        order_reviews=[
            (n, f"r{n}", f"o{n}", 5 if name == "liked" else 1, None, texts[n])
            for n, name in enumerate(sellers)
        ],
    )
    result = complaint_topics(data, topics=2).toPandas()
    dominant_topics = result.sort_values("topic_share").groupby("entity_id").last()
    assert dominant_topics.complaint_count.to_dict() == {
        "careless": 60,
        "p": 121,
        "slow": 60,
        "vague": 1,
    }
    assert dominant_topics.topic_words["vague"] == UNSPECIFIC_TOPIC
    for seller in "slow", "careless":
        assert set(dominant_topics.topic_words[seller].split()[:4]) == set(
            keywords[seller]
        )
        assert dominant_topics.topic_share[seller] > 0.8


def test_rare_topic_is_recovered_from_large_corpus_and_vocabulary(spark):
    # The reviews are synthetic. Each of the 6,000 noise words is as frequent as a word of the
    # rare topic, so truncating the vocabulary by frequency could not keep that topic intact.
    keywords = {"slow": "late waiting weeks", "careless": "broken cracked dented"}
    rng = random.Random(0)
    noise_words = {
        name: [
            name + "".join(letters) for letters in product("abcdefghijklmno", repeat=3)
        ][:3000]
        for name in keywords
    }
    sellers = [*keywords] * 3000
    reviews = [
        (name, " ".join([keywords[name], *rng.sample(noise_words[name], 20)]))
        for name in sellers
    ]
    reviews += [("forger", "zfake zcopy zforged")] * 20 + [("liked", "lovely")] * 10
    data = make_dataset(
        spark,
        order_items=[(f"o{n}", 1, None, name) for n, (name, _) in enumerate(reviews)],
        order_reviews=[
            (n, f"r{n}", f"o{n}", 5 if name == "liked" else 1, None, text)
            for n, (name, text) in enumerate(reviews)
        ],
    )
    result = complaint_topics(data, topics=3).where("topic_share > 0.99").toPandas()
    dominant_topics = result.set_index("entity_id")
    assert dominant_topics.complaint_count.to_dict() == {
        "careless": 3000,
        "forger": 20,
        "slow": 3000,
    }
    for name, words in (*keywords.items(), ("forger", "zfake zcopy zforged")):
        assert set(dominant_topics.topic_words[name].split()[:3]) == set(words.split())


def test_one_topic_correlates_with_held_out_late_delivery_rate(spark):
    data_dir = get_dataset_dir("sf0.1")
    late_rates = sql_to_pandas(
        data_dir,
        """
        SELECT seller_id, avg((signed_delay > 0)::INTEGER) AS late_share
        FROM (SELECT DISTINCT order_id, seller_id, signed_delay FROM $seller_items)
        JOIN $original_reviews USING (order_id)
        WHERE review_score IN (1, 2) AND review_comment_message <> ''
        GROUP BY seller_id
        """,
    ).set_index("seller_id")
    seller_topics_df = modelling.review_complaint_topics(spark, data_dir).where(
        "entity_kind = 'seller'"
    )
    shares = seller_topics_df.toPandas().pivot(
        index="entity_id", columns="topic", values="topic_share"
    )
    assert shares.fillna(0).corrwith(late_rates.late_share).max() > 0.4


def test_all_complaints_are_counted_and_topic_shares_sum_to_one(spark, data_dir):
    expected = sql_to_pandas(
        data_dir,
        """
        SELECT kind, id, count(DISTINCT sold.order_id), 1.0
        FROM (
            SELECT *, unnest(['seller', 'product']) kind, unnest([seller_id, product_id]) id
            FROM (SELECT review_id, order_id FROM order_reviews) JOIN order_items USING (order_id)
        ) sold
        JOIN $original_reviews USING (review_id)
        WHERE id IS NOT NULL AND review_score IN (1, 2)
            AND concat(review_comment_title, review_comment_message) <> ''
        GROUP BY kind, id
        """,
    )
    result = modelling.review_complaint_topics(spark, data_dir)
    share_totals_df = result.groupBy("entity_kind", "entity_id", "complaint_count").sum(
        "topic_share"
    )
    assert_rows_equal(share_totals_df, expected.itertuples(index=False))
