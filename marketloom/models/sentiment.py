"""Language-independent sentiment model, trained on earlier review texts labelled by star rating.

The model is multinomial naive Bayes. It is stored as a table of one weight per word, built with an
aggregation and applied with a join, so the vocabulary is unbounded and need not fit on one machine.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    size,
    when,
)

from marketloom.functions.clock import timestamp_ntz_literal
from marketloom.functions.numeric import total
from marketloom.functions.stars import NEGATIVE_SCORES, POSITIVE_SCORES
from marketloom.functions.text import MESSAGE_COL, TITLE_COL, tokenize_review
from marketloom.operators.reviews import deduplicate_reviews
from marketloom.sources.dataset import Dataset
from marketloom.sources.workspace import checkpoint, materialize, create_small_dataframe

# Additive smoothing: every word gets this many extra sentiment-neutral occurrences.
_SMOOTHING_PSEUDOCOUNT = 8
# Weights are stored as fixed-point integers with this scale. Integer sums do not depend on row
# order, so identical texts get exactly equal probabilities.
_WEIGHT_SCALE = 1e9


def label_review_texts(data: Dataset) -> DataFrame:
    """Return each review with text, with its date, ``words`` and ``is_positive`` label.

    The label is null unless the score is clearly positive or negative.
    """
    score = col("review_score")
    is_positive = when(score.isin(*POSITIVE_SCORES), 1).when(
        score.isin(*NEGATIVE_SCORES), 0
    )
    return (
        deduplicate_reviews(
            data.reviews,
            ["review_score", "review_creation_date", TITLE_COL, MESSAGE_COL],
        )
        .filter((col(TITLE_COL) != "") | (col(MESSAGE_COL) != ""))
        .select(
            "review_id",
            "review_creation_date",
            is_positive.alias("is_positive"),
            tokenize_review().alias("words"),
        )
    )


def count_words_by_sentiment(reviews: DataFrame) -> DataFrame:
    """Count occurrences of each ``word`` in positive (``good``) and negative (``bad``) reviews."""
    return (
        reviews.select("is_positive", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count_if(col("is_positive") == 1).alias("good"),
            count_if(col("is_positive") == 0).alias("bad"),
        )
    )


def score_reviews(data: Dataset, cutoff: datetime) -> DataFrame:
    """Predict ``positive_probability`` for each review with text not dated before the cutoff.

    The model is trained on the positive and negative reviews before the cutoff. The result is empty
    unless both classes are present. A text with only out-of-vocabulary words gets the class prior,
    which is the share of positive training reviews.
    """
    reviews = checkpoint(label_review_texts(data))
    is_before_cutoff = coalesce(
        col("review_creation_date") < timestamp_ntz_literal(cutoff), lit(False)
    )
    train_df = reviews.filter(is_before_cutoff & col("is_positive").isNotNull())
    class_counts = sorted(
        train_df.groupBy("is_positive").agg(count("*"), F.sum(size("words"))).collect()
    )
    if len(class_counts) < 2:
        schema = "review_id string, positive_probability double, is_positive int"
        return create_small_dataframe(reviews.sparkSession, [], schema)

    (_, neg_review_count, neg_token_count), (_, pos_review_count, pos_token_count) = (
        class_counts
    )
    pos_token_share = (pos_token_count + 1) / (pos_token_count + neg_token_count + 2)
    smoothed_pos_count = col("good") / pos_token_share + _SMOOTHING_PSEUDOCOUNT
    smoothed_neg_count = col("bad") / (1 - pos_token_share) + _SMOOTHING_PSEUDOCOUNT
    weight = (log(smoothed_pos_count / smoothed_neg_count) * _WEIGHT_SCALE).cast(
        "bigint"
    )
    weights = materialize(
        count_words_by_sentiment(train_df).select("word", weight.alias("weight"))
    )

    tokens = reviews.filter(~is_before_cutoff).withColumn(
        "word", explode_outer("words")
    )
    log_odds = (
        math.log(pos_review_count / neg_review_count) + total("weight") / _WEIGHT_SCALE
    )
    return (
        tokens.join(weights, "word", "left")
        .groupBy("review_id")
        .agg(
            (1 / (1 + exp(-log_odds))).alias("positive_probability"),
            F.max("is_positive").alias("is_positive"),
        )
    )
