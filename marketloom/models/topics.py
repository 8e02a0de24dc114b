"""Topic model of negative reviews (complaints), with topic distributions per seller and product.

The model is a mixture of multinomials, fitted by expectation maximisation (EM). Its weights are a
table with one row per word, and each iteration is a join and two aggregations over all complaints,
so neither the number of complaints nor the vocabulary size is limited.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_prepend,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    posexplode,
    stack,
    transform,
    when,
)

from marketloom.functions.numeric import total
from marketloom.models.sentiment import label_review_texts, count_words_by_sentiment
from marketloom.operators.joins import join_lookup
from marketloom.operators.ordering import top_n_per_group
from marketloom.sources.dataset import Dataset
from marketloom.sources.workspace import materialize

# Label of topic 0, the fallback for complaints that contain no complaint words.
UNSPECIFIC_TOPIC = "(unspecific)"

_TOPIC_LABEL_WORDS = 8
# Smoothing: every topic gets this many pseudo-words from the word distribution of all complaints.
_BACKGROUND_WORDS = 10
# Penalty on candidate seed words that co-occur with an already selected seed.
_SEED_OVERLAP_PENALTY = 3


def complaint_topics(
    data: Dataset,
    topics: int = 4,
    min_mentions: int = 3,
    min_lift: float = 2.0,
    iterations: int = 6,
) -> DataFrame:
    """Compute each seller's and product's topic distribution over its negative reviews with text.

    The vocabulary is limited to words that distinguish negative from positive reviews, so the model
    needs no stop word list and works in any language.

    Args:
        topics: Number of topics to fit; fewer are fitted if there are fewer complaint words.
        min_mentions: Minimum number of occurrences of a complaint word in negative reviews.
        min_lift: Minimum ratio of its relative frequency in negative versus positive reviews.
        iterations: Number of EM iterations that re-estimate the word weights from all complaints.

    Returns:
        One row per ``entity_kind`` (seller or product), ``entity_id`` and ``topic``, with the
        topic's top words, the entity's number of orders with a complaint and the topic's share of
        them. Each order counts once, with the mean topic distribution of its complaints. An
        entity's shares sum to 1.
    """
    reviews = materialize(
        label_review_texts(data).filter(col("is_positive").isNotNull())
    )
    complaints = reviews.filter(col("is_positive") == 0)
    tokens = complaints.select("review_id", explode("words").alias("word"))
    vocab_tokens = join_lookup(
        tokens, _select_complaint_words(reviews, min_mentions, min_lift), "word"
    )
    posteriors, topic_labels = _fit_topic_model(
        materialize(vocab_tokens), topics, iterations
    )
    fallback_distribution = lit([1.0] + [0.0] * len(topic_labels))
    topic_labels = [UNSPECIFIC_TOPIC, *topic_labels]
    review_topics = complaints.join(posteriors, "review_id", "left").select(
        "review_id",
        coalesce(array_prepend("mix", 0.0), fallback_distribution).alias("mix"),
    )

    # Aggregate complaints per order first to avoid a many-to-many join between reviews and items.
    mean_distribution = array(
        [avg(col("mix")[topic]) for topic in range(len(topic_labels))]
    ).alias("mix")
    order_complaints = join_lookup(data.reviews, complaints, "review_id", "left_semi")
    order_topics = materialize(
        join_lookup(
            order_complaints.select("review_id", "order_id").distinct(),
            review_topics,
            "review_id",
        )
        .groupBy("order_id")
        .agg(mean_distribution)
    )
    entities = stack(lit(2), lit("seller"), "seller_id", lit("product"), "product_id")
    return (
        data.order_items.join(order_topics, "order_id")
        .select("order_id", "mix", entities.alias("entity_kind", "entity_id"))
        .filter(col("entity_id").isNotNull())
        .distinct()
        .groupBy("entity_kind", "entity_id")
        .agg(count("*").alias("complaint_count"), mean_distribution)
        .select("*", posexplode("mix").alias("topic", "topic_share"))
        .filter(col("topic_share") > 0)
        .select(
            "entity_kind",
            "entity_id",
            "topic",
            lit(topic_labels)[col("topic")].alias("topic_words"),
            "complaint_count",
            "topic_share",
        )
    )


def _select_complaint_words(
    reviews: DataFrame, min_mentions: int, min_lift: float
) -> DataFrame:
    """Return each ``word`` that is overrepresented in negative reviews."""
    token_counts = [
        total(when(col("is_positive") == label, F.size("words"))) for label in (0, 1)
    ]
    neg_token_count, pos_token_count = reviews.agg(*token_counts).first()
    observed = col("bad")
    expected = col("good") * (neg_token_count / max(pos_token_count, 1))
    is_overrepresented = (observed >= min_mentions) & (observed >= min_lift * expected)
    return count_words_by_sentiment(reviews).filter(is_overrepresented).select("word")


def _fit_topic_model(
    tokens: DataFrame, topics: int, iterations: int
) -> tuple[DataFrame, list[str]]:
    """Fit the model and return ``review_id, mix`` (one share per topic) and the topic labels."""
    documents = materialize(
        tokens.groupBy("review_id").agg(collect_list("word").alias("words"))
    )
    seeds = _select_seed_words(documents, topics)
    seed_indicators = array([array_contains("words", seed) for seed in seeds])
    posteriors = documents.withColumn("mix", seed_indicators.cast("array<double>"))
    if not seeds:
        return posteriors.drop("words"), []
    for _ in range(1 + iterations):
        weights = materialize(
            posteriors.select("mix", explode("words").alias("word"))
            .groupBy("word")
            .agg(
                count("*").alias("count"),
                _sum_elementwise("mix", len(seeds)).alias("weights"),
            )
        )
        token_count, topic_sizes = weights.agg(
            F.sum("count"), _sum_elementwise("weights", len(seeds))
        ).first()
        background_prob = col("count") / token_count
        word_probs = [
            (col("weights")[topic] + _BACKGROUND_WORDS * background_prob)
            / (size + _BACKGROUND_WORDS)
            for topic, size in enumerate(topic_sizes)
        ]
        posteriors = _compute_posteriors(
            join_lookup(tokens, weights, "word"), word_probs, topic_sizes
        )
    return posteriors.drop("words"), _build_topic_labels(
        weights, word_probs, background_prob
    )


def _select_seed_words(documents: DataFrame, topics: int) -> list[str]:
    """Select one seed per topic: a frequent word that rarely co-occurs with earlier seeds."""
    document_count = documents.count()
    seed_frequencies: dict[str, float] = {}
    for _ in range(topics):
        lifts = [
            array_contains("words", seed).cast("int") / freq
            for seed, freq in seed_frequencies.items()
        ]
        max_lift = array_max(
            array([lit(0), *_aggregate_elementwise(avg, "lifts", len(lifts))])
        )
        best_candidate = (
            documents.withColumn("lifts", array(lifts))
            .select("lifts", explode(array_distinct("words")).alias("word"))
            .filter(~col("word").isin(*seed_frequencies))
            .groupBy("word")
            .agg(count("*").alias("holders"), max_lift.alias("lift"))
            .orderBy(_SEED_OVERLAP_PENALTY * col("lift") - log("holders"), "word")
            .first()
        )
        if best_candidate is None:
            break
        seed_frequencies[best_candidate.word] = best_candidate.holders / document_count
    return list(seed_frequencies)


def _compute_posteriors(
    weighted_tokens: DataFrame, word_probs: list[Column], topic_sizes: list[float]
) -> DataFrame:
    """Run the E-step: return each complaint's ``words`` and its topic posteriors as ``mix``."""
    log_scores = [
        math.log(size + _BACKGROUND_WORDS) + F.sum(log(prob))
        for prob, size in zip(word_probs, topic_sizes, strict=True)
    ]
    total_odds = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    return (
        weighted_tokens.groupBy("review_id")
        .agg(collect_list("word").alias("words"), array(log_scores).alias("evidence"))
        .withColumn(
            "odds", transform("evidence", lambda x: exp(x - array_max("evidence")))
        )
        .select(
            "review_id",
            "words",
            transform("odds", lambda x: x / total_odds).alias("mix"),
        )
    )


def _build_topic_labels(
    weights: DataFrame, word_probs: list[Column], background_prob: Column
) -> list[str]:
    """Label each topic with words that are frequent in it and rare in the other topics."""
    relevance = array([prob * log(prob / background_prob) for prob in word_probs])
    scored_words = weights.select(
        "word", posexplode(relevance).alias("topic", "relevance")
    )
    top_words = top_n_per_group(
        scored_words, "topic", [desc("relevance"), "word"], _TOPIC_LABEL_WORDS, "rank"
    )
    rows = sorted(top_words.select("topic", "rank", "word").collect())
    return [
        " ".join(row.word for row in rows if row.topic == topic)
        for topic in range(len(word_probs))
    ]


def _aggregate_elementwise(agg_func, col_name: str, size: int) -> list[Column]:
    return [agg_func(col(col_name)[i]) for i in range(size)]


def _sum_elementwise(col_name: str, size: int) -> Column:
    return array(_aggregate_elementwise(F.sum, col_name, size))
