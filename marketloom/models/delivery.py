"""Models that predict an order's delivery time and late-delivery risk at purchase time.

Both models train on delivered orders that were purchased and received before a cutoff, and score
every order purchased at or after it. To avoid leakage, a scored order's features exclude anything
that happens to it after purchase.
"""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    log1p,
    month,
    struct,
    when,
)

from marketloom.functions.clock import timestamp_ntz_literal, days_between
from marketloom.functions.delivery import (
    CARRIER_TIME_COL,
    DELIVERY_TIME_COL,
    PURCHASE_TIME_COL,
    is_delivered,
    is_late,
    expected_wait_days,
    wait_days,
)
from marketloom.functions.numeric import clamp, null_to_zero, weighted_mean
from marketloom.operators.distances import mean_distance, build_routes
from marketloom.operators.joins import join_lookup
from marketloom.operators.lookups import seller_lines, with_customer_state
from marketloom.sources.dataset import Dataset
from marketloom.sources.workspace import checkpoint, materialize, create_small_dataframe

# Order count at which a seller's own history and the marketplace prior have equal weight.
_SELLER_PRIOR_WEIGHT = 3
# The equivalent smoothing weight for a customer state.
_STATE_PRIOR_WEIGHT = 10
# Below roughly this distance, delivery time barely depends on distance.
_NEARBY_KM = 300
_RIDGE_PENALTY = 1e-3


def forecast_waits(data: Dataset, cutoff: datetime) -> DataFrame:
    """Return each new order's ``predicted_wait`` in days and, if delivered, actual ``wait_time``.

    The model is linear in log wait time, so it predicts the median wait and is not inflated by a
    few lost parcels. The result is empty if there is no training data.
    """
    examples = _build_examples(data, cutoff)
    if examples.filter("is_training").isEmpty():
        schema = "order_id string, predicted_wait double, wait_time double"
        return create_small_dataframe(examples.sparkSession, [], schema)
    new_orders = _with_expected_wait(examples).filter(~col("is_training"))
    return new_orders.select(
        "order_id", expm1("expected").alias("predicted_wait"), "wait_time"
    )


def late_risks(data: Dataset, cutoff: datetime) -> DataFrame:
    """Return each new order's ``late_probability`` and, if known, its ``is_late`` label (0 or 1).

    Late orders are rare, so the classifier uses a single feature: the margin between the promised
    wait and the :func:`forecast_waits` prediction, which is fitted on all training orders. The
    result is empty unless the training data contains both late and on-time orders.
    """
    examples = _build_examples(data, cutoff)
    is_labelled = col("is_training") & col("is_late").isNotNull()
    if (
        not examples.filter(is_labelled)
        .agg(F.min("is_late") < F.max("is_late"))
        .first()[0]
    ):
        schema = "order_id string, late_probability double, is_late int"
        return create_small_dataframe(examples.sparkSession, [], schema)

    margin = col("promised") - col("expected")
    margins = checkpoint(
        _with_expected_wait(examples)
        .withColumns(
            {"margin": null_to_zero(margin), "has_promise": margin.isNotNull()}
        )
        .select("order_id", "is_training", "is_late", "margin", "has_promise")
    )
    classifier = LogisticRegression(
        labelCol="is_late", regParam=_RIDGE_PENALTY, maxIter=25, tol=1e-4
    )
    assembler = VectorAssembler(inputCols=["margin"], outputCol="features")
    pipeline = Pipeline(stages=[assembler, classifier])
    train_df = margins.filter(is_labelled)
    scored = pipeline.fit(train_df).transform(margins.filter(~col("is_training")))
    # Orders without a promised delivery date have no margin, so fall back to the base rate.
    risk = when(col("has_promise"), vector_to_array(col("probability"))[1])
    base_rate = train_df.agg(avg("is_late")).scalar()
    return scored.select(
        "order_id", coalesce(risk, base_rate).alias("late_probability"), "is_late"
    )


def _build_examples(data: Dataset, cutoff: datetime) -> DataFrame:
    """Build one row of features and labels for each training order and each new order."""
    is_new = col(PURCHASE_TIME_COL) >= timestamp_ntz_literal(cutoff)
    is_training = (
        ~is_new
        & is_delivered()
        & (col(DELIVERY_TIME_COL) < timestamp_ntz_literal(cutoff))
    )
    orders = data.orders.filter(is_new | is_training).select(
        "order_id",
        "customer_id",
        (~is_new).alias("is_training"),
        month(PURCHASE_TIME_COL).alias("month"),
        _log_days(expected_wait_days()).alias("promised"),
        when(
            ~is_new, _log_days(days_between(PURCHASE_TIME_COL, CARRIER_TIME_COL))
        ).alias("handling"),
        when(is_delivered(), wait_days()).alias("wait_time"),
        when(is_delivered(), is_late().cast("int")).alias("is_late"),
    )
    orders_with_state = with_customer_state(orders, data.customers).drop(
        "customer_id", "handling"
    )
    return checkpoint(
        orders_with_state.join(_build_seller_features(data, orders), "order_id", "left")
    )


def _build_seller_features(data: Dataset, orders: DataFrame) -> DataFrame:
    """Compute each order's mean seller distance and its sellers' historical handling time.

    ``record`` is a seller's mean log handling time shrunk towards 0, and ``trust`` is the fraction
    of that mean retained. Together they let a linear model learn the prior for unseen sellers.
    """
    order_lines = checkpoint(
        build_routes(data, seller_lines(data), orders).select(
            "order_id", "seller_id", "units", "distance_km", "handling"
        )
    )
    seller_stats = order_lines.groupBy("seller_id").agg(
        count("handling").alias("handled"), F.sum("handling").alias("handling_sum")
    )
    # Leave-one-out: exclude each training order from its seller's statistics, as new orders are.
    loo_count = col("handled") - col("handling").isNotNull().cast("int")
    loo_sum = null_to_zero("handling_sum") - null_to_zero("handling")
    units = col("units")
    return (
        join_lookup(order_lines, seller_stats, "seller_id")
        .groupBy("order_id")
        .agg(
            mean_distance().alias("distance_km"),
            weighted_mean(loo_sum / (loo_count + _SELLER_PRIOR_WEIGHT), units).alias(
                "record"
            ),
            weighted_mean(loo_count / (loo_count + _SELLER_PRIOR_WEIGHT), units).alias(
                "trust"
            ),
        )
    )


def _with_expected_wait(examples: DataFrame) -> DataFrame:
    """Fit the wait model on the training orders and add ``expected`` (in log days) to every row."""
    log_distance = log1p(null_to_zero("distance_km") / _NEARBY_KM)
    feature_exprs = {
        "x_promised": null_to_zero("promised"),
        "x_no_promise": col("promised").isNull().cast("double"),
        "x_reach": log_distance,
        "x_no_distance": col("distance_km").isNull().cast("double"),
        "x_record": null_to_zero("record"),
        "x_trust": null_to_zero("trust"),
        # Interaction terms: slow handling matters less over long distances.
        "x_record_by_reach": null_to_zero("record") * log_distance,
        "x_trust_by_reach": null_to_zero("trust") * log_distance,
        **{f"x_month_{n}": (col("month") == n).cast("double") for n in range(1, 13)},
    }
    label = when(col("is_training"), _log_days(col("wait_time")))
    features_df = _with_state_means(
        examples.withColumns({**feature_exprs, "label": label}),
        ["label", "x_promised", "x_reach"],
    )
    feature_cols = [name for name in features_df.columns if name.startswith("x_")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"),
        ]
    )
    train_df = features_df.filter("is_training")
    # Clamp predictions to the training label range to guard against extreme feature values.
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    expected = clamp(col("prediction"), min_label, max_label)
    return (
        pipeline.fit(train_df)
        .transform(features_df)
        .select(*examples.columns, expected.alias("expected"))
    )


def _with_state_means(examples: DataFrame, columns: list[str]) -> DataFrame:
    """Add smoothed leave-one-out training means per state, centred on the global training means.

    Given a state's mean wait alongside its mean promised wait and distance, a linear model can
    isolate the state effect. The means are joined in, so any number of states is supported.
    """
    is_training = col("is_training")
    global_means = (
        examples.filter(is_training)
        .agg(*[avg(name).alias(name) for name in columns])
        .first()
    )
    row_values = {
        name: when(is_training, col(name) - global_means[name]) for name in columns
    }
    row_values["trust"] = is_training.cast("int")
    sums = struct(
        [F.sum(value).alias(name) for name, value in row_values.items()]
    ).alias("sums")
    state_sums = materialize(examples.groupBy("customer_state").agg(sums))
    loo_sums = {
        name: null_to_zero(col("sums")[name]) - null_to_zero(value)
        for name, value in row_values.items()
    }
    smoothed_count = loo_sums["trust"] + _STATE_PRIOR_WEIGHT
    state_means = {
        f"x_state_{name}": loo_sum / smoothed_count
        for name, loo_sum in loo_sums.items()
    }
    return join_lookup(examples, state_sums, "customer_state").withColumns(state_means)


def _log_days(days: Column) -> Column:
    """Return ``log(1 + days)``, treating negative durations as 0 and preserving nulls."""
    return log1p((days + F.abs(days)) / 2)
