"""Adjusted ratings that decompose review scores into seller and product effects.

The model is ``score = overall mean + seller effect + product effect``, with a ridge penalty that
shrinks effects with few reviews towards 0. There is one parameter per seller and per product, too
many for a single machine, so the parameters stay in DataFrames throughout.

Given the seller effects, each product effect has a closed form. Substituting it leaves a linear
system over sellers only, in which two sellers are coupled only through products both have sold. It
is solved by the conjugate gradient method, without materialising seller pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, when

from marketloom.functions.numeric import null_to_zero, total
from marketloom.functions.stars import has_valid_score
from marketloom.operators.joins import join_lookup
from marketloom.operators.lookups import first_review_scores
from marketloom.sources.dataset import Dataset
from marketloom.sources.workspace import materialize

_MAX_ITERATIONS = 1000


def fit_seller_and_product_effects(
    data: Dataset, penalty: float = 10.0, tolerance: float = 5e-4
) -> DataFrame:
    """Return the raw and adjusted mean score of each reviewed seller and product.

    Seller scores are adjusted for product effects, and vice versa. An observation is a distinct
    (order, seller, product) combination whose first review has a score of 1 to 5.

    Args:
        penalty: Ridge penalty on the effects, equivalent to adding this many average reviews.
        tolerance: Maximum error of any adjusted score against the exact solution, in stars.
    """
    sold_items = (
        data.order_items.select("order_id", "seller_id", "product_id")
        .dropna()
        .distinct()
    )
    offers = materialize(
        join_lookup(
            sold_items, first_review_scores(data).filter(has_valid_score()), "order_id"
        )
        .groupBy("seller_id", "product_id")
        .agg(count("*").alias("n"), F.sum("review_score").alias("stars"))
    )
    global_mean = offers.agg(F.sum("stars") / F.sum("n")).first()[0] or 0.0
    n = col("n")
    centred_sum = col("stars") - global_mean * col("n")
    seller_effects = _fit_seller_effects(
        offers.withColumn("excess", centred_sum), penalty, tolerance
    )

    def aggregate_ratings(entity_kind: str, effect: Column) -> DataFrame:
        return (
            join_lookup(offers, seller_effects, "seller_id")
            .groupBy(
                lit(entity_kind).alias("entity_kind"),
                col(f"{entity_kind}_id").alias("entity_id"),
            )
            .agg(
                F.sum(n).alias("observation_count"),
                (F.sum("stars") / F.sum(n)).alias("raw_score"),
                (global_mean + effect).alias("adjusted_score"),
            )
        )

    product_effect = F.sum(centred_sum - n * col("effect")) / (F.sum(n) + penalty)
    return aggregate_ratings("seller", F.max("effect")).union(
        aggregate_ratings("product", product_effect)
    )


def _fit_seller_effects(
    offers: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Fit ``seller_id, effect`` from offer review counts ``n`` and centred score sums ``excess``."""
    n = col("n").cast("double")
    product_totals = offers.groupBy("product_id").agg(
        F.sum(n).alias("product_n"), F.sum("excess").alias("product_excess")
    )
    joined = join_lookup(offers, product_totals, "product_id")
    product_diagonal = col("product_n") + penalty
    is_shared = n < col("product_n")
    schur_correction = n * n / product_diagonal
    equations = joined.groupBy("seller_id").agg(
        F.sum(col("excess") - n * col("product_excess") / product_diagonal).alias(
            "residual"
        ),
        (penalty + F.sum(n - schur_correction)).alias("diagonal"),
        (penalty + F.sum(n) - total(when(~is_shared, schur_correction))).alias("own"),
        (penalty + F.sum(n * penalty / product_diagonal)).alias("row_sum"),
    )
    coupling_weight = (n / sqrt(product_diagonal)).alias("strength")
    shared_offers = joined.filter(is_shared).select(
        "seller_id", "product_id", coupling_weight
    )
    return _solve_conjugate_gradient(
        materialize(equations), materialize(shared_offers), tolerance
    )


def _solve_conjugate_gradient(
    equations: DataFrame, shared_offers: DataFrame, tolerance: float
) -> DataFrame:
    """Solve the seller system by conjugate gradient with a Jacobi (diagonal) preconditioner.

    Uses the Chronopoulos and Gear (1989) variant, which needs only one materialised DataFrame and
    one global aggregation per iteration.
    """
    residual = col("residual")
    scaled_residual = col("scaled")
    matvec = col("image")
    state = equations.withColumns(
        dict.fromkeys(["effect", "direction", "push"], lit(0.0))
    )
    prev_norm_sq = step_size = float("inf")
    for _ in range(_MAX_ITERATIONS):
        state = state.withColumn("scaled", residual / col("diagonal"))
        state = materialize(_with_matrix_vector_product(state, shared_offers))
        # The matrix has non-positive off-diagonal entries and positive row sums, so the error in
        # any effect is bounded by the maximum of |residual| / row_sum.
        norm_sq, curvature, error_bound = state.agg(
            F.sum(residual * scaled_residual),
            F.sum(matvec * scaled_residual),
            null_to_zero(F.max(F.abs(residual) / col("row_sum"))),
        ).first()
        if error_bound <= tolerance:
            return state.select("seller_id", "effect")

        beta = norm_sq / prev_norm_sq
        step_size = norm_sq / (curvature - beta * norm_sq / step_size)
        prev_norm_sq = norm_sq
        direction = scaled_residual + beta * col("direction")
        direction_matvec = matvec + beta * col("push")
        state = state.withColumns(
            {
                "direction": direction,
                "push": direction_matvec,
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        )
    raise ArithmeticError(f"The effects did not reach a tolerance of {tolerance}")


def _with_matrix_vector_product(
    state: DataFrame, shared_offers: DataFrame
) -> DataFrame:
    """Set ``image`` to the system matrix times ``scaled``, aggregating by product, then seller."""
    product_sums = (
        shared_offers.join(state.select("seller_id", "scaled"), "seller_id")
        .groupBy("product_id")
        .agg(F.sum(col("strength") * col("scaled")).alias("load"))
    )
    seller_sums = (
        join_lookup(shared_offers, product_sums, "product_id")
        .groupBy("seller_id")
        .agg(F.sum(col("strength") * col("load")).alias("relief"))
    )
    matvec = col("own") * col("scaled") - null_to_zero("relief")
    return (
        state.join(seller_sums, "seller_id", "left")
        .withColumn("image", matvec)
        .drop("relief")
    )
