"""Seller segmentation using k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log

from marketloom.operators import sellers
from marketloom.operators.moments import compute_moments
from marketloom.sources.dataset import Dataset
from marketloom.sources.workspace import checkpoint

# K-means has converged when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_ITERATIONS = 300
_MAX_INITIALIZATIONS = 5


def cluster_sellers(data: Dataset, segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster sellers that have a review score and wait time; return their segment and features.

    The four features are log order count, months on the marketplace, review score and wait time.
    Each is standardised so that no feature dominates because of its scale.
    """
    feature_exprs = {
        "z_orders": log("order_count_x"),
        "z_months": col("months_on_platform"),
        "z_score": col("review_score"),
        "z_wait": col("wait_time"),
    }
    feature_cols = list(feature_exprs)
    features_df = (
        sellers.compute_seller_features(data)
        .withColumns(feature_exprs)
        .select("seller_id", *feature_cols)
    )
    unscaled_df = checkpoint(features_df.dropna())
    moments = compute_moments(unscaled_df, feature_cols)
    scaled_df = unscaled_df.withColumns(
        {
            name: moments.standardised(index, col(name))
            for index, name in enumerate(feature_cols)
        }
    )
    if not moments.varies.any():
        return scaled_df.withColumn("segment", lit(0))
    return _assign_clusters(scaled_df, feature_cols, segments, seed)


def _assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], segments: int, seed: int
) -> DataFrame:
    """Add ``segment``. Fit on deduplicated, weighted points so duplicates cannot mask rare ones."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    distinct_points = assembler.transform(
        checkpoint(points.groupBy(*feature_cols).count())
    )
    num_distinct = distinct_points.count()
    for attempt in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=min(segments, num_distinct),
            seed=seed + attempt,
            # Extreme outliers can dominate sampling in early init steps, so each retry adds steps.
            initSteps=2 + 2 * attempt,
            tol=_CONVERGENCE_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
            weightCol="count",
            predictionCol="segment",
        ).fit(distinct_points)
        if all(model.summary.clusterSizes):
            return model.transform(assembler.transform(points)).drop("features")
    raise ArithmeticError(
        f"Each of {_MAX_INITIALIZATIONS} starts left a segment empty; try another seed"
    )
