"""Least squares regression. Spark aggregates cross-products; the driver solves the small system."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    var_pop,
    when,
)

from marketloom.operators.moments import Moments, compute_moments
from marketloom.sources.workspace import checkpoint, create_small_dataframe

INTERCEPT = "intercept"

# Features are considered collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12

_RESULT_SCHEMA = (
    "term string, coefficient double, std_error double, t_value double, "
    "variance_inflation double, r_squared double, n_rows bigint"
)


def fit_least_squares(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    weight: str | None = None,
    standardise: bool = False,
) -> DataFrame:
    """Regress the target on the features and an intercept, dropping rows with missing values.

    Args:
        weight: Name of a column of positive row weights. Only relative weights matter.
        standardise: Report coefficients per sample standard deviation of each centred feature.

    Returns:
        One row per term with its coefficient, classical standard error, t value and variance
        inflation factor, plus the model's ``r_squared`` and ``n_rows``. The result is empty if
        there are no more rows than terms, the target is constant or the features are collinear.
    """
    columns = [*features, target]
    train_df = checkpoint(
        df.select(*dict.fromkeys([*columns, weight or target])).dropna()
    )
    moments = compute_moments(train_df, columns, weight)
    return create_small_dataframe(
        df.sparkSession,
        _solve_from_moments(moments, features, standardise),
        _RESULT_SCHEMA,
    )


def fit_lines_by_group(
    df: DataFrame, group_col: str, target: str, feature: str
) -> DataFrame:
    """Fit a simple linear regression per group in a single aggregation.

    Estimates are null for groups with fewer than three rows or a constant feature. A constant
    target gives a slope and standard error of 0, and a null ``r_squared``.
    """
    group_stats = (
        df.dropna(subset=[target, feature])
        .groupBy(group_col)
        .agg(
            count("*").alias("n_rows"),
            avg(feature).alias("mean_x"),
            avg(target).alias("mean_y"),
            var_pop(feature).alias("xx"),
            var_pop(target).alias("yy"),
            covar_pop(feature, target).alias("xy"),
            (F.min(feature) < F.max(feature)).alias("x_varies"),
            (F.min(target) < F.max(target)).alias("y_varies"),
        )
    )
    var_x, var_y, cov_xy, y_varies = (
        col(name) for name in ("xx", "yy", "xy", "y_varies")
    )
    can_fit = (col("n_rows") > 2) & col("x_varies")
    slope = when(y_varies, cov_xy / var_x).otherwise(0.0)
    residual_variance = when(
        y_varies, greatest(var_y - slope * cov_xy, lit(0.0))
    ).otherwise(0.0)
    estimates = {
        "intercept": col("mean_y") - slope * col("mean_x"),
        "slope": slope,
        "slope_std_error": sqrt(residual_variance / var_x / (col("n_rows") - 2)),
        "r_squared": when(y_varies, least(slope * cov_xy / var_y, lit(1.0))),
    }
    return group_stats.select(
        group_col,
        "n_rows",
        *[when(can_fit, value).alias(name) for name, value in estimates.items()]
    )


def _solve_from_moments(
    moments: Moments, features: Sequence[str], standardise: bool
) -> list[tuple]:
    """Compute the :func:`fit_least_squares` rows from the moments of ``[*features, target]``."""
    residual_dof = moments.count - len(features) - 1
    if residual_dof <= 0 or not moments.varies.all():
        return []
    # Using correlations keeps the system well scaled regardless of the features' units.
    norms = np.sqrt(np.diag(moments.scatter))
    correlations = moments.scatter / np.outer(norms, norms)
    feature_corr = correlations[:-1, :-1]
    target_corr = correlations[:-1, -1]
    if np.linalg.eigvalsh(feature_corr).min() < _COLLINEARITY_TOLERANCE:
        return []

    inverse_corr = np.linalg.inv(feature_corr)
    betas = inverse_corr @ target_corr
    r_squared = float(np.clip(betas @ target_corr, 0, 1))
    residual_variance = moments.scatter[-1, -1] * (1 - r_squared) / residual_dof

    scales, means = norms[:-1], moments.means[:-1]
    if standardise:
        scales = scales / moments.deviations[:-1]
        means = np.zeros_like(means)
    slopes = betas * norms[-1] / scales
    covariance = residual_variance * inverse_corr / np.outer(scales, scales)
    intercept = moments.means[-1] - slopes @ means
    intercept_variance = residual_variance / moments.weight + means @ covariance @ means

    coefficients = np.append(intercept, slopes).tolist()
    std_errors = np.sqrt(np.append(intercept_variance, np.diag(covariance))).tolist()
    vifs = [None, *np.diag(inverse_corr).tolist()]
    terms = zip([INTERCEPT, *features], coefficients, std_errors, vifs, strict=True)
    return [
        (
            term,
            coef,
            std_error,
            coef / std_error if std_error else None,
            vif,
            r_squared,
            moments.count,
        )
        for term, coef, std_error, vif in terms
    ]
