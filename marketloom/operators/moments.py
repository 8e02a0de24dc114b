"""Sufficient statistics for correlation and least squares: column means and cross-products."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

# A column is treated as constant if its minimum and maximum are within this relative tolerance.
_FLOAT_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Moments:
    """Summary statistics of ``k`` columns. The size depends only on ``k``, not on the row count.

    Attributes:
        count: The number of rows.
        weight: The sum of the row weights.
        means: The weighted mean of each column.
        ranges: The maximum minus the minimum of each column.
        scatter: The ``k`` by ``k`` scatter matrix (weighted sums of centred cross-products).
    """

    count: int
    weight: float
    means: np.ndarray
    ranges: np.ndarray
    scatter: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return np.diag(self.scatter) > 0

    @property
    def deviations(self) -> np.ndarray:
        """The sample standard deviation of each column."""
        variances = np.diag(self.scatter) / (self.weight or 1)
        return np.sqrt(variances * self.count / max(self.count - 1, 1))

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of columns ``i`` and ``j``; ``None`` if either is constant."""
        if not (self.varies[i] and self.varies[j]):
            return None
        norms = np.sqrt(np.diag(self.scatter))
        return float(np.clip(self.scatter[i, j] / norms[i] / norms[j], -1, 1))

    def standardised(self, index: int, value: Column) -> Column:
        """Return the z-score of ``value`` for the column at ``index``; 0 for a constant column."""
        if not self.varies[index]:
            return lit(0.0)
        return (value - float(self.means[index])) / float(self.deviations[index])


def compute_moments(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> Moments:
    """Compute the moments of columns that contain no nulls.

    The input is scanned twice, so checkpoint it first if it is expensive to compute. Centring on
    the means before multiplying avoids the precision loss of raw sums of squares over billions of
    rows.
    """
    values = [F.col(name).cast("double") for name in columns]
    weights = F.col(weight_col).cast("double") if weight_col else lit(1.0)
    num_cols = len(columns)
    count, total_weight, sums, min_values, max_values = df.agg(
        F.count("*"),
        F.sum(weights),
        array([F.sum(weights * value) for value in values]),
        array([F.min(value) for value in values]),
        array([F.max(value) for value in values]),
    ).first()
    if not total_weight:
        return Moments(
            count,
            0.0,
            np.zeros(num_cols),
            np.zeros(num_cols),
            np.zeros((num_cols, num_cols)),
        )

    means = np.array(sums) / total_weight
    constant_mask = np.isclose(min_values, max_values, rtol=_FLOAT_TOLERANCE, atol=0)
    centred_values = [
        lit(0.0) if is_constant else value - float(mean)
        for value, mean, is_constant in zip(values, means, constant_mask, strict=True)
    ]
    cross_products = df.agg(cross_product_sums(centred_values, weights)).first()[0]
    scatter = symmetric_matrix(cross_products, num_cols)
    return Moments(
        count, total_weight, means, np.subtract(max_values, min_values), scatter
    )


def cross_product_sums(values: Sequence[Column], weight: Column) -> Column:
    """Aggregate weighted pairwise products into the upper triangle for :func:`symmetric_matrix`."""
    weighted_values = [weight * value for value in values]
    index_pairs = zip(*np.triu_indices(len(values)), strict=True)
    return array(
        [F.sum(weighted_values[row] * values[col]) for row, col in index_pairs]
    )


def symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build the full symmetric matrix from the result of :func:`cross_product_sums`."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
