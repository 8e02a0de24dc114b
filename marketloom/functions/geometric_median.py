"""Vectorised geometric median solver for many small groups of weighted points."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Convergence threshold for the relative gap between the best cost and its lower bound.
_TOLERANCE = 1e-6
# Each iteration shrinks the search area by 23%, so it is negligible after this many.
_MAX_ITERATIONS = 200

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weighted_geometric_median(points: Column | str) -> Column:
    """Return the point that minimises the weighted mean distance to ``points``.

    The input is a non-empty array of ``x, y, weight`` structs. The result is a struct of ``x``,
    ``y`` and ``bound``, a lower bound on the optimal mean distance.
    """
    return arrow_udf(_solve_batch, "x double, y double, bound double")(points)


def _solve_batch(lists: pa.Array) -> pa.Array:
    points = lists.flatten()
    x, y, weights = (points.field(name).to_numpy() for name in ("x", "y", "weight"))
    solution = solve_geometric_medians(x, y, weights, lists.value_lengths().to_numpy())
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in solution], ["x", "y", "bound"]
    )


def solve_geometric_medians(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute medians and lower bounds for contiguous groups of points with the ellipsoid method.

    Each iteration bisects an ellipse known to contain the median, using the gradient at its centre,
    and encloses the downhill half in a new ellipse. Unlike iteratively reweighted averaging, this
    does not slow down when the points are collinear or the median coincides with one of them.
    """
    group_starts = np.cumsum(group_sizes) - group_sizes
    normalized_weights = weights / np.repeat(
        np.add.reduceat(weights, group_starts), group_sizes
    )
    points = np.stack([x, y])

    def group_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * normalized_weights, group_starts, axis=-1)

    def cost_and_gradient(candidate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.repeat(candidate, group_sizes, axis=1) - points
        distances = np.sqrt(offsets[0] ** 2 + offsets[1] ** 2)
        return group_mean(distances), group_mean(
            offsets / np.where(distances > 0, distances, 1)
        )

    # The median is no farther from the centroid than the points are on average.
    best_point = centre = group_mean(points)
    best_cost, _ = cost_and_gradient(centre)
    axes = np.eye(2)[:, :, None] * best_cost
    lower_bound = np.zeros_like(best_cost)
    for _ in range(_MAX_ITERATIONS):
        cost, gradient = cost_and_gradient(centre)
        best_point = np.where(cost < best_cost, centre, best_point)
        best_cost = np.minimum(cost, best_cost)
        scaled_gradient = np.einsum("ijg,ig->jg", axes, gradient)
        max_improvement = np.hypot(*scaled_gradient)
        lower_bound = np.maximum(lower_bound, cost - max_improvement)
        if np.all(best_cost - lower_bound <= _TOLERANCE * best_cost + 1e-12):
            break
        direction = scaled_gradient / np.where(max_improvement > 0, max_improvement, 1)
        ascent_step = np.einsum("ijg,jg->ig", axes, direction)
        centre = centre - ascent_step / 3
        axes = (
            axes * 2 / np.sqrt(3)
            + (2 / 3 - 2 / np.sqrt(3)) * ascent_step[:, None] * direction
        )
    return best_point[0], best_point[1], np.minimum(lower_bound, best_cost)
