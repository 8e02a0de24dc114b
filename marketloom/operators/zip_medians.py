"""A centre for each zip prefix that stray points cannot drag away: the geometric median.

A median is found in memory, from a list of weighted points. Every prefix first pools its points
into the cells of a polar grid around a provisional centre; cells are fine near that centre and
coarse far from it, and there is a fixed limit to their number.
Pooling can only lower a mean distance, so the solution is also a lower bound for the real points.
A prefix that is not yet close to its bound is done again on a grid around its new centre.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    sqrt,
    struct,
)

from marketloom.functions.geometric_median import weighted_geometric_median
from marketloom.operators.distances import zip_points
from marketloom.operators.joins import join_lookup, union_by_name
from marketloom.sources.dataset import Dataset
from marketloom.sources.workspace import checkpoint, materialize

_ZIP_PREFIX_COL = "zip_code_prefix"
_NUM_SECTORS = 256
# Points nearer to the centre than this many degrees share the innermost ring. With the whole globe
# in view that makes under 1,000 rings, and so under 256,000 cells for a prefix of any size.
_INNER_RADIUS = 1e-7
# How far to go from the old centre to the median of the cells; the best is taken. A distant cluster
# that was pooled into one point looks better than it is, so the whole way can be too far.
_STEP_SIZES = (1.0, 0.9, 0.75, 0.5, 0.0)
_ABSOLUTE_TOLERANCE = 5e-7
_MAX_ITERATIONS = 20


def compute_geometric_medians(data: Dataset, tolerance: float = 0.001) -> DataFrame:
    """Each prefix's geometric median, with its number of points and their mean distance from it.

    Distances are in degrees, on a plane. Points off the globe are ignored. Every mean distance is
    proven to exceed the least possible one by no more than the share ``tolerance``.
    """
    points = zip_points(data).filter(
        col("lat").between(-90, 90) & col("lng").between(-180, 180)
    )
    centres = points.groupBy(_ZIP_PREFIX_COL).agg(
        count("*").alias("point_count"), avg("lat").alias("x"), avg("lng").alias("y")
    )
    is_proven = (
        col("mean_distance") <= col("bound") * (1 + tolerance) + _ABSOLUTE_TOLERANCE
    )
    finished = []
    for _ in range(_MAX_ITERATIONS):
        # Stored tables have a known size, so while prefixes are few the points need no shuffle.
        medians = materialize(_estimate_medians(points, materialize(centres)))
        moved = checkpoint(_update_centres(points, medians))
        finished.append(moved.filter(is_proven))
        centres = moved.filter(~is_proven)
        if centres.isEmpty():
            place = col("x").alias("lat"), col("y").alias("lng")
            return union_by_name(finished).select(
                _ZIP_PREFIX_COL, "point_count", *place, "mean_distance"
            )
    raise ArithmeticError(f"The grid is too coarse to prove a tolerance of {tolerance}")


def _estimate_medians(points: DataFrame, centres: DataFrame) -> DataFrame:
    """For each prefix in ``centres``, its centre ``x, y`` and the ``median`` of its cells."""
    x = col("x")
    y = col("y")
    step = 2 * math.pi / _NUM_SECTORS
    ring = floor(log(greatest(_distance(x, y), lit(_INNER_RADIUS))) / step)
    sector = floor(atan2(col("lat") - x, col("lng") - y) / step)
    cell = struct(
        avg("lat").alias("x"), avg("lng").alias("y"), count("*").alias("weight")
    )
    return (
        join_lookup(points, centres, _ZIP_PREFIX_COL)
        .groupBy(_ZIP_PREFIX_COL, x, y, ring, sector)
        .agg(cell.alias("cell"))
        .groupBy(_ZIP_PREFIX_COL, x, y)
        .agg(collect_list("cell").alias("cells"))
        .select(
            _ZIP_PREFIX_COL, x, y, weighted_geometric_median("cells").alias("median")
        )
    )


def _update_centres(points: DataFrame, medians: DataFrame) -> DataFrame:
    """Move each centre towards its median, and measure it against the real points."""

    def candidate(stride: float) -> Column:
        x, y = (
            (1 - stride) * col(axis) + stride * col("median")[axis] for axis in "xy"
        )
        mean_distance = avg(_distance(x, y)).alias("mean_distance")
        return struct(mean_distance, F.max(x).alias("x"), F.max(y).alias("y"))

    return (
        join_lookup(points, medians, _ZIP_PREFIX_COL)
        .groupBy(_ZIP_PREFIX_COL)
        .agg(
            count("*").alias("point_count"),
            least(*map(candidate, _STEP_SIZES)).alias("best"),
            F.max("median.bound").alias("bound"),
        )
        .select(_ZIP_PREFIX_COL, "point_count", "best.*", "bound")
    )


def _distance(x: Column, y: Column) -> Column:
    return sqrt((col("lat") - x) ** 2 + (col("lng") - y) ** 2)
