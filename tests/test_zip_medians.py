"""Tests comparing geometric medians per zip prefix with a slow reference solver that uses all points."""

import numpy as np
import pytest

from marketloom import Dataset, load_parquet_dataset
from marketloom.operators.zip_medians import compute_geometric_medians
from tests.datasets import NAN, make_dataset
from tests.support import assert_rows_equal


def mean_distance(points: np.ndarray, centre: np.ndarray) -> float:
    return np.linalg.norm(points - centre, axis=1).mean()


def min_mean_distance(points: np.ndarray) -> float:
    centre = points.mean(axis=0)
    for _ in range(300):
        weights = 1 / np.maximum(np.linalg.norm(points - centre, axis=1), 1e-12)
        centre = weights @ points / weights.sum()
    candidates = [centre, *np.unique(points, axis=0)[:200]]
    return min(mean_distance(points, candidate) for candidate in candidates)


def assert_medians(dataset: Dataset) -> None:
    points_pdf = dataset.geolocation.toDF("prefix", "lat", "lng").toPandas()
    groups = points_pdf[
        points_pdf.lat.between(-90, 90) & points_pdf.lng.between(-180, 180)
    ].groupby("prefix")
    rows = compute_geometric_medians(dataset).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        points = groups.get_group(row.zip_code_prefix)[["lat", "lng"]].to_numpy()
        assert row.point_count == len(points)
        assert row.mean_distance == pytest.approx(
            mean_distance(points, [row.lat, row.lng])
        )
        assert row.mean_distance <= 1.001 * min_mean_distance(points) + 1e-6


def test_medians_match_reference_on_parquet_dataset(spark, data_dir):
    assert_medians(load_parquet_dataset(spark, data_dir))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_medians_match_reference_on_pathological_distributions(spark):
    rng = np.random.default_rng(0)
    point_sets = [
        [(0, 0)] * 501 + [(10, 10)] * 499,
        [(x, 2 * x) for x in rng.exponential(3, 200)],
        [*rng.normal((-20, -40), 0.05, (30_000, 2)), *[(20, 40)] * 300],
        [*rng.normal((5, 5), 1e-5, (50, 2)), (90, 180)],
        [(-90, -180), (90, 180)],
    ]
    points = [
        (prefix, *point)
        for prefix, point_set in enumerate(point_sets)
        for point in point_set
    ]
    assert_medians(make_dataset(spark, geolocation=points))


def test_medians_match_reference_on_two_distant_equal_sized_clusters(spark):
    rng = np.random.default_rng(1)
    points = [
        (prefix, *point)
        for prefix in range(2000)
        for cluster_centre in rng.uniform(-40, 40, (2, 2))
        for point in rng.normal(
            cluster_centre, 10 ** rng.uniform(-1.5, 0.3), (2 + prefix % 4, 2)
        )
    ]
    assert_medians(make_dataset(spark, geolocation=points))


def test_invalid_coordinates_are_ignored(spark):
    points = [(1, 3.3, 4.4)] * 3 + [(1, 91, 0), (1, NAN, 0), (2, 0, None), (None, 0, 0)]
    assert_rows_equal(
        compute_geometric_medians(make_dataset(spark, geolocation=points)),
        [(1, 3, 3.3, 4.4, 0)],
    )
