"""Seller-to-customer shipping distances, measured between zip prefix centroids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from marketloom.functions.geo import haversine_km
from marketloom.functions.numeric import is_finite, nan_to_null, weighted_mean
from marketloom.operators.joins import join_lookup
from marketloom.operators.lookups import seller_lines
from marketloom.sources.dataset import Dataset


def zip_points(data: Dataset) -> DataFrame:
    """Return ``zip_code_prefix, lat, lng`` for geolocation rows with a prefix; NaN becomes null."""
    return data.geolocation.select(
        col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        nan_to_null("geolocation_lat").alias("lat"),
        nan_to_null("geolocation_lng").alias("lng"),
    ).filter(col("zip_code_prefix").isNotNull())


def zip_centroids(data: Dataset) -> DataFrame:
    """Compute the centroid of each zip prefix.

    Duplicates and outliers are included. Nulls are ignored separately for each coordinate.
    """
    mean_coords = avg("lat").alias("lat"), avg("lng").alias("lng")
    return zip_points(data).groupBy("zip_code_prefix").agg(*mean_coords)


def build_routes(data: Dataset, sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Join sales to their orders and add ``seller_state``, ``customer_state`` and ``distance_km``.

    Each is null where the seller, customer or centroid it depends on is unknown. A downstream
    filter on these columns lets Spark convert the outer joins to inner joins.

    Args:
        sales: Order items or order lines, with ``order_id`` and ``seller_id``.
        orders: The orders to keep, with ``order_id`` and ``customer_id``.
    """
    centroids = zip_centroids(data).filter(
        is_finite(col("lat")) & is_finite(col("lng"))
    )
    origins = sales.join(
        _with_zip_centroid(data.sellers, "seller", centroids), "seller_id", "left"
    )
    destinations = orders.join(
        _with_zip_centroid(data.customers, "customer", centroids), "customer_id", "left"
    )
    coord_cols = "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    joined = join_lookup(origins, destinations, "order_id")
    return joined.withColumn("distance_km", haversine_km(*coord_cols))


def mean_distance() -> Column:
    """Return the unit-weighted mean distance, as an aggregate over :func:`build_routes` of lines."""
    return weighted_mean(col("distance_km"), col("units"))


def item_distances(data: Dataset) -> DataFrame:
    """Return the distance per unit sold, for any order status, where both endpoints are geocoded."""
    geocoded_routes = _filter_geocoded_routes(
        build_routes(data, data.order_items, data.orders)
    )
    return geocoded_routes.select("order_id", "seller_id", "distance_km")


def order_distances(data: Dataset) -> DataFrame:
    """Return the mean of :func:`item_distances` per order, so sellers are weighted by units sold."""
    geocoded_routes = _filter_geocoded_routes(
        build_routes(data, seller_lines(data), data.orders)
    )
    return geocoded_routes.groupBy("order_id").agg(mean_distance().alias("distance_km"))


def _with_zip_centroid(
    entities: DataFrame, role: str, centroids: DataFrame
) -> DataFrame:
    """Return sellers or customers with their state and the centroid of their zip prefix."""
    zip_col = f"{role}_zip_code_prefix"
    role_centroids = centroids.toDF(zip_col, f"{role}_lat", f"{role}_lng")
    selected_cols = [
        name
        for name in (f"{role}_id", f"{role}_state", zip_col)
        if name in entities.columns
    ]
    return join_lookup(
        entities.select(selected_cols), role_centroids, zip_col, "left"
    ).drop(zip_col)


def _filter_geocoded_routes(routes: DataFrame) -> DataFrame:
    return routes.filter(
        col("seller_lat").isNotNull() & col("customer_lat").isNotNull()
    )
