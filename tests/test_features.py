"""Tests for the feature operators, using a small dataset with hand-computed expected values."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit, substring

from marketloom import Dataset, load_parquet_dataset
from marketloom.functions.geo import haversine_km
from marketloom.operators import distances, orders, products, reviews, sellers
from tests.datasets import NAN, TINY_TABLES, make_dataset
from tests.support import assert_rows_equal

ONE_DEGREE_KM = 111.19508023353292


class TestOrders:
    def test_delivery_times_preserve_nulls_and_clamp_negative_delays(self, tiny):
        expected = [
            ("o1", 4.5, 10, 0, "delivered"),
            ("o2", 12, 10, 2, "delivered"),
            ("o4", 6, 6, 0, "delivered"),
            ("o3", None, 8, None, "shipped"),
            ("o5", None, 10, None, "canceled"),
            ("o6", 3, 8, 0, "canceled"),
        ]
        assert_rows_equal(orders.delivery_times(tiny, delivered_only=False), expected)
        assert_rows_equal(orders.delivery_times(tiny), expected[:3])

    def test_delivery_times_ignore_dst_transitions(self, spark):
        order = (
            "o",
            "c",
            "delivered",
            "03-10 02:30",
            None,
            None,
            "03-11 02:30",
            "03-12 02:30",
        )
        durations = orders.delivery_times(make_dataset(spark, market_orders=[order]))
        assert_rows_equal(durations, [("o", 1, 2, 0, "delivered")])

    def test_first_review_follows_export_order(self, spark):
        dataset = make_dataset(
            spark, order_reviews=reversed(TINY_TABLES["order_reviews"])
        )
        assert_rows_equal(
            orders.first_reviews(dataset),
            [
                ("o1", 1, 0, 5, "Bomótimo"),
                ("o2", 0, 1, 1, "no review"),
                ("o3", 0, 0, 3, "Ok"),
                ("o5", 0, 0, 2, "nada"),
                ("o6", 0, 0, 2, "nada"),
            ],
        )

    def test_first_review_is_kept_when_score_is_null(self, spark):
        dataset = make_dataset(
            spark, order_reviews=[(7, "b", "o", 5, "late"), (3, "a", "o", None, "")]
        )
        assert_rows_equal(orders.first_reviews(dataset), [("o", 0, 0, None, "")])

    def test_item_count_sums_item_ids_unless_corrected(self, tiny):
        single_item_orders = [("o2", 1), ("o3", 1), ("o4", 1), ("o6", 1)]
        assert_rows_equal(orders.item_counts(tiny), [("o1", 6), *single_item_orders])
        assert_rows_equal(
            orders.item_counts(tiny, corrected=True), [("o1", 3), *single_item_orders]
        )
        assert_rows_equal(orders.seller_counts(tiny), [("o1", 2), *single_item_orders])

    def test_revenue_and_freight(self, tiny):
        expected = [
            ("o1", 60, 6),
            ("o2", 16, 2),
            ("o3", 30, 3),
            ("o4", 50, 5),
            ("o6", 20, 2),
        ]
        assert_rows_equal(orders.revenue_and_freight(tiny), expected)

    def test_training_table_has_only_complete_orders(self, tiny):
        o1_row = ("o1", 4.5, 10, 0, "delivered", 1, 0, 5, "Bomótimo", 6, 2, 60, 6)
        o2_row = ("o2", 12, 10, 2, "delivered", 0, 1, 1, "no review", 1, 1, 16, 2)
        canceled_row = ("o6", 3, 8, 0, "canceled", 0, 0, 2, "nada", 1, 1, 20, 2)
        assert_rows_equal(orders.training_table(tiny), [o1_row, o2_row])
        assert_rows_equal(
            orders.training_table(tiny, delivered_only=False),
            [o1_row, o2_row, canceled_row],
        )
        assert_rows_equal(
            orders.training_table(tiny, delivered_only=False, with_distance=True),
            [(*o1_row, ONE_DEGREE_KM), (*o2_row, 2 * ONE_DEGREE_KM)],
        )
        corrected_df = orders.training_table(tiny, corrected=True)
        assert_rows_equal(
            corrected_df.select("order_id", "number_of_items"), [("o1", 3), ("o2", 1)]
        )


class TestDistances:
    def test_centroid_includes_duplicate_points(self, tiny):
        assert_rows_equal(
            distances.zip_centroids(tiny), [(100, 0, 0), (200, 0, 3), (300, 0, 2)]
        )

    def test_centroid_ignores_nulls_and_nans_per_coordinate(self, spark):
        points = [(1, 2, NAN), (1, None, 6), (1, 4, None), (2, NAN, None), (None, 9, 9)]
        centroids = distances.zip_centroids(make_dataset(spark, geolocation=points))
        assert_rows_equal(centroids, [(1, 3, 6), (2, None, None)])

    def test_order_distance_is_mean_of_item_distances(self, tiny):
        items = [("o1", "s1", 0)] * 2 + [
            ("o1", "s2", 3),
            ("o2", "s1", 2),
            ("o3", "s1", 0),
        ]
        expected = [
            (order, seller, degrees * ONE_DEGREE_KM) for order, seller, degrees in items
        ]
        assert_rows_equal(distances.item_distances(tiny), expected)
        assert_rows_equal(
            distances.order_distances(tiny),
            [("o1", ONE_DEGREE_KM), ("o2", 2 * ONE_DEGREE_KM), ("o3", 0)],
        )

    def test_haversine_is_symmetric_and_handles_antipodal_points(self, spark):
        points_df = spark.createDataFrame(
            [(12.3, 45.6, -12.3, -134.4)], ["a", "b", "c", "d"]
        )
        distances_df = points_df.select(haversine_km(*"abcd"), haversine_km(*"cdab"))
        assert_rows_equal(distances_df, [(180 * ONE_DEGREE_KM,) * 2], tolerance=1e-7)


class TestProducts:
    def test_product_attributes(self, tiny):
        assert_rows_equal(
            products.product_attributes(tiny),
            [
                ("p1", 10, 100, 1, "home", 0.5, 1),
                ("p2", 20, 200, 2, "books", 2, 2),
                ("p3", 30, 300, 3, "home", 1.5, 3),
                ("p4", 40, 400, 4, None, None, None),
                ("p5", 50, 500, 5, "games", 0.1, 0.1),
            ],
        )

    def test_extra_columns_pass_through_except_row_idx(self, spark, tiny, tmp_path):
        extended_df = tiny.products.withColumns(
            {"brand.name": lit("acme"), "row_idx": lit(0)}
        )
        extended_df.write.parquet(str(tmp_path / "products.parquet"))
        other_tables = {name: df for name, df in tiny.items() if name != "products"}
        dataset = load_parquet_dataset(spark, str(tmp_path)).replacing(other_tables)
        training_df = products.training_table(dataset)
        assert training_df.columns[3:6] == ["photos_qty", "brand.name", "category"]
        assert {row["brand.name"] for row in training_df.collect()} == {"acme"}

    def test_revenue_is_order_count_times_mean_price_unless_corrected(self, tiny):
        unchanged = [("p2", 2, 2, 45, 90), ("p3", 1, 1, 30, 30), ("p4", 1, 1, 20, 20)]
        assert_rows_equal(
            products.sales(tiny),
            [("p1", 2, 3, 12, 24), *unchanged, ("p5", 0, 0, None, None)],
        )
        corrected_df = products.sales(tiny, corrected=True)
        assert_rows_equal(
            corrected_df, [("p1", 2, 3, 12, 36), *unchanged, ("p5", 0, 0, None, 0)]
        )

    def test_review_shares_and_wait_times_deduplicate_orders(self, tiny):
        expected_shares = [
            ("p1", 0.5, 0.5, 3),
            ("p2", 1, 0, 5),
            ("p3", 0, 0, 3),
            ("p4", 0, 0, 2),
        ]
        assert_rows_equal(products.review_shares(tiny), expected_shares)
        assert_rows_equal(products.wait_times(tiny), [("p1", 8.25), ("p2", 5.25)])

    def test_corrected_training_table(self, tiny):
        assert_rows_equal(
            products.training_table(tiny, corrected=True),
            [
                ("p1", 10, 100, 1, "home", 0.5, 1, 0.5, 0.5, 3, 2, 3, 12, 36, 8.25),
                ("p2", 20, 200, 2, "books", 2, 2, 1, 0, 5, 2, 2, 45, 90, 5.25),
                ("p3", 30, 300, 3, "home", 1.5, 3, 0, 0, 3, 1, 1, 30, 30, None),
                ("p4", 40, 400, 4, None, None, None, 0, 0, 2, 1, 1, 20, 20, None),
                (
                    "p5",
                    50,
                    500,
                    5,
                    "games",
                    0.1,
                    0.1,
                    None,
                    None,
                    None,
                    0,
                    0,
                    None,
                    0,
                    None,
                ),
            ],
        )

    def test_category_summary_weights_products_equally(self, tiny):
        assert_rows_equal(
            products.category_summary(tiny),
            [
                ("home", 1, 2, 3, 8.25, 3, 4, 0.25, 0.25, 21, 84),
                ("books", 2, 2, 5, 5.25, 2, 2, 0, 1, 45, 90),
                ("games", 0.1, 0.1, None, None, 0, 0, None, None, None, None),
            ],
        )
        corrected_df = products.category_summary(tiny, corrected=True)
        assert_rows_equal(
            corrected_df.select("category", "total_orders", "total_revenue"),
            [("home", 3, 66), ("books", 2, 90), ("games", 0, 0)],
        )


class TestSellers:
    def test_delivery_times_are_item_weighted_and_signed(self, tiny):
        s2_row = ("s2", 5.25, 8, -2.75, 1.5, 3.75)
        assert_rows_equal(
            sellers.delivery_times(tiny), [("s1", 7, 10, -3, 5 / 3, 16 / 3), s2_row]
        )
        assert_rows_equal(
            sellers.delivery_times(tiny, delivered_only=False),
            [("s1", 7, 9.5, -3, 1.75, 16 / 3), s2_row, ("s3", 3, 8, -5, 1, 2)],
        )

    @pytest.mark.parametrize(
        ("days", "months"), [(0, 1), (15, 2), (45, 2), (45.001, 3), (75, 4)]
    )
    def test_active_months_round_half_to_even(self, spark, days, months):
        first_sale = datetime(2018, 3, 1)
        last_sale = first_sale + timedelta(days=days)
        dataset = make_dataset(
            spark,
            market_orders=[
                ("a", "c", None, first_sale),
                ("b", "c", None, last_sale),
                ("undated",),
            ],
            order_items=[
                ("a", 1, "p", "s"),
                ("b", 1, "p", "s"),
                ("undated", 1, "p", "other"),
            ],
        )
        assert_rows_equal(
            sellers.active_dates(dataset), [("s", first_sale, last_sale, months)]
        )

    def test_sales(self, tiny):
        expected = [
            ("s1", 3, 5, 66, 5 / 3, 22),
            ("s2", 2, 4, 90, 2, 45),
            ("s3", 1, 1, 20, 1, 20),
        ]
        assert_rows_equal(sellers.sales(tiny), expected)

    def test_item_review_join_fans_out_unless_corrected(self, tiny):
        s3_row = ("s3", 0, 0, 2, 1, 0, 0)
        assert_rows_equal(
            sellers.review_shares(tiny),
            [
                ("s1", 3, 2, 8 / 3, 6, 0.5, 1 / 3),
                ("s2", 1, 1, 3, 3, 1 / 3, 1 / 3),
                s3_row,
            ],
        )
        assert_rows_equal(
            sellers.review_shares(tiny, corrected=True),
            [("s1", 1, 1, 3, 3, 1 / 3, 1 / 3), ("s2", 0, 1, 5, 1, 0, 1), s3_row],
        )

    def test_corrected_training_table(self, tiny):
        training_df = sellers.training_table(tiny, corrected=True)
        corrected_cols = [
            "total_items_sold",
            "items_per_order",
            "one_star",
            "five_star",
            "review_score",
        ]
        assert_rows_equal(
            training_df.select(
                "seller_id",
                *corrected_cols,
                "order_count_y",
                "share_of_one_stars",
                "revenue"
            ),
            [
                ("s1", 4, 4 / 3, 1, 1, 3, 3, 1 / 3, 66),
                ("s2", 2, 1, 0, 1, 5, 1, 0, 90),
                ("s3", 1, 1, 0, 0, 2, 1, 0, 20),
            ],
        )

    def test_seller_without_sales_has_location_but_no_training_row(self, tiny):
        assert sellers.seller_locations(tiny).count() == 4
        training_df = sellers.training_table(tiny)
        assert len(training_df.columns) == 22
        assert_rows_equal(
            training_df.select(
                "seller_id",
                "order_count_x",
                "order_count_y",
                "seller_city",
                "wait_time",
            ),
            [
                ("s1", 3, 6, "alfa", 7),
                ("s2", 2, 3, "beta", 5.25),
                ("s3", 1, 1, "gama", None),
            ],
        )


class TestReviews:
    def test_message_length_counts_code_points(self, spark):
        rows = [
            (0, "a", "o1", 5, "title", "📦e\u0301 "),
            (1, "a", "o2", 5, None, "four"),
            (2, "a", "o2", 4, None, None),
        ]
        assert_rows_equal(
            reviews.message_lengths(make_dataset(spark, order_reviews=rows)),
            [("a", 4, 5), ("a", 0, 4)],
        )

    def test_reviews_join_to_every_category_in_order(self, tiny):
        expected = [
            ("r1", "o1", "home", 5, 5),
            ("r1", "o1", "books", 5, 5),
            ("r2", "o1", "home", 4, 1),
            ("r2", "o1", "books", 4, 1),
            ("r3", "o2", "home", 0, 1),
            ("r4", "o3", "home", 0, 3),
            (None, "o4", "books", None, None),
            ("r5", "o6", None, 4, 2),
        ]
        assert_rows_equal(reviews.training_table(tiny), expected)
        assert_rows_equal(
            reviews.reviews_with_categories(tiny), [row[:3] for row in expected]
        )


@pytest.mark.parametrize("entity", [orders, products, sellers, reviews])
def test_training_tables_support_numeric_ids(tiny, entity):
    def cast_ids_to_bigint(df):
        id_cols = [
            name
            for name, dtype in df.dtypes
            if name.endswith("_id") and dtype == "string"
        ]
        return df.withColumns(
            {name: substring(name, 2, 9).cast("bigint") for name in id_cols}
        )

    numeric_id_dataset = Dataset(
        {name: cast_ids_to_bigint(df) for name, df in tiny.items()}
    )
    expected = cast_ids_to_bigint(entity.training_table(tiny)).collect()
    assert_rows_equal(entity.training_table(numeric_id_dataset), expected)
