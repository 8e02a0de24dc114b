"""Tests for the regression models against NumPy reference implementations on collected rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from marketloom.models.effects import fit_seller_and_product_effects
from marketloom.models.linear import fit_least_squares, fit_lines_by_group
from marketloom.models.logistic import fit_logistic_regressions
from marketloom.plans import modelling
from marketloom.sources.workspace import create_small_dataframe
from tests.datasets import NAN, make_dataset
from tests.support import assert_rows_equal, sql_to_pandas


def design_matrix(features: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features.to_numpy(float)])


def reference_least_squares(
    features: pd.DataFrame, target: pd.Series, weights=None
) -> tuple:
    x = design_matrix(features)
    y = target.to_numpy(float)
    w = np.ones(len(y)) if weights is None else weights.to_numpy(float)
    gram_inverse = np.linalg.inv(x.T @ (x * w[:, None]))
    coefficients = gram_inverse @ x.T @ (w * y)
    rss = w @ (y - x @ coefficients) ** 2
    std_errors = np.sqrt(np.diag(gram_inverse) * rss / (len(y) - x.shape[1]))
    return coefficients, std_errors, 1 - rss / (w @ (y - np.average(y, weights=w)) ** 2)


class TestLeastSquares:
    def test_standardised_order_regression_matches_reference(self, spark, data_dir):
        fit = modelling.review_score_drivers(spark, data_dir).toPandas()
        train_pdf = sql_to_pandas(data_dir, "FROM $order_training_distance")
        x = train_pdf[fit.term[1:]].apply(
            lambda values: (values - values.mean()) / values.std()
        )
        coefficients, std_errors, r_squared = reference_least_squares(
            x, train_pdf.review_score
        )
        vifs = [
            1 / (1 - reference_least_squares(x.drop(columns=name), x[name])[2])
            for name in x
        ]
        assert len(fit) == 9 and set(fit.n_rows) == {len(train_pdf)}
        np.testing.assert_allclose(fit.coefficient, coefficients)
        np.testing.assert_allclose(fit.std_error, std_errors)
        np.testing.assert_allclose(fit.t_value, coefficients / std_errors)
        np.testing.assert_allclose(fit.variance_inflation, [np.nan, *vifs])
        np.testing.assert_allclose(fit.r_squared, r_squared)

    def test_weighted_seller_regression_matches_reference(self, spark, data_dir):
        fit = modelling.seller_score_regression(spark, data_dir).toPandas()
        feature_cols = list(fit.term[1:])
        train_pdf = sql_to_pandas(data_dir, "FROM $seller_training").dropna(
            subset=[*feature_cols, "review_score"]
        )
        expected = reference_least_squares(
            train_pdf[feature_cols], train_pdf.review_score, train_pdf.order_count_x
        )
        assert len(fit) == 5 and set(fit.n_rows) == {len(train_pdf)}
        for name, values in zip(
            ["coefficient", "std_error", "r_squared"], expected, strict=True
        ):
            np.testing.assert_allclose(fit[name], values)

    def test_is_numerically_stable_with_large_offset(self, spark):
        df = spark.range(1000).withColumns({"x": col("id") + 1e12, "y": 3 * col("id")})
        assert fit_least_squares(df, "y", ["x"]).collect()[
            1
        ].coefficient == pytest.approx(3, 1e-12)

    @pytest.mark.parametrize(
        "rows",
        [
            [(1, 5, 1), (2, 3, 2), (3, 9, 5), (NAN, 1, 1), (4, None, 1)],
            [(x, x * x, 0.1) for x in range(9)],
            [(x, 0.1, x % 3) for x in range(9)],
            [(x, 0.1 * x + 7, x % 3) for x in range(9)],
        ],
        ids=["too few rows", "constant target", "constant feature", "collinear"],
    )
    def test_returns_no_rows_for_degenerate_input(self, spark, rows):
        df = create_small_dataframe(spark, rows, "a double, b double, y double")
        assert fit_least_squares(df, "y", ["a", "b"]).isEmpty()

    def test_grouped_fit_handles_degenerate_groups(self, spark):
        rows = [("few", 1, 1), ("few", 2, 2)]
        for x in 1, 2, 3:
            rows += [("flat x", 0.1, x), ("flat y", x, 0.1), ("exact", x, 1 + 2 * x)]
        df = create_small_dataframe(spark, rows, "g string, x double, y double")
        assert_rows_equal(
            fit_lines_by_group(df, "g", "y", "x"),
            [
                ("few", 2, None, None, None, None),
                ("flat x", 3, None, None, None, None),
                ("flat y", 3, 0.1, 0, 0, None),
                ("exact", 3, 1, 2, 0, 1),
            ],
        )


class TestLogistic:
    def test_star_rating_logits_match_maximum_likelihood_estimate(
        self, spark, data_dir
    ):
        train_pdf = sql_to_pandas(data_dir, "FROM $order_training")
        fits = (
            modelling.star_rating_logits(spark, data_dir).toPandas().groupby("target")
        )
        assert fits.ngroups == 2
        for target, fit in fits:
            x = design_matrix(train_pdf[fit.term[1:]])
            y = train_pdf[target].to_numpy()
            beta = np.zeros(x.shape[1])
            for _ in range(50):
                p = 1 / (1 + np.exp(-x @ beta))
                beta += np.linalg.solve(
                    x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p)
                )
            np.testing.assert_allclose(fit.coefficient, beta, rtol=1e-5)
            np.testing.assert_allclose(fit.odds_ratio, np.exp(beta), rtol=1e-5)
            np.testing.assert_allclose(
                fit.log_likelihood, np.log(np.where(y, p, 1 - p)).sum()
            )
            assert set(zip(fit.n_rows, fit.positive_rows, strict=True)) == {
                (len(y), y.sum())
            }

    def test_handles_constant_columns_and_perfect_separation(self, spark):
        rows = [(x, 1, int(x > 4), 0) for x in range(10)]
        df = create_small_dataframe(
            spark, rows, "x int, flat int, separable int, never int"
        )
        fit = fit_logistic_regressions(
            df, ["separable", "never"], ["x", "flat"]
        ).collect()
        assert {row.target for row in fit} == {"separable"}
        assert fit[1].coefficient > 5 and fit[2].coefficient == 0


class TestEffects:
    @staticmethod
    def exact_effects(observations: pd.DataFrame) -> list[tuple]:
        one_hot = pd.get_dummies(observations[["seller", "product"]], dtype=float)
        x = one_hot.to_numpy()
        score = observations.score.to_numpy(float)
        effects = np.linalg.solve(
            x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (score - score.mean())
        )
        return [
            (
                *name.split("_", 1),
                int(mask.sum()),
                mask @ score / mask.sum(),
                score.mean() + effect,
            )
            for name, mask, effect in zip(one_hot, x.T, effects, strict=True)
        ]

    def assert_effects(self, result, observations: pd.DataFrame) -> None:
        actual = sorted(result.collect())
        expected = sorted(self.exact_effects(observations))
        assert_rows_equal([row[:4] for row in actual], [row[:4] for row in expected])
        np.testing.assert_allclose(
            [r[4] for r in actual], [r[4] for r in expected], atol=5e-4
        )

    def test_review_effects_match_exact_ridge_solution(self, spark, data_dir):
        observations = sql_to_pandas(
            data_dir,
            """
            SELECT DISTINCT order_id, seller_id seller, product_id product, review_score score
            FROM order_items JOIN $order_review_features USING (order_id)
            WHERE seller IS NOT NULL AND product IS NOT NULL AND score BETWEEN 1 AND 5
            """,
        )
        self.assert_effects(
            modelling.seller_product_effects(spark, data_dir), observations
        )

    def test_converges_on_chain_of_sellers_coupled_by_shared_products(self, spark):
        offers = [
            (f"s{n}", f"p{n + offset}", 5 - 4 * offset)
            for n in range(8)
            for offset in (0, 1)
        ]
        sales = [(f"o{n}", *offer) for n, offer in enumerate(offers * 400)]
        dataset = make_dataset(
            spark,
            order_items=[
                (order, 1, product, seller) for order, seller, product, _ in sales
            ],
            order_reviews=[(n, "r", sale[0], sale[3]) for n, sale in enumerate(sales)],
        )
        observations = pd.DataFrame(
            sales, columns=["order", "seller", "product", "score"]
        )
        self.assert_effects(fit_seller_and_product_effects(dataset), observations)
