"""Unpenalised logistic regression, intended for estimating effects rather than for prediction.

Newton's method converges to full precision in a few iterations, even for near-zero coefficients.
Each iteration is a single Spark aggregation shared by all targets.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p, struct

from marketloom.models.linear import INTERCEPT
from marketloom.operators.moments import (
    compute_moments,
    cross_product_sums,
    symmetric_matrix,
)
from marketloom.sources.workspace import checkpoint, create_small_dataframe

logger = logging.getLogger(__name__)

# A fit has converged when the next step changes no row's log odds by more than this, even for
# outliers. The error remaining after that final step is on the order of its square.
_STEP_TOLERANCE = 1e-3
# Relative tolerance for floating-point noise in the log likelihood sum between iterations.
_LIKELIHOOD_TOLERANCE = 1e-10
# Reached only if the classes are separable, in which case the likelihood has no finite maximum.
_MAX_ITERATIONS = 40

_RESULT_SCHEMA = (
    "target string, term string, coefficient double, odds_ratio double, "
    "log_likelihood double, n_rows bigint, positive_rows bigint"
)


@dataclass
class _OptimizerState:
    """Optimiser state for one target: the best coefficients so far and the next step to try."""

    coefficients: np.ndarray
    step: np.ndarray
    log_likelihood: float = -np.inf
    done: bool = False

    @property
    def trial(self) -> np.ndarray:
        """The candidate coefficients to evaluate next."""
        return self.coefficients + self.step

    def log_odds(self, inputs: Sequence[Column]) -> Column:
        """Return each row's log odds under the trial coefficients."""
        return sum(
            x * coef for x, coef in zip(inputs, self.trial.tolist(), strict=True)
        )

    def advance(self, stats: Row, input_bounds: np.ndarray) -> None:
        """Accept the trial and compute the next step, or halve the step if the likelihood fell.

        ``input_bounds`` holds an upper bound on the magnitude of each input.
        """
        if stats.log_likelihood < self.log_likelihood * (1 + _LIKELIHOOD_TOLERANCE):
            self.step = self.step / 2
            return
        self.coefficients, self.log_likelihood = self.trial, stats.log_likelihood
        neg_hessian = symmetric_matrix(stats.curvature, len(self.step))
        self.step = np.linalg.lstsq(neg_hessian, stats.gradient, rcond=None)[0]
        if np.abs(self.step) @ input_bounds < _STEP_TOLERANCE:
            self.log_likelihood += float(self.step @ stats.gradient) / 2
            self.coefficients, self.done = self.trial, True


def fit_logistic_regressions(
    df: DataFrame, targets: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Fit each 0/1 target on the features and an intercept, by maximum likelihood.

    Returns:
        One row per target and term with the coefficient and odds ratio for the unscaled feature,
        plus the model's log likelihood, row count and positive row count. Constant targets are
        omitted, and constant features get a coefficient of 0. If a target's classes are separable,
        no maximum exists; a warning is logged and the last estimate is returned.
    """
    train_df = checkpoint(df.select(*features, *targets).dropna())
    moments = compute_moments(train_df, [*features, *targets])
    num_features = len(features)
    scaled_features = [
        moments.standardised(index, col(name)) for index, name in enumerate(features)
    ]
    base_rates = {
        target: rate
        for target, rate in zip(targets, moments.means[num_features:], strict=True)
        if 0 < rate < 1
    }
    states = {
        target: _OptimizerState(
            np.append(np.log(rate / (1 - rate)), np.zeros(num_features)),
            np.zeros(num_features + 1),
        )
        for target, rate in base_rates.items()
    }
    scales = np.where(moments.varies, moments.deviations, np.inf)[:num_features]
    _maximise_likelihood(
        train_df,
        [lit(1.0), *scaled_features],
        np.append(1, moments.ranges[:num_features] / scales),
        states,
    )

    result_rows = []
    for target, state in states.items():
        if not state.done:
            logger.warning(
                "The fit of %s did not settle; its classes may be separable", target
            )
        slopes = state.coefficients[1:] / scales
        coefficients = np.append(
            state.coefficients[0] - slopes @ moments.means[:num_features], slopes
        )
        with np.errstate(over="ignore"):
            terms = zip(
                [INTERCEPT, *features], coefficients, np.exp(coefficients), strict=True
            )
        fit_stats = (
            state.log_likelihood,
            moments.count,
            round(base_rates[target] * moments.count),
        )
        result_rows += [(target, *term, *fit_stats) for term in terms]
    return create_small_dataframe(df.sparkSession, result_rows, _RESULT_SCHEMA)


def _maximise_likelihood(
    df: DataFrame,
    inputs: Sequence[Column],
    input_bounds: np.ndarray,
    states: dict[str, _OptimizerState],
) -> None:
    agg_exprs = {
        target: _log_likelihood_aggregate(target, f"_odds_{target}", inputs)
        for target in states
    }
    for _ in range(_MAX_ITERATIONS):
        active = {target: state for target, state in states.items() if not state.done}
        if not active:
            return
        log_odds = {
            f"_odds_{target}": active[target].log_odds(inputs) for target in active
        }
        results = (
            df.withColumns(log_odds)
            .agg(*[agg_exprs[target] for target in active])
            .first()
        )
        for state, stats in zip(active.values(), results, strict=True):
            state.advance(stats, input_bounds)


def _log_likelihood_aggregate(
    target: str, log_odds_col: str, inputs: Sequence[Column]
) -> Column:
    """Aggregate the log likelihood, its gradient and its negative Hessian at the given log odds."""
    label = col(target)
    log_odds = col(log_odds_col)
    probability = 1 / (1 + exp(-log_odds))
    # Numerically stable form of log(1 + exp(log_odds)) that avoids overflow.
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return struct(
        F.sum(label * log_odds - softplus).alias("log_likelihood"),
        array([F.sum((label - probability) * x) for x in inputs]).alias("gradient"),
        cross_product_sums(inputs, probability * (1 - probability)).alias("curvature"),
    )
