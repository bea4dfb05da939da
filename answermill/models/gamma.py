"""Gamma regression with a log link, fitted by iteratively reweighted least squares (IRLS).

The likelihood depends only on the count and sum of the responses for each combination of predictor
values, so repeated observations are never expanded into separate rows. As in `least_squares`, the
factor may have any number of levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.models.least_squares import (
    ConvergenceError,
    Design,
    LinearFit,
    Response,
    fit,
    predict,
)
from answermill.sources.scratch import IterationCheckpoint

MAX_STEPS = 100

# Newton's method converges quadratically, so stop once no log mean changes by more than this.
STEP_TOLERANCE = 1e-4


def fit_gamma(design: Design, df: DataFrame, response: Response) -> LinearFit | None:
    """Return the maximum-likelihood fit for positive responses, or None if it is not unique.

    Coefficients are effects on the log of the mean. `residual_deviance` is Pearson's statistic, which
    provides the dispersion for the standard errors. The model's columns must not contain nulls.
    """
    sum_exprs = {
        "n": response.count,
        "total": response.total,
        "squares": response.squares,
    }
    grouped_df = df.groupBy(*design.predictors.values(), design.factor).agg(
        *(F.expr(f"sum({sql}) AS {name}") for name, sql in sum_exprs.items())
    )
    initial_df = grouped_df.selectExpr(
        "*", "ln(total / n) AS log_mean", "double('inf') AS moved"
    )
    state = IterationCheckpoint(initial_df, F.max("moved"))
    for _ in range(MAX_STEPS):
        model = fit(design, design.moments(state.rows, _newton_response()))
        if model is None:
            return None
        fitted_df = predict(state.rows, model.model_table(), design.factor, "fitted")
        update_exprs = "abs(fitted - log_mean) AS moved", "fitted AS log_mean"
        state.advance(fitted_df.selectExpr(*grouped_df.columns, *update_exprs))
        if state.progress <= STEP_TOLERANCE:
            return fit(design, design.moments(state.rows, _fisher_scoring_response()))
    raise ConvergenceError(f"the gamma model did not settle in {MAX_STEPS} steps")


def _newton_response() -> Response:
    """Build the working response under the observed information, which converges fastest."""
    mean_ratio = "(total / n / exp(log_mean))"
    working = f"(log_mean + 1 - 1 / {mean_ratio})"
    return Response(
        "n", f"n * {working}", f"n * {working} * {working}", weight=mean_ratio
    )


def _fisher_scoring_response() -> Response:
    """Build the working response under the expected information, which gives the usual standard errors."""
    base = "(log_mean - 1)"
    scaled_total = "total / exp(log_mean)"
    sum_of_squares = f"(n * {base} * {base} + 2 * {base} * {scaled_total} + squares / exp(2 * log_mean))"
    return Response("n", f"(n * {base} + {scaled_total})", sum_of_squares)
