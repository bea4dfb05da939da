"""Logistic regression models of self-reported diabetes status."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from answermill.functions.codes import code_text
from answermill.functions.text import array_sql
from answermill.models.least_squares import (
    INTERCEPT,
    ConvergenceError,
    invert_gram_matrix,
)
from answermill.operators.cohort import (
    Cohort,
    count_answers,
    diabetes_status,
    has_yes_no_answer,
    join_with_row_counts,
    ratio,
)
from answermill.operators.reshape import unpivot_cells
from answermill.runtime import collect_bounded, create_small_df
from answermill.sources.scratch import ScratchFolder, checkpoint

MAX_NEWTON_STEPS = 60
NEWTON_TOLERANCE = 1e-8
MAX_LASSO_STEPS = 500

LOG_ODDS_PREDICTORS = {
    "gender": "riagendr",
    "age_months": "ridagemn",
    "log_ratio": "log_ratio",
}


def estimate_odds_ratios(cohort: Cohort) -> DataFrame:
    """Estimate diabetes odds ratios for gender, age and log ratio, using only positive ratios."""
    samples_df = (
        cohort.samples().select("seqn", F.log(ratio()).alias("log_ratio")).dropna()
    )
    joined_df = join_with_row_counts(
        [samples_df, cohort.people(), count_answers(cohort.clear_answers())]
    )
    outcome_counts = {name: F.col(name) * F.col("n_rows") for name in ("n_yes", "n_no")}
    return fit_logistic(joined_df.withColumns(outcome_counts), LOG_ODDS_PREDICTORS)


def fit_logistic(df: DataFrame, predictors: dict[str, str]) -> DataFrame:
    """Fit a maximum-likelihood logistic regression to rows with `n_yes` and `n_no` outcome counts.

    Returns (term, estimate, std_error, odds_ratio, n_obs), which is empty unless a unique finite
    optimum exists. Each Newton step is one aggregation. A step that makes no outcome less likely
    proves separation; a solver that only monitors the likelihood would stop there and report huge
    coefficients. Raises `ConvergenceError` if the iteration limit is reached without either result.
    """
    spark = df.sparkSession
    terms = [INTERCEPT, *predictors]
    with ScratchFolder(spark, "logistic") as scratch:
        aliases = {
            f"x{index}": column for index, column in enumerate(predictors.values())
        }
        feature_cols = (F.col(column).alias(name) for name, column in aliases.items())
        optimum = _fit_newton_raphson(
            scratch.store(df.select(*feature_cols, "n_yes", "n_no")), ["1D", *aliases]
        )
    result_rows = []
    if optimum:
        estimates, covariance, n_obs = optimum
        term_stats = zip(
            terms, estimates, np.sqrt(np.diag(covariance)), np.exp(estimates)
        )
        result_rows = [(*row, n_obs) for row in term_stats]
    schema = "term string, estimate double, std_error double, odds_ratio double, n_obs bigint"
    return create_small_df(spark, result_rows, schema)


def select_answer_features(
    answers_df: DataFrame, items: Sequence[str], penalty: float
) -> DataFrame:
    """Fit a lasso logistic regression with one indicator per item and code, such as `DQ007=2`.

    Returns (term, estimate) for the intercept and every indicator, with 0 for dropped indicators.
    The result is empty unless both outcomes occur. Indicators are not standardised and the
    intercept is not penalised.

    An indicator's gradient cannot exceed its relative frequency, so its coefficient is 0 at the
    optimum if that frequency is below the penalty. Filtering those out before fitting is exact,
    and bounds the size of the model.
    """
    spark = answers_df.sparkSession
    schema = "term string, estimate double"
    labelled_df = answers_df.where(has_yes_no_answer()).withColumn(
        "label", diabetes_status()
    )
    n_rows, prevalence = labelled_df.selectExpr("count(*)", "avg(label)").first()
    if prevalence in (None, 0, 1):
        return create_small_df(spark, [], schema)
    counts_df = (
        unpivot_cells(labelled_df, items)
        .groupBy("variable_name", "number")
        .count()
        .dropna()
    )
    term = F.concat_ws("=", "variable_name", code_text("number"))
    indicators_df = checkpoint(counts_df.withColumn("term", term))
    is_frequent = F.col("count") > penalty * n_rows
    frequent = sorted(collect_bounded(indicators_df.where(is_frequent), "indicators"))
    estimates = (
        _fit_lasso(labelled_df, frequent, penalty)
        if frequent
        else [np.log(prevalence / (1 - prevalence))]
    )
    estimates_df = create_small_df(
        spark, zip([INTERCEPT, *(row.term for row in frequent)], estimates), schema
    )
    return estimates_df.union(
        indicators_df.where(~is_frequent).select("term", F.lit(0.0))
    )


def _fit_lasso(
    labelled_df: DataFrame, indicators: list[Row], penalty: float
) -> list[float]:
    """Return the intercept followed by the coefficient of each (variable_name, number) indicator."""
    features_sql = array_sql(
        f"double({row.variable_name} <=> {row.number!r}D)" for row in indicators
    )
    features_df = labelled_df.select(
        "label", array_to_vector(F.expr(features_sql)).alias("features")
    )
    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=MAX_LASSO_STEPS,
        tol=1e-5,
    ).fit(features_df)
    if lasso.summary.totalIterations >= MAX_LASSO_STEPS:
        raise ConvergenceError(f"the lasso did not settle in {MAX_LASSO_STEPS} steps")
    return [lasso.intercept, *lasso.coefficients.toArray()]


def _fit_newton_raphson(
    df: DataFrame, values: list[str]
) -> tuple[np.ndarray, np.ndarray, int] | None:
    """Return the estimates, their covariance and the observation count, or None if there is no optimum."""
    estimates, step = np.zeros((2, len(values)))
    best_log_likelihood, scale = -np.inf, None
    for _ in range(MAX_NEWTON_STEPS):
        n_obs, log_likelihood, gradient, information, is_separable = (
            _evaluate_newton_step(df, values, estimates, step)
        )
        if is_separable:
            return None
        if log_likelihood < best_log_likelihood - 1e-9 * abs(best_log_likelihood):
            step = step / 2
            continue
        estimates = estimates + step
        best_log_likelihood = log_likelihood
        covariance = invert_gram_matrix(information)
        # A likelihood above 0.5 means every outcome is classified correctly, so the data is separable.
        if covariance is None or log_likelihood > np.log(0.5):
            return None
        if scale is None:
            scale = np.sqrt(np.diag(information) / information[0, 0])
        step = covariance @ gradient
        if np.abs(step * scale).max() < NEWTON_TOLERANCE:
            return estimates + step, covariance, n_obs
    raise ConvergenceError(
        f"the logistic fit did not settle in {MAX_NEWTON_STEPS} steps"
    )


def _evaluate_newton_step(
    df: DataFrame, values: list[str], estimates: np.ndarray, step: np.ndarray
) -> tuple[int, float, np.ndarray, np.ndarray, bool]:
    """Return the observation count; the log-likelihood, gradient and information matrix after the
    step; and whether the step proves separation (some outcome becomes more likely and none less).
    """
    log_odds_sql, shift_sql = (
        " + ".join(f"{b!r}D * {x}" for b, x in zip(weights.tolist(), values))
        for weights in (estimates + step, step)
    )
    min_margin_sql = (
        "least(min(if(n_yes > 0, shift, NULL)), min(if(n_no > 0, -shift, NULL)))"
    )
    pairs = list(combinations_with_replacement(values, 2))
    log_likelihood_sql = (
        "n_yes * least(z, 0) - n_no * greatest(z, 0) - n * log1p(exp(-abs(z)))"
    )
    n_obs, log_likelihood, gradient, upper_triangle, is_separable = (
        df.selectExpr("*", f"{log_odds_sql} AS z", f"{shift_sql} AS shift")
        .selectExpr(
            "*", "1 / (1 + exp(-z)) AS p", "1 / (1 + exp(z)) AS q", "n_yes + n_no AS n"
        )
        .selectExpr(
            "sum(n)",
            f"zeroifnull(sum({log_likelihood_sql}))",
            array_sql(f"sum((n_yes * q - n_no * p) * {x})" for x in values),
            array_sql(f"sum(n * p * q * {x} * {y})" for x, y in pairs),
            f"{min_margin_sql} > -{NEWTON_TOLERANCE} * max(abs(shift))",
        )
        .first()
    )
    information = np.zeros((len(values), len(values)))
    information[np.triu_indices(len(values))] = np.array(upper_triangle, float)
    information += np.triu(information, 1).T
    return (
        n_obs,
        log_likelihood,
        np.array(gradient, float),
        information,
        bool(is_separable),
    )
