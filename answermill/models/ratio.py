"""Regression models for the cohort's albumin-creatinine ratio."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.models.distributions import p_value_column
from answermill.models.gamma import fit_gamma
from answermill.models.least_squares import (
    MODEL_SCHEMA,
    Design,
    LinearFit,
    Response,
    fit,
    fit_groups,
    predict,
)
from answermill.models.sampling_design import (
    IN_SAMPLE_FILTER,
    PSU_COLUMNS,
    sandwich_estimates,
)
from answermill.operators.cohort import (
    DEMOGRAPHIC_COLUMNS,
    Cohort,
    diabetes_status,
    join_with_row_counts,
    ratio,
)
from answermill.operators.quantiles import Distribution
from answermill.operators.reshape import unpivot_cells
from answermill.operators.skew import salted_join
from answermill.runtime import create_small_df
from answermill.sources.scratch import checkpoint

COEFFICIENT_SCHEMA = (
    "term string, estimate double, std_error double, t_value double, p_value double"
)

RATIO_DESIGN = Design(
    predictors={
        "gender": "riagendr",
        "age_months": "ridagemn",
        "diabetes_status": "diabetes_status",
    },
    factor_term="race_ethnicity",
    factor="ridreth1",
)
RATIO_RESPONSE = Response(count="n_ratios", total="ratio_sum", squares="ratio_squares")

# Questionnaire codes for "refused" and "don't know".
NONRESPONSE_CODES = (7, 9, 77, 99)


def fit_ratio(cohort: Cohort) -> LinearFit | None:
    """Fit OLS on gender, age, ethnicity and diabetes. Return None if the fit is not unique."""
    return fit(RATIO_DESIGN, RATIO_DESIGN.moments(cohort.cells(), RATIO_RESPONSE))


def coefficient_table(cohort: Cohort) -> DataFrame:
    """Return estimates, standard errors and t-tests.

    The model is linear, so `exp_estimate` is not an odds ratio.
    """
    return _build_term_statistics(cohort, fit_ratio(cohort))


def fit_summary(cohort: Cohort) -> DataFrame:
    """Return one row with the fit's deviances, dispersion, AIC and min/max residuals."""
    # Rows with the same predictors share a fitted value, so only their min and max are needed.
    grouped_df = checkpoint(
        cohort.cells()
        .groupBy(*DEMOGRAPHIC_COLUMNS, "diabetes_status")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    RATIO_RESPONSE.count,
                    RATIO_RESPONSE.total,
                    RATIO_RESPONSE.squares,
                )
            ),
            F.min("min_ratio").alias("min_ratio"),
            F.max("max_ratio").alias("max_ratio"),
        )
    )
    model = fit(RATIO_DESIGN, RATIO_DESIGN.moments(grouped_df, RATIO_RESPONSE))
    rows = []
    if model and model.df_residual > 0:
        fitted_df = predict(
            grouped_df, model.model_table(), RATIO_DESIGN.factor, "fitted"
        )
        residual_range = fitted_df.selectExpr(
            "min(min_ratio - fitted)", "max(max_ratio - fitted)"
        ).first()
        n_obs = model.n_obs
        deviance = model.residual_deviance
        log_variance = (
            math.log(2 * math.pi * deviance / n_obs) if deviance else -math.inf
        )
        aic = n_obs * (log_variance + 1) + 2 * (model.n_terms + 1)
        deviance_stats = (model.null_deviance, deviance, deviance / model.df_residual)
        rows = [
            (n_obs, n_obs - 1, model.df_residual, *deviance_stats, aic, *residual_range)
        ]
    return create_small_df(
        grouped_df.sparkSession,
        rows,
        "n_obs bigint, df_null bigint, df_residual bigint, null_deviance double, "
        "residual_deviance double, dispersion double, aic double, min_residual double, "
        "max_residual double",
    )


def residual_quartiles(cohort: Cohort) -> DataFrame:
    """Return (pct, residual) at percentiles 0, 25, 50, 75 and 100, interpolating between ranks."""
    observations_df = checkpoint(_get_observations(cohort))
    model = fit(
        RATIO_DESIGN,
        RATIO_DESIGN.moments(observations_df, Response.single("ratio", "n_rows")),
    )
    histogram_df = (
        predict(
            observations_df,
            _to_model_table(cohort, model),
            RATIO_DESIGN.factor,
            "fitted",
        )
        .groupBy(F.lit("residual").alias("measure"), F.expr("ratio - fitted AS value"))
        .agg(F.sum("n_rows").alias("weight"))
        .dropna()
    )
    quartiles_df = Distribution(histogram_df, ["measure"]).percentiles(
        [0, 25, 50, 75, 100]
    )
    return quartiles_df.selectExpr("pct", "value AS residual")


def estimate_relative_effects(cohort: Cohort) -> DataFrame:
    """Fit a gamma GLM with a log link to the positive ratios, which are right-skewed.

    Unlike in the linear model, `exp_estimate` is the multiplicative effect on the mean ratio.
    Returns no rows if there is no unique solution or no residual degrees of freedom.
    """
    positive_df = _get_observations(cohort).where("ratio > 0")
    return _build_term_statistics(
        cohort, fit_gamma(RATIO_DESIGN, positive_df, Response.single("ratio", "n_rows"))
    )


def fit_by_cycle(cohort: Cohort) -> DataFrame:
    """Fit a separate regression for each survey cycle in a single pass."""
    cells_df = cohort.cells(["survey_years"]).dropna(subset="survey_years")
    moments_df = RATIO_DESIGN.moments(cells_df, RATIO_RESPONSE, ["survey_years"])
    return fit_groups(RATIO_DESIGN, moments_df, ["survey_years"])


def fit_weighted(cohort: Cohort) -> DataFrame:
    """Fit the regression with sampling weights and design-based standard errors."""
    cells_df = cohort.cells(["wtexam", *PSU_COLUMNS]).where(IN_SAMPLE_FILTER)
    moments_df = checkpoint(
        RATIO_DESIGN.moments(
            cells_df, replace(RATIO_RESPONSE, weight="wtexam"), PSU_COLUMNS
        )
    )
    if model := fit(RATIO_DESIGN, RATIO_DESIGN.add_up(moments_df, RATIO_DESIGN.factor)):
        return sandwich_estimates(model, moments_df)
    return create_small_df(
        cells_df.sparkSession, [], "term string, estimate double, std_error double"
    )


def model_table(cohort: Cohort) -> DataFrame:
    """Return the coefficients and category coding for storage. Empty if the fit is not unique."""
    return _to_model_table(cohort, fit_ratio(cohort))


def predict_ratios(cohort: Cohort, model_df: DataFrame) -> DataFrame:
    """Apply a stored `model_table` to all respondents with demographics and a valid answer.

    Respondents without a lab sample are included.
    """
    deduplicated_dfs = [cohort.people().distinct(), cohort.clear_answers().distinct()]
    features_df = salted_join(deduplicated_dfs, ["seqn"]).withColumn(
        "diabetes_status", diabetes_status()
    )
    return predict(features_df, model_df, RATIO_DESIGN.factor, "predicted_ratio").drop(
        "diabetes_status"
    )


def estimate_item_effects(cohort: Cohort, items: Sequence[str]) -> DataFrame:
    """Estimate the effect on the ratio of answering 1 to each item, adjusted for gender and age.

    Moments are aggregated once per respondent and then joined to each item's answer, so all the
    regressions share a single pass over the questionnaire.
    """
    design = Design(
        {"gender": "riagendr", "age_months": "ridagemn"}, "answer", "is_one"
    )
    respondents_df = salted_join([cohort.people(), cohort.sample_summary()], ["seqn"])
    products_df = respondents_df.selectExpr(
        "seqn", *design.products(RATIO_RESPONSE)
    ).where("n_obs > 0")
    respondent_moments_df = design.add_up(products_df, "seqn")
    answers_df = salted_join(
        [cohort.clear_answers(items), respondent_moments_df], ["seqn"]
    )
    unpivoted_df = (
        unpivot_cells(answers_df, items, design.sums)
        .where(~F.col("number").isin(*NONRESPONSE_CODES))
        .withColumn("is_one", F.expr("double(number = 1)"))
    )
    moments_df = checkpoint(design.add_up(unpivoted_df, "variable_name", "is_one"))
    effects_df = fit_groups(design, moments_df, ["variable_name"]).where(
        "term = 'answer_1'"
    )
    zero_counts = [(item.upper(), 0) for item in items]
    all_items_df = create_small_df(
        moments_df.sparkSession, zero_counts, "variable_name string, n bigint"
    )
    return (
        all_items_df.union(moments_df.select("variable_name", "n_obs"))
        .groupBy("variable_name")
        .agg(F.sum("n").alias("n_obs"))
        .join(
            effects_df.select("variable_name", "estimate", "std_error"),
            "variable_name",
            "left",
        )
    )


def _get_observations(cohort: Cohort) -> DataFrame:
    """Return the cohort rows with a non-null ratio, with duplicate counts in `n_rows`."""
    joined_df = join_with_row_counts(
        [cohort.samples(), cohort.people(), cohort.clear_answers()]
    )
    derived_cols = diabetes_status().alias("diabetes_status"), ratio().alias("ratio")
    return joined_df.select(*DEMOGRAPHIC_COLUMNS, *derived_cols, "n_rows").dropna()


def _build_term_statistics(cohort: Cohort, model: LinearFit | None) -> DataFrame:
    if model and model.df_residual > 0:
        t_value = F.expr(
            "if(std_error = 0, estimate * double('inf'), estimate / std_error)"
        )
        t_test_cols = {
            "t_value": t_value,
            "p_value": p_value_column(t_value, model.df_residual),
        }
        terms_df = (
            model.terms()
            .select("term", "estimate", "std_error")
            .withColumns(t_test_cols)
        )
    else:
        terms_df = create_small_df(cohort.lab.sparkSession, [], COEFFICIENT_SCHEMA)
    return terms_df.withColumn("exp_estimate", F.exp("estimate"))


def _to_model_table(cohort: Cohort, model: LinearFit | None) -> DataFrame:
    return (
        model.model_table()
        if model
        else create_small_df(cohort.lab.sparkSession, [], MODEL_SCHEMA)
    )
