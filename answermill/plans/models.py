"""Regression models for the kidney cohort, the questionnaire and the food diary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answermill.models import diabetes, imputation, intake, ratio
from answermill.models.linear_model import fit_formula
from answermill.operators.cohort import join_with_row_counts
from answermill.plans.inputs import read_cohort
from answermill.sources.tables import QUESTIONNAIRE_ITEMS, read_table
from answermill.sources.warehouse import ANALYSIS, Warehouse

LASSO_PENALTY = 0.002
N_IMPUTATIONS = 10

NUTRIENTS = ("drxkcal", "drxprot", "drxsugr", "drxsodi")

# Strata are nested within cycles, so some of these terms are aliased (perfectly collinear).
ADJUSTED_RATIO_FORMULA = """
    try_divide(urxums, urxucr * 10) ~ ridagemn + factor(riagendr) + factor(ridreth1)
    + factor(diq010) + survey_years + factor(sdstrat)
    + factor(riagendr):factor(ridreth1) + ridagemn:factor(diq010)"""


def albumin_ratio_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the albumin-creatinine ratio on gender, age, ethnicity and diabetes status.

    Returns the coefficient table.
    """
    return ratio.coefficient_table(read_cohort(spark, data_dir))


def albumin_ratio_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio regression's deviances, dispersion, AIC and extreme residuals."""
    return ratio.fit_summary(read_cohort(spark, data_dir))


def albumin_ratio_residual_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-number summary of the ratio regression's residuals, to assess skewness."""
    return ratio.residual_quartiles(read_cohort(spark, data_dir))


def albumin_ratio_gamma_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ratio regression as a gamma GLM, with multiplicative effects on the mean ratio."""
    return ratio.estimate_relative_effects(read_cohort(spark, data_dir))


def score_cohort_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fitted ratio regression, then score the cohort with the reloaded model."""
    cohort = read_cohort(spark, data_dir)
    stored_model = Warehouse.in_scratch(spark).write(
        ANALYSIS, "ratio_model", ratio.model_table(cohort)
    )
    return ratio.predict_ratios(cohort, stored_model)


def ratio_regression_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ratio regression separately for each cycle to check that its effects are stable."""
    return ratio.fit_by_cycle(read_cohort(spark, data_dir))


def weighted_ratio_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ratio regression with sampling weights and design-based standard errors.

    The standard errors account for strata and sampling units.
    """
    return ratio.fit_weighted(read_cohort(spark, data_dir))


def answer_association_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each questionnaire item for association with the ratio, adjusted for gender and age."""
    return ratio.estimate_item_effects(
        read_cohort(spark, data_dir), QUESTIONNAIRE_ITEMS
    )


def diabetes_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate diabetes odds ratios for gender, age and log albumin-creatinine ratio."""
    return diabetes.estimate_odds_ratios(read_cohort(spark, data_dir))


def select_diabetes_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use lasso feature selection to find the questionnaire answers that best predict diabetes."""
    answers = read_table(spark, data_dir, "diabetes_answers")
    return diabetes.select_answer_features(answers, QUESTIONNAIRE_ITEMS, LASSO_PENALTY)


def impute_and_pool_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the ratio regression over multiple imputations of missing ages and lab values."""
    cohort_df = imputation.build_cohort_with_missing(read_cohort(spark, data_dir))
    return imputation.fit_pooled_regression(imputation.impute(cohort_df, N_IMPUTATIONS))


def fit_model_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit `ADJUSTED_RATIO_FORMULA` to the cohort and return coefficients, flagging aliased terms."""
    cohort = read_cohort(spark, data_dir)
    tables = (
        cohort.samples(),
        cohort.people(["survey_years", "sdstrat"]),
        cohort.clear_answers(),
    )
    model = fit_formula(
        join_with_row_counts(tables), ADJUSTED_RATIO_FORMULA, copies="n_rows"
    )
    return model.coefficients().selectExpr(
        "term",
        "aliased",
        "estimate",
        "std_error",
        f"{model.df_residual}L AS df_residual",
    )


def fit_respondent_food_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate respondent and food effects on sodium jointly in a single regression."""
    records = read_table(spark, data_dir, "food_records")
    return intake.fit_respondent_and_food_effects(records, "drxsodi")


def usual_intake_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each respondent's usual daily intake, adjusted for day-to-day variation."""
    return intake.estimate_usual_intakes(
        read_table(spark, data_dir, "food_records"), NUTRIENTS
    )
