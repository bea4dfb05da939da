"""Regression and mixed models for dietary intake records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.models.effects import fit_effects
from answermill.models.formula import Formula
from answermill.models.random_intercepts import (
    fit_random_intercepts,
    compute_subject_means,
)
from answermill.operators.diet import NOT_WEIGHED_CODE
from answermill.operators.skew import aggregate_by_key


def fit_respondent_and_food_effects(
    food_records: DataFrame, nutrient: str
) -> DataFrame:
    """Fit respondent and food fixed effects for a nutrient.

    Regresses log(nutrient) on log(grams) (`log_grams`, level 0) plus `respondent` and `food`
    effects, using weighed portions with a positive nutrient amount. Respondent effects average 0
    within each connected component of the respondent-food graph.

    Returns (term, level_code, n_obs, exp_estimate), or no rows if the slope is not identifiable.
    """
    valid_filter = f"{nutrient} > 0 AND drxgrms > 0 AND drxgrms != {NOT_WEIGHED_CODE}"
    formula = Formula.of(f"ln({nutrient})", ["ln(drxgrms)"], ["seqn", "drxfdcd"])
    fit = fit_effects(food_records.where(valid_filter), formula)
    effects_df = fit.effects.selectExpr(
        "if(term = 'seqn', 'respondent', 'food') AS term",
        "bigint(level[0]) AS level_code",
        "n_obs",
        "exp(estimate) AS exp_estimate",
    )
    slope_df = fit.slopes.selectExpr(
        "'log_grams'", "0", f"{fit.n_obs}L", "exp(estimate)"
    )
    return effects_df.union(slope_df).where(F.lit(fit.has_unique_slopes))


def estimate_usual_intakes(
    food_records: DataFrame, nutrients: Sequence[str]
) -> DataFrame:
    """Return `n_days`, `usual_intake` and the nutrient's variances per nutrient and respondent.

    A single day is a noisy measure of usual intake, so a random-intercept model is fitted to the
    log of the positive daily totals. Exact duplicate rows are removed first.
    """
    log_intakes = {
        name.upper(): F.when(F.col(name) > 0, F.ln(name)) for name in nutrients
    }

    def aggregate_respondents(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in nutrients)
        daily_totals_df = df.distinct().groupBy("seqn", "drxday").agg(*totals)
        return compute_subject_means(daily_totals_df, "seqn", log_intakes)

    respondents_df = aggregate_by_key(
        food_records.dropna(subset=["seqn", "drxday"]), "seqn", aggregate_respondents
    )
    return fit_random_intercepts(respondents_df).select(
        "variable_name",
        "seqn",
        F.col("n").alias("n_days"),
        F.exp("usual_value").alias("usual_intake"),
        F.col("within").alias("within_variance"),
        (F.col("between") + F.col("within")).alias("total_variance"),
    )
