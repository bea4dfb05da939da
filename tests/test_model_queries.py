"""Test model queries against NumPy reference implementations on the full cohort."""

import math

import numpy as np
import pandas as pd
import pytest

from answermill.plans import models
from answermill.plans.common_sql import COHORT_CTE
from answermill.sources.tables import QUESTIONNAIRE_ITEMS
from tests.support.compare import assert_rows, collect_rows, run_sql
from tests.support.plain import format_code

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def cohort(data_dir):
    return run_sql(
        data_dir, f"WITH {COHORT_CTE} FROM cohort WHERE ratio IS NOT NULL"
    ).to_pandas()


def build_design_matrix(rows, levels=None):
    levels = sorted(set(rows.ridreth1)) if levels is None else levels
    columns = {
        "gender": rows.riagendr,
        "age_months": rows.ridagemn,
        "diabetes_status": 2 - rows.diq010,
        **{
            f"race_ethnicity_{format_code(level)}": rows.ridreth1 == level
            for level in levels[1:]
        },
    }
    return pd.DataFrame(columns).assign(intercept=1).astype(float)


def has_full_column_rank(x):
    return len(x) >= x.shape[1] and np.linalg.matrix_rank(x) == x.shape[1]


def fit_least_squares(x, y):
    """Return (term, estimate, std_error) per column, or [] if standard errors are undefined."""
    if len(x) <= x.shape[1] or not has_full_column_rank(x):
        return []
    estimates, (rss,), *_ = np.linalg.lstsq(x, y)
    variances = np.diag(np.linalg.inv(x.T @ x)) * rss / (len(x) - x.shape[1])
    return list(zip(x.columns, estimates.tolist(), np.sqrt(variances).tolist()))


def two_sided_p_value(t_value, dof):
    """Return the two-sided p-value by integrating the t density with a tangent substitution."""
    total_area, tail_area = (
        np.trapezoid(np.cos(angles) ** (dof - 1), angles)
        for start in (0, math.atan(abs(t_value) / math.sqrt(dof)))
        for angles in [np.linspace(start, math.pi / 2, 1_000_001)]
    )
    return tail_area / total_area


def test_coefficient_table(spark, data_dir, cohort):
    fit = fit_least_squares(build_design_matrix(cohort), cohort.ratio)
    result_df = models.albumin_ratio_regression(spark, data_dir)
    expected = [
        (term, coef, std_error, coef / std_error, math.exp(coef))
        for term, coef, std_error in fit
    ]
    assert_rows(result_df.drop("p_value"), expected, TOLERANCE)
    for t_value, p_value in collect_rows(result_df.select("t_value", "p_value")):
        assert p_value == pytest.approx(
            two_sided_p_value(t_value, len(cohort) - len(fit)), abs=1e-7
        )


def test_fit_summary(spark, data_dir, cohort):
    x = build_design_matrix(cohort)
    y = cohort.ratio
    expected = []
    if fit := fit_least_squares(x, y):
        residuals = y - x @ [estimate for _, estimate, _ in fit]
        (n, k), deviance = x.shape, (residuals**2).sum()
        aic = n * (math.log(2 * math.pi * deviance / n) + 1) + 2 * (k + 1)
        deviances = y.var() * (n - 1), deviance, deviance / (n - k)
        expected = [(n, n - 1, n - k, *deviances, aic, min(residuals), max(residuals))]
    assert_rows(models.albumin_ratio_fit_summary(spark, data_dir), expected, TOLERANCE)


def test_residual_quartiles(spark, data_dir, cohort):
    x, expected = build_design_matrix(cohort), []
    if has_full_column_rank(x):
        residuals = cohort.ratio - x @ np.linalg.lstsq(x, cohort.ratio)[0]
        expected = [
            (pct, np.percentile(residuals, pct)) for pct in (0, 25, 50, 75, 100)
        ]
    assert_rows(
        models.albumin_ratio_residual_quartiles(spark, data_dir), expected, TOLERANCE
    )


def test_gamma_model_satisfies_likelihood_equations(spark, data_dir, cohort):
    rows = cohort[cohort.ratio > 0]
    fit = models.albumin_ratio_gamma_model(spark, data_dir).toArrow().to_pandas()
    assert fit.empty == rows.empty
    if not rows.empty:
        x = build_design_matrix(rows)
        fit = fit.set_index("term").loc[x.columns]
        working_residuals = rows.ratio / np.exp(x @ fit.estimate) - 1
        _, corrections, std_errors = zip(*fit_least_squares(x, working_residuals))
        assert corrections == pytest.approx(np.zeros(len(fit)), abs=1e-5)
        assert std_errors == pytest.approx(fit.std_error.tolist(), rel=1e-5)


def test_predictions(spark, data_dir, cohort):
    respondents = run_sql(
        data_dir,
        """SELECT DISTINCT seqn, riagendr, ridagemn, ridreth1, diq010
        FROM demographics JOIN diabetes_answers USING (seqn)
        WHERE diq010 IN (1, 2) AND riagendr + ridagemn + ridreth1 IS NOT NULL""",
    ).to_pandas()
    x, levels, predictions = (
        build_design_matrix(cohort),
        sorted(set(cohort.ridreth1)),
        [None] * len(respondents),
    )
    if has_full_column_rank(x):
        predictions = (
            build_design_matrix(respondents, levels)
            @ np.linalg.lstsq(x, cohort.ratio)[0]
        )
    expected = [
        (*respondent, prediction if respondent.ridreth1 in levels else None)
        for respondent, prediction in zip(
            respondents.itertuples(index=False), predictions
        )
    ]
    assert_rows(models.score_cohort_ratio(spark, data_dir), expected, TOLERANCE)


def test_regression_by_cycle(spark, data_dir, cohort):
    expected = [
        (cycle, term, len(rows), *stats)
        for cycle, rows in cohort.groupby("survey_years")
        for term, *stats in fit_least_squares(build_design_matrix(rows), rows.ratio)
    ]
    assert_rows(models.ratio_regression_by_cycle(spark, data_dir), expected, TOLERANCE)


def test_weighted_regression(spark, data_dir, cohort):
    rows = cohort[cohort.wtexam > 0].dropna(subset=["sdstrat", "sdpsu"])
    x, expected = build_design_matrix(rows), []
    if has_full_column_rank(x):
        weighted_x = x.mul(rows.wtexam, axis=0)
        bread = np.linalg.inv(weighted_x.T @ x)
        estimates = bread @ (weighted_x.T @ rows.ratio)
        scores = weighted_x.mul(rows.ratio - x @ estimates, axis=0)
        strata = scores.groupby([rows.sdstrat, rows.sdpsu]).sum().groupby("sdstrat")
        meat = sum(
            len(psus) * psus.cov().to_numpy() for _, psus in strata if len(psus) > 1
        )
        expected = zip(x.columns, estimates, np.sqrt(np.diag(bread @ meat @ bread)))
    assert_rows(models.weighted_ratio_regression(spark, data_dir), expected, TOLERANCE)


def test_answer_association_scan(spark, data_dir, cohort):
    expected = []
    for item in QUESTIONNAIRE_ITEMS:
        rows = cohort[cohort[item].notna() & ~cohort[item].isin([7, 9, 77, 99])]
        x = (
            rows[["riagendr", "ridagemn"]]
            .assign(intercept=1, is_one=rows[item] == 1)
            .astype(float)
        )
        _, *effect = (fit_least_squares(x, rows.ratio) or [(None, None, None)])[-1]
        expected.append((item.upper(), len(rows), *effect))
    assert_rows(models.answer_association_scan(spark, data_dir), expected, TOLERANCE)


def test_logistic_model(spark, data_dir, cohort):
    rows, expected = cohort[cohort.ratio > 0], []
    x = np.column_stack(
        [np.ones(len(rows)), rows.riagendr, rows.ridagemn, np.log(rows.ratio)]
    )
    if has_full_column_rank(x):
        estimates = np.zeros(4)
        for _ in range(30):
            probability = 1 / (1 + np.exp(-x @ estimates))
            covariance = np.linalg.inv(x.T * (probability * (1 - probability)) @ x)
            estimates += covariance @ x.T @ ((rows.diq010 == 1) - probability)
        terms = ["intercept", "gender", "age_months", "log_ratio"]
        stats = zip(terms, estimates, np.sqrt(np.diag(covariance)), np.exp(estimates))
        expected = [(*row, len(rows)) for row in stats]
    assert_rows(models.diabetes_logistic_model(spark, data_dir), expected, TOLERANCE)


def test_lasso_objective_is_within_tolerance_of_minimum(spark, data_dir):
    rows = run_sql(data_dir, "FROM diabetes_answers WHERE diq010 IN (1, 2)").to_pandas()
    actual = dict(collect_rows(models.select_diabetes_predictors(spark, data_dir)))
    if rows.diq010.nunique() < 2:
        assert not actual
        return
    indicators = {"intercept": np.ones(len(rows))} | {
        f"{item.upper()}={format_code(value)}": rows[item] == value
        for item in QUESTIONNAIRE_ITEMS
        for value in set(rows[item].dropna())
    }
    assert actual.keys() == indicators.keys()
    x = np.column_stack(list(indicators.values()))
    y = (rows.diq010 == 1).to_numpy()
    penalties = np.append(0, np.full(x.shape[1] - 1, models.LASSO_PENALTY))

    def objective(b):
        return np.mean(np.logaddexp(0, x @ b) - y * (x @ b)) + penalties @ np.abs(b)

    # Run accelerated proximal gradient descent (FISTA) on centered columns for faster convergence.
    means = np.append(0, x[:, 1:].mean(axis=0))
    centered = x - means
    step_size = 4 * len(x) / np.linalg.norm(centered, 2) ** 2
    coefs = lookahead = np.zeros(x.shape[1])
    for i in range(1500):
        updated = lookahead - step_size * (
            centered.T @ (1 / (1 + np.exp(-(centered @ lookahead))) - y)
        ) / len(x)
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * penalties, 0
        )
        coefs, lookahead = thresholded, thresholded + i / (i + 3) * (
            thresholded - coefs
        )
    coefs[0] -= means @ coefs
    assert (
        objective(np.array([actual[term] for term in indicators]))
        <= objective(coefs) * 1.001
    )
