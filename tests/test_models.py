"""Tests for degenerate model fits and for model accuracy on held-out data."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from answermill.models import diabetes, gamma, normal_model, ratio
from answermill.models.diabetes import fit_logistic, select_answer_features
from answermill.models.distributions import two_sided_p_value
from answermill.models.imputation import impute, fit_pooled_regression
from answermill.models.least_squares import (
    ConvergenceError,
    Design,
    Response,
    fit,
    predict,
)
from answermill.models.linear_model import fit_formula
from answermill.models.term_suggestions import suggest_terms
from answermill.operators.cohort import select_study_columns
from answermill.operators.terms import get_mapped_terms
from answermill.plans import models, ontology
from answermill.plans.inputs import read_cohort
from answermill.runtime import create_small_df
from answermill.sources.tables import read_tables
from tests.conftest import get_test_data_dir
from tests.support.compare import assert_rows, collect_rows
from tests.support.plain import group_by

LINEAR_DESIGN = Design({"slope": "x"}, "group", "g")


def fit_line(spark, points):
    df = create_small_df(spark, points, "x double, g double, y double")
    return fit(LINEAR_DESIGN, LINEAR_DESIGN.moments(df, Response.single("y")))


@pytest.mark.parametrize(
    ("t_value", "degrees", "expected"),
    [
        (0, 5, 1),
        (1, 1, 0.5),
        (-2.228138852, 10, 0.05),
        (1.959964, 9e6, 0.05),
        (1.959964, 1e12, 0.05),
    ],
)
def test_two_sided_p_value_matches_t_table(t_value, degrees, expected):
    assert two_sided_p_value(t_value, degrees) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(0.1, 1, y) for y in range(9)],
        [(g * 0.7, g, y) for g in (1, 2) for y in range(5)],
    ],
    ids=["no rows", "constant predictor", "predictor follows the factor"],
)
def test_rank_deficient_fit_returns_none(spark, points):
    assert fit_line(spark, points) is None


def test_exact_fit_predicts_null_for_unseen_levels(spark):
    model = fit_line(spark, [(0, 1, 5), (1, 1, 7), (0, 2.5, 6)])
    assert_rows(model.terms().select("term"), zip(["intercept", "slope", "group_2.5"]))
    assert model.df_residual == 0
    df = create_small_df(spark, [(2, 1), (2, 2.5), (2, 3)], "x double, g double")
    assert_rows(
        predict(df, model.model_table(), "g", "y").select("y"),
        [(9.0,), (10.0,), (None,)],
    )


def test_fit_supports_high_cardinality_factor(spark):
    rng = np.random.default_rng(0)
    level = np.arange(4500) % 2000
    x = rng.normal(size=len(level)) + level % 7
    y = 3 * x + level / 100 + rng.normal(size=len(level))
    design = np.column_stack([np.ones(len(x)), x, np.eye(2000)[level, 1:]])
    inverse = np.linalg.pinv(design.T @ design, hermitian=True)
    estimates = inverse @ (design.T @ y)
    std_errors = np.sqrt(
        np.diag(inverse) * ((y - design @ estimates) ** 2).sum() / (4500 - 2001)
    )
    terms = ["intercept", "slope", *(f"group_{n}" for n in range(1, 2000))]
    actual_df = (
        fit_line(spark, zip(x, level * 1.0, y))
        .terms()
        .select("term", "estimate", "std_error")
    )
    assert_rows(actual_df, zip(terms, estimates.tolist(), std_errors.tolist()), 1e-6)


def test_gamma_fit_supports_many_levels_and_large_frequency_weights(spark):
    rng = np.random.default_rng(1)
    level = np.arange(15_000) % 5000
    x = rng.normal(size=len(level))
    weights = rng.integers(1, 10**9, len(level))
    y = rng.gamma(2, np.exp(0.5 * x + level % 7))
    rows = zip(x, level * 1.0, y, weights)
    rows = create_small_df(spark, rows, "x double, g double, y double, copies bigint")
    model = gamma.fit_gamma(LINEAR_DESIGN, rows, Response.single("y", "copies"))
    estimates = dict(model.model_table().select("term", "estimate").collect())
    effects = np.array([estimates[f"group_{n}"] for n in range(5000)])
    scores = weights * (
        y / np.exp(estimates["intercept"] + estimates["slope"] * x + effects[level]) - 1
    )
    assert model.n_obs == weights.sum()
    assert np.abs(np.bincount(level, scores) / np.bincount(level, weights)).max() < 1e-6
    assert abs(scores @ x) / weights.sum() < 1e-6


def test_formula_fit_matches_moment_based_fit(spark, awkward_dir):
    cohort = read_cohort(spark, awkward_dir)
    formula = "albumin_creatinine_ratio ~ gender + age_months + race_ethnicity + diabetes_status"
    model = fit_formula(select_study_columns(cohort.rows()), formula)
    terms_df = model.coefficients().withColumn("term", F.translate("term", "=", "_"))
    for actual_df, expected_df in (
        (terms_df.drop("aliased"), ratio.coefficient_table(cohort)),
        (model.fit_statistics(), ratio.fit_summary(cohort)),
    ):
        assert_rows(
            actual_df, collect_rows(expected_df.select(*actual_df.columns)), 1e-7
        )


@pytest.mark.parametrize(
    "counts",
    [
        [(0, 0, 5), (1, 5, 0)],
        [(0, 0, 5), (1, 2, 2), (2, 5, 0)],
        [(0, 3, 0), (1, 3, 0)],
        [(1, 2, 3)],
    ],
    ids=["separated", "separated but for a tie", "one outcome", "constant predictor"],
)
def test_logistic_fit_without_finite_optimum_returns_no_rows(spark, counts):
    df = create_small_df(spark, counts, "x double, n_yes bigint, n_no bigint")
    assert fit_logistic(df.coalesce(1), {"x": "x"}).isEmpty()


def test_logistic_fit_matches_contingency_table_odds_ratio(spark):
    df = create_small_df(
        spark, [(0, 1, 10**9), (1, 30, 20)], "x double, n_yes bigint, n_no bigint"
    )
    odds_ratio = 1.5 * 10**9
    std_error = math.sqrt(1 + 1e-9 + 1 / 30 + 1 / 20)
    effect_df = fit_logistic(df, {"x": "x"}).where("term = 'x'")
    assert_rows(
        effect_df,
        [("x", math.log(odds_ratio), std_error, odds_ratio, 10**9 + 51)],
        1e-7,
    )


def test_lasso_allows_intercept_only_fit_but_requires_both_outcomes(spark):
    answers_df = create_small_df(
        spark, [(1, None), (2, None), (2, None), (3, 1)], "diq010 double, q double"
    )
    assert_rows(
        select_answer_features(answers_df, ["q"], 0.002), [("intercept", -math.log(2))]
    )
    assert select_answer_features(
        answers_df.where("diq010 > 1"), ["q"], 0.002
    ).isEmpty()


@pytest.fixture(scope="module")
def made_up_people():
    """Return a synthetic population in which albumin increases with age and diabetes."""
    rng, n = np.random.default_rng(5), 4000
    age = rng.normal(500, 150, n)
    status = rng.integers(0, 2, n)
    return pd.DataFrame(
        {
            "seqn": np.arange(n),
            "riagendr": rng.choice([1.0, 2.0], n),
            "ridreth1": rng.choice([1.0, 2.0, 3.0], n),
            "diabetes_status": status,
            "ridagemn": age,
            "urxums": np.exp(age / 400 + status * 0.5 + rng.normal(0, 0.15, n)),
            "urxucr": np.exp(rng.normal(4.5, 0.1, n)),
        }
    )


def test_solvers_raise_convergence_error_at_iteration_limit(
    spark, made_up_people, monkeypatch
):
    for module, limit_name in [
        (diabetes, "MAX_NEWTON_STEPS"),
        (diabetes, "MAX_LASSO_STEPS"),
        (gamma, "MAX_STEPS"),
        (normal_model, "MAX_STEPS"),
    ]:
        monkeypatch.setattr(module, limit_name, 1)
    people_df = spark.createDataFrame(pa.table(made_up_people))
    answers_df = people_df.selectExpr(
        "2D - diabetes_status AS diq010", "round(urxums) AS q"
    )
    outcomes_df = answers_df.selectExpr(
        "q", "bigint(2 - diq010) AS n_yes", "bigint(diq010 - 1) AS n_no"
    )
    for solve in (
        lambda: fit_logistic(outcomes_df, {"q": "q"}),
        lambda: select_answer_features(answers_df, ["q"], 0.002),
        lambda: gamma.fit_gamma(
            ratio.RATIO_DESIGN, people_df, Response.single("urxums")
        ),
        lambda: impute(people_df, 2),
    ):
        with pytest.raises(ConvergenceError):
            solve()


def test_imputation_recovers_held_out_values_and_full_data_estimates(
    spark, made_up_people
):
    rng = np.random.default_rng(6)
    masked = made_up_people.copy()
    # Mask albumin mostly for older respondents so that a complete-case analysis is biased.
    is_held_out = rng.random(len(masked)) < np.where(masked.ridagemn > 550, 0.6, 0.05)
    masked.loc[is_held_out, "urxums"] = None
    masked.loc[
        ~is_held_out & (rng.random(len(masked)) < 0.1), ["ridagemn", "urxucr"]
    ] = None
    full_df, imputed_df = (
        impute(spark.createDataFrame(pa.table(people)), 10)
        for people in (made_up_people, masked)
    )
    draws = np.log(
        imputed_df.toArrow()
        .to_pandas()
        .pivot(index="seqn", columns="imputation")
        .urxums
    )
    errors = draws.sub(np.log(made_up_people.urxums), axis=0)
    assert not errors[~is_held_out].to_numpy().any()
    assert abs(errors[is_held_out].to_numpy().mean()) < 0.02
    assert draws[is_held_out].std(axis=1).mean() == pytest.approx(0.15, abs=0.02)
    full_fit = {row.term: row for row in fit_pooled_regression(full_df).collect()}
    for row in fit_pooled_regression(imputed_df).collect():
        assert full_fit[row.term].missing_information == pytest.approx(0, abs=1e-9)
        assert abs(row.estimate - full_fit[row.term].estimate) < 2 * row.std_error
        assert row.std_error > full_fit[row.term].std_error


def test_imputation_increases_sample_size_and_is_deterministic(spark, awkward_dir):
    pooled_df = models.impute_and_pool_regression(spark, awkward_dir)
    complete_case_fit = ratio.fit_ratio(read_cohort(spark, awkward_dir))
    rows = pooled_df.collect()
    assert sorted(row.term for row in rows) == sorted(
        row.term for row in complete_case_fit.terms().collect()
    )
    assert all(
        row.n_obs > complete_case_fit.n_obs and 0 < row.missing_information < 1
        for row in rows
    )
    assert_rows(models.impute_and_pool_regression(spark, awkward_dir), rows, 1e-6)


def test_suggestions_recover_held_out_mappings(spark):
    data_dir = get_test_data_dir("sf0.01")
    table_names = ("variable_docs", "variable_mappings", "ontology_links")
    docs_df, mappings_df, links_df = read_tables(spark, data_dir, *table_names)
    is_held_out = F.expr(
        "pmod(hash(upper(trim(table_name)), upper(trim(variable_name))), 5) = 0"
    )
    held_out = group_by(
        collect_rows(get_mapped_terms(mappings_df.where(is_held_out))),
        lambda row: row[:2],
    )
    suggestions_df = suggest_terms(
        docs_df, mappings_df.where(~is_held_out), links_df
    ).where("term_rank = 1")
    hits = [
        row.term in {term for _, _, term, _ in held_out[row[:2]]}
        for row in suggestions_df.collect()
        if row[:2] in held_out
    ]
    assert sum(hits) > 0.5 * len(held_out)


def test_suggestions_skip_mapped_variables_and_include_unused_terms(spark, awkward_dir):
    rows = ontology.suggest_term_mappings(spark, awkward_dir).collect()
    suggestions = group_by(sorted(rows), lambda row: row[:2])
    assert ("DEMO", "RIAGENDR") not in suggestions
    assert [row.term for row in suggestions["OTHER", "RIAGENDR"]] == [
        "T:01",
        "T:03",
        "T:09",
    ]
    assert [row.term_label for row in suggestions["OTHER", "POOLID"]] == ["sugar level"]
