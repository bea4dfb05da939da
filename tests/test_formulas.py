"""Test formula, high-cardinality fixed-effects and mixed models against dense linear algebra."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from answermill.models import tall_qr
from answermill.models.conjugate_gradients import solve_systems
from answermill.models.effects import fit_effects
from answermill.models.formula import Formula
from answermill.models.intake import (
    fit_respondent_and_food_effects,
    estimate_usual_intakes,
)
from answermill.models.least_squares import ConvergenceError
from answermill.models.linear_model import fit_formula
from answermill.operators import skew
from answermill.plans import models
from answermill.runtime import create_small_df
from tests.support.compare import assert_rows, get_query_plan, run_sql, settings
from tests.support.plain import format_code

COHORT_SQL = """
SELECT urxums / (urxucr * 10) AS y, ridagemn, riagendr, ridreth1, diq010, survey_years, sdstrat
FROM urine_lab JOIN demographics USING (seqn) JOIN diabetes_answers USING (seqn)
WHERE diq010 IN (1, 2) AND urxucr != 0"""
PORTIONS_SQL = """
SELECT seqn, drxfdcd, ln(drxgrms) AS x, ln(drxsodi) AS y FROM food_records
WHERE seqn + drxfdcd IS NOT NULL AND drxsodi > 0 AND drxgrms > 0 AND drxgrms != 99999"""


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def one_hot_encode(values):
    levels, indices = np.unique(values, return_inverse=True)
    return levels.tolist(), np.eye(len(levels))[indices]


def dense_fit(columns, y):
    """Fit OLS and return (term, aliased, estimate, std_error, df_residual) for each column.

    A column is aliased if it is linearly dependent on the columns before it.
    """
    independent, basis = {}, []
    for name, residual in columns.items():
        for unit_vector in basis:
            residual = residual - (residual * unit_vector).sum() * unit_vector
        if np.abs(residual).max() > 1e-8 * np.abs(columns[name]).max():
            independent[name] = columns[name]
            basis.append(residual / np.sqrt((residual * residual).sum()))
    x_pinv = np.linalg.pinv(x := np.column_stack(list(independent.values())))
    estimates = x_pinv @ y
    dof = len(y) - len(independent)
    std_errors = (
        np.linalg.norm(x_pinv, axis=1) * np.linalg.norm(y - x @ estimates) / dof**0.5
    )
    stats = dict(zip(independent, zip(estimates.tolist(), std_errors.tolist())))
    return [
        (n, n not in independent, *stats.get(n, (None, None)), dof) for n in columns
    ]


def test_formula_parse_preserves_term_order():
    formula = Formula.parse(
        "ln(y + 1) ~ 1 + a * factor(b) + (c - 1):`d+e` + factor(b):a"
    )
    assert formula.response == "ln(y + 1)"
    assert formula.terms == (
        ("a",),
        ("factor(b)",),
        ("a", "factor(b)"),
        ("(c - 1)", "`d+e`"),
    )


@pytest.mark.parametrize(
    "text", ["y", "y ~", "y ~ a +", "y ~ (a", "y ~ a - 1", "y ~ 0 + a"]
)
def test_malformed_formula_raises(text):
    with pytest.raises(ValueError):
        Formula.parse(text)


def test_cohort_formula_matches_dense_fit(spark, data_dir):
    rows = run_sql(data_dir, COHORT_SQL).to_pandas().dropna()
    term_columns = {"ridagemn": {"ridagemn": rows.ridagemn.to_numpy()}}
    for name in ("riagendr", "ridreth1", "diq010", "survey_years", "sdstrat"):
        levels, matrix = one_hot_encode(rows[name])
        term_columns[name] = {
            f"{name}={format_code(v)}": x for v, x in zip(levels[1:], matrix.T[1:])
        }
    columns = {"intercept": np.ones(len(rows))}
    for block in term_columns.values():
        columns |= block
    for left, right in (("riagendr", "ridreth1"), ("ridagemn", "diq010")):
        for b, y in term_columns[right].items():
            columns |= {f"{a}:{b}": x * y for a, x in term_columns[left].items()}
    expected = dense_fit(columns, rows.y.to_numpy()) if len(rows) else []
    assert_rows(models.fit_model_formula(spark, data_dir), expected, 1e-6)


def test_drops_aliased_terms_but_keeps_correlated_terms(spark, monkeypatch):
    rng = np.random.default_rng(0)
    x, noise, y = rng.normal(size=(3, 300))
    predictors = {"x": x, "twice": 2 * x + 1, "zero": 0 * x, "close": x + 1e-5 * noise}
    monkeypatch.setattr(tall_qr, "FAN_IN", 2)
    df = create_df(spark, y=y, **predictors).repartition(8)
    actual = fit_formula(df, "y ~ x + twice + zero + close").coefficients()
    expected = [row[:-1] for row in dense_fit({"intercept": x**0} | predictors, y)]
    assert [aliased for _, aliased, *_ in expected] == [False, False, True, True, False]
    assert_rows(actual.drop("t_value", "p_value"), expected, 1e-7)


def test_fit_with_too_few_rows(spark):
    df = create_df(
        spark, y=[1.0, 3.0, None, 7.0], x=[0.0, 1.0, 2.0, np.inf], g=list("abcd")
    )
    model = fit_formula(df, "y ~ x + g")
    expected = [
        ("intercept", False, 1.0, None),
        ("x", False, 2.0, None),
        ("g=b", True, None, None),
    ]
    assert model.df_residual == 0
    assert_rows(model.coefficients().drop("t_value", "p_value"), expected)
    assert fit_formula(df.where("y < 0"), "y ~ x * g").coefficients().isEmpty()


def test_respondent_and_food_effects(spark, data_dir):
    rows = run_sql(data_dir, PORTIONS_SQL).to_pandas()
    actual = models.fit_respondent_food_effects(spark, data_dir).toPandas()
    if rows.empty:
        assert actual.empty
        return
    terms = {
        term: term_rows.set_index("level_code")
        for term, term_rows in actual.groupby("term")
    }
    effects = {
        term: np.log(term_rows.exp_estimate) for term, term_rows in terms.items()
    }
    respondent_effect = rows.seqn.map(effects["respondent"])
    food_effect = rows.drxfdcd.map(effects["food"])
    residuals = (
        rows.y - effects["log_grams"][0] * rows.x - respondent_effect - food_effect
    )
    assert abs(residuals @ rows.x) < 1e-6 and terms["log_grams"].n_obs[0] == len(rows)
    for term, levels in (("respondent", rows.seqn), ("food", rows.drxfdcd)):
        assert residuals.groupby(levels).mean().abs().max() < 1e-8
        assert terms[term].n_obs.to_dict() == Counter(levels)
    component = rows.seqn
    for _ in range(50):
        component = (
            component.groupby(rows.drxfdcd)
            .transform("min")
            .groupby(rows.seqn)
            .transform("min")
        )
    assert respondent_effect.groupby(component).mean().abs().max() < 1e-9


def test_high_cardinality_factors_with_two_components_and_skew(spark, monkeypatch):
    rng = np.random.default_rng(1)
    a = np.arange(400_000) % 5000
    b = (
        np.where(rng.random(len(a)) < 0.33, 0, rng.integers(0, 2500, len(a))) * 2
        + a % 2
    )
    x, (a_effects, b_effects) = rng.normal(size=len(a)), rng.normal(size=(2, 5000))
    a_effects -= np.tile([a_effects[::2].mean(), a_effects[1::2].mean()], 2500)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    df = create_df(
        spark, y=2 * x + a_effects[a] + b_effects[b], x=x, a=a, b=b
    ).repartition(8)
    fit = fit_effects(df, "y ~ x + factor(a) + factor(b)")
    assert_rows(fit.slopes, [("x", False, 2.0)])
    actual = fit.effects.selectExpr("term", "int(level[0])", "estimate").collect()
    assert np.allclose(
        [estimate for *_, estimate in sorted(actual)],
        [*a_effects, *b_effects],
        atol=1e-8,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_solves_for_smaller_factor_without_shuffling_edges(
    spark, monkeypatch, broadcast_bytes
):
    calls = []

    def spy_solve_systems(unknowns, multiply, *args):
        plan = get_query_plan(
            multiply(unknowns.withColumnRenamed("residual", "vector"))
        )
        calls.append((unknowns.count(), plan))
        return solve_systems(unknowns, multiply, *args)

    monkeypatch.setattr("answermill.models.effects.solve_systems", spy_solve_systems)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 20)
    rng = np.random.default_rng(3)
    a = np.where(rng.random(400) < 0.33, 0, rng.integers(0, 60, 400))
    b = rng.integers(0, 3, 400) * 2 + a % 2
    y = rng.normal(5, size=400)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fit = fit_effects(create_df(spark, y=y, a=a, b=b), "y ~ factor(a) + factor(b)")
    ((n_unknowns, plan),) = calls
    assert n_unknowns == 6
    n_joins = len(re.findall(r"SortMergeJoin \[node#\w+, part#", plan))
    n_shuffles = len(
        re.findall(r"hashpartitioning\(node#\w+, part#.*ENSURE_REQUIREMENTS", plan)
    )
    assert n_shuffles == n_joins > 0
    a_onehot = one_hot_encode(a)[1]
    b_onehot = one_hot_encode(b)[1]
    mean_by_b = np.linalg.pinv(b_onehot)
    a_effects = np.linalg.lstsq(
        (a_onehot - b_onehot @ mean_by_b @ a_onehot) / np.sqrt(a_onehot.sum(0)), y, 1e-9
    )[0]
    a_effects /= np.sqrt(a_onehot.sum(0))
    actual = sorted(
        fit.effects.selectExpr("term", "int(level[0])", "estimate").collect()
    )
    expected = [*a_effects, *(mean_by_b @ (y - a_onehot @ a_effects))]
    assert np.allclose([row.estimate for row in actual], expected, rtol=0, atol=1e-9)


def test_single_factor_effects_equal_group_means(spark):
    fit = fit_effects(create_df(spark, y=[1.0, 3.0, 7.0], g=list("aab")), "y ~ g")
    actual = fit.effects.selectExpr("level[0]", "n_obs", "estimate")
    assert_rows(actual, [("a", 2, 2.0), ("b", 1, 7.0)])


def test_interaction_effects_and_slopes_match_dense_fit(spark):
    rng = np.random.default_rng(2)
    (a, b, c), (x, z, y) = rng.integers(0, [[3], [2], [2]], (3, 80)), rng.normal(
        size=(3, 80)
    )
    frequencies = rng.integers(1, 4, 80)
    z = z * (c > 0)
    df = create_df(spark, y=y, x=x, z=z, a=a, b=b.astype(str), c=c, node=frequencies)
    fit = fit_effects(
        df, "y ~ a + x + factor(a) + z:factor(c) + b:factor(c)", copies="node"
    )
    blocks = (
        one_hot_encode(a)[1],
        one_hot_encode(2 * b + c)[1],
        z[:, None] * one_hot_encode(c)[1],
    )
    matrix = np.column_stack([x, *blocks]).repeat(frequencies, axis=0)
    expected = np.linalg.lstsq(matrix, y.repeat(frequencies))[0]
    assert_rows(fit.slopes, [("a", True, None), ("x", False, expected[0].item())])
    effects = [row.estimate for row in fit.effects.orderBy("term", "level").collect()]
    assert np.allclose(matrix @ [expected[0], *effects], matrix @ expected, atol=1e-9)
    assert fit.residual_deviance == pytest.approx(
        sum((y.repeat(frequencies) - matrix @ expected) ** 2)
    )


def test_fit_effects_raises_if_not_converged(spark):
    chain_df = spark.range(40).selectExpr(
        "sqrt(id) AS y", "id DIV 2 AS a", "(id + 1) DIV 2 AS b"
    )
    with pytest.raises(ConvergenceError):
        fit_effects(chain_df, "y ~ factor(a) + factor(b)", max_steps=1)


@pytest.mark.parametrize(
    "rows", [[], [(1, 7, 10.0, 3.0), (2, 7, 20.0, 4.0), (2, 7, 20.0, 5.0)]]
)
def test_effects_are_empty_if_slope_is_unidentifiable(spark, rows):
    records_df = create_small_df(
        spark, rows, "seqn long, drxfdcd long, drxgrms double, drxsodi double"
    )
    assert fit_respondent_and_food_effects(records_df, "drxsodi").isEmpty()


def restricted_deviance(groups, between_var, within_var):
    """Return the REML deviance and GLS mean, using one covariance matrix per subject."""
    inverses = [
        np.linalg.inv(between_var + within_var * np.eye(len(group))) for group in groups
    ]
    weight = sum(inverse.sum() for inverse in inverses)
    mean = (
        sum((inverse @ group).sum() for inverse, group in zip(inverses, groups))
        / weight
    )
    weighted_rss = sum(
        (g - mean) @ inverse @ (g - mean) for inverse, g in zip(inverses, groups)
    )
    return (
        weighted_rss + np.log(weight) - sum(np.linalg.slogdet(i)[1] for i in inverses),
        mean,
    )


def test_usual_intakes_maximize_restricted_likelihood(spark, data_dir):
    actual = models.usual_intake_model(spark, data_dir).toPandas()
    for nutrient in models.NUTRIENTS:
        daily_totals_sql = f"""
            SELECT seqn, sum({nutrient}) AS total FROM (SELECT DISTINCT * FROM food_records)
            WHERE seqn + drxday IS NOT NULL GROUP BY seqn, drxday HAVING total > 0"""
        log_intakes, estimates = (
            defaultdict(list),
            actual[actual.variable_name == nutrient.upper()],
        )
        for day in run_sql(data_dir, daily_totals_sql).to_pylist():
            log_intakes[day["seqn"]].append(np.log(day["total"]))
        if len(log_intakes) < 2 or all(
            len(set(group)) == 1 for group in log_intakes.values()
        ):
            assert estimates.empty
            continue
        assert dict(zip(estimates.seqn, estimates.n_days)) == {
            seqn: len(x) for seqn, x in log_intakes.items()
        }
        groups, within_var = [
            np.array(log_intakes[seqn]) for seqn in estimates.seqn
        ], estimates.within_variance.iloc[0]
        between_var = estimates.total_variance.iloc[0] - within_var
        min_deviance, mean = restricted_deviance(groups, between_var, within_var)
        for step in (
            np.array([(1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)])
            * within_var
            * 1e-4
        ):
            perturbed = np.maximum(step + (between_var, within_var), 0)
            assert restricted_deviance(groups, *perturbed)[0] >= min_deviance - 1e-10
        reliability = between_var / (between_var + within_var / estimates.n_days)
        means = np.array([group.mean() for group in groups])
        assert np.allclose(
            estimates.usual_intake,
            np.exp(mean + reliability * (means - mean)),
            rtol=1e-9,
        )


def test_usual_intakes_match_hand_computed_values(spark):
    # Daily log intakes: a varies mostly between respondents, b only within, and c only between.
    days = [(1, 1, 0, 0, 1), (1, 2, 2, 2, 1), (2, 1, 4, 2, 3), (2, 2, 6, 0, 3)]
    rows = [(seqn, day, *np.exp(log_intakes)) for seqn, day, *log_intakes in days]
    records_df = create_small_df(
        spark, rows * 2, "seqn long, drxday int, a double, b double, c double"
    )
    expected = [("A", 1, 2, np.e**1.25, 2.0, 9.0), ("A", 2, 2, np.e**4.75, 2.0, 9.0)]
    expected += [("B", seqn, 2, np.e, 4 / 3, 4 / 3) for seqn in (1, 2)]
    assert_rows(estimate_usual_intakes(records_df, "abc"), expected)
