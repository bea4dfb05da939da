"""Multiple imputation of missing ages and laboratory values, pooled by Rubin's rules.

Age, log albumin and log creatinine are modelled as jointly normal given gender, diabetes status and
their means within the ethnic group, so the model size does not depend on the number of groups.
The model only needs cross-products per missingness pattern, so one Spark pass is enough to fit it
by expectation-maximisation. Each imputation is fitted with its own bootstrap weights for the
respondents, which propagates the model's uncertainty into the draws (Honaker and King, 2010).
A second pass draws the values and aggregates the moments for all regressions.

Random numbers are hashes of the respondent key, so reruns and retried tasks give the same draws.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.functions.text import array_sql
from answermill.models.least_squares import Response, fit_groups
from answermill.models.normal_model import NormalModel
from answermill.models.ratio import RATIO_DESIGN
from answermill.operators.cohort import (
    LAB_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    Cohort,
    diabetes_status,
    join_with_row_counts,
    ratio,
)
from answermill.operators.skew import LookupTable
from answermill.runtime import collect_bounded, create_small_df
from answermill.sources.scratch import checkpoint, observe_metrics

# The imputed columns, with SQL templates for the transform to approximate normality and its inverse.
_TRANSFORMS = {
    "ridagemn": ("{}", "{}"),
    "urxums": ("ln({})", "exp({})"),
    "urxucr": ("ln({})", "exp({})"),
}
_MEASURE_EXPRS = [
    to_normal.format(column) for column, (to_normal, _) in _TRANSFORMS.items()
]

# The model's columns, and the indices of those that are imputed.
_GROUP_EFFECT_COLUMNS = [f"group_{column}" for column in _TRANSFORMS]
_COVARIATE_EXPRS = ["1D", "riagendr", "diabetes_status", *_GROUP_EFFECT_COLUMNS]
_VALUE_EXPRS = [
    *_COVARIATE_EXPRS,
    *(f"zeroifnull({measure})" for measure in _MEASURE_EXPRS),
]
_IMPUTED_INDICES = np.arange(len(_COVARIATE_EXPRS), len(_VALUE_EXPRS))

_GROUP_KEYS = ["imputation", "pattern"]
_DRAW_COEFFICIENTS_SCHEMA = "imputation int, pattern int, recipe array<array<double>>"


def build_cohort_with_missing(cohort: Cohort) -> DataFrame:
    """Return the cohort's rows with `n_rows`, including those missing an age or a laboratory value."""
    tables = [
        cohort.lab.select("seqn", *LAB_COLUMNS),
        cohort.demographics.select("seqn", *DEMOGRAPHIC_COLUMNS).dropna(
            subset=["riagendr", "ridreth1"]
        ),
        cohort.clear_answers().select(
            "seqn", diabetes_status().alias("diabetes_status")
        ),
    ]
    return join_with_row_counts(tables)


def impute(df: DataFrame, n_imputations: int, seed: int = 0) -> DataFrame:
    """Replicate each row once per `imputation`, filling its missing values with new draws each time.

    Observed values never change, and draws are clamped to the observed range. An optional `n_rows`
    column gives the number of identical rows that each row represents.
    """
    pattern_sql = " + ".join(
        f"{2**i} * int({m} IS NULL)" for i, m in enumerate(_MEASURE_EXPRS)
    )
    n_rows = F.col("n_rows") if "n_rows" in df.columns else F.lit(1)
    df, observation = observe_metrics(
        df.withColumns({"pattern": F.expr(pattern_sql), "n_rows": n_rows}),
        **{
            c: F.expr(f"array(min({m}), max({m}))")
            for c, m in zip(_TRANSFORMS, _MEASURE_EXPRS)
        },
    )
    df = _with_group_effects(checkpoint(df), observation.get)
    replicated_df = df.selectExpr(
        "*", f"explode(sequence(1, {n_imputations})) AS imputation"
    )
    coefficients = _compute_draw_coefficients(
        _bootstrap_cross_products(replicated_df, seed)
    )
    imputed_cols = {
        column: F.expr(f"coalesce({column}, {_draw_sql(column, low, high)})")
        for column, (low, high) in observation.get.items()
        if low is not None
    }
    noise_cols = {
        f"noise_{i}": F.expr(_normal_sql(seed, i)) for i in range(len(_MEASURE_EXPRS))
    }
    return (
        LookupTable(
            create_small_df(
                replicated_df.sparkSession, coefficients, _DRAW_COEFFICIENTS_SCHEMA
            ),
            _GROUP_KEYS,
        )
        .join_to(replicated_df)
        .withColumns(noise_cols)
        .withColumns(imputed_cols)
        .drop("pattern", "recipe", *noise_cols, *_GROUP_EFFECT_COLUMNS)
    )


def fit_pooled_regression(imputed_df: DataFrame) -> DataFrame:
    """Fit the ratio regression to each imputation, and pool the fits by Rubin's rules.

    `missing_information` is the fraction of a term's variance that is due to the missing values.
    `degrees_of_freedom` includes the small-sample correction of Barnard and Rubin (1999).
    """
    ratio_df = imputed_df.withColumn("ratio", ratio()).dropna(
        subset=["ratio", "ridagemn"]
    )
    moments = RATIO_DESIGN.moments(
        ratio_df, Response.single("ratio", "n_rows"), ["imputation"]
    )
    return (
        fit_groups(RATIO_DESIGN, moments, ["imputation"])
        .withColumn("df", F.expr("n_obs - count(*) OVER (PARTITION BY imputation)"))
        .groupBy("term")
        .agg(
            F.expr("avg(estimate) AS estimate"),
            F.expr("avg(std_error * std_error) AS within"),
            F.expr("(1 + 1 / count(*)) * var_samp(estimate) AS added"),
            F.expr("int(count(*)) AS n_imputations"),
            F.expr("max(n_obs) AS n_obs"),
            F.expr("double(max(df)) AS df"),
        )
        .withColumn("share", F.expr("try_divide(added, within + added)"))
        .selectExpr(
            "term",
            "estimate",
            "sqrt(within + added) AS std_error",
            "1 / (try_divide(share * share, n_imputations - 1)"
            " + try_divide(df + 3, df * (df + 1) * (1 - share))) AS degrees_of_freedom",
            "share AS missing_information",
            "n_imputations",
            "n_obs",
        )
    )


def _uniform_sql(seed: int, salt: str) -> str:
    bits = f"shiftrightunsigned(xxhash64({seed}, '{salt}', imputation, seqn), 12)"
    return f"(({bits} + 0.5D) / {2**52})"


def _normal_sql(seed: int, index: int) -> str:
    """Build SQL for a standard normal deviate (Box-Muller), or 0 for rows with no missing values."""
    radius, angle = (
        _uniform_sql(seed, f"{part} {index}") for part in ("radius", "angle")
    )
    return f"if(pattern = 0, 0D, sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"


def _draw_sql(column: str, low: float, high: float) -> str:
    """Build SQL that draws a value using the row's coefficients, clamped on the transformed scale."""
    index, (_, from_normal) = list(_TRANSFORMS).index(column), _TRANSFORMS[column]
    inputs = [*_VALUE_EXPRS, *(f"noise_{i}" for i in range(len(_MEASURE_EXPRS)))]
    draw = " + ".join(
        f"recipe[{index}][{i}] * {value}" for i, value in enumerate(inputs)
    )
    return from_normal.format(f"greatest({low!r}D, least({high!r}D, {draw}))")


def _with_group_effects(df: DataFrame, ranges: dict[str, list]) -> DataFrame:
    """Add each measure's mean in the row's ethnic group, min-max scaled to [-0.5, 0.5]."""
    effects = []
    for name, measure, (low, high) in zip(
        _GROUP_EFFECT_COLUMNS, _MEASURE_EXPRS, map(ranges.get, _TRANSFORMS)
    ):
        mean = f"sum(n_rows * {measure}) / sum(nvl2({measure}, n_rows, NULL))"
        scaled_mean = (
            "NULL" if low == high else f"({mean} - {low!r}D) / {high - low!r}D"
        )
        effects.append(F.expr(f"coalesce({scaled_mean} - 0.5D, 0D) AS {name}"))
    return LookupTable(df.groupBy("ridreth1").agg(*effects), ["ridreth1"]).join_to(df)


def _bootstrap_cross_products(
    replicated_df: DataFrame, seed: int
) -> dict[int, dict[int, np.ndarray]]:
    """Compute cross-products by imputation and missingness pattern, using each imputation's weights."""
    weighted_df = replicated_df.selectExpr(
        *_GROUP_KEYS,
        f"-n_rows * ln({_uniform_sql(seed, 'weight')}) AS weight",
        *(f"{value} AS v{i}" for i, value in enumerate(_VALUE_EXPRS)),
    )
    indices = range(len(_VALUE_EXPRS))
    matrix_sql = array_sql(
        array_sql(f"sum(weight * v{min(i, j)} * v{max(i, j)})" for j in indices)
        for i in indices
    )
    cross_products = defaultdict(dict)
    for row in collect_bounded(
        weighted_df.groupBy(*_GROUP_KEYS).agg(F.expr(matrix_sql)), "patterns"
    ):
        cross_products[row.imputation][row.pattern] = np.array(row[-1])
    return cross_products


def _compute_draw_coefficients(
    cross_products: dict[int, dict[int, np.ndarray]],
) -> Iterator[tuple]:
    """Yield, per imputation and pattern, each measure's linear coefficients on a row's values and noise."""
    for imputation, by_pattern in cross_products.items():
        model = NormalModel.fit(by_pattern, _IMPUTED_INDICES)
        for pattern in by_pattern:
            mean_coefficients, covariance = model.conditional(pattern)
            eigenvalues, eigenvectors = np.linalg.eigh(covariance)
            noise_coefficients = (
                eigenvectors * np.sqrt(eigenvalues.clip(0)) @ eigenvectors.T
            )
            yield imputation, pattern, np.hstack(
                [mean_coefficients, noise_coefficients]
            ).tolist()
