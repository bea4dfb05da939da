"""Tail probabilities for test statistics."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from answermill.runtime import register_pickle_by_value

# Above this many degrees of freedom, Student's t is within 1e-7 of the normal distribution.
NORMAL_APPROX_MIN_DF = 10_000_000


def two_sided_p_value(t_value: float, dof: float) -> float:
    """Return the two-sided p-value of `t_value` under Student's t with `dof` degrees of freedom."""
    if dof > NORMAL_APPROX_MIN_DF or t_value == 0 or not math.isfinite(t_value):
        return math.erfc(abs(t_value) / math.sqrt(2))
    t_squared = t_value * t_value
    return _regularised_incomplete_beta(
        dof / (dof + t_squared), t_squared / (dof + t_squared), dof / 2, 0.5
    )


def p_value_column(t_values: Column, dof: float) -> Column:
    """Apply `two_sided_p_value` to a column of t-statistics with one row per model term."""

    @F.arrow_udf("double")
    def compute_p_values(values: pa.Array) -> pa.Array:
        return pa.array(
            [two_sided_p_value(t, dof) for t in values.to_pylist()], pa.float64()
        )

    return compute_p_values(t_values)


def _regularised_incomplete_beta(
    x: float, one_minus_x: float, a: float, b: float
) -> float:
    """Evaluate the regularised incomplete beta function at x by continued fraction (DLMF 8.17.22)."""
    if x == 0 or one_minus_x == 0:
        return float(x > 0)
    if x * (b + 1) > one_minus_x * (a + 1):
        return 1 - _regularised_incomplete_beta(one_minus_x, x, b, a)
    fraction = 1.0
    for m in range(300, -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd_term / (1 + even_term / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * fraction
    )


register_pickle_by_value(__name__)
