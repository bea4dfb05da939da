"""Chi-square distribution functions, used for outlier thresholds and stopping criteria."""

from __future__ import annotations

import math


def chi_square_cdf(value: float, dof: int) -> float:
    """Return P(X <= `value`) for `dof` degrees of freedom, using the recurrence in DLMF 8.8.5."""
    if value <= 0:
        return 0.0
    half_value = value / 2
    shape, cdf = (0.5, math.erf(math.sqrt(half_value))) if dof % 2 else (0.0, 1.0)
    while 2 * shape < dof:
        cdf -= math.exp(
            shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
        )
        shape += 1
    return cdf


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of `chi_square_cdf` by bisection."""
    if not 0 < probability < 1:
        raise ValueError("a probability between 0 and 1 is needed")
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high
