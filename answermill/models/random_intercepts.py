"""Random-intercept model for repeated measurements: overall mean + subject effect + error.

The two variance components are estimated by restricted maximum likelihood (REML). The likelihood
needs only a few sums per distinct measurement count, and N measurements give fewer than sqrt(2 N)
distinct counts. Spark therefore aggregates once, and the driver optimises over a few rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.runtime import collect_bounded, create_small_df
from answermill.sources.scratch import ScratchFolder

# Between/within variance ratios used to bracket the local maxima of the likelihood.
_VARIANCE_RATIO_GRID = np.append(0, np.logspace(-12, 40, 521))
_BISECTION_STEPS = 60

_FIT_SCHEMA = "variable_name string, overall_mean double, between double, within double"


def compute_subject_means(
    df: DataFrame, subject_col: str, variables: Mapping[str, Column]
) -> DataFrame:
    """Return `n`, `mean` and `squares` (sum of squared deviations) per `variable_name` and subject.

    Combinations with no non-null values are omitted.
    """
    summaries = (
        F.struct(
            F.lit(name).alias("variable_name"),
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            (F.var_pop(value) * F.count(value)).alias("squares"),
        )
        for name, value in variables.items()
    )
    return df.groupBy(subject_col).agg(F.inline(F.array(*summaries))).where("n > 0")


def fit_random_intercepts(subjects_df: DataFrame) -> DataFrame:
    """Add `between` and `within` variances and `usual_value` to `compute_subject_means` output.

    `usual_value` is the best linear unbiased prediction (BLUP): the subject's mean shrunk towards
    `overall_mean`, more strongly for subjects with fewer measurements. Each variable is fitted
    separately, and is omitted unless it has at least two subjects and within-subject variation.
    """
    spark = subjects_df.sparkSession
    subjects_df = ScratchFolder(spark, "subjects").store(subjects_df)
    agg_exprs = "count(*)", "avg(mean)", "var_pop(mean) * count(*)", "sum(squares)"
    group_stats_df = subjects_df.groupBy("variable_name", "n").agg(
        *map(F.expr, agg_exprs)
    )
    stats_by_variable = defaultdict(list)
    for name, *stats in collect_bounded(group_stats_df, "numbers of measurements"):
        stats_by_variable[name].append(stats)
    models = {
        name: _RestrictedLikelihood(sorted(rows))
        for name, rows in stats_by_variable.items()
    }
    fits = [
        (name, *model.maximise()) for name, model in models.items() if model.has_maximum
    ]
    reliability = "`between` / (`between` + `within` / n)"
    return subjects_df.join(
        create_small_df(spark, fits, _FIT_SCHEMA), "variable_name"
    ).withColumn(
        "usual_value", F.expr(f"overall_mean + {reliability} * (mean - overall_mean)")
    )


class _RestrictedLikelihood:
    """The profiled REML likelihood as a function of the between/within variance ratio."""

    def __init__(self, group_stats: Sequence[Sequence[float]]):
        self._n, self._n_subjects, self._means, self._spread, within_ss = np.array(
            group_stats, float
        ).T
        self._within_squares, self._degrees = (
            within_ss.sum(),
            self._n @ self._n_subjects - 1,
        )
        self.has_maximum = self._n_subjects.sum() > 1 and self._within_squares > 0

    def maximise(self) -> tuple[float, float, float]:
        """Return (overall mean, between, within) at the global maximum, which may be at ratio 0."""
        gradients = np.array([self._slope(ratio) for ratio in _VARIANCE_RATIO_GRID])
        local_maxima = [0.0] if gradients[0] >= 0 else []
        for idx in np.flatnonzero((gradients[:-1] < 0) & (gradients[1:] >= 0)):
            low, high = _VARIANCE_RATIO_GRID[idx : idx + 2]
            for _ in range(_BISECTION_STEPS):
                mid = (low + high) / 2
                low, high = (mid, high) if self._slope(mid) < 0 else (low, mid)
            local_maxima.append(high)
        ratio = min(local_maxima, key=self._deviance)
        _, mean, _, total_ss = self._profile(ratio)
        return mean, ratio * total_ss / self._degrees, total_ss / self._degrees

    def _profile(self, ratio: float) -> tuple[np.ndarray, float, np.ndarray, float]:
        """Return the weights, overall mean, between-subject and total weighted sums of squares.

        The weights and between-subject sums of squares have one entry per measurement count.
        """
        weights = self._n / (1 + self._n * ratio)
        mean = np.average(self._means, weights=weights * self._n_subjects)
        between_ss = self._spread + self._n_subjects * (self._means - mean) ** 2
        return weights, mean, between_ss, self._within_squares + weights @ between_ss

    def _deviance(self, ratio: float) -> float:
        weights, _, _, total_ss = self._profile(ratio)
        log_det = self._n_subjects @ np.log1p(self._n * ratio) + np.log(
            self._n_subjects @ weights
        )
        return self._degrees * np.log(total_ss) + log_det

    def _slope(self, ratio: float) -> float:
        """Return the derivative of `_deviance` with respect to the variance ratio."""
        weights, _, between_ss, total_ss = self._profile(ratio)
        total_weight = self._n_subjects @ weights
        residual_term = self._degrees * (weights**2 @ between_ss) / total_ss
        return (
            total_weight - self._n_subjects @ weights**2 / total_weight - residual_term
        )
