"""Ordinary least squares for arbitrary formulas, with standard errors and aliased-term detection.

Each coefficient is a column of a dense design matrix. For high-cardinality factors (thousands of
levels or more), see `effects`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answermill.functions.expressions import total
from answermill.models.distributions import two_sided_p_value
from answermill.models.formula import COPIES, RESPONSE, Formula, ModelFrame, Variable
from answermill.models.least_squares import INTERCEPT
from answermill.models.tall_qr import LeastSquaresSolution, solve, compute_r_factor
from answermill.runtime import (
    collect_bounded,
    map_concurrently,
    register_pickle_by_value,
    create_small_df,
)
from answermill.sources.scratch import ScratchFolder, observe_metrics

# Per-row cost and task result size grow quadratically with the number of coefficients.
MAX_COEFFICIENTS = 2_000

COEFFICIENT_SCHEMA = """
    term string, aliased boolean, estimate double, std_error double, t_value double,
    p_value double"""
STATISTICS_SCHEMA = """
    n_obs bigint, df_residual bigint, null_deviance double, residual_deviance double,
    dispersion double, aic double"""

_TOO_MANY_COEFFICIENTS_MESSAGE = (
    "coefficients; `effects.fit_effects` takes factors of any size"
)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. `names` lists the coefficients in design matrix order."""

    spark: SparkSession
    names: list[str]
    solution: LeastSquaresSolution
    n_obs: int
    null_deviance: float

    @property
    def df_residual(self) -> int:
        """Residual degrees of freedom: observations minus non-aliased coefficients."""
        return self.n_obs - int((~self.solution.is_aliased).sum())

    @property
    def dispersion(self) -> float | None:
        """The estimated error variance, or None if there are no residual degrees of freedom."""
        return (
            self.solution.residual_squares / self.df_residual
            if self.df_residual
            else None
        )

    def coefficients(self) -> DataFrame:
        """Return one `COEFFICIENT_SCHEMA` row per term, with nulls for non-estimable values."""
        rows = [self._coefficient(idx) for idx in range(len(self.names)) if self.n_obs]
        return create_small_df(self.spark, rows, COEFFICIENT_SCHEMA)

    def fit_statistics(self) -> DataFrame:
        """Return a single `STATISTICS_SCHEMA` row. AIC is null for a perfect fit."""
        n_obs = self.n_obs
        deviance = self.solution.residual_squares
        aic = None
        if self.dispersion:
            n_parameters = n_obs - self.df_residual + 1
            aic = (
                n_obs * (math.log(2 * math.pi * deviance / n_obs) + 1)
                + 2 * n_parameters
            )
        row = (
            n_obs,
            self.df_residual,
            self.null_deviance,
            deviance,
            self.dispersion,
            aic,
        )
        return create_small_df(self.spark, [row], STATISTICS_SCHEMA)

    def _coefficient(self, idx: int) -> tuple:
        name = self.names[idx]
        estimate = float(self.solution.estimates[idx])
        if self.solution.is_aliased[idx]:
            return name, True, None, None, None, None
        if not self.dispersion:
            return name, False, estimate, self.dispersion, None, None
        std_error = math.sqrt(self.dispersion * self.solution.variances[idx])
        t_value = estimate / std_error
        return (
            name,
            False,
            estimate,
            std_error,
            t_value,
            two_sided_p_value(t_value, self.df_residual),
        )


def fit_formula(
    df: DataFrame, formula: Formula | str, copies: str = "1"
) -> LinearModel:
    """Fit a formula with an intercept to the rows of its `ModelFrame`, scanning the input once.

    Factors are dummy-coded (e.g. `sex=2`) from the levels in those rows, with the lowest level as
    the reference. Interactions expand to all products of their variables' columns, with the first
    variable varying fastest. A column that is all zeros or a linear combination of earlier columns
    is reported as aliased and excluded from the fit. With no valid rows there are no coefficients.
    """
    frame = ModelFrame(df, formula, copies)
    with ScratchFolder(df.sparkSession, "model") as scratch:
        model_input_df, metrics = observe_metrics(frame.rows, n_obs=total(COPIES))
        model_input_df = scratch.store(model_input_df)

        def collect_non_reference_levels(factor: Variable) -> list[str]:
            levels_df = (
                model_input_df.select(factor.column)
                .distinct()
                .selectExpr("*", frame.level_sql(factor))
            )
            level_rows = collect_bounded(
                levels_df, _TOO_MANY_COEFFICIENTS_MESSAGE, MAX_COEFFICIENTS
            )
            return [label for _, label in sorted(level_rows)[1:]]

        levels = map_concurrently(
            df.sparkSession, collect_non_reference_levels, frame.factors
        )
        design = _DesignMatrixSpec(
            [[(v.name, v.column, levels.get(v)) for v in t] for t in frame.terms]
        )
        label_cols = {
            factor.column: F.expr(frame.level_sql(factor)) for factor in frame.factors
        }
        names = design.names()
        r_factor = compute_r_factor(
            model_input_df.withColumns(label_cols), design.matrix, len(names) + 1
        )
    null_deviance = float(np.square(r_factor[1:, -1]).sum())
    return LinearModel(
        df.sparkSession, names, solve(r_factor), metrics.get["n_obs"], null_deviance
    )


@dataclass(frozen=True)
class _DesignMatrixSpec:
    """Design matrix layout: (name, column, non-reference levels or None) per variable per term."""

    terms: list[list[tuple[str, str, list[str] | None]]]

    def names(self) -> list[str]:
        names = [INTERCEPT]
        for term in self.terms:
            labels = [
                [name] if levels is None else [f"{name}={x}" for x in levels]
                for name, _, levels in term
            ]
            if len(names) + math.prod(map(len, labels)) > MAX_COEFFICIENTS:
                raise ValueError(
                    f"more than {MAX_COEFFICIENTS:,} {_TOO_MANY_COEFFICIENTS_MESSAGE}"
                )
            names += [
                ":".join(reversed(combination))
                for combination in product(*reversed(labels))
            ]
        return names

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Build the design matrix with the response appended, scaled by sqrt(frequency weight)."""
        sqrt_weights = np.sqrt(batch[COPIES].to_numpy())[:, None]
        blocks = [sqrt_weights]
        for term in self.terms:
            block = sqrt_weights
            for _, column, levels in term:
                if levels is None:
                    encoded = batch[column].to_numpy()[:, None]
                else:
                    level_indices = pc.index_in(
                        batch[column], pa.array(levels, pa.string())
                    ).fill_null(-1)
                    encoded = level_indices.to_numpy()[:, None] == np.arange(
                        len(levels)
                    )
                block = (encoded[:, :, None] * block[:, None, :]).reshape(
                    len(batch), -1
                )
            blocks.append(block)
        return np.hstack([*blocks, sqrt_weights * batch[RESPONSE].to_numpy()[:, None]])


register_pickle_by_value(__name__)
