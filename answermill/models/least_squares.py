"""Single-pass linear regression on numeric predictors and one categorical factor.

Spark aggregates the cross-products of the predictors and the response per factor level. Centring
within each level absorbs the factor's dummy variables, leaving one normal equation per predictor.
Level effects are derived from the solution and stay distributed, so the factor can have any
cardinality and one aggregation can fit separate models for thousands of groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from answermill.functions.codes import code_text_sql
from answermill.functions.expressions import nested_literal
from answermill.functions.text import array_sql
from answermill.operators.skew import LookupTable
from answermill.runtime import collect_bounded, register_pickle_by_value
from answermill.sources.scratch import checkpoint

# A system is singular if its smallest eigenvalue, with columns scaled to unit norm, is below this.
SINGULARITY_TOLERANCE = 1e-12

INTERCEPT = "intercept"
MODEL_SCHEMA = "term string, input_column string, level double, estimate double"

# The `base_*` fields describe the reference (lowest) level. `inverse` is the inverse of the
# predictors' within-level scatter matrix.
_SOLUTION_SCHEMA = """
    n_obs bigint, n_terms bigint, null_deviance double, residual_deviance double,
    base_level double, base_weight double, base_means array<double>,
    slopes array<double>, inverse array<array<double>>"""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""


@dataclass(frozen=True)
class Response:
    """SQL for the response statistics of a row, whose observations all share its predictors."""

    count: str
    total: str
    squares: str
    weight: str = "1D"

    @classmethod
    def single(cls, column: str, frequency: str = "1") -> Response:
        """Build a response in which each row represents `frequency` identical observations."""
        return cls(
            frequency, f"{frequency} * {column}", f"{frequency} * {column} * {column}"
        )


@dataclass(frozen=True)
class Design:
    """Mapping from model terms to input columns. The factor column holds numeric codes."""

    predictors: dict[str, str]
    factor_term: str
    factor: str

    @property
    def size(self) -> int:
        """The dimension of the cross-product matrix: constant, predictors and response."""
        return len(self.predictors) + 2

    @property
    def sums(self) -> list[str]:
        """The names of the columns generated by `products`."""
        return ["n_obs", *product_column_names(self.size)]

    def products(self, response: Response) -> list[str]:
        """Return SQL expressions for a row's contribution to each column in `sums`."""
        values = ["1D", *self.predictors.values(), "1D"]
        powers = [response.count, response.total, response.squares]
        response_idx = self.size - 1
        return [f"bigint({response.count}) AS n_obs"] + [
            f"{response.weight} * {values[i]} * {values[j]} * {powers[(i, j).count(response_idx)]} "
            f"AS {product_column_name(i, j)}"
            for i, j in combinations_with_replacement(range(self.size), 2)
        ]

    def add_up(self, products_df: DataFrame, *keys: str) -> DataFrame:
        """Sum row-level or partially aggregated cross-products by key."""
        return products_df.groupBy(*keys).agg(
            *(F.expr(f"sum({s}) AS {s}") for s in self.sums)
        )

    def moments(
        self, df: DataFrame, response: Response, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Sum cross-products per group and factor level. Model columns must not contain nulls."""
        products_df = df.selectExpr(*group_cols, self.factor, *self.products(response))
        return self.add_up(products_df.where("n_obs > 0"), *group_cols, self.factor)


@dataclass(frozen=True)
class LinearFit:
    """A full-rank fit. `levels` holds per-level moments and the shared solution in column `fit`."""

    design: Design
    levels: DataFrame
    n_obs: int
    n_terms: int
    null_deviance: float
    residual_deviance: float

    @property
    def df_residual(self) -> int:
        """Residual degrees of freedom: observations minus coefficients."""
        return self.n_obs - self.n_terms

    def terms(self) -> DataFrame:
        """Return the intercept, predictor and non-reference level terms. See `_estimate_terms`."""
        return _estimate_terms(self.design, self.levels).where("NOT is_base")

    def model_table(self) -> DataFrame:
        """Return all terms, including the reference level, in `MODEL_SCHEMA` for `predict`."""
        return _estimate_terms(self.design, self.levels).select(
            *StructType.fromDDL(MODEL_SCHEMA).names
        )


def fit(design: Design, moments_df: DataFrame) -> LinearFit | None:
    """Fit one model from per-level moments. Return None if there is no unique solution."""
    moments_df = checkpoint(moments_df)
    solution = _solve_normal_equations(
        _absorb_factor_levels(design, moments_df).first().asDict(recursive=True)
    )
    if solution is None:
        return None
    stats = (
        solution[name]
        for name in ("n_obs", "n_terms", "null_deviance", "residual_deviance")
    )
    return LinearFit(
        design,
        moments_df.withColumn("fit", nested_literal(solution, _SOLUTION_SCHEMA)),
        *stats,
    )


def fit_groups(
    design: Design, moments_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Fit one model per group on the executors and return (term, n_obs, estimate, std_error).

    Groups with no unique solution or no residual degrees of freedom are omitted.
    """
    solution_type = StructType.fromDDL(_SOLUTION_SCHEMA)
    arrow_type = to_arrow_type(solution_type)

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solutions = pa.array(
                [_solve_normal_equations(system) for system in batch.to_pylist()],
                arrow_type,
            )
            yield batch.select(list(group_cols)).append_column("fit", solutions)

    moments_df = checkpoint(moments_df)
    schema = StructType(
        [*moments_df.select(*group_cols).schema, StructField("fit", solution_type)]
    )
    solutions_df = _absorb_factor_levels(design, moments_df, group_cols).mapInArrow(
        solve_batches, schema
    )
    levels_df = moments_df.join(
        solutions_df.where("fit.n_obs > fit.n_terms"), list(group_cols)
    )
    terms_df = _estimate_terms(design, levels_df, group_cols).where("NOT is_base")
    return terms_df.select(*group_cols, "term", "n_obs", "estimate", "std_error")


def predict(
    df: DataFrame, model_df: DataFrame, factor_col: str, output_col: str
) -> DataFrame:
    """Add predictions from a `model_table`. They are null for unseen levels or an empty model."""
    prediction = F.col(output_col)
    for term in collect_bounded(model_df.where("level IS NULL"), "predictors"):
        prediction += term.estimate * (
            F.col(term.input_column) if term.input_column else 1
        )
    effects_df = (
        model_df.where("level IS NOT NULL")
        .select("level", "estimate")
        .toDF(factor_col, output_col)
    )
    return (
        LookupTable(effects_df, [factor_col])
        .join_to(df)
        .select(*df.columns, prediction.alias(output_col))
    )


def product_column_name(i: int, j: int) -> str:
    """Return the name of the cross-product column for the variables at indices `i` and `j`."""
    return f"m_{min(i, j)}_{max(i, j)}"


def product_column_names(size: int) -> list[str]:
    """Return the names of all cross-product columns for `size` variables."""
    return [
        product_column_name(i, j)
        for i, j in combinations_with_replacement(range(size), 2)
    ]


def mean_sql(i: int) -> str:
    """Return SQL for the mean of the variable at index `i`, computed from a level's moments."""
    return f"({product_column_name(0, i)} / {product_column_name(0, 0)})"


def dot_sql(left: str, right: str) -> str:
    """Return SQL for the dot product of two arrays."""
    products = f"zip_with({left}, {right}, (a, b) -> a * b)"
    return f"aggregate({products}, 0D, (total, product) -> total + product)"


def invert_gram_matrix(
    matrix: np.ndarray, sum_squares: np.ndarray | None = None
) -> np.ndarray | None:
    """Invert a Gram matrix, or return None if its columns are linearly dependent.

    If the columns were centred, `sum_squares` must hold their uncentred sums of squares.
    """
    norms = np.sqrt(np.diag(matrix) if sum_squares is None else sum_squares)
    if not (np.isfinite(matrix).all() and norms.all()):
        return None
    scale = np.outer(norms, norms)
    if np.linalg.eigvalsh(matrix / scale)[0] < SINGULARITY_TOLERANCE:
        return None
    return np.linalg.inv(matrix / scale) / scale


def _absorb_factor_levels(
    design: Design, moments_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's within-level scatter matrix, totals and reference-level statistics."""
    var_indices = range(1, design.size)
    scatter = array_sql(
        array_sql(
            f"sum({product_column_name(i, j)} - m_0_{i} * {mean_sql(j)})"
            for j in var_indices
        )
        for i in var_indices
    )
    aggregates = {
        "n_obs": "sum(n_obs)",
        "n_terms": f"count(*) + {len(design.predictors)}",
        "scatter": scatter,
        "squares": array_sql(f"sum({product_column_name(i, i)})" for i in var_indices),
        "explained_by_mean": f"power(sum(m_0_{var_indices[-1]}), 2) / sum(m_0_0)",
        "base_level": f"double(min({design.factor}))",
        "base_weight": f"min_by(m_0_0, {design.factor})",
        "base_means": array_sql(
            f"min_by({mean_sql(i)}, {design.factor})" for i in var_indices
        ),
    }
    return moments_df.groupBy(*group_cols).agg(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )


def _solve_normal_equations(system: dict) -> dict | None:
    if not system["n_obs"]:
        return None
    scatter = np.array(system["scatter"])
    sum_squares = np.array(system["squares"])
    inverse = invert_gram_matrix(scatter[:-1, :-1], sum_squares[:-1])
    if inverse is None:
        return None
    slopes = inverse @ scatter[:-1, -1]
    return system | {
        "slopes": slopes.tolist(),
        "inverse": inverse.tolist(),
        "null_deviance": max(float(sum_squares[-1] - system["explained_by_mean"]), 0.0),
        "residual_deviance": max(
            float(scatter[-1, -1] - slopes @ scatter[:-1, -1]), 0.0
        ),
    }


def _estimate_terms(
    design: Design, levels_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per term with its `estimate` and classical `std_error`.

    Each estimate is the sum of three independent components: `own` times the level's mean response,
    `base` times the reference level's mean response, and the dot product of `loadings` and slopes.
    """
    n_slopes = len(design.predictors)
    slope_indices = range(n_slopes)
    level = f"double({design.factor})"

    def term_sql(
        name: str, column: str, level: str, own: int, base: int, loadings: list[str]
    ) -> str:
        return f"""struct({name} AS term, string({column}) AS input_column,
            double({level}) AS level, {own} AS own, {base} AS base,
            {array_sql(loadings)} AS loadings)"""

    mean_diffs = [f"fit.base_means[{i}] - {mean_sql(i + 1)}" for i in slope_indices]
    name = f"'{design.factor_term}_' || {code_text_sql(level)}"
    level_term = term_sql(name, f"'{design.factor}'", level, 1, -1, mean_diffs)
    shared_terms = [
        term_sql(
            f"'{INTERCEPT}'",
            "NULL",
            "NULL",
            0,
            1,
            [f"-fit.base_means[{i}]" for i in slope_indices],
        )
    ]
    for idx, (name, column) in enumerate(design.predictors.items()):
        unit_vector = [f"{int(i == idx)}D" for i in slope_indices]
        shared_terms.append(
            term_sql(f"'{name}'", f"'{column}'", "NULL", 0, 0, unit_vector)
        )
    base_level_terms = array_sql([*shared_terms, level_term])
    inline_terms = (
        f"inline(if({level} = fit.base_level, {base_level_terms}, array({level_term})))"
    )

    mean_component = (
        f"own * {mean_sql(n_slopes + 1)} + base * fit.base_means[{n_slopes}]"
    )
    quadratic_form = dot_sql(
        "loadings", f"transform(fit.inverse, line -> {dot_sql('line', 'loadings')})"
    )
    dispersion = "try_divide(fit.residual_deviance, fit.n_obs - fit.n_terms)"
    return levels_df.selectExpr("*", inline_terms).selectExpr(
        *group_cols,
        *("term", "input_column", "level", "fit.n_obs", "base", "loadings"),
        "level <=> fit.base_level AS is_base",
        f"{mean_component} + {dot_sql('loadings', 'fit.slopes')} AS estimate",
        f"sqrt({dispersion} * (own / m_0_0 + abs(base) / fit.base_weight + {quadratic_form})) AS std_error",
    )


register_pickle_by_value(__name__)
