"""Distributed, matrix-free conjugate gradient solver for A x = b, where x can be arbitrarily large.

Uses the Chronopoulos and Gear (1989) variant with a diagonal preconditioner. It computes all of an
iteration's inner products together, so each iteration is one Spark job and only those few sums are
collected to the driver. State is checkpointed after every iteration, so losing an executor costs at
most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.functions.expressions import nested_literal
from answermill.functions.text import array_sql
from answermill.models.least_squares import ConvergenceError
from answermill.sources.scratch import IterationCheckpoint


def vector_sql(template: str, width: int) -> str:
    """Build SQL for an array of `width` elements, substituting each index for `{i}` in `template`."""
    return array_sql(template.format(i=index) for index in range(width))


def solve_systems(
    nodes_df: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerances: np.ndarray,
    max_iterations: int,
) -> DataFrame:
    """Solve for several right-hand sides at once, one per tolerance, and return (node, solution).

    `nodes_df` has a `node`, a positive `diagonal` and the right-hand sides as an array `residual`.
    `matvec` takes those rows with a `vector` column added, and returns each node's `product` with A.
    A must be positive semidefinite and the systems consistent. If A is singular, the result is the
    minimum-norm solution, which minimises the sum of `diagonal * solution^2`.

    A system has converged once the sum of `residual^2 / diagonal` is at most its tolerance.
    Raises `ConvergenceError` if that takes more than `max_iterations`.
    """
    width = len(tolerances)

    def vector_expr(template: str) -> Column:
        return F.expr(vector_sql(template, width))

    def add_scaled(base_col: str, factors: np.ndarray, step_col: str) -> Column:
        # An array literal is not inlined by codegen, so all iterations reuse the same generated code.
        scaled = F.zip_with(
            step_col,
            nested_literal(factors.tolist(), "array<double>"),
            lambda x, y: x * y,
        )
        return F.zip_with(base_col, scaled, lambda x, y: x + y)

    def precondition_and_multiply(df: DataFrame) -> DataFrame:
        df = df.withColumn("vector", vector_expr("residual[{i}] / diagonal")).drop(
            "product"
        )
        return df.join(matvec(df), "node")

    zeros = dict.fromkeys(["solution", "direction", "effect"], vector_expr("0D"))
    inner_products = F.array(
        vector_expr("zeroifnull(sum(vector[{i}] * residual[{i}]))"),
        vector_expr("zeroifnull(sum(vector[{i}] * product[{i}]))"),
    )
    state = IterationCheckpoint(
        precondition_and_multiply(nodes_df.withColumns(zeros)), inner_products
    )
    error = np.full(width, np.inf)
    curvature = np.zeros(width)
    for iteration in range(max_iterations + 1):
        prev_error, (error, quadratic_form) = error, np.array(state.progress)
        is_unconverged = ~(error <= tolerances)
        if not is_unconverged.any():
            return state.rows.select("node", "solution")
        beta = np.divide(error, prev_error, np.zeros(width), where=is_unconverged)
        curvature = quadratic_form - beta**2 * curvature
        if iteration == max_iterations or not (curvature[is_unconverged] > 0).all():
            break
        alpha = np.divide(error, curvature, np.zeros(width), where=is_unconverged)
        direction_cols = {
            "direction": add_scaled("vector", beta, "direction"),
            "effect": add_scaled("product", beta, "effect"),
        }
        solution_cols = {
            "solution": add_scaled("solution", alpha, "direction"),
            "residual": add_scaled("residual", -alpha, "effect"),
        }
        state.advance(
            precondition_and_multiply(
                state.rows.withColumns(direction_cols).withColumns(solution_cols)
            )
        )
    raise ConvergenceError(
        f"conjugate gradients had not settled after {iteration} steps"
    )
