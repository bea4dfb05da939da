"""Least squares with multiple high-cardinality fixed effects, whose levels are never collected.

Each level of a term that contains a factor has an *effect*, and is a node in a sparse system. By
the Frisch-Waugh-Lovell theorem, the fit can be done in three stages:

1. Regress the response and every purely numeric term on the effects alone. The levels of a term
   share no rows, so one term is eliminated exactly; the others are solved by conjugate gradients.
2. Regress the residualised response on the residualised numeric terms to get the slopes.
3. Combine the effects from stage 1 using those slopes.

Stage 1 works on aggregates per pair of co-occurring levels (edges), never on the input rows. The
edges are partitioned and sorted once, and each iteration joins the levels' vectors to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from answermill.functions.expressions import string_array_literal, total
from answermill.functions.text import array_sql
from answermill.models.conjugate_gradients import solve_systems, vector_sql
from answermill.models.formula import (
    COPIES,
    RESPONSE,
    Formula,
    ModelFrame,
    Term,
    term_name,
)
from answermill.models.tall_qr import solve, compute_r_factor
from answermill.operators import skew
from answermill.operators.reshape import union_all
from answermill.runtime import create_small_df
from answermill.sources.scratch import ScratchFolder, observe_metrics

# Convergence tolerance for the residual of the normal equations, relative to each variable's norm.
TOLERANCE = 1e-11
MAX_STEPS = 1_000

EDGES_PER_TASK = 1_000_000

# Overhead in bytes per broadcast row, excluding its key and numeric values.
_ROW_OVERHEAD = 64


@dataclass(frozen=True)
class EffectsFit:
    """The result of a fixed-effects fit.

    `slopes` has columns (term, aliased, estimate), and `effects` has (term, level, n_obs, estimate).
    `level` is an array with the formatted code of each factor in the term.
    """

    slopes: DataFrame
    effects: DataFrame
    n_obs: int
    residual_deviance: float
    has_unique_slopes: bool


def fit_effects(
    df: DataFrame, formula: Formula | str, copies: str = "1", max_steps: int = MAX_STEPS
) -> EffectsFit:
    """Fit a formula to the rows of its `ModelFrame`, with one effect per level and no intercept.

    A term such as `factor(a):factor(b)` has one level per observed pair, and `x:factor(a)` has one
    slope per level. No reference level is dropped, so the solution is not unique. The one returned
    minimises the sum of squares, over the rows, of the effects of all terms but the last. With plain
    factors, each of those terms then averages 0 within every connected component of rows linked by
    shared levels.

    A numeric term that is collinear with the effects and earlier terms is marked as aliased and
    excluded from the fit. Raises `ConvergenceError` if the effects do not converge in `max_steps`.
    """
    spark = df.sparkSession
    frame = ModelFrame(df, formula, copies)
    factor_terms = [
        term for term in frame.terms if any(variable.is_factor for variable in term)
    ]
    numeric_terms = [term for term in frame.terms if term not in factor_terms]
    if not factor_terms:
        raise ValueError("the formula has no factor; see `linear_model.fit_formula`")
    width = len(numeric_terms) + 1
    node_exprs, level_sql = _nodes_sql(frame, factor_terms)
    columns = [
        *(f"{node} AS node_{n}" for n, node in enumerate(node_exprs)),
        *(f"{_product_sql(term)} AS value_{n}" for n, term in enumerate(factor_terms)),
        *(
            f"{sql} AS x_{i}"
            for i, sql in enumerate([*map(_product_sql, numeric_terms), RESPONSE])
        ),
    ]
    with ScratchFolder(spark, "effects") as scratch, ExitStack() as cleanup:
        design_df, metrics = observe_metrics(
            frame.rows.selectExpr(COPIES, *columns),
            n_obs=total(COPIES),
            squares=F.expr(
                vector_sql("zeroifnull(sum(copies * power(x_{i}, 2)))", width)
            ),
        )
        design_df, squared_norms = scratch.store(design_df), np.array(
            metrics.get["squares"]
        )
        system = _NormalEquations(design_df, len(factor_terms), width, scratch, cleanup)
        levels_df = ScratchFolder(spark, "levels").store(
            system.solve(squared_norms, max_steps)
        )
        solution = solve(
            _residual_r_factor(design_df, levels_df, system.largest_first, width),
            np.sqrt(squared_norms),
        )

    levels_df = levels_df.withColumn("level", F.expr(level_sql))
    slopes = np.nan_to_num(solution.estimates).tolist()
    variable_effects = F.col("solution")
    estimate = variable_effects[width - 1] - sum(
        variable_effects[i] * x for i, x in enumerate(slopes)
    )
    term = string_array_literal(map(term_name, factor_terms))[F.col("term")]
    is_aliased = solution.is_aliased.tolist()
    slope_rows = zip(
        map(term_name, numeric_terms), is_aliased, np.where(is_aliased, None, slopes)
    )
    return EffectsFit(
        slopes=create_small_df(
            spark, slope_rows, "term string, aliased boolean, estimate double"
        ),
        effects=levels_df.select(
            term.alias("term"), "level", "n_obs", estimate.alias("estimate")
        ),
        n_obs=metrics.get["n_obs"],
        residual_deviance=solution.residual_squares,
        has_unique_slopes=not any(is_aliased),
    )


class _NormalEquations:
    """The effects' cross-products: a `diagonal` per level and a `weight` per co-occurring pair.

    The last term is eliminated, or the larger one if there are exactly two. Edges are persisted on
    the executors' disks until `cleanup` exits, and lost partitions are recomputed from the stored rows.
    """

    def __init__(
        self,
        df: DataFrame,
        n_terms: int,
        width: int,
        scratch: ScratchFolder,
        cleanup: ExitStack,
    ):
        self._rows = df
        self._width = width
        self._scratch = scratch
        self._cleanup = cleanup
        level_dfs, n_bytes = zip(*map(self._store_levels, range(n_terms)))
        self.largest_first = sorted(range(n_terms), key=lambda term: -n_bytes[term])
        self._keeps_last = n_terms == 2 and n_bytes[0] > n_bytes[1]
        *retained, eliminated = (1, 0) if self._keeps_last else range(n_terms)
        self._eliminated = level_dfs[eliminated].hint("merge")
        self._kept = self._outward = self._inward = self._between = None
        if retained:
            self._kept = union_all(level_dfs[term] for term in retained)
            self._outward = self._place_links(
                level_dfs[eliminated], [(eliminated, t) for t in retained]
            )
        if sum(n_bytes[term] for term in retained) > skew.MAX_BROADCAST_BYTES:
            self._inward = self._place_links(
                self._kept, [(term, eliminated) for term in retained]
            )
        if len(retained) > 1:
            self._between = self._place_links(
                self._kept, list(permutations(retained, 2))
            )

    def solve(self, squared_norms: np.ndarray, max_steps: int) -> DataFrame:
        """Return each level's effect on each variable as (term, node, n_obs, solution)."""
        if self._kept is None:
            term_dfs = [
                self._eliminated.withColumn(
                    "vector", self._vector("sums[{i}] / diagonal")
                )
            ]
        else:
            retained_df = self._solve_kept(TOLERANCE**2 * squared_norms, max_steps)
            term_dfs = [retained_df, self._eliminate(retained_df)]
        return union_all(
            df.selectExpr("term", "node", "n_obs", "vector AS solution")
            for df in term_dfs
        )

    def _solve_kept(self, tolerances: np.ndarray, max_steps: int) -> DataFrame:
        # Conjugate gradients converge to the solution nearest the initial guess. Initialising the last
        # of two terms with its standalone fit makes that the solution that minimises the first term.
        initial_guess = "sums[{i}] / diagonal" if self._keeps_last else "0D"
        retained_df = self._kept.withColumn("vector", self._vector(initial_guess))
        explained_df = self._add_up(
            _join_edge_vectors(self._outward, self._eliminate(retained_df))
        )
        residual = self._vector("sums[{i}] - diagonal * vector[{i}] - product[{i}]")
        nodes_df = retained_df.join(explained_df, "node").withColumn(
            "residual", residual
        )
        nodes_df = self._scratch.store(
            nodes_df.select("node", "diagonal", "n_parts", "residual")
        )
        solved_df = retained_df.join(
            solve_systems(nodes_df, self._multiply, tolerances, max_steps), "node"
        )
        return solved_df.withColumn(
            "vector", self._vector("vector[{i}] + solution[{i}]")
        )

    def _eliminate(self, vectors_df: DataFrame) -> DataFrame:
        """Back-substitute the retained levels' vectors to get each eliminated level's best-fit `vector`."""
        best_fit = self._vector("(sums[{i}] - product[{i}]) / diagonal")
        return self._send_inward(vectors_df).withColumn("vector", best_fit)

    def _multiply(self, vectors_df: DataFrame) -> DataFrame:
        """Multiply the vectors by the Schur complement that results from eliminating one term."""
        correction = self._vector("-product[{i}] / diagonal")
        eliminated_df = self._send_inward(vectors_df).withColumn("vector", correction)
        diagonal_df = vectors_df.selectExpr(
            "node AS target", "diagonal AS weight", "vector"
        )
        contributions_df = diagonal_df.union(
            _join_edge_vectors(self._outward, eliminated_df)
        )
        if self._between is not None:
            contributions_df = contributions_df.union(
                _join_edge_vectors(self._between, vectors_df)
            )
        return self._add_up(contributions_df)

    def _send_inward(self, vectors_df: DataFrame) -> DataFrame:
        """Return the eliminated levels with the `product` of their edges and the retained levels' vectors.

        If their measured size is small enough, the vectors are broadcast and joined to the reversed
        outward edges.
        """
        if self._inward is None:
            edges_df = self._outward.selectExpr(
                "target AS node", "node AS target", "weight"
            )
            contributions_df = edges_df.join(
                F.broadcast(vectors_df.select("node", "vector")), "node"
            ).drop("node")
        else:
            contributions_df = _join_edge_vectors(self._inward, vectors_df)
        return self._eliminated.join(self._add_up(contributions_df), "node")

    def _store_levels(self, term: int) -> tuple[DataFrame, int]:
        """Store a term's per-level aggregates and return them with the estimated broadcast size in bytes."""
        value_col = f"value_{term}"
        levels_df = (
            self._rows.groupBy(F.col(f"node_{term}").alias("node")).agg(
                F.lit(term).alias("term"),
                F.expr("sum(copies) AS n_obs"),
                F.expr(f"sum(copies * {value_col} * {value_col}) AS diagonal"),
                self._vector(f"sum(copies * {value_col} * x_{{i}})").alias("sums"),
                F.expr(f"ceil(count(*) / {skew.MIN_SLICE_ROWS}) AS n_parts"),
            )
            # A level whose values are all 0 contributes nothing, so any diagonal leaves its effect at 0.
            .withColumn("diagonal", F.expr("if(diagonal > 0, diagonal, 1)"))
        )
        row_bytes = F.expr(
            f"octet_length(string(node)) + {_ROW_OVERHEAD + 8 * self._width}"
        )
        levels_df, metrics = observe_metrics(levels_df, n_bytes=total(row_bytes))
        return self._scratch.store(levels_df), metrics.get["n_bytes"]

    def _place_links(
        self, sources_df: DataFrame, term_pairs: Sequence[tuple[int, int]]
    ) -> DataFrame:
        """Build, partition and persist (node, part, target, weight) edges for (source, target) term pairs.

        Edges of levels with very many rows (hot keys) are salted by `part` to avoid skew in each iteration.
        """
        edges_df = union_all(
            self._rows.selectExpr(
                f"node_{a}", f"node_{b}", f"copies * value_{a} * value_{b}"
            )
            for a, b in term_pairs
        ).toDF("node", "target", "weight")
        edges_df = edges_df.groupBy("node", "target").agg(
            F.sum("weight").alias("weight")
        )
        hot_keys = skew.LookupTable(
            sources_df.where("n_parts > 1").select("node", "n_parts"), ["node"]
        )
        salt_sql = "pmod(xxhash64(target), coalesce(n_parts, 1)) AS part"
        max_edges = self._rows.count() * len(term_pairs)
        n_cores = edges_df.sparkSession.sparkContext.defaultParallelism
        min_partitions = min(n_cores, max_edges // skew.MIN_SLICE_ROWS + 1)
        partitioned_df = (
            hot_keys.join_to(edges_df)
            .selectExpr("node", salt_sql, "target", "weight")
            .repartition(
                max(math.ceil(max_edges / EDGES_PER_TASK), min_partitions),
                "node",
                "part",
            )
            .sortWithinPartitions("node", "part")
            .persist(StorageLevel.DISK_ONLY)
        )
        self._cleanup.callback(partitioned_df.unpersist)
        # Spark only uses a cached table's partitioning and sort order once it is materialised.
        partitioned_df.count()
        return partitioned_df

    def _add_up(self, contributions_df: DataFrame) -> DataFrame:
        product = self._vector("sum(weight * vector[{i}])").alias("product")
        return contributions_df.groupBy(F.col("target").alias("node")).agg(product)

    def _vector(self, template: str) -> Column:
        return F.expr(vector_sql(template, self._width))


def _join_edge_vectors(edges_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Return (target, weight, vector) per edge. Only the vector side of the join is shuffled and sorted."""
    salted_df = vectors_df.selectExpr(
        "node", "explode(sequence(0, n_parts - 1)) AS part", "vector"
    )
    return edges_df.join(salted_df.hint("merge"), ["node", "part"]).select(
        "target", "weight", "vector"
    )


def _residual_r_factor(
    df: DataFrame, levels_df: DataFrame, terms: Iterable[int], width: int
) -> np.ndarray:
    """Compute the R factor of the QR decomposition of the variables after partialling out the effects."""
    for term in terms:
        effects_df = levels_df.where(f"term = {term}").selectExpr(
            f"node AS node_{term}", "solution"
        )
        residuals = {
            f"x_{i}": F.expr(f"x_{i} - value_{term} * solution[{i}]")
            for i in range(width)
        }
        df = (
            skew.LookupTable(effects_df, [f"node_{term}"])
            .join_to(df)
            .withColumns(residuals)
        )
        df = df.drop(f"node_{term}", f"value_{term}", "solution")

    def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([column.to_numpy() for column in batch.columns])

    weighted_df = df.selectExpr(
        *(f"sqrt(copies) * x_{i} AS x_{i}" for i in range(width))
    )
    return compute_r_factor(weighted_df, to_matrix, width)


def _nodes_sql(frame: ModelFrame, terms: Sequence[Term]) -> tuple[list[str], str]:
    """Build SQL for a row's node key in each term, and SQL that decodes a `node` into its `level`.

    A node key encodes its term and level as JSON. With at most two terms, keys from different terms
    never share a column, so if each term has a single integer factor, the integers are used as keys
    directly, which is much faster.
    """
    factors = [[variable for variable in term if variable.is_factor] for term in terms]
    fields = [
        frame.rows.schema[variable.column]
        for term_factors in factors
        for variable in term_factors
    ]
    are_integers = all(isinstance(field.dataType, IntegralType) for field in fields)
    if are_integers and len(fields) == len(terms) <= 2:
        return [f"bigint({field.name})" for field in fields], "array(string(node))"
    keys = (
        array_sql([f"'{n}'", *map(frame.level_sql, term_factors)])
        for n, term_factors in enumerate(factors)
    )
    level_sql = "slice(from_json(node, 'array<string>'), 2, length(node))"
    return [f"to_json({key})" for key in keys], level_sql


def _product_sql(term: Term) -> str:
    return (
        " * ".join(variable.column for variable in term if not variable.is_factor)
        or "1D"
    )
