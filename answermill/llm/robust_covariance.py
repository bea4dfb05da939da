"""Minimum covariance determinant (MCD) estimation for many groups at once, in Spark SQL.

The estimate is the mean and covariance of the fixed-size subset of a group's points whose
covariance has the smallest determinant. It is fitted with the concentration steps (C-steps) of
Rousseeuw and Van Driessen (1999), initialized from the points nearest the median. Each step is one
aggregation over all points; matrices are inverted with array expressions.

Points may have zero variance in some direction, but their precision is limited by sampling error.
During inversion, each pivot is therefore clamped to at least the group's typical squared error.
A covariance whose pivots all exceed that floor is unaffected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answermill.llm.chi_square import chi_square_cdf, chi_square_quantile
from answermill.operators.skew import LookupTable
from answermill.sources.scratch import observe_metrics

# Rank points by log-scale distance buckets (shells) about 1% wide to avoid sorting whole groups.
SHELLS_PER_DOUBLING = 64

# Convergence threshold: iterate while any group's log determinant decreases by more than this.
MIN_GAIN = 0.01

ESTIMATE_COLUMNS = ("n_points", "centre", "scatter", "floors", "precision")

# The interquartile range of a standard normal variable.
_NORMAL_IQR = 1.349


def fit_robust_estimates(
    points_df: DataFrame, n_dims: int, support: float
) -> LookupTable:
    """Fit (group, point, errors) rows and return a lookup of `ESTIMATE_COLUMNS` keyed by group.

    `support` is the fraction of points used for each estimate. `errors` holds the positive standard
    errors of a point's `n_dims` coordinates, and `floors` their geometric means within the group.
    The floors bound the determinant from below, which guarantees termination.
    """
    quartile_exprs = (
        f"percentile(round(point[{i}], 3), array(0.25, 0.5, 0.75))"
        for i in range(n_dims)
    )
    initial_df = points_df.groupBy("group").agg(
        F.expr(_array_sql(quartile_exprs)).alias("q"),
        F.expr(_array_sql(f"exp(avg(ln(errors[{i}])))" for i in range(n_dims))).alias(
            "floors"
        ),
    )
    precision_template = (
        "power(greatest((q[{0}][2] - q[{0}][0]) / {1}D, floors[{0}]), -2)"
    )
    initial_df = initial_df.selectExpr(
        "group",
        "floors",
        "transform(q, own -> own[1]) AS centre",
        _matrix(
            n_dims,
            lambda i, j: precision_template.format(i, _NORMAL_IQR) if i == j else "0D",
        )
        + " precision",
        "double('inf') AS least_log_det",
    )
    estimates = LookupTable(initial_df, ["group"])
    while True:
        moments_df = _compute_trimmed_moments(
            estimates.join_to(points_df), n_dims, support
        )
        updated_df, observation = observe_metrics(
            _estimates_from_moments(moments_df, n_dims, support), gain=F.max("gain")
        )
        estimates = LookupTable(updated_df, ["group"])
        if (observation.get["gain"] or 0) <= MIN_GAIN:
            return estimates


def shrink_estimates(
    estimates: LookupTable, parent_key: Column, n_dims: int, prior_points: float
) -> LookupTable:
    """Shrink each group's estimate towards its parent group's, more strongly for smaller groups.

    The result has the mean and covariance of the mixture, in which a group of `prior_points` points
    has half the weight. The weight depends on the squared group size, because an estimate from very
    few points is not robust. A group that is its own parent is unchanged.
    """
    priors_df = estimates.rows.select("group", F.struct(*ESTIMATE_COLUMNS)).toDF(
        "parent", "prior"
    )
    weight_sql = (
        f"power(n_points, 2) / (power(n_points, 2) + {float(prior_points) ** 2!r}D)"
    )

    def weighted_mean_sql(element: str) -> str:
        return f"(weight * {element} + (1 - weight) * prior.{element})"

    def covariance_sql(i: int, j: int) -> str:
        delta_product = " * ".join(f"(centre[{k}] - prior.centre[{k}])" for k in (i, j))
        return f"{weighted_mean_sql(f'scatter[{i * n_dims + j}]')} + weight * (1 - weight) * {delta_product}"

    mixtures_df = (
        LookupTable(priors_df, ["parent"])
        .join_to(
            estimates.rows.withColumns(
                {"parent": parent_key, "weight": F.expr(weight_sql)}
            )
        )
        .selectExpr(
            "group",
            "n_points",
            f"{_array_sql(weighted_mean_sql(f'centre[{i}]') for i in range(n_dims))} AS centre",
            f"{_matrix(n_dims, covariance_sql)} AS scatter",
            f"{_array_sql(weighted_mean_sql(f'floors[{i}]') for i in range(n_dims))} AS floors",
        )
    )
    return LookupTable(
        mixtures_df.selectExpr("*", f"{_inverse_sql(n_dims)}.cells AS precision"),
        ["group"],
    )


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `point` from the estimate in the same row."""
    deltas = [f"(point[{i}] - centre[{i}])" for i in range(n_dims)]
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dims + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in _upper_triangle_indices(n_dims)
    )
    return F.expr(" + ".join(terms))


def _compute_trimmed_moments(
    points_df: DataFrame, n_dims: int, support: float
) -> DataFrame:
    """Compute the first and second moments of the points nearest each group's centre.

    The distance bucket at the support cutoff gets a fractional weight, which also resolves ties.
    """
    terms = {f"m{i}": f"point[{i}]" for i in range(n_dims)}
    terms |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _upper_triangle_indices(n_dims)
    }
    distance_bucket = F.floor(
        F.log2(1 + squared_distance(n_dims)) * SHELLS_PER_DOUBLING
    ).alias("shell")
    terms |= {f"floor{i}": f"floors[{i}]" for i in range(n_dims)}
    buckets_df = points_df.groupBy("group", "least_log_det", distance_bucket).agg(
        F.count("*").alias("n"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )
    group_window = Window.partitionBy("group")
    n_points = F.sum("n").over(group_window)
    n_preceding = F.sum("n").over(group_window.orderBy("shell")) - F.col("n")
    n_support = F.greatest(F.ceil(n_points * support), F.lit(n_dims + 1))
    weight = F.least(F.lit(1.0), (n_support - n_preceding) / F.col("n"))
    return (
        buckets_df.withColumns({"n_points": n_points, "weight": weight})
        .where("weight > 0")
        .groupBy("group", "least_log_det", "n_points")
        .agg(
            *(
                F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in terms
            )
        )
    )


def _estimates_from_moments(
    moments_df: DataFrame, n_dims: int, support: float
) -> DataFrame:
    # Trimming a normal distribution scales its covariance down by this factor.
    consistency_factor = (
        chi_square_cdf(chi_square_quantile(support, n_dims), n_dims + 2) / support
    )

    def covariance_sql(i: int, j: int) -> str:
        return f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) / {consistency_factor!r}D"

    floors_sql = f"{_array_sql(f'floor{i}' for i in range(n_dims))} AS floors"
    scatter_df = moments_df.selectExpr(
        "*", floors_sql, f"{_matrix(n_dims, covariance_sql)} AS scatter"
    )
    inverted_df = scatter_df.selectExpr("*", f"{_inverse_sql(n_dims)} AS inverse")
    return inverted_df.selectExpr(
        "group",
        "n_points",
        f"{_array_sql(f'm{i}' for i in range(n_dims))} AS centre",
        "scatter",
        "floors",
        "inverse.cells AS precision",
        "least_log_det - inverse.log_det AS gain",
        "least(least_log_det, inverse.log_det) AS least_log_det",
    )


def _inverse_sql(n_dims: int) -> str:
    """Build SQL for the Gauss-Jordan inverse and log determinant of `scatter`.

    Each pivot is clamped to at least the square of its `floors` entry.
    """
    row = f"int(c div {n_dims})"
    column = f"(c % {n_dims})"
    pivot = f"greatest(m.cells[k * {n_dims + 1}], floors[k] * floors[k])"
    eliminated = f"v - m.cells[{row} * {n_dims} + k] * m.cells[k * {n_dims} + {column}] / {pivot}"
    return f"""aggregate(
        sequence(0, {n_dims - 1}),
        named_struct('cells', scatter, 'log_det', 0D),
        (m, k) -> named_struct(
            'cells', transform(m.cells, (v, c) -> CASE
                WHEN {row} = k THEN if({column} = k, 1D, v) / {pivot}
                WHEN {column} = k THEN -v / {pivot}
                ELSE {eliminated} END),
            'log_det', m.log_det + ln({pivot})))"""


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_dims) for j in range(i, n_dims)]


def _array_sql(items) -> str:
    return f"array({', '.join(items)})"


def _matrix(n_dims: int, element_fn) -> str:
    return _array_sql(element_fn(i, j) for i in range(n_dims) for j in range(n_dims))
