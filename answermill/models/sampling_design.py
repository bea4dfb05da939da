"""Design-based standard errors using strata (`sdstrat`) and primary sampling units (`sdpsu`).

Rows are first aggregated per primary sampling unit (PSU). Variances are then estimated by Taylor
linearisation, assuming PSUs are sampled with replacement within each stratum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.functions.expressions import nested_literal
from answermill.functions.text import array_sql
from answermill.models.least_squares import (
    LinearFit,
    dot_sql,
    mean_sql,
    product_column_name,
)
from answermill.operators.skew import LookupTable, salted_join, with_group_aggregates
from answermill.sources.scratch import checkpoint

PSU_COLUMNS = ["sdstrat", "sdpsu"]
IN_SAMPLE_FILTER = "wtexam > 0 AND sdstrat IS NOT NULL AND sdpsu IS NOT NULL"

# Standard errors below this threshold are floating-point noise and are treated as 0.
ZERO_TOLERANCE = 1e-12


def design_std_errors(
    influences_df: DataFrame, psu_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the `std_error` of each estimate from its per-PSU `influence` values.

    `psu_df` lists every PSU in the design; a PSU with no influence row counts as 0. Strata with a
    single PSU contribute no variance.
    """
    psu_counts_df = psu_df.groupBy("sdstrat").agg(F.count_distinct("sdpsu").alias("m"))
    sum_squares = F.expr("k * spread + k * (m - k) / m * mean * mean")
    return (
        influences_df.groupBy(*keys, "sdstrat")
        .agg(
            F.count("*").alias("k"),
            F.avg("influence").alias("mean"),
            F.var_pop("influence").alias("spread"),
        )
        .join(psu_counts_df, "sdstrat")
        .groupBy(*keys)
        .agg(
            F.sqrt(
                F.sum(F.expr("zeroifnull(try_divide(m, m - 1))") * sum_squares)
            ).alias("std_error")
        )
    )


def weighted_proportions(
    respondents_df: DataFrame, domain_cols: Sequence[str]
) -> DataFrame:
    """Estimate the weighted proportion `n_yes / (n_yes + n_no)` and its standard error per domain.

    Rows outside every domain still count towards the design, as subpopulation analysis requires.
    """
    totals_df = checkpoint(
        respondents_df.where(IN_SAMPLE_FILTER)
        .groupBy(*domain_cols, *PSU_COLUMNS)
        .agg(
            F.expr("sum(n_yes + n_no) AS n"),
            F.expr("sum(wtexam * (n_yes + n_no)) AS weight"),
            F.expr("sum(wtexam * n_yes) AS yes_weight"),
        )
    )
    estimates_df = with_group_aggregates(
        totals_df.where("n > 0"),
        domain_cols,
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(weight) AS weight_sum"),
        F.expr("sum(yes_weight) / sum(weight) AS prevalence"),
    )
    influence = F.expr("(yes_weight - prevalence * weight) / weight_sum")
    keys = [*domain_cols, "n_rows", "weight_sum", "prevalence"]
    return design_std_errors(
        estimates_df.withColumn("influence", influence), totals_df, keys
    ).withColumn(
        "std_error", F.expr(f"if(std_error < {ZERO_TOLERANCE}, 0D, std_error)")
    )


def sandwich_estimates(model: LinearFit, psu_moments_df: DataFrame) -> DataFrame:
    """Return (term, estimate, std_error) for a weighted fit from its moments per PSU and level.

    A PSU influences every term through a few shared components: the reference level's mean and the
    slopes. It influences another level's mean only if it has rows at that level. Each term's
    variance is built from the component covariances, avoiding a cross join of PSUs and levels.
    """
    influences_df = checkpoint(_compute_influences(model, psu_moments_df))
    component_cols = [
        name for name in influences_df.columns if name.startswith("part_")
    ]
    psu_df = influences_df.groupBy(*PSU_COLUMNS).agg(
        *(F.sum(c).alias(c) for c in component_cols)
    )
    means = (F.avg(c).alias(f"mean_{c}") for c in component_cols)
    psu_df = with_group_aggregates(
        psu_df, ["sdstrat"], F.count("*").alias("m"), *means
    ).selectExpr(
        *PSU_COLUMNS,
        "m",
        "zeroifnull(try_divide(m, m - 1)) AS factor",
        f"{array_sql(f'{c} - mean_{c}' for c in component_cols)} AS shared",
    )
    psu_df = checkpoint(psu_df)
    indices = range(len(component_cols))
    covariance_exprs = (
        array_sql(f"sum(factor * shared[{i}] * shared[{j}])" for j in indices)
        for i in indices
    )
    (covariance,) = psu_df.selectExpr(array_sql(covariance_exprs)).first()
    level_variances_df = (
        salted_join([influences_df, psu_df], PSU_COLUMNS)
        .groupBy("level", "sdstrat", "m", "factor")
        .agg(
            F.expr("sum(own * own) - sum(own) * sum(own) / m AS squares"),
            F.expr(
                f"{array_sql(f'sum(own * shared[{i}])' for i in indices)} AS products"
            ),
        )
        .groupBy("level")
        .agg(
            F.expr("sum(factor * squares) AS own_variance"),
            F.expr(
                f"{array_sql(f'sum(factor * products[{i}])' for i in indices)} AS own_covariance"
            ),
        )
    )
    shared_variance = dot_sql(
        "mix", f"transform(covariance, line -> {dot_sql('line', 'mix')})"
    )
    level_variance = (
        f"zeroifnull(own_variance + 2 * {dot_sql('mix', 'own_covariance')})"
    )
    return (
        model.terms()
        .join(level_variances_df, "level", "left")
        .withColumn("mix", F.expr("array_prepend(loadings, double(base))"))
        .withColumn("covariance", nested_literal(covariance, "array<array<double>>"))
        .selectExpr(
            "term",
            "estimate",
            f"sqrt(greatest({shared_variance} + {level_variance}, 0)) AS std_error",
        )
    )


def _compute_influences(model: LinearFit, psu_moments_df: DataFrame) -> DataFrame:
    """Compute the influence per PSU and `level` on the level mean (`own`) and shared components.

    Residual totals are linear in the moments, so no second pass over the rows is needed.
    """
    factor = model.design.factor
    response_idx = model.design.size - 1
    predictor_indices = range(1, response_idx)
    means = f"{array_sql(map(mean_sql, range(response_idx + 1)))} AS means"
    level_lookup = LookupTable(
        model.levels.selectExpr(factor, "fit", "m_0_0 AS weight", means), [factor]
    )

    def residual_total_sql(i: int) -> str:
        centred = [
            f"({product_column_name(i, j)} - means[{j}] * m_0_{i})"
            for j in (*predictor_indices, response_idx)
        ]
        return f"{centred[-1]} - {dot_sql('fit.slopes', array_sql(centred[:-1]))}"

    scores = array_sql(
        f"totals[{i}] - means[{i}] * totals[0]" for i in predictor_indices
    )
    return (
        level_lookup.join_to(psu_moments_df)
        .withColumn(
            "totals", F.expr(array_sql(map(residual_total_sql, range(response_idx))))
        )
        .selectExpr(
            *PSU_COLUMNS,
            f"double({factor}) AS level",
            "totals[0] / weight AS own",
            f"if({factor} = fit.base_level, totals[0] / weight, 0D) AS part_0",
            *(
                f"{dot_sql(f'fit.inverse[{i - 1}]', scores)} AS part_{i}"
                for i in predictor_indices
            ),
        )
    )
