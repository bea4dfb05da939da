"""Descriptive statistics on respondents: by label, by survey cycle and with sampling weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answermill.operators.cohort import (
    DEMOGRAPHIC_COLUMNS,
    Cohort,
    unpivot_status_counts,
    count_answers,
    ratio,
)
from answermill.operators.quantiles import Distribution
from answermill.operators.reshape import (
    LongFormatLabeller,
    Tables,
    filter_non_null_answers,
    aggregate_cells,
    with_response,
)
from answermill.operators.skew import salted_join
from answermill.operators.translate import read_table_codings

# Relative tolerance for deciding whether a cumulative weight has reached a percentile.
WEIGHT_TOLERANCE = 1e-9


def get_consistent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's only non-null value per respondent, or null if absent or conflicting."""
    aggregates = [
        F.expr(f"if(min({c}) = max({c}), min({c}), NULL) AS {c}") for c in columns
    ]
    return df.dropna(subset="seqn").groupBy("seqn").agg(*aggregates)


def build_analysis_table(tables: Tables, codebook: DataFrame) -> DataFrame:
    """Join all four tables into one labelled row per respondent in the demographics table.

    Each table is aggregated to one row per respondent first, so the joins need no further shuffle.
    """
    codings = read_table_codings(codebook, tables)
    respondents = get_consistent_values(
        tables["DEMOGRAPHICS"], ["survey_years", *DEMOGRAPHIC_COLUMNS, "wtexam"]
    )
    grouped_foods = tables["FOOD_RECORDS"].groupBy("seqn")
    joined = (
        respondents.join(
            get_consistent_values(tables["DIABETES_ANSWERS"], ["diq010"]),
            "seqn",
            "left",
        )
        .join(
            get_consistent_values(tables["URINE_LAB"], ["urxums", "urxucr"]),
            "seqn",
            "left",
        )
        .join(
            grouped_foods.agg(F.expr("count(*) n_foods"), F.expr("sum(drxkcal) kcal")),
            "seqn",
            "left",
        )
    )
    joined = codings["DEMOGRAPHICS"].label(joined, ["riagendr", "ridreth1"])
    return (
        codings["DIABETES_ANSWERS"]
        .label(joined, ["diq010"])
        .selectExpr(
            "seqn",
            "survey_years",
            "riagendr AS gender",
            "ridreth1 AS ethnicity",
            "ridagemn AS age_months",
            "wtexam AS exam_weight",
            "diq010 AS diabetes",
            "urxums AS albumin",
            "urxucr AS creatinine",
            "zeroifnull(n_foods) AS n_food_rows",
            "kcal AS total_kcal",
        )
    )


def build_baseline_table(
    cohort: Cohort, codebook: DataFrame, characteristics: Sequence[str]
) -> DataFrame:
    """Compute count, share, mean age and mean ratio per diabetes status and demographic label."""
    sum_columns = ["n_rows", "age_sum", "n_ratios", "ratio_sum"]
    cells = cohort.cells(
        [name for name in characteristics if name not in DEMOGRAPHIC_COLUMNS]
    )
    cells = cells.withColumn("age_sum", F.col("ridagemn") * F.col("n_rows"))
    totals_by_code = aggregate_cells(
        {"DEMOGRAPHICS": cells},
        {"DEMOGRAPHICS": characteristics},
        ["diabetes_status"],
        sum_columns,
    )
    n_rows = F.sum("n_rows")
    return (
        LongFormatLabeller(codebook, ["DEMOGRAPHICS"])
        .add_to(with_response(totals_by_code))
        .groupBy("diabetes_status", "variable_name", "label")
        .agg(
            n_rows.alias("n_rows"),
            _proportion_of_group(n_rows, "diabetes_status", "variable_name").alias(
                "row_share"
            ),
            (F.sum("age_sum") / n_rows).alias("mean_age_months"),
            F.try_divide(F.sum("ratio_sum"), F.sum("n_ratios")).alias("mean_ratio"),
        )
    )


def compute_answer_proportions(
    answers: DataFrame,
    demographics: DataFrame,
    codebook: DataFrame,
    table_name: str,
    columns: Sequence[str],
) -> DataFrame:
    """Compute answer counts, weight sums and weighted shares per cycle, variable and label.

    Codes are counted first and labelled afterwards. A null or negative weight counts as 0.
    """
    weights = (
        demographics.dropna(subset=["seqn", "survey_years"])
        .groupBy("seqn", "survey_years")
        .agg(
            F.expr("count(*) AS n_answers"),
            F.expr("sum(greatest(wtexam, 0D)) AS weight_sum"),
        )
    )
    joined = salted_join([answers.selectExpr("seqn", *columns), weights], ["seqn"])
    sum_columns = ["n_answers", "weight_sum"]
    totals_by_code = aggregate_cells(
        {table_name: joined}, {table_name: columns}, ["survey_years"], sum_columns
    )
    share = _proportion_of_group(F.sum("weight_sum"), "survey_years", "variable_name")
    return (
        LongFormatLabeller(codebook, [table_name])
        .add_to(filter_non_null_answers(totals_by_code))
        .groupBy("survey_years", "variable_name", "label")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            share.alias("weighted_share"),
        )
    )


def ratio_percentiles(cohort: Cohort, percentiles: Sequence[int]) -> DataFrame:
    """Compute exact survey-weighted percentiles of the ratio per gender and diabetes status."""
    group_columns = ["riagendr", "diabetes_status"]
    weights = (
        cohort.people(["wtexam"])
        .where("wtexam > 0")
        .groupBy("seqn", "riagendr")
        .agg(F.expr("count(*) AS n_people"), F.expr("sum(wtexam) AS wtexam"))
    )
    ratios = cohort.samples().select("seqn", ratio().alias("value")).dropna()
    joined = salted_join(
        [ratios, weights, count_answers(cohort.clear_answers())], ["seqn"]
    )
    histogram = (
        unpivot_status_counts(joined)
        .groupBy(*group_columns, "value")
        .agg(
            F.expr("sum(n_answers * wtexam) weight"),
            F.expr("sum(n_answers * n_people) n_rows"),
        )
    )
    distribution = Distribution(histogram, group_columns)

    def build_thresholds_sql(total_weight: str) -> str:
        entries = (
            f"{pct}, {total_weight} * {pct} / 100 * (1 - {WEIGHT_TOLERANCE})"
            for pct in percentiles
        )
        return f"map({', '.join(entries)})"

    group_sizes = distribution.rows.groupBy(*group_columns).agg(
        F.sum("n_rows").alias("n_rows")
    )
    return (
        distribution.values_at(build_thresholds_sql)
        .join(group_sizes, group_columns)
        .selectExpr(*group_columns, "target AS pct", "value AS ratio", "n_rows")
    )


def _proportion_of_group(amount: Column, *group_columns: str) -> Column:
    return F.try_divide(amount, F.sum(amount).over(Window.partitionBy(*group_columns)))
