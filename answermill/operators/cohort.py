"""Build the kidney cohort by joining laboratory, demographic and questionnaire rows by respondent.

Join keys are not unique, so duplicates fan out in the cohort. Callers that only need aggregates
use `Cohort.cells`, which avoids the fan-out by pre-aggregating two of the tables to one row per
respondent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.functions.codes import convert_to_code_text
from answermill.functions.expressions import total
from answermill.operators.skew import salted_join
from answermill.sources.scratch import checkpoint

LAB_COLUMNS = ("urxums", "urxucr")
DEMOGRAPHIC_COLUMNS = ("riagendr", "ridagemn", "ridreth1")

# Creatinine is reported per decilitre and albumin per litre.
DECILITRES_PER_LITRE = 10


def ratio() -> Column:
    """Return the albumin-to-creatinine ratio, both per litre, or null where creatinine is 0."""
    return F.try_divide("urxums", F.col("urxucr") * DECILITRES_PER_LITRE)


def has_yes_no_answer() -> Column:
    """Return whether the diabetes question was answered yes (1) or no (2)."""
    return F.col("diq010").isin(1, 2)


def diabetes_status() -> Column:
    """Recode a yes/no diabetes answer as 1 for yes and 0 for no."""
    return (2 - F.col("diq010")).cast("int")


def filter_complete_samples(lab: DataFrame) -> DataFrame:
    """Return laboratory rows with a non-null respondent key, albumin and creatinine."""
    return lab.select("seqn", *LAB_COLUMNS).dropna()


def filter_complete_demographics(
    demographics: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Return rows with a non-null key, gender, age and ethnicity, including `extra` columns."""
    return demographics.select("seqn", *DEMOGRAPHIC_COLUMNS, *extra).dropna(
        subset=["seqn", *DEMOGRAPHIC_COLUMNS]
    )


def clear_answers(answers: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Return questionnaire rows with a yes or no answer, including `extra` columns."""
    return answers.where(has_yes_no_answer()).selectExpr("seqn", "diq010", *extra)


def count_answers(answers: DataFrame) -> DataFrame:
    """Count the yes (`n_yes`) and no (`n_no`) answers per respondent."""
    return answers.groupBy("seqn").agg(
        F.expr("count_if(diq010 = 1) AS n_yes"), F.expr("count_if(diq010 = 2) AS n_no")
    )


def unpivot_status_counts(df: DataFrame) -> DataFrame:
    """Unpivot `n_yes` and `n_no` into (`diabetes_status`, `n_answers`), dropping zero counts."""
    unpivot_sql = "inline(array((1 AS s, n_yes AS n), (0 AS s, n_no AS n)))"
    return (
        df.selectExpr("*", f"{unpivot_sql} AS (diabetes_status, n_answers)")
        .where("n_answers > 0")
        .drop("n_yes", "n_no")
    )


def join_with_row_counts(tables: Sequence[DataFrame]) -> DataFrame:
    """Join tables by respondent, collapsing duplicate rows into one with an `n_rows` count."""
    count_columns = [f"n_rows_{i}" for i in range(len(tables))]
    deduplicated = [
        df.groupBy(df.columns).agg(F.count("*").alias(name))
        for df, name in zip(tables, count_columns)
    ]
    joined = salted_join(deduplicated, ["seqn"], n_repeating=len(tables))
    return joined.withColumn("n_rows", F.expr(" * ".join(count_columns))).drop(
        *count_columns
    )


def select_study_columns(cohort_rows: DataFrame) -> DataFrame:
    """Convert cohort rows to the study's column names and units."""
    return convert_to_code_text(cohort_rows, "ridreth1").select(
        "seqn",
        F.col("urxums").alias("albumin_mg_per_l"),
        (F.col("urxucr") * DECILITRES_PER_LITRE).alias("creatinine_mg_per_l"),
        ratio().alias("albumin_creatinine_ratio"),
        F.col("riagendr").alias("gender"),
        F.col("ridagemn").alias("age_months"),
        F.col("ridreth1").alias("race_ethnicity"),
        diabetes_status().alias("diabetes_status"),
    )


@dataclass(frozen=True)
class Cohort:
    """The three Raw tables that form the cohort. They must still hold codes, not labels."""

    lab: DataFrame
    demographics: DataFrame
    answers: DataFrame

    def samples(self) -> DataFrame:
        """Return the complete laboratory rows. See `filter_complete_samples`."""
        return filter_complete_samples(self.lab)

    def people(self, extra: Sequence[str] = ()) -> DataFrame:
        """Return the complete demographic rows. See `filter_complete_demographics`."""
        return filter_complete_demographics(self.demographics, extra)

    def clear_answers(self, extra: Sequence[str] = ()) -> DataFrame:
        """Return the questionnaire rows with a yes or no answer."""
        return clear_answers(self.answers, extra)

    def rows(self) -> DataFrame:
        """Join the three tables, returning every combination of a respondent's complete rows."""
        tables = [self.samples(), self.people(), self.clear_answers()]
        return salted_join(tables, ["seqn"], n_repeating=3)

    def sample_summary(self) -> DataFrame:
        """Compute `n_samples` and the ratio's count, sum, sum of squares, min and max by `seqn`."""
        return (
            self.samples()
            .select("seqn", ratio().alias("ratio"))
            .groupBy("seqn")
            .agg(
                F.expr("count(*) AS n_samples"),
                F.expr("count(ratio) AS n_ratios"),
                F.expr("sum(ratio) AS ratio_sum"),
                F.expr("sum(ratio * ratio) AS ratio_squares"),
                F.expr("min(ratio) AS min_ratio"),
                F.expr("max(ratio) AS max_ratio"),
            )
        )

    def cells(self, extra: Sequence[str] = ()) -> DataFrame:
        """Pre-aggregate the cohort to one row per demographic row and diabetes status.

        Each row represents `n_rows` cohort rows, and has the ratio's count, sum, sum of squares,
        min and max over those rows.
        """
        demographics = checkpoint(self.people(extra))
        tables = [
            demographics,
            self.sample_summary(),
            count_answers(self.clear_answers()),
        ]
        additive_columns = ("n_ratios", "ratio_sum", "ratio_squares")
        return unpivot_status_counts(salted_join(tables, ["seqn"])).selectExpr(
            *DEMOGRAPHIC_COLUMNS,
            *extra,
            "diabetes_status",
            "n_answers * n_samples AS n_rows",
            *(f"n_answers * {name} AS {name}" for name in additive_columns),
            "min_ratio",
            "max_ratio",
        )

    def attrition(self) -> DataFrame:
        """Count the rows and respondents remaining after each cohort step, without any joins."""
        sources = {
            "lab": (self.lab, _all_not_null(LAB_COLUMNS)),
            "person": (self.demographics, _all_not_null(DEMOGRAPHIC_COLUMNS)),
            "answer": (self.answers, has_yes_no_answer()),
        }
        flagged_rows = reduce(
            DataFrame.union,
            (
                table.select(
                    "seqn", F.lit(index).alias("source"), is_usable.alias("is_usable")
                )
                for index, (table, is_usable) in enumerate(sources.values())
            ),
        )
        counts_by_respondent = flagged_rows.groupBy("seqn").agg(
            *(
                F.expr(f"count_if(source = {i}) AS {name}s")
                for i, name in enumerate(sources)
            ),
            *(
                F.expr(f"count_if(source = {i} AND is_usable) AS usable_{name}s")
                for i, name in enumerate(sources)
            ),
        )
        has_key = "int(seqn IS NOT NULL)"
        steps = {
            "lab_rows": "labs",
            "with_demographics": f"{has_key} * labs * persons",
            "with_questionnaire": f"{has_key} * labs * persons * answers",
            "lab_complete": f"{has_key} * usable_labs * persons * answers",
            "demographics_complete": f"{has_key} * usable_labs * usable_persons * answers",
            "clear_answer": f"{has_key} * usable_labs * usable_persons * usable_answers",
        }
        step_totals = [
            F.struct(
                F.lit(step_no).alias("step_no"),
                F.lit(name).alias("step_name"),
                total(F.expr(row_count_sql)).alias("n_rows"),
                F.expr(f"count(if({row_count_sql} > 0, seqn, NULL))").alias(
                    "n_respondents"
                ),
            )
            for step_no, (name, row_count_sql) in enumerate(steps.items(), 1)
        ]
        return counts_by_respondent.agg(F.inline(F.array(*step_totals)))


def _all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
