"""Queries for the kidney cohort and for descriptive statistics on respondents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answermill.models.sampling_design import weighted_proportions
from answermill.operators.cohort import (
    clear_answers,
    filter_complete_demographics,
    filter_complete_samples,
    count_answers,
    select_study_columns,
)
from answermill.operators.respondents import (
    build_analysis_table,
    compute_answer_proportions,
    build_baseline_table,
    ratio_percentiles,
)
from answermill.operators.skew import salted_join
from answermill.plans.inputs import (
    COHORT_TABLES,
    read_cohort,
    create_respondent_warehouse,
)
from answermill.runtime import SHUFFLE_PARTITIONS, map_concurrently
from answermill.sources.buckets import (
    BucketedTable,
    bucket_table,
    join_bucketed_tables,
    read_bucketed_table,
)
from answermill.sources.tables import (
    CODED_ANSWERS,
    read_respondent_tables,
    read_table,
    read_tables,
)
from answermill.sources.warehouse import RAW

PERCENTS = (5, 25, 50, 75, 95)
BASELINE_CHARACTERISTICS = ("riagendr", "ridreth1", "dmdedu")


def albumin_creatinine_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete cases with albumin-creatinine ratio, demographics and diabetes status."""
    return select_study_columns(read_cohort(spark, data_dir).rows())


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and respondents remaining after each cohort selection step."""
    return read_cohort(spark, data_dir).attrition()


def cohort_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cohort by diabetes status, gender, ethnicity and education ("Table 1")."""
    codebook = read_table(spark, data_dir, "codebook")
    return build_baseline_table(
        read_cohort(spark, data_dir), codebook, BASELINE_CHARACTERISTICS
    )


def respondent_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled, analysis-ready row per respondent."""
    codebook = read_table(spark, data_dir, "codebook")
    return build_analysis_table(read_respondent_tables(spark, data_dir), codebook)


def answer_shares_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted counts and weighted proportions of answers by label and cycle."""
    tables = read_tables(
        spark, data_dir, "diabetes_answers", "demographics", "codebook"
    )
    return compute_answer_proportions(*tables, "DIABETES_ANSWERS", CODED_ANSWERS)


def weighted_diabetes_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate diabetes prevalence by cycle and gender, with design-based standard errors."""
    demographics, answers = read_tables(
        spark, data_dir, "demographics", "diabetes_answers"
    )
    respondents = demographics.select(
        "seqn", "survey_years", "riagendr", "wtexam", "sdstrat", "sdpsu"
    )
    joined_df = salted_join([respondents, count_answers(answers)], ["seqn"])
    return weighted_proportions(joined_df, ["survey_years", "riagendr"])


def weighted_ratio_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted albumin-creatinine ratio percentiles by gender and diabetes status."""
    return ratio_percentiles(read_cohort(spark, data_dir), PERCENTS)


def cohort_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the cohort tables by respondent ID and join them without a shuffle."""
    warehouse = create_respondent_warehouse(spark, data_dir, COHORT_TABLES)

    def create_bucketed_table(name: str) -> BucketedTable:
        bucket_table(
            warehouse,
            RAW,
            name.upper(),
            "seqn",
            int(spark.conf.get(SHUFFLE_PARTITIONS)),
        )
        return read_bucketed_table(warehouse, RAW, name.upper())

    lab, demographics, answers = map_concurrently(
        spark, create_bucketed_table, COHORT_TABLES
    ).values()
    filtered_tables = [
        lab.transform(filter_complete_samples),
        demographics.transform(filter_complete_demographics),
        answers.transform(clear_answers),
    ]
    return select_study_columns(join_bucketed_tables(filtered_tables))
