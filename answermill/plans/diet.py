"""Reporting queries on the food diary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answermill.jobs.translation import translate_tables
from answermill.operators.diet import (
    compute_daily_totals,
    estimate_respondents_per_food,
    portion_quantiles,
    top_foods,
)
from answermill.operators.translate import read_table_coding
from answermill.plans.cohort import PERCENTS
from answermill.plans.inputs import create_respondent_warehouse
from answermill.sources.tables import MEASUREMENTS, read_table, read_tables

N_TOP_FOODS = 10

# Pre-aggregate both tables by respondent before the join, so duplicate join keys multiply the
# counts instead of fanning out rows.
ENERGY_PER_MEAL = """
WITH meals AS (
    SELECT seqn, drxmeal AS meal, count(*) AS n, count(drxkcal) AS n_kcal, sum(drxkcal) AS kcal
    FROM translated_food_records
    GROUP BY ALL
), people AS (
    SELECT seqn, riagendr AS gender, count(*) AS copies
    FROM translated_demographics
    GROUP BY ALL
), levels AS (
    SELECT
        CASE grouping_id() WHEN 0 THEN 'meal_gender' WHEN 1 THEN 'meal' ELSE 'all' END AS level,
        meal,
        gender,
        sum(n * copies) AS records,
        count(DISTINCT seqn) AS respondents,
        try_divide(sum(kcal * copies), sum(n_kcal * copies)) AS kcal
    FROM meals JOIN people USING (seqn)
    GROUP BY ROLLUP (meal, gender)
    -- Spark's rollup of no rows has no grand total.
    UNION ALL VALUES ('all', NULL, NULL, 0, 0, NULL)
)
SELECT
    level AS group_level,
    meal,
    gender,
    max(records) AS n_records,
    max(respondents) AS n_respondents,
    max(kcal) AS mean_kcal
FROM levels
GROUP BY ALL
"""


def daily_nutrient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the food diary to one row per respondent and day, for joins with other tables."""
    return compute_daily_totals(read_table(spark, data_dir, "food_records"))


def top_foods_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently reported foods in each cycle, by codebook label."""
    records, demographics, codebook = read_tables(
        spark, data_dir, "food_records", "demographics", "codebook"
    )
    coding = read_table_coding(codebook, records, "FOOD_RECORDS")
    return top_foods(records, demographics, coding, N_TOP_FOODS)


def query_translated_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate and publish food records and demographics, then run `ENERGY_PER_MEAL` on them."""
    warehouse = create_respondent_warehouse(
        spark, data_dir, ["food_records", "demographics"]
    )
    translate_tables(
        warehouse, read_table(spark, data_dir, "codebook"), measurements=MEASUREMENTS
    )
    warehouse.publish()
    return spark.sql(ENERGY_PER_MEAL)


def approx_portion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of portion size and energy for each food."""
    return portion_quantiles(read_table(spark, data_dir, "food_records"), PERCENTS)


def approx_food_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct respondent count for each food, per diary day and overall."""
    return estimate_respondents_per_food(read_table(spark, data_dir, "food_records"))
