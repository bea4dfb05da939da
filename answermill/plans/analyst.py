"""Analyst queries that run in plain SQL against a published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answermill.functions.text import text_columns
from answermill.jobs.metadata import CODEBOOK, Documentation, store_documentation
from answermill.jobs.sql_functions import register_sql_functions
from answermill.plans.inputs import COHORT_TABLES, create_respondent_warehouse
from answermill.session import create_isolated_session
from answermill.sources.tables import MEASUREMENTS, read_tables, table_path
from answermill.sources.warehouse import METADATA, Warehouse

# No text normalization is needed here: the published columns have a case-insensitive collation.
DATA_DICTIONARY = """
WITH questions AS (
    SELECT table_name, variable_name, count(DISTINCT english_text) AS n_questions
    FROM metadata_variable_docs
    GROUP BY ALL
), years AS (
    SELECT table_name, min(begin_year) AS begin_year FROM metadata_table_docs GROUP BY ALL
), wordings AS (
    SELECT variable_name, value_description, count(DISTINCT table_name) AS n_tables
    FROM metadata_codebook
    GROUP BY ALL
)
SELECT
    c.table_name, c.variable_name, c.code_or_value, c.value_description,
    coalesce(c.value_description = 'range of values', false) AS is_range,
    n_questions, begin_year, coalesce(n_tables, 0) AS n_tables
FROM metadata_codebook c
JOIN questions q ON q.table_name = c.table_name AND q.variable_name = c.variable_name
LEFT JOIN years y ON y.table_name = c.table_name
LEFT JOIN wordings w
    ON w.variable_name = c.variable_name AND w.value_description = c.value_description
"""

KIDNEY_COHORT = """
SELECT
    seqn,
    urxums AS albumin_mg_per_l,
    urxucr * 10 AS creatinine_mg_per_l,
    try_divide(albumin_mg_per_l, creatinine_mg_per_l) AS albumin_creatinine_ratio,
    riagendr AS gender,
    ridagemn AS age_months,
    code_text(ridreth1) AS race_ethnicity,
    int(diq010 = 1) AS diabetes_status
FROM raw_urine_lab JOIN raw_demographics USING (seqn) JOIN raw_diabetes_answers USING (seqn)
WHERE diq010 IN (1, 2) AND urxums + urxucr + riagendr + ridagemn + ridreth1 IS NOT NULL
"""


def query_metadata_caseless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the documentation tables, then query the data dictionary in a new session."""
    warehouse = Warehouse.in_scratch(spark)
    tables = read_tables(spark, data_dir, "codebook", "table_docs", "variable_docs")
    store_documentation(warehouse, Documentation(*tables))
    result = Warehouse.open(create_isolated_session(spark), warehouse.root).spark.sql(
        DATA_DICTIONARY
    )
    return result.withColumns(
        {name: F.col(name).cast("string") for name in text_columns(result)}
    )


def translate_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the food records in SQL, with codes replaced by labels."""
    return _create_analyst_session(spark, data_dir, "food_records").sql(
        "FROM translate_food_records()"
    )


def cohort_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the kidney cohort and its derived measures in SQL."""
    return _create_analyst_session(spark, data_dir, *COHORT_TABLES).sql(KIDNEY_COHORT)


def _create_analyst_session(
    spark: SparkSession, data_dir: str, *table_names: str
) -> SparkSession:
    warehouse = create_respondent_warehouse(spark, data_dir, table_names)
    warehouse.attach(METADATA, CODEBOOK, table_path(data_dir, "codebook"))
    analyst_warehouse = Warehouse.open(create_isolated_session(spark), warehouse.root)
    register_sql_functions(analyst_warehouse, MEASUREMENTS)
    return analyst_warehouse.spark
