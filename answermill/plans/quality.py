"""Profile the respondent tables and validate them against the codebook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answermill.operators.measures import find_out_of_range, summarise_measures
from answermill.operators.profile import count_nulls, estimate_distinct, tabulate_codes
from answermill.operators.quality import (
    check_keys,
    compare_published_counts,
    find_skip_violations,
    find_unmatched_codes,
)
from answermill.runtime import map_concurrently
from answermill.sources.footers import count_stored_nulls
from answermill.sources.tables import (
    CODED_ANSWERS,
    read_respondent_tables,
    read_table,
    read_tables,
)
from answermill.sources.warehouse import RAW, Warehouse


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null fraction of every column."""
    null_counts = count_nulls(read_respondent_tables(spark, data_dir))
    return null_counts.withColumn("null_share", F.try_divide("n_null", "n_rows"))


def null_profile_from_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables and compute the null profile from Parquet footer statistics only."""
    warehouse = Warehouse.in_scratch(spark)
    tables = read_respondent_tables(spark, data_dir)
    map_concurrently(
        spark, lambda name: warehouse.write(RAW, name, tables[name]), tables
    )
    null_counts = count_stored_nulls(spark, warehouse.tables(RAW))
    return null_counts.withColumn("null_share", F.try_divide("n_null", "n_rows"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to help identify keys and miscoded columns."""
    return estimate_distinct(read_respondent_tables(spark, data_dir))


def code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each code per question, including missing answers."""
    return tabulate_codes(
        read_table(spark, data_dir, "diabetes_answers"), CODED_ANSWERS
    )


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per measurement, excluding special codes such as refusals."""
    return summarise_measures(*_read_tables_and_codebook(spark, data_dir))


def out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, min and max of each measurement's values outside the codebook ranges."""
    return find_out_of_range(*_read_tables_and_codebook(spark, data_dir))


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with no codebook label, which translation passes through silently."""
    tables, codebook = _read_tables_and_codebook(spark, data_dir)
    return find_unmatched_codes(tables, codebook, "seqn", free_text=["drxnote"])


def audit_codebook_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes whose published count differs from the observed count."""
    return compare_published_counts(*_read_tables_and_codebook(spark, data_dir))


def skip_pattern_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per questionnaire skip rule, the rows that answer a question they should skip."""
    answers, codebook = read_tables(spark, data_dir, "diabetes_answers", "codebook")
    return find_skip_violations(answers, codebook, "DIABETES_ANSWERS")


def respondent_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table's respondent join key for nulls, duplicates and orphans."""
    return check_keys(
        read_respondent_tables(spark, data_dir), "seqn", register="DEMOGRAPHICS"
    )


def _read_tables_and_codebook(
    spark: SparkSession, data_dir: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    return read_respondent_tables(spark, data_dir), read_table(
        spark, data_dir, "codebook"
    )
