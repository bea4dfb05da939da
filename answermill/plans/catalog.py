"""Table and variable catalog queries, and checks for inconsistent or missing documentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answermill.jobs.metadata import store_table_descriptions, store_variable_catalog
from answermill.operators.catalog import (
    summarise_availability,
    find_coverage_gaps,
    get_documented_variables,
    find_variables,
)
from answermill.operators.codebook import (
    classify_variables,
    find_conflicts,
    find_label_drift,
)
from answermill.plans.inputs import create_inventory_warehouse
from answermill.sources.tables import read_table, read_tables

SEARCH_PHRASES = ("kidney", "sugar level", "at night")


def build_table_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned, deduplicated descriptions of the tables in the default load."""
    table_docs = read_table(spark, data_dir, "table_docs")
    return store_table_descriptions(
        create_inventory_warehouse(spark, data_dir), table_docs
    )


def build_variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every column of every loaded file with its question text, target group and tags."""
    variable_docs = read_table(spark, data_dir, "variable_docs")
    return store_variable_catalog(
        create_inventory_warehouse(spark, data_dir), variable_docs
    )


def classify_variable_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each documented variable as its table's key, numeric or categorical."""
    variable_docs, codebook = read_tables(spark, data_dir, "variable_docs", "codebook")
    return classify_variables(
        get_documented_variables(variable_docs).distinct(), codebook
    )


def metadata_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variables that are present in one metadata table but missing from another."""
    table_names = ("codebook", "variable_docs", "variable_mappings", "table_docs")
    return find_coverage_gaps(*read_tables(spark, data_dir, *table_names))


def search_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variables whose label or question text contains one of `SEARCH_PHRASES`."""
    variable_docs, table_docs = read_tables(
        spark, data_dir, "variable_docs", "table_docs"
    )
    return find_variables(variable_docs, table_docs, SEARCH_PHRASES)


def variable_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct tables, question texts and survey cycles for each variable."""
    return summarise_availability(
        *read_tables(spark, data_dir, "variable_docs", "table_docs")
    )


def codebook_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with multiple labels, and shared labels that make translation irreversible."""
    return find_conflicts(read_table(spark, data_dir, "codebook"))


def label_drift_across_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes whose labels differ across cycles, as a check before pooling tables."""
    return find_label_drift(read_table(spark, data_dir, "codebook"))
