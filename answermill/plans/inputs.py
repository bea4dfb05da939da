"""Shared helpers that build query inputs from the tables in the data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from answermill.jobs.ingest import VARIABLE_INVENTORY
from answermill.operators.cohort import Cohort
from answermill.operators.manifest import build_exclusion_list, filter_included_files
from answermill.operators.stacking import build_variable_inventory
from answermill.runtime import map_concurrently
from answermill.sources.tables import RESPONDENT_TABLES, read_tables, table_path
from answermill.sources.transport import readable_files
from answermill.sources.warehouse import METADATA, RAW, Warehouse

COHORT_TABLES = ("urine_lab", "demographics", "diabetes_answers")


def read_cohort(spark: SparkSession, data_dir: str) -> Cohort:
    """Read the cohort's input tables into a `Cohort`."""
    return Cohort(*read_tables(spark, data_dir, *COHORT_TABLES))


def read_default_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public files that do not match the exclusion list."""
    source_files, exclusions = read_tables(
        spark, data_dir, "source_files", "exclusions"
    )
    return filter_included_files(
        source_files, build_exclusion_list(exclusions, source_files)
    )


def create_inventory_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with the default load's variable inventory, using only file headers."""
    warehouse = Warehouse.in_scratch(spark)
    inventory = build_variable_inventory(
        readable_files(read_default_load_files(spark, data_dir))
    )
    warehouse.write(METADATA, VARIABLE_INVENTORY, inventory)
    return warehouse


def create_respondent_warehouse(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = RESPONDENT_TABLES
) -> Warehouse:
    """Create a warehouse and attach the given respondent tables to its Raw layer, uncopied."""
    warehouse = Warehouse.in_scratch(spark)

    def attach_table(name: str) -> None:
        warehouse.attach(RAW, name.upper(), table_path(data_dir, name))

    map_concurrently(spark, attach_table, table_names)
    return warehouse
