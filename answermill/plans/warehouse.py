"""Build a full warehouse, then profile or audit the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answermill.jobs.audit import AUDIT_FINDINGS
from answermill.jobs.build import build
from answermill.jobs.ingest import ingest
from answermill.jobs.metadata import Documentation
from answermill.jobs.translation import translate_tables
from answermill.operators.profile import count_distinct, variable_columns
from answermill.operators.reshape import union_all
from answermill.runtime import map_concurrently, create_small_df
from answermill.sources.tables import read_table, read_tables
from answermill.sources.warehouse import (
    METADATA,
    ONTOLOGY,
    RAW,
    TRANSLATED,
    Warehouse,
    view_name,
)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build and profile every column of the Translated layer."""
    return profile_layer(_run_warehouse_build(spark, data_dir), TRANSLATED)


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register a warehouse, then query data table dimensions from a new SQL session."""
    root = _run_warehouse_build(spark, data_dir, database_prefix="").root
    new_session = spark.newSession()
    reopened = Warehouse.open(new_session, root)

    def get_table_shape(layer_and_name: tuple[str, str]) -> DataFrame:
        layer, name = layer_and_name
        view = view_name(layer, name)
        params = [layer, name.upper(), len(variable_columns(new_session.table(view)))]
        return new_session.sql(f"SELECT ?, ?, count(*), ? FROM {view}", params)

    tables = [
        (layer, n)
        for layer in (RAW, TRANSLATED, ONTOLOGY)
        for n in reopened.tables(layer)
    ]
    schema = "layer string, table_name string, n_rows bigint, n_columns int"
    return union_all(
        [
            create_small_df(new_session, [], schema),
            *map_concurrently(new_session, get_table_shape, tables).values(),
        ]
    )


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build and return its audit findings."""
    return _run_warehouse_build(spark, data_dir).read(METADATA, AUDIT_FINDINGS)


def warehouse_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and translation, then list each stored column's position and type."""
    warehouse = Warehouse.in_scratch(spark)
    ingest(warehouse, *read_tables(spark, data_dir, "source_files", "exclusions"))
    translate_tables(warehouse, read_table(spark, data_dir, "codebook"))
    return warehouse.column_catalog(RAW, TRANSLATED)


def profile_layer(warehouse: Warehouse, layer: str) -> DataFrame:
    """Return the data type and the row, null and distinct counts of each column in a layer."""
    profile = count_distinct(warehouse.read_layer(layer))
    profile = profile.withColumnRenamed("variable_name", "column_name")
    columns = warehouse.column_catalog(layer).drop("layer", "ordinal")
    return columns.join(profile, ["table_name", "column_name"])


def _run_warehouse_build(spark: SparkSession, data_dir: str, **options) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    inputs = read_tables(spark, data_dir, "source_files", "exclusions", "text_files")
    docs = read_tables(spark, data_dir, "codebook", "table_docs", "variable_docs")
    build(warehouse, *inputs, Documentation(*docs), **options)
    return warehouse
