"""Summarize a registered warehouse using only the catalog names that analysts query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answermill.functions.text import quote_identifier
from answermill.jobs.metadata import TABLE_DESCRIPTIONS, VARIABLE_CATALOG
from answermill.runtime import collect_bounded, map_concurrently, create_small_df
from answermill.sources.warehouse import METADATA, RAW, TRANSLATED, sanitize_table_name

OVERVIEW_SCHEMA = """
    table_name string, raw_rows bigint, translated_rows bigint, n_catalog_rows bigint,
    described boolean"""


def summarize_published_tables(
    spark: SparkSession, database_prefix: str = ""
) -> DataFrame:
    """Return one `OVERVIEW_SCHEMA` row for each table in the variable catalog.

    A layer's row count is null if the table name does not resolve in that layer.
    """

    def qualify_name(layer: str, name: str) -> str:
        return f"{quote_identifier(database_prefix + layer)}.{quote_identifier(sanitize_table_name(name))}"

    def count_rows_by_table(metadata_table: str) -> dict[str, int]:
        case_sensitive_name = F.collate("table_name", "UTF8_BINARY")
        counts_df = (
            spark.table(qualify_name(METADATA, metadata_table))
            .groupBy(case_sensitive_name)
            .count()
        )
        return dict(collect_bounded(counts_df, "tables"))

    def summarize_table(name: str) -> tuple:
        views = qualify_name(RAW, name), qualify_name(TRANSLATED, name)
        row_counts = (
            spark.table(v).count() if spark.catalog.tableExists(v) else None
            for v in views
        )
        return name, *row_counts, catalog_counts[name], name in description_counts

    catalog_counts = count_rows_by_table(VARIABLE_CATALOG)
    description_counts = count_rows_by_table(TABLE_DESCRIPTIONS)
    rows = map_concurrently(spark, summarize_table, catalog_counts).values()
    return create_small_df(spark, rows, OVERVIEW_SCHEMA)
