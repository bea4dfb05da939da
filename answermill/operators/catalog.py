"""Join table and variable documentation to the ingested data, and search the documentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.conventions import RESPONDENT_KEY, RESPONDENT_KEY_LABEL
from answermill.functions.expressions import string_array_literal
from answermill.functions.text import (
    clean_name,
    normalize_text,
    strip_quotes,
    remove_quotes,
)
from answermill.operators.codebook import VARIABLE_KEYS
from answermill.operators.reshape import union_all
from answermill.operators.skew import LookupTable, aggregate_for_skew_join

TABLE_DESCRIPTION_COLUMNS = (
    "description",
    "table_name",
    "begin_year",
    "end_year",
    "data_group",
    "use_constraints",
    "doc_file",
    "data_file",
    "date_published",
)

# Documentation columns added to each variable, in the sort order used to resolve conflicts.
VARIABLE_DETAIL_COLUMNS = (
    "description",
    "target_group",
    "sas_label",
    "use_constraints",
    "processed_text",
    "tag_list",
    "variable_ref",
    "is_phenotype",
    "ontology_mapped",
)


def describe_tables(table_docs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return distinct, cleaned descriptions of the inventory's tables, using its table names."""
    ingested_tables = (
        inventory.select("table_name")
        .distinct()
        .withColumn("_table", normalize_text("table_name"))
    )
    return (
        strip_quotes(table_docs)
        .withColumns(
            {
                "description": F.col("table_title"),
                "_table": normalize_text("table_name"),
            }
        )
        .drop("table_name")
        .distinct()
        .join(ingested_tables, "_table")
        .select(*TABLE_DESCRIPTION_COLUMNS)
    )


def describe_variables(inventory: DataFrame, variable_docs: DataFrame) -> DataFrame:
    """Enrich each inventory row with its question text, target group and tags, without fan-out.

    Conflicting entries resolve to the minimum, nulls last, so that the result is deterministic.
    """
    join_keys = {
        "_table": normalize_text("table_name"),
        "_variable": normalize_text("variable_name"),
    }
    inventory = inventory.withColumns(join_keys)
    sort_key = F.struct(
        *(part for c in VARIABLE_DETAIL_COLUMNS for part in (F.isnull(c), F.col(c)))
    )
    details = (
        strip_quotes(variable_docs)
        .withColumns({"description": F.col("english_text"), **join_keys})
        .join(inventory.select(*join_keys).distinct(), list(join_keys), "semi")
        .groupBy(*join_keys)
        .agg(F.min(sort_key).alias("least"))
        .select(*join_keys, *(f"least.{column}" for column in VARIABLE_DETAIL_COLUMNS))
    )
    is_respondent_key = F.col("variable_name") == RESPONDENT_KEY
    return (
        LookupTable(details, join_keys)
        .join_to(inventory)
        .select("variable_name", "table_name", *VARIABLE_DETAIL_COLUMNS)
        .withColumns(
            {
                column: F.when(is_respondent_key, RESPONDENT_KEY_LABEL).otherwise(
                    F.col(column)
                )
                for column in ("description", "sas_label")
            }
        )
    )


def get_documented_variables(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select cleaned (table_name, variable_name) and `extra_columns`, dropping null keys."""
    key_columns = [clean_name(column).alias(column) for column in VARIABLE_KEYS]
    return docs.dropna(subset=VARIABLE_KEYS).select(*key_columns, *extra_columns)


def find_coverage_gaps(
    codebook: DataFrame,
    variable_docs: DataFrame,
    mappings: DataFrame,
    table_docs: DataFrame,
) -> DataFrame:
    """Find variables in the metadata that lack codebook rows, variable docs or table docs."""
    sources = {
        "in_codebook": codebook,
        "in_variable_docs": variable_docs,
        "in_mappings": mappings,
    }
    occurrences = union_all(
        get_documented_variables(df, F.lit(flag).alias("source"))
        for flag, df in sources.items()
    )
    described_tables = _aggregate_per_table(
        table_docs, F.lit(True).alias("table_described")
    )
    return (
        occurrences.groupBy(*VARIABLE_KEYS)
        .agg(*(F.bool_or(F.col("source") == flag).alias(flag) for flag in sources))
        .join(described_tables, "table_name", "left")
        .fillna({"table_described": False})
        .where("NOT (in_codebook AND in_variable_docs AND table_described)")
    )


def find_variables(
    variable_docs: DataFrame, table_docs: DataFrame, phrases: Sequence[str]
) -> DataFrame:
    """Find variables whose label or question contains a phrase, with their table's year range."""
    texts = get_documented_variables(
        variable_docs,
        F.lower(remove_quotes("sas_label")).alias("label"),
        F.lower(remove_quotes("english_text")).alias("question"),
    )
    match_flags = {
        f"in_{column}": F.col(column).contains(F.lower("phrase")).eqNullSafe(True)
        for column in ("label", "question")
    }
    year_ranges = _aggregate_per_table(
        table_docs,
        F.min("begin_year").alias("begin_year"),
        F.max("end_year").alias("end_year"),
    )
    return (
        texts.withColumn("phrase", F.explode(string_array_literal(phrases)))
        .withColumns(match_flags)
        .where("in_label OR in_question")
        .groupBy("phrase", *VARIABLE_KEYS)
        .agg(*(F.bool_or(flag).alias(flag) for flag in match_flags))
        .join(year_ranges, "table_name", "left")
        .select("phrase", *VARIABLE_KEYS, *match_flags, "begin_year", "end_year")
    )


def summarise_availability(
    variable_docs: DataFrame, table_docs: DataFrame
) -> DataFrame:
    """Count each variable's tables and question wordings, and list its survey cycles."""
    docs = get_documented_variables(
        variable_docs, clean_name("english_text").alias("wording")
    )
    cycles = table_docs.select(
        clean_name("table_name").alias("table_name"), "begin_year"
    )
    years_by_variable = (
        docs.select(*VARIABLE_KEYS)
        .distinct()
        .join(cycles.dropna().distinct(), "table_name")
        .groupBy("variable_name")
        .agg(F.sort_array(F.collect_set("begin_year")).alias("years"))
    )
    return (
        docs.groupBy("variable_name")
        .agg(
            F.count_distinct("table_name").alias("n_tables"),
            F.count_distinct("wording").alias("n_wordings"),
        )
        .join(years_by_variable, "variable_name", "left")
        .withColumns(
            {
                "n_cycles": F.zeroifnull(F.array_size("years")),
                "begin_years": F.array_join(F.col("years").cast("array<string>"), ","),
            }
        )
        .drop("years")
    )


def _aggregate_per_table(table_docs: DataFrame, *aggregates: Column) -> DataFrame:
    cleaned = table_docs.withColumn("table_name", clean_name("table_name"))
    return aggregate_for_skew_join(cleaned, ["table_name"], *aggregates)
