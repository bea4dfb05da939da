"""Queries on the ontologies and the variable-to-term mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answermill.models.term_suggestions import suggest_terms
from answermill.operators.extraction import extract_concept
from answermill.operators.graph import find_ancestors, connected_components
from answermill.operators.terms import (
    select_best_terms,
    diff_transitive_closure,
    get_parent_edges,
    get_equivalences,
    roll_up_mappings,
    find_concept_variables,
)
from answermill.sources.delimited import good_records
from answermill.sources.release import ONTOLOGY_FOLDER
from answermill.sources.tables import read_respondent_tables, read_table, read_tables

CONCEPT = "kidney finding"


def best_term_per_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's highest-scoring term with its ontology label."""
    return select_best_terms(*_read_mappings_and_links(spark, data_dir))


def ontology_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure: each term's ancestors and the distance to each."""
    return find_ancestors(
        get_parent_edges(read_table(spark, data_dir, "ontology_links"))
    )


def ontology_mapping_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the variables mapped to each term, directly or through its descendants."""
    return roll_up_mappings(*_read_mappings_and_links(spark, data_dir))


def variables_under_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the variables mapped to `CONCEPT` or any of its descendants."""
    return find_concept_variables(*_read_mappings_and_links(spark, data_dir), CONCEPT)


def extract_concept_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all respondents' answers and measurements for `CONCEPT` and its descendants."""
    tables = read_respondent_tables(spark, data_dir)
    codebook = read_table(spark, data_dir, "codebook")
    return extract_concept(
        CONCEPT, tables, codebook, *_read_mappings_and_links(spark, data_dir)
    )


def ontology_xref_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directly or transitively equivalent identifiers into connected components."""
    return connected_components(
        get_equivalences(read_table(spark, data_dir, "ontology_links"))
    )


def audit_entailed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the release's entailed edges against the transitive closure of its direct edges."""
    files = read_table(spark, data_dir, "text_files").where(
        F.col("folder") == ONTOLOGY_FOLDER
    )
    column_mapping = {"term": "Subject", "ancestor": "Object"}
    direct_edges, entailed_edges = (
        good_records(files.where(F.col("file_name") == file_name), column_mapping)
        for file_name in ("ontology_edges.tsv", "ontology_entailed_edges.tsv")
    )
    return diff_transitive_closure(direct_edges, entailed_edges)


def suggest_term_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top three candidate terms for each unmapped variable."""
    variable_docs = read_table(spark, data_dir, "variable_docs")
    return suggest_terms(variable_docs, *_read_mappings_and_links(spark, data_dir))


def _read_mappings_and_links(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "variable_mappings", "ontology_links")
