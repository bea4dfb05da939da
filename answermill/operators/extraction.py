"""Extract study data by ontology concept."""

from __future__ import annotations

from pyspark.sql import DataFrame

from answermill.functions.text import normalize_text, normalize_name, quote_identifier
from answermill.operators.codebook import VARIABLE_KEYS
from answermill.operators.profile import variable_columns
from answermill.operators.reshape import (
    LongFormatLabeller,
    Tables,
    filter_non_null_answers,
    unpivot_tables,
    list_variables,
)
from answermill.operators.terms import find_concept_variables
from answermill.operators.translate import read_table_codings
from answermill.runtime import collect_bounded, run_concurrently


def extract_concept(
    concept: str,
    tables: Tables,
    codebook: DataFrame,
    variable_mappings: DataFrame,
    ontology_links: DataFrame,
    key: str = "seqn",
) -> DataFrame:
    """Return one row per non-null cell in the columns mapped to a concept or its descendants.

    Each row has the `key`, table_name, variable_name, and either a `label` (categorical columns)
    or a `number_value` (numeric columns). Columns are resolved first, so only those are scanned.
    """
    spark = codebook.sparkSession
    variables_df = list_variables(
        spark, {name: variable_columns(df.drop(key)) for name, df in tables.items()}
    )
    variables_df = variables_df.select(
        *(normalize_text(name).alias(name) for name in VARIABLE_KEYS)
    )

    def find_mapped_columns() -> set:
        mapped_df = find_concept_variables(variable_mappings, ontology_links, concept)
        return set(
            collect_bounded(
                variables_df.join(mapped_df, VARIABLE_KEYS, "semi"), "columns"
            )
        )

    mapped_columns, codings, labeller = run_concurrently(
        spark,
        find_mapped_columns,
        lambda: read_table_codings(codebook, tables),
        lambda: LongFormatLabeller(codebook, tables),
    )

    def unpivot_mapped_columns(is_numeric: bool) -> DataFrame:
        columns = {
            name: [
                column
                for column in table.columns
                if (normalize_name(name), normalize_name(column)) in mapped_columns
                and (column in codings[name].numeric) == is_numeric
            ]
            for name, table in tables.items()
        }
        pruned_tables = {
            name: df if columns[name] else df.limit(0) for name, df in tables.items()
        }
        return unpivot_tables(pruned_tables, columns, [key]).withColumn(
            "table_name", normalize_text("table_name")
        )

    id_columns = [quote_identifier(key), *VARIABLE_KEYS]
    categorical_df = labeller.add_to(
        filter_non_null_answers(unpivot_mapped_columns(False))
    ).select(*id_columns, "label")
    numeric_df = unpivot_mapped_columns(True).where(
        "number IS NOT NULL OR text IS NOT NULL"
    )
    numeric_df = numeric_df.selectExpr(
        *id_columns, "coalesce(number, try_cast(text AS double)) AS number_value"
    )
    return categorical_df.unionByName(numeric_df, allowMissingColumns=True)
