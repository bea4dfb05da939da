"""Profile row, null and value counts. Each column is scanned once, regardless of table width."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.conventions import MISSING_CODE, ROW_ID
from answermill.functions.expressions import string_array_literal
from answermill.functions.text import array_sql, quote_identifier
from answermill.operators.codebook import VARIABLE_KEYS
from answermill.operators.reshape import (
    Tables,
    aggregate_cells,
    union_all,
    with_response,
)
from answermill.runtime import create_empty_df

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_PRECISION = 14

# Spark disables whole-stage codegen above 100 columns, so wide tables are read in column batches.
COLUMNS_PER_BATCH = 64


def variable_columns(table: DataFrame) -> list[str]:
    """Return a table's column names, excluding the generated row id."""
    return [column for column in table.columns if column != ROW_ID]


def count_rows(tables: Tables) -> DataFrame:
    """Return (table_name, n_rows) for each table."""
    counts = [table.agg(F.lit(name), F.count("*")) for name, table in tables.items()]
    return union_all([create_empty_df("table_name string, n_rows bigint"), *counts])


def count_nulls(tables: Tables) -> DataFrame:
    """Return (table_name, variable_name, n_rows, n_null) for each column of each table."""
    return _aggregate_per_column(
        tables, n_rows="count(*)", n_values="count({column})"
    ).selectExpr(*VARIABLE_KEYS, "n_rows", "n_rows - n_values AS n_null")


def estimate_distinct(tables: Tables) -> DataFrame:
    """Return each column's non-null count (`n_values`) and HyperLogLog `approx_distinct`."""
    hash_sql = "if({column} IS NULL, NULL, xxhash64({column}))"
    estimate_sql = (
        f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {SKETCH_PRECISION}))"
    )
    return _aggregate_per_column(
        tables, n_values="count({column})", approx_distinct=estimate_sql
    )


def count_distinct(tables: Tables) -> DataFrame:
    """Return n_rows, n_null and the exact `n_distinct` for each column of each non-empty table."""
    is_null = "number IS NULL AND text IS NULL"
    return (
        aggregate_cells(
            tables, {name: variable_columns(table) for name, table in tables.items()}
        )
        .groupBy(*VARIABLE_KEYS)
        .agg(
            F.expr("sum(n_cells) AS n_rows"),
            F.expr(f"sum(if({is_null}, n_cells, 0)) AS n_null"),
            F.expr(f"count_if(NOT ({is_null})) AS n_distinct"),
        )
    )


def tabulate_codes(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a codebook-style frequency table, with cumulative counts by ascending code, nulls last."""
    window_spec = (
        "PARTITION BY variable_name ORDER BY number NULLS LAST, text NULLS LAST"
    )
    counts = aggregate_cells({"": table}, {"": columns})
    cumulative_counts = counts.selectExpr(
        "*", f"sum(n_cells) OVER ({window_spec}) AS cumulative"
    )
    code_sql = f"coalesce(response, '{MISSING_CODE}') AS code"
    return with_response(cumulative_counts).selectExpr(
        "variable_name", code_sql, "n_cells AS n_rows", "cumulative"
    )


def _aggregate_per_column(tables: Tables, **aggregates: str) -> DataFrame:
    """Apply bigint SQL aggregates, templated on `{column}`, to every column of every table."""
    if not tables:
        fields = [f"{name} string" for name in VARIABLE_KEYS] + [
            f"{name} bigint" for name in aggregates
        ]
        return create_empty_df(", ".join(fields))

    def aggregate_batch(table_name: str, columns: list[str]) -> DataFrame:
        return tables[table_name].agg(
            F.lit(table_name).alias("table_name"),
            string_array_literal(column.upper() for column in columns).alias(
                "variable_name"
            ),
            *(
                F.expr(
                    array_sql(sql.format(column=quote_identifier(c)) for c in columns)
                ).alias(name)
                for name, sql in aggregates.items()
            ),
        )

    summaries = union_all(
        aggregate_batch(name, columns[start : start + COLUMNS_PER_BATCH])
        for name, columns in zip(tables, map(variable_columns, tables.values()))
        for start in range(0, len(columns), COLUMNS_PER_BATCH)
    )
    return summaries.select(
        "table_name", F.inline(F.arrays_zip("variable_name", *aggregates))
    )
