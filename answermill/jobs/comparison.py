"""Compare two warehouses using only their stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from answermill.conventions import ROW_ID
from answermill.functions.codes import cell_text_sql
from answermill.functions.text import quote_identifier
from answermill.operators.difference import diff_fingerprints, diff_rows
from answermill.runtime import map_concurrently, create_small_df
from answermill.sources.warehouse import RAW, Warehouse

COMPARISON_SCHEMA = """
    table_name string, old_rows bigint, new_rows bigint, n_columns_added int,
    n_columns_dropped int, n_rows_added bigint, n_rows_removed bigint"""


def compare_layers(old: Warehouse, new: Warehouse, layer: str = RAW) -> DataFrame:
    """Count the added and removed columns and rows for each table in either warehouse.

    Rows are compared as multisets, so duplicates count. Values are equal if they have the same code
    text or are both null, and a missing column is treated as all nulls. Row IDs are ignored.
    Neither warehouse is modified.
    """
    old_tables = old.read_layer(layer)
    new_tables = new.read_layer(layer)

    def compare_table(name: str) -> tuple:
        return name, *_compare_tables(old_tables.get(name), new_tables.get(name))

    results = map_concurrently(
        new.spark, compare_table, sorted(old_tables.keys() | new_tables.keys())
    )
    return create_small_df(new.spark, results.values(), COMPARISON_SCHEMA)


def list_changes(
    old: Warehouse, new: Warehouse, name: str, layer: str = RAW
) -> DataFrame:
    """Return the rows added to or removed from a table, with their `old_count` and `new_count`.

    Both versions must have the same columns. Row IDs are ignored, and neither version is modified.
    """
    return diff_rows(
        *(warehouse.read(layer, name).drop(ROW_ID) for warehouse in (old, new))
    )


def _compare_tables(
    old_df: DataFrame | None, new_df: DataFrame | None
) -> tuple[int, ...]:
    old_fields = _get_fields_by_name(old_df)
    new_fields = _get_fields_by_name(new_df)
    type_changed = {
        name
        for name in old_fields.keys() & new_fields.keys()
        if old_fields[name].dataType != new_fields[name].dataType
    }
    aliases = {
        name: f"cell_{index}" for index, name in enumerate(old_fields | new_fields)
    }

    def align_schema(df: DataFrame, fields: dict[str, StructField]) -> DataFrame:
        columns = {
            name: F.col(quote_identifier(field.name)) for name, field in fields.items()
        }
        columns |= {name: F.expr(cell_text_sql(fields[name])) for name in type_changed}
        return df.select(
            *(columns.get(n, F.lit(None)).alias(alias) for n, alias in aliases.items())
        )

    n_old, n_new = (0 if df is None else df.count() for df in (old_df, new_df))
    n_added, n_removed = n_new, n_old
    if n_old and n_new:
        diff_df = diff_fingerprints(
            align_schema(old_df, old_fields), align_schema(new_df, new_fields)
        )
        sum_exprs = (f"zeroifnull(sum(greatest({sign}surplus, 0)))" for sign in "+-")
        n_added, n_removed = diff_df.selectExpr(*sum_exprs).first()
    return (
        n_old,
        n_new,
        len(new_fields.keys() - old_fields),
        len(old_fields.keys() - new_fields),
        n_added,
        n_removed,
    )


def _get_fields_by_name(df: DataFrame | None) -> dict[str, StructField]:
    fields = [] if df is None else df.schema
    return {field.name.upper(): field for field in fields if field.name != ROW_ID}
