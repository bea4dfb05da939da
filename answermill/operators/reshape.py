"""Reshape between wide tables and long tables with one row per cell."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answermill.conventions import ROW_ID
from answermill.functions.codes import (
    convert_to_code_text,
    cell_sql,
    is_handled_as_double,
    label_sql,
)
from answermill.functions.expressions import string_array_literal
from answermill.functions.text import (
    array_sql,
    normalize_text,
    greatest_text_sql,
    quote_identifier,
)
from answermill.operators.codebook import VARIABLE_KEYS, deduplicate_codes
from answermill.operators.skew import LookupTable
from answermill.runtime import create_empty_df, create_small_df

# The value columns of a long table. Each cell populates at most one of them.
CELL = ["number", "text"]

Tables = Mapping[str, DataFrame]
ColumnsByTable = Mapping[str, Sequence[str]]


def with_row_id(df: DataFrame, start: int = 0) -> DataFrame:
    """Add a unique `row_id` of at least `start`, since keys and even whole rows can be duplicated.

    The ids need no shuffle, but are not stable across evaluations: materialise the result before
    joining on them.
    """
    if ROW_ID in (column.lower() for column in df.columns):
        raise ValueError(f"the table already has a column {ROW_ID}")
    return df.withColumn(ROW_ID, F.monotonically_increasing_id() + start)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables with the same columns pairwise, which keeps planning fast for many inputs."""
    level = list(tables)
    while len(level) > 1:
        pairs = [left.union(right) for left, right in zip(level[::2], level[1::2])]
        level = pairs + level[2 * len(pairs) :]
    return level[0]


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, nulls included: variable_name, `id_columns`, number and text.

    Each value goes in either `number` or `text`. Leaving doubles unformatted lets callers
    aggregate first and format only the few distinct values.
    """
    return unpivot_tables({"": df}, {"": columns}, id_columns).drop("table_name")


def unpivot_tables(
    tables: Tables, columns: ColumnsByTable, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot several tables as in `unpivot_cells` and union them, adding `table_name`."""
    return _resolve_variable_names(
        *_unpivot_with_variable_index(tables, columns, id_columns)
    )


def aggregate_cells(
    tables: Tables,
    columns: ColumnsByTable,
    group_by: Sequence[str] = (),
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_cells` and sum `sum_columns` per variable, cell value and `group_by` columns.

    Variables are grouped by index and their names resolved afterwards, which is much faster than
    grouping by name.
    """
    cells, variables = _unpivot_with_variable_index(
        tables, columns, [*group_by, *sum_columns]
    )
    totals = [
        F.expr(f"sum({name}) AS {name}") for name in map(quote_identifier, sum_columns)
    ]
    grouped = cells.groupBy("_slot", *group_by, *CELL).agg(
        F.expr("count(*) AS n_cells"), *totals
    )
    return _resolve_variable_names(grouped, variables)


def list_variables(spark: SparkSession, columns: ColumnsByTable) -> DataFrame:
    """Return the (table_name, variable_name) pairs that `unpivot_tables` assigns to `columns`."""
    pairs = [
        (name, column.upper())
        for name, selected in columns.items()
        for column in selected
    ]
    return create_small_df(spark, pairs, "table_name string, variable_name string")


def with_response(cells: DataFrame) -> DataFrame:
    """Replace `number` and `text` with a `response` column of code text, preserving nulls."""
    formatted = convert_to_code_text(cells, "number")
    return formatted.selectExpr(
        "* EXCEPT (number, text)", "coalesce(text, number) AS response"
    )


def filter_non_null_answers(cells: DataFrame) -> DataFrame:
    """Return the non-null cells with their `response`."""
    return with_response(cells.where("number IS NOT NULL OR text IS NOT NULL"))


def to_long(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null answer: `id_columns`, variable_name and `response`."""
    answers = filter_non_null_answers(unpivot_cells(df, columns, id_columns))
    return answers.select(
        *map(quote_identifier, id_columns), "variable_name", "response"
    )


class LongFormatLabeller:
    """Labels long-format answers using the codebook entries of the given tables."""

    def __init__(self, codebook: DataFrame, tables: Iterable[str]):
        entries = deduplicate_codes(codebook, tables).selectExpr(
            *VARIABLE_KEYS, "code AS _code", "struct(label, rival) AS _entry"
        )
        self._lookup = LookupTable(entries, [*VARIABLE_KEYS, "_code"])

    def add_to(self, answers: DataFrame, label_column: str = "label") -> DataFrame:
        """Add the label of each (table_name, variable_name, response) without duplicating rows."""
        joined = self._lookup.join_to(
            answers.withColumn("_code", normalize_text("response"))
        )
        return joined.selectExpr(
            *map(quote_identifier, answers.columns),
            f"{label_sql('response', '_entry')} AS {quote_identifier(label_column)}",
        )


def to_wide(answers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot to one row per row id that has answers, taking each variable's maximum `label`."""
    return (
        answers.groupBy(ROW_ID)
        .pivot("variable_name", [column.upper() for column in columns])
        .agg(F.expr(greatest_text_sql("label")))
        .toDF(ROW_ID, *columns)
    )


def restore_source_rows(wide_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Join pivoted rows back to the source, restoring its other columns and rows with no answers.

    The join key is the row id, so duplicate and null keys neither drop nor duplicate rows.
    """
    pivoted_columns = [column for column in wide_df.columns if column != ROW_ID]
    return source_df.drop(*pivoted_columns).join(wide_df, ROW_ID, "left")


def _unpivot_with_variable_index(
    tables: Tables, columns: ColumnsByTable, id_columns: Sequence[str]
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Return the unpivoted cells and the list of (table, variable) names that `_slot` indexes."""
    quoted_ids = [quote_identifier(name) for name in id_columns]
    parts = []
    variables = []
    for name, selected in columns.items():
        fields = {field.name: field for field in tables[name].schema}
        numeric_fields = [
            fields[column]
            for column in selected
            if is_handled_as_double(fields[column])
        ]
        text_fields = [
            fields[column]
            for column in selected
            if not is_handled_as_double(fields[column])
        ]
        padded_numbers_sql = array_sql(
            [*map(cell_sql, numeric_fields), *["NULL"] * len(text_fields)]
        )
        arrays_df = tables[name].selectExpr(
            *quoted_ids,
            f"cast({padded_numbers_sql} AS array<double>) AS _numbers",
            f"cast({array_sql(map(cell_sql, text_fields))} AS array<string>) AS _texts",
        )
        # An outer explode stops the optimizer from rebuilding each array to check if it is empty.
        explode_fn = "posexplode_outer" if selected else "posexplode"
        text_sql = (
            f"get(_texts, _index - {len(numeric_fields)})"
            if text_fields
            else "string(NULL)"
        )
        parts.append(
            arrays_df.selectExpr(
                "*", f"{explode_fn}(_numbers) AS (_index, number)"
            ).selectExpr(
                f"_index + {len(variables)} AS _slot",
                *quoted_ids,
                "number",
                f"{text_sql} AS text",
            )
        )
        variables += [
            (name, field.name.upper()) for field in numeric_fields + text_fields
        ]
    return (
        union_all(parts or [create_empty_df("_slot int, number double, text string")]),
        variables,
    )


def _resolve_variable_names(
    cells: DataFrame, variables: list[tuple[str, str]]
) -> DataFrame:
    index = F.col("_slot")
    table_name = string_array_literal(table for table, _ in variables)[index].alias(
        "table_name"
    )
    variable_name = string_array_literal(variable for _, variable in variables)[
        index
    ].alias("variable_name")
    return cells.select(table_name, variable_name, "*").drop("_slot")
