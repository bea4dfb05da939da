"""Identify a table's categorical columns and replace their answer codes with labels."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.conventions import KEY_CANDIDATES, ROW_ID
from answermill.functions.codes import cell_text_sql
from answermill.functions.text import normalize_name, quote_identifier, text_columns
from answermill.operators.code_lists import CodeLists, read_code_lists
from answermill.sources.scratch import checkpoint

# Measurement columns are inferred from the codebook's range rows, so a missing row changes a
# table's schema. Tables that need a stable schema can declare those columns instead, by table name.
MeasurementsByTable = Mapping[str, Collection[str]]


@dataclass(frozen=True)
class TableCoding:
    """The roles and code lists of one table's columns, using the table's original column names."""

    table_name: str
    key: str | None
    categorical: list[str]
    numeric: list[str]
    is_translatable: bool
    code_lists: CodeLists

    @property
    def documented(self) -> list[str]:
        """The categorical columns that have codebook rows."""
        return [column for column in self.categorical if self.code_lists.of(column)]

    def column_order(self, df: DataFrame) -> list[str]:
        """Return the output column order: row id, key, categorical columns, measurements."""
        if not self.is_translatable:
            return df.columns
        row_id = [ROW_ID] if ROW_ID in df.columns else []
        return [*row_id, self.key, *self.categorical, *self.numeric]

    def translate(self, df: DataFrame) -> DataFrame:
        """Label the categorical columns, returning one row per input row."""
        if not self.is_translatable:
            return df
        return self.code_lists.select(df, self.column_order(df), self.categorical)

    def label(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Label the given columns in place, regardless of their role or whether a key exists."""
        return self.code_lists.select(df, df.columns, columns)


def translate(
    df: DataFrame,
    codebook: DataFrame,
    table_name: str,
    measurements: MeasurementsByTable | None = None,
) -> DataFrame:
    """Replace the codes in a table's categorical columns with their labels.

    Codes missing from the codebook are kept as text, and nulls are preserved. The key and the
    measurements are left unchanged, including special codes. A table with no codebook rows, no key
    or no categorical column is returned unchanged.
    """
    return read_table_coding(codebook, df, table_name, measurements).translate(df)


def read_table_coding(
    codebook: DataFrame,
    df: DataFrame,
    table_name: str,
    measurements: MeasurementsByTable | None = None,
) -> TableCoding:
    """Look up one table in the codebook."""
    return read_table_codings(codebook, {table_name: df}, measurements)[table_name]


def read_table_codings(
    codebook: DataFrame,
    tables: Mapping[str, DataFrame],
    measurements: MeasurementsByTable | None = None,
) -> dict[str, TableCoding]:
    """Look up any number of tables in one scan of the codebook."""
    declared_measurements = measurements or {}
    return {
        name: _assign_roles(
            name, tables[name].columns, code_lists, declared_measurements.get(name)
        )
        for name, code_lists in read_code_lists(codebook, tables).items()
    }


def find_key_column(columns: Sequence[str]) -> str | None:
    """Return the original name of the highest-priority key candidate in `columns`, if any."""
    columns_by_name = {normalize_name(column): column for column in columns}
    return next(
        (columns_by_name[name] for name in KEY_CANDIDATES if name in columns_by_name),
        None,
    )


def preview_translation(
    raw_df: DataFrame, translated_df: DataFrame, n_rows: int = 10
) -> DataFrame:
    """Return a table's first rows by key, both raw and translated, distinguished by `layer`.

    Both layers get a `row_no`, and raw codes are formatted as text so that the schemas match. With
    row ids, equal `row_no` values refer to the same row. Otherwise, each layer breaks ties by its
    own values.
    """
    raw_preview = checkpoint(_first_rows(raw_df, n_rows))
    if ROW_ID in raw_df.columns and ROW_ID in translated_df.columns:
        translated_preview = translated_df.join(
            F.broadcast(raw_preview.select(ROW_ID, "row_no")), ROW_ID
        )
    else:
        translated_preview = _first_rows(translated_df, n_rows)
    string_columns = set(text_columns(translated_df))
    text_exprs = {
        field.name: F.expr(cell_text_sql(field))
        for field in raw_df.schema
        if field.name in string_columns
    }
    output_columns = [
        "row_no",
        *map(quote_identifier, translated_df.drop(ROW_ID).columns),
    ]
    raw_preview = raw_preview.withColumns(text_exprs).selectExpr(
        "'raw' AS layer", *output_columns
    )
    return raw_preview.union(
        translated_preview.selectExpr("'translated'", *output_columns)
    )


def _first_rows(df: DataFrame, n_rows: int) -> DataFrame:
    key = find_key_column(df.columns)
    sort_columns = [
        quote_identifier(c)
        for c in sorted(df.columns, key=lambda c: (c != key, c == ROW_ID))
    ]
    return (
        df.orderBy(*sort_columns)
        .limit(n_rows)
        .agg(
            F.posexplode(F.sort_array(F.collect_list(F.struct(*sort_columns)))).alias(
                "slot", "row"
            )
        )
        .selectExpr("slot + 1 AS row_no", "row.*")
    )


def _assign_roles(
    table_name: str,
    columns: list[str],
    code_lists: CodeLists,
    declared_measurements: Collection[str] | None,
) -> TableCoding:
    key = find_key_column(columns)
    variables = [column for column in columns if column not in (key, ROW_ID)]
    if declared_measurements is None:
        numeric = [
            c for c in variables if any(entry.is_range for entry in code_lists.of(c))
        ]
    else:
        numeric = [c for c in variables if c in declared_measurements]
    categorical = [column for column in variables if column not in numeric]
    has_metadata = declared_measurements is not None or bool(code_lists.first_entries)
    is_translatable = has_metadata and key is not None and bool(categorical)
    return TableCoding(
        table_name, key, categorical, numeric, is_translatable, code_lists
    )
