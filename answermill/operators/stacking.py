"""Union a table's files despite schema drift: added, dropped, reordered or retyped columns."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from answermill.conventions import KEY_CANDIDATES, ROW_ID
from answermill.functions.codes import code_text_sql
from answermill.functions.text import quote_identifier, remove_crlf_sql
from answermill.runtime import collect_bounded
from answermill.sources.transport import NUMBER_TYPE, TEXT_TYPE, explode_file_variables
from answermill.sources.transport_records import decode_columns

CYCLE_COLUMN = "YEARS"


class TypeConflictError(ValueError):
    """A column is numeric in some files of a table and text in others."""


@dataclass(frozen=True)
class UnionRules:
    """Rules for known irregularities in the publisher's files.

    `text_columns` are (table, column) pairs read as text regardless of a file's declared type. The
    tables in `cycle_tables` pool all cycles, so their rows get a column with their file's years.
    """

    text_columns: Sequence[tuple[str, str]] = (("PSA", "KID221"),)
    cycle_tables: Sequence[str] = ("DEMO",)
    key_candidates: Sequence[str] = KEY_CANDIDATES


@dataclass(frozen=True)
class TableSchema:
    """The merged schema of a table: its columns in order, each with the types found in its files.

    `fingerprint` is a hash of the rules and the readable source files, independent of file order.
    """

    table_name: str
    columns: dict[str, set[str]]
    has_records: bool
    rules: UnionRules
    fingerprint: str

    @property
    def clashes(self) -> list[str]:
        """The columns with a type conflict that no rule resolves."""
        return [
            name
            for name, types in self.columns.items()
            if len(types) > 1 and not self._is_declared_text(name)
        ]

    def only(self, names: Sequence[str]) -> TableSchema:
        """Prune the schema to `names` plus the columns to validate. No others are decoded."""
        required = {*map(str.upper, names), *self.clashes, *self._keys()}
        return replace(
            self, columns={n: t for n, t in self.columns.items() if n in required}
        )

    def after(self, existing_schema: StructType) -> TableSchema:
        """Return the merged schema of an existing table after these files are appended to it."""
        columns = {
            field.name: {
                "string" if isinstance(field.dataType, StringType) else "double"
            }
            for field in existing_schema
            if field.name != ROW_ID
        }
        for name, types in self.columns.items():
            columns[name] = columns.get(name, set()) | types
        return replace(self, columns=columns, has_records=True)

    def decode(self, blocks: DataFrame) -> DataFrame:
        """Decode this table's blocks into cleaned columns, leaving the keys as doubles."""
        if self.clashes:
            raise TypeConflictError(
                f"{self.table_name} has number and text in {self.clashes}"
            )
        column_specs, select_exprs = {}, []
        for index, (name, types) in enumerate(self.columns.items()):
            number_alias = f"number_{index}"
            text_alias = f"text_{index}"
            if self.table_name in self.rules.cycle_tables and name == CYCLE_COLUMN:
                value_sql = remove_crlf_sql("survey_years")
            elif self._is_declared_text(name):
                column_specs |= {
                    number_alias: (name, NUMBER_TYPE),
                    text_alias: (name, TEXT_TYPE),
                }
                value_sql = f"coalesce({remove_crlf_sql(text_alias)}, {code_text_sql(number_alias)})"
            elif "string" in types:
                column_specs[text_alias], value_sql = (
                    name,
                    TEXT_TYPE,
                ), remove_crlf_sql(text_alias)
            else:
                column_specs[number_alias], value_sql = (
                    name,
                    NUMBER_TYPE,
                ), number_alias
            select_exprs.append(f"{value_sql} AS {quote_identifier(name)}")
        return decode_columns(blocks, ["survey_years"], column_specs).selectExpr(
            *select_exprs
        )

    def bad_key_sql(self) -> str:
        """Return a SQL predicate for decoded records with a key that is not a 64-bit integer."""
        return " OR ".join(_is_fractional_sql(key) for key in self._keys()) or "false"

    def with_whole_keys(self, decoded_df: DataFrame) -> DataFrame:
        """Cast keys to bigint. This truncates fractions, so the caller must check `bad_key_sql`."""
        return decoded_df.withColumns(
            {k: F.col(quote_identifier(k)).try_cast("bigint") for k in self._keys()}
        )

    def _keys(self) -> list[str]:
        return [
            key
            for key in self.rules.key_candidates
            if self.columns.get(key) == {"double"} and not self._is_declared_text(key)
        ]

    def _is_declared_text(self, name: str) -> bool:
        return (self.table_name, name) in self.rules.text_columns


def list_file_columns(
    file_metadata: DataFrame, rules: UnionRules = UnionRules()
) -> DataFrame:
    """Return one row per column of each readable file, including the added cycle column."""
    cycle_variable = F.expr(
        f"named_struct('name', '{CYCLE_COLUMN}', 'label', string(NULL), "
        f"'type', {TEXT_TYPE}, 'length', 0, 'offset', 0)"
    )
    is_cycle_table = F.col("table_name").isin(list(rules.cycle_tables))
    variables = F.when(
        is_cycle_table, F.array_append("variables", cycle_variable)
    ).otherwise(F.col("variables"))
    file_hash = F.xxhash64("file_id", "survey_years", "n_bytes", "content_mark")
    enriched = file_metadata.withColumns(
        {"variables": variables, "file_hash": file_hash}
    )
    passthrough_columns = {
        "file_id",
        _file_order_column(file_metadata),
        "table_name",
        "n_records",
        "file_hash",
    }
    return explode_file_variables(enriched, *sorted(passthrough_columns))


def build_variable_inventory(
    file_metadata: DataFrame, rules: UnionRules = UnionRules()
) -> DataFrame:
    """Return (variable_name, table_name, file_id) for every column of every readable file."""
    return list_file_columns(file_metadata, rules).select(
        "variable_name", "table_name", "file_id"
    )


def aggregate_table_columns(file_columns: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate file columns to one row per table column. `position` sorts by first appearance."""
    return file_columns.groupBy("table_name", "variable_name").agg(
        F.min(F.struct(_file_order_column(file_columns), "ordinal")).alias("position"),
        F.collect_set("data_type").alias("data_types"),
        F.bool_or(F.col("n_records") > 0).alias("has_records"),
        *aggregates,
    )


def read_table_schemas(
    file_metadata: DataFrame, rules: UnionRules = UnionRules()
) -> dict[str, TableSchema]:
    """Return the merged schema of every table that has a readable file."""
    files_hash = F.bit_xor("file_hash").alias("files")
    rows = collect_bounded(
        aggregate_table_columns(list_file_columns(file_metadata, rules), files_hash),
        "table columns",
    )
    columns_by_table = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.table_name, row.position)):
        columns_by_table[row.table_name].append(row)
    return {
        name: TableSchema(
            table_name=name,
            columns={row.variable_name: set(row.data_types) for row in columns},
            has_records=any(row.has_records for row in columns),
            rules=rules,
            fingerprint=hashlib.sha256(
                f"{rules} {sorted(c.files for c in columns)}".encode()
            ).hexdigest(),
        )
        for name, columns in columns_by_table.items()
    }


def summarise_schema_drift(readable_files: DataFrame) -> DataFrame:
    """Summarise file counts, types, byte lengths and cycles per table and variable."""
    n_files = F.col("n_files")
    n_text = F.col("n_text")
    variable_stats = (
        explode_file_variables(readable_files, "table_name", "survey_years")
        .groupBy("table_name", "variable_name")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("ordinal") == 1).alias("n_first"),
            F.count_if(F.col("data_type") == "string").alias("n_text"),
            F.min("byte_length").alias("min_length"),
            F.max("byte_length").alias("max_length"),
            F.min("survey_years").alias("first_cycle"),
            F.max("survey_years").alias("last_cycle"),
        )
    )
    # Every file has exactly one first variable, so no second scan is needed to count the files.
    n_table_files = F.expr("sum(n_first) OVER (PARTITION BY table_name)")
    return variable_stats.select(
        "table_name",
        "variable_name",
        n_files,
        (n_table_files - n_files).alias("n_absent"),
        n_text,
        ((n_text > 0) & (n_text < n_files)).alias("type_clash"),
        "min_length",
        "max_length",
        "first_cycle",
        "last_cycle",
    )


def _file_order_column(files: DataFrame) -> str:
    """Return the name of the column that sorts files in the publisher's listing order."""
    return "list_place" if "list_place" in files.columns else "file_id"


def _is_fractional_sql(key: str) -> str:
    column = quote_identifier(key)
    return f"({column} != rint({column}) OR abs({column}) >= power(2, 63))"
