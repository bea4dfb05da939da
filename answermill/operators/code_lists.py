"""Map codes to labels across a wide table in one pass, with no shuffle and no Python UDFs.

Short code lists are inlined as literals in the query plan; only columns with long lists are
joined to their codebook entries. Numeric values are looked up by numeric key, so only unmatched
ones need to be formatted as strings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from answermill.functions.codes import (
    cell_sql,
    code_number_sql,
    code_text_sql,
    is_handled_as_double,
    label_sql,
)
from answermill.functions.expressions import nested_literal, let_sql
from answermill.functions.text import (
    array_sql,
    normalize_name,
    normalize_text_sql,
    quote_identifier,
    unused_prefix,
)
from answermill.operators.codebook import VARIABLE_KEYS, deduplicate_codes
from answermill.operators.skew import LookupTable
from answermill.runtime import create_small_df
from answermill.sources.scratch import checkpoint

# Lookup in a map literal is a linear scan, so a hash join is faster beyond this many codes.
MAX_INLINE_CODES = 48

# Up to this many columns use per-column codegen, which is fastest per row. Beyond that, the
# generated code is too large for the JVM to optimise, so they share one expression over an array.
MAX_COMPILED_COLUMNS = 8


class _CodeMatcher:
    """Builds the SQL that matches values of one data type to codes. Defaults to string keys."""

    name = "string"

    def cell(self, field: StructField) -> str:
        return cell_sql(field)

    def key_of_cell(self, cell: str) -> str:
        return normalize_text_sql(cell)

    def key_of_code(self, code: str) -> str:
        return code

    def label(self, cell: str, entry: str) -> str:
        return label_sql(cell, entry)

    def maps(self, index_maps: list[dict]) -> Column:
        return nested_literal(index_maps, "array<map<string, int>>")


class _DoubleCodeMatcher(_CodeMatcher):
    """Matcher for doubles. A code matches only if it equals the value's formatted code text."""

    name = "double"

    def key_of_cell(self, cell: str) -> str:
        return cell

    def key_of_code(self, code: str) -> str:
        return code_number_sql(code)

    def label(self, cell: str, entry: str) -> str:
        fallback_sql = let_sql("text", code_text_sql(cell), label_sql("text", entry))
        return f"if({cell} IS NULL, NULL, coalesce({entry}.label, {fallback_sql}))"

    def maps(self, index_maps: list[dict]) -> Column:
        map_args = (
            ", ".join(f"{self.name}('{k}'), {v}" for k, v in index_map.items())
            for index_map in index_maps
        )
        literal = array_sql(f"map({args})" for args in map_args)
        return F.expr(f"cast({literal} AS array<map<{self.name}, int>>)")


class _IntegerCodeMatcher(_DoubleCodeMatcher):
    """Matcher for integers, which could lose precision if cast to double."""

    name = "bigint"

    def cell(self, field: StructField) -> str:
        return f"bigint({quote_identifier(field.name)})"

    def key_of_code(self, code: str) -> str:
        parsed = f"try_cast({code} AS bigint)"
        return f"if(string({parsed}) = {code}, {parsed}, NULL)"

    def label(self, cell: str, entry: str) -> str:
        return label_sql(f"string({cell})", entry)


_CODE_MATCHERS = _TEXT, _NUMBER, _INTEGER = (
    _CodeMatcher(),
    _DoubleCodeMatcher(),
    _IntegerCodeMatcher(),
)


@dataclass(frozen=True)
class CodeLists:
    """One table's codebook entries as a DataFrame, plus each variable's first few on the driver.

    `first_entries` is selected with range rows ranked first, and is enough to determine a
    variable's role, hold a short code list in full and detect a long one. Variables that are not
    a column of any table are grouped under None.
    """

    entries: DataFrame
    first_entries: dict[str | None, list[Row]]

    def of(self, column: str) -> list[Row]:
        """Return a column's collected entries, or an empty list if it is not in the codebook."""
        return self.first_entries.get(normalize_name(column), [])

    def select(
        self, table: DataFrame, columns: Sequence[str], coded_columns: Sequence[str]
    ) -> DataFrame:
        """Select `columns` from a table, replacing codes with labels in `coded_columns`."""
        fields = {field.name: field for field in table.schema}
        label_exprs, inline_fields = {}, defaultdict(list)
        for field in (fields[name] for name in coded_columns):
            matcher = _get_code_matcher(field)
            if len(self.of(field.name)) > MAX_INLINE_CODES:
                entry_column = f"{unused_prefix(table)}entry"
                table = self._join_entries(table, field, entry_column)
                label_exprs[field.name] = matcher.label(
                    matcher.cell(field), entry_column
                )
            else:
                inline_fields[matcher].append(field)
        is_narrow = len(coded_columns) <= MAX_COMPILED_COLUMNS
        for matcher, matcher_fields in inline_fields.items():
            table, inline_exprs = self._inline_entries(
                table, matcher, matcher_fields, is_narrow
            )
            label_exprs.update(
                zip((field.name for field in matcher_fields), inline_exprs)
            )
        return table.selectExpr(
            *(
                f"{label_exprs.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
                for name in columns
            )
        )

    def _inline_entries(
        self,
        table: DataFrame,
        kind: _CodeMatcher,
        fields: list[StructField],
        is_narrow: bool,
    ) -> tuple[DataFrame, list[str]]:
        """Add the codebook entries of `fields`, which share the matcher `kind`, as literals.

        Returns the extended table and the SQL label expression for each field.
        """
        entries, index_maps = [], []
        for field in fields:
            rows = [row for row in self.of(field.name) if row[kind.name] is not None]
            index_maps.append(
                {row[kind.name]: index for index, row in enumerate(rows, len(entries))}
            )
            entries += [{"label": row.label, "rival": row.rival} for row in rows]
        prefix = f"{unused_prefix(table)}{kind.name}"
        table = table.withColumns(
            {
                f"{prefix}_entries": nested_literal(
                    entries, "array<struct<label string, rival string>>"
                ),
                f"{prefix}_slots": kind.maps(index_maps),
            }
        )

        def build_lookup_sql(cell: str, index_map: str) -> str:
            return kind.label(
                cell, f"get({prefix}_entries, {index_map}[{kind.key_of_cell(cell)}])"
            )

        cells = [kind.cell(field) for field in fields]
        if is_narrow:
            return table, [
                build_lookup_sql(cell, f"{prefix}_slots[{i}]")
                for i, cell in enumerate(cells)
            ]
        label_array_sql = f"zip_with({array_sql(cells)}, {prefix}_slots, (c, s) -> {build_lookup_sql('c', 's')})"
        labelled = table.withColumn(f"{prefix}_labels", F.expr(label_array_sql))
        return labelled, [f"{prefix}_labels[{i}]" for i in range(len(cells))]

    def _join_entries(
        self, table: DataFrame, field: StructField, name: str
    ) -> DataFrame:
        """Join the matching codebook entry to each value of `field`, as struct column `name`."""
        matcher = _get_code_matcher(field)
        join_key = f"{name}_key"
        entries = self.entries.where(
            F.col("variable_name") == normalize_name(field.name)
        ).selectExpr(
            f"{matcher.key_of_code('code')} AS {join_key}",
            f"struct(label, rival) AS {name}",
        )
        keyed = table.withColumn(
            join_key, F.expr(matcher.key_of_cell(matcher.cell(field)))
        )
        return LookupTable(entries.dropna(), [join_key]).join_to(keyed).drop(join_key)


def read_code_lists(
    codebook: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, CodeLists]:
    """Load the code lists of any number of tables in one codebook scan.

    The number of rows collected to the driver is bounded by the tables' schemas.
    """
    entries = checkpoint(deduplicate_codes(codebook, tables))
    column_names = {
        normalize_name(column) for table in tables.values() for column in table.columns
    }
    columns_df = create_small_df(
        codebook.sparkSession, zip(column_names), "column_name string"
    )
    rank_window = Window.partitionBy(*VARIABLE_KEYS).orderBy(F.desc("is_range"), "code")
    rows = (
        entries.join(
            F.broadcast(columns_df), F.expr("variable_name = column_name"), "left"
        )
        .withColumn("variable_name", F.col("column_name"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= MAX_INLINE_CODES + 1)
        .selectExpr(
            "*",
            *(
                f"{matcher.key_of_code('code')} AS {matcher.name}"
                for matcher in _CODE_MATCHERS
            ),
        )
        .collect()
    )
    first_entries = defaultdict(dict)
    for row in rows:
        first_entries[row.table_name].setdefault(row.variable_name, []).append(row)
    table_name = F.col("table_name")
    return {
        name: CodeLists(
            entries.where(table_name == normalized_name), first_entries[normalized_name]
        )
        for name, normalized_name in zip(tables, map(normalize_name, tables))
    }


def _get_code_matcher(field: StructField) -> _CodeMatcher:
    if isinstance(field.dataType, IntegralType):
        return _INTEGER
    return _NUMBER if is_handled_as_double(field) else _TEXT
