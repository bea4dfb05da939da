"""SQL UDFs that expose code-to-label translation to SQL-only users.

    SELECT * FROM translate_demo() ORDER BY seqn LIMIT 10
    SELECT seqn, answer_label('DEMO', 'RIAGENDR', code_text(riagendr)) FROM raw_demo

The functions are defined in pure SQL. Spark inlines them into the calling query, so predicate
pushdown and column pruning reach the Parquet scan, and no Python worker is started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from answermill.functions.codes import (
    cell_sql,
    truncate_label_sql,
    is_handled_as_double,
    label_sql,
    format_double_sql,
    expand_exponent_sql,
)
from answermill.functions.text import (
    normalize_text_sql,
    quote_identifier,
    string_literal_sql,
)
from answermill.jobs.metadata import CODEBOOK
from answermill.operators.code_lists import MAX_INLINE_CODES
from answermill.operators.codebook import deduplicate_codes
from answermill.operators.translate import (
    TableCoding,
    MeasurementsByTable,
    read_table_codings,
)
from answermill.sources.publication import TableKey, select_sql
from answermill.sources.versions import TableVersion
from answermill.sources.warehouse import METADATA, RAW, Warehouse, sanitize_table_name

ENTRIES_VIEW = "codebook_entries"

# Maps each function name to its signature and body, in dependency order.
SCALAR_FUNCTIONS = {
    "without_exponent": f"(printed STRING) RETURNS STRING RETURN {expand_exponent_sql('printed')}",
    "code_text": f"(number DOUBLE) RETURNS STRING RETURN without_exponent({format_double_sql('number')})",
    "entry_label": f"""(answer STRING, entry STRUCT<label: STRING, rival: STRING>) RETURNS STRING
        RETURN {label_sql("answer", "entry")}""",
    "answer_label": f"""(of_table STRING, of_variable STRING, answer STRING) RETURNS STRING
        RETURN entry_label(answer, (
            SELECT first(struct(label, rival)) FROM {ENTRIES_VIEW}
            WHERE table_name = {normalize_text_sql("of_table")}
                AND variable_name = {normalize_text_sql("of_variable")}
                AND code = {normalize_text_sql("answer")}))""",
}


def register_sql_functions(
    warehouse: Warehouse, measurements: MeasurementsByTable | None = None
) -> None:
    """Register temporary SQL functions backed by the warehouse's stored codebook.

    - `code_text(number)` formats a number as the string used for codebook lookups.
    - `answer_label(table, variable, text)` returns the label for one answer.
    - `translate_<table>()`, one per Raw table, returns the same rows as `translate`.

    Like the published views, the functions are refreshed after every change made in this session.
    """

    def refresh_functions(table_key: TableKey) -> None:
        layer, name = table_key
        if table_key == (METADATA, CODEBOOK) and warehouse.has(*table_key):
            register_sql_functions(warehouse, measurements)
        elif layer == RAW:
            warehouse.spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS translate_{name}")
            changed_tables = {
                n: v
                for n, v in warehouse.tables(RAW).items()
                if sanitize_table_name(n) == name
            }
            _create_translated_views(warehouse, changed_tables, measurements)

    deduplicate_codes(warehouse.read(METADATA, CODEBOOK)).createOrReplaceTempView(
        ENTRIES_VIEW
    )
    for name, definition in SCALAR_FUNCTIONS.items():
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
    _create_translated_views(warehouse, warehouse.tables(RAW), measurements)
    warehouse.publication.follow("functions", refresh_functions)


def _create_translated_views(
    warehouse: Warehouse,
    versions: dict[str, TableVersion],
    measurements: MeasurementsByTable | None,
) -> None:
    tables = {name: version.read() for name, version in versions.items()}
    codebook_df = warehouse.read(METADATA, CODEBOOK)
    codings = read_table_codings(codebook_df, tables, measurements) if tables else {}
    for name, coding in codings.items():
        query = _translation_sql(coding, tables[name], select_sql(versions[name]))
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION translate_{sanitize_table_name(name)}() "
            f"RETURNS TABLE RETURN {query}"
        )


def _translation_sql(coding: TableCoding, df: DataFrame, source_sql: str) -> str:
    """Build a query with two projections: format codes as strings, then map those to labels."""
    if not coding.is_translatable:
        return source_sql

    def build_select(column_exprs: dict[str, str], subquery: str) -> str:
        names = coding.column_order(df)
        columns = (
            f"{column_exprs.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in names
        )
        return f"SELECT {', '.join(columns)} FROM ({subquery})"

    text_exprs = {name: _text_sql(df.schema[name]) for name in coding.categorical}
    return build_select(
        {name: _label_sql(coding, name) for name in text_exprs},
        build_select(text_exprs, source_sql),
    )


def _text_sql(field: StructField) -> str:
    return (
        f"code_text({cell_sql(field)})"
        if is_handled_as_double(field)
        else cell_sql(field)
    )


def _label_sql(coding: TableCoding, column: str) -> str:
    """Build a label lookup: an inline CASE for a short code list, or a join for a long one."""
    answer = quote_identifier(column)
    entries = coding.code_lists.of(column)
    if len(entries) > MAX_INLINE_CODES:
        return f"answer_label({string_literal_sql(coding.table_name)}, {string_literal_sql(column)}, {answer})"
    labels = {}
    for entry in (entry for entry in entries if entry.code is not None):
        if entry.label is not None:
            labels[entry.code] = string_literal_sql(entry.label)
        elif entry.rival is not None:
            conflict_struct = f"named_struct('label', string(NULL), 'rival', {string_literal_sql(entry.rival)})"
            labels[entry.code] = f"entry_label({answer}, {conflict_struct})"
    cases = " ".join(
        f"WHEN {string_literal_sql(code)} THEN {label}"
        for code, label in labels.items()
    )
    fallback = truncate_label_sql(answer)
    return (
        f"CASE {normalize_text_sql(answer)} {cases} ELSE {fallback} END"
        if cases
        else fallback
    )
