"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from __future__ import annotations

from collections.abc import Sequence

from answermill.sources.tables import RESPONDENT_TABLES, SCHEMAS


def normalize_text_sql(expr: str) -> str:
    """Return SQL that trims trailing spaces and converts to upper case."""
    return f"upper(rtrim({expr}, ' '))"


def normalize_name_sql(expr: str) -> str:
    """Return SQL that removes double quotes and then applies `normalize_text_sql`."""
    return normalize_text_sql(f"""replace({expr}, '"', '')""")


def format_code_sql(expr: str) -> str:
    """Return SQL that formats a double as its shortest decimal string without an exponent."""
    abs_str = f"abs({expr})::VARCHAR"
    digits = f"replace(split_part({abs_str}, 'e', 1), '.', '')"
    exponent = f"split_part({abs_str}, 'e', 2)::INT"
    return f"""(CASE WHEN {expr} < 0 THEN '-' ELSE '' END || CASE
        WHEN {abs_str} LIKE '%e-%' THEN '0.' || repeat('0', -{exponent} - 1) || {digits}
        WHEN {abs_str} LIKE '%e%' THEN rpad({digits}, {exponent} + 1, '0')
        ELSE regexp_replace({abs_str}, '\\.0$', '') END)"""


def column_types(table: str) -> dict[str, str]:
    """Map an input table's column names to their data types, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


def cells(tables: Sequence[str] = RESPONDENT_TABLES) -> str:
    """Build CTEs that unpivot the given tables to one row per cell.

    `<table>_rows` adds a `row_no`, and `cells` holds each cell's numeric value and code string.
    """
    row_number_ctes, unpivot_queries = [], []
    for table in tables:
        structs = ", ".join(
            f"{{'variable_name': '{name.upper()}', 'position': {position}, "
            f"'number': {name if data_type == 'double' else 'NULL'}::DOUBLE, "
            f"'text': {'NULL' if data_type == 'double' else name}::VARCHAR}}"
            for position, (name, data_type) in enumerate(column_types(table).items(), 1)
        )
        row_number_ctes.append(
            f"{table}_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {table})"
        )
        unpivot_queries.append(
            f"SELECT '{table.upper()}' AS table_name, row_no, seqn, "
            f"unnest([{structs}], recursive := true) FROM {table}_rows"
        )
    return f"""{", ".join(row_number_ctes)},
cells AS (
    SELECT *, coalesce(text, {format_code_sql("number")}) AS response FROM ({" UNION ALL ".join(unpivot_queries)})
)"""


def translated_table_sql(table: str, columns: Sequence[str]) -> str:
    """Build a subquery over `<table>_rows` that replaces the codes in `columns` with labels.

    The enclosing query must include `LABELLED_CELLS_CTE`.
    """
    label_exprs = ", ".join(
        f"max(label) FILTER (variable_name = '{name.upper()}') AS {name}"
        for name in columns
    )
    return f"""(
    SELECT r.* EXCLUDE ({", ".join(columns)}), l.* EXCLUDE (row_no)
    FROM {table}_rows r
    JOIN (
        SELECT row_no, {label_exprs} FROM labelled WHERE table_name = '{table.upper()}' GROUP BY row_no
    ) l USING (row_no))"""


CODEBOOK_CTE = f"""book AS (
    SELECT
        {normalize_text_sql("table_name")} AS table_name,
        {normalize_text_sql("variable_name")} AS variable_name,
        {normalize_text_sql("code_or_value")} AS code,
        value_description,
        coalesce({normalize_text_sql("value_description")} = 'RANGE OF VALUES', false) AS is_range,
        code_count,
        {normalize_text_sql("skip_to_item")} AS skip_to_item
    FROM codebook
)"""

_COLUMN_METADATA_VALUES = ", ".join(
    f"('{table.upper()}', '{name.upper()}', {position}, '{data_type}')"
    for table in RESPONDENT_TABLES
    for position, (name, data_type) in enumerate(column_types(table).items(), 1)
)

COLUMN_ROLES_CTE = f"""roles AS (
    SELECT
        c.*,
        CASE
            WHEN c.variable_name = 'SEQN' THEN 'key'
            WHEN bool_or(is_range) THEN 'numeric'
            ELSE 'categorical'
        END AS role,
        count(is_range) > 0 AS is_documented
    FROM (VALUES {_COLUMN_METADATA_VALUES}) c(table_name, variable_name, position, data_type)
    LEFT JOIN book b USING (table_name, variable_name)
    GROUP BY c.table_name, c.variable_name, c.position, c.data_type
)"""

LABELLED_CELLS_CTE = f"""candidates AS (
    SELECT c.*, left(coalesce(b.value_description, c.response), 256) AS label
    FROM (SELECT DISTINCT table_name, variable_name, response FROM cells) c
    LEFT JOIN book b
        ON b.table_name = c.table_name
        AND b.variable_name = c.variable_name
        AND b.code = {normalize_text_sql("c.response")}
),
labelled AS (
    SELECT cells.*, label
    FROM cells
    LEFT JOIN (
        SELECT * FROM candidates
        QUALIFY 1 = row_number() OVER (
            PARTITION BY table_name, variable_name, response ORDER BY upper(label) DESC, label DESC
        )
    ) USING (table_name, variable_name, response)
)"""

COHORT_CTE = """cohort AS (
    SELECT *, urxums / nullif(urxucr * 10, 0) AS ratio, (2 - diq010)::INT AS diabetes_status
    FROM urine_lab JOIN demographics USING (seqn) JOIN diabetes_answers USING (seqn)
    WHERE diq010 IN (1, 2)
        AND urxums IS NOT NULL AND urxucr IS NOT NULL
        AND riagendr IS NOT NULL AND ridagemn IS NOT NULL AND ridreth1 IS NOT NULL
)"""
