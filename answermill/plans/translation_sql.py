"""DuckDB SQL implementations of the translation queries."""

from answermill.plans.common_sql import (
    CODEBOOK_CTE,
    LABELLED_CELLS_CTE,
    COLUMN_ROLES_CTE,
    cells,
    format_code_sql,
    column_types,
    normalize_text_sql,
    translated_table_sql,
)
from answermill.plans.translation import SLEEP_CODES, SLEEP_MEASUREMENTS
from answermill.sources.tables import SLEEP_TABLES

DEMOGRAPHIC_CODES = (
    "riagendr ridreth1 dmdedu dmdmar dmdlang dmdsite survey_years".split()
)
FOOD_CODES = "drxday drxfdcd drxmc drxmeal drxsrc drxnote".split()
_LAB_ORDER_BY = ", ".join(f"{name} NULLS FIRST" for name in column_types("urine_lab"))

TRANSLATED_DEMOGRAPHICS = f"""
WITH {CODEBOOK_CTE}, {cells(["demographics"])}, {LABELLED_CELLS_CTE}
SELECT seqn, {", ".join(DEMOGRAPHIC_CODES)}, ridagemn, indratio, wtexam, sdstrat, sdpsu
FROM {translated_table_sql("demographics", DEMOGRAPHIC_CODES)}
"""

TRANSLATED_FOOD_RECORDS = f"""
WITH {CODEBOOK_CTE}, {cells(["food_records"])}, {LABELLED_CELLS_CTE}
SELECT seqn, {", ".join(FOOD_CODES)}, drxline, drxgrms, drxkcal, drxprot, drxsugr, drxsodi
FROM {translated_table_sql("food_records", FOOD_CODES)}
"""

LAB_PREVIEW = f"""
WITH {CODEBOOK_CTE}, {cells(["urine_lab"])}, {LABELLED_CELLS_CTE},
first_rows AS (
    SELECT *, row_number() OVER (ORDER BY {_LAB_ORDER_BY})::INT AS place
    FROM urine_lab_rows
    QUALIFY place <= 10
)
SELECT
    'raw' AS layer, place AS row_no, seqn,
    {format_code_sql("urdflag")} AS urdflag, {format_code_sql("urdstat")} AS urdstat,
    urxums, urxucr, urxvol, urxsod, urxmetal
FROM first_rows
UNION ALL
SELECT 'translated', place, seqn, urdflag, urdstat, urxums, urxucr, urxvol, urxsod, urxmetal
FROM {translated_table_sql("urine_lab", ["urdflag", "urdstat"])}
JOIN (SELECT row_no, place FROM first_rows) USING (row_no)
"""

LABELLED_LONG_ANSWERS = f"""
WITH {CODEBOOK_CTE}, {COLUMN_ROLES_CTE}, {cells()}, {LABELLED_CELLS_CTE}
SELECT table_name, seqn, variable_name, response, label
FROM labelled JOIN roles USING (table_name, variable_name)
WHERE role = 'categorical' AND response IS NOT NULL
"""

ANSWER_COUNTS = f"""
WITH {CODEBOOK_CTE}, {cells(["diabetes_answers"])}, {LABELLED_CELLS_CTE}
SELECT variable_name, label, count(*) AS n_rows
FROM labelled
WHERE variable_name = 'DIQ010' OR variable_name LIKE 'DQ%'
GROUP BY variable_name, label
"""

_POOLED_COLUMNS = ", ".join(
    f"max({value_expr}) FILTER (c.variable_name = '{column.upper()}') AS {column}"
    for value_expr, columns in [
        ("left(coalesce(usual, response), 256)", SLEEP_CODES),
        ("number", SLEEP_MEASUREMENTS),
    ]
    for column in columns
)

POOLED_SLEEP_DIARIES = f"""
WITH {cells(SLEEP_TABLES)},
wordings AS (
    SELECT
        {normalize_text_sql("table_name")} AS cycle, {normalize_text_sql("variable_name")} AS item,
        {normalize_text_sql("code_or_value")} AS code, {normalize_text_sql("value_description")} AS folded, value_description
    FROM sleep_codebook
    WHERE cycle IN ('SLEEP_I', 'SLEEP_J', 'SLEEP_K') AND folded IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cycle, item, code ORDER BY folded DESC, value_description DESC)
),
winners AS (
    SELECT item, code, arg_max(value_description, cycle) AS usual
    FROM wordings
    GROUP BY item, code, folded
    QUALIFY 1 = row_number() OVER (PARTITION BY item, code ORDER BY count(*) DESC, folded)
)
SELECT table_name, seqn, {_POOLED_COLUMNS}
FROM cells c LEFT JOIN winners ON item = c.variable_name AND code = {normalize_text_sql("response")}
GROUP BY table_name, row_no, seqn
"""
