"""DuckDB SQL equivalents of the catalog queries."""

from answermill.plans.common_sql import (
    CODEBOOK_CTE,
    normalize_name_sql,
    normalize_text_sql,
)

_CLEAN_NAMES_SQL = f"{normalize_name_sql('table_name')} AS table_name, {normalize_name_sql('variable_name')} AS variable_name"
_NON_NULL_NAMES_FILTER = "WHERE table_name IS NOT NULL AND variable_name IS NOT NULL"
_TABLES_CTE = f"""tables AS (
    SELECT {normalize_name_sql("table_name")} AS table_name, begin_year, end_year FROM table_docs
)"""
_LABELS_CTE = f"""wordings AS (
    SELECT table_name, variable_name, code, {normalize_text_sql("value_description")} AS wording, is_range
    FROM book {_NON_NULL_NAMES_FILTER} AND code IS NOT NULL AND value_description IS NOT NULL
)"""

VARIABLE_ROLES = f"""
WITH {CODEBOOK_CTE},
variables AS (
    SELECT
        *, list_position(['SEQN', 'SAMPLEID', 'DRXFDCD', 'DRXMC', 'POOLID'], variable_name) AS rank
    FROM (SELECT DISTINCT {_CLEAN_NAMES_SQL} FROM variable_docs {_NON_NULL_NAMES_FILTER})
)
SELECT
    table_name, variable_name,
    CASE
        WHEN rank = min(rank) OVER (PARTITION BY table_name) THEN 'key'
        WHEN bool_or(is_range) THEN 'numeric'
        ELSE 'categorical'
    END AS role,
    count(DISTINCT code) AS n_codes
FROM variables LEFT JOIN book USING (table_name, variable_name)
GROUP BY table_name, variable_name, rank
"""

COVERAGE_GAPS = f"""
WITH {_TABLES_CTE},
sightings AS (
    SELECT {_CLEAN_NAMES_SQL}, 'codebook' AS source FROM codebook {_NON_NULL_NAMES_FILTER}
    UNION SELECT {_CLEAN_NAMES_SQL}, 'docs' FROM variable_docs {_NON_NULL_NAMES_FILTER}
    UNION SELECT {_CLEAN_NAMES_SQL}, 'mappings' FROM variable_mappings {_NON_NULL_NAMES_FILTER}
)
SELECT * FROM (
    SELECT
        table_name, variable_name,
        bool_or(source = 'codebook') AS in_codebook,
        bool_or(source = 'docs') AS in_variable_docs,
        bool_or(source = 'mappings') AS in_mappings,
        EXISTS (SELECT 1 FROM tables t WHERE t.table_name = s.table_name) AS table_described
    FROM sightings s
    GROUP BY table_name, variable_name
)
WHERE NOT in_codebook OR NOT in_variable_docs OR NOT table_described
"""

VARIABLE_SEARCH = f"""
WITH {_TABLES_CTE},
hits AS (
    SELECT
        phrase, {_CLEAN_NAMES_SQL},
        coalesce(contains(lower(replace(sas_label, '"', '')), phrase), false) AS in_label,
        coalesce(contains(lower(replace(english_text, '"', '')), phrase), false) AS in_question
    FROM (SELECT *, unnest(['kidney', 'sugar level', 'at night']) AS phrase FROM variable_docs)
    {_NON_NULL_NAMES_FILTER}
)
SELECT
    phrase, table_name, variable_name,
    bool_or(h.in_label) AS in_label, bool_or(h.in_question) AS in_question,
    min(begin_year) AS begin_year, max(end_year) AS end_year
FROM hits h LEFT JOIN tables USING (table_name)
WHERE h.in_label OR h.in_question
GROUP BY phrase, table_name, variable_name
"""

VARIABLE_AVAILABILITY = f"""
WITH {_TABLES_CTE}
SELECT
    variable_name,
    count(DISTINCT table_name) AS n_tables,
    count(DISTINCT wording) AS n_wordings,
    count(DISTINCT begin_year)::INT AS n_cycles,
    nullif(array_to_string(list_sort(list_distinct(list(begin_year))), ','), '') AS begin_years
FROM (SELECT {_CLEAN_NAMES_SQL}, {normalize_name_sql("english_text")} AS wording FROM variable_docs {_NON_NULL_NAMES_FILTER})
LEFT JOIN tables USING (table_name)
GROUP BY variable_name
"""

CODEBOOK_CONFLICTS = f"WITH {CODEBOOK_CTE}, {_LABELS_CTE}" + " UNION ALL ".join(
    f"""
SELECT
    table_name, variable_name, '{conflict_type}' AS kind, {key_col} AS item,
    count(DISTINCT {value_col}) AS n_values, min({value_col}) AS least_value, max({value_col}) AS greatest_value
FROM wordings
WHERE NOT is_range
GROUP BY table_name, variable_name, {key_col}
HAVING n_values > 1
"""
    for conflict_type, key_col, value_col in (
        ("code_with_many_labels", "code", "wording"),
        ("label_with_many_codes", "wording", "code"),
    )
)

LABEL_DRIFT = f"""
WITH {CODEBOOK_CTE}, {_LABELS_CTE},
per_table AS (
    SELECT variable_name, code, table_name, max(wording) AS wording FROM wordings GROUP BY ALL
),
usual AS (
    SELECT
        variable_name, code, wording AS usual_wording,
        sum(count(*)) OVER (PARTITION BY variable_name, code)::BIGINT AS n_tables,
        count(*) AS n_usual
    FROM per_table
    GROUP BY variable_name, code, wording
    QUALIFY row_number() OVER (PARTITION BY variable_name, code ORDER BY n_usual DESC, wording) = 1
)
SELECT * FROM per_table JOIN usual USING (variable_name, code) WHERE wording != usual_wording
"""
