"""DuckDB SQL implementations of the data profiles and codebook checks."""

from answermill.plans.common_sql import (
    CODEBOOK_CTE,
    COLUMN_ROLES_CTE,
    cells,
    normalize_text_sql,
)
from answermill.sources.tables import RESPONDENT_TABLES

_VARIABLE_JOIN_CONDITION = (
    "b.table_name = c.table_name AND b.variable_name = c.variable_name"
)
_CODE_JOIN_CONDITION = (
    f"{_VARIABLE_JOIN_CONDITION} AND b.code = {normalize_text_sql('c.response')}"
)
_IS_SPECIAL_CODE = (
    f"EXISTS (SELECT 1 FROM book b WHERE {_CODE_JOIN_CONDITION} AND NOT b.is_range)"
)

NULL_PROFILE = f"""
WITH {CODEBOOK_CTE}, {COLUMN_ROLES_CTE}, {cells()}
SELECT
    table_name, variable_name,
    count(row_no) AS n_rows,
    count(row_no) - count(response) AS n_null,
    n_null / nullif(n_rows, 0) AS null_share
FROM roles LEFT JOIN cells USING (table_name, variable_name)
GROUP BY table_name, variable_name
"""

CODE_FREQUENCIES = f"""
WITH {cells(["diabetes_answers"])}
SELECT
    variable_name,
    coalesce(response, '.') AS code,
    count(*) AS n_rows,
    sum(count(*)) OVER (PARTITION BY variable_name ORDER BY min(number) NULLS LAST)::BIGINT
        AS cumulative
FROM cells
WHERE variable_name = 'DIQ010' OR variable_name LIKE 'DQ%'
GROUP BY variable_name, response
"""

MEASURE_SUMMARY = f"""
WITH {CODEBOOK_CTE}, {COLUMN_ROLES_CTE}, {cells()},
judged AS (
    SELECT *, CASE WHEN NOT is_special THEN number END AS valid
    FROM (SELECT *, {_IS_SPECIAL_CODE} AS is_special FROM cells c)
)
SELECT
    table_name, variable_name,
    count(row_no) - count(number) AS n_null,
    count(*) FILTER (is_special) AS n_special,
    count(valid) AS n_valid,
    min(valid) AS min_value,
    median(valid) AS median_value,
    max(valid) AS max_value,
    avg(valid) AS mean_value,
    stddev_samp(valid) AS sd_value
FROM roles LEFT JOIN judged USING (table_name, variable_name)
WHERE role = 'numeric' AND data_type = 'double'
GROUP BY table_name, variable_name
"""

OUT_OF_RANGE_VALUES = f"""
WITH {CODEBOOK_CTE}, {COLUMN_ROLES_CTE}, {cells()},
ranges AS (
    SELECT
        table_name, variable_name,
        try_cast(split_part(code, ' ', 1) AS DOUBLE) AS low,
        try_cast(split_part(code, ' ', 3) AS DOUBLE) AS high
    FROM book
    WHERE is_range AND regexp_full_match(code, '-?[0-9]+(\\.[0-9]+)? TO -?[0-9]+(\\.[0-9]+)?')
),
judged AS (
    SELECT
        *,
        CASE WHEN NOT {_IS_SPECIAL_CODE} AND NOT EXISTS (
            SELECT 1 FROM ranges b WHERE {_VARIABLE_JOIN_CONDITION} AND c.number BETWEEN low AND high
        ) THEN number END AS outside
    FROM cells c
)
SELECT
    table_name, variable_name,
    count(number) AS n_values,
    count(outside) AS n_outside,
    min(outside) AS min_outside,
    max(outside) AS max_outside
FROM roles LEFT JOIN judged USING (table_name, variable_name)
WHERE role = 'numeric' AND data_type = 'double'
GROUP BY table_name, variable_name
"""

UNMATCHED_CODES = f"""
WITH {CODEBOOK_CTE}, {COLUMN_ROLES_CTE}, {cells()}
SELECT
    table_name, variable_name, {normalize_text_sql("response")} AS code,
    count(*) AS n_rows, count(DISTINCT seqn) AS n_respondents, min(seqn) AS first_seqn
FROM cells c JOIN roles USING (table_name, variable_name)
WHERE role = 'categorical' AND is_documented AND variable_name != 'DRXNOTE'
    AND response IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM book b WHERE {_CODE_JOIN_CONDITION} AND value_description IS NOT NULL)
GROUP BY ALL
"""

CODEBOOK_COUNT_MISMATCHES = f"""
WITH {CODEBOOK_CTE}, {COLUMN_ROLES_CTE}, {cells()},
both_sides AS (
    SELECT table_name, variable_name, coalesce({normalize_text_sql("response")}, '.') AS code, 0 AS p, 1 AS o
    FROM cells
    UNION ALL
    SELECT table_name, variable_name, code, coalesce(code_count, 0), 0
    FROM book
    WHERE code IS NOT NULL
)
SELECT table_name, variable_name, code, sum(p)::BIGINT AS published, sum(o)::BIGINT AS observed
FROM both_sides JOIN roles USING (table_name, variable_name)
WHERE role = 'categorical' AND is_documented
GROUP BY table_name, variable_name, code
HAVING sum(p) != sum(o)
"""

SKIP_PATTERN_VIOLATIONS = f"""
WITH {CODEBOOK_CTE}, {COLUMN_ROLES_CTE}, {cells(["diabetes_answers"])},
asked AS (SELECT variable_name, position FROM roles WHERE table_name = 'DIABETES_ANSWERS'),
rules AS (
    SELECT DISTINCT
        b.variable_name, code, skip_to_item, a.position AS start,
        coalesce(t.position, (SELECT count(*) + 1 FROM asked)) AS stop
    FROM book b
    JOIN asked a USING (variable_name)
    LEFT JOIN asked t ON t.variable_name = skip_to_item AND t.position > a.position
    WHERE table_name = 'DIABETES_ANSWERS' AND code IS NOT NULL AND skip_to_item IS NOT NULL
),
answered AS (
    SELECT row_no, list(position) AS positions FROM cells WHERE response IS NOT NULL GROUP BY row_no
)
SELECT
    r.variable_name, code, skip_to_item,
    (stop - start - 1)::INT AS n_skipped_columns,
    count(row_no) AS n_triggered,
    count(*) FILTER (list_has_any(positions, range(start + 1, stop))) AS n_violating
FROM rules r
LEFT JOIN (cells JOIN answered USING (row_no)) c
    ON c.variable_name = r.variable_name AND {normalize_text_sql("c.response")} = code
GROUP BY r.variable_name, code, skip_to_item, start, stop
"""

RESPONDENT_KEY_INTEGRITY = " UNION ALL ".join(f"""
SELECT
    '{table.upper()}' AS table_name,
    count(*) AS n_rows,
    count(*) - count(seqn) AS n_null_keys,
    count(DISTINCT seqn) AS n_keys,
    count(DISTINCT seqn) FILTER (n > 1) AS n_repeated_keys,
    coalesce(max(n), 0) AS max_rows_per_key,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_surplus_rows,
    (SELECT count(DISTINCT seqn) FROM {table} t ANTI JOIN demographics d USING (seqn))
        AS n_orphan_keys
FROM (SELECT seqn, count(seqn) OVER (PARTITION BY seqn) AS n FROM {table})
""" for table in RESPONDENT_TABLES)
