"""DuckDB SQL equivalents of the file manifest queries."""

EXCLUSION_LIST = """
SELECT table_name, reason FROM exclusions
UNION ALL
SELECT table_name, 'Limited Access' FROM source_files WHERE access_level = 'limited'
"""

TABLE_NAME_VARIANTS = """
SELECT
    upper(left(listed, 128)) AS table_name,
    count(*) AS n_files,
    count(DISTINCT listed) AS n_spellings,
    max(listed) AS last_spelling,
    max(length(listed)) > 128 AS is_cut
FROM (SELECT table_name AS listed FROM source_files WHERE access_level = 'public')
WHERE listed IS NOT NULL
GROUP BY ALL
"""

OVERLAPPING_NAMES = """
WITH names AS (SELECT table_name FROM source_files UNION SELECT table_name FROM table_docs)
SELECT pattern.table_name, count(*) AS n_also_excluded, min(other.table_name) AS first_also_excluded
FROM names pattern JOIN names other ON other.table_name != pattern.table_name
WHERE pattern.table_name != '' AND try(regexp_matches(other.table_name, pattern.table_name))
GROUP BY ALL
"""
