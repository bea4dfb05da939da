"""DuckDB reference SQL for the analyst queries, with explicit text normalization."""

DATA_DICTIONARY = """
WITH codes AS (
    SELECT *, upper(rtrim(table_name, ' ')) AS t, upper(rtrim(variable_name, ' ')) AS v,
        upper(rtrim(value_description, ' ')) AS d
    FROM codebook
), questions AS (
    SELECT
        upper(rtrim(replace(table_name, '"', ''), ' ')) AS t,
        upper(rtrim(replace(variable_name, '"', ''), ' ')) AS v,
        count(DISTINCT upper(rtrim(replace(english_text, '"', ''), ' '))) AS n_questions
    FROM variable_docs
    GROUP BY ALL
), years AS (
    SELECT upper(rtrim(replace(table_name, '"', ''), ' ')) AS t, min(begin_year) AS begin_year
    FROM table_docs
    GROUP BY ALL
), wordings AS (
    SELECT v, d, count(DISTINCT t) AS n_tables FROM codes GROUP BY ALL
)
SELECT table_name, variable_name, code_or_value, value_description,
    coalesce(d = 'RANGE OF VALUES', false) AS is_range,
    n_questions, begin_year, coalesce(n_tables, 0) AS n_tables
FROM codes JOIN questions USING (t, v) LEFT JOIN years USING (t) LEFT JOIN wordings USING (v, d)
"""
