"""DuckDB SQL implementations of the ontology queries."""

from answermill.plans.common_sql import (
    CODEBOOK_CTE,
    LABELLED_CELLS_CTE,
    COLUMN_ROLES_CTE,
    cells,
    normalize_text_sql,
)

_TERM_LABELS_CTE = """names AS (
    SELECT subject_term AS term, min(object_value) AS term_label
    FROM ontology_links
    WHERE link_kind = 'label' AND subject_term IS NOT NULL
    GROUP BY subject_term
)"""

_MAPPINGS_CTE = f"""mapped AS (
    SELECT
        {normalize_text_sql("table_name")} AS table_name,
        {normalize_text_sql("variable_name")} AS variable_name,
        mapped_term_curie AS term,
        CASE WHEN regexp_full_match(mapping_score, '[0-9]+(\\.[0-9]+)?')
            THEN mapping_score::DOUBLE END AS score
    FROM variable_mappings
    WHERE table_name IS NOT NULL AND variable_name IS NOT NULL AND mapped_term_curie IS NOT NULL
)"""

_CLOSURE_CTE = """edges AS (
    SELECT DISTINCT subject_term AS term, object_value AS ancestor
    FROM ontology_links
    WHERE link_kind = 'edge' AND subject_term != object_value
),
closure(term, ancestor, distance) USING KEY (term, ancestor) AS (
    SELECT term, ancestor, 1 FROM edges
    UNION ALL
    SELECT DISTINCT c.term, e.ancestor, c.distance + 1
    FROM closure c JOIN edges e ON e.term = c.ancestor
    WHERE c.term != e.ancestor AND NOT EXISTS (
        SELECT 1 FROM recurring.closure k WHERE k.term = c.term AND k.ancestor = e.ancestor
    )
)"""

BEST_TERMS = f"""
WITH {_TERM_LABELS_CTE}, {_MAPPINGS_CTE}
SELECT
    table_name, variable_name, term, score, term_label,
    count(DISTINCT term) OVER (PARTITION BY table_name, variable_name) AS n_terms
FROM mapped LEFT JOIN names USING (term)
QUALIFY 1 = row_number() OVER (
    PARTITION BY table_name, variable_name ORDER BY score DESC NULLS LAST, term
)
"""

TERM_ANCESTORS = f"WITH RECURSIVE {_CLOSURE_CTE} SELECT * FROM closure"

MAPPING_ROLLUP = f"""
WITH RECURSIVE {_TERM_LABELS_CTE}, {_MAPPINGS_CTE}, {_CLOSURE_CTE},
reached AS (
    SELECT term, [table_name, variable_name] AS variable, true AS is_direct FROM mapped
    UNION ALL
    SELECT ancestor, [table_name, variable_name], false FROM mapped JOIN closure USING (term)
)
SELECT
    term, term_label,
    count(DISTINCT variable) FILTER (is_direct) AS n_direct,
    count(DISTINCT variable) FILTER (NOT is_direct) AS n_inherited,
    count(DISTINCT variable) AS n_total
FROM names LEFT JOIN reached USING (term)
GROUP BY term, term_label
"""

VARIABLES_UNDER_CONCEPT = f"""
WITH RECURSIVE {_MAPPINGS_CTE}, {_CLOSURE_CTE},
concept AS (
    SELECT subject_term AS term FROM ontology_links
    WHERE link_kind = 'label' AND {normalize_text_sql("object_value")} = 'KIDNEY FINDING'
),
below AS (
    SELECT term, 0 AS steps FROM concept
    UNION ALL
    SELECT term, distance FROM closure WHERE ancestor IN (SELECT term FROM concept)
)
SELECT
    table_name, variable_name,
    min(steps) AS distance,
    first(term ORDER BY steps, term) AS nearest_term,
    count(DISTINCT term) AS n_terms
FROM mapped JOIN below USING (term)
GROUP BY table_name, variable_name
"""

CONCEPT_DATA = f"""
WITH {CODEBOOK_CTE}, {COLUMN_ROLES_CTE}, {cells()}, {LABELLED_CELLS_CTE}
SELECT
    seqn, table_name, variable_name,
    CASE role WHEN 'categorical' THEN label END AS label,
    CASE role WHEN 'numeric' THEN coalesce(number, try_cast(text AS DOUBLE)) END AS number_value
FROM labelled
JOIN roles USING (table_name, variable_name)
JOIN ({VARIABLES_UNDER_CONCEPT}) USING (table_name, variable_name)
WHERE role != 'key' AND response IS NOT NULL
"""

EQUIVALENCE_GROUPS = """
WITH RECURSIVE
links AS (
    SELECT unnest([subject_term, object_value]) AS a, unnest([object_value, subject_term]) AS b
    FROM ontology_links
    WHERE link_kind = 'dbxref' AND subject_term IS NOT NULL AND object_value IS NOT NULL
),
reach(term, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT term, b FROM reach JOIN links ON a = other
)
SELECT term, min(other) AS group_term, count(*) AS group_size FROM reach GROUP BY term
"""
