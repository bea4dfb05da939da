"""DuckDB SQL equivalents of the food diary queries."""

from answermill.plans.common_sql import (
    CODEBOOK_CTE,
    LABELLED_CELLS_CTE,
    cells,
    translated_table_sql,
)

DAILY_NUTRIENT_TOTALS = """
SELECT
    seqn, drxday,
    count(*) AS n_items,
    count(DISTINCT drxfdcd) AS n_foods,
    sum(nullif(drxgrms, 99999)) AS grams,
    sum(drxkcal) AS kcal,
    sum(drxprot) AS protein,
    sum(drxsugr) AS sugar,
    sum(drxsodi) AS sodium,
    first(drxfdcd ORDER BY drxkcal DESC, drxfdcd)
        FILTER (drxfdcd IS NOT NULL AND drxkcal IS NOT NULL) AS top_food
FROM (SELECT DISTINCT * FROM food_records)
WHERE seqn IS NOT NULL AND drxday IS NOT NULL
GROUP BY seqn, drxday
"""

TOP_FOODS = f"""
WITH {CODEBOOK_CTE}, {cells(["food_records"])}, {LABELLED_CELLS_CTE}
SELECT
    survey_years,
    row_number() OVER (PARTITION BY survey_years ORDER BY count(*) DESC, label)::INT AS food_rank,
    label AS food_label,
    count(*) AS n_records,
    count(DISTINCT seqn) AS n_respondents,
    count(*) / sum(count(*)) OVER (PARTITION BY survey_years) AS record_share
FROM labelled JOIN (SELECT DISTINCT seqn, survey_years FROM demographics) USING (seqn)
WHERE variable_name = 'DRXFDCD' AND label IS NOT NULL AND survey_years IS NOT NULL
GROUP BY survey_years, label
QUALIFY food_rank <= 10
"""

ENERGY_PER_MEAL_AND_GENDER = f"""
WITH {CODEBOOK_CTE}, {cells(["food_records", "demographics"])}, {LABELLED_CELLS_CTE}
SELECT
    ['meal_gender', 'meal', NULL, 'all'][grouping(drxmeal, riagendr) + 1] AS group_level,
    drxmeal AS meal,
    riagendr AS gender,
    count(*) AS n_records,
    count(DISTINCT seqn) AS n_respondents,
    avg(drxkcal) AS mean_kcal
FROM {translated_table_sql("food_records", ["drxmeal"])}
JOIN {translated_table_sql("demographics", ["riagendr"])} USING (seqn)
GROUP BY ROLLUP (drxmeal, riagendr)
"""
