"""DuckDB SQL equivalents of the cohort and descriptive queries, with join fan-out left in full."""

from answermill.plans.common_sql import (
    CODEBOOK_CTE,
    COHORT_CTE,
    LABELLED_CELLS_CTE,
    cells,
    format_code_sql,
)

_LABELS_CTE = "labels AS (SELECT DISTINCT variable_name, number, label FROM labelled)"


def _consistent_values_sql(table: str, *columns: str) -> str:
    agg_exprs = (
        f"CASE WHEN count(DISTINCT {c}) = 1 THEN max({c}) END AS {c}" for c in columns
    )
    return f"(SELECT seqn, {', '.join(agg_exprs)} FROM {table} WHERE seqn IS NOT NULL GROUP BY seqn)"


def _label_lookup_sql(column: str) -> str:
    predicate = f"variable_name = '{column.upper()}' AND number = {column}"
    return f"(SELECT label FROM labels WHERE {predicate})"


COHORT_ROWS = f"""
WITH {COHORT_CTE}
SELECT
    seqn,
    urxums AS albumin_mg_per_l,
    urxucr * 10 AS creatinine_mg_per_l,
    ratio AS albumin_creatinine_ratio,
    riagendr AS gender,
    ridagemn AS age_months,
    {format_code_sql("ridreth1")} AS race_ethnicity,
    diabetes_status
FROM cohort
"""

COHORT_RATIOS = (
    f"SELECT * EXCLUDE (albumin_mg_per_l, creatinine_mg_per_l) FROM ({COHORT_ROWS})"
)

COHORT_ATTRITION = """
WITH
lab_rows AS (SELECT * FROM urine_lab),
with_demographics AS (SELECT * FROM lab_rows JOIN demographics USING (seqn)),
with_questionnaire AS (SELECT * FROM with_demographics JOIN diabetes_answers USING (seqn)),
lab_complete AS (SELECT * FROM with_questionnaire WHERE urxums + urxucr IS NOT NULL),
demographics_complete AS (
    SELECT * FROM lab_complete WHERE riagendr + ridagemn + ridreth1 IS NOT NULL
),
clear_answer AS (SELECT * FROM demographics_complete WHERE diq010 IN (1, 2))
SELECT
    1 AS step_no, 'lab_rows' AS step_name, count(*) AS n_rows, count(DISTINCT seqn) AS n_respondents
FROM lab_rows
UNION ALL SELECT 2, 'with_demographics', count(*), count(DISTINCT seqn) FROM with_demographics
UNION ALL SELECT 3, 'with_questionnaire', count(*), count(DISTINCT seqn) FROM with_questionnaire
UNION ALL SELECT 4, 'lab_complete', count(*), count(DISTINCT seqn) FROM lab_complete
UNION ALL
SELECT 5, 'demographics_complete', count(*), count(DISTINCT seqn) FROM demographics_complete
UNION ALL SELECT 6, 'clear_answer', count(*), count(DISTINCT seqn) FROM clear_answer
"""

BASELINE_TABLE = f"""
WITH {COHORT_CTE}, {CODEBOOK_CTE}, {cells(["demographics"])}, {LABELLED_CELLS_CTE}, {_LABELS_CTE}
SELECT
    diabetes_status, variable_name, label,
    count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM cohort c WHERE c.diabetes_status = t.diabetes_status)
        AS row_share,
    avg(ridagemn) AS mean_age_months,
    avg(ratio) AS mean_ratio
FROM (
    SELECT
        diabetes_status, ridagemn, ratio,
        unnest(['RIAGENDR', 'RIDRETH1', 'DMDEDU']) AS variable_name,
        unnest([riagendr, ridreth1, dmdedu]) AS number
    FROM cohort
) t
LEFT JOIN labels USING (variable_name, number)
GROUP BY diabetes_status, variable_name, label
"""

RESPONDENT_ANALYSIS_TABLE = f"""
WITH {CODEBOOK_CTE}, {cells(["demographics", "diabetes_answers"])}, {LABELLED_CELLS_CTE}, {_LABELS_CTE}
SELECT
    seqn, survey_years,
    {_label_lookup_sql("riagendr")} AS gender,
    {_label_lookup_sql("ridreth1")} AS ethnicity,
    ridagemn AS age_months,
    wtexam AS exam_weight,
    {_label_lookup_sql("diq010")} AS diabetes,
    urxums AS albumin,
    urxucr AS creatinine,
    coalesce(n, 0) AS n_food_rows,
    total_kcal
FROM {_consistent_values_sql("demographics", "survey_years", "riagendr", "ridreth1", "ridagemn", "wtexam")}
LEFT JOIN {_consistent_values_sql("diabetes_answers", "diq010")} USING (seqn)
LEFT JOIN {_consistent_values_sql("urine_lab", "urxums", "urxucr")} USING (seqn)
LEFT JOIN (
    SELECT seqn, count(*) AS n, sum(drxkcal) AS total_kcal FROM food_records GROUP BY seqn
) USING (seqn)
"""

ANSWER_SHARES = f"""
WITH {CODEBOOK_CTE}, {cells(["diabetes_answers"])}, {LABELLED_CELLS_CTE}
SELECT
    *,
    weight_sum / nullif(sum(weight_sum) OVER (PARTITION BY survey_years, variable_name), 0)
        AS weighted_share
FROM (
    SELECT
        survey_years, variable_name, label,
        count(*) AS n_answers,
        sum(CASE WHEN wtexam > 0 THEN wtexam ELSE 0 END) AS weight_sum
    FROM labelled JOIN demographics USING (seqn)
    WHERE survey_years IS NOT NULL AND label IS NOT NULL
        AND (variable_name = 'DIQ010' OR variable_name LIKE 'DQ%')
    GROUP BY ALL
)
"""

DIABETES_PREVALENCE = """
WITH
pairs AS (
    SELECT survey_years, riagendr, sdstrat, sdpsu, wtexam, diq010
    FROM demographics JOIN diabetes_answers USING (seqn)
    WHERE wtexam > 0 AND sdstrat IS NOT NULL AND sdpsu IS NOT NULL
),
answered AS (
    SELECT *, 2 - diq010 AS y FROM pairs
    WHERE diq010 IN (1, 2) AND survey_years IS NOT NULL AND riagendr IS NOT NULL
),
domain_units AS (
    SELECT
        survey_years, riagendr,
        count(*) AS n_rows, sum(wtexam) AS weight_sum, sum(wtexam * y) / sum(wtexam) AS prevalence,
        unnest(
            (SELECT list(DISTINCT {'sdstrat': sdstrat, 'sdpsu': sdpsu}) FROM pairs),
            recursive := true
        )
    FROM answered
    GROUP BY survey_years, riagendr
),
totals AS (
    SELECT d.*, coalesce(sum(wtexam * (y - prevalence) / weight_sum), 0) AS z
    FROM domain_units d LEFT JOIN answered USING (survey_years, riagendr, sdstrat, sdpsu)
    GROUP BY ALL
),
strata AS (
    SELECT * EXCLUDE (sdpsu, z), coalesce(count(*) * var_samp(z), 0) AS part
    FROM totals
    GROUP BY ALL
)
SELECT
    * EXCLUDE (sdstrat, part),
    CASE WHEN sqrt(sum(part)) < 1e-12 THEN 0 ELSE sqrt(sum(part)) END AS std_error
FROM strata
GROUP BY ALL
"""

RATIO_PERCENTILES = f"""
WITH {COHORT_CTE},
running AS (
    SELECT
        riagendr, diabetes_status, ratio,
        sum(wtexam) OVER (PARTITION BY riagendr, diabetes_status ORDER BY ratio) AS through,
        sum(wtexam) OVER (PARTITION BY riagendr, diabetes_status) AS whole,
        count(*) OVER (PARTITION BY riagendr, diabetes_status) AS n_rows
    FROM cohort
    WHERE ratio IS NOT NULL AND wtexam > 0
)
SELECT riagendr, diabetes_status, pct, min(ratio) AS ratio, n_rows
FROM (SELECT *, unnest([5, 25, 50, 75, 95]) AS pct FROM running)
WHERE through >= whole * pct / 100 * (1 - 1e-9)
GROUP BY ALL
"""
