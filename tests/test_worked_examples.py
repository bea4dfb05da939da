"""End-to-end query tests on small inputs with hand-calculated expected results."""

import pytest

from answermill.plans import cohort, ontology, quality
from tests.support.awkward_inputs import write_tables
from tests.support.compare import assert_rows

# seqn, weight, stratum, primary sampling unit (PSU), diabetes answer, albumin
RESPONDENTS = [
    (1, 10, 1, 1, 1, 10),
    (2, 30, 1, 2, 2, 20),
    (3, 20, 2, 1, 2, 60),
    (4, 40, 2, 2, 2, 777),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    demographics = {
        "riagendr": 1,
        "ridagemn": 300,
        "ridreth1": 1,
        "survey_years": "2001-2002",
    }
    columns = ("seqn", "wtexam", "sdstrat", "sdpsu", "diq010", "urxums")
    rows = [
        dict(zip(columns, respondent)) | demographics | {"urxucr": 1}
        for respondent in RESPONDENTS
    ]
    rows[1] |= {"didage": 40}
    codebook = [
        ("URXUMS", "URINE_LAB", "10 to 50", "Range of Values"),
        ("URXUMS", "URINE_LAB", "777", "Refused"),
        ("DIQ010", "DIABETES_ANSWERS", "1", "Yes", 1),
        ("DIQ010", "DIABETES_ANSWERS", "2", "No", 2, 3, "DQ001"),
        ("DIQ010", "DIABETES_ANSWERS", ".", "Missing", 5),
    ]
    tables = dict.fromkeys(["demographics", "urine_lab", "diabetes_answers"], rows)
    return write_tables(
        tmp_path_factory.mktemp("worked"), tables | {"codebook": codebook}
    )


def test_summary_statistics_exclude_refusal_code(spark, folder):
    # 10, 20 and 60 deviate from their mean by 20, 10 and 30, so the sample variance is 1400 / 2.
    expected = ("URINE_LAB", "URXUMS", 0, 1, 3, 10.0, 20.0, 60.0, 30.0, 700**0.5)
    assert_rows(quality.measure_summary(spark, folder), [expected])


def test_range_check_accepts_boundary_value_and_special_code(spark, folder):
    expected = ("URINE_LAB", "URXUMS", 4, 1, 60.0, 60.0)
    assert_rows(quality.out_of_range_values(spark, folder), [expected])


def test_onset_age_without_diabetes_violates_skip_pattern(spark, folder):
    assert_rows(
        quality.skip_pattern_violations(spark, folder),
        [("DIQ010", "2", "DQ001", 2, 3, 1)],
    )


def test_codebook_audit_reports_only_mismatched_counts(spark, folder):
    expected = [
        ("DIABETES_ANSWERS", "DIQ010", *counts) for counts in [("2", 2, 3), (".", 5, 0)]
    ]
    assert_rows(quality.audit_codebook_counts(spark, folder), expected)


def test_prevalence_with_two_psus_per_stratum(spark, folder):
    # The PSU influence values are (0.09, -0.03) and (-0.02, -0.04). Each pair adds its squared difference to the variance.
    expected = ("2001-2002", 1.0, 4, 100.0, 0.1, (0.12**2 + 0.02**2) ** 0.5)
    assert_rows(cohort.weighted_diabetes_prevalence(spark, folder), [expected])


def test_percentiles_use_survey_weights(spark, folder):
    # For non-diabetic respondents, the ratios 2, 6 and 77.7 have cumulative weights of 33%, 56% and 100%.
    non_diabetic_percentiles = {5: 2.0, 25: 2.0, 50: 6.0, 75: 77.7, 95: 77.7}
    expected = [
        (1.0, 0, pct, ratio, 3) for pct, ratio in non_diabetic_percentiles.items()
    ]
    expected += [(1.0, 1, pct, 1.0, 1) for pct in non_diabetic_percentiles]
    assert_rows(cohort.weighted_ratio_percentiles(spark, folder), expected)


def test_ontology_cycle_and_multiple_mappings_do_not_duplicate_cells(spark, tmp_path):
    links = [
        ("K", "label", "Kidney finding"),
        *((a, "edge", b) for a, b in "AK BA KB KX".split()),
    ]
    mappings = [("URXUMS", "A"), ("urxums ", "B"), ("URDFLAG", "K"), ("URXUCR", "X")]
    tables = {
        "ontology_links": links,
        "variable_mappings": [
            (name, "URINE_LAB", None, None, None, term) for name, term in mappings
        ],
        "codebook": [("URXUMS", "URINE_LAB", "0 to 9", "Range of Values")],
        "urine_lab": [{"seqn": 1, "urxums": 2.5, "urdflag": 1, "urxucr": 4}],
    }
    expected = [
        (1, "URINE_LAB", "URXUMS", None, 2.5),
        (1, "URINE_LAB", "URDFLAG", "1", None),
    ]
    assert_rows(
        ontology.extract_concept_data(spark, write_tables(tmp_path, tables)), expected
    )
