"""Schemas and readers for the input tables, each a Parquet file or folder `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUESTIONNAIRE_ITEMS = tuple(f"dq{number:03d}" for number in range(1, 109))
CODED_ANSWERS = ("diq010", *QUESTIONNAIRE_ITEMS)

RESPONDENT_TABLES = ("demographics", "urine_lab", "diabetes_answers", "food_records")

SCHEMAS = {
    "source_files": """
        file_id bigint, table_name string, data_url string, survey_years string,
        access_level string, fetched_at timestamp, file_bytes binary""",
    "exclusions": "table_name string, reason string",
    "text_files": "file_id bigint, folder string, file_name string, file_text string",
    "codebook": """
        variable_name string, table_name string, code_or_value string, value_description string,
        code_count int, cumulative_count int, skip_to_item string""",
    "table_docs": """
        table_name string, table_title string, begin_year int, end_year int, data_group string,
        use_constraints string, doc_file string, data_file string, date_published string""",
    "variable_docs": """
        variable_name string, table_name string, sas_label string, english_text string,
        use_constraints string, target_group string, tag_list string, processed_text string,
        variable_ref string, is_phenotype string, ontology_mapped string""",
    "ontology_links": """
        subject_term string, link_kind string, object_value string, ontology string, iri string,
        disease_location string""",
    "variable_mappings": """
        variable_name string, table_name string, source_term_ref string, source_term string,
        mapped_term_label string, mapped_term_curie string, mapped_term_iri string,
        mapping_score string, tag_list string, ontology string""",
    "demographics": """
        seqn bigint, riagendr double, ridagemn double, ridreth1 double, dmdedu double,
        dmdmar double, indratio double, dmdlang string, dmdsite double, wtexam double,
        sdstrat double, sdpsu double, survey_years string""",
    "urine_lab": """
        seqn bigint, urxums double, urdflag double, urxucr double, urxvol double, urxsod double,
        urxmetal double, urdstat double""",
    "diabetes_answers": "seqn bigint, diq010 double, didage double, didcheck double, "
    + ", ".join(f"{item} double" for item in QUESTIONNAIRE_ITEMS),
    "food_records": """
        seqn bigint, drxday double, drxline double, drxfdcd bigint, drxmc bigint, drxmeal double,
        drxsrc double, drxgrms double, drxkcal double, drxprot double, drxsugr double,
        drxsodi double, drxnote string""",
    "sleep_i": """
        seqn bigint, sldnight double, sldhours double, slqrest double, slqsnore double,
        slqaid double, slqnap double, slqplace double, sldremed double""",
    "sleep_j": """
        seqn bigint, sldnight double, slqshift string, sldremed double, slqplace string,
        slqnap double, slqaid double, slqsnore double, slqrest double, sldhours double,
        sldwake double""",
    "sleep_k": """
        seqn bigint, sldnight double, sldhours double, sldwake double, slqrest double,
        slqsnore double, slqaid double, slqplace string, sldremed double, slqshift string""",
}
SCHEMAS["sleep_codebook"] = SCHEMAS["codebook"]

# Sleep diary tables, one per survey cycle, in chronological order.
SLEEP_TABLES = ("sleep_i", "sleep_j", "sleep_k")

# Respondent table columns that contain measurements rather than categorical codes.
MEASUREMENTS = {
    "DEMOGRAPHICS": ("ridagemn", "indratio", "wtexam", "sdstrat", "sdpsu"),
    "URINE_LAB": ("urxums", "urxucr", "urxvol", "urxsod", "urxmetal"),
    "DIABETES_ANSWERS": ("didage", "didcheck"),
    "FOOD_RECORDS": ("drxline", "drxgrms", "drxkcal", "drxprot", "drxsugr", "drxsodi"),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_respondent_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four coded respondent tables, keyed by their codebook table names."""
    return {
        name.upper(): read_table(spark, data_dir, name) for name in RESPONDENT_TABLES
    }
