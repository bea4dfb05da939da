"""Queries that inspect the source transport files and ingest them into the Raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answermill.functions.text import strip_line_breaks
from answermill.jobs.ingest import (
    DOWNLOAD_ERRORS,
    FILE_LOG,
    VARIABLE_INVENTORY,
    count_files,
    get_failed_files,
    ingest,
    store_exclusion_list,
)
from answermill.jobs.staging import read_table_from_files
from answermill.operators.manifest import (
    mark_excluded,
    named_files,
    find_overlapping_names,
    public_files,
    summarise_table_names,
)
from answermill.operators.skew import with_group_aggregates
from answermill.operators.stacking import summarise_schema_drift
from answermill.plans.inputs import read_default_load_files
from answermill.sources.export import read_tsv, write_tsv
from answermill.sources.scratch import new_scratch_path
from answermill.sources.tables import read_table, read_tables
from answermill.sources.transport import (
    explode_file_variables,
    inspect_files,
    readable_files,
    split_into_record_blocks,
)
from answermill.sources.transport_records import decode_records
from answermill.sources.warehouse import METADATA, Warehouse

DEMO_SCHEMA = """
    seqn bigint, riagendr double, ridagemn double, ridreth1 double, dmdedu double, wtexam double,
    dmdlang string, years string"""
PSA_SCHEMA = "seqn bigint, kid221 string, psxtot double, psq010 double, psxnote string"


def excluded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the exclusion list: manual entries plus the tables of limited-access files."""
    inputs = read_tables(spark, data_dir, "source_files", "exclusions")
    return store_exclusion_list(Warehouse.in_scratch(spark), *inputs)


def canonical_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how truncating and upper-casing maps manifest names to canonical table names."""
    return summarise_table_names(
        named_files(read_table(spark, data_dir, "source_files"))
    )


def overlapping_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manifest or documented table names that, as exclusion patterns, match other tables."""
    source_files, table_docs = read_tables(
        spark, data_dir, "source_files", "table_docs"
    )
    return find_overlapping_names(
        source_files.select("table_name").union(table_docs.select("table_name"))
    )


def select_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named public file's table and its default-load exclusion status and reasons."""
    source_files, exclusions = read_tables(
        spark, data_dir, "source_files", "exclusions"
    )
    exclusion_list = store_exclusion_list(
        Warehouse.in_scratch(spark), source_files, exclusions
    )
    files = mark_excluded(named_files(source_files), exclusion_list)
    files_with_counts = with_group_aggregates(
        files, ["table_name", "is_excluded"], F.expr("count(*) AS n_files")
    )
    return files_with_counts.selectExpr(
        "file_id",
        "table_name canonical_name",
        "is_excluded",
        "reasons",
        "n_files n_table_files",
    )


def read_transport_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each readable public file's variables and record count without decoding its records."""
    files = readable_files(public_files(read_table(spark, data_dir, "source_files")))
    variables = explode_file_variables(files, "file_id", "table_name", "n_records")
    return variables.select(*variables.drop("n_records").columns, "n_records")


def read_transport_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each readable public file into numeric or text cells, leaving codes untranslated."""
    files = readable_files(public_files(read_table(spark, data_dir, "source_files")))
    blocks = split_into_record_blocks(files).repartition("file_id", "first_record")
    return decode_records(blocks, ["file_id"]).select(
        "file_id", "record_no", F.inline("cells")
    )


def file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise schema drift across each table's files: column presence, width and type."""
    return summarise_schema_drift(
        readable_files(named_files(read_table(spark, data_dir, "source_files")))
    )


def download_error_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an error log of the missing, corrupt or truncated files in the default load."""
    inspected_files = inspect_files(read_default_load_files(spark, data_dir))
    return Warehouse.in_scratch(spark).write(
        METADATA, DOWNLOAD_ERRORS, get_failed_files(inspected_files)
    )


def stack_demo_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the demographics files of all cycles into one typed table with a `years` column."""
    return read_table_from_files(
        read_default_load_files(spark, data_dir), "DEMO", DEMO_SCHEMA
    )


def stack_clashing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the PSA files, reconciling KID221, which is numeric in some and text in others."""
    return read_table_from_files(
        read_default_load_files(spark, data_dir), "PSA", PSA_SCHEMA
    )


def ingest_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default load and return the ingestion status of each table."""
    inputs = read_tables(spark, data_dir, "source_files", "exclusions")
    return ingest(Warehouse.in_scratch(spark), *inputs)


def backfill_excluded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default load, backfill the excluded files and report what the backfill added."""
    warehouse = Warehouse.in_scratch(spark)
    inputs = read_tables(spark, data_dir, "source_files", "exclusions")
    initial_counts = ingest(warehouse, *inputs).selectExpr(
        "table_name", "n_rows AS rows_before"
    )
    backfill_report = ingest(warehouse, *inputs, backfill=True).where(
        "status = 'loaded'"
    )
    variables = warehouse.read(METADATA, VARIABLE_INVENTORY).drop("file_id").distinct()
    return (
        count_files(warehouse.read(METADATA, FILE_LOG).where("is_excluded"))
        .join(initial_counts, "table_name", "left")
        .join(backfill_report.select("table_name", "n_rows"), "table_name", "left")
        .join(variables.groupBy("table_name").count(), "table_name", "left")
        .selectExpr(
            "table_name",
            "n_files",
            "n_failed",
            "coalesce(rows_before, 0) AS rows_before",
            "coalesce(rows_before, 0) + coalesce(n_rows, 0) AS rows_after",
            "int(coalesce(count, 0)) AS n_variables",
        )
    )


def export_raw_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the food diary as TSV and return the data read back from the exported files."""
    records = strip_line_breaks(read_table(spark, data_dir, "food_records"))
    export_dir = write_tsv(records, new_scratch_path(spark, "export"), mode="overwrite")
    return read_tsv(spark, export_dir, records.schema)
