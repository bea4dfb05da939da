"""Load the text files of a metadata release and compare them with the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answermill.functions.codes import code_text
from answermill.functions.text import normalize_text, quote_identifier, strip_quotes
from answermill.jobs import metadata
from answermill.jobs.metadata import CODEBOOK, TABLE_DOCS, VARIABLE_DOCS
from answermill.jobs.ontology import load_ontology, parse_as
from answermill.operators.audit import header_mismatches
from answermill.operators.catalog import get_documented_variables
from answermill.operators.codebook import VARIABLE_KEYS, diff_release
from answermill.operators.profile import count_distinct
from answermill.operators.reshape import union_all
from answermill.plans.inputs import create_inventory_warehouse
from answermill.runtime import create_small_df
from answermill.sources.delimited import bad_records
from answermill.sources.release import (
    CODEBOOK_FILE,
    MAPPING_FOLDER,
    METADATA_FILES,
    ONTOLOGY_FOLDER,
    VARIABLE_FILE,
)
from answermill.sources.scratch import ScratchFolder
from answermill.sources.tables import read_table
from answermill.sources.warehouse import METADATA, Warehouse

# Output column -> (source column, output type), used when unioning a folder's tables.
ONTOLOGY_OUTPUT_COLUMNS = {
    "subject_term": ("Subject", "string"),
    "object_value": ("Object", "string"),
    "ontology": ("Ontology", "string"),
    "iri": ("IRI", "string"),
    "disease_location": ("DiseaseLocation", "string"),
    "n_direct": ("Direct", "bigint"),
    "n_inherited": ("Inherited", "bigint"),
    "confidence": ("Confidence", "double"),
}
MAPPING_OUTPUT_COLUMNS = {
    "variable_name": ("Variable", "string"),
    "table_name": ("TableName", "string"),
    "mapped_term_curie": ("MappedTermCURIE", "string"),
    "mapped_term_label": ("MappedTermLabel", "string"),
    "mapping_score": ("MappingScore", "string"),
    "ontology": ("Ontology", "string"),
    "checked": ("Checked", "string"),
    "tooth": ("Tooth", "bigint"),
}


def load_codebook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the release's codebook files into one typed table, quarantining bad records."""
    warehouse = Warehouse.in_scratch(spark)
    with ScratchFolder(spark, "codebook") as scratch:
        parsed = CODEBOOK_FILE.parse(read_table(spark, data_dir, "text_files"), scratch)
        metadata.quarantine_bad_records(warehouse, parsed)
        return warehouse.write(METADATA, CODEBOOK, CODEBOOK_FILE.table(parsed))


def load_variable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the release's variable descriptions in any column order and strip stray quotes."""
    text_files = read_table(spark, data_dir, "text_files")
    parsed = VARIABLE_FILE.parse(text_files, ScratchFolder(spark, "variables"))
    metadata.quarantine_bad_records(Warehouse.in_scratch(spark), parsed)
    return strip_quotes(VARIABLE_FILE.table(parsed))


def load_metadata_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metadata files using the default column order and profile each declared column."""
    warehouse = Warehouse.in_scratch(spark)
    text_files = read_table(spark, data_dir, "text_files")
    metadata.load_documentation(warehouse, text_files, metadata.DEFAULT_COLUMN_ORDERS)
    tables = {
        file_spec.file_name: warehouse.read(METADATA, name).toDF(*file_spec.header)
        for file_spec, name in zip(
            METADATA_FILES, (CODEBOOK, TABLE_DOCS, VARIABLE_DOCS)
        )
    }
    declared_columns = [
        (name, c, c.upper()) for name, df in tables.items() for c in df.columns
    ]
    profile = count_distinct(tables).withColumnRenamed("table_name", "file_name")
    rejected_by_file = warehouse.read(METADATA, metadata.REJECTED_RECORDS).groupBy(
        "file_name"
    )
    column_keys = ["file_name", "column_name"]
    header_diffs = warehouse.read(METADATA, metadata.HEADER_DIFFERENCES).groupBy(
        column_keys
    )
    return (
        create_small_df(
            spark,
            declared_columns,
            "file_name string, column_name string, variable_name string",
        )
        .join(profile, ["file_name", "variable_name"], "left")
        .join(
            rejected_by_file.agg(F.count("*").alias("n_rejected")), "file_name", "left"
        )
        .join(
            header_diffs.agg(F.count("*").alias("n_other_headers")), column_keys, "left"
        )
        .withColumn("n_values", F.col("n_rows") - F.col("n_null"))
        .select(
            *column_keys,
            "n_rows",
            "n_rejected",
            "n_values",
            "n_distinct",
            "n_other_headers",
        )
        .fillna(0)
    )


def rejected_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and rejection reason of each release record that cannot be loaded."""
    text_files = read_table(spark, data_dir, "text_files")
    return bad_records(text_files.where(F.col("file_name").endswith(".tsv")))


def audit_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and unexpected columns of each release file."""
    return header_mismatches(read_table(spark, data_dir, "text_files"))


def load_metadata_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Metadata layer from the release and count its metadata records per table."""
    warehouse = create_inventory_warehouse(spark, data_dir)
    metadata.load_metadata_files(warehouse, read_table(spark, data_dir, "text_files"))
    catalog = warehouse.read(METADATA, metadata.VARIABLE_CATALOG).select(*VARIABLE_KEYS)
    variables = catalog.withColumn("table_name", normalize_text("table_name"))
    documented = get_documented_variables(warehouse.read(METADATA, VARIABLE_DOCS))
    dfs_by_metric = {
        "n_codebook_rows": warehouse.read(METADATA, CODEBOOK).dropna(
            subset="table_name"
        ),
        "n_descriptions": warehouse.read(METADATA, metadata.TABLE_DESCRIPTIONS),
        "n_variables": variables,
        "n_documented": variables.join(documented, VARIABLE_KEYS, "semi"),
    }
    tagged = union_all(
        df.select(
            normalize_text("table_name").alias("table_name"),
            F.lit(metric).alias("figure"),
        )
        for metric, df in dfs_by_metric.items()
    )
    return tagged.groupBy("table_name").agg(
        *(
            F.count_if(F.col("figure") == metric).alias(metric)
            for metric in dfs_by_metric
        )
    )


def load_ontology_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed table per ontology file name and return the union of their records."""
    return _load_and_union_tables(
        spark, data_dir, ONTOLOGY_FOLDER, ONTOLOGY_OUTPUT_COLUMNS
    )


def load_ontology_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table per mapping file name and return the union of their records."""
    return _load_and_union_tables(
        spark, data_dir, MAPPING_FOLDER, MAPPING_OUTPUT_COLUMNS
    )


def merge_codebook_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the codebook, upsert the release into it, and return the merged table."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.write(METADATA, CODEBOOK, read_table(spark, data_dir, "codebook"))
    metadata.stage_merged_codebook(
        warehouse, read_table(spark, data_dir, "text_files")
    ).commit()
    return warehouse.read(METADATA, CODEBOOK)


def diff_codebook_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes that the release adds, removes or relabels."""
    release = CODEBOOK_FILE.read(read_table(spark, data_dir, "text_files"))
    return diff_release(read_table(spark, data_dir, "codebook"), release)


def _load_and_union_tables(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    output_columns: dict[str, tuple[str, str]],
) -> DataFrame:
    text_files = read_table(spark, data_dir, "text_files")
    tables = load_ontology(Warehouse.in_scratch(spark), text_files, [folder])
    schema = ", ".join(
        f"{column} {data_type}" for column, (_, data_type) in output_columns.items()
    )
    projected_dfs = [
        df.select(
            F.lit(name),
            *(_try_cast_column(df, *spec) for spec in output_columns.values()),
        )
        for name, df in tables.items()
    ]
    return union_all(
        [create_small_df(spark, [], f"target_table string, {schema}"), *projected_dfs]
    )


def _try_cast_column(df: DataFrame, column: str, data_type: str) -> Column:
    """Cast a column to `data_type`, returning null if the column is missing or the cast fails."""
    source_type = dict(df.dtypes).get(column)
    if source_type is None:
        return F.lit(None).cast(data_type)
    source_col = F.col(quote_identifier(column))
    if source_type == data_type:
        return source_col
    text = code_text(column) if source_type == "double" else source_col.cast("string")
    return text if data_type == "string" else parse_as(text, data_type)
