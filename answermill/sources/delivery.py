"""Read a delivery stored as raw files rather than tables.

    manifest.tsv      Table, DataURL, Years and, for restricted files, Access = limited
    exclusions.tsv    TableName, Reason
    files/            the transport files, each under the path of its DataURL
    release/          the folders metadata, ontology-tables and ontology-mappings

Transport files are read by byte range, so there is no limit on their size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answermill.sources.delimited import read_records
from answermill.sources.filesystem import qualify_path
from answermill.sources.text_folder import read_text_folder

MANIFEST_FIELDS = {
    "table_name": "Table",
    "data_url": "DataURL",
    "survey_years": "Years",
    "access_level": "Access",
}
EXCLUSION_FIELDS = {"table_name": "TableName", "stated_reason": "Reason"}


def read_delivery(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a delivery's `source_files`, `exclusions` or `text_files` input table."""
    if name == "source_files":
        return read_manifest(spark, f"{folder}/manifest.tsv", f"{folder}/files")
    if name == "exclusions":
        exclusions_df = _read_control_file(
            spark, f"{folder}/exclusions.tsv", EXCLUSION_FIELDS
        )
        return exclusions_df.selectExpr("table_name", "stated_reason AS reason")
    if name == "text_files":
        return read_text_folder(spark, f"{folder}/release")
    raise ValueError(f"a delivery has no table {name!r}")


def read_manifest(spark: SparkSession, path: str, files_root: str) -> DataFrame:
    """Read the publisher's manifest, adding each file's position (`list_place`) and `file_path`.

    `file_id` is a hash of the table name, URL, access level and occurrence number among duplicate
    entries, so it is stable across deliveries regardless of the file's position in the manifest.
    """
    url_path = F.regexp_replace("data_url", "^([A-Za-z]+://[^/]*)?/*", "")
    key_columns = "table_name", "data_url", "access_level"
    occurrence = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy("survey_years", "place")
    )
    return (
        _read_control_file(spark, path, MANIFEST_FIELDS)
        .fillna({"access_level": "public"})
        .withColumn(
            "file_id", F.xxhash64(F.to_json(F.struct(*key_columns)), occurrence)
        )
        .withColumn(
            "file_path",
            F.concat(F.lit(f"{qualify_path(spark, files_root)}/"), url_path),
        )
        .withColumnRenamed("place", "list_place")
    )


def _read_control_file(
    spark: SparkSession, path: str, fields: Mapping[str, str]
) -> DataFrame:
    """Read a control file. Malformed records fail the job, as skipping them would go unnoticed."""
    folder, _, file_name = qualify_path(spark, path).rpartition("/")
    file_df = read_text_folder(spark, folder, file_name)
    raise_error_sql = (
        "raise_error(format_string('%s, record %d: %s', file_name, record_no, reason))"
    )
    records_df = read_records(file_df, fields).where(
        f"if(reason IS NULL, true, {raise_error_sql})"
    )
    return records_df.selectExpr("shiftleft(file_id, 32) + record_no AS place", *fields)
