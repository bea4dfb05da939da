"""Build the Metadata layer and merge new codebook releases into it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from answermill.functions.text import strip_quotes
from answermill.jobs.ingest import VARIABLE_INVENTORY
from answermill.operators.audit import header_order_mismatches
from answermill.operators.catalog import describe_tables, describe_variables
from answermill.operators.codebook import VARIABLE_KEYS, merge_release
from answermill.runtime import map_concurrently, run_concurrently
from answermill.sources.delimited import ParsedFiles
from answermill.sources.release import CODEBOOK_FILE, METADATA_FILES
from answermill.sources.scratch import ScratchFolder
from answermill.sources.versions import TableVersion
from answermill.sources.warehouse import METADATA, Warehouse

CODEBOOK = "codebook"
TABLE_DOCS = "table_docs"
VARIABLE_DOCS = "variable_docs"
TABLE_DESCRIPTIONS = "table_descriptions"
VARIABLE_CATALOG = "variable_catalog"
REJECTED_RECORDS = "rejected_records"
HEADER_DIFFERENCES = "header_differences"

# Maps a file name to its standard header names, in the declared field order.
ColumnOrders = Mapping[str, Sequence[str]]
DEFAULT_COLUMN_ORDERS: ColumnOrders = {
    kind.file_name: kind.header for kind in METADATA_FILES
}


@dataclass(frozen=True)
class Documentation:
    """The publisher's three documentation tables."""

    codebook: DataFrame
    table_docs: DataFrame
    variable_docs: DataFrame


def store_documentation(
    warehouse: Warehouse, documentation: Documentation
) -> Documentation:
    """Create or replace the documentation tables, stripping stray quotes from the descriptions."""
    tables = {
        CODEBOOK: documentation.codebook,
        TABLE_DOCS: strip_quotes(documentation.table_docs),
        VARIABLE_DOCS: strip_quotes(documentation.variable_docs),
    }

    def write_table(name: str) -> DataFrame:
        return warehouse.write(METADATA, name, tables[name])

    return Documentation(
        *map_concurrently(warehouse.spark, write_table, tables).values()
    )


def store_parsed_documentation(
    warehouse: Warehouse, parsed: ParsedFiles
) -> Documentation:
    """Store the valid records of a release's metadata files with `store_documentation`."""
    tables = (kind.table(parsed) for kind in METADATA_FILES)
    return store_documentation(warehouse, Documentation(*tables))


def read_documentation(warehouse: Warehouse) -> Documentation | None:
    """Return the stored documentation, or None if any of the three tables is missing."""
    versions = [
        warehouse.version(METADATA, name)
        for name in (CODEBOOK, TABLE_DOCS, VARIABLE_DOCS)
    ]
    return (
        Documentation(*(version.read() for version in versions))
        if all(versions)
        else None
    )


def load_documentation(
    warehouse: Warehouse,
    text_files: DataFrame,
    column_orders: ColumnOrders | None = None,
) -> Documentation:
    """Parse a release's metadata files once and write one table per file name.

    Fields are mapped by header name, or by position to the declared columns if the file name is in
    `column_orders`. Bad records are quarantined, and headers that differ from the declared or
    default order are reported in `HEADER_DIFFERENCES`; neither fails the load.
    """
    orders = {**DEFAULT_COLUMN_ORDERS, **(column_orders or {})}
    headers = {kind.key: orders[kind.file_name] for kind in METADATA_FILES}
    positional_keys = [
        kind.key for kind in METADATA_FILES if kind.file_name in (column_orders or {})
    ]
    with ScratchFolder(warehouse.spark, "metadata") as scratch:
        parsed = ParsedFiles(text_files, headers, scratch, by_position=positional_keys)
        mismatches_df = header_order_mismatches(text_files, headers)
        documentation, *_ = run_concurrently(
            warehouse.spark,
            lambda: store_parsed_documentation(warehouse, parsed),
            lambda: warehouse.write(METADATA, HEADER_DIFFERENCES, mismatches_df),
            lambda: quarantine_bad_records(warehouse, parsed),
        )
    return documentation


def store_metadata(
    warehouse: Warehouse, documentation: Documentation, per_file: bool | None = None
) -> None:
    """Write the table descriptions and the variable catalog for the stored inventory.

    The catalog has one row per table and variable or, with `per_file`, one row per source file that
    contains the variable. `per_file` defaults to the setting of the previous catalog version.
    """
    if per_file is None:
        previous_version = warehouse.version(METADATA, VARIABLE_CATALOG)
        per_file = bool(previous_version and previous_version.notes.get("per_file"))
    run_concurrently(
        warehouse.spark,
        lambda: store_table_descriptions(warehouse, documentation.table_docs),
        lambda: store_variable_catalog(
            warehouse, documentation.variable_docs, per_file
        ),
    )


def load_metadata_files(
    warehouse: Warehouse,
    text_files: DataFrame,
    column_orders: ColumnOrders | None = None,
) -> None:
    """Build the Metadata layer from a release's text files."""
    store_metadata(warehouse, load_documentation(warehouse, text_files, column_orders))


def store_table_descriptions(warehouse: Warehouse, table_docs: DataFrame) -> DataFrame:
    """Create or replace the descriptions of the ingested tables."""
    inventory_df = warehouse.read(METADATA, VARIABLE_INVENTORY)
    return warehouse.write(
        METADATA, TABLE_DESCRIPTIONS, describe_tables(table_docs, inventory_df)
    )


def store_variable_catalog(
    warehouse: Warehouse, variable_docs: DataFrame, per_file: bool = True
) -> DataFrame:
    """Create or replace the catalog of descriptions, per inventory row or per distinct variable."""
    variables_df = warehouse.read(METADATA, VARIABLE_INVENTORY).select(*VARIABLE_KEYS)
    catalog_df = describe_variables(
        variables_df if per_file else variables_df.distinct(), variable_docs
    )
    return (
        warehouse.draft(METADATA, VARIABLE_CATALOG, catalog_df)
        .commit(per_file=per_file)
        .read()
    )


def stage_merged_codebook(warehouse: Warehouse, text_files: DataFrame) -> TableVersion:
    """Merge a release into the stored codebook and stage the result for the caller to commit.

    The commit is atomic: readers see the old codebook before it and the new one after, never a mix.
    """
    current_df = warehouse.read(METADATA, CODEBOOK).select(*CODEBOOK_FILE.fields)
    with ScratchFolder(warehouse.spark, "release") as scratch:
        parsed = CODEBOOK_FILE.parse(text_files, scratch)
        quarantine_bad_records(warehouse, parsed)
        return warehouse.draft(
            METADATA, CODEBOOK, merge_release(current_df, CODEBOOK_FILE.table(parsed))
        )


def quarantine_bad_records(warehouse: Warehouse, parsed: ParsedFiles) -> None:
    """Write bad records to `REJECTED_RECORDS`, replacing earlier rows for the same file names."""
    warehouse.replace_rows(
        METADATA, REJECTED_RECORDS, parsed.bad_records(), parsed.kinds()
    )
