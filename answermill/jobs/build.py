"""End-to-end warehouse build from source files, plus incremental refresh and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.conventions import ROW_ID
from answermill.jobs.audit import ONTOLOGY_FINDINGS, audit
from answermill.jobs.ingest import ingest
from answermill.jobs.metadata import (
    CODEBOOK,
    ColumnOrders,
    Documentation,
    load_documentation,
    read_documentation,
    store_documentation,
    store_metadata,
)
from answermill.jobs.ontology import load_ontology
from answermill.jobs.translation import translate_missing, translate_tables
from answermill.operators.profile import count_rows
from answermill.runtime import run_concurrently, create_small_df
from answermill.sources.warehouse import METADATA, RAW, TRANSLATED, Warehouse

REFRESH_REPORT = "refresh_report"


def build(
    warehouse: Warehouse,
    source_files: DataFrame,
    exclusions: DataFrame,
    text_files: DataFrame | None,
    documentation: Documentation | None = None,
    *,
    row_ids: bool = False,
    column_orders: ColumnOrders | None = None,
    require_ontology: bool = False,
    catalog_per_file: bool = False,
    database_prefix: str | None = None,
) -> DataFrame:
    """Ingest, load ontologies and metadata, translate, audit and publish. Return the findings.

    Documentation is parsed from `text_files`, by header or by `column_orders`. If `documentation`
    is provided, the text files are needed only for ontologies. Tables from a previous build that
    this delivery does not produce are retired. A fatal finding marks the build as failed, but all
    tables remain available for debugging. With `catalog_per_file`, the variable catalog has one row
    per column per file. If `database_prefix` is set, even to an empty string, the tables are also
    registered in the Spark catalog.
    """

    def write_documentation() -> Documentation:
        if documentation:
            return store_documentation(warehouse, documentation)
        return load_documentation(warehouse, text_files, column_orders)

    stored_docs, *_ = run_concurrently(
        warehouse.spark,
        write_documentation,
        lambda: ingest(
            warehouse, source_files, exclusions, refresh=True, row_ids=row_ids
        ),
        lambda: text_files is not None and load_ontology(warehouse, text_files),
    )
    run_concurrently(
        warehouse.spark,
        lambda: store_metadata(warehouse, stored_docs, catalog_per_file),
        lambda: translate_tables(warehouse, warehouse.read(METADATA, CODEBOOK)),
    )
    findings_df = audit(warehouse, require_ontology=require_ontology)
    warehouse.publish()
    if database_prefix is not None:
        warehouse.register(database_prefix)
    return findings_df


def refresh(
    warehouse: Warehouse,
    source_files: DataFrame,
    exclusions: DataFrame,
    codebook: DataFrame,
) -> DataFrame:
    """Sync Raw and Translated with a new delivery, rewriting only the tables that changed.

    Writes and returns a report with each table's `action` (added, replaced, kept or retired),
    `rows_before`, `raw_rows` and `translated_rows`. Raises `RuntimeError` if the two layers end up
    with different row counts. Row IDs stay enabled if the warehouse uses them. If it has
    documentation, the catalogs are rebuilt and the audit is rerun. To apply a new codebook, see
    `translation.update_to_release`.
    """
    old_versions = warehouse.tables(RAW)
    ingest(
        warehouse,
        source_files,
        exclusions,
        refresh=True,
        row_ids=_has_row_ids(warehouse),
    )
    new_versions = warehouse.tables(RAW)
    for name in warehouse.tables(TRANSLATED).keys() - new_versions.keys():
        warehouse.retire(TRANSLATED, name)
    _rebuild_derived_tables(warehouse, codebook)

    actions = dict.fromkeys(old_versions, "retired") | dict.fromkeys(
        new_versions, "added"
    )
    for name in old_versions.keys() & new_versions.keys():
        actions[name] = (
            "kept"
            if old_versions[name].folder == new_versions[name].folder
            else "replaced"
        )
    report_df = create_small_df(
        warehouse.spark, actions.items(), "table_name string, action string"
    )
    for column, tables in {
        "rows_before": {name: version.read() for name, version in old_versions.items()},
        "raw_rows": warehouse.read_layer(RAW),
        "translated_rows": warehouse.read_layer(TRANSLATED),
    }.items():
        report_df = report_df.join(
            count_rows(tables).toDF("table_name", column), "table_name", "left"
        )
    report_df = warehouse.write(METADATA, REFRESH_REPORT, report_df)
    if mismatch := report_df.where(
        ~F.col("raw_rows").eqNullSafe(F.col("translated_rows"))
    ).first():
        raise RuntimeError(f"Raw and Translated disagree after the refresh: {mismatch}")
    return report_df


def backfill(
    warehouse: Warehouse,
    source_files: DataFrame,
    exclusions: DataFrame,
    codebook: DataFrame,
) -> DataFrame:
    """Load the excluded files, then update Translated, the catalogs and the audit.

    Returns the `ingest` report. Idempotent: files that were already loaded are skipped.
    """
    report_df = ingest(
        warehouse,
        source_files,
        exclusions,
        backfill=True,
        row_ids=_has_row_ids(warehouse),
    )
    _rebuild_derived_tables(warehouse, codebook)
    return report_df


def _has_row_ids(warehouse: Warehouse) -> bool:
    return any(
        ROW_ID in version.schema.names for version in warehouse.tables(RAW).values()
    )


def _rebuild_derived_tables(warehouse: Warehouse, codebook: DataFrame) -> None:
    """Update all tables derived from Raw. Published names pick up the changes automatically."""
    documentation = read_documentation(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: translate_missing(warehouse, codebook),
        lambda: documentation and store_metadata(warehouse, documentation),
    )
    if documentation:
        audit(warehouse, require_ontology=warehouse.has(METADATA, ONTOLOGY_FINDINGS))
