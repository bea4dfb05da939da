"""Ingest SAS transport files into the Raw layer.

Each table is decoded from the staged files directly into an uncommitted version, which is
committed only if its key values are integers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.conventions import ROW_ID
from answermill.functions.text import array_sql, quote_identifier
from answermill.jobs.staging import StagedFiles
from answermill.operators.manifest import (
    build_exclusion_list,
    mark_excluded,
    named_files,
)
from answermill.operators.reshape import with_row_id
from answermill.operators.skew import LookupTable
from answermill.operators.stacking import (
    UnionRules,
    TableSchema,
    read_table_schemas,
    build_variable_inventory,
)
from answermill.runtime import (
    collect_bounded,
    map_concurrently,
    run_concurrently,
    create_small_df,
)
from answermill.sources.filesystem import qualify_path
from answermill.sources.scratch import ScratchFolder, observe_metrics
from answermill.sources.transport import READABLE, inspect_files
from answermill.sources.versions import TableVersion
from answermill.sources.warehouse import METADATA, RAW, Warehouse

EXCLUDED_TABLES = "excluded_tables"
DOWNLOAD_ERRORS = "download_errors"
VARIABLE_INVENTORY = "variable_inventory"
FILE_LOG = "file_log"

FILE_LOG_COLUMNS = (
    "file_id",
    "table_name",
    "data_url",
    "is_excluded",
    "status",
    "n_records",
)

LOADED, KEPT = "loaded", "kept"


@dataclass(frozen=True)
class TableLoadResult:
    """A table's load status and the number of rows, columns and values written by this run."""

    status: str
    n_rows: int = 0
    n_columns: int = 0
    n_values: int = 0


def ingest(
    warehouse: Warehouse,
    source_files: DataFrame,
    exclusions: DataFrame,
    *,
    backfill: bool = False,
    resume: bool = False,
    refresh: bool = False,
    row_ids: bool = False,
    rules: UnionRules = UnionRules(),
) -> DataFrame:
    """Write one Raw table per canonical name, update the metadata tables and return a report.

    Each row of `source_files` is a file, with its content in `file_bytes` or its location in
    `file_path`, and a `file_id` that is stable across deliveries. By default, all non-excluded
    files are loaded: each of their tables is overwritten, or retired if it cannot be loaded, and
    other tables are left unchanged. The other modes are:

    - `resume` skips tables that are already complete.
    - `refresh` treats the files as a full snapshot. It skips tables whose files are unchanged and
      retires tables that have no source file.
    - `backfill` appends excluded files that have not been processed yet to their tables. A table is
      left unchanged if the files are incompatible with it.

    With `row_ids`, every row gets a stable ID that is shared with its Translated row. All modes are
    idempotent. The report has one row per table, with a `status` of loaded, kept, empty (no
    records), unreadable (no readable file) or refused (a type conflict or a non-integer key).
    """
    if backfill + resume + refresh > 1:
        raise ValueError("choose at most one of backfill, resume and refresh")
    spark = warehouse.spark
    versions = warehouse.tables(RAW)
    exclusion_list_df = store_exclusion_list(warehouse, source_files, exclusions)
    files_df = mark_excluded(named_files(source_files), exclusion_list_df).drop(
        "reasons"
    )
    if backfill:
        files_df = _select_backfill_files(warehouse, files_df, versions)
    else:
        files_df = files_df.where("NOT is_excluded")

    def find_unchanged_tables(schemas: Mapping[str, TableSchema]) -> list[str]:
        return [
            name
            for name, v in versions.items()
            if _is_up_to_date(v, schemas.get(name), row_ids)
        ]

    skipped_tables = list(versions) if resume else []
    if refresh and versions and "file_bytes" in files_df.columns:
        # Find unchanged tables first, so that staging does not copy their bytes.
        skipped_tables = find_unchanged_tables(
            read_table_schemas(inspect_files(files_df), rules)
        )
    with ScratchFolder(spark, "ingest") as scratch:
        staged = StagedFiles(files_df, scratch, rules, skip_records_of=skipped_tables)
        if refresh:
            skipped_tables = find_unchanged_tables(staged.layouts)
        pending_tables = [name for name in staged.layouts if name not in skipped_tables]
        base_versions = versions if backfill else {}
        key_columns = ["table_name", "file_id"] if backfill else ["table_name"]

        def update_metadata_table(
            name: str, df: DataFrame, table_column: str = "table_name"
        ) -> DataFrame:
            if refresh:
                return warehouse.write(METADATA, name, df)
            keys_df = staged.inspected.select(*key_columns).withColumnRenamed(
                "table_name", table_column
            )
            return warehouse.replace_rows(METADATA, name, df, keys_df)

        results, *_ = run_concurrently(
            spark,
            lambda: store_raw_tables(
                warehouse, staged, pending_tables, base_versions, row_ids=row_ids
            ),
            lambda: update_metadata_table(
                VARIABLE_INVENTORY, build_variable_inventory(staged.inspected, rules)
            ),
            lambda: update_metadata_table(
                DOWNLOAD_ERRORS, get_failed_files(staged.inspected), "data_type"
            ),
        )
        results = (
            dict.fromkeys([*skipped_tables, *base_versions], TableLoadResult(KEPT))
            | results
        )
        if versions and not backfill:
            affected_tables = (
                versions.keys()
                if refresh
                else versions.keys() & _collect_table_names(staged.inspected)
            )
            valid_tables = {
                name
                for name, result in results.items()
                if result.status in (LOADED, KEPT)
            }
            for name in affected_tables - valid_tables:
                warehouse.retire(RAW, name)
        # Write the file log last, because a backfill treats logged files as already processed.
        log_df = update_metadata_table(
            FILE_LOG, staged.inspected.select(*FILE_LOG_COLUMNS)
        )
    return _build_ingest_report(
        log_df.join(files_df.select(*key_columns).distinct(), key_columns, "semi"),
        results,
    )


def store_exclusion_list(
    warehouse: Warehouse, source_files: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Write and return the combined exclusion list."""
    combined_df = build_exclusion_list(exclusions, source_files)
    return warehouse.write(METADATA, EXCLUDED_TABLES, combined_df)


def get_failed_files(inspected_df: DataFrame) -> DataFrame:
    """Return the `download_errors` rows for missing, corrupt or truncated files."""
    return inspected_df.where(F.col("status") != READABLE).selectExpr(
        "file_id", "table_name AS data_type", "data_url AS file_url", "status AS error"
    )


def count_files(log_df: DataFrame) -> DataFrame:
    """Count the total (`n_files`) and failed (`n_failed`) files per table in a file log."""
    return log_df.groupBy("table_name").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("status") != READABLE).alias("n_failed"),
    )


def store_raw_tables(
    warehouse: Warehouse,
    staged: StagedFiles,
    table_names: Iterable[str],
    base_versions: Mapping[str, TableVersion] | None = None,
    *,
    row_ids: bool = False,
) -> dict[str, TableLoadResult]:
    """Decode, validate and commit the given staged tables concurrently.

    If a table has an entry in `base_versions`, its records are appended to that version.
    """

    def store(name: str) -> TableLoadResult:
        return _store_table(
            warehouse, staged, name, (base_versions or {}).get(name), row_ids
        )

    return map_concurrently(warehouse.spark, store, table_names)


def _store_table(
    warehouse: Warehouse,
    staged: StagedFiles,
    name: str,
    base_version: TableVersion | None,
    row_ids: bool,
) -> TableLoadResult:
    schema, properties = staged.layouts[name], (
        base_version.notes if base_version else {}
    )
    if base_version:
        schema, row_ids = (
            schema.after(base_version.schema),
            ROW_ID in base_version.schema.names,
        )
    if schema.clashes:
        return TableLoadResult("refused")
    if not schema.has_records:
        return TableLoadResult("empty")
    blocks_df = staged.blocks(name)
    decoded_df = schema.decode(blocks_df)
    decoded_df, observation = observe_metrics(
        (
            with_row_id(decoded_df, properties.get("next_row_id", 0))
            if row_ids
            else decoded_df
        ),
        n_rows=F.expr("count(*)"),
        n_bad_keys=F.expr(f"count_if({schema.bad_key_sql()})"),
        n_values=F.expr(
            array_sql(f"count({quote_identifier(c)})" for c in schema.columns)
        ),
        next_row_id=F.max(ROW_ID if row_ids else F.lit(-1)) + 1,
    )
    draft = warehouse.draft(RAW, name, schema.with_whole_keys(decoded_df))
    metrics = observation.get
    if metrics["n_bad_keys"]:
        draft.abandon()
        return TableLoadResult("refused")
    manifest_paths = properties.get("file_lists", [])
    if "is_stored" in blocks_df.columns:
        manifest_paths = [
            *manifest_paths,
            _write_backfill_manifest(warehouse, blocks_df),
        ]
    warehouse.commit(
        RAW,
        draft.following(base_version) if base_version else draft,
        fingerprints=[*properties.get("fingerprints", []), schema.fingerprint],
        file_lists=manifest_paths,
        next_row_id=metrics["next_row_id"] or properties.get("next_row_id", 0),
    )
    return TableLoadResult(
        LOADED, metrics["n_rows"], len(schema.columns), sum(metrics["n_values"])
    )


def _write_backfill_manifest(warehouse: Warehouse, blocks_df: DataFrame) -> str:
    """Write a manifest of backfilled files. It takes effect once a commit references its path."""
    path = f"{warehouse.root}/backfills/{uuid.uuid4().hex}"
    blocks_df.where("first_record = 0").select("file_id").write.parquet(path)
    return qualify_path(warehouse.spark, path)


def _is_up_to_date(
    version: TableVersion, schema: TableSchema | None, row_ids: bool
) -> bool:
    """Return whether reloading a table's files would reproduce the stored version."""
    fingerprint_matches = schema is not None and version.notes.get("fingerprints") == [
        schema.fingerprint
    ]
    return fingerprint_matches and row_ids == (ROW_ID in version.schema.names)


def _select_backfill_files(
    warehouse: Warehouse, flagged_df: DataFrame, versions: Mapping[str, TableVersion]
) -> DataFrame:
    """Select the unlogged excluded files, plus all other files of their table if it is not stored.

    A previous run may have failed after committing a table but before writing the file log. The
    files it already loaded are flagged with `is_stored`.
    """
    join_keys = ["file_id", "table_name"]
    pending_df = flagged_df.where("is_excluded")
    if warehouse.has(METADATA, FILE_LOG):
        pending_df = pending_df.join(
            warehouse.read(METADATA, FILE_LOG).select(join_keys), join_keys, "anti"
        )
    table_names = _collect_table_names(pending_df)
    if untracked_tables := [
        n
        for n in table_names & versions.keys()
        if "fingerprints" not in versions[n].notes
    ]:
        raise ValueError(
            f"load these tables again before adding files to them: {sorted(untracked_tables)}"
        )
    is_new_table = F.col("table_name").isin(list(table_names - versions.keys()))
    files_df = flagged_df.where(is_new_table).unionByName(
        pending_df.where(~is_new_table)
    )
    manifest_paths = [
        path
        for n in table_names & versions.keys()
        for path in versions[n].notes.get("file_lists", [])
    ]
    if not manifest_paths:
        return files_df.withColumn("is_stored", F.lit(False))
    backfilled_df = warehouse.spark.read.parquet(*manifest_paths).withColumn(
        "is_stored", F.lit(True)
    )
    return LookupTable(backfilled_df, ["file_id"]).join_to(files_df)


def _collect_table_names(files_df: DataFrame) -> set[str]:
    return {
        name
        for (name,) in collect_bounded(
            files_df.select("table_name").distinct(), "tables"
        )
    }


def _build_ingest_report(
    log_df: DataFrame, results: dict[str, TableLoadResult]
) -> DataFrame:
    results_df = create_small_df(
        log_df.sparkSession,
        [(name, *astuple(result)) for name, result in results.items()],
        "table_name string, status string, n_rows bigint, n_columns int, n_values bigint",
    )
    return (
        count_files(log_df)
        .join(results_df, "table_name", "left")
        .fillna({"status": "unreadable", "n_rows": 0, "n_columns": 0, "n_values": 0})
        .select(
            "table_name",
            "status",
            "n_files",
            "n_failed",
            "n_rows",
            "n_columns",
            "n_values",
        )
    )
