"""A warehouse of Parquet tables stored under `<root>/<layer>/<table>/`.

A build populates four layers. The fifth, Analysis, holds datasets derived from them, such as
cohorts and fitted models.
"""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from answermill.conventions import ROW_ID
from answermill.runtime import map_concurrently, create_small_df
from answermill.sources import filesystem
from answermill.sources.batches import BatchFolders
from answermill.sources.publication import CatalogPublisher, PublicationSettings
from answermill.sources.scratch import new_scratch_path
from answermill.sources.versions import TableVersion, VersionedTable

RAW = "raw"
TRANSLATED = "translated"
METADATA = "metadata"
ONTOLOGY = "ontology"
ANALYSIS = "analysis"
LAYERS = (RAW, TRANSLATED, METADATA, ONTOLOGY, ANALYSIS)

CATALOG_SCHEMA = (
    "layer string, table_name string, column_name string, ordinal int, data_type string"
)


def sanitize_table_name(table_name: str) -> str:
    """Return a safe folder or view name. Table names come from data and may have any character."""
    sanitized = re.sub(r"[^A-Za-z0-9_]", "_", table_name)[:128]
    if sanitized and sanitized == table_name:
        return sanitized
    return f"{sanitized}_{hashlib.sha256(table_name.encode()).hexdigest()[:12]}"


def view_name(layer: str, table_name: str) -> str:
    """Return the session view name of a published table, such as `raw_DEMO`."""
    return f"{layer}_{sanitize_table_name(table_name)}"


class Warehouse:
    """Reads, overwrites and publishes tables. A table exists once a write to it is committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.publication = CatalogPublisher(
            spark, self.root, PublicationSettings(caseless_layers=[METADATA])
        )
        self._row_locks: dict[tuple[str, str], threading.Lock] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open an existing warehouse from its root path and publish its tables in this session."""
        warehouse = cls(spark, root)
        warehouse.publish()
        return warehouse

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def version(self, layer: str, name: str) -> TableVersion | None:
        """Return the table's latest committed version, or None if the table does not exist."""
        return self._table(layer, name).current()

    def has(self, layer: str, name: str) -> bool:
        """Return whether the table has a current committed version."""
        return self.version(layer, name) is not None

    def tables(self, layer: str) -> dict[str, TableVersion]:
        """Return the current version of each table in a layer, keyed and sorted by table name."""
        versions = filter(
            None, (table.current() for table in self._folders(layer).values())
        )
        return {v.table_name: v for v in sorted(versions, key=lambda v: v.table_name)}

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        version = self.version(layer, name)
        if version is None:
            raise LookupError(f"the {layer} layer of {self.root} has no table {name!r}")
        return version.read()

    def read_layer(self, layer: str) -> dict[str, DataFrame]:
        """Read every committed table in a layer, keyed by table name."""
        versions = self.tables(layer)
        return map_concurrently(
            self.spark, lambda name: versions[name].read(), versions
        )

    def draft(self, layer: str, name: str, df: DataFrame) -> TableVersion:
        """Stage an uncommitted table version, so that it can be validated before `commit`."""
        return self._table(layer, name).draft(df)

    def next_version(self, layer: str, name: str, schema: StructType) -> TableVersion:
        """Return an empty draft, for callers that write the table's files themselves."""
        return self._table(layer, name).next_version(schema)

    def commit(self, layer: str, draft: TableVersion, **notes) -> TableVersion:
        """Commit a draft. A Raw table's Translated copy is retired first, so it is never stale."""
        if layer == RAW:
            self.retire(TRANSLATED, draft.table_name)
        return draft.commit(**notes)

    def write(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Atomically create or overwrite a table, and return the stored rows."""
        return self.commit(layer, self.draft(layer, name, df)).read()

    def replace_rows(
        self, layer: str, name: str, df: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        """Upsert rows by deleting the existing rows that match `keys_df` and inserting `df`."""
        with self._row_locks.setdefault((layer, name), threading.Lock()):
            if current_version := self.version(layer, name):
                retained_df = current_version.read().join(
                    keys_df.distinct(), keys_df.columns, "anti"
                )
                df = df.unionByName(retained_df, allowMissingColumns=True)
            return self.write(layer, name, df)

    def retire(self, layer: str, name: str) -> None:
        """Soft-delete a table, keeping its files. A Raw table's Translated copy is also retired."""
        if layer == RAW:
            self.retire(TRANSLATED, name)
        self._table(layer, name).retire()

    def attach(
        self,
        layer: str,
        name: str,
        *paths: str,
        schema: StructType | None = None,
        removed: str | None = None,
        **notes,
    ) -> TableVersion:
        """Register external Parquet data as a warehouse table, without copying it."""
        if schema is None:
            schema = self.spark.read.parquet(*paths).schema
        qualified_paths = [filesystem.qualify_path(self.spark, path) for path in paths]
        version = self._table(layer, name).next_version(schema, qualified_paths)
        return self.commit(layer, replace(version, removed=removed), **notes)

    def stream_location(self, layer: str, name: str, schema: StructType) -> str:
        """Return the path that a streaming file sink appends to, creating the table if needed."""
        table = self._table(layer, name)
        location = filesystem.qualify_path(self.spark, f"{table.path}/stream")
        current_version = (
            table.current() or table.next_version(schema, [location]).commit()
        )
        if current_version.paths != [location]:
            raise ValueError(
                f"{layer} table {name!r} was written by a batch job, not by a stream"
            )
        return location

    def stream_folder(self, job_name: str) -> str:
        """Return the folder where a streaming job stores its checkpoints and state between runs."""
        return f"{self.root}/streams/{sanitize_table_name(job_name)}"

    def column_catalog(self, *layers: str) -> DataFrame:
        """Return one row per stored column in the given layers (default: all), except row IDs."""
        rows = [
            (layer, name, field.name, ordinal, field.dataType.simpleString())
            for layer in layers or LAYERS
            for name, version in self.tables(layer).items()
            for ordinal, field in enumerate(
                (f for f in version.schema if f.name != ROW_ID), 1
            )
        ]
        return create_small_df(self.spark, rows, CATALOG_SCHEMA)

    def publish(self, caseless_layers: Sequence[str] | None = None) -> None:
        """Expose every table to SQL in this session under its `view_name`.

        The views reflect every change made by this session. String comparisons in `caseless_layers`
        ignore case and trailing spaces. If omitted, the last setting applies (initially Metadata).
        """
        if caseless_layers is not None:
            self.publication.change(
                caseless_layers=sorted(map(_validate_layer, caseless_layers))
            )
        self.publication.claim_session()
        self.publication.claim_databases(LAYERS, only_absent=True)
        self._renew_names()

    def register(self, database_prefix: str = "") -> None:
        """Register every table in the catalog as a view named `<prefix><layer>.<table>`.

        The views reflect changes made by any session that shares the catalog. If the catalog loses
        them, they are recreated when the warehouse is opened.
        """
        self.publication.change(database_prefix=database_prefix)
        self.publication.claim_databases(LAYERS)
        self._renew_names()

    def obsolete_folders(self) -> list[str]:
        """List the folders that no table or stream still reads, for a retention job to delete."""
        tables = [table for layer in LAYERS for table in self._folders(layer).values()]
        obsolete = [folder for table in tables for folder in table.obsolete_folders()]
        for job_name in filesystem.list_directory(self.spark, f"{self.root}/streams"):
            obsolete += BatchFolders(
                self.spark, f"{self.root}/streams/{job_name}"
            ).obsolete_folders()
        return obsolete

    def _renew_names(self) -> None:
        self.publication.renew(
            [(layer, name) for layer in LAYERS for name in self._folders(layer)]
        )

    def _table(self, layer: str, name: str) -> VersionedTable:
        table_key = _validate_layer(layer), sanitize_table_name(name)
        on_change = partial(self.publication.note_change, table_key)
        return VersionedTable(
            self.spark, "/".join([self.root, *table_key]), name, on_change
        )

    def _folders(self, layer: str) -> dict[str, VersionedTable]:
        """Return every table in the layer, including retired ones, keyed by sanitized name."""
        folder = f"{self.root}/{layer}"
        names = filesystem.list_directory(self.spark, folder)
        return {name: VersionedTable(self.spark, f"{folder}/{name}") for name in names}


def _validate_layer(layer: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; choose from {', '.join(LAYERS)}")
    return layer
