"""Versioned tables with atomic overwrites, so readers never see a missing or partial table.

Every write goes to a new `version=N` folder and finishes with a commit marker. Readers use the
highest version that has a marker, which may be a tombstone for a retired table. Nothing is deleted,
so a job can read the table it is overwriting, and a failed write leaves the previous version
current.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from answermill.sources import filesystem

COMMIT_MARKER = "_commit.json"
ABANDON_MARKER = "_abandoned"


def list_numbered_folders(
    spark: SparkSession, parent_path: str, prefix: str
) -> list[int]:
    """Return the numbers N of the `<prefix>=N` folders under `parent_path`, in ascending order."""
    entries = (
        entry.partition("=") for entry in filesystem.list_directory(spark, parent_path)
    )
    return sorted(
        int(number) for key, _, number in entries if key == prefix and number.isdigit()
    )


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Its data is stored in `paths`, which is normally just its own `folder`.

    `removed` optionally points to Parquet files with the keys of deleted rows. `notes` is arbitrary
    writer metadata, committed atomically with the data. `on_commit` is called after the
    commit.
    """

    spark: SparkSession
    folder: str
    table_name: str
    schema: StructType
    paths: list[str]
    removed: str | None = None
    notes: dict = field(default_factory=dict)
    on_commit: Callable[[], None] | None = field(default=None, compare=False)

    def commit(self, **notes) -> TableVersion:
        """Write the commit marker, making this version visible to readers."""
        marker = {
            "table_name": self.table_name,
            "schema": self.schema.jsonValue(),
            "notes": notes,
        }
        if self.paths != [self.folder]:
            marker |= {"paths": self.paths, "removed": self.removed}
        filesystem.write_text(
            self.spark, f"{self.folder}/{COMMIT_MARKER}", json.dumps(marker)
        )
        if self.on_commit:
            self.on_commit()
        return replace(self, notes=notes)

    def abandon(self) -> None:
        """Mark this draft as abandoned, so that its folder is reported as obsolete."""
        filesystem.write_text(self.spark, f"{self.folder}/{ABANDON_MARKER}", "")

    def following(self, previous: TableVersion) -> TableVersion:
        """Return this draft with a previous version's data paths prepended. No data is copied."""
        paths = [
            filesystem.qualify_path(self.spark, path)
            for path in (*previous.paths, *self.paths)
        ]
        return replace(self, paths=paths)

    def read(self) -> DataFrame:
        """Read this version's Parquet data, excluding deleted rows."""
        df = self.spark.read.schema(self.schema).parquet(*self.paths)
        if not self.removed:
            return df
        deleted_keys_df = self.spark.read.parquet(self.removed)
        return df.join(deleted_keys_df, deleted_keys_df.columns, "anti").to(df.schema)


@dataclass(frozen=True)
class VersionedTable:
    """The folder that holds all versions of a table, with an optional change callback."""

    spark: SparkSession
    path: str
    name: str = ""
    on_change: Callable[[], None] | None = None

    def folders(self) -> list[str]:
        """List all version folders, committed or not, from oldest to newest."""
        version_numbers = list_numbered_folders(self.spark, self.path, "version")
        return [f"{self.path}/version={number}" for number in version_numbers]

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none or the table is retired."""
        folder, marker = self._latest_marker()
        if not marker:
            return None
        marker = {
            "paths": [folder],
            **marker,
            "schema": StructType.fromJson(marker["schema"]),
        }
        return TableVersion(self.spark, folder, **marker)

    def next_version(
        self, schema: StructType, paths: list[str] | None = None
    ) -> TableVersion:
        """Return the next unused version. The caller writes its data unless `paths` is given."""
        number = (
            max(list_numbered_folders(self.spark, self.path, "version"), default=0) + 1
        )
        folder = f"{self.path}/version={number}"
        paths = [folder] if paths is None else paths
        return TableVersion(
            self.spark, folder, self.name, schema, paths, on_commit=self.on_change
        )

    def draft(self, df: DataFrame) -> TableVersion:
        """Stage a DataFrame as a Parquet version that readers do not see until it is committed."""
        version = self.next_version(df.schema)
        df.write.parquet(version.folder)
        return version

    def retire(self) -> None:
        """Soft-delete the table, if it exists, by committing a tombstone marker."""
        if self.current():
            folder = self.next_version(StructType()).folder
            filesystem.write_text(self.spark, f"{folder}/{COMMIT_MARKER}", "{}")
            if self.on_change:
                self.on_change()

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded, retired or abandoned versions."""
        latest_folder, marker = self._latest_marker()
        folders = self.folders()
        active_paths = marker.get("paths", [])
        latest_index = folders.index(latest_folder) if latest_folder else 0
        superseded = [
            f
            for f in folders[:latest_index]
            if filesystem.qualify_path(self.spark, f) not in active_paths
        ]
        remaining = folders[latest_index:]
        return superseded + [
            f
            for f in remaining
            if filesystem.exists(self.spark, f"{f}/{ABANDON_MARKER}")
        ]

    def _latest_marker(self) -> tuple[str | None, dict]:
        for folder in reversed(self.folders()):
            if marker_json := filesystem.read_text(
                self.spark, f"{folder}/{COMMIT_MARKER}"
            ):
                return folder, json.loads(marker_json)
        return None, {}
