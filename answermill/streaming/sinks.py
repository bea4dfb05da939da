"""Streaming sinks that write to the warehouse with exactly-once semantics across restarts.

Every job takes a `trigger` mapping of keyword arguments for `DataStreamWriter.trigger`. The
default processes all available data and then stops, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from answermill.sources import filesystem
from answermill.sources.batches import BatchFolders
from answermill.sources.warehouse import METADATA, Warehouse

Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

_TOMBSTONE_SUFFIX = ".removed"


def append_to_table(
    stream_df: DataFrame,
    warehouse: Warehouse,
    layer: str,
    table_name: str,
    trigger: Trigger,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a table. The file sink's metadata log guarantees exactly-once output."""
    return stream_df.writeStream.trigger(**trigger).start(
        warehouse.stream_location(layer, table_name, stream_df.schema),
        "parquet",
        partitionBy=list(partition_by) or None,
        checkpointLocation=warehouse.stream_folder(f"{layer}_{table_name}")
        + "/progress",
    )


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    handler: Callable[[DataFrame, int], object],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` on each micro-batch. It must be idempotent: the last batch may be replayed."""
    writer = (
        stream_df.writeStream.trigger(**trigger)
        .outputMode(output_mode)
        .foreachBatch(handler)
    )
    return writer.start(
        checkpointLocation=warehouse.stream_folder(job_name) + "/progress"
    )


def write_running_totals(
    totals_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    trigger: Trigger,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Overwrite a Metadata table with a small running aggregate after each micro-batch.

    A query opens one state store per shuffle partition of the session that first starts it. On a
    large cluster, read the stream in a dedicated `newSession()` with few shuffle partitions.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.write(METADATA, table_name, transform(batch_df))

    return for_each_batch(
        totals_df, warehouse, table_name, write_batch, trigger, "complete"
    )


@dataclass(frozen=True)
class BatchTransaction:
    """One batch's changes to `IncrementalTables`, committed atomically when its handler returns."""

    id: int
    folders: BatchFolders
    draft: str

    def earlier(self, table_name: str, template_df: DataFrame) -> DataFrame:
        """Read a table as of the previous batch, using the schema of `template_df`."""
        if self.id == 0:
            return template_df.limit(0)
        df = template_df.sparkSession.read.schema(template_df.schema).parquet(
            f"{self.folders.folder()}/{table_name}"
        )
        if tombstone_glob := _get_tombstone_glob(self.folders, self.id - 1, table_name):
            tombstones_df = template_df.sparkSession.read.parquet(tombstone_glob)
            df = df.join(tombstones_df, tombstones_df.columns, "anti")
        return df.select(template_df.columns)

    def add(self, table_name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them read back from storage."""
        df.write.parquet(f"{self.draft}/{table_name}")
        return df.sparkSession.read.schema(df.schema).parquet(
            f"{self.draft}/{table_name}"
        )

    def remove(self, table_name: str, keys_df: DataFrame) -> None:
        """Write tombstones that permanently delete the rows matching any row of `keys_df`."""
        keys_df.write.parquet(f"{self.draft}/{table_name}{_TOMBSTONE_SUFFIX}")


@dataclass(frozen=True)
class IncrementalTables:
    """Tables a job updates per batch. `layers` maps each to its layer, or to None if internal."""

    warehouse: Warehouse
    job: str
    layers: Mapping[str, str | None]

    def keep(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, BatchTransaction], object],
        trigger: Trigger,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. `handler` must write the same outputs in every batch, even if empty."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            folders = self._folders()
            if not folders.has(batch_id):
                batch = BatchTransaction(batch_id, folders, folders.new_draft(batch_id))
                handler(batch_df, batch)
                filesystem.move_path(
                    folders.spark, batch.draft, folders.folder(batch_id)
                )
            elif output_mode != "append":
                # A replayed batch must still be evaluated for the aggregation state to advance.
                batch_df.write.save(format="noop", mode="append")
            self._expose(folders, batch_id)

        return for_each_batch(
            stream_df, self.warehouse, self.job, process_batch, trigger, output_mode
        )

    def compact(self, *order_by: str) -> None:
        """Compact all batches into one, dropping deleted rows. The job must not be running."""
        folders = self._folders()
        spark = self.warehouse.spark
        if (last_batch_id := folders.last_batch()) is None:
            return
        staging_dir = folders.new_draft(last_batch_id)
        compacted_batch = BatchTransaction(
            last_batch_id + 1, folders, f"{staging_dir}/batch-{last_batch_id}"
        )
        for table_name in self.layers:
            df = compacted_batch.earlier(
                table_name,
                spark.read.parquet(f"{folders.folder(last_batch_id)}/{table_name}"),
            )
            compacted_batch.add(table_name, df.orderBy(*order_by) if order_by else df)
            if tombstone_glob := _get_tombstone_glob(
                folders, last_batch_id, table_name
            ):
                compacted_batch.remove(
                    table_name, spark.read.parquet(tombstone_glob).limit(0)
                )
        filesystem.move_path(
            spark, staging_dir, f"{folders.path}/generation={folders.generation + 1}"
        )
        self._expose(self._folders(), last_batch_id)

    def _folders(self) -> BatchFolders:
        spark = self.warehouse.spark
        return BatchFolders(
            spark,
            filesystem.qualify_path(spark, self.warehouse.stream_folder(self.job)),
        )

    def _expose(self, folders: BatchFolders, batch_id: int) -> None:
        """Point the warehouse tables at the current generation, skipping any that already are."""
        for table_name, layer in self.layers.items():
            data_glob = f"{folders.folder()}/{table_name}"
            current_version = layer and self.warehouse.version(layer, table_name)
            if layer and not (current_version and current_version.paths == [data_glob]):
                schema = folders.spark.read.parquet(
                    f"{folders.folder(batch_id)}/{table_name}"
                ).schema
                tombstone_glob = _get_tombstone_glob(folders, batch_id, table_name)
                self.warehouse.attach(
                    layer, table_name, data_glob, schema=schema, removed=tombstone_glob
                )


def _get_tombstone_glob(
    folders: BatchFolders, batch_id: int, table_name: str
) -> str | None:
    """Return the glob for a table's tombstones, or None if the batch has no tombstone output.

    All batches write the same outputs, so checking one is enough.
    """
    has_tombstones = filesystem.exists(
        folders.spark, f"{folders.folder(batch_id)}/{table_name}{_TOMBSTONE_SUFFIX}"
    )
    return (
        f"{folders.folder()}/{table_name}{_TOMBSTONE_SUFFIX}"
        if has_tombstones
        else None
    )
