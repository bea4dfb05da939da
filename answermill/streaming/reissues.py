"""Upsert the latest version (issue) of each file that is republished at the same URL.

Each micro-batch appends the records of the new latest versions and writes tombstones for the files
they supersede, hiding those records from readers. An upsert therefore rewrites no existing data.
Run `compact_issues` to reclaim the space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answermill.operators.manifest import named_files
from answermill.operators.skew import LookupTable
from answermill.sources.scratch import checkpoint
from answermill.sources.transport import readable_files, split_into_record_blocks
from answermill.sources.transport_records import decode_records
from answermill.sources.warehouse import METADATA, RAW, Warehouse
from answermill.streaming.sinks import (
    AVAILABLE_NOW,
    BatchTransaction,
    IncrementalTables,
    Trigger,
)

LATEST_ISSUES_TABLE = "latest_issues"
LATEST_RECORDS_TABLE = "latest_records"

FILE_KEY_COLUMNS = ["table_name", "data_url"]
_ISSUE_COLUMNS = ["fetched_at", "file_id", "n_records", "n_bytes"]


def start_issue_upsert_stream(
    source_files: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a table of the latest file version per URL, and a table of its records.

    Failed fetches and late-arriving older versions never replace the current version.
    """
    files = readable_files(named_files(source_files).dropna(subset="data_url"))
    return _get_incremental_tables(warehouse).keep(files, _upsert_batch, trigger)


def compact_issues(warehouse: Warehouse) -> None:
    """Compact both tables, dropping superseded rows. The stream must be stopped first."""
    _get_incremental_tables(warehouse).compact()


def _get_incremental_tables(warehouse: Warehouse) -> IncrementalTables:
    return IncrementalTables(
        warehouse,
        LATEST_ISSUES_TABLE,
        {LATEST_ISSUES_TABLE: METADATA, LATEST_RECORDS_TABLE: RAW},
    )


def _upsert_batch(files: DataFrame, batch: BatchTransaction) -> None:
    """Upsert one micro-batch, looking up stored versions only for the keys it contains."""
    incoming_df = checkpoint(
        files.selectExpr(
            *FILE_KEY_COLUMNS, *_ISSUE_COLUMNS, "1L n_issues", f"{batch.id}L batch_id"
        )
    )
    existing_df = LookupTable(
        incoming_df.select(FILE_KEY_COLUMNS), FILE_KEY_COLUMNS
    ).matching(batch.earlier(LATEST_ISSUES_TABLE, incoming_df))
    existing_df = checkpoint(existing_df)
    latest_df = batch.add(
        LATEST_ISSUES_TABLE,
        incoming_df.union(existing_df)
        .groupBy(FILE_KEY_COLUMNS)
        .agg(
            F.max(F.struct(*_ISSUE_COLUMNS)).alias("latest"),
            F.sum("n_issues").alias("n_issues"),
        )
        .selectExpr(
            *FILE_KEY_COLUMNS, "latest.*", "n_issues", f"{batch.id}L AS batch_id"
        ),
    )
    batch.remove(LATEST_ISSUES_TABLE, existing_df.select("file_id", "batch_id"))
    batch.remove(
        LATEST_RECORDS_TABLE,
        existing_df.select("file_id").join(latest_df, "file_id", "anti"),
    )

    new_file_ids = LookupTable(
        latest_df.select("file_id").join(existing_df, "file_id", "anti"), ["file_id"]
    )
    blocks_df = split_into_record_blocks(new_file_ids.matching(files)).repartition(
        "file_id", "first_record"
    )
    blocks_df = blocks_df.sortWithinPartitions("table_name", "file_id")
    batch.add(
        LATEST_RECORDS_TABLE, decode_records(blocks_df, ["table_name", "file_id"])
    )
