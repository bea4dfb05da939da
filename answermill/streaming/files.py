"""Streaming jobs that ingest and monitor incoming transport files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answermill.functions.expressions import total
from answermill.jobs.ingest import (
    DOWNLOAD_ERRORS,
    FILE_LOG,
    FILE_LOG_COLUMNS,
    get_failed_files,
)
from answermill.jobs.staging import table_partition_value
from answermill.operators.manifest import mark_excluded, named_files, public_files
from answermill.sources.transport import (
    ERROR,
    WARNING,
    inspect_files,
    split_into_record_blocks,
)
from answermill.sources.transport_records import decode_records
from answermill.sources.warehouse import METADATA, RAW, Warehouse
from answermill.streaming.sinks import (
    AVAILABLE_NOW,
    BatchTransaction,
    IncrementalTables,
    Trigger,
    append_to_table,
    write_running_totals,
)

ARRIVED_RECORDS_TABLE = "arrived_records"
DAILY_FETCHES_TABLE = "daily_fetches"

SECONDS_PER_DAY = 86_400


def start_ingest_streams(
    source_files: DataFrame,
    warehouse: Warehouse,
    exclusion_list: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append records from non-excluded files to Raw, and update the file log and error table."""
    files_df = mark_excluded(named_files(source_files), exclusion_list).where(
        "NOT is_excluded"
    )
    inspected_df = inspect_files(files_df)
    log_tables = IncrementalTables(
        warehouse, FILE_LOG, {FILE_LOG: METADATA, DOWNLOAD_ERRORS: METADATA}
    )

    def log_files(batch_df: DataFrame, batch: BatchTransaction) -> None:
        batch.add(DOWNLOAD_ERRORS, get_failed_files(batch.add(FILE_LOG, batch_df)))

    records_df = _decode_raw_records(inspected_df)
    file_log_df = inspected_df.select(*FILE_LOG_COLUMNS)
    return [
        append_to_table(
            records_df, warehouse, RAW, ARRIVED_RECORDS_TABLE, trigger, ["folder"]
        ),
        log_tables.keep(file_log_df, log_files, trigger),
    ]


def start_fetch_monitor_stream(
    source_files: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a table of file, error, warning and byte counts per UTC fetch date.

    No watermark is used: late data always counts toward its own fetch date, and the state is
    only one row per day.
    """
    # Derive the date from epoch seconds so it is independent of the session time zone.
    fetch_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("fetched_at") / SECONDS_PER_DAY).cast("int")
    )
    daily_stats_df = (
        inspect_files(public_files(source_files).dropna(subset="fetched_at"))
        .groupBy(fetch_date.alias("fetch_date"))
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("status") == ERROR).alias("n_errors"),
            F.count_if(F.col("status") == WARNING).alias("n_warnings"),
            total("n_bytes").alias("n_bytes"),
        )
    )
    return write_running_totals(daily_stats_df, warehouse, DAILY_FETCHES_TABLE, trigger)


def _decode_raw_records(inspected_df: DataFrame) -> DataFrame:
    """Decode the records of inspected files, adding a `folder` column to partition by table.

    Each record's values are stored as an array, so files can add columns or change types freely.
    """
    blocks_df = split_into_record_blocks(inspected_df).withColumn(
        "folder", table_partition_value(F.col("table_name"))
    )
    repartitioned_df = blocks_df.repartition("file_id", "first_record")
    return decode_records(repartitioned_df, ["folder", "table_name", "file_id"])
