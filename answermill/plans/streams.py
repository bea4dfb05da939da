"""Replay the input tables through the streaming jobs in batches, restarting for each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answermill.jobs.ingest import DOWNLOAD_ERRORS, FILE_LOG, store_exclusion_list
from answermill.operators.reshape import LongFormatLabeller, union_all
from answermill.operators.translate import read_table_coding
from answermill.plans.inputs import read_cohort
from answermill.session import create_isolated_session
from answermill.sources.tables import (
    CODED_ANSWERS,
    MEASUREMENTS,
    read_table,
    read_tables,
)
from answermill.sources.transport import READABLE
from answermill.sources.warehouse import ANALYSIS, METADATA, RAW, TRANSLATED, Warehouse
from answermill.streaming.answers import (
    answer_counts_table_name,
    start_answer_count_stream,
    start_translation_stream,
)
from answermill.streaming.cohort import (
    COHORT_TABLE,
    ROCKSDB_STATE_STORE_CONF,
    start_cohort_stream,
)
from answermill.streaming.files import (
    ARRIVED_RECORDS_TABLE,
    DAILY_FETCHES_TABLE,
    start_ingest_streams,
    start_fetch_monitor_stream,
)
from answermill.streaming.reissues import (
    FILE_KEY_COLUMNS,
    LATEST_ISSUES_TABLE,
    LATEST_RECORDS_TABLE,
    compact_issues,
    start_issue_upsert_stream,
)
from answermill.streaming.replay import replay_as_streams


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they arrive and count the files, failures, records and values per table."""
    warehouse = Warehouse.in_scratch(spark)
    source_files, exclusions = read_tables(
        spark, data_dir, "source_files", "exclusions"
    )
    exclusion_list = store_exclusion_list(warehouse, source_files, exclusions)
    replay_as_streams(
        [source_files],
        lambda files: start_ingest_streams(files, warehouse, exclusion_list),
    )
    n_values = "size(array_compact(cells.number_value)) + size(array_compact(cells.text_value))"
    loaded_files = warehouse.read(METADATA, FILE_LOG).where(F.col("status") == READABLE)
    metrics = ["n_files_loaded", "n_failed", "n_rows", "n_values"]
    counts = union_all(
        [
            loaded_files.selectExpr("table_name", "1", "0", "0", "0").toDF(
                "table_name", *metrics
            ),
            warehouse.read(METADATA, DOWNLOAD_ERRORS).selectExpr(
                "data_type", "0", "1", "0", "0"
            ),
            warehouse.read(RAW, ARRIVED_RECORDS_TABLE).selectExpr(
                "table_name", "0", "0", "1", n_values
            ),
        ]
    )
    return counts.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def stream_upsert_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest issue per file key and return it with its stored record count."""
    warehouse = Warehouse.in_scratch(spark)
    source_files = read_table(spark, data_dir, "source_files")
    replay_as_streams(
        [source_files], lambda files: start_issue_upsert_stream(files, warehouse)
    )
    record_counts = warehouse.read(RAW, LATEST_RECORDS_TABLE).groupBy("file_id").count()
    return (
        warehouse.read(METADATA, LATEST_ISSUES_TABLE)
        .join(record_counts, "file_id", "left")
        .selectExpr(
            *FILE_KEY_COLUMNS,
            "file_id",
            "fetched_at",
            "n_issues",
            "zeroifnull(count) AS n_rows",
        )
    )


def compact_reissued_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the latest issues between batches and count the records left in storage.

    Per table, `n_stored_rows` counts the records in its data files and `n_rows` counts those in its
    `n_files` latest issues. They match if compaction removed exactly the superseded records.
    """
    warehouse = Warehouse.in_scratch(spark)

    def compact_and_resume(files: DataFrame) -> StreamingQuery:
        compact_issues(warehouse)
        return start_issue_upsert_stream(files, warehouse)

    replay_as_streams(
        [read_table(spark, data_dir, "source_files")],
        compact_and_resume,
        n_deliveries=2,
    )
    compact_issues(warehouse)
    records = spark.read.parquet(*warehouse.version(RAW, LATEST_RECORDS_TABLE).paths)
    return (
        warehouse.read(METADATA, LATEST_ISSUES_TABLE)
        .groupBy("table_name")
        .agg(F.count("*").alias("n_files"), F.sum("n_records").alias("n_rows"))
        .join(records.groupBy("table_name").count(), "table_name", "left")
        .selectExpr(
            "table_name", "n_files", "n_rows", "zeroifnull(count) AS n_stored_rows"
        )
    )


def stream_fetch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily counts of fetched and failed files, including late-arriving events."""
    warehouse = Warehouse.in_scratch(spark)
    source_files = read_table(spark, data_dir, "source_files")
    replay_as_streams(
        [source_files], lambda files: start_fetch_monitor_stream(files, warehouse)
    )
    return warehouse.read(METADATA, DAILY_FETCHES_TABLE)


def stream_translate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate streaming food diary records and return the resulting Translated table."""
    warehouse = Warehouse.in_scratch(spark)
    records, codebook = read_tables(spark, data_dir, "food_records", "codebook")
    coding = read_table_coding(codebook, records, "FOOD_RECORDS", MEASUREMENTS)
    replay_as_streams(
        [records], lambda df: start_translation_stream(df, warehouse, coding)
    )
    return warehouse.read(TRANSLATED, "FOOD_RECORDS")


def stream_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of each labelled answer as questionnaires arrive."""
    warehouse = Warehouse.in_scratch(spark)
    name = "DIABETES_ANSWERS"
    answers, codebook = read_tables(spark, data_dir, "diabetes_answers", "codebook")
    labeller = LongFormatLabeller(codebook, [name])
    replay_as_streams(
        [answers],
        lambda df: start_answer_count_stream(
            df, warehouse, labeller, name, CODED_ANSWERS
        ),
    )
    return warehouse.read(METADATA, answer_counts_table_name(name))


def stream_cohort_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add respondents to the cohort once both their lab sample and their answer have arrived."""
    warehouse = Warehouse.in_scratch(spark)
    tables = read_cohort(
        create_isolated_session(spark, ROCKSDB_STATE_STORE_CONF), data_dir
    )
    replay_as_streams(
        [tables.lab, tables.answers.select("seqn", "diq010")],
        lambda lab, answers: start_cohort_stream(
            lab, answers, warehouse, tables.demographics
        ),
    )
    return warehouse.read(ANALYSIS, COHORT_TABLE).drop(
        "albumin_mg_per_l", "creatinine_mg_per_l"
    )
