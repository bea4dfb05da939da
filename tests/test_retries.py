"""Tests that results are unchanged when a task fails midway and retries, as on executor loss."""

from pyspark.sql import functions as F

from answermill.jobs.ingest import ingest
from answermill.operators.reshape import with_row_id
from answermill.runtime import create_small_df
from answermill.sources.scratch import observe_metrics
from answermill.sources.tables import SCHEMAS
from answermill.sources.warehouse import RAW
from tests.support.compare import assert_rows
from tests.support.faults import inject_task_failures
from tests.support.transport_files import write_file


def test_retried_write_stores_and_counts_each_row_once(spark, warehouse):
    df, observation = observe_metrics(
        with_row_id(inject_task_failures(spark.range(50_000))), n=F.count("*")
    )
    stored_df = warehouse.write(RAW, "T", df)
    assert observation.get == {"n": 50_000}
    assert_rows(
        stored_df.selectExpr("count(*)", "count(DISTINCT row_id)"), [(50_000, 50_000)]
    )


def test_retried_ingest_logs_each_file_once(spark, warehouse):
    contents = [write_file(["SEQN"], [(1,), (2,)]), None] * 5
    file_rows = [
        (n, "T", "url", None, "public", None, data) for n, data in enumerate(contents)
    ]
    files_df = inject_task_failures(
        create_small_df(spark, file_rows, SCHEMAS["source_files"])
    )
    report_df = ingest(
        warehouse, files_df, create_small_df(spark, [], SCHEMAS["exclusions"])
    )
    assert_rows(report_df, [("T", "loaded", 10, 5, 10, 1, 10)])
