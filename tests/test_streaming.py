"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from datetime import datetime
from pathlib import Path

from answermill.operators.cohort import Cohort, select_study_columns
from answermill.plans import streams
from answermill.runtime import create_small_df
from answermill.sources import filesystem
from answermill.sources.tables import SCHEMAS
from answermill.sources.warehouse import ANALYSIS, METADATA, RAW
from answermill.streaming import cohort, reissues
from answermill.streaming.cohort import (
    COHORT_TABLE,
    compact_cohort,
    start_cohort_stream,
)
from answermill.streaming.files import (
    ARRIVED_RECORDS_TABLE,
    DAILY_FETCHES_TABLE,
    start_ingest_streams,
    start_fetch_monitor_stream,
)
from answermill.streaming.reissues import (
    LATEST_ISSUES_TABLE,
    LATEST_RECORDS_TABLE,
    start_issue_upsert_stream,
)
from answermill.streaming.replay import await_all
from answermill.streaming.sinks import (
    AVAILABLE_NOW,
    BatchTransaction,
    IncrementalTables,
)
from tests.support.compare import assert_rows, collect_rows, settings
from tests.support.plain import group_by
from tests.support.transport_files import write_file


class LandingDirectory:
    """A directory that tests append Parquet files to and read as a streaming source."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        folder.mkdir()

    def deliver(self, *rows):
        create_small_df(self.spark, rows, self.schema).coalesce(1).write.parquet(
            self.folder, "append"
        )

    def stream(self, **options):
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(self.folder)
        )


def run_and_replay_last_batch(warehouse, start_queries):
    """Run a job, then restart it as if it had crashed just before checkpointing its last batch."""
    await_all(start_queries())
    for commits_dir in Path(warehouse.root).glob("streams/*/progress/commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
    await_all(start_queries())


def make_file_version(file_id, url, day, n_records, table="T"):
    content = (
        None if n_records is None else write_file(["SEQN"], [(file_id,)] * n_records)
    )
    return file_id, table, url, None, "public", day and datetime(2024, 1, day), content


def test_ingest_stream(spark, inputs):
    expected = []
    for name, files in inputs.default_files.items():
        records = [record for file in files for record in file["parsed"].records]
        n_failed = sum(file["failed"] for file in files)
        n_values = sum(cell is not None for record in records for cell in record)
        expected.append((name, len(files) - n_failed, n_failed, len(records), n_values))
    assert_rows(streams.stream_ingest_files(spark, inputs.folder), expected)


def get_latest_file_versions(inputs):
    def recency_key(file):
        return file["fetched_at"] is not None, file["fetched_at"], file["file_id"]

    expected = []
    for name, files in inputs.readable_files.items():
        for url, versions in group_by(files, lambda file: file["data_url"]).items():
            latest = max(versions, key=recency_key)
            counts = len(versions), len(latest["parsed"].records)
            if url is not None:
                expected.append(
                    (name, url, latest["file_id"], latest["fetched_at"], *counts)
                )
    return expected


def test_upsert_stream(spark, inputs):
    assert_rows(
        streams.stream_upsert_reissued_files(spark, inputs.folder),
        get_latest_file_versions(inputs),
    )


def test_compaction_keeps_only_latest_file_versions(spark, inputs):
    expected = []
    for name, versions in group_by(
        get_latest_file_versions(inputs), lambda version: version[0]
    ).items():
        n_rows = sum(version[-1] for version in versions)
        expected.append((name, len(versions), n_rows, n_rows))
    assert_rows(streams.compact_reissued_records(spark, inputs.folder), expected)


def test_fetch_monitor_groups_by_utc_day_in_any_session_time_zone(spark, inputs):
    fetched_files = [file for file in inputs.public_files if file["fetched_at"]]
    expected = []
    for day, files in group_by(
        fetched_files, lambda file: file["fetched_at"].date()
    ).items():
        statuses = [file["parsed"].status for file in files]
        n_bytes = sum(len(file["file_bytes"] or b"") for file in files)
        expected.append(
            (day, len(files), *map(statuses.count, ("error", "warning")), n_bytes)
        )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_rows(streams.stream_fetch_monitor(spark, inputs.folder), expected)


def test_batch_replay_is_idempotent(spark, warehouse, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path / "inbox", SCHEMAS["source_files"])
    exclusions_df = create_small_df(spark, [], SCHEMAS["exclusions"])

    def start_queries():
        monitor_query = start_fetch_monitor_stream(landing_dir.stream(), warehouse)
        return [
            monitor_query,
            *start_ingest_streams(landing_dir.stream(), warehouse, exclusions_df),
        ]

    landing_dir.deliver(
        make_file_version(1, "a", 1, 3), make_file_version(2, "b", 1, None)
    )
    run_and_replay_last_batch(warehouse, start_queries)
    assert warehouse.read(RAW, ARRIVED_RECORDS_TABLE).count() == 3
    assert_rows(warehouse.read(METADATA, "download_errors"), [(2, "T", "b", "error")])
    assert_rows(
        warehouse.read(METADATA, DAILY_FETCHES_TABLE).select("n_files", "n_errors"),
        [(2, 1)],
    )


def test_upsert_keeps_only_records_from_latest_file_versions(
    spark, warehouse, tmp_path
):
    landing_dir = LandingDirectory(spark, tmp_path / "inbox", SCHEMAS["source_files"])

    def start_query():
        return start_issue_upsert_stream(landing_dir.stream(), warehouse)

    landing_dir.deliver(
        make_file_version(5, "a", 5, 2, "U"),
        *(make_file_version(*f, 5, 2) for f in enumerate("abcd", 1)),
    )
    await_all(start_query())
    initial_files = set(warehouse.read(RAW, LATEST_RECORDS_TABLE).inputFiles())
    newer = ("a", 6, 3)
    older = ("b", None, 9)
    failed = ("c", 7, None)
    empty = ("d", 5, 0)
    landing_dir.deliver(
        *(
            make_file_version(n, *file)
            for n, file in enumerate([newer, older, failed, empty], 6)
        )
    )
    run_and_replay_last_batch(warehouse, start_query)
    record_counts_df = (
        warehouse.read(RAW, LATEST_RECORDS_TABLE).groupBy("file_id").count()
    )
    assert_rows(record_counts_df, [(6, 3), (2, 2), (3, 2), (5, 2)])
    versions_df = warehouse.read(METADATA, LATEST_ISSUES_TABLE).select(
        "file_id", "n_issues"
    )
    assert_rows(versions_df, [(6, 2), (2, 2), (3, 1), (9, 2), (5, 1)])
    assert initial_files < set(warehouse.read(RAW, LATEST_RECORDS_TABLE).inputFiles())


def test_upsert_is_append_only_and_compaction_drops_superseded_records(
    spark, warehouse, tmp_path
):
    landing_dir = LandingDirectory(spark, tmp_path / "inbox", SCHEMAS["source_files"])

    def upsert_and_count(*files):
        landing_dir.deliver(*files)
        await_all(start_issue_upsert_stream(landing_dir.stream(), warehouse))
        on_disk_df = spark.read.parquet(
            *warehouse.version(RAW, LATEST_RECORDS_TABLE).paths
        )
        return warehouse.read(RAW, LATEST_RECORDS_TABLE).count(), on_disk_df.count()

    assert upsert_and_count(
        *(make_file_version(n, str(n), 1, 2) for n in range(20))
    ) == (40, 40)
    assert upsert_and_count(make_file_version(20, "7", 2, 5)) == (43, 45)
    reissues.compact_issues(warehouse)
    assert upsert_and_count(make_file_version(21, "7", 3, 1)) == (39, 44)
    assert (
        f"{warehouse.root}/streams/latest_issues/generation=0"
        in warehouse.obsolete_folders()
    )
    warehouse.register("issued_")
    assert spark.table("issued_raw.latest_records").count() == 39


def test_filesystem_calls_per_batch_commit_stay_constant(
    spark, warehouse, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    call_counts = [0]
    original_hadoop_path = filesystem.hadoop_path
    spark.range(20, numPartitions=20).write.parquet(input_dir)

    def hadoop_path_spy(*args):
        call_counts[-1] += 1
        return original_hadoop_path(*args)

    def process_batch(batch_df, transaction):
        call_counts.append(0)
        transaction.add("numbers", batch_df)

    monkeypatch.setattr(filesystem, "hadoop_path", hadoop_path_spy)
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    await_all(
        IncrementalTables(warehouse, "job", {"numbers": RAW}).keep(
            stream_df, process_batch, AVAILABLE_NOW
        )
    )
    # Each count spans one process_batch call to the next. The first batch also creates the table.
    assert len(call_counts) == 21 and len(set(call_counts[2:-1])) == 1
    assert_rows(warehouse.read(RAW, "numbers"), zip(range(20)))


def cohort_inputs(spark, folder):
    lab = LandingDirectory(
        spark, folder / "lab", "seqn bigint, urxums double, urxucr double"
    )
    answers = LandingDirectory(spark, folder / "answers", "seqn bigint, diq010 double")
    demographics_df = spark.range(90).selectExpr(
        "id seqn", "1D riagendr", "30D ridagemn", "1D ridreth1"
    )
    return lab, answers, demographics_df


def assert_cohort_matches_batch(spark, warehouse, lab, answers, demographics_df):
    batch_cohort = Cohort(
        spark.read.parquet(lab.folder),
        demographics_df,
        spark.read.parquet(answers.folder),
    )
    assert_rows(
        warehouse.read(ANALYSIS, COHORT_TABLE),
        collect_rows(select_study_columns(batch_cohort.rows())),
    )


def test_cohort_stream_updates_state_only_for_respondents_in_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    lab, answers, demographics_df = cohort_inputs(spark, tmp_path)
    monkeypatch.delattr(BatchTransaction, "earlier")
    for batch_id in range(3):
        lab.deliver(*((seqn, seqn, 1) for seqn in range(batch_id, 90, 3)))
        answers.deliver(
            *((seqn, 1 + seqn % 2) for seqn in range((batch_id + 1) % 3, 90, 3))
        )
        await_all(
            query := start_cohort_stream(
                lab.stream(), answers.stream(), warehouse, demographics_df
            )
        )
        assert query.lastProgress.stateOperators[0].numRowsUpdated == 60
    assert_cohort_matches_batch(spark, warehouse, lab, answers, demographics_df)


def test_cohort_state_updates_stay_constant_over_20_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    lab, answers, demographics_df = cohort_inputs(spark, tmp_path)
    monkeypatch.delattr(BatchTransaction, "earlier")
    for batch_id in range(20):
        lab.deliver(*((seqn, seqn, 1) for seqn in range(batch_id, 80, 20)))
        answers.deliver(
            *((seqn, 1 + seqn % 2) for seqn in range((batch_id + 7) % 20, 80, 20))
        )
    stream_dfs = (
        landing_dir.stream(maxFilesPerTrigger=1) for landing_dir in (lab, answers)
    )
    await_all(query := start_cohort_stream(*stream_dfs, warehouse, demographics_df))
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [8] * 20
    assert_cohort_matches_batch(spark, warehouse, lab, answers, demographics_df)


def test_cohort_stream_joins_duplicate_keys_across_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    lab, answers, demographics_df = cohort_inputs(spark, tmp_path)
    demographics_df = demographics_df.union(demographics_df.where("seqn = 3"))
    monkeypatch.setattr(cohort, "MIN_SLICE_ROWS", 4)
    batches = [
        (
            [(1, 5, 1), (2, 6, 1), (2, 6, 1), (4, None, 1)],
            [*[(3, 1)] * 9, *[(3, 2)] * 4, (4, 1)],
        ),
        (
            [(1, 4, 2), (1, 7, 0), (3, 8, 1), (None, 1, 1)],
            [(1, 1), (2, 2), (3, 9), (None, 1)],
        ),
        ([(1, 5, 1), (3, 9, 1), (4, 2, 1)], [(1, 2), (2, 1), (3, 1)]),
    ]
    for lab_rows, answer_rows in batches:
        lab.deliver(*lab_rows)
        answers.deliver(*answer_rows)
        run_and_replay_last_batch(
            warehouse,
            lambda: start_cohort_stream(
                lab.stream(), answers.stream(), warehouse, demographics_df
            ),
        )
    assert_cohort_matches_batch(spark, warehouse, lab, answers, demographics_df)


def test_cohort_stream_emits_rows_after_both_join_sides_arrive(
    spark, warehouse, tmp_path
):
    lab, answers, demographics_df = cohort_inputs(spark, tmp_path)

    def start_query():
        return start_cohort_stream(
            lab.stream(), answers.stream(), warehouse, demographics_df
        )

    lab.deliver((1, 5, 1))
    answers.deliver((2, 1))
    await_all(start_query())
    assert warehouse.read(ANALYSIS, COHORT_TABLE).isEmpty()
    compact_cohort(warehouse)
    lab.deliver((2, 6, 1), (1, 7, 1))
    answers.deliver((1, 2))
    run_and_replay_last_batch(warehouse, start_query)
    cohort_df = warehouse.read(ANALYSIS, COHORT_TABLE).select(
        "seqn", "albumin_mg_per_l", "diabetes_status"
    )
    assert_rows(cohort_df, [(1, 5.0, 0), (1, 7.0, 0), (2, 6.0, 1)])
