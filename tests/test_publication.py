"""Tests that published views and SQL functions stay in sync with the current warehouse tables."""

import pytest
from pyspark.errors import AnalysisException

from answermill.jobs import ingest
from answermill.jobs.build import backfill, build, refresh
from answermill.jobs.metadata import CODEBOOK, Documentation
from answermill.jobs.sql_functions import register_sql_functions
from answermill.operators.translate import translate
from answermill.runtime import create_small_df
from answermill.sources.delivery import read_manifest
from answermill.sources.tables import SCHEMAS, read_table
from answermill.sources.warehouse import LAYERS, METADATA, RAW, TRANSLATED, Warehouse
from tests.support.compare import assert_rows, get_query_plan, collect_rows
from tests.support.transport_files import write_file


def create_codebook_df(spark, *entries):
    return create_small_df(
        spark, [(*e, None, None, None) for e in entries], SCHEMAS["codebook"]
    )


def test_views_reflect_commits_and_retired_tables_across_sessions(spark, warehouse):
    warehouse.write(TRANSLATED, "OLD", warehouse.write(RAW, "OLD", spark.range(1)))
    warehouse.publish()
    warehouse.register("live_")
    warehouse.write(RAW, "NEW", spark.range(2))
    assert spark.table("raw_new").count() == spark.table("live_raw.new").count() == 2
    Warehouse(spark, warehouse.root).retire(RAW, "OLD")
    for view in ("raw_old", "translated_old", "live_raw.old", "live_translated.old"):
        assert not spark.catalog.tableExists(view)
    other_session = spark.newSession()
    Warehouse(other_session, warehouse.root).write(RAW, "NEW", other_session.range(3))
    assert spark.table("live_raw.new").count() == 3


def test_write_does_not_replace_views_owned_by_another_warehouse(
    spark, warehouse, tmp_path
):
    other_warehouse = Warehouse(spark, str(tmp_path / "second"))
    warehouse.write(RAW, "ONLY_FIRST", spark.range(1))
    for n_rows, publisher in enumerate([warehouse, other_warehouse], 1):
        publisher.write(RAW, "T", spark.range(n_rows))
        publisher.publish()
        publisher.register("shared_")
    warehouse.write(RAW, "T", spark.range(9))
    assert spark.table("raw_t").count() == spark.table("shared_raw.t").count() == 2
    assert not spark.catalog.tableExists("raw_only_first")


def test_case_insensitive_layers_preserve_values_and_persist_across_sessions(
    spark, warehouse
):
    names_df = create_small_df(
        spark, zip(["Café", "CAFÉ  ", " café", "cafe", "café\t"]), "name string"
    )
    for layer in (RAW, METADATA):
        warehouse.write(layer, "T", names_df)
    warehouse.register("loose_")
    assert spark.table("loose_raw.t").where("name = 'café'").isEmpty()
    assert spark.table("loose_metadata.t").distinct().count() == 4
    warehouse.publish(caseless_layers=LAYERS)
    new_session = Warehouse.open(spark.newSession(), warehouse.root).spark
    for view in ("raw_t", "loose_raw.t"):
        assert_rows(
            new_session.table(view).where("name = 'café'"), [("Café",), ("CAFÉ  ",)]
        )


def test_sql_functions_match_translate_without_python_udfs(
    spark, warehouse, awkward_dir
):
    session = spark.newSession()
    warehouse = Warehouse.open(session, warehouse.root)
    codebook_df = warehouse.write(
        METADATA, CODEBOOK, read_table(session, awkward_dir, "codebook")
    )
    register_sql_functions(warehouse)
    for name in ("demographics", "urine_lab"):
        raw_df = warehouse.write(RAW, name, read_table(session, awkward_dir, name))
        statement = f"'SELECT * FROM translate_' || '{name}' || '()'"
        actual_df = session.sql(f"EXECUTE IMMEDIATE {statement}")
        expected_df = translate(raw_df, codebook_df, name)
        assert (
            actual_df.dtypes == expected_df.dtypes
            and "Python" not in get_query_plan(actual_df)
        )
        assert_rows(actual_df, collect_rows(expected_df))


def test_sql_functions_reflect_codebook_and_table_changes(spark, warehouse):
    session = spark.newSession()
    label = "it's ${env:HOME} \\ \n"
    warehouse = Warehouse.open(session, warehouse.root)
    warehouse.write(
        RAW, "T", session.range(1, 3).selectExpr("id AS SEQN", "id / 1e4 AS `a b`")
    )
    warehouse.write(METADATA, CODEBOOK, create_codebook_df(session))
    register_sql_functions(warehouse)
    assert_rows(session.sql("FROM translate_t()"), [(1, 0.0001), (2, 0.0002)])
    warehouse.write(
        METADATA, CODEBOOK, create_codebook_df(session, ("A B", "t ", "0.0001", label))
    )
    expected = [(1, label), (2, "0.0002")]
    assert_rows(session.sql("FROM translate_t()"), expected)
    scalar_function_query = (
        "SELECT seqn, answer_label('t', 'a b', code_text(`a b`)) FROM raw_t"
    )
    assert_rows(session.sql(scalar_function_query), expected)
    warehouse.retire(RAW, "T")
    with pytest.raises(AnalysisException):
        session.sql("FROM translate_t()")


@pytest.fixture
def manifest(spark, tmp_path):
    (tmp_path / "a.xpt").write_bytes(write_file(["SEQN", "Q"], [(1, 1), (2, 2)]))
    (tmp_path / "b.xpt").write_bytes(write_file(["R", "SEQN"], [(5, 3)]))

    def create_manifest(*lines):
        text = "\n".join(["Table DataURL", *(f"{line}.xpt" for line in lines)])
        (tmp_path / "manifest.tsv").write_text(text.replace(" ", "\t"))
        return read_manifest(spark, str(tmp_path / "manifest.tsv"), str(tmp_path))

    return create_manifest


def test_reordered_manifest_causes_no_rewrites_or_duplicates(
    spark, warehouse, manifest
):
    exclusions_df = create_small_df(spark, [("t", None)], SCHEMAS["exclusions"])
    original_df = manifest("T a", "T b", "t a")
    reordered_df = manifest("U b", "t a", "T b", "T a")
    ingest.ingest(warehouse, original_df, exclusions_df)
    initial_version = warehouse.version(RAW, "T")
    assert initial_version.schema.names == ["SEQN", "Q", "R"]
    ingest.ingest(warehouse, reordered_df, exclusions_df, refresh=True)
    assert warehouse.version(RAW, "T") == initial_version
    for manifest_df in (original_df, reordered_df):
        ingest.ingest(warehouse, manifest_df, exclusions_df, backfill=True)
        assert warehouse.read(RAW, "T").count() == 5
    # Simulate a run that stopped before writing its file log, then list the file a second time.
    warehouse.retire(METADATA, ingest.FILE_LOG)
    ingest.ingest(warehouse, manifest("t a", "t a"), exclusions_df, backfill=True)
    assert warehouse.read(RAW, "T").count() == 7


def test_refresh_publishes_same_tables_as_full_build(
    spark, warehouse, manifest, tmp_path
):
    exclusions_df = create_small_df(spark, [("LATE", None)], SCHEMAS["exclusions"])
    tables = create_small_df(spark, [("OLD", *[None] * 8)], SCHEMAS["table_docs"])
    codebook_df = create_codebook_df(spark, ("Q", "NEW", "1", "Yes"))
    docs = Documentation(
        codebook_df, tables, create_small_df(spark, [], SCHEMAS["variable_docs"])
    )
    build(
        warehouse, manifest("OLD b"), exclusions_df, None, docs, database_prefix="kept_"
    )
    assert_rows(spark.table("kept_metadata.build_status"), [("passed", 0, 0)])
    manifest_df = manifest("NEW a", "NEW absent", "LATE b")
    refresh(warehouse, manifest_df, exclusions_df, codebook_df)
    fresh_warehouse = Warehouse(spark, str(tmp_path / "fresh"))
    build(fresh_warehouse, manifest_df, exclusions_df, None, docs)
    for layer in (RAW, TRANSLATED, METADATA):
        tables, views_df = fresh_warehouse.read_layer(layer), spark.sql(
            f"SHOW VIEWS IN kept_{layer}"
        )
        view_names = {
            view.viewName for view in views_df.collect() if not view.isTemporary
        }
        assert view_names - {"refresh_report"} == {name.lower() for name in tables}
        for name, df in tables.items():
            assert_rows(spark.table(f"kept_{layer}.{name}"), collect_rows(df))
    backfill(warehouse, manifest_df, exclusions_df, codebook_df)
    assert spark.table("kept_translated.late").count() == 1
    assert (
        spark.table("kept_metadata.variable_catalog")
        .where("table_name = 'late'")
        .count()
        == 2
    )
