"""Test that jobs are idempotent and resumable, and that invalid inputs are detected."""

import shutil
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from answermill.jobs import ingest, metadata
from answermill.jobs.build import build, refresh
from answermill.jobs.comparison import compare_layers
from answermill.jobs.staging import read_table_from_files
from answermill.operators import manifest
from answermill.operators.stacking import TypeConflictError
from answermill.runtime import create_small_df
from answermill.sources.tables import SCHEMAS, read_tables
from answermill.sources.warehouse import METADATA, RAW, TRANSLATED, Warehouse
from tests.support.compare import assert_rows, collect_rows
from tests.support.transport_files import text, write_file

CODEBOOK_HEADER = "TableName\tVariable\tCodeOrValue\tValueDescription\n"
AUDIT_TABLES = (ingest.DOWNLOAD_ERRORS, ingest.VARIABLE_INVENTORY, ingest.FILE_LOG)


def source_files(spark, *entries):
    rows = [
        (n, name, f"url {n}", None, "public", None, data)
        for n, (name, data) in enumerate(entries)
    ]
    return create_small_df(spark, rows, SCHEMAS["source_files"])


def text_files(spark, folder, files):
    rows = [(n, folder, *file) for n, file in enumerate(files.items())]
    return create_small_df(spark, rows, SCHEMAS["text_files"])


def folders(warehouse, layer):
    return {name: version.folder for name, version in warehouse.tables(layer).items()}


def get_rewritten_tables(warehouse, layer, folders_before):
    return {
        name for name, _ in folders(warehouse, layer).items() - folders_before.items()
    }


def read_audit_tables(warehouse):
    return [
        sorted(collect_rows(warehouse.read(METADATA, name))) for name in AUDIT_TABLES
    ]


@pytest.fixture(scope="module")
def delivery(spark):
    xpt_bytes = write_file(["SEQN", "Q1"], [(1, 1), (2, 2), (3, None)])
    entries = [(name, xpt_bytes) for name in ("DIET", "MOOD", "mood", "LATE")]
    files_df = source_files(spark, *entries, ("DIET", None), ("LATE", b"cut"))
    return files_df, create_small_df(
        spark, [("mood|LATE", "Held back")], SCHEMAS["exclusions"]
    )


@pytest.fixture(scope="module")
def release(spark):
    files = {
        "variables_codebooks.tsv": CODEBOOK_HEADER
        + "DIET\tQ1\t1\tYes\nMOOD\tQ1\t1\tGlad\n",
        "tables.tsv": "Table\nDIET\nMOOD\n",
    }
    return text_files(spark, "metadata", files)


@pytest.fixture(scope="module")
def clean_build(spark, delivery, release, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("clean")))
    build(warehouse, *delivery, release)
    return warehouse


@pytest.fixture
def built(clean_build, warehouse):
    shutil.copytree(clean_build.root, warehouse.root)
    return warehouse


def test_backfill_rewrites_only_affected_tables_and_is_idempotent(built, delivery):
    folders_before = folders(built, RAW)
    ingest.ingest(built, *delivery, backfill=True)
    assert get_rewritten_tables(built, RAW, folders_before) == {"MOOD", "LATE"}
    assert [df.count() for df in built.read_layer(RAW).values()] == [3, 3, 6]
    first_run_state = folders(built, RAW), read_audit_tables(built)
    assert [len(audit_rows) for audit_rows in first_run_state[1]] == [2, 8, 6]
    ingest.ingest(built, *delivery, backfill=True)
    assert (folders(built, RAW), read_audit_tables(built)) == first_run_state


def test_backfill_evolves_schema_keeps_row_ids_unique_and_tolerates_missing_log(
    spark, warehouse
):
    initial_file = write_file(["SEQN"], [(1,), (1,)])
    backfill_file = write_file(["Q", "SEQN"], [(5, 2)])
    files_df = source_files(spark, ("T", initial_file), ("t", backfill_file))
    exclusions_df = create_small_df(spark, [("t", None)], SCHEMAS["exclusions"])
    ingest.ingest(warehouse, files_df, exclusions_df, row_ids=True)
    for _ in range(2):
        ingest.ingest(warehouse, files_df, exclusions_df, backfill=True)
        warehouse.retire(METADATA, ingest.FILE_LOG)
    warehouse.register("filled_")
    assert_rows(
        spark.table("filled_raw.t").drop("row_id"), [(1, None), (1, None), (2, 5.0)]
    )
    assert warehouse.read(RAW, "T").select("row_id").distinct().count() == 3


def test_unloadable_table_is_retired_from_raw_and_translated_layers(
    spark, warehouse, delivery
):
    invalid_files = {
        "A": write_file(["SEQN"], [(1.5,)]),
        "B": write_file(["SEQN"], []),
        "C": None,
    }
    for name in "ABCD":
        warehouse.write(TRANSLATED, name, warehouse.write(RAW, name, spark.range(1)))
    warehouse.publish()
    report_df = ingest.ingest(
        warehouse, source_files(spark, *invalid_files.items()), delivery[1]
    )
    assert_rows(report_df.select("status"), [("refused",), ("empty",), ("unreadable",)])
    assert list(warehouse.tables(RAW)) == list(warehouse.tables(TRANSLATED)) == ["D"]
    assert {f"{warehouse.root}/raw/A/version={n}" for n in (1, 2)} < set(
        warehouse.obsolete_folders()
    )
    warehouse.publish()
    assert not spark.catalog.tableExists("raw_a")


def test_build_is_idempotent(built, delivery, release):
    def snapshot_warehouse():
        layers = {
            layer: built.read_layer(layer) for layer in (RAW, TRANSLATED, METADATA)
        }
        return {
            (layer, name): Counter(collect_rows(df))
            for layer, tables in layers.items()
            for name, df in tables.items()
        }

    before = snapshot_warehouse()
    build(built, *delivery, release)
    assert snapshot_warehouse() == before


def test_refresh_rewrites_only_changed_tables(spark, built, clean_build, delivery):
    unchanged, changed = (
        write_file(["SEQN", "Q1"], [(1, 1), (2, n), (3, None)]) for n in (2, 1)
    )
    codebook_df = built.read(METADATA, metadata.CODEBOOK)
    folders_before = folders(built, TRANSLATED)
    files_df = source_files(
        spark, ("DIET", unchanged), ("MOOD", changed), ("NEW", unchanged)
    )
    expected = [
        ("DIET", "kept", 3, 3, 3),
        ("MOOD", "replaced", 3, 3, 3),
        ("NEW", "added", None, 3, 3),
    ]
    assert_rows(refresh(built, files_df, delivery[1], codebook_df), expected)
    assert get_rewritten_tables(built, TRANSLATED, folders_before) == {"MOOD", "NEW"}
    report_df = refresh(built, files_df.where("file_id > 0"), delivery[1], codebook_df)
    assert_rows(
        report_df.where("action != 'kept'"), [("DIET", "retired", 3, None, None)]
    )
    assert [len(audit_rows) for audit_rows in read_audit_tables(built)] == [0, 4, 2]
    assert_rows(
        compare_layers(clean_build, built),
        [
            ("DIET", 3, 0, 0, 2, 0, 3),
            ("MOOD", 3, 3, 0, 0, 1, 1),
            ("NEW", 0, 3, 2, 0, 3, 0),
        ],
    )


def test_stored_variable_catalog_has_no_duplicates(built, delivery, release):
    ingest.ingest(built, *delivery, backfill=True)
    metadata.load_metadata_files(built, release)
    assert (
        built.read(METADATA, metadata.VARIABLE_CATALOG)
        .where("table_name = 'MOOD'")
        .count()
        == 2
    )


def test_explicit_column_order_overrides_header(spark, warehouse):
    files_df = text_files(
        spark, "metadata", {"variables_codebooks.tsv": "a\tb\n\t\t\tYes\t1\tT\tQ\n"}
    )
    column_orders = {
        "variables_codebooks.tsv": metadata.DEFAULT_COLUMN_ORDERS[
            "variables_codebooks.tsv"
        ][::-1]
    }
    docs = metadata.load_documentation(warehouse, files_df, column_orders)
    assert_rows(docs.codebook, [("Q", "T", "1", "Yes", None, None, None)])
    assert warehouse.read(METADATA, metadata.HEADER_DIFFERENCES).count() == 7


def test_resumed_ingest_matches_uninterrupted_ingest(clean_build, warehouse, delivery):
    warehouse.write(RAW, "DIET", clean_build.read(RAW, "DIET"))
    warehouse.draft(RAW, "MOOD", clean_build.read(RAW, "MOOD").dropna())
    folders_before = folders(warehouse, RAW)
    ingest.ingest(warehouse, *delivery, resume=True)
    assert get_rewritten_tables(warehouse, RAW, folders_before) == {"MOOD"}
    assert_rows(
        warehouse.read(RAW, "MOOD"), collect_rows(clean_build.read(RAW, "MOOD"))
    )
    assert read_audit_tables(warehouse) == read_audit_tables(clean_build)


@pytest.mark.parametrize("key", [1.5, 1e19])
def test_union_raises_on_fractional_or_out_of_range_key(spark, key):
    files_df = source_files(spark, ("T", write_file(["SEQN"], [(1,), (key,)])))
    with pytest.raises(PySparkException, match="not whole"):
        read_table_from_files(files_df, "T", "seqn bigint").collect()


@pytest.mark.parametrize("returned", ["kid221 string", "seqn bigint"])
def test_union_raises_on_type_conflict_without_resolution_rule(spark, returned):
    entries = [
        ("T", write_file(["SEQN", column], []))
        for column in ("KID221", text("KID221", 4))
    ]
    with pytest.raises(TypeConflictError, match="KID221"):
        read_table_from_files(source_files(spark, *entries), "T", returned)


def test_mark_excluded_gives_same_result_above_inline_limit(
    spark, awkward_dir, monkeypatch
):
    source_files_df, exclusions_df = read_tables(
        spark, awkward_dir, "source_files", "exclusions"
    )
    files_df = manifest.named_files(source_files_df)
    inlined_rows = collect_rows(manifest.mark_excluded(files_df, exclusions_df))
    monkeypatch.setattr(manifest, "MAX_INLINE_PATTERNS", 2)
    assert_rows(manifest.mark_excluded(files_df, exclusions_df), inlined_rows)
