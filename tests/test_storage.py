"""Tests that tables are replaced atomically and only the library's scratch data is deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from answermill.runtime import collect_bounded
from answermill.sources.scratch import ScratchFolder, get_scratch_root
from answermill.sources.warehouse import METADATA, RAW, TRANSLATED, Warehouse
from tests.support.compare import assert_rows


def test_table_can_be_overwritten_by_query_on_itself(spark, warehouse):
    original_df = warehouse.write(RAW, "T", spark.range(2))
    warehouse.write(RAW, "T", original_df.selectExpr("id + 10 AS n"))
    assert_rows(Warehouse(spark, warehouse.root).read(RAW, "T"), [(10,), (11,)])
    assert_rows(original_df, [(0,), (1,)])
    assert warehouse.obsolete_folders() == [f"{warehouse.root}/raw/T/version=1"]


def test_overwriting_raw_table_invalidates_translated_table(spark, warehouse):
    for layer in (RAW, TRANSLATED, RAW):
        warehouse.write(layer, "T", spark.range(1))
    assert warehouse.has(RAW, "T") and not warehouse.has(TRANSLATED, "T")


def test_uncommitted_or_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.draft(RAW, "T", spark.range(5))
    assert not warehouse.has(RAW, "T") and not warehouse.tables(RAW)
    with pytest.raises(LookupError):
        warehouse.read(RAW, "T")
    warehouse.write(RAW, "T", spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.write(RAW, "T", spark.range(9).where("assert_true(id < 8) IS NULL"))
    assert_rows(warehouse.read(RAW, "T"), [(0,)])


def test_table_names_cannot_escape_layer_directory(spark, warehouse):
    names = ["", "..", "../../UP", "A B", "A_B", "*", "É" * 128, "_HIDDEN"]
    for index, name in enumerate(names):
        warehouse.write(RAW, name, spark.range(index, index + 1, numPartitions=1))
    tables = warehouse.read_layer(RAW)
    assert [tables[name].first().id for name in names] == list(range(len(names)))
    assert len(list(Path(warehouse.root, RAW).iterdir())) == len(names)


def test_tables_can_be_queried_by_layer_and_name(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "elsewhere"))
    warehouse.attach(RAW, "T", str(tmp_path / "elsewhere"))
    warehouse.write(METADATA, "notes", spark.range(2, 9))
    warehouse.attach(RAW, "NOTHING", schema=spark.range(0).schema)
    warehouse.publish()
    warehouse.register("study_")
    assert_rows(
        spark.sql("SELECT id FROM raw_t JOIN study_metadata.notes USING (id)"), [(2,)]
    )
    assert_rows(spark.sql("SELECT id FROM study_raw.nothing"), [])


def test_scratch_cleanup_deletes_only_its_own_folder(spark):
    other_scratch_df = ScratchFolder(spark, "test").store(spark.range(1))
    with ScratchFolder(spark, "test") as scratch:
        folder = Path(scratch.new_path().removeprefix("file:")).parent
        scratch.store(spark.range(1))
        assert folder.exists()
    assert not folder.exists()
    assert other_scratch_df.count() == 1


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "rows", 3)) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), "rows", 2)
