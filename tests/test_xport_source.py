"""Tests that the XPORT data source matches the reference parser regardless of partition boundaries."""

import random

import pytest

from answermill.sources.xport import read_xport, register_xport
from tests.support.compare import assert_rows, get_query_plan, collect_rows
from tests.support.transport_files import Variable, parse_file, text, write_file

FIRST_FILE = write_file(
    ["SEQN", text("NOTE", 6), "Q"], [(1, "café", 0), (2, None, None), (3, "b", 2.5)]
)
SECOND_FILE = write_file(
    [text("q", 2), Variable("seqn", length=3)], [("x", 4), (None, None)]
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "more").mkdir()
    files = {
        "a.xpt": FIRST_FILE,
        "more/b c.xpt": SECOND_FILE,
        "cut.xpt": FIRST_FILE[:-9],
        "_SUCCESS": FIRST_FILE,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    return str(tmp_path)


def test_directory_read_merges_schemas_and_splits_type_conflicts(spark, folder):
    records_df = read_xport(spark, folder)
    assert records_df.schema.simpleString() == (
        "struct<SEQN:double,NOTE:string,Q:double,Q_AS_TEXT:string>"
    )
    expected = [
        (1.0, "café", 0.0, None),
        (2.0, None, None, None),
        (3.0, "b", 2.5, None),
    ]
    assert_rows(records_df, [*expected, (4.0, None, None, "x"), (None,) * 4])
    assert spark.read.format("xport").load(folder).schema == records_df.schema
    assert "Exchange" not in get_query_plan(records_df)


def test_reads_multiple_paths_with_explicit_schema_and_encoding(
    spark, folder, tmp_path
):
    (tmp_path / "utf.xpt").write_bytes(
        write_file([text("NOTE", 5)], [("水é".encode(),)])
    )
    paths = [f"{folder}/a.xpt", f"{folder}/utf.xpt"]
    notes_df = read_xport(
        spark, paths, encoding="UTF-8", schema="note string, absent double"
    )
    assert_rows(
        notes_df,
        [(n, None) for n in ("caf\N{REPLACEMENT CHARACTER}", None, "b", "水é")],
    )


@pytest.mark.parametrize(
    "condition",
    [
        "seqn >= 2 AND q IS NULL",
        "note IN ('b', 'c') AND q IN (2.5, 7)",
        "q < double('nan')",
    ],
)
def test_filter_pushdown_preserves_results_and_does_not_leak_across_queries(
    spark, folder, condition
):
    schema = "seqn double, note string, q double"
    expected = collect_rows(read_xport(spark, folder, schema=schema).where(condition))
    filtered_df = read_xport(spark, folder, schema=schema, where=condition)
    assert "null" not in get_query_plan(filtered_df) and " IN " not in get_query_plan(
        filtered_df
    )
    assert filtered_df.where("seqn = 99").isEmpty()
    assert_rows(filtered_df.select("*"), expected)


def test_handles_corrupt_files_and_small_partitions(spark, tmp_path):
    # The files are deliberately corrupted for the test.
    rng, parsed_by_path = random.Random(5), {}
    large_file = write_file(["N", text("T", 3)], [(n / 4, str(n)) for n in range(700)])
    for file_id in range(120):
        content = bytearray(
            rng.choice([FIRST_FILE, SECOND_FILE]) if file_id else large_file
        )
        if file_id % 3 == 1:
            content = content[
                : rng.choice([rng.randrange(len(content)), len(content) - 80, 0])
            ]
        elif file_id % 3 == 2:
            content[rng.choice([5, 617, 641, 645, 648, 727, -1, -50])] = rng.choice(
                b"\0\1 9Q"
            )
        (tmp_path / str(file_id)).write_bytes(content)
        parsed_by_path[f"{tmp_path}/{file_id}"] = parse_file(bytes(content))
    register_xport(spark)
    variables_df = (
        spark.read.format("xport").option("view", "variables").load(str(tmp_path))
    )
    expected = [
        (path, file.status, len(file.records)) for path, file in parsed_by_path.items()
    ]
    assert_rows(
        variables_df.select("file_path", "status", "n_records").distinct(), expected
    )

    path = f"{tmp_path}/0"
    cells_df = (
        spark.read.format("xport").options(view="cells", partitionBytes=777).load(path)
    )
    assert cells_df.rdd.getNumPartitions() > 10
    expected = [(path, n + 1, "N", n / 4, None) for n in range(700)]
    assert_rows(
        cells_df, expected + [(path, n + 1, "T", None, str(n)) for n in range(700)]
    )
