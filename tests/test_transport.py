"""Tests for validating and decoding SAS transport files from binary columns or file paths."""

import random

import pytest
from pyspark.sql import functions as F

from answermill.runtime import create_small_df
from answermill.sources.transport import inspect_files, split_into_record_blocks
from answermill.sources.transport_records import decode_records
from tests.support.compare import assert_rows
from tests.support.transport_files import Variable, parse_file, text, write_file


@pytest.fixture(params=["bytes", "storage"])
def as_files(request, spark, tmp_path):
    def create_bytes_df(contents):
        return create_small_df(
            spark, enumerate(contents), "file_id bigint, file_bytes binary"
        )

    def create_paths_df(contents):
        paths = [tmp_path / f"file {file_id}%.xpt" for file_id in range(len(contents))]
        for path, content in zip(paths, contents):
            if content is not None:
                path.write_bytes(content)
        return create_small_df(
            spark, enumerate(map(str, paths)), "file_id bigint, file_path string"
        )

    return create_bytes_df if request.param == "bytes" else create_paths_df


def read_cells(files_df, block_bytes=2**20):
    records_df = decode_records(
        split_into_record_blocks(inspect_files(files_df), block_bytes), ["file_id"]
    )
    return records_df.select("file_id", "record_no", F.inline("cells"))


def generate_random_file(rng):
    """Generate a transport file with a random layout and random cell bytes, many of them blank."""
    variables = [
        (
            text(f"T{n}", rng.choice([1, 2, 30, 200]))
            if rng.random() < 0.5
            else Variable(f"n{n}", length=rng.randrange(2, 9))
        )
        for n in range(rng.randrange(1, 5))
    ]

    def generate_cell(length):
        return rng.randbytes(rng.choice([0, 1, length])).ljust(length)

    records = [
        [generate_cell(v.length) for v in variables]
        for _ in range(rng.choice([0, 1, 2, 7, 40]))
    ]
    return write_file(variables, records)


def test_decodes_known_ibm_floats_and_missing_values(as_files):
    expected_by_hex = {
        "4110000000000000": 1.0,
        "C276A00000000000": -118.625,
        "401999999999999A": 0.1,
        "41FFFFFFFFFFFFFF": 16.0,
        "0000000000000000": 0.0,
        "2E00000000000000": None,
        "5F00000000000000": None,
        "5A00000000000000": None,
    }
    content = write_file(
        ["X"], [(bytes.fromhex(hex_value),) for hex_value in expected_by_hex]
    )
    decoded_df = read_cells(as_files([content])).select("record_no", "number_value")
    assert_rows(decoded_df, enumerate(expected_by_hex.values(), 1), tolerance=0)


@pytest.mark.parametrize("block_bytes", [1, 500])
def test_random_files_match_reference_parser_regardless_of_block_size(
    as_files, block_bytes
):
    contents = [generate_random_file(random.Random(seed)) for seed in range(150)]
    expected = [
        (
            file_id,
            record_no,
            variable.name,
            *((None, cell) if variable.is_text else (cell, None)),
        )
        for file_id, parsed_file in enumerate(map(parse_file, contents))
        for record_no, record in enumerate(parsed_file.records, 1)
        for variable, cell in zip(parsed_file.variables, record)
    ]
    assert_rows(read_cells(as_files(contents), block_bytes), expected, tolerance=0)


def test_corrupt_files_are_reported_without_raising(as_files):
    valid_file = write_file(["SEQN", text("NOTE", 100)], [(1, "x" * 99), (2, "é")])

    def patch_bytes(offset, replacement):
        return (
            valid_file[:offset] + replacement + valid_file[offset + len(replacement) :]
        )

    # The corruption in these files is synthetic.
    expected_statuses = {
        valid_file: "readable",
        valid_file + b" " * 80: "readable",
        valid_file[:-1]: "warning",
        valid_file[:-80]: "warning",
        valid_file[:-1] + b"x": "warning",
        None: "error",
        b"": "error",
        b" " * 800: "error",
        b"\xff" * 2000: "error",
        valid_file[:1020]: "error",
        patch_bytes(260, b"?"): "error",
        patch_bytes(614, b"9999"): "error",
        patch_bytes(614, b"-002"): "error",
        patch_bytes(641, b"\x03"): "error",
        patch_bytes(645, b"\x09"): "error",
        patch_bytes(724, b"\xff\xff\xff\xff"): "error",
        patch_bytes(788, b"seqn"): "error",
        write_file([], []): "error",
    }
    inspected_df = inspect_files(as_files(list(expected_statuses)))
    assert_rows(
        inspected_df.select("file_id", "status"), enumerate(expected_statuses.values())
    )


def test_large_file_is_decoded_by_multiple_tasks(as_files):
    single_record_file = write_file([f"V{n}" for n in range(10)], [range(10)])
    content = single_record_file + single_record_file[-80:] * 99_999
    blocks_df = split_into_record_blocks(
        inspect_files(as_files([content]))
    ).repartition(4, "first_record")
    summary_df = (
        decode_records(blocks_df, [])
        .selectExpr("*", "spark_partition_id() AS task")
        .selectExpr(
            "count(DISTINCT task) > 1", "sum(record_no)", "sum(cells[9].number_value)"
        )
    )
    assert_rows(summary_df, [(True, sum(range(100_001)), 900_000.0)])
