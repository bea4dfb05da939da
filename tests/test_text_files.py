"""Tests for parsing delimited text files and exporting tables as TSV."""

import bz2
import csv
import gzip
import random
from pathlib import Path

import pytest

from answermill.runtime import create_small_df
from answermill.sources.delimited import read_headers, read_records
from answermill.sources.export import read_tsv, write_tsv
from answermill.sources.tables import SCHEMAS
from tests.support.compare import assert_rows
from tests.support.plain import get_record_error, split_records

# Fragments used to generate random, possibly malformed text.
TEXT_FRAGMENTS = [
    "\t",
    "\t",
    "\n",
    "\r\n",
    "\r",
    '"',
    '"',
    '""',
    "a",
    "7",
    "-",
    " ",
    "\\",
    "é",
    "水",
    "#",
]

BYTE_ORDER_MARK = chr(0xFEFF)


def generate_random_text(rng, length_limit):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(length_limit)))


def test_parsing_malformed_files_matches_reference_parser(spark):
    rng = random.Random(1)
    files = []
    expected_records = []
    expected_headers = []
    for file_id in range(1500):
        folder = rng.choice(["metadata", "other"])
        prefix = rng.choice(["A\tCount\n", '"Count"\t"A"\r\n', "\nA\n", ""])
        files.append((file_id, folder, "f.tsv", prefix + generate_random_text(rng, 25)))
        header, *records = split_records(files[-1][-1], folder == "metadata") or [[]]
        expected_headers.append((file_id, header))
        expected_records += [
            (
                file_id,
                record_no,
                len(fields),
                get_record_error(header, fields),
                dict(zip(header, fields)).get("A"),
            )
            for record_no, fields in enumerate(records, 1)
        ]
    files_df = create_small_df(spark, files, SCHEMAS["text_files"])
    assert_rows(
        read_records(files_df, {"a": "A"}).drop("folder", "file_name"), expected_records
    )
    assert (
        sorted(map(tuple, read_headers(files_df).select("file_id", "header").collect()))
        == expected_headers
    )


def test_long_fields_and_records_do_not_overflow_stack(spark):
    text = 'A\n"' + 'ab""\n' * 200_000 + '"\n' + "x\r\t" * 100_000
    files_df = create_small_df(
        spark, [(1, "metadata", "f.tsv", text)], SCHEMAS["text_files"]
    )
    parsed_df = read_records(files_df, {"a": "A"}).selectExpr("n_fields", "length(a)")
    assert_rows(parsed_df, [(1, 800_000), (100_001, 2)])


def test_tsv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (
            generate_random_text(rng, 8) or None,
            rng.random() ** 20,
            generate_random_text(rng, 8) or None,
        )
        for _ in range(3000)
    ]
    rows += [(None, None, None), ("\0a\0", -0.0, " "), ("NA", 1e300, " ")]
    df = create_small_df(spark, rows, "first string, number double, last string")
    output_dir = write_tsv(df, str(tmp_path))
    assert_rows(read_tsv(spark, output_dir, df.schema), rows, tolerance=0)


def test_fields_are_quoted_only_where_needed(spark, tmp_path):
    row = (None, " a ", "#", 'say "hi"', "a\rb")
    df = create_small_df(spark, [row], ", ".join(f"c{n} string" for n in range(5)))
    (part_file,) = Path(write_tsv(df.coalesce(1), str(tmp_path))).glob("part-*")
    assert part_file.read_bytes() == b'\t a \t#\t"say ""hi"""\t"a\rb"\n'
    with part_file.open(newline="") as lines:
        assert list(csv.reader(lines, "excel-tab")) == [["", *row[1:]]]


def test_export_supports_append_and_overwrite_modes(spark, tmp_path):
    df = create_small_df(spark, [(1,), (None,)], "n int")
    for mode, n_copies in (("append", 1), ("append", 2), ("overwrite", 1)):
        output_dir = write_tsv(df, str(tmp_path), mode)
        assert_rows(read_tsv(spark, output_dir, "n int"), [(1,), (None,)] * n_copies)
    with pytest.raises(ValueError, match="other columns"):
        write_tsv(df.selectExpr("n", "n AS m"), str(tmp_path), "append")


def test_quotes_are_preserved_when_quoting_is_disabled(spark, tmp_path):
    (tmp_path / "list.tsv").write_bytes(b'name\tn\r\n"a\t\r\nb"\t2\r\n')
    df = read_tsv(spark, str(tmp_path), "name string, n int", header=True, quoted=False)
    assert_rows(df, [('"a', None), ('b"', 2)])
