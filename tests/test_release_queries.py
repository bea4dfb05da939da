"""Tests that queries on release text files match a character-by-character reference parser."""

import re
from collections import Counter

from answermill.plans import ontology, releases
from answermill.sources.release import EXPECTED_HEADERS
from tests.support.compare import assert_rows
from tests.support.plain import (
    INTEGER_FIELDS,
    normalize_text,
    max_ignore_case,
    group_by,
    get_record_error,
    unquote,
)


def parse_integer(text):
    return int(text) if re.fullmatch("-?[0-9]+", text or "") else None


def parse_decimal(text):
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or "") else None


def records_by_table(inputs, folder):
    file_names = {
        file["file_name"] for file in inputs.text_files if file["folder"] == folder
    }
    return [
        (name.removesuffix(".tsv").removeprefix("ontology_"), record)
        for name in file_names - {"README.md"}
        for record in inputs.good_records(folder, name)
    ]


def test_load_codebook_files(spark, inputs):
    expected = [row.values() for row in inputs.release]
    assert_rows(releases.load_codebook_files(spark, inputs.folder), expected)


def test_load_variable_files(spark, inputs):
    expected = [
        [
            unquote(record.get(name))
            for name in EXPECTED_HEADERS["metadata", "variables.tsv"]
        ]
        for record in inputs.good_records("metadata", "variables.tsv")
    ]
    assert_rows(releases.load_variable_files(spark, inputs.folder), expected)


def test_rejected_text_records(spark, inputs):
    expected = [
        (
            file["file_id"],
            file["folder"],
            file["file_name"],
            record_number,
            len(record),
            error,
        )
        for file in inputs.text_files
        if file["file_name"].endswith(".tsv")
        for record_number, record in enumerate(file["records"], 1)
        if (error := get_record_error(file["header"], record))
    ]
    assert_rows(releases.rejected_text_records(spark, inputs.folder), expected)


def test_audit_file_columns(spark, inputs):
    expected = [
        (
            file["file_id"],
            file["file_name"],
            name,
            "missing" if name in expected_header else "unexpected",
        )
        for file in inputs.text_files
        if (
            expected_header := EXPECTED_HEADERS.get((file["folder"], file["file_name"]))
        )
        for name in set(expected_header) ^ (set(file["header"]) - {None})
    ]
    assert_rows(releases.audit_file_columns(spark, inputs.folder), expected)


def test_load_ontology_tables(spark, inputs):
    expected = [
        (
            table,
            *map(
                record.get, ("Subject", "Object", "Ontology", "IRI", "DiseaseLocation")
            ),
            parse_integer(record.get("Direct")),
            parse_integer(record.get("Inherited")),
            parse_decimal(record.get("Confidence")),
        )
        for table, record in records_by_table(inputs, "ontology-tables")
    ]
    assert_rows(releases.load_ontology_tables(spark, inputs.folder), expected)


def test_load_ontology_mappings(spark, inputs):
    string_columns = "Variable Table MappedTermCURIE MappedTermLabel MappingScore Ontology Checked".split()
    expected = [
        (table, *map(record.get, string_columns), parse_integer(record.get("Tooth")))
        for table, record in records_by_table(inputs, "ontology-mappings")
    ]
    assert_rows(releases.load_ontology_mappings(spark, inputs.folder), expected)


def test_load_metadata_layer(spark, inputs):
    codebook_counts = Counter(
        normalize_text(row["table_name"]) for row in inputs.release
    )
    inventory_pairs = [
        (variable, normalize_text(table)) for variable, table in set(inputs.inventory)
    ]
    documented_pairs = {
        (
            normalize_text(unquote(record.get("Variable"))),
            normalize_text(unquote(record.get("Table"))),
        )
        for record in inputs.good_records("metadata", "variables.tsv")
    }
    detail_columns = EXPECTED_HEADERS["metadata", "tables.tsv"][1:]
    descriptions = {
        (
            normalize_text(unquote(record.get("Table"))),
            *(
                (parse_integer if name.endswith("Year") else unquote)(record.get(name))
                for name in detail_columns
            ),
        )
        for record in inputs.good_records("metadata", "tables.tsv")
    }
    variable_counts = Counter(table for _, table in inventory_pairs)
    description_counts = Counter(
        row[0] for row in descriptions if row[0] in variable_counts
    )
    matched_counts = Counter(
        pair[1] for pair in inventory_pairs if pair in documented_pairs
    )
    expected = [
        (
            name,
            codebook_counts[name],
            description_counts[name],
            variable_counts[name],
            matched_counts[name],
        )
        for name in {*codebook_counts, *variable_counts} - {None}
    ]
    assert_rows(releases.load_metadata_layer(spark, inputs.folder), expected)


def test_load_metadata_by_position(spark, inputs):
    expected = []
    for file_key, expected_header in EXPECTED_HEADERS.items():
        files = [
            file
            for file in inputs.text_files
            if (file["folder"], file["file_name"]) == file_key
        ]
        records = [record for file in files for record in file["records"]]
        valid_records = [
            record
            for record in records
            if not get_record_error(expected_header, record)
        ]
        for position, name in enumerate(
            expected_header if file_key[0] == "metadata" else ()
        ):
            parse = (
                int
                if name in INTEGER_FIELDS
                else str if "codebook" in file_key[1] else unquote
            )
            values = [
                parse(record[position])
                for record in valid_records
                if record[position] is not None
            ]
            n_header_mismatches = sum(
                file["header"][position : position + 1] != [name] for file in files
            )
            counts = (
                len(valid_records),
                len(records) - len(valid_records),
                len(values),
                len(set(values)),
            )
            expected.append((file_key[1], name, *counts, n_header_mismatches))
    assert_rows(releases.load_metadata_by_position(spark, inputs.folder), expected)


def test_merge_codebook_release(spark, inputs):
    expected = [row.values() for row in inputs.merged_codebook]
    assert_rows(releases.merge_codebook_release(spark, inputs.folder), expected)


def test_diff_codebook_release(spark, inputs):
    def get_labels_by_code(rows):
        key_columns = ("table_name", "variable_name", "code_or_value")
        rows_by_code = group_by(
            rows, lambda row: tuple(normalize_text(row[name]) for name in key_columns)
        )
        return {
            code: max_ignore_case(
                {row["value_description"] for row in code_rows} - {None}
            )
            for code, code_rows in rows_by_code.items()
            if None not in code
        }

    old = get_labels_by_code(inputs.rows("codebook"))
    new = get_labels_by_code(inputs.release)
    revised_variables = {code[:2] for code in new}
    expected = [(*code, "added", None, new[code]) for code in new.keys() - old.keys()]
    expected += [
        (*c, "removed", old[c], None)
        for c in old.keys() - new.keys()
        if c[:2] in revised_variables
    ]
    expected += [
        (*c, "relabelled", old[c], new[c]) for c in old.keys() & new if old[c] != new[c]
    ]
    assert_rows(releases.diff_codebook_release(spark, inputs.folder), expected)


def test_audit_entailed_edges(spark, inputs):
    def read_edges(file_name):
        records = inputs.good_records("ontology-tables", file_name)
        edges = {(record.get("Subject"), record.get("Object")) for record in records}
        return {(a, b) for a, b in edges if a and b and a != b}

    closure, published = read_edges("ontology_edges.tsv"), read_edges(
        "ontology_entailed_edges.tsv"
    )
    outgoing_edges, frontier = group_by(closure, lambda edge: edge[0]), closure
    while (
        frontier := {
            (a, c) for a, b in frontier for _, c in outgoing_edges[b] if a != c
        }
        - closure
    ):
        closure = closure | frontier
    expected = [(*edge, "missing") for edge in closure - published]
    expected += [(*edge, "unsupported") for edge in published - closure]
    assert_rows(ontology.audit_entailed_edges(spark, inputs.folder), expected)
