"""Test transport file queries against a pure-Python reference that parses the same files."""

from collections import Counter

from answermill.plans import catalog, files
from tests.support.compare import assert_rows
from tests.support.plain import normalize_text, group_by, union_files, unquote

DETAIL_COLUMNS = (
    "english_text target_group sas_label use_constraints processed_text tag_list variable_ref "
    "is_phenotype ontology_mapped"
).split()


def count_failed_files(source_files):
    return sum(file["failed"] for file in source_files)


def n_rows(table):
    return len(table.rows) if table else 0


def test_manifest_selection(spark, inputs):
    file_counts = Counter(
        (file["name"], bool(file["reasons"])) for file in inputs.named_files
    )
    expected = [
        (
            file["file_id"],
            file["name"],
            bool(file["reasons"]),
            "; ".join(sorted(set(file["reasons"]) - {None})) or None,
            file_counts[file["name"], bool(file["reasons"])],
        )
        for file in inputs.named_files
    ]
    assert_rows(files.select_manifest_files(spark, inputs.folder), expected)


def test_read_transport_headers(spark, inputs):
    expected = [
        (
            file["file_id"],
            file["name"],
            ordinal,
            variable.name,
            "string" if variable.is_text else "double",
            variable.length,
            variable.label,
            len(file["parsed"].records),
        )
        for file in inputs.public_files
        for ordinal, variable in enumerate(file["parsed"].variables, 1)
    ]
    assert_rows(files.read_transport_headers(spark, inputs.folder), expected)


def test_read_transport_cells(spark, inputs):
    expected = [
        (
            file["file_id"],
            record_number,
            variable.name,
            *((None, cell) if variable.is_text else (cell, None)),
        )
        for file in inputs.public_files
        for record_number, record in enumerate(file["parsed"].records, 1)
        for variable, cell in zip(file["parsed"].variables, record)
    ]
    assert_rows(files.read_transport_cells(spark, inputs.folder), expected, tolerance=0)


def test_download_error_log(spark, inputs):
    expected = [
        (file["file_id"], name, file["data_url"], file["parsed"].status)
        for name, source_files in inputs.default_files.items()
        for file in source_files
        if file["failed"]
    ]
    assert_rows(files.download_error_ledger(spark, inputs.folder), expected)


def test_schema_drift(spark, inputs):
    expected = []
    for name, source_files in inputs.readable_files.items():
        occurrences = [
            (v, file["survey_years"])
            for file in source_files
            for v in file["parsed"].variables
        ]
        for variable, group in group_by(
            occurrences, lambda occurrence: occurrence[0].name
        ).items():
            n_text = sum(v.is_text for v, _ in group)
            lengths = [v.length for v, _ in group]
            cycles = sorted(cycle for _, cycle in group if cycle is not None) or [None]
            counts = (
                len(group),
                len(source_files) - len(group),
                n_text,
                0 < n_text < len(group),
            )
            expected.append(
                (
                    name,
                    variable,
                    *counts,
                    min(lengths),
                    max(lengths),
                    cycles[0],
                    cycles[-1],
                )
            )
    assert_rows(files.file_schema_drift(spark, inputs.folder), expected)


def test_union_of_source_files(spark, inputs):
    for name, query in (
        ("DEMO", files.stack_demo_cycles),
        ("PSA", files.stack_clashing_types),
    ):
        result_df = query(spark, inputs.folder)
        rows = inputs.raw[name].rows if name in inputs.raw else []
        expected = [
            [row.get(column.upper()) for column in result_df.columns] for row in rows
        ]
        assert_rows(result_df, expected, tolerance=0)


def test_ingest_report(spark, inputs):
    expected = []
    for name, source_files in inputs.default_files.items():
        status, table = union_files(name, source_files)
        values = (
            [v for row in table.rows for v in row.values() if v is not None]
            if table
            else []
        )
        counts = n_rows(table), len(table.types) if table else 0, len(values)
        expected.append(
            (name, status, len(source_files), count_failed_files(source_files), *counts)
        )
    assert_rows(files.ingest_raw_layer(spark, inputs.folder), expected)


def test_backfill_report(spark, inputs):
    expected = []
    for name, source_files in group_by(
        inputs.named_files, lambda file: file["name"]
    ).items():
        if excluded := [file for file in source_files if file["reasons"]]:
            n_before = n_rows(inputs.raw.get(name))
            n_after = n_rows(union_files(name, source_files)[1]) or n_before
            variables = {
                v.name for file in source_files for v in file["parsed"].variables
            }
            n_variables = len(variables) + (name == "DEMO" and bool(variables))
            expected.append(
                (
                    name,
                    len(excluded),
                    count_failed_files(excluded),
                    n_before,
                    n_after,
                    n_variables,
                )
            )
    assert_rows(files.backfill_excluded_tables(spark, inputs.folder), expected)


def test_table_descriptions(spark, inputs):
    ingested_tables = {name for _, name in inputs.inventory}
    docs = [
        [unquote(value) for value in row.values()] for row in inputs.rows("table_docs")
    ]
    expected = {
        (title, name, *rest)
        for documented_name, title, *rest in docs
        for name in ingested_tables
        if normalize_text(name) == normalize_text(documented_name)
    }
    assert_rows(catalog.build_table_descriptions(spark, inputs.folder), expected)


def test_variable_catalog(spark, inputs):
    docs = group_by(
        inputs.rows("variable_docs"),
        lambda row: (
            normalize_text(unquote(row["variable_name"])),
            normalize_text(unquote(row["table_name"])),
        ),
    )
    expected = []
    for variable, table in inputs.inventory:
        details = min(
            (
                [unquote(row[column]) for column in DETAIL_COLUMNS]
                for row in docs[variable, normalize_text(table)]
            ),
            key=lambda values: [(value is None, value or "") for value in values],
            default=[None] * len(DETAIL_COLUMNS),
        )
        if variable == "SEQN":
            details[0] = details[2] = "Respondent sequence number"
        expected.append((variable, table, *details))
    assert_rows(catalog.build_variable_catalog(spark, inputs.folder), expected)


def test_tsv_export_round_trip(spark, inputs):
    expected = [
        (row | {"drxnote": (row["drxnote"] or "").replace("\r\n", "") or None}).values()
        for row in inputs.rows("food_records")
    ]
    assert_rows(files.export_raw_tsv(spark, inputs.folder), expected, tolerance=0)
