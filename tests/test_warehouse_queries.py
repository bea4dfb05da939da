"""End-to-end tests comparing warehouse builds with a pure-Python reference implementation."""

from answermill.plans import warehouse
from answermill.sources.release import EXPECTED_HEADERS
from tests.support.compare import assert_rows
from tests.support.plain import format_code, normalize_text, group_by, unquote


def build_translated_layer(inputs):
    return {
        name: inputs.codebook.translate(name, table)
        for name, table in inputs.raw.items()
    }


def test_build_profiles_translated_layer(spark, inputs):
    expected = [
        (
            name,
            column,
            data_type,
            len(values),
            values.count(None),
            len(set(values) - {None}),
        )
        for name, table in build_translated_layer(inputs).items()
        for column, data_type in table.types.items()
        for values in [table.column(column)]
    ]
    assert_rows(warehouse.build_warehouse(spark, inputs.folder), expected)


def test_column_catalog(spark, inputs):
    expected = [
        (layer, name, column, ordinal, data_type)
        for layer, tables in (
            ("raw", inputs.raw),
            ("translated", build_translated_layer(inputs)),
        )
        for name, table in tables.items()
        for ordinal, (column, data_type) in enumerate(table.types.items(), 1)
    ]
    assert_rows(warehouse.warehouse_column_catalog(spark, inputs.folder), expected)


def test_audit_findings(spark, inputs):
    raw_tables = set(map(normalize_text, inputs.raw))
    documented_tables = {
        normalize_text(unquote(row["table_name"])) for row in inputs.rows("table_docs")
    }
    metadata_tables = {
        normalize_text(name) for _, name in inputs.inventory
    } & documented_tables
    excluded_tables = {normalize_text(name) for name, _ in inputs.exclusion_list}
    exempt_tables = excluded_tables | {
        name for name in raw_tables | metadata_tables if "P" in name[:-1]
    }
    expected = {
        ("undocumented_table", name, None, True)
        for name in raw_tables - metadata_tables - exempt_tables
    }
    expected |= {
        ("unloaded_table", name, None, True)
        for name in metadata_tables - raw_tables - exempt_tables
    }
    files_by_path = group_by(
        inputs.text_files, lambda file: (file["folder"], file["file_name"])
    )
    for (folder, file_name), files in files_by_path.items():
        columns = {name for file in files for name in file["header"]} - {None}
        if folder != "metadata" and columns != set(
            EXPECTED_HEADERS.get((folder, file_name), columns)
        ):
            table = file_name.removeprefix("ontology_").removesuffix(".tsv")
            expected.add(("column_set", table.upper(), None, True))
    for name, table in inputs.raw.items():
        if "SEQN" in table.types and normalize_text(name) not in excluded_tables:
            variables = {
                normalize_text(row["variable_name"])
                for row in inputs.codebook.by_table[normalize_text(name)]
            }
            missing_variables = variables - {None, *table.types}
            expected |= {
                ("null_parity", normalize_text(name), variable, False)
                for variable in missing_variables
            }
    assert_rows(warehouse.audit_warehouse(spark, inputs.folder), expected)


def test_published_tables_are_visible_in_new_session(spark, inputs):
    expected = [
        (layer, name, len(table.rows), len(table.types))
        for layer in ("raw", "translated")
        for name, table in inputs.raw.items()
    ]
    files_by_path = group_by(
        inputs.text_files, lambda file: (file["folder"], file["file_name"])
    )
    for (folder, file_name), files in files_by_path.items():
        if (
            folder in ("ontology-tables", "ontology-mappings")
            and file_name != "README.md"
        ):
            name = file_name.removeprefix("ontology_").removesuffix(".tsv").upper()
            columns = {column for file in files for column in file["header"]} - {None}
            n_rows = len(inputs.good_records(folder, file_name))
            expected.append(("ontology", name, n_rows, len(columns)))
    assert_rows(warehouse.publish_warehouse(spark, inputs.folder), expected)
    assert spark.newSession().table("metadata.codebook").count() == len(
        inputs.rows("codebook")
    )
