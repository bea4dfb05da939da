"""Tests for code-to-label translation rules and the resulting query plan."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from answermill.operators import code_lists, skew
from answermill.operators.reshape import (
    LongFormatLabeller,
    restore_source_rows,
    to_long,
    to_wide,
    with_row_id,
)
from answermill.operators.translate import read_table_coding, translate
from answermill.runtime import create_small_df
from answermill.sources.scratch import checkpoint
from answermill.sources.tables import read_tables
from tests.support.compare import assert_rows, get_query_plan, collect_rows
from tests.support.plain import Codebook

ROWS = [
    (1, 34.0, 1.0, 1.0, 3.0),
    (2, 999.0, 2.0, 0.0, 2.5),
    (3, None, None, 5.0, 12345678.0),
    (3, None, None, None, None),
    (None, 20.0, 1.0, None, None),
]
CODEBOOK_ENTRIES = [
    ("MINI", "AGE", "0 to 79", "Range of Values"),
    ("MINI", "AGE", "999", "Refused"),
    ("MINI", "SEX", "1", "Male"),
    ("MINI", "sex", "2", "Female"),
    ("MINI", "SEX", ".", "Missing"),
    ("MINI", "ANS", "0", "Never"),
    ("MINI", "ANS", "1", "Agree"),
    ("MINI", "ANS", "1", "Yes"),
    ("OTHER", "ANS", "5", "Wrong table"),
]


def create_codebook_df(spark, entries):
    schema = "table_name string, variable_name string, code_or_value string, value_description string"
    return create_small_df(spark, entries, schema)


@pytest.fixture
def mini(spark):
    return create_small_df(
        spark, ROWS, "SEQN bigint, AGE double, SEX double, ANS double, EXTRA double"
    )


@pytest.fixture
def codebook(spark):
    return create_codebook_df(spark, CODEBOOK_ENTRIES)


def test_labels_categorical_columns_and_preserves_measurements(mini, codebook):
    translated_df = translate(mini, codebook, "mini")
    assert translated_df.columns == ["SEQN", "SEX", "ANS", "EXTRA", "AGE"]
    assert_rows(
        translated_df,
        [
            (1, "Male", "Yes", "3", 34.0),
            (2, "Female", "Never", "2.5", 999.0),
            (3, None, "5", "12345678", None),
            (3, None, None, None, None),
            (None, "Male", None, None, 20.0),
        ],
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [("UNKNOWN", ["SEQN", "SEX"]), ("MINI", ["AGE", "SEQN"]), ("MINI", ["SEX", "AGE"])],
    ids=["no codebook rows", "nothing categorical", "no key"],
)
def test_tables_with_nothing_to_translate_pass_through(mini, codebook, name, columns):
    df = mini.select(*columns)
    assert translate(df, codebook, name) is df


def test_table_without_key_can_be_labelled_explicitly(mini, codebook):
    df = mini.select("SEX")
    labelled_df = read_table_coding(codebook, df, "MINI").label(df, ["SEX"])
    assert_rows(labelled_df, zip(["Male", "Female", None, None, "Male"]))


def test_declared_measurements_preserve_schema_when_range_row_is_missing(
    spark, mini, codebook
):
    incomplete_codebook_df = create_codebook_df(spark, CODEBOOK_ENTRIES[1:])
    assert (
        dict(translate(mini, incomplete_codebook_df, "MINI").dtypes)["AGE"] == "string"
    )
    translated_df = translate(mini, incomplete_codebook_df, "MINI", {"MINI": ["AGE"]})
    assert_rows(translated_df, collect_rows(translate(mini, codebook, "MINI")))


def test_row_id_is_first_column_and_not_translated(mini, codebook):
    translated_df = translate(with_row_id(mini), codebook, "MINI")
    assert translated_df.dtypes[:2] == [("row_id", "bigint"), ("SEQN", "bigint")]


def test_handles_mixed_types_and_special_column_names(spark):
    schema = (
        "POOLID int, `a.b` float, `c``d` decimal(5, 2), cell smallint, text boolean"
    )
    df = spark.sql("SELECT 1, 0.1F, 2.50BD, 7S, true").toDF(
        "POOLID", "a.b", "c`d", "cell", "text"
    )
    entries = [
        ("T", "A.B", "0.1", "a"),
        ("T", "C`D", "2.5", "b"),
        ("T", "CELL", "7", "c"),
    ]
    typed_df = df.to(create_small_df(spark, [], schema).schema)
    assert_rows(
        translate(typed_df, create_codebook_df(spark, entries), "T"),
        [(1, "a", "b", "c", "true")],
    )


def test_translates_table_with_1000_columns(spark):
    columns = [f"Q{i}" for i in range(1000)]
    df = spark.range(3).selectExpr(
        "id AS SEQN", *(f"double(id) AS {name}" for name in columns)
    )
    codebook_df = create_codebook_df(
        spark, [("WIDE", name, "1", f"{name} yes") for name in columns]
    )
    expected = [
        (n, *(f"{name} yes" if n == 1 else str(n) for name in columns))
        for n in range(3)
    ]
    assert_rows(translate(df, codebook_df, "WIDE"), expected)


def test_table_is_scanned_once_without_shuffle(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "food_records", "codebook")
    plan = get_query_plan(translate(*tables, "FOOD_RECORDS"))
    assert plan.count("FileScan") == 1
    assert plan.count("BroadcastHashJoin") == 1
    assert "Exchange hashpartitioning" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["demographics", "food_records"])
def test_code_lookup_strategies_are_equivalent(spark, awkward_dir, monkeypatch, name):
    tables = read_tables(spark, awkward_dir, name, "codebook")
    expected = collect_rows(translate(*tables, name))
    monkeypatch.setattr(code_lists, "MAX_COMPILED_COLUMNS", 0)
    assert_rows(translate(*tables, name), expected)
    monkeypatch.setattr(code_lists, "MAX_INLINE_CODES", 1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    joined_df = translate(*tables, name)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_rows(joined_df, expected)


def test_long_format_labelling_matches_direct_translation(mini, codebook):
    source_df = checkpoint(with_row_id(mini))
    coded_columns = ["SEX", "ANS", "EXTRA"]
    long_df = to_long(source_df, ["row_id"], coded_columns).selectExpr(
        "*", "'MINI' AS table_name"
    )
    wide_df = to_wide(
        LongFormatLabeller(codebook, ["MINI"]).add_to(long_df), coded_columns
    )
    expected_df = translate(source_df, codebook, "MINI")
    assert_rows(
        restore_source_rows(wide_df, source_df).select(*expected_df.columns),
        collect_rows(expected_df),
    )


codes = st.none() | st.text("01.- aA", max_size=3)
entries = st.tuples(
    st.sampled_from(["T", "t ", "U", None]),
    st.sampled_from(["X", "x ", "N", "S"]),
    codes | st.sampled_from(["0", "1", "0.1"]),
    st.none() | st.text("0aAbé'\\", max_size=2),
)
cells = st.tuples(
    st.none() | st.integers(0, 2),
    st.sampled_from([None, 0.0, -0.0, 1.0, -1.0, 0.1, 10.0]),
    st.none() | st.integers(-1, 1),
    codes,
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(entries, min_size=30), st.lists(cells, min_size=30), st.integers(1, 4))
def test_random_codebooks_match_per_cell_reference_labels(
    spark, entries, rows, n_partitions
):
    codebook_df = create_codebook_df(spark, [("T", "UNUSED", "1", "Yes"), *entries])
    df = create_small_df(spark, rows, "SEQN bigint, X double, N int, S string")
    get_label = Codebook([row.asDict() for row in codebook_df.collect()]).label
    expected = [
        (key, *(get_label("T", *cell) for cell in zip("XNS", values)))
        for key, *values in rows
    ]
    assert_rows(translate(df.repartition(n_partitions), codebook_df, "T"), expected)


@pytest.mark.parametrize(
    "n_codes", [code_lists.MAX_INLINE_CODES, code_lists.MAX_INLINE_CODES + 1]
)
def test_input_columns_do_not_collide_with_internal_columns(spark, n_codes):
    internal_names = ["_KEY", "_ENTRY", "__ENTRY_KEY", "_DOUBLE_SLOTS", "_SALT"]
    df = create_small_df(
        spark,
        [(1, 2, *range(5))],
        ", ".join(f"{n} double" for n in ["SEQN", "Q", *internal_names]),
    )
    codebook_df = create_codebook_df(
        spark, [("T", "Q", str(n), f"Code {n}") for n in range(n_codes)]
    )
    assert_rows(translate(df, codebook_df, "T"), [(1.0, "Code 2", *"01234")])
