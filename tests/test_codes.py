"""Tests for converting between numeric values and codebook code strings."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from answermill.functions.codes import convert_to_code_text, code_number_sql, code_text
from answermill.runtime import create_small_df
from tests.support import plain
from tests.support.compare import assert_rows


def assert_code_formatting(spark, numbers):
    df = create_small_df(spark, zip(numbers), "x double")
    formatted_df = convert_to_code_text(df.withColumn("text", code_text("x")), "x")
    assert_rows(formatted_df, [(plain.format_code(number),) * 2 for number in numbers])


def test_formats_all_magnitudes_as_shortest_plain_decimal(spark):
    rng = random.Random(0)
    low_precision = [
        float(f"{digits}e{exponent}")
        for digits in (1, -2, 25, 473)
        for exponent in range(-30, 30)
    ]
    high_precision = [
        rng.uniform(-1, 1) * 10.0 ** rng.randrange(-20, 16) for _ in range(2000)
    ]
    assert_code_formatting(
        spark,
        [None, 0.0, -0.0, 2.0**-24, 2.0**55, 1e300, *low_precision, *high_precision],
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=200, max_size=200
    )
)
def test_formatted_numbers_round_trip_exactly(spark, numbers):
    df = create_small_df(spark, zip(numbers), "x double").withColumn(
        "text", code_text("x")
    )
    for number, text in df.collect():
        assert float(text) == number
        assert set(text) <= set("-.0123456789")


def test_only_canonical_codes_parse_as_numbers(spark):
    canonical_codes = {"1": 1.0, "-2.5": -2.5, "0": 0.0, "0.0001": 0.0001}
    noncanonical_codes = ["08", "88.0", ".", "-0", "1E3", " 1", "1D", ".5", "", None]
    codes_df = create_small_df(
        spark, zip([*canonical_codes, *noncanonical_codes]), "code string"
    )
    expected = [
        *canonical_codes.items(),
        *((code, None) for code in noncanonical_codes),
    ]
    assert_rows(codes_df.selectExpr("code", code_number_sql("code")), expected)
