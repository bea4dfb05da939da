"""Conversions between numeric answer codes and their string form (code text).

Data files store codes as doubles and codebooks store them as strings, so they only match if 1.0
is formatted as `1`. A plain cast gives `1.0` and `1.0E-4`, and would silently match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FractionalType, StructField

from answermill.conventions import MAX_LABEL_LENGTH
from answermill.functions.expressions import let_sql
from answermill.functions.text import quote_identifier

# A cast is enough for integers below 1e15, magnitudes in [1e-3, 1e7), NaN and the infinities.
_CODE_TEXT_TEMPLATE = """
CASE
  WHEN {x} = rint({x}) AND abs({x}) < 1e15 THEN string(bigint({x}))
  WHEN abs({x}) >= 1e-3 AND abs({x}) < 1e7 OR isnan({x} * 0) THEN string({x})
  WHEN {x} IS NOT NULL THEN {others}
END"""

# Other values use scientific notation with the fewest digits that round-trip to the same double.
_SCIENTIFIC_NOTATION_TEMPLATE = """format_string(
  CASE {x}
    WHEN double(format_string('%.14e', {x})) THEN '%.14e'
    WHEN double(format_string('%.15e', {x})) THEN '%.15e'
    ELSE '%.16e'
  END, {x})"""

# Scientific notation is then expanded by shifting the decimal point by the exponent.
_PLAIN_DECIMAL_TEMPLATE = """if(startswith({s}, '-'), '-', '')
  || trim(TRAILING '.' FROM trim(TRAILING '0' FROM overlay(
    repeat('0', -{exponent}) || {digits} || repeat('0', {exponent})
    PLACING '.' FROM greatest({exponent}, 0) + 2 FOR 0)))"""

_LABEL_TEMPLATE = """coalesce({entry}.label, CASE
  WHEN {entry}.rival IS NULL THEN {text}
  ELSE greatest(array(upper({text}), {text}), array(upper({entry}.rival), {entry}.rival))[1]
END)"""


def code_text_sql(number: str) -> str:
    """Return SQL for a double's shortest round-trip plain decimal: `1`, `2.5`, `0.0001`."""
    fallback_sql = let_sql(
        "printed",
        _SCIENTIFIC_NOTATION_TEMPLATE.format(x=number),
        _plain_decimal_sql("printed"),
    )
    return _CODE_TEXT_TEMPLATE.format(x=number, others=fallback_sql)


def code_text(column: str) -> Column:
    """Format the named double column as code text."""
    return F.expr(code_text_sql(quote_identifier(column)))


def convert_to_code_text(df: DataFrame, column: str) -> DataFrame:
    """Replace a double column with its code text.

    Unlike `code_text`, these two projections need no lambda, so they support whole-stage codegen.
    """
    quoted_name = quote_identifier(column)
    formatted_df = df.withColumn(column, F.expr(format_double_sql(quoted_name)))
    return formatted_df.withColumn(column, F.expr(expand_exponent_sql(quoted_name)))


def format_double_sql(number: str) -> str:
    """Return SQL for a double's code text, with very large or small values in scientific notation."""
    return _CODE_TEXT_TEMPLATE.format(
        x=number, others=_SCIENTIFIC_NOTATION_TEMPLATE.format(x=number)
    )


def expand_exponent_sql(formatted: str) -> str:
    """Return SQL that converts the result of `format_double_sql` to code text."""
    return (
        f"if(contains({formatted}, 'e'), {_plain_decimal_sql(formatted)}, {formatted})"
    )


def code_number_sql(code: str) -> str:
    """Return SQL that parses code text as a double. Non-canonical codes (`08`, `.`) give null."""
    round_trip_sql = f"if({code_text_sql('parsed')} = {code}, parsed, NULL)"
    return let_sql("parsed", f"try_cast({code} AS double)", round_trip_sql)


def label_sql(text: str, entry: str) -> str:
    """Return SQL for a cell's label, given its code text and (label, rival) codebook entry."""
    return _LABEL_TEMPLATE.format(text=truncate_label_sql(text), entry=entry)


def truncate_label_sql(text: str) -> str:
    """Return SQL that truncates a string to `MAX_LABEL_LENGTH`."""
    return f"left({text}, {MAX_LABEL_LENGTH})"


def is_handled_as_double(field: StructField) -> bool:
    """Return whether a column is handled as doubles. Integers use strings, which is lossless."""
    return isinstance(field.dataType, FractionalType)


def cell_sql(field: StructField) -> str:
    """Return SQL that casts a column to double if `is_handled_as_double`, otherwise to string."""
    quoted_name = quote_identifier(field.name)
    if isinstance(field.dataType, DoubleType):
        return quoted_name
    return (
        f"double(string({quoted_name}))"
        if is_handled_as_double(field)
        else f"string({quoted_name})"
    )


def cell_text_sql(field: StructField) -> str:
    """Return SQL that formats a column of any type as code text."""
    return (
        code_text_sql(cell_sql(field))
        if is_handled_as_double(field)
        else cell_sql(field)
    )


def _plain_decimal_sql(scientific: str) -> str:
    return _PLAIN_DECIMAL_TEMPLATE.format(
        s=scientific,
        digits=f"translate(substring_index({scientific}, 'e', 1), '-.', '')",
        exponent=f"int(substring_index({scientific}, 'e', -1))",
    )
