"""How names and descriptions are cleaned, matched and ranked."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_text(text: Column | str) -> Column:
    """The form in which names and codes match: upper case, without trailing spaces."""
    return F.upper(F.rtrim(text))


def normalize_text_sql(text: str) -> str:
    """`fold` as SQL."""
    return f"upper(rtrim({text}))"


def normalize_name(name: str) -> str:
    """`fold` for a table or column name that is at hand as a Python string."""
    return name.rstrip(" ").upper()


def remove_quotes(text: Column | str) -> Column:
    """The text with every double quote deleted."""
    return F.replace(text, F.lit('"'))


def clean_name(name: Column | str) -> Column:
    """The matching form of a name from documentation, where stray quotes are common."""
    return normalize_text(remove_quotes(name))


def remove_crlf_sql(text: str) -> str:
    """SQL that deletes each CRLF pair, in one pass. Text left empty becomes null."""
    return f"nullif(replace({text}, char(13) || char(10)), '')"


def greatest_text_sql(text: str) -> str:
    """SQL aggregate: the greatest non-null text, compared upper-cased and then as written."""
    return f"max(struct(upper({text}) AS folded, {text} AS text)).text"


def quote_identifier(name: str) -> str:
    """A column name quoted for SQL, since delivered names may hold dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal_sql(text: str) -> str:
    """A text as a SQL literal, safe also from the substitution of `${...}`."""
    return (
        "'"
        + re.sub(r"[\\'$\x00-\x1f]", lambda sign: f"\\u{ord(sign[0]):04x}", text)
        + "'"
    )


def unused_prefix(*tables: DataFrame) -> str:
    """A prefix for helper columns with which no column of the tables begins."""
    depths = (
        len(name) - len(name.lstrip("_")) for table in tables for name in table.columns
    )
    return "_" * (max(depths, default=0) + 1)


def array_sql(items: Iterable[str]) -> str:
    """SQL for an array of the given expressions."""
    return f"array({', '.join(items)})"


def text_columns(table: DataFrame) -> list[str]:
    """The names of a table's string columns, in order."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]


def strip_quotes(table: DataFrame) -> DataFrame:
    """Delete every double quote from every text column."""
    return table.withColumns(
        {name: remove_quotes(quote_identifier(name)) for name in text_columns(table)}
    )


def strip_line_breaks(table: DataFrame) -> DataFrame:
    """Delete each CRLF pair from every text column. A lone CR or LF stays."""
    return table.withColumns(
        {
            name: F.expr(remove_crlf_sql(quote_identifier(name)))
            for name in text_columns(table)
        }
    )
