"""General helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, sent to Spark as a single JSON string regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def string_array_literal(items: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return nested_literal(list(items), "array<string>")


def lookup_by_key_pair(
    mapping: Mapping[tuple[str, str], object],
    data_type: str,
    outer_col: str,
    inner_col: str,
) -> Column:
    """Look up two string columns as a composite key in `mapping`. Missing keys give null."""
    nested: dict[str, dict] = {}
    for (outer_key, inner_key), value in mapping.items():
        nested.setdefault(outer_key, {})[inner_key] = value
    return nested_literal(nested, f"map<string, map<string, {data_type}>>")[
        F.col(outer_col)
    ][F.col(inner_col)]


def let_sql(name: str, value: str, body: str) -> str:
    """Return SQL that binds `value` to `name` in `body`, evaluating it only once per row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def total(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(count_col), F.lit(0))
