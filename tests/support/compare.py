"""Helpers for comparing query results as multisets of rows, ignoring order."""

from __future__ import annotations

import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb

from answermill.sources.tables import SCHEMAS


def collect_rows(df) -> list[tuple]:
    return _to_tuples(df.toArrow())


def assert_rows(df, expected, tolerance: float = 1e-9) -> None:
    """Assert that df has exactly the expected rows in any order, with doubles within tolerance."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(tuple, expected))
    surplus, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(surplus) == len(missing), f"surplus {surplus[:5]}, missing {missing[:5]}"
    for left, right in zip(surplus, missing):
        assert len(left) == len(right), f"{left} is not {right}"
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        ), f"{left} is not {right}"


def run_sql(data_dir: str, sql: str):
    """Run a DuckDB query against the input tables in data_dir and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert df.dtypes == df.sparkSession.createDataFrame(expected.slice(0, 0)).dtypes
    assert_rows(df, _to_tuples(expected))


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configs, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3)
    return left == right
