"""Count the rows and nulls of stored tables from Parquet footers, without scanning the data.

Spark's DataSource V2 Parquet reader pushes these aggregates down to row group statistics. It
resolves columns by position, so it is used only on folders that the warehouse produced in a single
write, whose files share the same flat schema. Other tables fall back to a full scan, as do tables
whose files lack statistics.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType

from answermill.conventions import ROW_ID
from answermill.functions.text import array_sql, quote_identifier
from answermill.operators.profile import count_nulls
from answermill.runtime import map_concurrently, create_small_df
from answermill.session import create_isolated_session
from answermill.sources.filesystem import qualify_path
from answermill.sources.versions import TableVersion

AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

_COUNT_SCHEMA = "table_name string, variable_name string, n_rows bigint, n_null bigint"


def count_stored_nulls(
    spark: SparkSession, tables: Mapping[str, TableVersion]
) -> DataFrame:
    """Return the same result as `profile.count_nulls`, using footer statistics where possible."""
    pushdown_session = create_isolated_session(spark, AGGREGATE_PUSHDOWN_CONF)

    def collect_footer_counts(name: str) -> list[int] | None:
        if not _supports_footer_counts(tables[name]):
            return None
        try:
            counts_per_path = read_footer_counts(
                pushdown_session, tables[name]
            ).collect()
        except (PySparkException, Py4JJavaError) as error:
            if "aggregatePushdown" not in str(error):
                raise
            return None
        # A pushed-down count returns null for files with no row groups.
        return [
            sum(filter(None, column))
            for column in zip(*(counts for (counts,) in counts_per_path))
        ]

    footer_counts = map_concurrently(spark, collect_footer_counts, tables)
    rows = [
        (name, column.upper(), counts[0], counts[0] - n_non_null)
        for name, counts in footer_counts.items()
        if counts
        for column, n_non_null in zip(tables[name].schema.names, counts[1:])
        if column != ROW_ID
    ]
    scanned_counts_df = count_nulls(
        {name: tables[name].read() for name in footer_counts if not footer_counts[name]}
    )
    return create_small_df(spark, rows, _COUNT_SCHEMA).union(scanned_counts_df)


def read_footer_counts(spark: SparkSession, version: TableVersion) -> DataFrame:
    """Return one array per path of a version: the row count, then each column's non-null count."""

    def read_path_counts(path: str) -> DataFrame:
        reader = (
            spark.read if len(version.paths) > 1 else spark.read.schema(version.schema)
        )
        df = reader.parquet(path)
        column_names = version.schema.names
        count_exprs = (
            f"count({quote_identifier(name)})" if name in df.columns else "0"
            for name in column_names
        )
        return df.selectExpr(array_sql(["count(*)", *count_exprs]))

    return reduce(DataFrame.union, map(read_path_counts, version.paths))


def _supports_footer_counts(version: TableVersion) -> bool:
    version_prefix = qualify_path(version.spark, version.folder).rpartition("=")[0]
    return (
        bool(version.paths)
        and not version.removed
        and all(
            qualify_path(version.spark, path).startswith(version_prefix)
            for path in version.paths
        )
        and all(isinstance(field.dataType, AtomicType) for field in version.schema)
    )
