"""Tables bucketed by join key for shuffle-free joins.

Each bucket is read by a single task, so hot keys must be kept out of the buckets. Rows with hot
or null keys are stored separately and handled by a salted join instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.functions.text import (
    quote_identifier,
    string_literal_sql,
    unused_prefix,
)
from answermill.operators.skew import LookupTable, salted_join
from answermill.runtime import run_concurrently
from answermill.sources.filesystem import qualify_path
from answermill.sources.versions import TableVersion
from answermill.sources.warehouse import Warehouse

# Duplicate keys fan out in joins: a three-table join yields up to this cubed per bucketed key.
MAX_ROWS_PER_KEY = 64

# Catalog database for bucketed tables. Their data files stay in their own warehouses.
DATABASE = "answermill_buckets"


@dataclass(frozen=True)
class BucketedTable:
    """Bucketed rows (`usual`), hot- or null-key rows (`crowded`) and hot keys (`crowded_keys`)."""

    key: str
    usual: DataFrame
    crowded: DataFrame
    crowded_keys: DataFrame

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> BucketedTable:
        """Apply a filter or projection to all rows. `func` must not modify the key column."""
        return replace(self, usual=func(self.usual), crowded=func(self.crowded))


def bucket_table(
    warehouse: Warehouse,
    layer: str,
    name: str,
    key: str,
    n_buckets: int,
    max_rows_per_key: int = MAX_ROWS_PER_KEY,
) -> None:
    """Rewrite a stored table as one sorted file per bucket, preserving its rows and names.

    Tables that will be joined must have the same `n_buckets` and key type.
    """
    df = warehouse.read(layer, name)
    row_count = F.count("*")
    key_col = quote_identifier(key)
    properties = warehouse.version(layer, name).notes
    count_col = f"{unused_prefix(df)}size"
    key_counts = (
        df.where(f"{key_col} IS NOT NULL")
        .groupBy(key_col)
        .agg(row_count.alias(count_col))
    )
    hot_keys = LookupTable(key_counts.where(F.col(count_col) > max_rows_per_key), [key])
    is_bucketed = F.expr(f"{count_col} IS NULL AND {key_col} IS NOT NULL")
    flagged_df = hot_keys.join_to(df)
    columns = list(map(quote_identifier, df.columns))
    bucketed_df, skewed_df = (
        flagged_df.where(cond).select(columns) for cond in (is_bucketed, ~is_bucketed)
    )

    staged_version = warehouse.next_version(layer, name, df.schema)
    folder = qualify_path(warehouse.spark, staged_version.folder)
    writer = (
        bucketed_df.repartition(n_buckets, key_col)
        .write.bucketBy(n_buckets, key)
        .sortBy(key)
    )
    run_concurrently(
        warehouse.spark,
        lambda: writer.saveAsTable(
            _catalog_table_name(warehouse, staged_version), path=f"{folder}/usual"
        ),
        lambda: skewed_df.write.parquet(f"{folder}/crowded"),
        lambda: hot_keys.rows.drop(count_col).write.parquet(f"{folder}/crowded_keys"),
    )
    # The rows are unchanged, so there is no need to invalidate the Translated copy.
    replace(staged_version, paths=[f"{folder}/usual", f"{folder}/crowded"]).commit(
        **properties | {"bucket_key": key, "n_buckets": n_buckets}
    )


def read_bucketed_table(warehouse: Warehouse, layer: str, name: str) -> BucketedTable:
    """Read a table written by `bucket_table`, registering it in the catalog if needed."""
    spark = warehouse.spark
    version = warehouse.version(layer, name)
    if version is None or "bucket_key" not in version.notes:
        raise LookupError(
            f"the {layer} layer of {warehouse.root} has no bucketed table {name!r}"
        )
    key, (bucketed_path, skewed_path) = version.notes["bucket_key"], version.paths
    table = _catalog_table_name(warehouse, version)
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {table} ({version.schema.toNullable().toDDL()}) USING parquet
        CLUSTERED BY ({quote_identifier(key)}) SORTED BY ({quote_identifier(key)})
        INTO {version.notes["n_buckets"]} BUCKETS LOCATION {string_literal_sql(bucketed_path)}"""
    )
    skewed_df = spark.read.schema(version.schema).parquet(skewed_path)
    hot_keys = spark.read.schema(
        skewed_df.select(quote_identifier(key)).schema
    ).parquet(f"{skewed_path}_keys")
    return BucketedTable(key, spark.table(table), skewed_df, hot_keys)


def join_bucketed_tables(tables: Sequence[BucketedTable]) -> DataFrame:
    """Inner-join tables on their bucket key, shuffling only keys that are hot in any table."""
    key = tables[0].key
    # A hot key is absent from the buckets of at least one table, so this join excludes it.
    bucketed_df = reduce(
        lambda left, right: left.join(right, key), (table.usual for table in tables)
    )
    hot_keys = LookupTable(
        reduce(DataFrame.union, (table.crowded_keys for table in tables)), [key]
    )
    if not hot_keys.n_bytes:
        return bucketed_df
    skewed_dfs = [
        table.crowded.union(hot_keys.matching(table.usual)) for table in tables
    ]
    return bucketed_df.unionByName(
        salted_join(skewed_dfs, [key], n_repeating=len(tables))
    )


def _catalog_table_name(warehouse: Warehouse, version: TableVersion) -> str:
    """Return a table name unique to this version, so catalog entries never go stale."""
    spark = warehouse.spark
    location = string_literal_sql(
        qualify_path(spark, f"{warehouse.root}/catalog/{DATABASE}")
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION {location}")
    digest = hashlib.sha256(qualify_path(spark, version.folder).encode()).hexdigest()
    return f"{DATABASE}.version_{digest[:24]}"
