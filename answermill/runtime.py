"""Job execution utilities: bounded collects, concurrent actions and size-based partitioning."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from answermill.functions.expressions import total

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

MAX_SCHEMA_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 8

# Target input size per task, measured in stored bytes.
TARGET_BYTES_PER_TASK = 64 * 2**20

T = TypeVar("T")
R = TypeVar("R")


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_SCHEMA_ROWS
) -> list[Row]:
    """Collect planning metadata, such as table or column names. Not intended for table data.

    Raises ValueError above `limit` rows rather than exhausting driver memory or truncating.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a schema or model coefficients."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(schema: str) -> DataFrame:
    """Create an empty DataFrame in the active session, for operators with no input tables."""
    return create_small_df(SparkSession.active(), [], schema)


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> dict[T, R]:
    """Run a Spark action per item in a thread pool, so small tables still utilize the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def repartition_by_bytes(
    manifest: DataFrame, size_col: Column | str, *order_by: str
) -> DataFrame:
    """Range-partition and sort a manifest, with a partition count based on the bytes it references.

    The manifest itself is tiny, so Spark would not otherwise parallelize it.
    """
    n_bytes = manifest.agg(total(size_col)).first()[0]
    n_cores = manifest.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_bytes / TARGET_BYTES_PER_TASK), min(n_cores, n_bytes >> 20), 1
    )
    return manifest.repartitionByRange(n_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
