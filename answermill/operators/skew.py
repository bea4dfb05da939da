"""Skew-resistant joins and aggregations for keys that hold a large share of the rows.

Keys are counted exactly, so detection also catches keys that are hot only because their duplicates
in several tables multiply in the join. There is no limit to the number of hot keys.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.functions.text import array_sql, quote_identifier, unused_prefix
from answermill.runtime import SHUFFLE_PARTITIONS, map_concurrently
from answermill.sources.scratch import checkpoint, observe_metrics

# A hot key is split into salt buckets (slices) of about this many output rows.
MIN_SLICE_ROWS = 20_000

# Buckets are hash-partitioned. This many per task balances the load; more only adds replication.
SLICES_PER_TASK = 32

MAX_BROADCAST_BYTES = 32 * 2**20

# Logical plan operators that cost more to recompute than to materialise.
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^\W*(Join|Aggregate|Deduplicate|Window|\w*MapIn|FlatMap)", re.MULTILINE
)


class LookupTable:
    """A checkpointed lookup table that is broadcast only if its measured size is small enough."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        table, metrics = observe_metrics(
            table, n_bytes=F.expr("sum(octet_length(to_json(struct(*))))")
        )
        checkpointed = checkpoint(table)
        self._keys = list(keys)
        self.n_bytes = metrics.get["n_bytes"] or 0
        self._is_small = self.n_bytes <= MAX_BROADCAST_BYTES
        self.rows = (
            F.broadcast(checkpointed) if self._is_small else checkpointed.hint("merge")
        )

    def join_to(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup table to `df`. Its columns are null for unmatched rows."""
        if self._is_small:
            return df.join(self.rows, self._keys, "left")
        return salted_join([df, self.rows], self._keys, "left")

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join `df` to the lookup table. No shuffle is needed if the table is broadcast."""
        return df.join(self.rows, self._keys, "semi").select(
            *map(quote_identifier, df.columns)
        )


class HotKeys:
    """The keys with too many rows for one task, in a single table or in a join of several.

    Each hot key gets a grid of salt buckets with one dimension per table, sized according to that
    table's share of the key's duplicates.
    """

    def __init__(self, tables: Sequence[DataFrame], keys: Sequence[str], prefix: str):
        self._fingerprint = f"{prefix}fingerprint"
        self.slices = f"{prefix}slices"
        # Cast keys to string so that an int and an equal bigint have the same hash.
        self._hash = F.xxhash64(
            *(F.col(quote_identifier(key)).cast("string") for key in keys)
        )
        key_hashes = (
            table.select(self._hash, F.lit(side)) for side, table in enumerate(tables)
        )
        counts = [f"double(count_if(side = {side}))" for side in range(len(tables))]
        n_tasks = int(tables[0].sparkSession.conf.get(SHUFFLE_PARTITIONS))
        n_buckets_sql = f"least(n_rows / {MIN_SLICE_ROWS}, {SLICES_PER_TASK * n_tasks})"
        grid_shape_sql = f"transform(counts, n -> int(ceil(power({n_buckets_sql}, ln(n) / ln(n_rows)))))"
        hot_keys_df = (
            reduce(DataFrame.union, key_hashes)
            .toDF(self._fingerprint, "side")
            .groupBy(self._fingerprint)
            .agg(
                F.expr(f"{array_sql(counts)} AS counts"),
                F.expr(f"{' * '.join(counts)} AS n_rows"),
            )
            .where(F.col("n_rows") > MIN_SLICE_ROWS)
            .selectExpr(self._fingerprint, f"{grid_shape_sql} AS {self.slices}")
        )
        self._lookup = LookupTable(hot_keys_df, [self._fingerprint])

    def __bool__(self) -> bool:
        return self._lookup.n_bytes > 0

    def mark(self, table: DataFrame) -> DataFrame:
        """Add the column `self.slices`: bucket counts per table, or null if the key is not hot."""
        hashed = table.withColumn(self._fingerprint, self._hash)
        return hashed.join(self._lookup.rows, self._fingerprint, "left").drop(
            self._fingerprint
        )


def salted_join(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "inner",
    *,
    n_repeating: int = 1,
) -> DataFrame:
    """Equi-join tables on shared key columns, salting the hot keys.

    The first `n_repeating` tables may be skewed. Each of those distributes a hot key's rows over
    its own dimension of the salt grid, and every row is replicated along the other dimensions.
    Their keys are counted first; see `_materialise_expensive_tables`.
    """
    if how != "inner" and (how != "left" or n_repeating > 1):
        raise ValueError(
            "only inner joins, and left joins from one repeating table, can be salted"
        )
    if how == "inner":
        tables = [_drop_null_keys(table, keys) for table in tables]
    prefix = unused_prefix(*tables)
    salt_column = f"{prefix}salt"
    if not tables[0].isStreaming:
        tables = [
            *_materialise_expensive_tables(tables[:n_repeating]),
            *tables[n_repeating:],
        ]
    if not tables[0].isStreaming and (
        hot_keys := HotKeys(tables[:n_repeating], keys, prefix)
    ):
        tables = [
            _add_salt(table, side, hot_keys, n_repeating, salt_column)
            for side, table in enumerate(tables)
        ]
        keys = [*keys, salt_column]
        if n_repeating > 1:
            # Small inputs can fan out heavily, so their size must not decide the partition count.
            n_tasks = int(tables[0].sparkSession.conf.get(SHUFFLE_PARTITIONS))
            tables = [
                table.repartition(n_tasks, *map(quote_identifier, keys))
                for table in tables
            ]
    return reduce(lambda left, right: left.join(right, list(keys), how), tables).drop(
        salt_column
    )


def aggregate_by_key(
    df: DataFrame, key: str, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a chain of aggregations that all group by `key`, among other columns, with one shuffle.

    Hot keys are excluded from that shuffle, which would send each of them to a single task. They
    are aggregated separately, so that every step does a partial aggregation before it shuffles.
    """
    (df,) = _materialise_expensive_tables([df])
    hot_keys = HotKeys([df], [key], unused_prefix(df))
    if not hot_keys:
        return aggregate_fn(df.repartition(key))
    regular_df, hot_df = (
        hot_keys.mark(df).where(f"{hot_keys.slices} {null_check}").drop(hot_keys.slices)
        for null_check in ("IS NULL", "IS NOT NULL")
    )
    return aggregate_fn(regular_df.repartition(key)).union(aggregate_fn(hot_df))


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(...)` for a result that will be joined to skewed data on those keys.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle.
    Wrapping the keys in a conditional hides the output partitioning, which forces that shuffle.
    """
    count_column = f"{unused_prefix(df)}size"
    aggregated = df.groupBy(*keys).agg(F.count("*").alias(count_column), *aggregates)
    wrapped_keys = {
        key: F.expr(f"if({count_column} > 0, {quote_identifier(key)}, NULL)")
        for key in keys
    }
    return aggregated.withColumns(wrapped_keys).drop(count_column)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending a group to one task.

    Rows with a null key are dropped.
    """
    return df.join(aggregate_for_skew_join(df, keys, *aggregates), list(keys))


def _materialise_expensive_tables(tables: Sequence[DataFrame]) -> list[DataFrame]:
    """Checkpoint tables that need a shuffle or Python, so counting keys does not recompute them.

    For a plain scan, counting rereads only the key columns, which is cheaper than a checkpoint.
    """
    plans = (table._jdf.queryExecution().analyzed().treeString() for table in tables)
    expensive_sides = [
        side
        for side, plan in enumerate(plans)
        if _EXPENSIVE_OPERATOR_PATTERN.search(plan)
    ]
    checkpointed = map_concurrently(
        tables[0].sparkSession, lambda side: checkpoint(tables[side]), expensive_sides
    )
    return [checkpointed.get(side, table) for side, table in enumerate(tables)]


def _drop_null_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return table.where(
        " AND ".join(f"{quote_identifier(key)} IS NOT NULL" for key in keys)
    )


def _add_salt(
    table: DataFrame, side: int, hot_keys: HotKeys, n_sides: int, salt_column: str
) -> DataFrame:
    """Salt each row in this table's dimension of the grid and replicate it along the others."""
    dim_sizes = [f"coalesce({hot_keys.slices}[{index}], 1)" for index in range(n_sides)]
    n_buckets = dim_sizes[side] if side < n_sides else "1"
    stride, outer_size = (
        " * ".join(["1", *dims]) for dims in (dim_sizes[:side], dim_sizes[side + 1 :])
    )
    marked = hot_keys.mark(table).withColumn(salt_column, F.lit(0))
    if side < n_sides:
        # Assign a hot key's rows to buckets round-robin. Sorting keeps task retries deterministic.
        sort_columns = [
            quote_identifier(name)
            for name, dtype in table.dtypes
            if "map<" not in dtype
        ]
        counter_sql = "monotonically_increasing_id() + spark_partition_id()"
        salted = marked.where(f"{n_buckets} > 1").sortWithinPartitions(
            F.xxhash64(*sort_columns), *sort_columns
        )
        salted = salted.withColumn(
            salt_column, F.expr(f"int(({counter_sql}) % {2**33} % {n_buckets})")
        )
        marked = marked.where(f"{n_buckets} = 1").union(salted)
    salt_sql = f"int(n % ({stride}) + ({stride}) * ({salt_column} + {n_buckets} * (n div ({stride}))))"
    explode_sql = (
        f"explode(transform(sequence(0, {stride} * {outer_size} - 1), n -> {salt_sql}))"
    )
    return marked.withColumn(salt_column, F.expr(explode_sql)).drop(hot_keys.slices)
