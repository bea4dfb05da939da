"""Prefix sums and ranks within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answermill.sources.scratch import ScratchFolder


def with_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **value_exprs: Column,
) -> DataFrame:
    """Add a column per keyword argument with its sum over the preceding rows of the same group.

    A value of 1 gives consecutive ranks starting at 0. Unlike a plain window, this does not force a
    whole group into one task: rows are range-partitioned, and only the partition totals are summed
    across the group. The partitions are materialized so that retried tasks see the same boundaries.
    Null forms its own group and sorts first; ties are ordered arbitrarily. An existing column with
    the same name is replaced.
    """
    spark = df.sparkSession
    keyed_df = df.select(
        F.struct("*").alias("_row"),
        _sort_key([F.lit(0), *group_by]).alias("_group"),
        _sort_key([*order_by, F.monotonically_increasing_id()]).alias("_place"),
        *(expr.alias(name) for name, expr in value_exprs.items()),
    )
    with ScratchFolder(spark, "unordered") as scratch:
        partitioned_df = scratch.store(keyed_df).repartitionByRange("_group", "_place")
        partitioned_df = partitioned_df.withColumn("_range", F.spark_partition_id())
        partitioned_df = ScratchFolder(spark, "ordered").store(partitioned_df)

    group_window = Window.partitionBy("_group").orderBy("_range")
    partition_window = Window.partitionBy("_group", "_range").orderBy("_place")
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*(F.sum(name).alias(name) for name in value_exprs))
        .withColumns(
            {name: _exclusive_prefix_sum(name, group_window) for name in value_exprs}
        )
        .select("_group", "_range", F.struct(*value_exprs).alias("_start"))
    )
    passthrough_columns = [
        name for name in df.columns if name.lower() not in value_exprs
    ]
    return partitioned_df.join(offsets_df, ["_group", "_range"]).select(
        *(F.col("_row")[name].alias(name) for name in passthrough_columns),
        *(
            (
                F.col("_start")[name] + _exclusive_prefix_sum(name, partition_window)
            ).alias(name)
            for name in value_exprs
        ),
    )


def _sort_key(columns: Sequence[Column | str]) -> Column:
    fields = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    return F.struct(
        *(field.alias(f"field{index}") for index, field in enumerate(fields))
    )


def _exclusive_prefix_sum(column_name: str, window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column_name).over(preceding_rows), F.lit(0))
