"""Exact weighted quantiles for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answermill.sources.scratch import checkpoint


class Distribution:
    """A range-partitioned histogram with one row per group and `value`, and its `weight`.

    A cumulative sum of the partition weights identifies the partition containing a quantile, so
    only that partition is sorted. Group columns must not be null.
    """

    def __init__(self, histogram: DataFrame, group_columns: Sequence[str]):
        self._groups = list(group_columns)
        partitioned_df = histogram.repartitionByRange(*group_columns, "value")
        self.rows = checkpoint(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )

    def values_at(self, build_targets_sql: Callable[[str], str]) -> DataFrame:
        """Return the smallest `value` whose cumulative weight reaches each target, per group.

        `build_targets_sql` takes a SQL expression for a group's total weight and returns SQL for
        a map from `target` to the required cumulative weight.
        """
        group_columns = self._groups
        weighted_df = self.rows.where("weight > 0").select(
            *group_columns, "_slice", "value", "weight"
        )
        group_window = Window.partitionBy(*group_columns)
        target_partitions = (
            weighted_df.groupBy(*group_columns, "_slice")
            .agg(
                F.sum(F.sum("weight"))
                .over(group_window.orderBy("_slice"))
                .alias("through")
            )
            .withColumns(
                {
                    "before": F.lag("through", default=0).over(
                        group_window.orderBy("_slice")
                    ),
                    "whole": F.max("through").over(group_window),
                }
            )
            .selectExpr(
                "*", f"explode({build_targets_sql('whole')}) AS (target, needed)"
            )
            .where("before < needed AND needed <= through")
        )
        target_window = Window.partitionBy(*group_columns, "target").orderBy("value")
        reaches_target = F.col("before") + F.sum("weight").over(target_window) >= F.col(
            "needed"
        )
        # Floating-point sums depend on order and may fall just short of the target. If so, fall
        # back to the partition's maximum value.
        value = F.coalesce(
            F.min(F.when(F.col("reached"), F.col("value"))), F.max("value")
        )
        return (
            weighted_df.join(target_partitions, [*group_columns, "_slice"])
            .withColumn("reached", reaches_target)
            .groupBy(*group_columns, "target")
            .agg(value.alias("value"))
        )

    def percentiles(self, percents: Sequence[int]) -> DataFrame:
        """Return the `value` per group and `pct`, linearly interpolated between adjacent ranks.

        Weights must be counts. The 50th percentile is the median, which for an even count is the
        mean of the two middle values.
        """

        def build_adjacent_ranks_sql(count_sql: str) -> str:
            entries = []
            for pct in percents:
                lower_index, remainder = (
                    f"({count_sql} - 1) * {pct} {operator} 100"
                    for operator in ("DIV", "%")
                )
                entries.append(
                    f"({pct} AS pct, 100 - {remainder} AS share, 0 AS side), {lower_index} + 1"
                )
                entries.append(
                    f"({pct} AS pct, {remainder} AS share, 1 AS side), {lower_index} + 2"
                )
            return f"map({', '.join(entries)})"

        return (
            self.values_at(build_adjacent_ranks_sql)
            .groupBy(*self._groups, "target.pct")
            .agg(F.expr("sum(target.share / 100 * value) AS value"))
        )
