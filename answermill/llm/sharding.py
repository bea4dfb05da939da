"""Sharding by weighted rendezvous hashing, in Spark SQL.

Each (key, shard) pair is hashed to a score, and the key is assigned to the highest-scoring shard.
Scores do not depend on the other shards, so adding or removing a shard only moves rows to or from
that shard. The weighting follows Schindelhauer and Schomaker (2005).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.functions.expressions import nested_literal
from answermill.llm.prefix_sums import with_prefix_sums


def uniform_shard_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for `n_shards` shards numbered from 0."""
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the key's shard id. Keys are hashed as strings, so type widening moves no rows."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "at least one shard is needed, and every weight must be positive"
        )
    shards = [{"id": shard, "weight": weight} for shard, weight in weights.items()]

    def score_shard(shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard["id"]), 12
        )
        return F.struct(
            F.ln((hash_bits + 0.5) / 2.0**52) / shard["weight"], shard["id"].alias("id")
        )

    scores = F.transform(
        nested_literal(shards, "array<struct<id: int, weight: double>>"), score_shard
    )
    return F.array_max(scores)["id"]


def assign_shards(df: DataFrame, key: str, weights: Mapping[int, float]) -> DataFrame:
    """Add each row's `shard` and `slot`, its consecutive 0-based index in the shard in key order.

    Rows with the same key, including null, share a shard and get adjacent slots. Existing `shard`
    and `slot` columns are replaced; all others pass through unchanged, including null, empty and
    very long texts. Empty input produces empty output. Slot numbering is distributed, so it does
    not force a whole shard into one task.
    """
    sharded_df = df.withColumn("shard", shard_for_key(F.col(key), weights))
    return with_prefix_sums(sharded_df, ["shard"], [key], slot=F.lit(1))


def find_reassigned_rows(
    df: DataFrame,
    key: str,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
) -> DataFrame:
    """Return the rows that move when shards or weights change, with `old_shard` and `shard` added.

    This is a filter and needs no shuffle. No row moves between two shards whose weights are
    unchanged. Rows with the same key, including null, move together. Existing `old_shard` and
    `shard` columns are replaced.
    """
    shard_columns = {
        "old_shard": shard_for_key(F.col(key), old_weights),
        "shard": shard_for_key(F.col(key), new_weights),
    }
    return df.withColumns(shard_columns).where("old_shard != shard")


def write_shards(
    df: DataFrame, key: str, weights: Mapping[int, float], output_dir: str
) -> None:
    """Write Parquet partitioned by `shard`, with each shard's files in ascending key ranges."""
    sharded_df = df.withColumn("shard", shard_for_key(F.col(key), weights))
    sorted_df = sharded_df.repartitionByRange("shard", key).sortWithinPartitions(
        "shard", key
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
