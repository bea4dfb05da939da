import math
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from answermill.llm import queries
from answermill.llm.prefix_sums import with_prefix_sums
from answermill.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    find_reassigned_rows,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import create_documents_with_bad_ids
from tests.support.compare import assert_rows, get_query_plan, settings


def test_slots_are_contiguous_and_rows_only_move_to_new_shard(spark, corpus_dir, texts):
    rows = sorted(queries.shard_documents(spark, corpus_dir).collect())
    shard_sizes = Counter()
    assert [row.doc_id for row in rows] == sorted(texts)
    for row in rows:
        text_bytes = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
            "key",
        )
        assert row.slot == shard_sizes[row.shard]
        assert 0 <= row.shard < 24 and row.grown_shard in (row.shard, 24)
        shard_sizes[row.shard] += 1


def test_shard_sizes_follow_weights_and_removing_a_shard_moves_only_its_rows(spark):
    key = F.col("id")
    weights = {0: 1.0, 5: 3.0, 9: 6.0}
    by_shard_pair = spark.range(50_000).groupBy(
        shard_for_key(key, weights), shard_for_key(key, {0: 1.0, 9: 6.0})
    )
    fractions = {
        (old, new): n / 50_000 for old, new, n in by_shard_pair.count().collect()
    }
    expected = {(0, 0): 0.1, (9, 9): 0.6, (5, 0): 0.3 / 7, (5, 9): 1.8 / 7}
    assert fractions == pytest.approx(expected, abs=0.01)


def test_increasing_shard_weight_reassigns_minimal_rows(spark):
    df = spark.range(50_000).withColumn("old_shard", F.lit("x"))
    reassigned_df = find_reassigned_rows(
        df, "id", uniform_shard_weights(4), uniform_shard_weights(4) | {3: 2.0}
    )
    counts = reassigned_df.groupBy("old_shard", "shard").count().collect()
    fractions = {(old, new): n / 50_000 for old, new, n in counts}
    assert fractions == pytest.approx(
        {(old, 3): 1 / 4 - 1 / 5 for old in range(3)}, abs=0.005
    )
    assert "Exchange" not in get_query_plan(reassigned_df)


def test_equal_keys_are_assigned_and_written_to_same_shard(spark, tmp_path):
    documents_df = create_documents_with_bad_ids(spark).withColumn("slot", F.lit("x"))
    output_dir = tmp_path / "shards"
    assigned_df = assign_shards(documents_df, "doc_id", uniform_shard_weights(4))
    assert assigned_df.select("doc_id", "shard").distinct().count() == 3
    assert assigned_df.select("shard", "slot").distinct().count() == 6
    write_shards(documents_df, "doc_id", uniform_shard_weights(4), str(output_dir))
    written_df = spark.read.parquet(str(output_dir)).select("doc_id", "shard")
    assert_rows(written_df, assigned_df.select("doc_id", "shard").collect())


def test_prefix_sums_split_skewed_group_across_partitions(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 9 = 0, id % 2, NULL) AS kind")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        prefix_sums_df = with_prefix_sums(df, ["kind"], ["id"], before=F.col("id"))
        rows = sorted(
            prefix_sums_df.withColumn("task", F.spark_partition_id()).collect()
        )
    running_totals = defaultdict(int)
    for row in rows:
        assert row.before == running_totals[row.kind]
        running_totals[row.kind] += row.id
    assert len({row.task for row in rows if row.kind is None}) >= 3


def test_shard_for_key_matches_weighted_rendezvous_hashing(spark):
    def rendezvous_score(key, shard):
        seed = xxhash.xxh64_intdigest(str(key).encode(), 42)
        bits = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12
        return math.log((bits + 0.5) / 2**52) / weights[shard]

    weights = {0: 1.0, 3: 2.5, 7: 0.5}
    expected = [
        (key, max(weights, key=lambda shard: rendezvous_score(key, shard)))
        for key in range(-50, 500)
    ]
    assert_rows(
        spark.range(-50, 500).select("id", shard_for_key(F.col("id"), weights)),
        expected,
    )
