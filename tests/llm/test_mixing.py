import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from answermill.llm import corpus, queries
from answermill.llm.corpus import replicate_rows, row_key
from answermill.llm.mixing import mix_sources, weights_by_name, plan_mix
from answermill.runtime import create_small_df
from answermill.sources.scratch import ScratchFolder
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    read_rows,
    create_documents_with_bad_ids,
    split_words,
)
from tests.support.compare import assert_rows, get_query_plan, collect_rows, settings


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: 1 + rank % 3 for rank, name in enumerate(names)}, {}
    while weights:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if scale * weight > 3 * sizes[name]
        ]
        if not over_cap:
            return capped | {name: scale * weight for name, weight in weights.items()}
        capped |= {name: 3 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }
    return capped


def test_sampled_source_sizes_approximate_targets(spark, corpus_dir):
    documents = {row["doc_id"]: row for row in read_rows(corpus_dir)}
    sizes = Counter()
    for document in documents.values():
        sizes[document["source"]] += len(split_words(document["text"]))
    rows = queries.mix_documents(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows if documents[row.doc_id]["source"] == source]
        rate = target and target / sizes[source]
        for row in source_rows:
            assert row.size == len(split_words(documents[row.doc_id]["text"]))
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target, 1e-12),
            )
            assert row.taken in (
                row.size * math.floor(rate),
                row.size * math.ceil(rate),
            )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mix_upsamples_rows_and_is_independent_of_partitioning(spark):
    rows = [(n, "w " * (1 + n % 9), "en", "large", 0) for n in range(900)]
    rows += [(None, "a b", "en", "small", 0)] * 2 + [(5, "c", "en", None, 0)]
    documents = create_small_df(spark, rows, DOCUMENTS_SCHEMA)
    weights = weights_by_name({"large": 1, "small": 1})
    mixes = [
        Counter(collect_rows(mix_sources(df, weights, share=0.5)))
        for df in (documents, documents.repartition(5))
    ]
    assert mixes[0] == mixes[1]
    assert (mixes[0][rows[-2]], mixes[0][rows[-1]]) == (6, 0)
    assert sum(len(row[1].split()) for row in mixes[0].elements()) == pytest.approx(
        4505 / 2, abs=9
    )


def test_replicate_rows_shuffles_texts_once(spark):
    scratch = ScratchFolder(spark, "test")
    key = row_key("text")
    documents = scratch.store(create_documents_with_bad_ids(spark))
    copy_counts = scratch.store(
        documents.select(key).selectExpr("row_key", "2 AS copies")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        replicated = replicate_rows(documents, key, copy_counts)
        assert get_query_plan(replicated).count("Exchange") == 2
        assert Counter(collect_rows(replicated)) == Counter(collect_rows(documents) * 2)


def test_replicate_rows_spreads_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(corpus, "SLICE_COPIES", 70)
    ids = spark.range(9000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    documents = ids.selectExpr(
        "*", "concat_ws(' ', 'text', doc_id) text", "1 start", "1 copies"
    )
    copy_counts = documents.select(key := row_key("text")).selectExpr(
        "row_key", "2 AS copies"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        replicated = replicate_rows(documents, key, copy_counts)
        rows = collect_rows(replicated.withColumn("task", F.spark_partition_id()))
    assert Counter(row[:-1] for row in rows) == Counter(collect_rows(documents) * 2)
    assert max(Counter(row[-1] for row in rows).values()) < 0.2 * len(rows)


def test_copy_counts_follow_systematic_sampling(spark):
    # Both sources have 820 words, so weights of 1 and 3 give these expected copies per document.
    rates, expected = {"a": 0.5, "b": 1.5}, []
    rows = [(n, "word " * n, "en", source, 0) for source in rates for n in range(1, 41)]
    for source, rate in rates.items():
        digest = xxhash.xxh64_digest(
            bytes(4), xxhash.xxh64_intdigest(source.encode(), 42)
        )
        offset = int.from_bytes(digest, "big", signed=True) % 10**9 / 10**9
        cumulative_copies = [math.floor(offset + n * rate) for n in range(41)]
        expected += [
            (source, n, cumulative_copies[n] - cumulative_copies[n - 1])
            for n in range(1, 41)
        ]
    plan = plan_mix(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA),
        weights_by_name({"a": 1, "b": 3}),
    )
    assert_rows(plan.select("source", "doc_id", "copies"), expected)
