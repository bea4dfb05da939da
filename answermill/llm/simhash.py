"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if some variant is within r/2 bits of
both. Each distinct fingerprint is therefore exploded into its Hamming ball of radius r/2, and the
rows are shuffled by variant. Bucket size is bounded by the ball size, so there are no hot keys.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answermill.functions.expressions import nested_literal, let_sql
from answermill.llm.arrays import blocks
from answermill.llm.corpus import TEXT_SQL, replicate_rows, row_key, words_sql
from answermill.operators.graph import connected_components
from answermill.operators.skew import salted_join, with_group_aggregates
from answermill.runtime import SHUFFLE_PARTITIONS
from answermill.sources.scratch import ScratchFolder

N_BITS = 64
BLOCK_SHINGLES = 2**18


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (row_key, fingerprint) with the SimHash of each document.

    A fingerprint bit is set if it is set in more than half of the XXH64 shingle hashes. Only A-Z
    are lowercased. A text with fewer than `shingle_words` words forms a single shingle. Null texts
    and texts without words get fingerprint 0.
    """
    words = words_sql(
        f"translate({TEXT_SQL}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    shingle = ", ".join(f"get(words, i + {offset})" for offset in range(shingle_words))
    start_words = f"slice(words, 1, greatest(size(words) - {shingle_words - 1}, 1))"
    hashes = (
        f"transform({start_words}, (word, i) -> xxhash64(concat_ws(' ', {shingle})))"
    )
    hashes = F.expr(let_sql("words", words, hashes)).alias("hashes")
    hashed_df = documents.select("doc_id", "text").select(row_key("text"), hashes)
    schema = hashed_df.selectExpr("row_key", "0L AS fingerprint").schema.simpleString()
    return hashed_df.mapInArrow(_compute_simhashes, schema)


def find_hamming_edges(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return (fingerprint, other) edges connecting distinct fingerprints within `max_distance`.

    Each bucket member is paired with a single hub to avoid generating all pairs. The hub is within
    `max_distance // 2` bits of the variant, so it is within `max_distance` of every member.
    """
    bit_flips = (
        combinations(range(N_BITS), n) for n in range((max_distance + 1) // 2 + 1)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for combos in bit_flips for bits in combos],
        np.uint64,
    )
    mask_array = nested_literal(masks.view(np.int64).tolist(), "array<bigint>")
    member = F.expr("variant ^ mask")
    hub = F.min(F.when(F.bit_count("mask") <= max_distance // 2, member))
    return (
        distinct_df.select("fingerprint", F.explode(mask_array).alias("mask"))
        .selectExpr("fingerprint ^ mask AS variant", "mask")
        .select(
            member.alias("fingerprint"),
            hub.over(Window.partitionBy("variant")).alias("other"),
        )
        .where(f"bit_count(fingerprint ^ other) BETWEEN 1 AND {max_distance}")
        .distinct()
    )


def find_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, representative) for each input row.

    Fingerprints within Hamming distance `max_distance` are grouped into connected components.
    `component_id` is the component's minimum doc_id, and `representative` is that row's key.
    Fingerprints are deduplicated before the search.

    Null and empty texts are matched like any other. Rows with null or duplicate IDs keep their own
    fingerprints, and a component with only null IDs has a null component_id. Long texts are not
    truncated and are hashed in linear time. Other columns are ignored. Empty input produces empty
    output.
    """
    spark = documents.sparkSession
    result_folder = ScratchFolder(spark, "fingerprints")
    fingerprints_df = result_folder.store(fingerprints(documents, shingle_words))
    sort_key = F.struct(F.isnull("row_key.doc_id").alias("lacks_id"), "row_key")
    with ScratchFolder(spark, "links") as scratch:
        distinct_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first")
        )
        distinct_df = scratch.store(distinct_df)
        # Repartition first, since each fingerprint explodes into many Hamming ball variants.
        n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
        partitioned_df = distinct_df.select("fingerprint").repartition(
            n_partitions, "fingerprint"
        )
        edges_df = scratch.store(
            find_hamming_edges(partitioned_df, max_distance).toDF("term", "other")
        )
        components_df = connected_components(edges_df).selectExpr(
            "term AS fingerprint", "group_term"
        )
        grouped_df = distinct_df.join(components_df, "fingerprint", "left")
        grouped_df = grouped_df.withColumn(
            "group", F.coalesce("group_term", "fingerprint")
        )
        canonical_df = with_group_aggregates(
            grouped_df, ["group"], F.min("first").alias("leader")
        )
        canonical_df = result_folder.store(
            canonical_df.selectExpr("fingerprint", "leader.row_key representative")
        )
    return salted_join([fingerprints_df, canonical_df], ["fingerprint"]).selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "representative.doc_id AS component_id",
        "representative",
    )


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep one full row per `find_near_duplicates` component, choosing the minimum doc_id."""
    components_df = find_near_duplicates(documents, **kwargs)
    canonical_df = components_df.where("doc_id <=> component_id").selectExpr(
        "representative AS row_key"
    )
    return replicate_rows(
        documents,
        row_key("text"),
        canonical_df.distinct().withColumn("copies", F.lit(1)),
    )


def _compute_simhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each text's SimHash, deriving bit counts from a histogram of each hash byte."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
    )

    def count_shingles(batch: pa.RecordBatch) -> np.ndarray:
        return batch["hashes"].value_lengths().to_numpy()

    for block in blocks(
        batches, lambda batch: count_shingles(batch) + 256, BLOCK_SHINGLES
    ):
        shingle_counts = count_shingles(block)
        bin_offsets = np.repeat(np.arange(len(block)) * 256, shingle_counts)
        hash_bytes = (
            block["hashes"]
            .flatten()
            .to_numpy()
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        histograms = (
            np.bincount(bin_offsets + column, minlength=256 * len(block))
            for column in hash_bytes.T
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
        )
        majority_bits = np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
        )
        columns = [block["row_key"], majority_bits.view("<i8").ravel()]
        yield pa.record_batch(columns, ["row_key", "fingerprint"])
