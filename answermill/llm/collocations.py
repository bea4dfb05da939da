"""Count frequent phrases and score them as collocations.

Nearly all phrases in a corpus are rare, so materialising them as strings would dominate the cost.
Instead:

1. The texts are stored as blocks of dictionary-encoded words.
2. Each block emits a Rabin-Karp fingerprint of every phrase, with its count in the block and a
   pointer to one occurrence. Even a very frequent phrase thus costs only one record per block.
3. Counts are summed by fingerprint. Only the pointers of frequent fingerprints are shuffled back
   to their blocks.
4. The blocks decode those pointers to strings, and the counts are summed again by phrase.

A fingerprint's count is an upper bound on the count of each of its phrases, so step 3 has no false
negatives, and step 4 resolves hash collisions. The counts are exact for any fingerprint width.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answermill.functions.expressions import total
from answermill.llm.arrays import blocks, find_runs, sort_with_indices, iter_text_blocks
from answermill.llm.corpus import TEXT_SQL
from answermill.llm.packed_shuffle import BUCKET_RECORDS, CELL_SCHEMA, PackedShuffle
from answermill.llm.phrase_blocks import PhraseBlock
from answermill.llm.task_files import unique_file_path
from answermill.operators.skew import LookupTable
from answermill.sources.filesystem import qualify_path
from answermill.sources.scratch import ScratchFolder, observe_metrics

UNKNOWN_LANGUAGE = "und"

BLOCK_BYTES = 3 * 2**20

# Fingerprint buckets aggregated per task, and phrase blocks decoded per task.
BUCKETS_PER_TASK = 4
BLOCKS_PER_TASK = 12

# Pre-rank each language in this many hash partitions, so no task processes all of its phrases.
RANKING_PARTITIONS = 512


@dataclass(frozen=True)
class PhraseCounts:
    """Phrase and word counts per language.

    `phrases` is (lang, phrase, count), including single words. `totals` is (lang, n), where `n` is
    the total word count.
    """

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    documents: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
    fingerprint_bits: int | None = None,
) -> PhraseCounts:
    """Count, per language, phrases of up to `max_words` words occurring at least `min_count` times.

    Texts are ASCII-lowercased, split into segments at `.,;:!?` and line breaks, and tokenised on
    spaces and tabs. Phrases never span segments, and overlapping occurrences are all counted.
    By default the fingerprint space is about as large as the number of phrases; a smaller one only
    increases the number of candidates to decode.

    A null or empty text has no words, and a null language becomes `und`. Duplicate rows are each
    counted. IDs and other columns are ignored, and empty input gives empty output. A text longer
    than `block_bytes` is processed whole, using memory proportional to its length.
    """
    spark = documents.sparkSession
    output_folder = ScratchFolder(spark, "phrases")
    with ScratchFolder(spark, "phrase-blocks") as scratch:
        corpus = _StoredBlocks(documents, scratch, block_bytes)
        candidates = _count_candidate_phrases(
            corpus, min_count, max_words, fingerprint_bits
        )
        phrases = candidates.groupBy("lang", "phrase").agg(
            F.sum("count").alias("count")
        )
        totals = (
            corpus.listing.selectExpr("inline(langs)").groupBy("lang").agg(F.sum("n"))
        )
        return PhraseCounts(
            output_folder.store(phrases.where(F.col("count") >= min_count)),
            output_folder.store(totals.toDF("lang", "n").where("n > 0")),
        )


def score_phrases(counts: PhraseCounts, *, absorbed_percent: int = 100) -> DataFrame:
    """Return (lang, phrase, a, l, r, n, score) for multi-word phrases that are not subsumed.

    `a` is the phrase count and `n` the total word count of its language. For a split into two
    parts with counts `l` and `r`, `score` is floor(1000 a n / (l r)), computed exactly. The split
    with the lowest score is used, and ties go to the earliest. A phrase is subsumed if a longer
    phrase containing it has at least `absorbed_percent` percent of its count.
    """
    candidates = counts.phrases.where("contains(phrase, ' ')").selectExpr(
        "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS n_words"
    )
    # Checking one-word extensions is enough, since no longer extension can be more frequent.
    affixes_sql = "transform(array(n_words - 1, 1 - n_words), n -> substring_index(phrase, ' ', n))"
    extension_counts = (
        candidates.where("n_words > 2")
        .selectExpr("lang", f"explode({affixes_sql}) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    splits = (
        candidates.join(extension_counts, ["lang", "phrase"], "left")
        .where(f"longer IS NULL OR 100 * longer < {int(absorbed_percent)} * a")
        .selectExpr(
            "lang", "phrase", "a", "n_words", "explode(sequence(1, n_words - 1)) AS k"
        )
    )
    # Use the empty phrase as the lookup key for a language's total word count.
    all_counts = counts.phrases.union(counts.totals.selectExpr("lang", "''", "n"))
    count_lookup = LookupTable(
        all_counts.withColumnRenamed("phrase", "part"), ["lang", "part"]
    )
    for name, n_words_sql in {"l": "k", "r": "k - n_words", "n": "0"}.items():
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {n_words_sql})")
        )
        splits = count_lookup.join_to(splits).withColumnRenamed("count", name)
    score_sql = "cast(a AS decimal(38, 0)) * n * 1000 DIV (cast(l AS decimal(38, 0)) * r) AS score"
    return (
        splits.groupBy("lang", "phrase", "a", "n")
        .agg(F.expr(f"min(struct({score_sql}, k, l, r)) AS cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def select_top_phrases(scored_df: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` phrases per language, with their `rank`.

    Rows are ordered by descending score, then descending count, then phrase.
    """

    def take_top(df: DataFrame, *keys) -> DataFrame:
        window = Window.partitionBy("lang", *keys).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return df.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= limit
        )

    ranked = take_top(
        take_top(scored_df, F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTITIONS)))
    )
    return ranked.select(
        "lang", F.col("rank").cast("long"), *scored_df.drop("lang").columns
    )


class _StoredBlocks:
    """The corpus as `PhraseBlock` files, with a committed manifest in `listing`.

    The manifest includes the columns (block, path, langs).
    """

    def __init__(self, documents: DataFrame, scratch: ScratchFolder, block_bytes: int):
        folder = qualify_path(documents.sparkSession, scratch.new_path())

        def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_index, texts in enumerate(iter_text_blocks(batches, block_bytes)):
                block = PhraseBlock.of(texts["text"], texts["lang"])
                if len(block.terms):
                    block.save(path := unique_file_path(folder, ".arrow"))
                    row = {
                        "turn": block_index,
                        "path": path,
                        "n_words": len(block.terms),
                    }
                    yield pa.RecordBatch.from_pylist(
                        [row | {"langs": block.words_per_lang()}]
                    )

        lang_sql = f"coalesce(string(lang), '{UNKNOWN_LANGUAGE}') AS lang"
        schema = "turn long, path string, n_words long, langs array<struct<lang: string, n: long>>"
        listing, stats = observe_metrics(
            documents.selectExpr(f"{TEXT_SQL} AS text", lang_sql)
            .mapInArrow(write_blocks, schema)
            .withColumn("task", F.spark_partition_id().cast("long")),
            n_blocks=F.count("*"),
            n_words=total("n_words"),
            most_words=F.max("n_words"),
            n_tasks=F.max("task") + 1,
            n_turns=F.max("turn") + 1,
        )
        listing, stats = scratch.store(listing), {
            name: n or 1 for name, n in stats.get.items()
        }
        self.listing = listing.withColumn(
            "block", F.col("turn") * stats["n_tasks"] + F.col("task")
        )
        self.block_bits = (stats["n_tasks"] * stats["n_turns"] - 1).bit_length()
        self.n_blocks = stats["n_blocks"]
        self.n_words = stats["n_words"]
        self.most_words = stats["most_words"]


def _count_candidate_phrases(
    corpus: _StoredBlocks, min_count: int, max_words: int, fingerprint_bits: int | None
) -> DataFrame:
    """Return partial sums (lang, phrase, count) for phrases with globally frequent fingerprints."""
    n_cores = corpus.listing.sparkSession.sparkContext.defaultParallelism
    n_phrases = corpus.n_words * max_words
    pos_bits = (corpus.most_words * max_words).bit_length()
    n_bits = fingerprint_bits or n_phrases.bit_length()
    n_buckets = max(math.ceil(n_phrases / BUCKET_RECORDS), BUCKETS_PER_TASK * n_cores)
    n_readers = max(math.ceil(corpus.n_blocks / BLOCKS_PER_TASK), 2 * n_cores)
    bucket_bits = min((n_buckets - 1).bit_length(), n_bits)
    fingerprint_shuffle = PackedShuffle(
        3, n_bits, bucket_bits, n_buckets // BUCKETS_PER_TASK
    )
    block_shuffle = PackedShuffle(
        2, corpus.block_bits + pos_bits, corpus.block_bits, n_readers
    )

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            records = PhraseBlock.load(row["path"]).fingerprints(max_words, n_bits)
            records[1] |= row["block"] << pos_bits
            yield fingerprint_shuffle.cells(records)

    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, records in fingerprint_shuffle.buckets(batches):
            fingerprints, order = sort_with_indices(records[0] - records[0].min())
            starts, run_lengths = find_runs(fingerprints)
            sums = np.add.reduceat(records[2, order], starts)
            pointers = records[1:, order[np.repeat(sums >= min_count, run_lengths)]]
            yield block_shuffle.cells(pointers[:, np.argsort(pointers[0])])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, (pointers, counts) in block_shuffle.buckets(batches):
            phrases = PhraseBlock.load(row["path"]).spell(
                pointers % 2**pos_bits, max_words
            )
            yield pa.record_batch([*phrases, counts], ["lang", "phrase", "count"])

    def decode_and_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Decode phrases and pre-aggregate them in Arrow, since blocks share most of them."""
        for phrases in blocks(
            decode(batches), lambda rows: np.ones(len(rows)), BUCKET_RECORDS
        ):
            grouped = pa.table(phrases).group_by(["lang", "phrase"], use_threads=False)
            sums = grouped.aggregate([("count", "sum")])
            yield from sums.rename_columns({"count_sum": "count"}).to_batches()

    files = corpus.listing.select("block", "path")
    hashes_df = files.repartitionByRange(n_readers, "block").mapInArrow(
        hash_phrases, CELL_SCHEMA
    )
    pointers_df = fingerprint_shuffle.deliver(hashes_df).mapInArrow(
        filter_frequent, CELL_SCHEMA
    )
    shuffled_df = block_shuffle.deliver(pointers_df, files.toDF("bucket", "path"))
    return shuffled_df.mapInArrow(
        decode_and_aggregate, "lang string, phrase string, count bigint"
    )
