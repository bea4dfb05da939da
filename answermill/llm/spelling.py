"""Group spelling variants under their most frequent form.

Two words are neighbors if their edit distance is 1 (one insertion, deletion or substitution).
Neighbors differ in length by at most one, so words are blocked by pairs of adjacent lengths and
`letter_counts` searches each block using matrix products. Each block covers the edits in a window
of character positions, initially the whole word. Oversized blocks are split by halving the window.
Words with an edit in one half are identical outside that half, so splitting loses no pairs and
every pair is found exactly once.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.llm.arrays import find_runs
from answermill.llm.letter_counts import Spellings
from answermill.operators.skew import LookupTable
from answermill.sources.scratch import IterationCheckpoint, ScratchFolder

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

MAX_BLOCK_WORDS = 2048

# Groups words that match outside the window [low, high), as indexed in words of length `shorter`.
_BLOCK_KEY_SQL = (
    "xxhash64(shorter, low, high, left(word, low), right(word, shorter - high))"
)


def extract_words(documents: DataFrame) -> DataFrame:
    """Return (doc_id, word) for every run of Latin-1 letters in each text, with A-Z lowercased.

    Texts are not truncated, and null or empty texts produce no rows. Rows are processed regardless
    of their IDs. Other columns are ignored.
    """
    fallback_sql = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    # explode_outer stops the optimizer from adding a non-empty filter that reruns the regex.
    explode_sql = (
        f"explode_outer(regexp_extract_all(text, r'{WORD_PATTERN}', 0)) AS run"
    )
    return (
        documents.selectExpr("doc_id", explode_sql)
        .where("run IS NOT NULL")
        .selectExpr(
            "doc_id",
            f"if(length(run) = octet_length(run), lower(run), {fallback_sql}) AS word",
        )
    )


def group_spelling_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    max_block_words: int = MAX_BLOCK_WORDS,
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n), given one row per occurrence of a `word`.

    The output has one row per word with at least `min_length` code points and `n >= min_count`
    occurrences. `n_near` counts its neighbors among those words. `form` is its most frequent
    neighbor (ties broken by lowest code point order), provided that neighbor occurs at least
    `dominance` times as often. Otherwise `form` and `form_n` are null. `root` is the last word in
    the chain of forms.

    Null and empty words are dropped, and there is no maximum word length. Other columns are
    ignored. Empty input produces empty output. `max_block_words` only affects partitioning.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its word, or forms could go in circles"
        )
    spark = occurrences.sparkSession
    with ScratchFolder(spark, "vocabulary") as scratch:
        vocabulary = scratch.store(
            occurrences.where(F.length("word") >= max(min_length, 1))
            .groupBy("word")
            .agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count)
        )
        pairs_df = find_similar_word_pairs(vocabulary, max_block_words)
        symmetric_pairs_sql = (
            "stack(2, word, n, other, other_n, other, other_n, word, n)"
        )
        unpaired_df = vocabulary.selectExpr(
            "word", "n", "NULL AS other", "NULL AS other_n"
        )
        is_dominant = -F.col("best.rank") >= F.col("n") * dominance
        forms_df = ScratchFolder(spark, "forms").store(
            unpaired_df.union(pairs_df.selectExpr(symmetric_pairs_sql))
            .groupBy("word", "n")
            .agg(
                F.count("other").alias("n_near"),
                F.expr(
                    "min(if(other IS NULL, NULL, struct(-other_n AS rank, other))) AS best"
                ),
            )
            .select(
                *("word", "n", "n_near"),
                F.when(is_dominant, F.col("best.other")).alias("form"),
                F.when(is_dominant, -F.col("best.rank")).alias("form_n"),
            )
        )
    roots_df = _resolve_roots(
        forms_df.where("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    return forms_df.join(roots_df, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_similar_word_pairs(
    vocabulary: DataFrame, max_block_words: int = MAX_BLOCK_WORDS
) -> DataFrame:
    """Return (word, n, other, other_n) for each pair of words at edit distance 1.

    `vocabulary` must be materialized, with one (word, n) row per distinct word.
    """
    blocked_df = _blocks(vocabulary, max_block_words)
    sorted_df = blocked_df.repartition("block").sortWithinPartitions("block")
    return sorted_df.mapInArrow(
        _find_pairs_in_blocks, "word string, n bigint, other string, other_n bigint"
    )


def _blocks(vocabulary: DataFrame, max_block_words: int) -> DataFrame:
    """Assign words to blocks, returning (block, word, n, shorter, low, high) per assignment.

    A single-position window cannot be split further. Its words differ in at most two letters, so
    the block size is bounded by the square of the alphabet size.
    """
    blocked_df = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word) - 1, length(word))) AS shorter"
    ).selectExpr("*", "0 AS low", "shorter AS high")
    blocked_df = blocked_df.where("shorter > 0")
    finalized_dfs = []
    midpoint_sql = "int((low + high) DIV 2)"
    while True:
        blocked_df = blocked_df.withColumn("block", F.expr(_BLOCK_KEY_SQL))
        sizes_df = blocked_df.where("high - low > 1").groupBy("block").count()
        oversized_blocks = LookupTable(
            sizes_df.where(F.col("count") > max_block_words).select("block"), ["block"]
        )
        if not oversized_blocks.n_bytes:
            return reduce(DataFrame.unionByName, finalized_dfs, blocked_df)
        finalized_dfs.append(blocked_df.join(oversized_blocks.rows, "block", "anti"))
        split_sql = (
            f"stack(2, low, {midpoint_sql}, {midpoint_sql}, high) AS (low, high)"
        )
        blocked_df = oversized_blocks.matching(blocked_df).selectExpr(
            "word", "n", "shorter", split_sql
        )


def _find_pairs_in_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_blocks(batches):
        starts, sizes = find_runs(batch["block"].to_numpy())
        shorter, low, high = (
            batch[name].to_numpy() for name in ("shorter", "low", "high")
        )
        spellings, matches = Spellings(batch["word"]), [np.empty((2, 0), np.int64)]
        for pairs in spellings.close_pairs(np.repeat(starts + sizes, sizes)):
            lengths = spellings.lengths[pairs]
            short_idx, long_idx = np.where(lengths[0] <= lengths[1], pairs, pairs[::-1])
            # An insertion at the end of the word is assigned to the last window.
            edit_pos = np.minimum(
                spellings.edit_places(short_idx, long_idx), shorter[short_idx] - 1
            )
            in_window = (low[short_idx] <= edit_pos) & (edit_pos < high[short_idx])
            matches.append(
                pairs[:, in_window & (lengths.min(axis=0) == shorter[short_idx])]
            )
        sides = (
            batch.select(["word", "n"]).take(indices) for indices in np.hstack(matches)
        )
        columns = [column for side in sides for column in side.columns]
        yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no block spans batches, dropping single-word blocks."""

    def drop_singleton_blocks(rows: pa.RecordBatch) -> list[pa.RecordBatch]:
        _, sizes = find_runs(rows["block"].to_numpy())
        return [rows.filter(np.repeat(sizes > 1, sizes))] if (sizes > 1).any() else []

    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_start = find_runs(rows["block"].to_numpy())[0][-1]
        yield from drop_singleton_blocks(rows[:last_start])
        pending = [rows[last_start:]]
    for rows in pending:
        yield from drop_singleton_blocks(rows)


def _resolve_roots(edges_df: DataFrame) -> DataFrame:
    """Resolve (word, root) edges by pointer jumping, doubling the path length each iteration."""
    checkpoint = IterationCheckpoint(
        edges_df.withColumn("moved", F.lit(True)), F.bool_or("moved")
    )
    while checkpoint.progress:
        parent_lookup = LookupTable(
            checkpoint.rows.selectExpr("word AS root", "root AS further"), ["root"]
        )
        updated_df = parent_lookup.join_to(checkpoint.rows).selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        checkpoint.advance(updated_df)
    return checkpoint.rows.drop("moved")
