"""Corpus word counts and the word-to-symbol mapping used by language models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.llm.arrays import lengths_to_offsets, search_hashes, iter_text_blocks
from answermill.llm.corpus import select_id_and_text

BLOCK_BYTES = 2**23

# Document boundary token: ends each text and is the context for the next text's first word.
BOUNDARY_ID = 0

# Additive smoothing pseudocount for every word, including the unknown word.
PRIOR_COUNT = 0.5

# Set on every word hash so that hashes never collide with ranks.
_HASH_MARKER_BIT = 2**62


def count_words(documents: DataFrame) -> DataFrame:
    """Return (word, count) across all texts, with each word identified by a 62-bit hash.

    The `BOUNDARY_ID` row holds the number of texts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
            hashes, token_indices, _ = _split_words(block["text"])
            counts = np.bincount(token_indices)
            yield pa.record_batch(
                [hashes[counts > 0], counts[counts > 0]], ["word", "count"]
            )

    partial_counts_df = select_id_and_text(documents).mapInArrow(
        count_partition, "word bigint, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def summarise_words(word_counts: DataFrame, max_common: int) -> dict:
    """Build the input for `Vocabulary`: corpus totals and up to `max_common` top-ranked words."""
    bit_length = F.length(F.bin("count"))
    histogram = (
        word_counts.groupBy(bit_length).agg(F.count("*"), F.sum("count")).collect()
    )
    n_words = n_tokens = cutoff_bits = 0
    for n_bits, n_distinct, n_occurrences in sorted(histogram, reverse=True):
        n_words = n_words + n_distinct
        n_tokens = n_tokens + n_occurrences
        if n_words > max_common:
            cutoff_bits = max(cutoff_bits, n_bits)
    common_words = word_counts.where(
        (bit_length > cutoff_bits) | (F.col("word") == BOUNDARY_ID)
    ).toArrow()
    common_words = (
        common_words if n_words else pa.table({"word": [BOUNDARY_ID], "count": [0]})
    )
    hashes, counts = (
        column.to_numpy() for column in common_words.sort_by("word").columns
    )
    rank_order = np.append(BOUNDARY_ID, 1 + np.argsort(-counts[1:], kind="stable"))
    return {
        "hashes": hashes,
        "ranks": np.argsort(rank_order).astype(np.int32),
        "counts": counts[rank_order],
        "n_words": n_words,
        "n_tokens": n_tokens,
    }


class Vocabulary:
    """A model's most frequent words, held in memory by every task, plus corpus-wide totals."""

    def __init__(self, summary: dict):
        self._hashes = summary["hashes"]
        self._ranks = summary["ranks"]
        self.counts = summary["counts"]
        self.n_common = len(summary["counts"])
        self.n_words = summary["n_words"]
        self.n_tokens = summary["n_tokens"]

    def symbols(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened tokens (ranks for common words, otherwise hashes) and counts per text."""
        hashes, token_indices, lengths = _split_words(texts)
        vocab_indices = np.minimum(
            search_hashes(self._hashes, hashes), self.n_common - 1
        )
        return (
            np.where(
                self._hashes[vocab_indices] == hashes,
                self._ranks[vocab_indices],
                hashes,
            )[token_indices],
            lengths,
        )

    def log_frequencies(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed log10 relative frequencies for the given word counts."""
        return np.log10(
            (counts + PRIOR_COUNT) / (self.n_tokens + PRIOR_COUNT * (self.n_words + 1))
        )

    def unigrams(self) -> np.ndarray:
        """Return quantized log10 probabilities by rank. The last entry is for unseen words."""
        return self.unigrams_of(np.append(self.counts, 0))

    def unigrams_of(self, counts: np.ndarray) -> np.ndarray:
        """Return the quantized log10 probabilities for the given word counts."""
        return quantise_logs(self.log_frequencies(counts))


def quantise_logs(log_values: np.ndarray) -> np.ndarray:
    """Round log values to multiples of 2**-12 so that sums are exact and order-independent."""
    return np.rint(log_values * 2**12) / 2**12


def _split_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and token counts per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    dict_encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, dict_encoded.dictionary.to_pylist()), np.uint64
    )
    hashes = np.append((hashes >> 2).astype(np.int64) | _HASH_MARKER_BIT, BOUNDARY_ID)
    token_indices = dict_encoded.indices.to_numpy()
    is_word = token_indices != dict_encoded.dictionary.index(b"").as_py()
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    return (
        hashes,
        np.insert(token_indices[is_word], offsets[1:], len(hashes) - 1),
        np.diff(offsets) + 1,
    )
