"""Pack documents into fixed-length training sequences with little padding.

Spark aggregates the corpus into a histogram of piece lengths, which has at most `capacity` rows.
The cutting-stock solution for that histogram reserves a range of ranks in each size class for each
pattern, so a piece's rank within its class is enough to determine its sequence.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answermill.functions.expressions import nested_literal, let_sql
from answermill.llm.cutting_stock import solve_cutting_stock
from answermill.llm.prefix_sums import with_prefix_sums
from answermill.llm.tokens import TOKEN_ID_DTYPE, tokenize
from answermill.runtime import create_small_df
from answermill.sources.scratch import ScratchFolder

# Lengths in one size class differ by less than 1/32 of the length and 1/256 of the capacity.
CLASS_BITS = 6
MIN_CLASSES = 256

_ID_BYTES = TOKEN_ID_DTYPE.itemsize
_ID_WRITE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_SLOTS_SCHEMA = "size bigint, first_rank bigint, end_rank bigint, first_sequence bigint, times bigint"


@dataclass(frozen=True)
class PackingPlan:
    """Result of `pack`. `pieces` has piece_key, doc_id, start, length, doc_tokens and token_ids."""

    pieces: DataFrame
    capacity: int
    class_sizes: list[int]
    slots: list[tuple[int, ...]]

    def placements(self, **derived_cols: Column) -> DataFrame:
        """Return the pieces with sequence_id and offset added and token_ids dropped.

        `derived_cols` adds named columns, which may be computed from `token_ids`.
        """
        size = nested_literal(self.class_sizes, "array<bigint>")[
            F.col("length").cast("int")
        ]
        pieces = self.pieces.withColumns({**derived_cols, "size": size}).drop(
            "token_ids"
        )
        ranked = with_prefix_sums(
            pieces, ["size"], ["doc_id", "start", "length"], rank=F.lit(1)
        )
        slots = F.broadcast(
            create_small_df(pieces.sparkSession, self.slots, _SLOTS_SCHEMA)
        )
        sequence_window = Window.partitionBy("sequence_id").orderBy(
            F.desc("size"), "rank"
        )
        return (
            ranked.join(slots, "size")
            .where("rank >= first_rank AND rank < end_rank")
            .withColumn(
                "sequence_id", F.expr("first_sequence + (rank - first_rank) % times")
            )
            .withColumn(
                "offset", F.sum("length").over(sequence_window) - F.col("length")
            )
            .select(*pieces.drop("size").columns, "sequence_id", "offset")
        )

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return (sequence_id, n_tokens, offsets, token_ids), where offsets mark piece starts.

        A sequence is padded to the capacity unless its length is a power of two.
        """
        placements = self.placements().select("piece_key", "sequence_id", "offset")
        parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
            "parts"
        )
        concatenated = F.expr(
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.token_ids))"
        )
        n_bytes = (
            F.expr(f"int(if(bit_count(n_tokens) = 1, n_tokens, {self.capacity}))")
            * _ID_BYTES
        )
        padded = F.rpad(
            concatenated, n_bytes, F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
        )
        return (
            self.pieces.join(placements, "piece_key")
            .groupBy("sequence_id")
            .agg(F.sum("length").alias("n_tokens"), parts)
            .withColumns({"offsets": F.col("parts.offset"), "token_ids": padded})
            .drop("parts")
        )


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    capacity: int = 4096,
    max_padding: float = 0.02,
) -> PackingPlan:
    """Tokenize documents, split them into pieces, and plan which pieces share a sequence.

    A document is split only where it exceeds the capacity. If the resulting padding fraction would
    exceed `max_padding`, the remainders are split into progressively smaller chunks until they fit.

    A null or empty text yields only the end id. Every row is packed, including those with a null or
    duplicate id. Pieces of equal length are ranked by doc_id. Other columns are ignored, and empty
    input produces no pieces.
    """
    tokenized = tokenize(documents, tokenizer_path, end_id)
    tokenized = tokenized.withColumn("row_number", F.monotonically_increasing_id())
    tokenized = ScratchFolder(documents.sparkSession, "tokens").store(
        tokenized, **_ID_WRITE_OPTIONS
    )
    histogram = tokenized.groupBy(F.col("n_tokens") % capacity).agg(
        F.count("*"), F.expr(f"sum(n_tokens div {capacity})")
    )
    histogram = histogram.collect()
    chunk_size = capacity
    while True:
        length_counts = _count_piece_lengths(histogram, capacity, chunk_size)
        class_sizes = _compute_size_classes(length_counts, capacity)
        slots, n_sequences = _reserve_slots(length_counts, class_sizes, capacity)
        n_tokens = sum(length * count for length, count in length_counts.items())
        if chunk_size == 1 or n_sequences <= math.ceil(
            n_tokens / capacity / (1 - max_padding)
        ):
            return PackingPlan(
                _cut(tokenized, capacity, chunk_size), capacity, class_sizes, slots
            )
        chunk_size //= 2


def _cut(tokenized: DataFrame, capacity: int, chunk_size: int) -> DataFrame:
    """Split each document into full sequences, then split its remainder by `chunk_size`."""
    n_full = f"(n_tokens div {capacity})"
    n_pieces = f"{n_full} + ceil(n_tokens % {capacity} / {chunk_size})"
    start = (
        f"least(n, {n_full}) * {capacity} + greatest(n - {n_full}, 0) * {chunk_size}"
    )
    length = f"if(n < {n_full}, {capacity}, least({chunk_size}, n_tokens - ({start})))"
    ids = f"substring(all_ids, int(({start}) * {_ID_BYTES} + 1), int({length} * {_ID_BYTES}))"
    piece = f"struct({start} AS start, {length} AS length, {ids} AS token_ids)"
    # Bind token_ids once, since each direct reference to the column would copy the whole document.
    pieces = f"transform(sequence(0, {n_pieces} - 1), n -> {piece})"
    pieces = f"inline({let_sql('all_ids', 'token_ids', pieces)})"
    exploded = tokenized.selectExpr(
        "row_number", "doc_id", "n_tokens AS doc_tokens", pieces
    )
    return exploded.withColumn("piece_key", F.struct("row_number", "start")).drop(
        "row_number"
    )


def _count_piece_lengths(histogram: list, capacity: int, chunk_size: int) -> Counter:
    """Count the pieces of each length that `_cut` will produce."""
    length_counts = Counter()
    for remainder, n_documents, n_full in histogram:
        length_counts[capacity] += n_full
        length_counts[chunk_size] += remainder // chunk_size * n_documents
        length_counts[remainder % chunk_size] += n_documents
    del length_counts[0]
    return +length_counts


def _compute_size_classes(length_counts: Counter, capacity: int) -> list[int]:
    """Map each length up to the capacity to the maximum observed length in its size class."""

    def round_up(length: int) -> int:
        step = max(
            min(2 ** (length - 1).bit_length() >> CLASS_BITS, capacity // MIN_CLASSES),
            1,
        )
        return math.ceil(length / step) * step

    max_length_by_class = {round_up(length): length for length in sorted(length_counts)}
    return [
        max_length_by_class.get(round_up(length), 0) for length in range(capacity + 1)
    ]


def _reserve_slots(
    length_counts: Counter, class_sizes: list[int], capacity: int
) -> tuple[list, int]:
    """Return the rank range reserved for each pattern and size class, and the sequence count."""
    demands = Counter()
    for length, count in sorted(length_counts.items()):
        demands[class_sizes[length]] += count
    sizes = np.array(list(demands))
    slots, next_rank, n_sequences = [], Counter(), 0
    for pattern, n_repeats in solve_cutting_stock(
        sizes, list(demands.values()), capacity
    ):
        for size, copies in zip(
            sizes[pattern > 0].tolist(), pattern[pattern > 0].tolist()
        ):
            first_rank = next_rank[size]
            next_rank[size] += copies * n_repeats
            slots.append((size, first_rank, next_rank[size], n_sequences, n_repeats))
        n_sequences += n_repeats
    return slots, n_sequences
