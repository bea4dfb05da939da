"""Route n-grams to the shards of a language model, and partial scores back to their texts.

A block of n-grams is packed into one row, a message, per destination. If the number of shards
exceeds the maximum fan-out, a destination is a range of shards. At each hop, tasks merge a range's
messages and repartition them into narrower ranges, and replies follow the same hops in reverse.
This keeps the row count proportional to the data size rather than to blocks times shards.

A trigram is sharded by its last context word. To limit skew, a frequent last word is split across
shards by the preceding word, and a frequent two-word context is split by the following word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from answermill.llm.arrays import (
    blocks,
    decode_deltas,
    decode_varints,
    lengths_to_offsets,
    find_runs,
    iter_text_blocks,
    encode_deltas,
    encode_varints,
)
from answermill.llm.ngram_trie import SplitContextStats, Trigrams, count_trigrams
from answermill.llm.vocabulary import BLOCK_BYTES, BOUNDARY_ID, Vocabulary

BLOCK_TRIGRAMS = 2**19

# Maximum number of destinations per block.
FAN_OUT = 2**12

_MESSAGE_SCHEMA = (
    "shard bigint, n_trigrams bigint, earlier binary, last binary, word binary"
)
# Lower-order n-grams are sent as trigrams left-padded with `BOUNDARY_ID`.
_COUNT_MESSAGE_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, counts binary, ngram_order bigint, is_split boolean"
)
_SUM_COLUMNS = ("n_unknown", "unigram_score", "score")

Batches = Iterator[pa.RecordBatch]


class ShardRouter:
    """Routes n-grams to their shards. Before the last hop, `shard` identifies a range of shards."""

    def __init__(self, spark: SparkSession, summary: dict, contexts: SplitContextStats):
        self.shared = spark.sparkContext.broadcast(summary)
        self.contexts = contexts
        self._n_shards = summary["n_shards"]
        frequencies = summary["counts"] / max(summary["n_tokens"], 1)
        n_extra_classes = (4 * self._n_shards * frequencies + 1).astype(np.uint32) - 1
        self._n_classes = np.pad(np.trim_zeros(n_extra_classes, "b"), (0, 1)) + 1
        self.splits_words = len(self._n_classes) > 1
        self.last_hop = next(
            hop for hop in count() if FAN_OUT ** (hop + 1) >= self._n_shards
        )
        self._width = math.ceil(self._n_shards ** (1 / (self.last_hop + 1)))

    @property
    def vocabulary(self) -> Vocabulary:
        """The broadcast vocabulary, for use in a task."""
        return Vocabulary(self.shared.value)

    def is_split(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose contexts are split across shards."""
        return self._n_classes.take(symbols, mode="clip") > 1

    def homes(self, earlier: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return each context's home shard, which holds its successors unless they are split."""
        n_classes = self._n_classes.take(last, mode="clip")
        return (
            _fibonacci_hash(last) + _fibonacci_hash(earlier) % n_classes
        ) % self._n_shards

    def send_counts(self, texts: DataFrame) -> DataFrame:
        """Count the trigrams in each block of texts and return messages for the first hop."""

        def build_messages(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches, BLOCK_BYTES):
                yield from self._sum_and_cut(self._trigrams(block)[0], 1, 0)

        return texts.mapInArrow(build_messages, _COUNT_MESSAGE_SCHEMA)

    def cut_again(self, count_messages: DataFrame, hop: int) -> DataFrame:
        """Sum trigram counts within each task's blocks and return messages for the given hop."""

        def reaggregate(batches: Batches) -> Batches:
            for block in rebatch_messages(batches):
                yield from self._sum_and_cut(
                    unpack_trigrams(block), decode_varints(block["counts"]), hop
                )

        return count_messages.mapInArrow(reaggregate, _COUNT_MESSAGE_SCHEMA)

    def relay_counts(self, count_messages: DataFrame) -> DataFrame:
        """Relay first-hop count messages until each is addressed to a single shard."""
        for hop in range(1, self.last_hop + 1):
            count_messages = self.cut_again(spread(count_messages), hop)
        return count_messages

    def send_rows(self, rows: DataFrame, *symbol_cols: str) -> DataFrame:
        """Pack rows of `shard`, `count` and unigram or bigram symbols into count messages."""

        def build_messages(batches: Batches) -> Batches:
            for block in blocks(
                batches, lambda batch: np.ones(len(batch), int), BLOCK_TRIGRAMS
            ):
                padding = np.full((3 - len(symbol_cols), len(block)), BOUNDARY_ID)
                shards, counts, *ngram = (column.to_numpy() for column in block.columns)
                yield self._counted_parcels(
                    Trigrams(*padding, *ngram), counts, shards, len(symbol_cols)
                )

        return rows.select("shard", "count", *symbol_cols).mapInArrow(
            build_messages, _COUNT_MESSAGE_SCHEMA
        )

    def send_texts(self, texts: DataFrame) -> DataFrame:
        """Pack the texts' trigrams, in order, into per-shard messages with a manifest of texts."""

        def build_messages(batches: Batches) -> Batches:
            for sender, block in _assign_block_ids(
                iter_text_blocks(batches, BLOCK_BYTES)
            ):
                doc_ids = block["doc_id"]
                labels = [
                    doc_ids.is_null().to_numpy(zero_copy_only=False),
                    doc_ids.fill_null(0).to_numpy(),
                ]
                yield self._listed_parcels(
                    *self._trigrams(block), np.stack(labels), sender, 0
                )

        messages = texts.mapInArrow(
            build_messages, f"{_MESSAGE_SCHEMA}, {_manifest_schema(0)}"
        )
        for hop in range(1, self.last_hop + 1):
            messages = self._relay_texts(messages, hop)
        return messages

    def return_replies(self, replies: DataFrame) -> DataFrame:
        """Route replies back so that those for each text block are adjacent in one partition."""
        for hop in range(self.last_hop, 0, -1):
            replies = _partition_by_sender(replies).mapInArrow(
                _relay_replies, reply_schema(hop - 1)
            )
        return _partition_by_sender(replies)

    def _relay_texts(self, messages: DataFrame, hop: int) -> DataFrame:
        def relay(batches: Batches) -> Batches:
            range_blocks = (
                block
                for _, group in group_messages_by_key(batches, "shard")
                for block in group
            )
            for sender, block in _assign_block_ids(range_blocks):
                labels, lengths = decode_manifest(block)
                upstream_senders = np.repeat(
                    block["sender"].to_numpy(), block["n_texts"].to_numpy()
                )
                labels = np.vstack([labels, upstream_senders])
                yield self._listed_parcels(
                    unpack_trigrams(block), lengths, labels, sender, hop
                )

        # Also sort by sender so that a retried task produces the same blocks and block ids.
        return spread(messages, "sender").mapInArrow(
            relay, f"{_MESSAGE_SCHEMA}, {_manifest_schema(hop)}"
        )

    def _trigrams(self, block: pa.RecordBatch) -> tuple[Trigrams, np.ndarray]:
        word, lengths = self.vocabulary.symbols(block["text"])
        # Arrow would otherwise retain the memory used for tokenization, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        last = np.roll(word, 1)
        return (
            Trigrams(
                np.where(last == BOUNDARY_ID, BOUNDARY_ID, np.roll(word, 2)), last, word
            ),
            lengths,
        )

    def _destinations(self, trigrams: Trigrams, hop: int) -> np.ndarray:
        shards = self.homes(trigrams.earlier, trigrams.last)
        split_idx, _ = self.contexts.find(trigrams.earlier, trigrams.last)
        shards[split_idx] = (
            shards[split_idx] + _fibonacci_hash(trigrams.word[split_idx])
        ) % self._n_shards
        return shards // self._width ** (self.last_hop - hop)

    def _sum_and_cut(
        self, trigrams: Trigrams, counts: np.ndarray | int, hop: int
    ) -> Batches:
        """Sum counts per distinct trigram and yield messages, separate ones for split words."""
        counts = np.broadcast_to(counts, trigrams.word.shape)
        trigrams, counts = count_trigrams(trigrams, counts, self.vocabulary.n_common)
        is_split = self.is_split(trigrams.last)
        for split_flag in (False, True):
            if len(indices := np.flatnonzero(is_split == split_flag)):
                subset = trigrams.take(indices)
                shards = self._destinations(subset, hop)
                yield self._counted_parcels(
                    subset, counts[indices], shards, 3, split_flag
                )

    def _counted_parcels(
        self, ngrams: Trigrams, counts, shards, ngram_order: int, is_split: bool = False
    ) -> pa.RecordBatch:
        columns, order, offsets = self._cut(ngrams, shards)
        columns["counts"] = encode_varints(counts[order], offsets)
        columns["ngram_order"] = pa.repeat(ngram_order, len(offsets) - 1)
        columns["is_split"] = pa.repeat(is_split, len(offsets) - 1)
        return pa.record_batch(columns)

    def _listed_parcels(
        self,
        trigrams: Trigrams,
        lengths: np.ndarray,
        labels: np.ndarray,
        sender: int,
        hop: int,
    ) -> pa.RecordBatch:
        columns, order, offsets = self._cut(trigrams, self._destinations(trigrams, hop))
        text_idx = np.repeat(np.arange(len(lengths)), lengths)[order]
        message_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        starts, run_lengths = find_runs(message_idx * len(lengths) + text_idx)
        senders = np.full(len(offsets) - 1, sender)
        offsets = np.searchsorted(starts, offsets)
        labels = labels.take(text_idx[starts], axis=1)
        return pa.record_batch(
            columns | _encode_manifest(senders, labels, run_lengths, offsets)
        )

    def _cut(
        self, trigrams: Trigrams, shards: np.ndarray
    ) -> tuple[dict, np.ndarray, np.ndarray]:
        """Group trigrams by shard, returning the message columns, sort order and offsets."""
        order = np.argsort(
            shards.astype(np.min_scalar_type(self._n_shards)), kind="stable"
        )
        starts, lengths = find_runs(shards[order])
        offsets = lengths_to_offsets(lengths)
        columns = {
            "shard": shards[order[starts]].astype(np.int64),
            "n_trigrams": lengths,
        }
        for name, symbols in trigrams._asdict().items():
            columns[name] = encode_varints(symbols[order], offsets)
        return columns, order, offsets


def spread(messages: DataFrame, *secondary_sort_cols: str) -> DataFrame:
    """Rebalance and sort messages by destination. A skewed destination spans several tasks."""
    return messages.hint("rebalance", "shard").sortWithinPartitions(
        "shard", *secondary_sort_cols
    )


def rebatch_messages(batches: Batches) -> Batches:
    """Rebatch messages into blocks with a bounded number of trigrams."""
    return blocks(batches, lambda batch: batch["n_trigrams"].to_numpy(), BLOCK_TRIGRAMS)


def group_messages_by_key(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Yield each key value with its messages in bounded blocks. Input must be sorted by `key`."""
    runs = (
        batch.slice(start, length)
        for batch in batches
        for start, length in zip(*find_runs(batch[key].to_numpy()))
    )
    for value, group in groupby(runs, lambda run: run[key][0].as_py()):
        yield value, rebatch_messages(group)


def unpack_trigrams(messages: pa.RecordBatch) -> Trigrams:
    """Decode and concatenate the trigrams in a batch of messages."""
    return Trigrams(*(decode_varints(messages[name]) for name in Trigrams._fields))


def decode_manifest(messages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels and trigram counts of the texts listed in messages or replies.

    Each text has one column of labels: a null-id flag, its id, and its senders in earlier hops.
    """
    lengths, id_is_null = np.divmod(decode_varints(messages["runs"]), 2)
    label_cols = (name for name in messages.column_names if name.startswith("label_"))
    return (
        np.stack([id_is_null, *(decode_deltas(messages[name]) for name in label_cols)]),
        lengths,
    )


def reply_schema(hop: int) -> str:
    """Return the schema of the replies to the given hop's messages."""
    sum_fields = (f"{name} binary" for name in _SUM_COLUMNS)
    return ", ".join(["n_trigrams bigint", _manifest_schema(hop), *sum_fields])


def build_reply(messages: pa.RecordBatch, *terms: np.ndarray) -> pa.RecordBatch:
    """Build replies that sum three per-trigram terms for each text; see `decode_sums`."""
    starts = lengths_to_offsets(decode_varints(messages["runs"]) >> 1)[:-1]
    sums = [np.add.reduceat(values, starts, dtype=np.float64) for values in terms]
    return _with_sums(messages.drop_columns(["shard", *Trigrams._fields]), sums)


def decode_sums(replies: pa.RecordBatch) -> list[np.ndarray]:
    """Return the unknown-token count, unigram score and score of each text in the manifest."""
    return [
        decode_varints(replies[name]).byteswap().view(np.float64)
        for name in _SUM_COLUMNS
    ]


def _with_sums(replies: pa.RecordBatch, sums: list[np.ndarray]) -> pa.RecordBatch:
    offsets = lengths_to_offsets(replies["n_texts"].to_numpy())
    for name, values in zip(_SUM_COLUMNS, sums, strict=True):
        # Byte-swapping turns a double with few significant bits into a short varint.
        replies = replies.append_column(
            name, encode_varints(values.byteswap(), offsets)
        )
    return replies


def _manifest_schema(hop: int) -> str:
    label_fields = (f"label_{n} binary" for n in range(hop + 1))
    return ", ".join(["sender bigint, n_texts bigint, runs binary", *label_fields])


def _encode_manifest(
    senders, labels: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> dict:
    """Inverse of `decode_manifest`. A run is twice the trigram count, plus 1 if the id is null."""
    runs = encode_varints(2 * lengths + labels[0], offsets)
    columns = {"sender": senders, "n_texts": np.diff(offsets), "runs": runs}
    return columns | {
        f"label_{n}": encode_deltas(row, offsets) for n, row in enumerate(labels[1:])
    }


def _relay_replies(batches: Batches) -> Batches:
    """Sum the replies to each relayed block by text, and regroup them by upstream sender."""
    for _, group in group_messages_by_key(batches, "sender"):
        replies = pa.concat_batches(list(group))
        labels, lengths = decode_manifest(replies)
        order = np.lexsort(labels)
        starts = np.flatnonzero(np.append(True, np.diff(labels[:, order]).any(axis=0)))
        lengths, *sums = (
            np.add.reduceat(v[order], starts) for v in [lengths, *decode_sums(replies)]
        )
        labels = labels.take(order[starts], axis=1)
        sender_starts, n_texts = find_runs(labels[-1])
        manifest = _encode_manifest(
            labels[-1, sender_starts], labels[:-1], lengths, lengths_to_offsets(n_texts)
        )
        sizes = {"n_trigrams": np.add.reduceat(lengths, sender_starts)}
        yield _with_sums(pa.record_batch(sizes | manifest), sums)


def _partition_by_sender(replies: DataFrame) -> DataFrame:
    return replies.repartition("sender").sortWithinPartitions("sender")


def _assign_block_ids(task_blocks: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Enumerate a task's blocks with ids that are unique within the stage."""
    return enumerate(task_blocks, TaskContext.get().partitionId() << 32)


def _fibonacci_hash(symbols: np.ndarray) -> np.ndarray:
    """Hash symbols to 31 bits with Fibonacci hashing."""
    return (symbols.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 33).astype(
        np.uint32
    )
