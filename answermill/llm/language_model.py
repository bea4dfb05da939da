"""Train a sharded trigram language model that scales with its corpus, and score texts with it.

The model is a folder of tries, hash-partitioned by context. A task holds at most one trie at a
time: trigrams are shuffled to their shard (as counts for training, in text order for scoring), and
the partial scores are shuffled back; see `ngram_routes`. Nothing is pruned.

To limit skew, a word that would fill over a quarter of a shard is split: its contexts are
partitioned across several shards by the preceding word. The continuation counts of a split word
are summed over all those shards. During scoring, these shards only contribute the trigram's
adjustment to the bigram. The bigram itself is the context of the text's next trigram, so that
trigram's shard adds the bigram probability.

A context above the same threshold is also split: its successors are hash-partitioned across all
shards. Its total and back-off weight are aggregated over all shards and shared with every task.

Only the counts of common words are broadcast. Training joins rare-word counts to the shards that
need them. During scoring, a rare word's own shard determines from its contexts whether the word
backed off to its unigram, and if so corrects the score using the word's exact count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answermill.llm.arrays import decode_varints
from answermill.llm.corpus import select_id_and_text
from answermill.llm.ngram_routes import (
    Batches,
    ShardRouter,
    group_messages_by_key,
    rebatch_messages,
    decode_manifest,
    decode_sums,
    build_reply,
    reply_schema,
    spread,
    unpack_trigrams,
)
from answermill.llm.ngram_trie import (
    ABSENT,
    SplitContextStats,
    SplitWordStats,
    Trie,
    Trigrams,
    count_trigrams,
    pair_keys,
)
from answermill.llm.task_files import memory_map_arrays, unique_file_path, write_arrays
from answermill.llm.vocabulary import (
    BOUNDARY_ID,
    count_words,
    quantise_logs,
    summarise_words,
)
from answermill.operators.skew import LookupTable
from answermill.sources.filesystem import qualify_path
from answermill.sources.scratch import LARGE_ROW_PARQUET_OPTIONS, ScratchFolder

# Kneser-Ney discounts for counts of one, two, and three or more.
DISCOUNTS = (0.85, 1.25, 1.5)

# Split at most this many of the largest contexts. Leaving the rest unsplit does not affect counts.
MAX_SPLIT_CONTEXTS = 2**18

_PARTIAL_COUNTS_SCHEMA = """
    ngram_order bigint, shard bigint, last bigint, word bigint, count bigint, home bigint,
    context bigint"""
_SHARDS_SCHEMA = "shard bigint, path string, n_trigrams bigint, n_bytes bigint"
_SCORE_SUMS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)
_SCORE_COLUMNS = ("n_tokens", "n_known", "unigram_score", "score")


def train_language_model(
    documents: DataFrame,
    folder: str,
    *,
    discounts: tuple[float, ...] = DISCOUNTS,
    shard_tokens: int = 1_500_000,
    max_common_words: int = 2**20,
) -> LanguageModel:
    """Train a model on all texts and write it to a new folder.

    Tokens are ASCII-lowercased words plus one end token per text; a null or empty text has only the
    end token. Texts are processed whole, regardless of length. Duplicate rows are each counted, and
    columns other than `text` do not affect the model. `max_common_words` limits the size of the
    broadcast table; rarer words keep their exact counts in the shards. Neither it nor
    `shard_tokens` affects scores beyond quantisation error. A model trained on empty input scores
    every text as 0.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    word_counts = count_words(documents)
    word_counts.write.parquet(f"{folder}/words")
    word_counts = spark.read.schema(word_counts.schema).parquet(f"{folder}/words")
    summary = summarise_words(word_counts, max_common_words)
    summary["n_shards"] = max(math.ceil(summary["n_tokens"] / shard_tokens), 1)
    router = ShardRouter(spark, summary, SplitContextStats())
    n_common = len(summary["counts"])
    split_words = SplitWordStats(*np.zeros((3, 1)), np.array(discounts))
    has_rare_words = summary["n_words"] > n_common

    def build_tries(batches: Batches) -> Batches:
        vocabulary = router.vocabulary
        for shard, messages in group_messages_by_key(batches, "shard"):
            by_order = {
                order: _merge_counts(order_messages, n_common, 2 * shard_tokens)
                for order, order_messages in group_messages_by_key(
                    messages, "ngram_order"
                )
            }
            trigrams, counts = by_order[3]
            split = (
                (split_words, router.contexts, *by_order[2]) if 2 in by_order else None
            )
            rare = None
            if 1 in by_order:
                words, rare_counts = by_order[1]
                rare = words.word, vocabulary.unigrams_of(rare_counts)
            trie = Trie.encode(
                trigrams, counts, vocabulary.unigrams(), discounts, split, rare
            )
            path = unique_file_path(f"{folder}/tries", ".trie")
            entry = [[shard], [path], [len(counts)], [write_arrays(path, trie)]]
            yield pa.record_batch(entry, ["shard", "path", "n_trigrams", "n_bytes"])

    with ScratchFolder(spark, "trigrams") as scratch:
        counts_df = router.send_counts(select_id_and_text(documents))
        if has_rare_words or router.splits_words:
            counts_df = scratch.store(counts_df, **LARGE_ROW_PARQUET_OPTIONS)
        if router.splits_words:
            router.contexts = _find_hot_contexts(counts_df, router, shard_tokens // 4)
        if len(router.contexts.pairs):
            # Materialise these rows, or each task that reads them needs a second Python worker.
            resharded_df = scratch.store(
                router.cut_again(counts_df.where("is_split"), 0),
                **LARGE_ROW_PARQUET_OPTIONS,
            )
            counts_df = counts_df.where("NOT is_split").union(resharded_df)
        if router.last_hop:
            counts_df = scratch.store(
                router.relay_counts(counts_df), **LARGE_ROW_PARQUET_OPTIONS
            )
        messages_df = counts_df
        if has_rare_words:
            required_df = _rare_words_by_shard(counts_df, n_common).join(
                word_counts, "word"
            )
            messages_df = messages_df.union(router.send_rows(required_df, "word"))
        if router.splits_words:
            partials = scratch.store(
                _extract_split_partial_counts(counts_df, router, 2 * shard_tokens)
            )
            shard_bigrams = scratch.store(_sum_bigrams(partials))
            bigrams = shard_bigrams.where("is_first")
            split_words = _summarise_successors(bigrams, "last", discounts)
            router.contexts = _with_context_stats(
                router.contexts, partials, bigrams, discounts
            )
            required_df = _bigrams_by_shard(shard_bigrams, bigrams)
            messages_df = messages_df.union(
                router.send_rows(required_df, "last", "word")
            )
        sharded_df = messages_df.repartition("shard").sortWithinPartitions(
            "shard", "ngram_order"
        )
        sharded_df.mapInArrow(build_tries, _SHARDS_SCHEMA).write.parquet(
            f"{folder}/shards"
        )
    router.shared.destroy()
    summary["split_words"] = split_words._asdict()
    summary["split_contexts"] = router.contexts._asdict() | {
        "sums": router.contexts.sums._asdict()
    }
    write_arrays(f"{folder}/summary.arrow", summary)
    return LanguageModel(spark, folder)


class LanguageModel:
    """A model loaded from storage. `n_tokens` is the number of training tokens."""

    def __init__(self, spark: SparkSession, folder: str):
        self._summary = memory_map_arrays(
            f"{qualify_path(spark, folder)}/summary.arrow"
        )
        self.shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
        self.n_tokens = self._summary["n_tokens"]
        self._split_words = SplitWordStats(**self._summary.pop("split_words"))
        self._contexts = SplitContextStats()
        if stored := self._summary.pop("split_contexts", None):
            self._contexts = SplitContextStats(
                **stored | {"sums": SplitWordStats(**stored["sums"])}
            )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, unigram_score, score) for each document.

        `score` is the log10 probability of the whole text under the model, and `unigram_score` is
        the equivalent baseline from exact word counts. `n_known` counts the tokens seen in
        training. A null or empty text is scored as just its end token. Rows with the same ID,
        including null, are summed into one. Other columns are ignored, and empty input gives empty
        output.
        """
        router = ShardRouter(documents.sparkSession, self._summary, self._contexts)
        split_words = self._split_words

        def score_batches(batches: Batches) -> Batches:
            unigrams = router.vocabulary.unigrams()
            for _, messages in group_messages_by_key(batches, "shard"):
                yield from (
                    _score_shard_trigrams(batch, router, unigrams, split_words)
                    for batch in messages
                )

        messages_df = router.send_texts(select_id_and_text(documents))
        messages_df = LookupTable(
            self.shards.select("shard", "path"), ["shard"]
        ).join_to(messages_df)
        replies_df = spread(messages_df).mapInArrow(
            score_batches, reply_schema(router.last_hop)
        )
        return (
            router.return_replies(replies_df)
            .mapInArrow(_aggregate_replies, _SCORE_SUMS_SCHEMA)
            .groupBy("doc_id")
            .agg(*(F.sum(name).alias(name) for name in _SCORE_COLUMNS))
        )


def _merge_counts(
    messages, n_common: int, buffer_limit: int
) -> tuple[Trigrams, np.ndarray]:
    """Sum a shard's counts, merging incrementally so its distinct trigrams bound memory use."""

    def merge_buffer() -> list[np.ndarray]:
        *symbols, counts = (np.concatenate(column) for column in zip(*buffer))
        buffer.clear()
        trigrams, counts = count_trigrams(Trigrams(*symbols), counts, n_common)
        return [*trigrams, counts]

    buffer = []
    for batch in messages:
        buffer.append(
            [decode_varints(batch[name]) for name in (*Trigrams._fields, "counts")]
        )
        if sum(len(chunk[0]) for chunk in buffer) > buffer_limit:
            buffer.append(merge_buffer())
            buffer_limit = max(buffer_limit, 2 * len(buffer[0][0]))
    *symbols, counts = merge_buffer()
    return Trigrams(*symbols), counts


def _rare_words_by_shard(counts_df: DataFrame, n_common: int) -> DataFrame:
    """Return distinct (shard, word) pairs for the rare words that end each shard's trigrams."""

    def extract_rare_words(batches: Batches) -> Batches:
        for batch in rebatch_messages(batches):
            shards = np.repeat(
                batch["shard"].to_numpy(), batch["n_trigrams"].to_numpy()
            )
            words = decode_varints(batch["word"])
            is_rare = words >= n_common
            yield pa.record_batch([shards[is_rare], words[is_rare]], ["shard", "word"])

    messages_df = counts_df.select("shard", "n_trigrams", "word")
    return messages_df.mapInArrow(
        extract_rare_words, "shard bigint, word bigint"
    ).distinct()


def _find_hot_contexts(
    counts_df: DataFrame, router: ShardRouter, limit: int
) -> SplitContextStats:
    """Find contexts of two split words that would send over `limit` count records to one shard."""

    def count_contexts(batches: Batches) -> Batches:
        for batch in rebatch_messages(batches):
            earlier = decode_varints(batch["earlier"])
            last = decode_varints(batch["last"])
            is_split = router.is_split(earlier)
            pairs = pair_keys(earlier[is_split], last[is_split])
            yield pa.record_batch(
                [*np.unique(pairs, return_counts=True)], ["pair", "n"]
            )

    hot_df = (
        counts_df.where("is_split")
        .select("n_trigrams", "earlier", "last")
        .mapInArrow(count_contexts, "pair bigint, n bigint")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > limit)
        .orderBy(F.desc("n"), "pair")
        .limit(MAX_SPLIT_CONTEXTS)
    )
    return SplitContextStats(
        np.array(sorted(row.pair for row in hot_df.collect()), np.int64)
    )


def _extract_split_partial_counts(
    counts_df: DataFrame, router: ShardRouter, buffer_limit: int
) -> DataFrame:
    """Return per-shard partial counts for bigrams of split words and trigrams of split contexts.

    `context` is the split-context index of a trigram's context, or of the bigram itself. For a
    bigram that is not a split context, `home` is the shard that stores it as a context.
    """

    def count_ngrams(batches: Batches) -> Batches:
        n_common = router.vocabulary.n_common
        for shard, messages in group_messages_by_key(batches, "shard"):
            trigrams, counts = _merge_counts(messages, n_common, buffer_limit)
            hot_idx, context_idx = router.contexts.find(trigrams.earlier, trigrams.last)
            yield build_batch(
                3, shard, trigrams.take(hot_idx), counts[hot_idx], context_idx
            )
            bigrams = trigrams._replace(earlier=np.full_like(counts, BOUNDARY_ID))
            bigrams, counts = count_trigrams(bigrams, np.ones_like(counts), n_common)
            hot_idx, context_idx = router.contexts.find(bigrams.last, bigrams.word)
            contexts = np.full_like(counts, ABSENT)
            contexts[hot_idx] = context_idx
            yield build_batch(2, shard, bigrams, counts, contexts)

    def build_batch(
        order: int, shard: int, ngrams: Trigrams, counts, contexts
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "ngram_order": np.full_like(counts, order),
                "shard": np.full_like(counts, shard),
                "last": ngrams.last,
                "word": ngrams.word,
                "count": counts,
                "home": router.homes(ngrams.last, ngrams.word).astype(np.int64),
                "context": contexts,
            }
        )

    sharded_df = (
        counts_df.where("is_split").repartition("shard").sortWithinPartitions("shard")
    )
    return sharded_df.mapInArrow(count_ngrams, _PARTIAL_COUNTS_SCHEMA)


def _sum_bigrams(partials: DataFrame) -> DataFrame:
    """Return each shard's bigrams of split words with their global continuation counts.

    Each trigram belongs to one shard, so per-shard counts of distinct preceding words are additive.
    A bigram has at most one row per shard, and exactly one of its rows is flagged `is_first`.
    `is_home` is true if its `home` shard has a row.
    """
    window = Window.partitionBy("last", "word")
    shard = F.col("shard")
    return partials.where("ngram_order = 2").select(
        *("shard", "last", "word", "home", "context"),
        F.sum("count").over(window).alias("count"),
        F.bool_or(shard == F.col("home")).over(window).alias("is_home"),
        (shard == F.min(shard).over(window)).alias("is_first"),
    )


def _bigrams_by_shard(shard_bigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Assign bigram totals to the shards that counted them and the one using them as a context."""
    home_df = bigrams.where(
        f"NOT is_home AND word != {BOUNDARY_ID} AND context = {ABSENT}"
    )
    columns = ["last", "word", "count"]
    return shard_bigrams.select("shard", *columns).union(
        home_df.select("home", *columns)
    )


def _with_context_stats(
    contexts: SplitContextStats,
    partials: DataFrame,
    bigrams: DataFrame,
    discounts: tuple[float, ...],
) -> SplitContextStats:
    """Return the split contexts with their corpus-wide statistics."""
    if not len(contexts.pairs):
        return contexts
    counts = (
        bigrams.where(F.col("context") != ABSENT).select("context", "count").toArrow()
    )
    continuations = np.zeros_like(contexts.pairs)
    continuations[counts["context"].to_numpy()] = counts["count"].to_numpy()
    sums = _summarise_successors(
        partials.where("ngram_order = 3"), "context", discounts
    )
    return SplitContextStats(contexts.pairs, continuations, sums)


def _summarise_successors(
    ngrams: DataFrame, key_col: str, discounts: tuple[float, ...]
) -> SplitWordStats:
    """Compute totals, back-off weights and end-token counts per split word or context.

    Spark only sums integers, so the result does not depend on aggregation order.
    """
    level = F.least("count", F.lit(len(discounts)))
    end_count = F.when(F.col("word") == BOUNDARY_ID, F.col("count")).otherwise(0)
    sums = (
        ngrams.groupBy(key_col, level)
        .agg(F.count("*"), F.sum("count"), F.sum(end_count))
        .collect()
    )
    totals, discount_mass, end_counts = np.zeros(
        (3, max(row[key_col] for row in sums) + 2)
    )
    for key, count, n_successors, total, n_ends in sorted(sums):
        totals[key] += total
        discount_mass[key] += n_successors * discounts[count - 1]
        end_counts[key] += n_ends
    weights = discount_mass / np.maximum(totals, 1)
    return SplitWordStats(totals, weights, end_counts, np.array(discounts))


def _score_shard_trigrams(
    messages: pa.RecordBatch,
    router: ShardRouter,
    unigrams: np.ndarray,
    split_words: SplitWordStats,
) -> pa.RecordBatch:
    """Compute one shard's partial scores for its trigrams, summed per document.

    Every token of a text is the last word of exactly one of its contexts, with the end token
    standing in for the start token. The baseline is therefore summed over last words, whose counts
    are local to this shard. The same applies to the unigrams of rare words and to the bigrams of
    split words, except for bigrams that end a text.
    """
    trigrams = unpack_trigrams(messages)
    vocabulary = router.vocabulary
    contexts = router.contexts
    is_rare = trigrams.last >= vocabulary.n_common
    counts = np.where(is_rare, 0, vocabulary.counts.take(trigrams.last, mode="clip"))
    is_split = split_words.holds(trigrams.last)
    follows_split = split_words.holds(trigrams.earlier) & (trigrams.last != BOUNDARY_ID)
    after_split = trigrams.take(np.flatnonzero(follows_split))
    missing_idx, context_idx = contexts.find(trigrams.earlier, trigrams.last)
    if path := messages["path"][0].as_py():
        trie = Trie(memory_map_arrays(path), unigrams)
        counts[is_rare] = trie.rare_counts(trigrams.last[is_rare])
        scores = trie.log_probabilities(trigrams, is_split)
        continuations = trie.continuations(after_split).astype(np.int64)
        rare_idx = np.flatnonzero(is_rare & ~follows_split)
        backoff_idx = rare_idx[~trie.has_contexts(trigrams.take(rare_idx))]
        scores[backoff_idx] += (
            vocabulary.unigrams_of(counts[backoff_idx]) - unigrams[-1]
        )
        is_missing = ~trie.has_contexts(trigrams.take(missing_idx))
        missing_idx = missing_idx[is_missing]
        context_idx = context_idx[is_missing]
    else:
        scores = np.where(is_split, 0, unigrams.take(trigrams.word, mode="clip"))
        continuations = np.zeros_like(after_split.last)
    # Apply a split context's back-off weight even in a shard that has none of its successors.
    scores[missing_idx] += quantise_logs(np.log10(contexts.sums.weights[context_idx]))
    hot_idx, context_idx = contexts.find(after_split.earlier, after_split.last)
    continuations[hot_idx] = contexts.continuations[context_idx]
    probs = 10 ** vocabulary.unigrams_of(counts[follows_split])
    probs = split_words.probabilities(after_split.earlier, continuations, probs)
    scores[follows_split] += quantise_logs(np.log10(probs))
    end_idx = np.flatnonzero(is_split & (trigrams.word == BOUNDARY_ID))
    last = trigrams.last[end_idx]
    probs = split_words.probabilities(
        last, split_words.end_counts[last].astype(int), 10 ** unigrams[BOUNDARY_ID]
    )
    scores[end_idx] += quantise_logs(np.log10(probs))
    # Round to multiples of 2**-36 so the floating-point sum does not depend on term order.
    baseline = np.rint(vocabulary.log_frequencies(counts) * 2**36) / 2**36
    return build_reply(messages.drop_columns("path"), counts == 0, baseline, scores)


def _aggregate_replies(batches: Batches) -> Batches:
    """Sum the partial scores from all shards by document within each block of texts."""
    for _, reply_batches in group_messages_by_key(batches, "sender"):
        replies = pa.concat_batches(list(reply_batches))
        (is_null_id, doc_ids), lengths = decode_manifest(replies)
        doc_ids = pa.array(doc_ids, mask=is_null_id == 1)
        n_unknown, *scores = decode_sums(replies)
        columns = [doc_ids, lengths, lengths - n_unknown.astype(np.int64), *scores]
        by_id = pa.table(columns, ["doc_id", *_SCORE_COLUMNS]).group_by(
            "doc_id", use_threads=False
        )
        totals = by_id.aggregate([(name, "sum") for name in _SCORE_COLUMNS])
        yield from totals.rename_columns(["doc_id", *_SCORE_COLUMNS]).to_batches()
