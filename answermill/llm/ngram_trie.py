"""One shard of a trigram model, stored as an Elias-Fano trie (after Pibiri and Venturini, 2017).

A trigram is (earlier, last, word): two context words and the word that follows. The root level
holds the last words. Each root has two sets of children: its successors, with bigram probabilities,
and its earlier words, with back-off weights. Trigrams are children of the latter, and their words
are stored relative to the context, as an index into the successors of the last word.

Words are encoded as symbols: the rank of a common word or the hash of a rare word. Each shard
assigns its rare words dense ids after those of the common words.

A split word has only some of its contexts in any one shard, so the caller supplies its global
bigram counts. A context whose earlier word is split is itself such a bigram, and stores that count.
Likewise, a split context has only some of its successors in a shard, so the caller supplies its
global sums.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from answermill.llm.arrays import (
    distinct,
    lengths_to_offsets,
    find_runs,
    search_hashes,
    sort_with_indices,
)
from answermill.llm.bits import DirectlyAddressableCodes, EliasFano
from answermill.llm.vocabulary import BOUNDARY_ID

ABSENT = -1

_RANK_RADIX = 2**31


class Trigrams(NamedTuple):
    """Parallel arrays of symbols."""

    earlier: np.ndarray
    last: np.ndarray
    word: np.ndarray

    def take(self, indices: np.ndarray) -> Trigrams:
        """Return the trigrams at the given indices."""
        return Trigrams(*(column[indices] for column in self))


class SplitWordStats(NamedTuple):
    """Corpus-wide statistics for words whose contexts are split across shards.

    The per-word arrays are indexed by rank and are zero for other words. They hold the sum of a
    word's continuation counts, its back-off weight, and the continuation count of the end token
    after it.
    """

    totals: np.ndarray
    weights: np.ndarray
    end_counts: np.ndarray
    discounts: np.ndarray

    def holds(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the words that are split."""
        return (self.totals > 0).take(symbols, mode="clip")

    def probabilities(
        self, last: np.ndarray, counts: np.ndarray, lower_probs: np.ndarray
    ) -> np.ndarray:
        """Compute P(word | last) from bigram continuation counts and unigram probabilities."""
        discount = np.append(0, self.discounts).take(counts, mode="clip")
        return (counts - discount) / self.totals[last] + self.weights[
            last
        ] * lower_probs


class SplitContextStats(NamedTuple):
    """Corpus-wide statistics for contexts whose successors are split across shards.

    `pairs` holds their sorted `pair_keys`. The other fields are aligned with it and hold each
    context's continuation count as a bigram and the sums over its trigrams.
    """

    pairs: np.ndarray = np.zeros(0, np.int64)
    continuations: np.ndarray = np.zeros(0, np.int64)
    sums: SplitWordStats = SplitWordStats(*np.zeros((4, 1)))

    def find(
        self, earlier: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices of the split contexts and their positions in `pairs`."""
        max_rank = np.max(np.divmod(self.pairs, _RANK_RADIX), initial=ABSENT)
        candidates = np.flatnonzero((earlier <= max_rank) & (last <= max_rank))
        keys = pair_keys(earlier[candidates], last[candidates])
        positions = np.searchsorted(self.pairs, keys)
        is_found = np.append(self.pairs, ABSENT)[positions] == keys
        return candidates[is_found], positions[is_found]


def pair_keys(earlier: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Encode each pair of common words as a single integer key."""
    return earlier * _RANK_RADIX + last


def count_trigrams(
    trigrams: Trigrams, counts: np.ndarray, n_common: int
) -> tuple[Trigrams, np.ndarray]:
    """Return the distinct trigrams, sorted by (last, earlier, word), and their summed counts."""
    id_map = _DenseIdMap.of(trigrams, n_common)
    keys = id_map.ids(trigrams.last) * id_map.size + id_map.ids(trigrams.earlier)
    if id_map.size**3 >= 2**63:
        _, keys, _ = distinct(keys)
    keys = keys * id_map.size + id_map.ids(trigrams.word)
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    return trigrams.take(order[starts]), np.add.reduceat(counts[order], starts)


class Trie:
    """A stored shard. `unigrams` holds log10 probabilities of common words, then of unseen ones."""

    @staticmethod
    def encode(
        trigrams: Trigrams,
        counts: np.ndarray,
        unigrams: np.ndarray,
        discounts,
        split_stats: (
            tuple[SplitWordStats, SplitContextStats, Trigrams, np.ndarray] | None
        ) = None,
        rare_unigrams: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> dict:
        """Apply interpolated Kneser-Ney smoothing to the output of `count_trigrams` and encode it.

        `split_stats` holds the split-word and split-context statistics, the sorted split-word
        bigrams that these trigrams start or end with, and those bigrams' corpus-wide continuation
        counts. `rare_unigrams` holds the rare words that these trigrams end with and their log10
        probabilities.
        """
        n_common = len(unigrams) - 1
        id_map = _DenseIdMap.of(trigrams, n_common)
        root_starts, lengths = find_runs(trigrams.last)
        root = np.repeat(np.arange(len(lengths)), lengths)
        root_ids = id_map.ids(trigrams.last[root_starts])
        context_starts, lengths = find_runs(
            root * id_map.size + id_map.ids(trigrams.earlier)
        )
        context = np.repeat(np.arange(len(lengths)), lengths)
        pairs = root * id_map.size + id_map.ids(trigrams.word)
        pairs, bigram, n_contexts = distinct(pairs)
        bigram_root, bigram_word = np.divmod(pairs, id_map.size)
        earlier = id_map.ids(trigrams.earlier[context_starts])

        log_probs_by_id = np.pad(unigrams, (0, len(id_map.rare_words)), "edge")
        if rare_unigrams:
            symbols, log_probs = rare_unigrams
            log_probs_by_id[id_map.ids(symbols)] = log_probs
        unigram_probs = 10 ** log_probs_by_id[bigram_word]
        bigram_probs, root_weights = _interpolate(
            n_contexts, bigram_root, unigram_probs, discounts
        )
        continuations = np.zeros_like(earlier)
        if split_stats:
            split_words, split_contexts, global_bigrams, global_counts = split_stats
            keys = global_bigrams.last * id_map.size + id_map.ids(global_bigrams.word)

            def lookup_counts(first: np.ndarray, second: np.ndarray) -> np.ndarray:
                return global_counts[
                    np.searchsorted(keys, first * id_map.size + second)
                ]

            is_split = split_words.holds(root_ids)
            root_weights[is_split] = split_words.weights[root_ids[is_split]]
            rows = is_split[bigram_root]
            last = root_ids[bigram_root[rows]]
            bigram_probs[rows] = split_words.probabilities(
                last, lookup_counts(last, bigram_word[rows]), unigram_probs[rows]
            )
            last = root_ids[root[context_starts]]
            needs_count = split_words.holds(earlier) & (last != BOUNDARY_ID)
            split_idx, positions = split_contexts.find(earlier, last)
            needs_count[split_idx] = False
            continuations[needs_count] = lookup_counts(
                earlier[needs_count], last[needs_count]
            )
        levels = {
            "roots": _TrieLevel.encode(np.zeros_like(root_ids), root_ids, root_weights),
            "bigrams": _TrieLevel.encode(bigram_root, bigram_word, bigram_probs),
            "continuations": DirectlyAddressableCodes.encode(
                continuations, (1, 3, 4, 8)
            ),
        }
        trigram_probs, context_weights = _interpolate(
            counts, context, bigram_probs[bigram], discounts
        )
        if split_stats:
            context_weights[split_idx] = split_contexts.sums.weights[positions]
            rows, positions = split_contexts.find(trigrams.earlier, trigrams.last)
            trigram_probs[rows] = split_contexts.sums.probabilities(
                positions, counts[rows], bigram_probs[bigram[rows]]
            )
        levels["contexts"] = _TrieLevel.encode(
            root[context_starts], earlier, context_weights
        )
        levels["trigrams"] = _TrieLevel.encode(
            context, bigram - find_runs(bigram_root)[0][root], trigram_probs
        )

        word_counts = np.zeros(id_map.size, np.int64)
        word_counts[root_ids] = np.add.reduceat(counts, root_starts)
        rare_counts = word_counts[n_common:]
        rare_counts = rare_counts.astype(np.min_scalar_type(rare_counts.max()))
        return levels | {"rare_words": id_map.rare_words, "rare_counts": rare_counts}

    def __init__(self, encoded: dict, unigrams: np.ndarray):
        self._unigrams = unigrams
        self._rare_counts = encoded["rare_counts"]
        self._numbering = _DenseIdMap(len(unigrams) - 1, encoded["rare_words"])
        self._roots = _TrieLevel(encoded["roots"])
        self._bigrams = _TrieLevel(encoded["bigrams"])
        self._contexts = _TrieLevel(encoded["contexts"])
        self._trigrams = _TrieLevel(encoded["trigrams"])
        self._continuations = DirectlyAddressableCodes(encoded["continuations"])

    def rare_counts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the training counts of rare words whose contexts belong to this shard."""
        return self._rare_counts[
            self._numbering.ids(symbols) - self._numbering.n_common
        ]

    def has_contexts(self, trigrams: Trigrams) -> np.ndarray:
        """Return a mask of the trigrams whose (earlier, last) context was seen in training."""
        return self._find_contexts(trigrams) != ABSENT

    def continuations(self, trigrams: Trigrams) -> np.ndarray:
        """Return the number of distinct words preceding each context starting with a split word."""
        contexts = self._find_contexts(trigrams)
        return np.where(
            contexts == ABSENT, 0, self._continuations.at(np.maximum(contexts, 0))
        )

    def log_probabilities(
        self, trigrams: Trigrams, is_split: np.ndarray | None = None
    ) -> np.ndarray:
        """Return log10 P(word | earlier, last) from the longest stored n-gram and back-off weights.

        Where `is_split` marks the last word, log10 P(word | last) is subtracted, because no single
        shard can compute it for every word. A rare word that never followed the last word is scored
        as unseen, since only its own shard has its count.
        """
        size = self._numbering.size
        earlier, last, word = map(self._numbering.ids, trigrams)
        contexts, order = sort_with_indices(last * size + earlier)
        last, word = contexts // size, word[order]
        starts, lengths = find_runs(last)
        root = np.repeat(
            self._roots.find(np.zeros_like(starts), last[starts])[0], lengths
        )

        pairs, pair_idx, _ = distinct(root * size + word)
        pair_root, pair_word = np.divmod(pairs, size)
        bigram, sibling_idx = self._bigrams.find(pair_root, pair_word)
        unigram_scores = self._unigrams[np.minimum(pair_word, self._numbering.n_common)]
        bigram_scores = self._bigrams.weights(
            bigram, self._roots.weights(pair_root) + unigram_scores
        )

        starts, lengths = find_runs(contexts)
        context = np.repeat(
            self._contexts.find(root[starts], contexts[starts] % size)[0], lengths
        )
        trigram, _ = self._trigrams.find(context, sibling_idx[pair_idx])
        bigram_scores = bigram_scores[pair_idx]
        trigram_scores = self._trigrams.weights(
            trigram, self._contexts.weights(context) + bigram_scores
        )
        log_probs = np.empty(len(order))
        log_probs[order] = (
            trigram_scores
            if is_split is None
            else trigram_scores - bigram_scores * is_split[order]
        )
        return log_probs

    def _find_contexts(self, trigrams: Trigrams) -> np.ndarray:
        size = self._numbering.size
        to_ids = self._numbering.ids
        contexts, inverse, _ = distinct(
            to_ids(trigrams.last) * size + to_ids(trigrams.earlier)
        )
        last, earlier = np.divmod(contexts, size)
        starts, lengths = find_runs(last)
        root = np.repeat(
            self._roots.find(np.zeros_like(starts), last[starts])[0], lengths
        )
        return self._contexts.find(root, earlier)[0][inverse]


class _DenseIdMap:
    """Maps symbols to dense ids: common words, known rare words, then one id for all others."""

    @staticmethod
    def of(trigrams: Trigrams, n_common: int) -> _DenseIdMap:
        rare_symbols = np.sort(
            np.concatenate([column[column >= n_common] for column in trigrams])
        )
        return _DenseIdMap(n_common, rare_symbols[find_runs(rare_symbols)[0]])

    def __init__(self, n_common: int, rare_words: np.ndarray):
        self.n_common = n_common
        self.rare_words = rare_words
        self.size = n_common + len(rare_words) + 1

    def ids(self, symbols: np.ndarray) -> np.ndarray:
        rare_idx = np.flatnonzero(symbols >= self.n_common)
        positions = search_hashes(self.rare_words, symbols[rare_idx])
        is_found = np.append(self.rare_words, ABSENT)[positions] == symbols[rare_idx]
        ids = symbols.copy()
        ids[rare_idx] = np.where(is_found, self.n_common + positions, self.size - 1)
        return ids


class _TrieLevel:
    """The sorted children of every node in the parent level, each with a quantised weight.

    Pointers delimit each parent's children. Child ids are offset by the previous parent's last
    value, so the whole level forms one increasing sequence.
    """

    CHUNK = 2**15

    @staticmethod
    def encode(parents: np.ndarray, ids: np.ndarray, probabilities: np.ndarray) -> dict:
        pointers = np.append(find_runs(parents)[0], len(parents))
        bases = lengths_to_offsets(ids[pointers[1:] - 1] + 1)
        log_probs = np.log10(probabilities)
        # A quantisation step with few significant bits keeps sums of weights exact in any order.
        step = min(math.floor(log_probs.min() / 255 * 2**12), -1) / 2**12
        return {
            "pointers": EliasFano.encode(pointers),
            "values": EliasFano.encode(np.append(0, bases[parents] + ids + 1)),
            "codes": np.rint(log_probs / step).astype(np.uint8),
            "step": step,
        }

    def __init__(self, encoded: dict):
        self._pointers = EliasFano(encoded["pointers"])
        self._values = EliasFano(encoded["values"])
        self._codes = encoded["codes"]
        self._step = encoded["step"]

    def weights(
        self, nodes: np.ndarray, default: np.ndarray | float = 0.0
    ) -> np.ndarray:
        return np.where(nodes == ABSENT, default, self._codes[nodes] * self._step)

    def find(
        self, parents: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each child's node index and its index among its siblings, or `ABSENT`."""
        nodes, sibling_idx = np.full((2, len(ids)), ABSENT)
        candidates = np.flatnonzero((parents != ABSENT) & (ids != ABSENT))
        for start in range(0, len(candidates), self.CHUNK):
            chunk = candidates[start : start + self.CHUNK]
            starts, lengths = find_runs(parents[chunk])
            run_parents = parents[chunk[starts]]
            first = self._pointers[run_parents]
            stop = self._pointers[run_parents + 1]
            targets = np.repeat(self._values[first], lengths) + ids[chunk] + 1
            positions, is_found = self._values.successor(targets)
            is_found &= positions <= np.repeat(stop, lengths)
            nodes[chunk] = np.where(is_found, positions - 1, ABSENT)
            sibling_idx[chunk] = np.where(
                is_found, positions - 1 - np.repeat(first, lengths), ABSENT
            )
        return nodes, sibling_idx


def _interpolate(
    counts, contexts, lower_probs, discounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return interpolated discounted probabilities and each context's back-off weight."""
    discount = np.array(discounts)[np.minimum(counts, len(discounts)) - 1]
    totals = np.bincount(contexts, counts)
    weights = np.bincount(contexts, discount) / totals
    return (counts - discount) / totals[contexts] + weights[
        contexts
    ] * lower_probs, weights
