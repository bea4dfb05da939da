import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from answermill.llm import language_model, ngram_routes, queries
from answermill.llm.corpus import select_id_and_text
from answermill.llm.language_model import DISCOUNTS, LanguageModel, train_language_model
from answermill.llm.ngram_trie import SplitContextStats, Trie, Trigrams, count_trigrams
from answermill.llm.vocabulary import count_words, summarise_words
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    create_documents_with_bad_ids,
    split_words,
)

END_TOKEN = " "

# Maximum quantization error in a token's log10 probability.
QUANTIZATION_STEP = 0.02


def extract_trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *split_words(text, lower=True), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated Kneser-Ney smoothing."""

    def __init__(self, texts):
        counts = Counter(
            trigram for text in texts for trigram in extract_trigrams(text)
        )
        self.words = Counter()
        self.following = defaultdict(Counter)
        for (prev2, prev1, word), count in counts.items():
            self.words[word] += count
            self.following[prev2, prev1][word] += count
            self.following[prev1][word] += 1
        self.n_tokens = self.words.total()
        self.sums = {
            context: (
                successors.total(),
                sum(DISCOUNTS[min(n, 3) - 1] for n in successors.values()),
            )
            for context, successors in self.following.items()
        }

    def frequency(self, word):
        return (self.words[word] + 0.5) / (self.n_tokens + 0.5 * (len(self.words) + 1))

    def probability(self, prev2, prev1, word):
        prob = self.frequency(word)
        for context in (prev1, (prev2, prev1)):
            if context in self.sums:
                count, (total, discount_mass) = (
                    self.following[context][word],
                    self.sums[context],
                )
                prob = (
                    count
                    - (count and DISCOUNTS[min(count, 3) - 1])
                    + discount_mass * prob
                ) / total
        return prob


def assert_baseline(row, model, text):
    words = [word for *_, word in extract_trigrams(text)]
    assert (row.n_tokens, row.n_known) == (
        len(words),
        sum(word in model.words for word in words),
    )
    baseline = math.fsum(math.log10(model.frequency(word)) for word in words)
    assert row[-2] == pytest.approx(baseline, rel=1e-10)


def assert_scores_match_reference(spark, folder, train_texts, eval_texts, **options):
    model = train_language_model(
        create_documents_df(spark, train_texts), str(folder / "model"), **options
    )
    reference = ReferenceModel(train_texts)
    rows = sorted(model.score(create_documents_df(spark, eval_texts)).collect())
    for row, text in zip(rows, eval_texts, strict=True):
        assert_baseline(row, reference, text)
        expected = sum(
            math.log10(reference.probability(*trigram))
            for trigram in extract_trigrams(text)
        )
        assert row.score == pytest.approx(
            expected, abs=QUANTIZATION_STEP * row.n_tokens
        ), text
    return model, rows


def generate_short_texts(seed, n_texts):
    """Generate texts of Zipf-distributed words, kept short so that errors cannot cancel out."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(1, 900)]
    weights = [n**-1.3 for n in range(1, 900)]
    return [" ".join(rng.choices(words, weights, k=n % 7)) for n in range(n_texts)]


def test_scores_match_reference_model(spark, corpus_dir, texts):
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    reference = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    rows = queries.score_documents(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.n_tokens,
        )
        assert_baseline(row, reference, texts[row.doc_id])
        expected = sum(
            math.log10(reference.probability(*t))
            for t in extract_trigrams(texts[row.doc_id])
        )
        assert row.score == pytest.approx(
            expected, abs=QUANTIZATION_STEP * row.n_tokens
        )


def test_sharded_model_with_rare_words_has_exact_counts_and_learns_word_order(
    spark, tmp_path
):
    rng = random.Random(0)
    phrases = [generate_text(seed, 9) for seed in range(150)]
    texts = [" ".join(rng.choices(phrases, k=12)) + f" once{n}" for n in range(220)]
    model_dir = str(tmp_path / "model")
    train_df = create_documents_df(spark, texts[:200])
    train_language_model(train_df, model_dir, shard_tokens=500, max_common_words=40)
    shuffled = [
        " ".join(rng.sample(text.split(), len(text.split()))) for text in texts[200:]
    ]
    model = LanguageModel(spark, model_dir)
    reference = ReferenceModel(texts[:200])
    eval_texts = texts[200:] + shuffled
    rows = sorted(model.score(create_documents_df(spark, eval_texts)).collect())
    assert model.shards.count() > 30
    for row, text in zip(rows, eval_texts, strict=True):
        assert_baseline(row, reference, text)
    assert all(row.score > row.unigram_score / 2 for row in rows[:20])
    assert all(row.score < row.unigram_score * 0.9 for row in rows[20:])


@pytest.mark.parametrize("shard_tokens", [20, 1000, 10**6])
def test_scores_are_independent_of_shard_size(spark, tmp_path, shard_tokens):
    train_texts = generate_short_texts(0, 2000)
    eval_texts = [
        *train_texts[:200],
        *generate_short_texts(1, 400),
        "w1 unseen w1",
        "unseen w1 w2",
        None,
    ]
    assert_scores_match_reference(
        spark, tmp_path, train_texts, eval_texts, shard_tokens=shard_tokens
    )


@pytest.mark.parametrize(("max_common_words", "shard_tokens"), [(0, 10**6), (5, 200)])
def test_rare_and_unseen_words_are_scored_by_their_own_counts(
    spark, tmp_path, max_common_words, shard_tokens
):
    texts = generate_short_texts(0, 2100)
    train_texts = [" ".join(texts[i : i + 7]) for i in range(0, len(texts), 7)]
    eval_texts = [
        *train_texts[:20],
        *generate_short_texts(1, 400),
        "unseen",
        "unseen w9",
        "w9 unseen",
        "w1 unseen",
    ]
    options = {"max_common_words": max_common_words, "shard_tokens": shard_tokens}
    assert_scores_match_reference(spark, tmp_path, train_texts, eval_texts, **options)


def test_skewed_context_is_balanced_across_shards(spark, tmp_path):
    train_texts = [f"of the w{n % 1900}" for n in range(2000)]
    eval_texts = [
        *train_texts[::40],
        "of the unseen",
        "of the",
        "of the of the w3",
        "the w3",
        "w3 of",
        "",
    ]
    model, _ = assert_scores_match_reference(
        spark, tmp_path, train_texts, eval_texts, shard_tokens=400
    )
    sizes = [row.n_trigrams for row in model.shards.collect()]
    assert len(sizes) == 20 and max(sizes) < 2 * np.mean(sizes)


def test_multi_hop_and_direct_routing_give_identical_scores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(language_model, "MAX_SPLIT_CONTEXTS", 3)
    train_texts = generate_short_texts(0, 1000)
    eval_texts = [
        *train_texts[:100],
        *generate_short_texts(1, 200),
        "w1 unseen w1",
        None,
    ]
    options = {"shard_tokens": 100, "max_common_words": 60}
    _, direct = assert_scores_match_reference(
        spark, tmp_path / "direct", train_texts, eval_texts, **options
    )
    monkeypatch.setattr(ngram_routes, "FAN_OUT", 4)
    model, relayed = assert_scores_match_reference(
        spark, tmp_path / "relayed", train_texts, eval_texts, **options
    )
    assert model.shards.count() > 4**2 and relayed == direct


def test_shuffle_rows_per_block_are_bounded_by_fan_out(spark):
    texts = select_id_and_text(
        create_documents_df(spark, [" ".join(map(str, range(30_000)))])
    )
    summary = summarise_words(count_words(texts), 100)
    for n_shards in (10**5, 10**7, 10**9):
        router = ngram_routes.ShardRouter(
            spark, summary | {"n_shards": n_shards}, SplitContextStats()
        )
        assert (
            router.send_counts(texts).where("NOT is_split").count()
            <= ngram_routes.FAN_OUT
        )


def test_probabilities_sum_to_one_for_every_context():
    rng = np.random.default_rng(0)
    symbols = np.append(np.arange(20), 2**62 + np.arange(10))
    stream = symbols[rng.zipf(1.4, 5000) % 29]
    trigram_counts = count_trigrams(
        Trigrams(stream[:-2], stream[1:-1], stream[2:]), np.ones(4998, int), 20
    )
    unigrams = np.full(21, np.log10(1 / 30))
    trie = Trie(Trie.encode(*trigram_counts, unigrams, DISCOUNTS), unigrams)
    all_trigrams = Trigrams(
        *(axis.ravel() for axis in np.meshgrid(symbols, symbols, symbols))
    )
    totals = (10 ** trie.log_probabilities(all_trigrams)).reshape(-1, 30).sum(axis=1)
    assert np.abs(np.log10(totals)).max() < QUANTIZATION_STEP


def test_duplicate_ids_are_aggregated_and_empty_model_scores_zero(spark, tmp_path):
    documents = create_documents_with_bad_ids(spark)
    scores = train_language_model(documents.limit(0), str(tmp_path / "model")).score(
        documents
    )
    assert set(map(tuple, scores.collect())) == {
        (n, 162, 0, 0.0, 0.0) for n in (1, 2, None)
    }
