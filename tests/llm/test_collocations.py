"""Test phrase counts and scores against a reference that counts n-grams as plain strings."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from answermill.llm import queries
from answermill.llm.collocations import (
    PhraseCounts,
    select_top_phrases,
    count_phrases,
    score_phrases,
)
from answermill.llm.packed_shuffle import CELL_SCHEMA, PackedShuffle
from answermill.llm.phrase_blocks import PhraseBlock, RollingHash
from answermill.runtime import create_small_df
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_rows,
    create_documents_with_bad_ids,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.faults import inject_task_failures


def reference_ngram_counts(rows, max_words=5):
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(r"[^\x20\x09]+", segment.decode())
            for n in range(1, max_words + 1):
                phrases = zip(*(words[k:] for k in range(n)))
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def reference_ranking(rows, min_count, limit, absorbed_percent=100):
    counts = reference_ngram_counts(rows)
    totals = Counter()
    absorbed = set()
    scored_by_lang = {}
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = {
        key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1
    }
    for (lang, words), a in candidates.items():
        subphrases = {
            words[i:j] for i in range(len(words)) for j in range(i + 2, len(words) + 1)
        }
        subphrases = [(lang, subphrase) for subphrase in subphrases - {words}]
        absorbed.update(
            key for key in subphrases if 100 * a >= absorbed_percent * counts[key]
        )
    for lang, words in candidates.keys() - absorbed:
        a, n = counts[lang, words], totals[lang]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (1000 * a * n // (x * y), k, x, y) for k, x, y in splits
        )
        scored_by_lang.setdefault(lang, []).append(
            (" ".join(words), a, left, right, n, score)
        )
    return [
        (lang, rank, *row)
        for lang, scored in scored_by_lang.items()
        for rank, row in enumerate(
            sorted(scored, key=lambda r: (-r[5], -r[1], r[0]))[:limit], 1
        )
    ]


def get_frequent_ngrams(rows, min_count, max_words=5):
    counts = reference_ngram_counts(rows, max_words).items()
    return [(lang, " ".join(words), n) for (lang, words), n in counts if n >= min_count]


@pytest.fixture(scope="module")
def babble():
    rng = random.Random(1)
    tokens = [
        *"a A b c é É 😀 \x00 new_york".split(" "),
        "NEW york City",
        *" \t.,\n\x0b ",
    ]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(200))) for _ in range(80)]
    texts += [None, "", "...", "x " * 30, "x " * 30, "one"]
    return [(text, rng.choice(["en", "de", "und", "", None])) for text in texts]


def test_mine_collocations_matches_reference(spark, corpus_dir):
    rows = [(row["text"], row["lang"]) for row in read_rows(corpus_dir)]
    result = queries.mine_collocations(spark, corpus_dir)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert [dtype for _, dtype in result.drop("lang", "phrase").dtypes] == [
        "bigint"
    ] * 6
    assert_rows(result, reference_ranking(rows, 100, 2000))


@pytest.mark.parametrize("absorbed_percent", [100, 40])
def test_ranking_with_ties_and_absorbed_phrases(spark, babble, absorbed_percent):
    counts = count_phrases(
        create_small_df(spark, babble, "text string, lang string"), min_count=2
    )
    ranked = select_top_phrases(
        score_phrases(counts, absorbed_percent=absorbed_percent), 150
    )
    assert_rows(ranked, reference_ranking(babble, 2, 150, absorbed_percent))


@pytest.mark.parametrize("fingerprint_bits", [1, 7, 62])
def test_counts_are_unaffected_by_hash_collisions_blocks_and_retries(
    spark, babble, fingerprint_bits
):
    documents = inject_task_failures(
        create_small_df(spark, babble, "text string, lang string").coalesce(2)
    )
    options = {
        "max_words": 3,
        "block_bytes": 2000,
        "fingerprint_bits": fingerprint_bits,
    }
    assert_rows(
        count_phrases(documents, min_count=4, **options).phrases,
        get_frequent_ngrams(babble, 4, 3),
    )


def test_counts_include_duplicate_rows_and_null_ids(spark):
    documents = create_documents_with_bad_ids(spark)
    expected = get_frequent_ngrams(collect_rows(documents.select("text", "lang")), 2)
    assert_rows(count_phrases(documents, min_count=2).phrases, expected)


def test_text_larger_than_block_size_is_fully_counted(spark):
    counts = count_phrases(
        create_documents_df(spark, ["to and fro " * 500_000]), max_words=2
    )
    expected = [
        (phrase, 500_000) for phrase in ("to", "and", "fro", "to and", "and fro")
    ]
    assert_rows(counts.phrases.drop("lang"), [*expected, ("fro to", 499_999)])


def test_scores_are_exact_beyond_64_bits(spark):
    a = 10**13 + 1
    left = 3 * 10**13 + 7
    right = 10**14 + 3
    n = 10**15 + 37
    rows = [("en", "x y", a), ("en", "x", left), ("en", "y", right)]
    counts = PhraseCounts(
        create_small_df(spark, rows, "lang string, phrase string, count bigint"),
        create_small_df(spark, [("en", n)], "lang string, n bigint"),
    )
    assert score_phrases(counts).first().score == 1000 * a * n // (left * right)


def test_rolling_hash_is_offset_independent_and_order_sensitive():
    rolling_hash = RollingHash(np.array([5, 6, 7, 5, 6, 6, 5], np.uint64))
    first, repeated, swapped = rolling_hash.between(
        np.array([0, 3, 5]), np.array([2, 5, 7])
    )
    assert first == repeated != swapped


def test_block_emits_one_record_per_distinct_phrase():
    texts = [generate_text(1, 50)] * 1000
    block = PhraseBlock.of(pa.array(texts), pa.array(["en"] * len(texts)))
    assert block.fingerprints(5, 40).shape[1] == len(
        reference_ngram_counts([(texts[0], "en")])
    )


def test_multi_level_shuffle_groups_records_by_bucket(spark):
    records = np.random.default_rng(0).integers(0, [[2**20], [2**62]], (2, 5000))
    shuffle = PackedShuffle(2, key_bits=20, bucket_bits=7, n_tasks=3, fan_out_bits=3)
    batches = [
        shuffle.cells(part[:, np.argsort(part[0])])
        for part in np.split(records, 5, axis=1)
    ]
    assert {len(batch) for batch in batches} == {8}
    cells_df = spark.createDataFrame(pa.Table.from_batches(batches), CELL_SCHEMA)
    buckets = list(shuffle.buckets(shuffle.deliver(cells_df).toArrow().to_batches()))
    assert sorted(row["bucket"] for row, _ in buckets) == list(range(128))
    for row, bucket_records in buckets:
        expected = records[:, records[0] >> 13 == row["bucket"]]
        assert sorted(bucket_records.T.tolist()) == sorted(expected.T.tolist())
