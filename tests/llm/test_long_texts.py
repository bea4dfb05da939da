"""Test that each pipeline stage fully processes a 20 MB text alongside null and duplicate ids."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from answermill.llm.queries import SEQUENCE_TOKENS, read_corpus_table
from tests.llm.corpus import FAKE_HEX_TOKEN, token_ids_crc32, generate_text, token_ids
from tests.support.compare import collect_rows

LONG_BYTES = 20_000_000
LONG_ID = 7
SHORT_ROWS = [
    (doc_id, generate_text(seed, 300))
    for doc_id, seed in [(1, 1), (1, 1), (2, 2), (2, 3), (None, 4), (None, 5)]
]


@pytest.fixture(scope="module")
def words():
    """Sample words uniformly so that trigrams rarely repeat, then append a fake secret."""
    vocabulary = sorted(
        {
            word.strip(string.punctuation).lower()
            for word in generate_text(0, 50_000).split()
        }
    )
    indices = np.random.default_rng(0).integers(len(vocabulary), size=LONG_BYTES // 9)
    return [f" {vocabulary[i]}" for i in indices.tolist()] + [f" {FAKE_HEX_TOKEN}"]


@pytest.fixture(scope="module")
def rows(words):
    assert len((text := "".join(words)).encode()) >= LONG_BYTES
    return [*SHORT_ROWS, (LONG_ID, text)]


@pytest.fixture(scope="module")
def apply(spark, rows, tmp_path_factory):
    data_dir, (ids, texts) = tmp_path_factory.mktemp("long"), zip(*rows)
    # Give the long text its own language so that it is not treated as an outlier.
    languages = ["en"] * len(SHORT_ROWS) + ["long"]
    sources = ["web"] * len(rows)
    table = pa.table(
        {"doc_id": ids, "text": texts, "lang": languages, "source": sources}
    )
    pq.write_table(table, data_dir / "documents.parquet")
    return lambda stage: stage(
        spark, read_corpus_table(spark, str(data_dir)), str(data_dir)
    )


def assert_texts_equal(result, expected):
    """Compare texts by hash to keep failure output short."""
    actual = collect_rows(result.select("doc_id", "text"))
    assert Counter((doc_id, hash(text)) for doc_id, text in actual) == Counter(
        (doc_id, hash(text)) for doc_id, text in expected
    )


def test_quality_filter_keeps_long_text(apply, rows):
    assert_texts_equal(apply(corpus_pipeline.filter_quality), rows)


def test_deduplicate_removes_only_the_duplicate_row(apply, rows):
    assert_texts_equal(apply(corpus_pipeline.deduplicate), set(rows))


def test_redacts_secret_at_end_of_long_text(apply, rows):
    redacted = [
        (doc_id, text.replace(FAKE_HEX_TOKEN, "[REDACTED]")) for doc_id, text in rows
    ]
    assert_texts_equal(apply(corpus_pipeline.redact_secrets), redacted)


def test_single_source_mix_keeps_every_row_once(apply, rows):
    assert_texts_equal(apply(corpus_pipeline.mix), rows)


def test_every_token_is_packed_exactly_once(apply, words):
    # No token spans two words, so the expected ids can be computed word by word.
    expected_ids = [token_id for word in words for token_id in token_ids(word)[:-1]] + [
        *token_ids("")
    ]
    segments = apply(corpus_pipeline.pack_sequences).orderBy("start").collect()
    packed_counts = Counter()
    for segment in segments:
        assert segment.offset + segment.length <= SEQUENCE_TOKENS
        if segment.doc_id == LONG_ID:
            assert segment.start == packed_counts[LONG_ID]
            assert segment.ids_crc32 == token_ids_crc32(
                expected_ids[segment.start : segment.start + segment.length]
            )
        packed_counts[segment.doc_id] += segment.length
    expected_counts = Counter(
        doc_id for doc_id, text in SHORT_ROWS for _ in token_ids(text)
    )
    assert packed_counts == expected_counts + Counter({LONG_ID: len(expected_ids)})
