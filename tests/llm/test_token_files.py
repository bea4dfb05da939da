import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from answermill.llm import queries, token_files, tokens
from tests.llm.corpus import (
    token_ids_crc32,
    create_documents_df,
    generate_text,
    token_ids,
    create_documents_with_bad_ids,
)
from tests.support import compare
from tests.support.compare import assert_rows

TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\x0b\x1f́̌क़ΣİJ.!^#", "'s", "'S", "<|endoftext|>", "<|ENDOFTEXT|>", "The"]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join), min_size=1
)


def test_documents_round_trip_in_order(spark, corpus_dir, texts):
    expected, start = [], 0
    for doc_id in sorted(texts):
        ids = token_ids(texts[doc_id])
        expected.append((doc_id, start, len(ids), token_ids_crc32(ids)))
        start += len(ids)
    assert_rows(queries.store_token_ids(spark, corpus_dir), expected)


def test_random_access_across_files_with_null_and_duplicate_ids(spark, tmp_path):
    documents_df = create_documents_with_bad_ids(spark)
    manifest_df = token_files.write_token_files(
        documents_df,
        str(tmp_path / "tokens"),
        queries.tokenizer_path(),
        end_id=2,
        chunk_bits=(3, 2),
        text_bytes_per_file=1,
    )
    stored_rows = token_files.read_documents(manifest_df).orderBy("start").collect()
    stored_token_ids = [
        tuple(np.frombuffer(row.token_ids, "<u4").tolist()) for row in stored_rows
    ]
    assert manifest_df.count() == 6
    assert [row.doc_id for row in stored_rows] == [None, None, 1, 1, 2, 2]
    assert sorted(stored_token_ids) == sorted(
        token_ids(row.text) for row in documents_df.collect()
    )
    positions_df = spark.range(-7, 10_000, 7).toDF("position")
    assert_rows(
        token_files.read_tokens_at(manifest_df, positions_df),
        list(enumerate(sum(stored_token_ids, ())))[::7],
    )


def test_skewed_doc_id_is_written_by_multiple_tasks(spark, tmp_path):
    documents_df = create_documents_df(
        spark, [generate_text(seed, 20) for seed in range(200)], [7] * 200
    )
    with compare.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = token_files.write_token_files(
            documents_df, str(tmp_path), queries.tokenizer_path(), end_id=2
        )
    stored_df = token_files.read_documents(manifest_df).selectExpr(
        "start", "crc32(token_ids)"
    )
    hash_ordered_rows = sorted(
        documents_df.selectExpr("xxhash64(text)", "text").collect()
    )
    assert manifest_df.count() > 4
    assert [row[1] for row in sorted(stored_df.collect())] == [
        token_ids_crc32(token_ids(row.text)) for row in hash_ordered_rows
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_tokenizer(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    )
    encoder = tokens.Encoder(tokenizer.to_str())
    assert encoder.works_by_word == by_word

    @settings(deadline=None, database=None, max_examples=300)
    @given(TEXTS)
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts), 2)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    check_encoding()
