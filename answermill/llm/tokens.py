"""Tokenize documents without truncation, using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from answermill.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    iter_text_blocks,
    to_binary,
)
from answermill.llm.corpus import select_id_and_text

TOKEN_ID_DTYPE = np.dtype("<u4")

BLOCK_BYTES = 12 * 2**20
REMEMBERED_WORDS = 1_500_000

# Keep calls small: the tokenizer's memory usage is roughly 100x its input size.
_ENCODE_CALL_BYTES = 2**14

# Single-token delimiter used to split the token IDs of words that are encoded as one string.
_SEPARATOR = "^"

_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'

_PROBE_TEXT = "  It's 2024,\tisn't\n\nit?\r\n\x0bCafé ́x\x0c(ΣΑΣ) 's ^ ! THE End. "
_PROBE_TEXT += " ".join(
    f"Word{mark}" for mark in (*_TRAILING_PUNCTUATION, _TRAILING_PUNCTUATION)
)


class Encoder:
    """Encodes batches of texts into token IDs.

    A probe text detects whether the tokenizer drops whitespace, folds case and splits punctuation.
    If so, each word is encoded once and cached, regardless of its capitalization or punctuation.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        self._separator_ids = self._ids(_SEPARATOR)
        self.works_by_word = len(self._separator_ids) == 1 and (
            self._encode_by_word(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._ids(_PROBE_TEXT)
        )

    def encode(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets, appending `end_id` to each text."""
        if self.works_by_word:
            ids, offsets = self._encode_by_word(texts.cast(pa.string()))
        else:
            ids, offsets = from_binary(
                self._encode_each(texts.tolist()), TOKEN_ID_DTYPE
            )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_by_word(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        stems, suffixes = _split_trailing_punctuation(dict_encoded.dictionary)
        parts = pa.concat_arrays([stems, suffixes]).dictionary_encode()
        part_ids = self._recall(parts.dictionary).take(parts.indices)
        word_ids = pc.binary_join_element_wise(
            part_ids[: len(stems)], part_ids[len(stems) :], b""
        )
        ids, word_offsets = from_binary(
            word_ids.take(dict_encoded.indices), TOKEN_ID_DTYPE
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _recall(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token IDs of distinct words, encoding only the cache misses."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = iter_text_blocks(
            [pa.record_batch({"text": new_words})], _ENCODE_CALL_BYTES
        )
        new_ids = [self._encode_together(batch["text"].tolist()) for batch in batches]
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])[:REMEMBERED_WORDS]
        self._word_ids = word_ids[:REMEMBERED_WORDS]
        return word_ids.take(cache_indices)

    def _encode_together(self, words: list[str]) -> pa.BinaryArray:
        ids = np.array(
            self._ids(f" {_SEPARATOR} ".join(["", *words, ""])), TOKEN_ID_DTYPE
        )
        sep_indices = np.flatnonzero(ids == self._separator_ids[0])
        if len(sep_indices) != len(words) + 1:
            return self._encode_each(words)
        return to_binary(
            np.delete(ids, sep_indices), sep_indices - np.arange(len(sep_indices))
        )

    def _encode_each(self, texts: list[str]) -> pa.BinaryArray:
        ids = [np.array(self._ids(text), TOKEN_ID_DTYPE) for text in texts]
        return to_binary(np.concatenate(ids), lengths_to_offsets(list(map(len, ids))))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _split_trailing_punctuation(
    words: pa.StringArray,
) -> tuple[pa.StringArray, pa.StringArray]:
    """Split off trailing punctuation after an ASCII letter and lowercase ASCII-alphabetic stems.

    Other characters are left unchanged, since normalization may combine them with adjacent ones.
    """
    trimmed = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    stems = pc.if_else(
        pc.ascii_is_alpha(pc.utf8_slice_codeunits(trimmed, -1)), trimmed, words
    )
    word_bytes, offsets = from_binary(words, np.uint8)
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(stems).to_numpy()
    suffixes = (
        to_binary(word_bytes, split_offsets)
        .take(np.arange(1, len(split_offsets), 2))
        .cast(pa.string())
    )
    return pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems), suffixes


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a getter for the worker-local encoder.

    The tokenizer file does not need to exist on the executors.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        broadcast_state = spark.sparkContext.broadcast({"definition": file.read()})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    return get_encoder


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return (doc_id, n_tokens, token_ids) per row, with token IDs packed as little-endian uint32.

    `end_id` is appended to every text. A null or empty text produces only `end_id`.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            ids, offsets = get_encoder().encode(block["text"], end_id)
            columns = [block["doc_id"], np.diff(offsets), to_binary(ids, offsets)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "token_ids"])

    schema = "doc_id bigint, n_tokens bigint, token_ids binary"
    return select_id_and_text(documents).mapInArrow(encode_partition, schema)
