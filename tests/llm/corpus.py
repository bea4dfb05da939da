"""A small test corpus with edge-case rows. All data, including credentials, is synthetic."""

from __future__ import annotations

import random
import re
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from answermill.llm.queries import END_ID, tokenizer_path
from answermill.runtime import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names the operators use internally, added to the input tables to expose name collisions.
CONFLICTING_COLUMN_NAMES = """
    row row_key group point size weight copies spans words hashes fingerprint start length count
    rank path seed found letters payload offset dimensions _row _group _salt""".split()

FAKE_HEX_TOKEN = "3f9a1c7be04d58a6912bc3de7f08a4519cd2e6b7"
FAKE_API_KEY = "q7ZxK2mVb9TfL0wRj4HsYc8NpD3gUe6A"

_SYLLABLES = (
    "th an er in on re ed nd ha at en es ou ti ly ing ble tion st wh é ß".split()
)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


@cache
def token_ids(text: str | None) -> tuple[int, ...]:
    return (*_tokenizer().encode(text or "", add_special_tokens=False).ids, END_ID)


def token_ids_crc32(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [_word(int(2000 ** rng.random())) for _ in range(n_words)]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def generate_low_quality_texts(seed: int) -> list[str]:
    """Return symbol-heavy, all-caps and pipe-delimited variants of a generated text."""
    text = generate_text(seed, 200)
    return [re.sub(r"\S+", r"\g<0>###", text), text.upper(), " | ".join(text.split())]


def edge_case_documents() -> list[tuple]:
    base_text = generate_text(1, 900)
    texts = [
        *(generate_text(seed, 60 + 7 * seed) for seed in range(2, 120)),
        *generate_low_quality_texts(200),
        *[None, None, "", " \t\r\n\x0b\x0c", "one"],
        *["Two  WORDS", "three\u00a0little\u2003words é É"],
        *[
            base_text,
            base_text,
            base_text.upper(),
            base_text + " more",
            base_text.replace(".", "!", 1),
        ],
        "a b c " * 40,
        "same line\n \nsame line\nsame line\r\n \n" + generate_text(300, 80),
        "😀 <|endoftext|> it's e\u0301 \u0301 ΣΑΣ \x00 \x1c \x85 12345",
        f"😀 {generate_text(301, 70)} API_KEY = '{FAKE_HEX_TOKEN}' token:abc secret=x.y-z_12 {FAKE_API_KEY}",
        f"AKIA{'X7' * 8} AKIASHORT passwd\":  \"hunter22\" token=token=abcdefg {FAKE_HEX_TOKEN[:23]}",
        generate_text(302, 30_000),
        "x" * 9_000,
    ]
    sources = ["hot", "hot", "hot", "b", "Z", "é", None]
    return [
        (
            7 * n - 40,
            text,
            None if n % 50 == 49 else "en",
            sources[n % 7],
            text and len(text) or 0,
        )
        for n, text in enumerate(texts)
    ] + [
        (2**40, "", "en", "wordless", None),
        (2**41, generate_text(303, 55), "en", "tiny", 1),
    ]


def edge_case_pages() -> list[tuple]:
    page = f"<html>{generate_text(1, 50)}\r\n\r\nWARC/1.1\r\n</html>"
    bodies = [
        page,
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        page,
        page,
        generate_text(2, 40_000),
    ]
    urls = ["http://example.org/a b\r\nc", None, "", "http://example.org/é"]
    return [(50 - 9 * n, urls[n % 4], body) for n, body in enumerate(bodies)]


def edge_case_embeddings() -> list[tuple]:
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(300, 16)) * rng.uniform(0.2, 3, (300, 1))).tolist()
    vectors[100:130] = [vectors[100]] * 30
    vectors[20], vectors[40], vectors[41], vectors[42] = None, [0.0] * 16, [], [1.0] * 3
    vectors[60][3], vectors[61][0], vectors[62][5] = None, float("nan"), float("-inf")
    return list(enumerate(vectors))


def write_corpus(output_dir: Path, *, empty: bool = False) -> str:
    string, int64 = pa.string(), pa.int64()
    tables = {
        "documents": (
            edge_case_documents(),
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
        ),
        "pages": (edge_case_pages(), {"page_id": int64, "url": string, "html": string}),
        "embeddings": (
            edge_case_embeddings(),
            {"vec_id": int64, "embedding": pa.list_(pa.float32())},
        ),
    }
    for name, (rows, types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column, pa.array([column] * len(rows)))
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(corpus_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def create_documents_df(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in zip(ids, texts)
    ]
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA)


def create_documents_with_bad_ids(spark):
    """Return documents with a duplicate row, an id shared by two texts, and two null ids."""
    texts = [generate_text(seed, 80) for seed in (1, 1, 2, 3, 4, 5)]
    return create_documents_df(spark, texts, [1, 1, 2, 2, None, None])


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


@cache
def _word(rank: int) -> str:
    return "".join(
        random.Random(rank).choices(_SYLLABLES, k=1 + rank.bit_length() // 3)
    )
