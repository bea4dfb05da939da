"""Queries that run each operator on its full input table with production settings.

Each query takes a Spark session and a directory containing the Parquet tables `documents`, `pages`
and `embeddings`. It returns the operator's per-row results, with checksums in place of large
outputs. Files are written to the cluster's shared directory.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answermill.llm import token_files, warc
from answermill.llm.collocations import select_top_phrases, count_phrases, score_phrases
from answermill.llm.corpus import select_id_and_text
from answermill.llm.language_model import train_language_model
from answermill.llm.license_scan import find_licenses
from answermill.llm.markov import generate_labelled_samples, train_model
from answermill.llm.mixing import plan_mix, round_robin_weights
from answermill.llm.neighbours import build_index
from answermill.llm.packing import pack
from answermill.llm.quality import evaluate_quality
from answermill.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from answermill.llm.sharding import assign_shards, uniform_shard_weights, shard_for_key
from answermill.llm.simhash import find_near_duplicates
from answermill.sources.scratch import ScratchFolder
from answermill.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
N_SHARDS = 24
N_NEIGHBOURS = 20
SOURCE_WEIGHTS = (1, 2, 3)
N_COLLOCATIONS = 2000

# Positions are reported for these notices, regardless of what else the licence scan matches.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")

IS_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 1"
IS_SEARCH_QUERY = "vec_id % 20 = 0"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages as WARC, with revisit records for duplicate payloads, and read back by index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    index = warc.write_archives(pages, ScratchFolder(spark, "warc").new_path())
    archived_df = warc.read_pages(
        index,
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=F.sha2("payload", 256),
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
    return archived_df.select(*columns)


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).drop("row_key")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each chunk."""
    return compute_packing_layout(read_corpus_table(spark, data_dir))


def compute_packing_layout(documents: DataFrame) -> DataFrame:
    """Compute the `pack_documents` result for an existing DataFrame."""
    packing = pack(documents, tokenizer_path(), END_ID, capacity=SEQUENCE_TOKENS)
    placements_df = packing.placements(ids_crc32=F.crc32("token_ids"))
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return placements_df.select(*columns)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus pattern match counts and digest."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(spans_sql: str) -> Column:
        formatted_sql = (
            f"transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )
        return F.concat_ws(",", F.expr(formatted_sql))

    documents = read_corpus_table(spark, data_dir)
    return find_secrets(
        documents, train_model(generate_labelled_samples(documents))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(
            format_spans(f"filter(spans, s -> s.kind != '{RANDOM_KIND}')"), 256
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on an 80% split."""
    documents = read_corpus_table(spark, data_dir)
    model_dir = ScratchFolder(spark, "language-model").new_path()
    model = train_language_model(documents.where(f"NOT ({IS_HELD_OUT})"), model_dir)
    return model.score(documents).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard."""
    metadata_df = select_id_and_text(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "octet_length(text) + 8L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
    )
    shard_after_resize = shard_for_key(
        F.col("doc_id"), uniform_shard_weights(N_SHARDS + 1)
    )
    sharded_df = assign_shards(metadata_df, "doc_id", uniform_shard_weights(N_SHARDS))
    return sharded_df.withColumn("grown_shard", shard_after_resize)


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = build_index(vectors, ScratchFolder(spark, "vector-index").new_path())
    return index.search(vectors.where(IS_SEARCH_QUERY), N_NEIGHBOURS)


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as directly addressable codes, and read each document back."""
    documents = read_corpus_table(spark, data_dir)
    output_dir = ScratchFolder(spark, "token-files").new_path()
    manifest = token_files.write_token_files(
        documents, output_dir, tokenizer_path(), END_ID
    )
    stored_df = token_files.read_documents(manifest)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component's minimum doc_id."""
    components_df = find_near_duplicates(read_corpus_table(spark, data_dir))
    fingerprint_sql = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return components_df.selectExpr("doc_id", fingerprint_sql, "component_id")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with round-robin source weights 1, 2, 3."""
    documents = read_corpus_table(spark, data_dir)
    return plan_mix(documents, round_robin_weights(SOURCE_WEIGHTS)).drop("row_key")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent phrases with the highest association scores in each language."""
    counts = count_phrases(
        read_corpus_table(spark, data_dir), min_count=100, max_words=5
    )
    return select_top_phrases(score_phrases(counts), N_COLLOCATIONS)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, restrictiveness score and `BASE_NOTICES` positions."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    licenses_df = find_licenses(read_corpus_table(spark, data_dir)).withColumn(
        "base", base_notices
    )
    return licenses_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )
