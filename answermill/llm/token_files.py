"""Compact, random-access storage for token IDs using directly addressable codes (DACs).

Each file remaps token IDs to their rank by descending frequency, so most tokens fit in one chunk,
and stores an index of its documents. A Parquet manifest records each file's offset in the global
token stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answermill.llm.arrays import blocks, find_runs, iter_text_blocks, to_binary
from answermill.llm.bits import DirectlyAddressableCodes
from answermill.llm.corpus import select_id_and_text
from answermill.llm.prefix_sums import with_prefix_sums
from answermill.llm.task_files import memory_map_arrays, unique_file_path, write_arrays
from answermill.llm.tokens import BLOCK_BYTES, TOKEN_ID_DTYPE, broadcast_encoder
from answermill.runtime import repartition_by_bytes
from answermill.sources.filesystem import qualify_path

_FILE_METADATA_SCHEMA = """
    path string, first_doc_id bigint, first_hash bigint, part int, n_tokens bigint, n_bytes bigint
"""

READ_TOKENS = 2**18

# Tokens per page. Positions are matched to files with an equi-join on the page number.
PAGE_TOKENS = 2**20


class TokenFile:
    """A memory-mapped token file. Document i spans tokens `offsets[i]:offsets[i + 1]`."""

    @staticmethod
    def encode(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, chunk_bits: tuple
    ) -> dict:
        """Build the arrays to store. Documents must be in ascending doc_id order, nulls first."""
        counts = np.bincount(token_ids)
        ids_by_frequency = np.argsort(-counts, kind="stable")
        ranks = np.argsort(ids_by_frequency).astype(TOKEN_ID_DTYPE)
        return {
            "doc_ids": doc_ids.drop_null().to_numpy(),
            "offsets": offsets,
            "ids": ids_by_frequency[: np.count_nonzero(counts)].astype(TOKEN_ID_DTYPE),
            "codes": DirectlyAddressableCodes.encode(ranks[token_ids], chunk_bits),
        }

    def __init__(self, path: str):
        arrays = memory_map_arrays(path)
        self.offsets = arrays["offsets"]
        self._ids = arrays["ids"]
        self._codes = DirectlyAddressableCodes(arrays["codes"])
        null_doc_ids = pa.nulls(
            len(self.offsets) - 1 - len(arrays["doc_ids"]), pa.int64()
        )
        self.doc_ids = pa.concat_arrays([null_doc_ids, pa.array(arrays["doc_ids"])])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token IDs at the given file positions without decoding adjacent tokens."""
        return self._ids[self._codes.at(positions)]

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in the position range [start, stop)."""
        return self._ids[self._codes.between(start, stop)]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    chunk_bits: tuple[int, ...] = (8, 4),
    text_bytes_per_file: int = BLOCK_BYTES,
) -> DataFrame:
    """Write token IDs to a new folder in ascending doc_id order and return the manifest.

    Each document ends with `end_id` and is never split across files. A null or empty text produces
    only `end_id`. Null doc_ids sort first. Rows with duplicate doc_ids are all written, ordered by
    text hash. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in enumerate(iter_text_blocks(batches, text_bytes_per_file)):
            token_ids, offsets = get_encoder().encode(block["text"], end_id)
            path = unique_file_path(f"{folder}/tokens", ".dac")
            n_bytes = write_arrays(
                path, TokenFile.encode(block["doc_id"], token_ids, offsets, chunk_bits)
            )
            first_key = {
                "first_doc_id": block["doc_id"][:1],
                "first_hash": block["hash"][:1],
            }
            sizes = {"n_tokens": [len(token_ids)], "n_bytes": [n_bytes]}
            yield pa.record_batch(
                {"path": [path], **first_key, "part": np.int32([part]), **sizes}
            )

    # Include the text hash in the partition key to avoid skew from duplicate or null doc_ids.
    hashed_df = select_id_and_text(documents).withColumn("hash", F.xxhash64("text"))
    sorted_df = hashed_df.repartitionByRange("doc_id", "hash").sortWithinPartitions(
        "doc_id", "hash"
    )
    files_df = sorted_df.mapInArrow(write_partition, _FILE_METADATA_SCHEMA)
    sort_cols = ["first_doc_id", "first_hash", "part"]
    manifest = with_prefix_sums(files_df, [], sort_cols, start=F.col("n_tokens"))
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token file, with `start` as its offset in the global token stream."""
    return spark.read.schema(f"{_FILE_METADATA_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_documents(manifest: DataFrame) -> DataFrame:
    """Return (doc_id, start, n_tokens, token_ids) for each document in the manifest's files."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = TokenFile(entry["path"])
            columns = [
                file.doc_ids,
                entry["start"] + file.offsets[:-1],
                np.diff(file.offsets),
            ]
            doc_metadata = pa.record_batch(columns, ["doc_id", "start", "n_tokens"])
            start_row = 0
            for block in blocks(
                [doc_metadata], lambda batch: batch["n_tokens"].to_numpy(), READ_TOKENS
            ):
                offsets = file.offsets[start_row : start_row + len(block) + 1]
                token_ids = file.between(offsets[0], offsets[-1])
                yield block.append_column(
                    "token_ids", to_binary(token_ids, offsets - offsets[0])
                )
                start_row += len(block)

    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return repartition_by_bytes(manifest, "n_bytes", "start").mapInArrow(
        read_partition, schema
    )


def read_tokens_at(manifest: DataFrame, positions: DataFrame) -> DataFrame:
    """Return (position, token_id) for each `position` within the global token stream."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start_row, n_rows in zip(*find_runs(batch["start"].to_numpy())):
                file_rows = batch.slice(start_row, n_rows)
                file_positions = (
                    file_rows["position"].to_numpy() - file_rows["start"].to_numpy()
                )
                token_ids = (
                    TokenFile(file_rows["path"][0].as_py())
                    .at(file_positions)
                    .astype(np.int64)
                )
                yield pa.record_batch(
                    [file_rows["position"], token_ids], ["position", "token_id"]
                )

    pages_sql = (
        f"sequence(start div {PAGE_TOKENS}, (start + n_tokens - 1) div {PAGE_TOKENS})"
    )
    return (
        positions.selectExpr(
            "bigint(position) AS position", f"position div {PAGE_TOKENS} AS page"
        )
        .join(manifest.selectExpr("*", f"explode({pages_sql}) AS page"), "page")
        .where("position >= start AND position < start + n_tokens")
        .select("path", "start", "position")
        .sortWithinPartitions("position")
        .mapInArrow(read_partition, "position bigint, token_id bigint")
    )
