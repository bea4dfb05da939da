"""Decode blocks of SAS transport records.

This is the only ingestion step that runs Python on the executors. Decoding is vectorized: a batch
of blocks is treated as one byte array and values are gathered by offset, so there is no loop over
files or records.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from answermill.runtime import repartition_by_bytes, register_pickle_by_value
from answermill.sources.file_ranges import RangeReader
from answermill.sources.transport import NUMBER_TYPE, TEXT_TYPE

CHUNK_BYTES = 2 * 2**20
SPACE_BYTE = 0x20

# SAS encodes a missing numeric value as one of these bytes followed by zeros.
MISSING_VALUE_MARKERS = b"._ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Bitmasks that select a value's bytes from a 64-bit word, indexed by its length in bytes.
_LENGTH_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * length) for length in range(9)], np.uint64
)

# Lookup tables indexed by a value's first byte: the fraction's signed scale factor, and whether
# the byte can mark a missing value.
_BYTE_VALUES = np.arange(256)
_SCALE_FACTORS = np.ldexp(
    np.where(_BYTE_VALUES < 128, 1.0, -1.0), 4 * (_BYTE_VALUES % 128 - 64) - 56
)
_IS_MISSING_MARKER = np.isin(_BYTE_VALUES, list(MISSING_VALUE_MARKERS))

RECORD_SCHEMA = """
    record_no bigint,
    cells array<struct<variable_name: string, number_value: double, text_value: string>>"""


def decode_records(blocks_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Decode blocks into one row per record: `keep_columns`, `record_no` and an array of `cells`.

    This format lets files with different schemas share one table.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            n_cells = chunk.n_variables[chunk.block]
            variable_indices = _concat_ranges(
                chunk.first_variable[chunk.block], n_cells
            )
            starts = np.repeat(chunk.starts, n_cells) + chunk.offsets[variable_indices]
            types = chunk.kinds[variable_indices]
            lengths = chunk.lengths[variable_indices]
            cells = pa.StructArray.from_arrays(
                [
                    chunk.names.take(variable_indices),
                    decode_ibm_floats(
                        chunk.data, starts, lengths * (types == NUMBER_TYPE)
                    ),
                    _decode_strings(chunk, starts, lengths * (types == TEXT_TYPE)),
                ],
                ["variable_name", "number_value", "text_value"],
            )
            record_numbers = _concat_ranges(
                chunk.blocks["first_record"].to_numpy() + 1, chunk.n_records
            )
            columns = {
                name: chunk.blocks[name].take(chunk.block) for name in keep_columns
            }
            cell_lists = pa.ListArray.from_arrays(
                _lengths_to_offsets(n_cells).astype(np.int32), cells
            )
            yield pa.record_batch(
                {**columns, "record_no": record_numbers, "cells": cell_lists}
            )

    schema = StructType(
        [*blocks_df.select(*keep_columns).schema, *StructType.fromDDL(RECORD_SCHEMA)]
    )
    return _prepare_decoder_input(blocks_df, keep_columns).mapInArrow(
        decode_batches, schema
    )


def decode_columns(
    blocks_df: DataFrame,
    keep_columns: Sequence[str],
    column_specs: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Decode blocks into one row per record: `keep_columns` and the requested columns.

    `column_specs` maps each output column to a (variable name, type) pair. A column is null for
    files in which its variable is missing or has a different type.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            columns = {
                name: chunk.blocks[name].take(chunk.block) for name in keep_columns
            }
            for column, (variable_name, variable_type) in column_specs.items():
                starts, lengths = chunk.locate(variable_name, variable_type)
                if variable_type == NUMBER_TYPE:
                    columns[column] = decode_ibm_floats(chunk.data, starts, lengths)
                else:
                    columns[column] = _decode_strings(chunk, starts, lengths)
            yield pa.record_batch(columns)

    fields = [blocks_df.schema[name] for name in keep_columns] + [
        StructField(
            column, DoubleType() if variable_type == NUMBER_TYPE else StringType()
        )
        for column, (_, variable_type) in column_specs.items()
    ]
    return _prepare_decoder_input(blocks_df, keep_columns).mapInArrow(
        decode_batches, StructType(fields)
    )


def _prepare_decoder_input(
    blocks_df: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    input_columns = [
        *keep_columns,
        "variables",
        "record_length",
        "first_record",
        "block_records",
    ]
    blocks_df = blocks_df.where("block_records > 0")
    if "records" in blocks_df.columns:
        return blocks_df.selectExpr(*input_columns, "records")
    ranges_df = blocks_df.selectExpr(*input_columns, "file_path", "data_start")
    if ranges_df.isStreaming:
        return ranges_df
    n_bytes = F.col("block_records") * F.col("record_length")
    return repartition_by_bytes(ranges_df, n_bytes, "file_path", "first_record")


class _RecordChunk:
    """Consecutive blocks concatenated into one byte array, with the offset of every record."""

    def __init__(self, blocks: pa.RecordBatch, reader: RangeReader):
        self.blocks = blocks
        self.n_records = blocks["block_records"].to_numpy()
        self.block = np.repeat(np.arange(len(blocks)), self.n_records)
        self.starts = _lengths_to_offsets(
            blocks["record_length"].to_numpy()[self.block]
        )[:-1]
        # Zero-pad so that a short numeric value at the end can be read as a full 8-byte word.
        self.data = np.frombuffer(
            b"".join([*_read_block_bytes(blocks, reader), bytes(8)]), np.uint8
        )
        variables = blocks["variables"].flatten()
        self.n_variables = blocks["variables"].value_lengths().to_numpy()
        self.first_variable = _lengths_to_offsets(self.n_variables)[:-1]
        self.owner = np.repeat(np.arange(len(blocks)), self.n_variables)
        self.names = variables.field("name")
        self.kinds, self.lengths, self.offsets = (
            variables.field(name).to_numpy() for name in ("type", "length", "offset")
        )
        self._non_blank_ends = None

    def locate(self, name: str, variable_type: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a variable's start offset and length for each record, with length 0 if absent."""
        mask = pc.equal(self.names, name).to_numpy(zero_copy_only=False) & (
            self.kinds == variable_type
        )
        offsets, lengths = np.zeros((2, len(self.blocks)), np.int64)
        offsets[self.owner[mask]] = self.offsets[mask]
        lengths[self.owner[mask]] = self.lengths[mask]
        return self.starts + offsets[self.block], lengths[self.block]

    def trimmed(self, ends: np.ndarray) -> np.ndarray:
        """Return the end offsets adjusted to exclude trailing spaces."""
        if self._non_blank_ends is None:
            self._non_blank_ends = np.flatnonzero(
                np.append(True, self.data != SPACE_BYTE)
            )
        return self._non_blank_ends[
            np.searchsorted(self._non_blank_ends, ends, "right") - 1
        ]


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_RecordChunk]:
    """Split batches into chunks by size, so memory use is independent of file and batch size."""
    with closing(RangeReader()) as reader:
        for batch in batches:
            block_sizes = (
                batch["block_records"].to_numpy() * batch["record_length"].to_numpy()
            )
            _, chunk_starts, block_counts = np.unique(
                _lengths_to_offsets(block_sizes)[:-1] // CHUNK_BYTES,
                return_index=True,
                return_counts=True,
            )
            for start, count in zip(chunk_starts, block_counts):
                yield _RecordChunk(batch.slice(start, count), reader)


def _read_block_bytes(blocks: pa.RecordBatch, reader: RangeReader) -> list[bytes]:
    if "records" in blocks.schema.names:
        return blocks["records"].to_pylist()
    fields = (
        "file_path",
        "data_start",
        "first_record",
        "block_records",
        "record_length",
    )
    return [
        reader.read(path, data_start + first_record * width, count * width)
        for path, data_start, first_record, count, width in zip(
            *(blocks[f].to_pylist() for f in fields)
        )
    ]


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + length) into one array."""
    offsets = _lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def decode_ibm_floats(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Decode IBM base-16 floats: a sign bit, an excess-64 exponent and up to 56 fraction bits."""
    words = np.ndarray(len(data) - 7, ">u8", data, strides=1)
    bits = words[starts] & _LENGTH_MASKS[lengths]
    first_byte = (bits >> np.uint64(56)).astype(np.uint8)
    fraction = (bits & np.uint64(2**56 - 1)).astype(np.int64)
    is_missing = _IS_MISSING_MARKER[first_byte] & (fraction == 0)
    return pa.array(
        fraction * _SCALE_FACTORS[first_byte], mask=is_missing | (lengths == 0)
    )


def _decode_strings(
    chunk: _RecordChunk, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Decode ISO 8859-1 strings, trimming trailing spaces and returning null for empty results."""
    present_indices = np.flatnonzero(lengths)
    trimmed_lengths = np.zeros(len(starts), np.int64)
    ends = chunk.trimmed(starts[present_indices] + lengths[present_indices])
    trimmed_lengths[present_indices] = np.maximum(ends - starts[present_indices], 0)
    latin1_bytes = chunk.data[_concat_ranges(starts, trimmed_lengths)]
    offsets = _lengths_to_offsets(trimmed_lengths)
    # Shift the offsets, since each character above 127 takes two bytes in UTF-8.
    offsets += np.searchsorted(np.flatnonzero(latin1_bytes > 127), offsets)
    return pa.StringArray.from_buffers(
        len(starts),
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(latin1_bytes.tobytes().decode("latin-1").encode()),
        pa.py_buffer(np.packbits(trimmed_lengths > 0, bitorder="little")),
    )


register_pickle_by_value(__name__)
