"""Helpers for converting between Arrow batches and NumPy arrays in a task, in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.empty(len(lengths) + 1, np.int64)
    offsets[0], offsets[1:] = 0, lengths
    return np.cumsum(offsets, out=offsets)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted integer keys and their original indices.

    When they fit, the indices are packed into the low bits, which sorts several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(np.abs(keys).max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique integers, inverse indices and counts, like `np.unique`."""
    sorted_keys, order = sort_with_indices(keys)
    (starts, counts), inverse = find_runs(sorted_keys), np.empty_like(order)
    inverse[order] = np.repeat(np.arange(len(counts)), counts)
    return sorted_keys[starts], inverse, counts


def search_hashes(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Run `searchsorted` on the hashes in roughly ascending order, for CPU cache locality."""
    order = np.argsort((hashes >> 46).astype(np.uint16), kind="stable")
    indices = np.empty_like(hashes)
    indices[order] = np.searchsorted(sorted_hashes, hashes[order])
    return indices


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap the values as a zero-copy binary array, with one element between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    array: pa.BinaryArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary array. Inverse of `to_binary`."""
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(array) + 1, 4 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


def blocks(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each block with the row that makes its total size reach `limit`."""
    pending, remaining = [], limit
    for batch in batches:
        offsets = lengths_to_offsets(size_fn(batch))
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            pending.append(batch.slice(start, stop - start))
            remaining -= offsets[stop] - offsets[start]
            start = stop
            if remaining <= 0:
                block = pa.concat_batches(pending)
                pending = []
                remaining = limit
                yield block
    if pending:
        yield pa.concat_batches(pending)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks containing about `n_bytes` of `text`, without splitting any text."""
    return blocks(
        batches, lambda batch: pc.binary_length(batch["text"]).to_numpy() + 8, n_bytes
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like `to_binary`, but encode 64-bit integers as base-128 varints (one byte if small)."""
    remaining = values.view(np.uint64)
    indices = slice(None)
    groups = []
    lengths = np.ones(len(values), np.uint8)
    while len(remaining):
        has_more = remaining > 127
        groups.append(
            (indices, remaining.astype(np.uint8) | has_more.view(np.uint8) << 7)
        )
        continued = np.flatnonzero(has_more)
        remaining = remaining[continued] >> 7
        indices = indices[continued] if len(groups) > 1 else continued
        lengths[indices] = len(groups) + 1
    starts = lengths_to_offsets(lengths)
    data = np.empty(starts[-1], np.uint8)
    for byte_index, (indices, group) in enumerate(groups):
        data[byte_index:][starts[:-1][indices]] = group
    return to_binary(data, starts[offsets])


def decode_varints(array: pa.BinaryArray) -> np.ndarray:
    """Decode the varints of all elements into one flat array."""
    data, _ = from_binary(array, np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    active = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[active] - 1
    while len(active):
        values[active] = values[active] << 7 | data[positions] & 127
        continued = np.flatnonzero(data[positions - 1] > 127)
        active = active[continued]
        positions = positions[continued] - 1
    return values


def encode_deltas(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode each segment and pack it with `encode_varints`. Segments must be non-empty."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return encode_varints(deltas, offsets)


def decode_deltas(array: pa.BinaryArray) -> np.ndarray:
    """Decode the output of `encode_deltas` into one flat array."""
    data, offsets = from_binary(array, np.uint8)
    offsets = lengths_to_offsets(data < 128)[offsets]
    prefix_sums = lengths_to_offsets(decode_varints(array))
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
