"""Succinct data structures that support vectorized queries directly on their encoded bytes.

Each class has an `encode` method that returns a dict of arrays to store. The constructor takes the
same dict.
"""

from __future__ import annotations

import numpy as np

from answermill.llm.arrays import find_runs

_ONE = np.uint64(1)

# Lookup table: the positions of the set bits of each byte value, in ascending order.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)
_SET_BIT_POSITIONS = (
    np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").astype(np.uint8).ravel()
)


class PackedInts:
    """Bit-packed unsigned integers with a fixed width of up to 56 bits."""

    @staticmethod
    def encode(values: np.ndarray, width: int) -> dict:
        """Pack the lowest `width` bits of each value."""
        downcast = values.astype(np.min_scalar_type((1 << width) - 1).newbyteorder("<"))
        data = downcast.view(np.uint8)
        if width != 8 * downcast.itemsize:
            bits = np.unpackbits(data, bitorder="little").reshape(
                -1, 8 * downcast.itemsize
            )
            data = np.packbits(bits[:, :width], bitorder="little")
        return {"width": width, "data": np.append(data, np.zeros(8, np.uint8))}

    def __init__(self, encoded: dict):
        self.width = encoded["width"]
        self._bytes = encoded["data"]
        self._words = np.ndarray(len(self._bytes) - 7, "<i8", self._bytes, strides=(1,))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self._words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1
        )

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values in the index range [start, stop)."""
        return (
            self._bytes[start:stop] if self.width == 8 else self[np.arange(start, stop)]
        )


class RankedBits:
    """A rank/select bit vector, with absolute ranks every 256 bits and relative ranks every 64."""

    @staticmethod
    def encode(flags: np.ndarray) -> dict:
        """Pack a boolean array, padded with at least one zero bit."""
        data = np.zeros((len(flags) // 256 + 1) * 32, np.uint8)
        data[: (len(flags) + 7) // 8] = np.packbits(flags, bitorder="little")
        words = data.view("<u8")
        popcounts = np.bitwise_count(words).astype(np.int64)
        ranks = (np.cumsum(popcounts) - popcounts).reshape(-1, 4)
        return {
            "words": words,
            "block_ranks": ranks[:, 0].astype(np.min_scalar_type(len(flags))),
            "word_ranks": (ranks - ranks[:, :1]).astype(np.uint8).ravel(),
        }

    def __init__(self, encoded: dict):
        self._words = encoded["words"]
        self._block_ranks = encoded["block_ranks"]
        self._word_ranks = encoded["word_ranks"]
        self._counts_before = {}

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
        ).astype(bool)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the bits in the range [start, stop) as booleans."""
        data = self._words.view(np.uint8)[start >> 3 : (stop + 7) >> 3]
        return np.unpackbits(data, bitorder="little")[start & 7 :][: stop - start].view(
            bool
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_bits = (
            self._words[positions >> 6]
            & (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        )
        return self._ones_before(positions >> 6) + np.bitwise_count(lower_bits)

    def select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the position of the n-th bit equal to `bit`, for each zero-based n in `ranks`."""
        if bit not in self._counts_before:
            word_indices = np.arange(len(self._words))
            ones = self._ones_before(word_indices)
            self._counts_before[bit] = ones if bit else 64 * word_indices - ones
        prefix_counts = self._counts_before[bit]
        index = np.searchsorted(prefix_counts, ranks, "right") - 1
        word = self._words[index] if bit else ~self._words[index]
        remaining = (ranks - prefix_counts[index]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            n_lower = np.bitwise_count(word.astype(half_dtype))
            in_upper_half = (remaining >= n_lower).view(np.uint8)
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            word = (word >> shift).astype(half_dtype)
            remaining = remaining - in_upper_half * n_lower
            offset = offset + shift
        return 64 * index + (
            offset + _SET_BIT_POSITIONS[word.astype(np.intp) * 8 + remaining]
        )

    def _ones_before(self, word_indices: np.ndarray) -> np.ndarray:
        return (
            self._block_ranks[word_indices >> 2].astype(np.int64)
            + self._word_ranks[word_indices]
        )


class EliasFano:
    """Elias-Fano encoding of a non-decreasing sequence, in about 2 + log2(mean gap) bits per value.

    The low bits are bit-packed. The high bits are unary-coded: the i-th value sets the bit at its
    high part plus i, so zero bits separate the buckets of values with equal high parts.
    """

    @staticmethod
    def encode(values: np.ndarray) -> dict:
        """Encode one or more sorted, non-negative integers."""
        max_value = int(values[-1])
        width = max((max_value // len(values)).bit_length() - 1, 0)
        unary = np.zeros((max_value >> width) + len(values), bool)
        unary[(values >> width) + np.arange(len(values))] = True
        high = RankedBits.encode(unary)
        low = PackedInts.encode(values, width)
        return {"size": len(values), "largest": max_value, "high": high, "low": low}

    def __init__(self, encoded: dict):
        self._size = encoded["size"]
        self._largest = encoded["largest"]
        self._high = RankedBits(encoded["high"])
        self._low = PackedInts(encoded["low"])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._high.select(indices, 1) - indices) << self._low.width | self._low[
            indices
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        exceeds_max = targets > self._largest
        bucket = np.minimum(targets, self._largest) >> self._low.width
        low_bits = targets & (1 << self._low.width) - 1
        starts, lengths = find_runs(bucket)
        bucket, previous = bucket[starts], np.maximum(bucket[starts] - 1, 0)
        first = np.where(
            bucket > 0, self._high.select(previous, 0) - previous, 0
        ).repeat(lengths)
        stop = (self._high.select(bucket, 0) - bucket).repeat(lengths)
        active = np.flatnonzero(first < stop)
        lower, upper = first[active], stop[active]
        while len(active):
            middle = (lower + upper) >> 1
            is_less = self._low[middle] < low_bits[active]
            lower = np.where(is_less, middle + 1, lower)
            upper = np.where(is_less, upper, middle)
            first[active] = lower
            unresolved = np.flatnonzero(lower < upper)
            active = active[unresolved]
            lower = lower[unresolved]
            upper = upper[unresolved]
        is_match = ~exceeds_max & (first < stop) & (self._low[first] == low_bits)
        return np.where(exceeds_max, self._size, first), is_match


class DirectlyAddressableCodes:
    """Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

    Level 0 holds the lowest chunk of every value and a continuation bitmap marking the values with
    more chunks. The rank of a value's continuation bit is its index in the next level.
    """

    @staticmethod
    def encode(values: np.ndarray, chunk_bits: tuple[int, ...]) -> dict:
        """Split non-negative integers into chunks of the given widths, repeating the last width."""
        levels = {}
        while len(values) or not levels:
            width = chunk_bits[min(len(levels), len(chunk_bits) - 1)]
            high_bits = values >> width
            has_more = high_bits > 0
            level = levels[str(len(levels))] = {
                "chunks": PackedInts.encode(values, width)
            }
            values = high_bits[np.flatnonzero(has_more)]
            if len(values):
                level["goes_on"] = RankedBits.encode(has_more)
        return levels

    def __init__(self, encoded: dict):
        levels = list(encoded.values())
        self._chunks = [PackedInts(level["chunks"]) for level in levels]
        self._goes_on = [RankedBits(level["goes_on"]) for level in levels[:-1]]

    def at(self, indices: np.ndarray, level: int = 0) -> np.ndarray:
        """Return the values at arbitrary indices, using one rank query per additional chunk."""
        values = self._chunks[level][indices]
        if level < len(self._goes_on):
            has_more = self._goes_on[level][indices]
            high_bits = self.at(self._goes_on[level].rank(indices[has_more]), level + 1)
            values[has_more] |= high_bits << self._chunks[level].width
        return values

    def between(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Return the values in the index range [start, stop), using two rank queries per level."""
        values = self._chunks[level].between(start, stop).astype(np.int64, copy=False)
        if level < len(self._goes_on):
            continued = np.flatnonzero(self._goes_on[level].between(start, stop))
            high_bits = self.between(
                *self._goes_on[level].rank(np.array([start, stop])), level + 1
            )
            values[continued] |= high_bits << self._chunks[level].width
        return values
