"""Find word pairs at edit distance 1 within a block, using Gram matrices of their letter counts.

An edit changes the counts of at most two letters, each by one. The count vectors of such a pair are
thus within a squared distance of 2, and one matrix product gives the distances for a tile of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from answermill.llm.arrays import from_binary, lengths_to_offsets, concat_ranges

MAX_SQUARED_DISTANCE = 2

# Rows per matrix product, and letters compared per batch.
TILE_ROWS = 128
MAX_COMPARED_LETTERS = 2**20


class Spellings:
    """Distinct, non-empty words stored as Unicode code points."""

    def __init__(self, words: pa.StringArray):
        data, _ = from_binary(words.cast(pa.binary()), np.uint8)
        self.letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def letter_counts(self) -> np.ndarray:
        """Return a count matrix with one row per word and one column per distinct letter.

        The matrix is float64 so that products of counts stay exact.
        """
        col_index = np.cumsum(np.bincount(self.letters) > 0) - 1
        shape = len(self.lengths), col_index[-1] + 1
        flat_idx = (
            np.repeat(np.arange(shape[0]) * shape[1], self.lengths)
            + col_index[self.letters]
        )
        return (
            np.bincount(flat_idx, minlength=shape[0] * shape[1])
            .reshape(shape)
            .astype(float)
        )

    def close_pairs(self, block_ends: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of unique same-block word pairs within `MAX_SQUARED_DISTANCE`.

        A block's words must be contiguous. `block_ends` gives the exclusive end index of each
        word's block.
        """
        counts = self.letter_counts()
        squared_norms = np.einsum("ij,ij->i", counts, counts)
        for start in range(0, len(counts), TILE_ROWS):
            rows = slice(start, start + TILE_ROWS)
            columns = slice(start, block_ends[rows][-1])
            gram = counts[rows] @ counts[columns].T
            distances = squared_norms[rows, None] + squared_norms[columns] - 2 * gram
            left, right = pairs = start + np.array(
                np.nonzero(distances <= MAX_SQUARED_DISTANCE)
            )
            pairs = pairs[:, (left < right) & (right < block_ends[left])]
            if n_letters := self.lengths[pairs[0]].sum():
                n_batches = min(-(-n_letters // MAX_COMPARED_LETTERS), pairs.shape[1])
                yield from np.array_split(pairs, n_batches, axis=1)

    def edit_places(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Return each pair's first mismatch position, or -1 if its edit distance is not 1.

        Each `longer` word must have the same length as its `shorter` word, or one more letter.
        """
        lengths = self.lengths[shorter]
        length_diff = self.lengths[longer] - lengths
        offsets = lengths_to_offsets(lengths)[:-1]
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        shorter_letters = self.letters[
            np.repeat(self.starts[shorter], lengths) + positions
        ]
        longer_idx = np.repeat(self.starts[longer], lengths) + positions
        # Compare each pair twice: left-aligned, then right-aligned.
        differs_left = shorter_letters != self.letters[longer_idx]
        differs_right = (
            shorter_letters
            != self.letters[longer_idx + np.repeat(length_diff, lengths)]
        )
        first_diff = np.minimum.reduceat(
            np.where(differs_left, positions, lengths.max()), offsets
        )
        first_diff = np.minimum(first_diff, lengths)
        last_diff = np.maximum.reduceat(np.where(differs_right, positions, -1), offsets)
        return np.where(last_diff + length_diff <= first_diff, first_diff, -1)
