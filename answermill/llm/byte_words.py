"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from answermill.llm.arrays import from_binary, lengths_to_offsets, to_binary


class TokenizedBlock:
    """A batch of texts split into words on ASCII `separators`, which must include the newline.

    `data` holds the concatenated texts, ASCII-lowercased and each followed by a newline. Word i is
    `data[starts[i]:stops[i]]`, and text t has the words `first_words[t]:first_words[t + 1]`.
    """

    def __init__(self, texts: pa.StringArray, separators: bytes):
        lines = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        data, text_starts = from_binary(lines, np.uint8)
        self.data = data.tobytes().lower()
        self._is_letter = ~self.is_among(separators)
        boundaries = np.flatnonzero(np.diff(self._is_letter, prepend=False))
        self.starts = boundaries[::2]
        self.stops = boundaries[1::2]
        self.first_words = np.searchsorted(self.starts, text_starts)

    def is_among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in `data` that are in `byte_values`."""
        return np.frombuffer(
            self.data.translate(bytes(b in byte_values for b in range(256))), bool
        )

    def words(self) -> pa.BinaryArray:
        """Return all words in order."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._is_letter]
        return to_binary(word_bytes, lengths_to_offsets(self.stops - self.starts))

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined and surrounded by single spaces, and the offset of each space."""
        space_offsets = lengths_to_offsets(self.stops - self.starts + 1)
        keep_mask = self._is_letter.copy()
        keep_mask[self.stops] = True
        joined = np.insert(np.frombuffer(self.data, np.uint8)[keep_mask], 0, 0)
        joined[space_offsets] = ord(" ")
        return joined.tobytes(), space_offsets
