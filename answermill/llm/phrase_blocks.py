"""Dictionary-encoded blocks of text, with Rabin-Karp fingerprints of their phrases."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from answermill.llm.arrays import (
    distinct,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    sort_with_indices,
)
from answermill.llm.byte_words import TokenizedBlock
from answermill.llm.task_files import create_file
from answermill.sources.file_ranges import open_file

# Phrases never cross a segment delimiter, but may span word separators.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"

# Any odd number is invertible modulo 2**64. This one is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class RollingHash:
    """Computes the polynomial hash, modulo 2**64, of any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_HASH_BASE, len(values)), out=self._prefixes[1:])
        self._rewind = _powers(_HASH_BASE_INVERSE, len(values)) * np.uint64(_HASH_BASE)

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash non-empty slices. Equal slices have equal hashes regardless of position."""
        return (self._prefixes[stops] - self._prefixes[starts]) * self._rewind[starts]


@dataclass(frozen=True)
class PhraseBlock:
    """A block of texts. `terms` holds each word's term id, an index into `words` and `langs`.

    A phrase is identified by its *phrase id*: `max_words` times the position of its first word,
    plus the number of words after the first.
    """

    langs: pa.DictionaryArray
    words: pa.BinaryArray
    terms: np.ndarray
    piece_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, langs: pa.StringArray) -> PhraseBlock:
        """Split texts into segments and words. Frequent terms get small ids, which compress well."""
        tokenized = TokenizedBlock(texts, SEGMENT_DELIMITERS + WORD_SEPARATORS)
        words = tokenized.words().dictionary_encode()
        langs = langs.cast("string").dictionary_encode()
        word_langs = np.repeat(
            langs.indices.to_numpy().astype(np.int64), np.diff(tokenized.first_words)
        )
        pairs, terms, counts = distinct(
            word_langs * len(words.dictionary) + words.indices.to_numpy()
        )
        frequency_order = np.argsort(-counts, kind="stable")
        lang_ids, word_ids = np.divmod(pairs[frequency_order], len(words.dictionary))
        segment_ends = np.searchsorted(
            tokenized.starts, np.flatnonzero(tokenized.is_among(SEGMENT_DELIMITERS))
        )
        lengths = np.diff(segment_ends, prepend=0).astype(np.int32)
        return cls(
            pa.DictionaryArray.from_arrays(lang_ids, langs.dictionary),
            words.dictionary.take(word_ids),
            np.argsort(frequency_order).astype(np.int32)[terms],
            lengths[lengths > 0],
        )

    @classmethod
    def load(cls, path: str) -> PhraseBlock:
        """Load a block written by `save`."""
        with open_file(path) as file:
            langs, words, *int_columns = (
                c.flatten() for c in pa.ipc.open_file(file).get_batch(0)
            )
        return cls(langs, words, *(column.to_numpy() for column in int_columns))

    def save(self, path: str) -> None:
        """Write the block as a compressed, single-row Arrow file."""
        columns = {
            k: pa.LargeListArray.from_arrays([0, len(v)], v)
            for k, v in vars(self).items()
        }
        batch = pa.record_batch(columns)
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with create_file(path) as file, pa.ipc.new_file(
            file, batch.schema, options=options
        ) as writer:
            writer.write_batch(batch)

    def words_per_lang(self) -> list[dict]:
        """Return the word count for each language in the block, as (lang, n) records."""
        counts = np.bincount(self.langs.indices.to_numpy()[self.terms])
        return [
            {"lang": lang, "n": n}
            for lang, n in zip(self.langs.dictionary.tolist(), counts)
        ]

    def fingerprints(self, max_words: int, n_bits: int) -> np.ndarray:
        """Return rows of ascending fingerprints, phrase ids and counts for all phrases and words.

        Occurrences are merged only after their words have been compared, so a count never includes
        a different phrase. If fingerprints collide, a phrase may have several entries.
        """
        n_words = len(self.terms)
        remaining_words = np.repeat(
            np.cumsum(self.piece_lengths), self.piece_lengths
        ) - np.arange(n_words)
        phrase_ids = np.flatnonzero(remaining_words[:, None] > np.arange(max_words))
        starts = phrase_ids // max_words
        rolling_hash = RollingHash(self._term_hashes()[self.terms])
        hashes = rolling_hash.between(starts, phrase_ids - starts * (max_words - 1) + 1)
        fingerprints, order = sort_with_indices(
            (hashes >> np.uint64(64 - n_bits)).view(np.int64)
        )
        phrase_ids = phrase_ids[order]

        is_first = np.diff(fingerprints, prepend=-1) != 0
        duplicates = np.flatnonzero(~is_first)
        is_first[duplicates] = self._differ(
            phrase_ids[duplicates - 1], phrase_ids[duplicates], max_words
        )
        run_starts = np.flatnonzero(is_first)
        return np.stack(
            [
                fingerprints[run_starts],
                phrase_ids[run_starts],
                np.diff(run_starts, append=len(fingerprints)),
            ]
        )

    def spell(
        self, phrase_ids: np.ndarray, max_words: int
    ) -> tuple[pa.StringArray, pa.StringArray]:
        """Decode each phrase id into its language and space-joined words."""
        starts, n_extra_words = np.divmod(phrase_ids, max_words)
        words = self.words.take(self.terms[concat_ranges(starts, n_extra_words + 1)])
        phrases = pa.LargeListArray.from_arrays(
            lengths_to_offsets(n_extra_words + 1), words
        )
        langs = self.langs.take(self.terms[starts]).dictionary_decode()
        return langs, pc.binary_join(phrases, b" ").view(pa.string())

    def _term_hashes(self) -> np.ndarray:
        langs = self.langs.dictionary_decode().cast(pa.binary())
        term_bytes, offsets = from_binary(
            pc.binary_join_element_wise(langs, self.words, b" "), np.uint8
        )
        hashes = RollingHash(term_bytes).between(offsets[:-1], offsets[1:])
        # Xorshift breaks linearity; otherwise byte differences in adjacent words could cancel out.
        return hashes ^ hashes >> np.uint64(29)

    def _differ(
        self, left_ids: np.ndarray, right_ids: np.ndarray, max_words: int
    ) -> np.ndarray:
        (left, n_left), (right, n_right) = (
            np.divmod(ids, max_words) for ids in (left_ids, right_ids)
        )
        is_different = n_left != n_right
        max_offset = np.minimum(n_left, n_right)
        for word_idx in range(max_words):
            offset = np.minimum(word_idx, max_offset)
            is_different |= self.terms[left + offset] != self.terms[right + offset]
        return is_different


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))
