"""Detect licences in documents and score how much they restrict reuse.

A single Aho-Corasick automaton scans each tokenized block of texts once and finds every notice
phrase and identifier tag, regardless of the number of patterns. Only the few texts with a match are
then parsed in Python for licence expressions. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from answermill.llm.arrays import iter_text_blocks
from answermill.llm.byte_words import TokenizedBlock
from answermill.llm.corpus import TEXT_SQL
from answermill.llm.license_expressions import (
    PRECEDENCE,
    MalformedExpressionError,
    Token,
    evaluate_restriction,
)
from answermill.llm.license_terms import (
    UNKNOWN,
    UNKNOWN_LICENSE,
    License,
    LicensePolicy,
)

BLOCK_BYTES = 4 * 2**20

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Tags that precede an expression, mapped to whether it is accepted without any known licence in it.
TAGS = {"spdx license identifier": True, "license expression": True, "license": False}

# In prose, two notices form one expression if at most this many words, including an operator,
# separate them.
MAX_WORDS_BETWEEN = 8

FINDING_SCHEMA = """
    n_words bigint,
    notices array<struct<word: bigint, phrase: string, label: string>>,
    statements array<struct<word: bigint, expression: string, is_valid: boolean, score: double>>,
    labels array<string>,
    score double"""

_TAG_SEPARATOR = re.compile(rb"""["']?[ \t]*[:=][ \t]*["']?""")
_TOKEN = re.compile(rb"[ \t]*([()]|(?:documentref-[\w.-]+:)?\w(?:[\w.-]*\w)?\+?)")
_SENTENCE_END = re.compile(rb"[.;!?]\s|\n\s*\n")


class _Match(NamedTuple):
    """A match on words [`first`, `stop`) of a block: a notice, or a tag if `family` is None."""

    first: int
    stop: int
    phrase: str
    family: License | None


def find_licenses(
    documents: DataFrame, policy: LicensePolicy = LicensePolicy()
) -> DataFrame:
    """Return doc_id and the `FINDING_SCHEMA` columns for every row. Word indices are zero-based.

    `notices` lists every occurrence of the policy's phrases, including overlaps, ignoring case and
    punctuation. `statements` lists the licence grants: the expression after a tag, or one or more
    notices joined by `and`, `or` or `with`. A phrase inside a longer phrase or an expression is not
    a separate statement. `labels` holds the sorted, distinct licence families from both. `score` is
    the maximum restriction of any statement, from 0 to 1, or 0 if there are no statements. A
    malformed expression scores at least as high as an unknown licence.

    Null or empty text has no words and no findings. Each input row produces one result, even if its
    id is null or duplicated. Texts are scanned in full, in time and memory linear in their length.
    Other columns are ignored, and empty input produces empty output.
    """
    findings_df = documents.select("doc_id", license_findings(policy).alias("found"))
    return findings_df.select("doc_id", "found.*")


def drop_restricted(
    documents: DataFrame, max_score: float, policy: LicensePolicy = LicensePolicy()
) -> DataFrame:
    """Keep rows whose `find_licenses` score is at most `max_score`, preserving all columns."""
    return documents.where(license_findings(policy)["score"] <= max_score)


def license_findings(policy: LicensePolicy = LicensePolicy()) -> Column:
    """Return the licence findings for the `text` column as a `FINDING_SCHEMA` struct."""
    schema = StructType.fromDDL(FINDING_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(policy)
        texts = (pa.record_batch({"text": batch}) for batch in batches)
        for block in iter_text_blocks(texts, BLOCK_BYTES):
            yield pa.array(
                scanner.findings(TokenizedBlock(block["text"], SEPARATORS)), arrow_type
            )

    return scan_batches(F.expr(TEXT_SQL))


class _LicenseScanner:
    def __init__(self, policy: LicensePolicy):
        self._policy = policy
        self._automaton = ahocorasick.Automaton()
        families = (*policy.licenses, *policy.exceptions)
        patterns = dict.fromkeys(TAGS) | {
            p: family for family in families for p in family.phrases
        }
        for phrase, family in patterns.items():
            for spelling in (phrase, phrase.replace("license", "licence")):
                normalized, space_offsets = TokenizedBlock(
                    pa.array([spelling]), SEPARATORS
                ).spaced()
                payload = (
                    len(space_offsets) - 1,
                    spelling if family else phrase,
                    family,
                )
                self._automaton.add_word(normalized.decode("latin-1"), payload)
        self._automaton.make_automaton()

    def findings(self, block: TokenizedBlock) -> list[dict]:
        """Return one `FINDING_SCHEMA` record per text in the block."""
        defaults = {"notices": [], "statements": [], "labels": [], "score": 0.0}
        rows = [{"n_words": n, **defaults} for n in np.diff(block.first_words).tolist()]
        for text_index, group in groupby(self._matches(block), lambda pair: pair[0]):
            matches = sorted(
                (match for _, match in group), key=lambda m: (m.first, -m.stop)
            )
            rows[text_index] |= self._describe(
                block, matches, int(block.first_words[text_index])
            )
        return rows

    def _matches(self, block: TokenizedBlock) -> Iterator[tuple[int, _Match]]:
        """Yield (text index, match) for every match that does not cross a text boundary."""
        normalized, space_offsets = block.spaced()
        # Latin-1 decodes each byte to one character, so byte offsets are preserved.
        hits = list(self._automaton.iter(normalized.decode("latin-1")))
        stops = np.searchsorted(space_offsets, [end for end, _ in hits])
        text_indices = np.searchsorted(block.first_words, stops) - 1
        for text_index, stop, (_, (n_words, *fields)) in zip(
            text_indices.tolist(), stops.tolist(), hits
        ):
            if stop - n_words >= block.first_words[text_index]:
                yield text_index, _Match(stop - n_words, stop, *fields)

    def _describe(
        self, block: TokenizedBlock, matches: list[_Match], first_word: int
    ) -> dict:
        notices = [
            (m.first - first_word, m.phrase, m.family.label)
            for m in matches
            if m.family
        ]
        labels = {label for *_, label in notices}
        statements = []
        for word_index, tokens in self._statements(block, matches):
            families = [token for token in tokens if isinstance(token, License)]
            labels.update(family.label for family in families)
            try:
                evaluation = True, evaluate_restriction(tokens, self._policy)
            except MalformedExpressionError:
                evaluation = False, max(
                    [UNKNOWN, *(family.restriction for family in families)]
                )
            expression = " ".join(
                t.label if isinstance(t, License) else t.upper() for t in tokens
            )
            statements.append((word_index - first_word, expression, *evaluation))
        score = max((score for *_, score in statements), default=0.0)
        return dict(
            notices=notices, statements=statements, labels=sorted(labels), score=score
        )

    def _statements(
        self, block: TokenizedBlock, matches: list[_Match]
    ) -> list[tuple[int, list]]:
        """Return (first word index, tokens) per statement, skipping matches inside longer ones."""
        statements = []
        consumed_offset = 0
        last_notice = None
        for match in matches:
            end = int(block.stops[match.stop - 1])
            if end <= consumed_offset:
                continue
            if match.family is None:
                tokens, end = self._tagged_tokens(block.data, end, TAGS[match.phrase])
                if tokens:
                    statements.append((match.first, tokens))
                    consumed_offset, last_notice = end, None
                continue
            operator = last_notice and _find_operator_between(block, last_notice, match)
            is_exception = match.family in self._policy.exceptions
            if operator and (operator == "with") == is_exception:
                statements[-1][1].extend([operator, match.family])
            elif is_exception:
                continue
            else:
                statements.append((match.first, [match.family]))
            consumed_offset, last_notice = end, match
        return statements

    def _tagged_tokens(
        self, data: bytes, offset: int, allow_unknown: bool
    ) -> tuple[list[Token], int]:
        """Return the tokens after a tag and their end offset, stopping at a line end or prose."""
        separator = _TAG_SEPARATOR.match(data, offset)
        tokens = []
        is_complete = False
        offset = separator.end() if separator else len(data)
        while token_match := _TOKEN.match(data, offset):
            word = token_match[1].decode()
            if is_complete and word not in PRECEDENCE and word != ")":
                break
            is_complete = word not in PRECEDENCE and word != "("
            tokens.append(
                word if word in (*PRECEDENCE, "(", ")") else self._policy.identify(word)
            )
            offset = token_match.end()
        has_known_license = any(
            isinstance(t, License) and t != UNKNOWN_LICENSE for t in tokens
        )
        return (tokens if allow_unknown or has_known_license else []), offset


def _find_operator_between(
    block: TokenizedBlock, left: _Match, right: _Match
) -> str | None:
    """Return the last operator between two nearby notices in the same sentence, or None."""
    gap_indices = range(left.stop, right.first)
    if not 0 < len(gap_indices) <= MAX_WORDS_BETWEEN:
        return None
    if _SENTENCE_END.search(
        block.data, block.stops[left.stop - 1], block.starts[right.first]
    ):
        return None
    words = [
        block.data[block.starts[i] : block.stops[i]].decode("latin-1")
        for i in gap_indices
    ]
    # The "or" in "version 2 or later" refers to other versions, so it is not a licence operator.
    bigrams = zip(words, [*words[1:], ""])
    operators = [
        w
        for w, next_word in bigrams
        if w in PRECEDENCE and next_word not in ("later", "any")
    ]
    return operators[-1] if operators else None
