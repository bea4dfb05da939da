"""Test license scanning against a word-by-word reference search. All notices are synthetic."""

import random
import re

import pytest

from answermill.llm import queries
from answermill.llm.license_expressions import (
    MalformedExpressionError,
    evaluate_restriction,
    to_postfix,
)
from answermill.llm.license_scan import drop_restricted, find_licenses
from answermill.llm.license_terms import (
    EXCEPTIONS,
    LICENSES,
    PERMISSIVE,
    License,
    LicensePolicy,
)
from tests.llm.corpus import create_documents_df
from tests.support.compare import assert_rows, get_query_plan, collect_rows
from tests.support.faults import inject_task_failures

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

SPDX_TAG = "// SPDX-License-Identifier:"

# (text, expected labels, expected score)
CASES = [
    (None, "", 0.0),
    ("My driving license: expired and gone.", "", 0.0),
    ("The SPDX license identifier is a tag.", "", 0.0),
    ("Released under the MIT Licence.", "mit", 0.2),
    ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc", 0.8),
    ("GNU Lesser General Public\n# License", "gpl,lgpl", 0.4),
    ("The MIT license or, if you like, the GNU General Public License", "gpl,mit", 0.2),
    ("The MIT license. Or so it says. All rights reserved", "mit,reserved", 1.0),
    ("GNU GPL version 2 or later, fonts under the MIT license", "gpl,mit", 0.6),
    ("GNU GPL version 2 with the Classpath exception", "classpath-exception,gpl", 0.4),
    (f"{SPDX_TAG} GPL-2.0+ */ int or;", "gpl", 0.6),
    (f"{SPDX_TAG} MIT OR CC-BY-NC-SA-4.0", "cc-by,cc-by-nc,mit", 0.2),
    (f"{SPDX_TAG} CC0-1.0 OR MIT AND GPL-3.0-or-later", "cc0,gpl,mit", 0.0),
    (f"{SPDX_TAG} (CC0-1.0 OR MIT) AND GPL-3.0-only\nor MIT", "cc0,gpl,mit", 0.6),
    (
        f"{SPDX_TAG} GPL-2.0 WITH Linux-syscall-note AND MIT",
        "gpl,mit,syscall-exception",
        0.4,
    ),
    (f"{SPDX_TAG} GPL-2.0 WITH Other-exception", "gpl,unknown", 0.6),
    (f"{SPDX_TAG} DocumentRef-a:LicenseRef-b", "unknown", 0.9),
    (f"{SPDX_TAG} (MIT OR", "mit", 0.9),
    (f"{SPDX_TAG} {'(' * 5000}MIT{')' * 5000}", "mit", 0.2),
    (f"{SPDX_TAG} MIT\n{SPDX_TAG} MPL-2.0. Thanks", "mit,mpl", 0.4),
    ('{"license": "(BSD-3-Clause OR AGPL-3.0)"}', "agpl,bsd", 0.2),
]


def reference_phrase_matches(text, phrases):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    patterns = [(phrase.split(), phrase, label) for phrase, label in phrases.items()]
    return len(words), [
        (start, phrase, label)
        for start in range(len(words))
        for phrase_words, phrase, label in patterns
        if words[start : start + len(phrase_words)] == phrase_words
    ]


def reference_match_summary(doc_id, text):
    n_words, matches = reference_phrase_matches(text, BASE_PHRASES)
    starts = [match[0] for match in matches]
    labels = sorted({match[2] for match in matches})
    start_range = min(starts, default=None), max(starts, default=None)
    return doc_id, n_words, len(matches), *start_range, ",".join(labels)


def test_scan_licenses_matches_reference(spark, corpus_dir, texts):
    result = queries.scan_licenses(spark, corpus_dir)
    assert_rows(
        result.drop("labels", "score"),
        [reference_match_summary(*row) for row in texts.items()],
    )
    for base_labels, labels, score in collect_rows(
        result.select("base_labels", "labels", "score")
    ):
        assert set(base_labels.split(",")) <= {
            "",
            *labels.split(","),
        } and 0 <= score <= bool(labels)
    assert (
        "Exchange" not in get_query_plan(result)
        and get_query_plan(result).count("ArrowEvalPython") == 1
    )


def test_finds_all_notices_without_crossing_document_boundaries(spark):
    phrases = {
        p: family.label for family in (*LICENSES, *EXCEPTIONS) for p in family.phrases
    }
    tokens = "CC cc BY by nc sa all Rights reserved,all_rights écc é 😀 - \n gnu gpl \x00".split(
        " "
    )
    rng = random.Random(3)
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(600)]
    rows = (
        find_licenses(inject_task_failures(create_documents_df(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, rows, strict=True):
        n_words, matches = reference_phrase_matches(text, phrases)
        assert (row.n_words, sorted(row.notices)) == (n_words, sorted(matches))


def test_labels_and_scores(spark):
    result = find_licenses(create_documents_df(spark, [text for text, *_ in CASES]))
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)]
    assert_rows(
        result.selectExpr("doc_id", "array_join(labels, ',')", "score"), expected
    )


def test_finds_notice_at_end_of_long_text(spark):
    documents = create_documents_df(
        spark, ["word " * 4_000_000 + f"{SPDX_TAG} (mit AND) cc by"]
    )
    (row,) = find_licenses(documents).collect()
    assert row.notices == [(4_000_005, "cc by", "cc-by")]
    assert row.statements[0] == (4_000_000, "( mit AND )", False, 0.9)


def test_drop_restricted_preserves_columns_and_duplicate_rows(spark):
    texts = ["Für Freunde", "MIT license", "MIT license", None]
    documents = create_documents_df(spark, texts, [1, None, None, 1]).withColumnRenamed(
        "lang", "score"
    )
    policy = LicensePolicy(
        [*LICENSES, License("private", 1.0, phrases=["für freunde"])]
    )
    assert_rows(
        drop_restricted(documents, PERMISSIVE, policy), collect_rows(documents)[1:]
    )


def test_evaluate_restriction_matches_recursive_reference():
    rng = random.Random(4)

    def generate_operand(depth):
        if depth and rng.random() < 0.4:
            tokens, value = generate_expression("or", depth - 1)
            return ["(", *tokens, ")"], value
        family = rng.choice(LICENSES)
        if rng.random() < 0.3:
            return [family, "with", EXCEPTIONS[0]], min(family.restriction, 0.4)
        return [family], family.restriction

    def generate_expression(operator, depth):
        generate_term = (
            (lambda: generate_expression("and", depth))
            if operator == "or"
            else lambda: generate_operand(depth)
        )
        terms = [generate_term() for _ in range(rng.randint(1, 3))]
        tokens = [
            token for term_tokens, _ in terms for token in (operator, *term_tokens)
        ][1:]
        return tokens, (min if operator == "or" else max)(value for _, value in terms)

    for _ in range(300):
        tokens, value = generate_expression("or", 3)
        assert evaluate_restriction(tokens, LicensePolicy()) == value


def test_to_postfix_respects_operator_precedence():
    a, b, c = LICENSES[:3]
    assert to_postfix([a, "or", b, "and", c, "or", a]) == [
        a,
        b,
        c,
        "and",
        "or",
        a,
        "or",
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a a",
        "a or",
        "or a",
        "( a",
        "a )",
        "( )",
        "a with a",
        "x",
        "( a or a ) with x",
    ],
)
def test_rejects_malformed_expressions(text):
    tokens = [
        {"a": LICENSES[0], "x": EXCEPTIONS[0]}.get(word, word) for word in text.split()
    ]
    with pytest.raises(MalformedExpressionError):
        evaluate_restriction(tokens, LicensePolicy())
