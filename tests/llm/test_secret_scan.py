"""Tests for secret detection and masking. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from answermill.llm import queries
from answermill.llm.markov import (
    ALPHABET,
    CUT_COST,
    generate_labelled_samples,
    train_model,
)
from answermill.llm.secret_scan import find_secrets, mask_secrets
from tests.llm.corpus import (
    FAKE_HEX_TOKEN,
    FAKE_API_KEY,
    create_documents_df,
    generate_text,
)
from tests.support.compare import assert_rows, get_query_plan

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

UNSEEN_IDENTIFIERS = """
    internationalization AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS
    org/apache/spark/sql/execution 2023-11-05-release-notes convertUtf8ToUnicode 4111111111111111
    Donaudampfschifffahrtsgesellschaft XMLHttpRequestUpload __init_subclass__ sha256_digest_length
    -------------------- counterrevolutionaries com/en/articles/20481
    getElementsByTagName""".split()


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        generate_labelled_samples(
            create_documents_df(spark, [generate_text(n, 200) for n in range(50)])
        )
    )


def test_pattern_spans_match_reference_regex_search(spark, corpus_dir, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.scan_secrets(spark, corpus_dir).collect()
    }
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        expected_spans, row = ",".join(span[2] for span in spans), rows_by_id[doc_id]
        assert row[1:4] == tuple(expected_spans.count(kind) for kind in REFERENCE_RULES)
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("random"))
            == expected_spans
        )
        assert spans or not row.spans


def test_assignment_span_covers_keyword_and_value(spark, model):
    cases = {
        "😀 Password' : 'letmein' token=short": [("assign", 2, 22)],
        f"api_key={'a' * 24}": [("assign", 0, 32), ("hex", 8, 32)],
        f"{'0' * 23}apikey=letmein": [("hex", 0, 24), ("assign", 23, 37)],
    }
    rows = sorted(
        find_secrets(create_documents_df(spark, list(cases)), model).collect()
    )
    spans = [
        [tuple(span) for span in row.spans if span.kind != "random"] for row in rows
    ]
    assert spans == list(cases.values())


def test_model_distinguishes_unseen_keys_from_unseen_identifiers(spark, model):
    rng, digits = random.Random(0), string.digits
    alphabets = [
        digits + "abcdef",
        digits + string.ascii_uppercase,
        digits + string.ascii_letters,
    ]
    keys = ["".join(rng.choices(alphabets[n % 3], k=20 + n % 30)) for n in range(300)]
    scanned_df = find_secrets(
        create_documents_df(spark, keys + UNSEEN_IDENTIFIERS), model
    )
    flagged_ids = [
        row.doc_id
        for row in scanned_df.where("array_contains(spans.kind, 'random')").collect()
    ]
    assert len(flagged_ids) >= 0.97 * len(keys)
    assert [
        UNSEEN_IDENTIFIERS[n - len(keys)] for n in flagged_ids if n >= len(keys)
    ] == []


@pytest.mark.parametrize(
    "prefix", ["production_service_account_", "com/services/incoming/hook/"]
)
def test_keys_are_found_inside_paths_and_after_prefixes(spark, model, prefix):
    rng = random.Random(1)
    alphabet = string.digits + string.ascii_letters
    texts = [prefix + "".join(rng.choices(alphabet, k=24)) for _ in range(200)]
    assert (
        find_secrets(create_documents_df(spark, texts), model)
        .where("size(spans) > 0")
        .count()
        >= 190
    )


def test_log_ratio_is_maximum_over_all_substrings(spark, model):
    def reference_log_ratio(value):
        codes = [ALPHABET.index(char) for char in value]
        bigram_scores = [
            model.log_ratios[a * len(ALPHABET) + b] for a, b in zip(codes, codes[1:])
        ]
        cut_costs = [0, *(CUT_COST * char.isalnum() for char in value), 0]
        spans = ((i, j) for j in range(len(codes)) for i in range(j - 4))
        return max(
            [
                0.0,
                *(
                    sum(bigram_scores[i:j]) - cut_costs[i] - cut_costs[j + 2]
                    for i, j in spans
                ),
            ]
        )

    values = ["x", FAKE_HEX_TOKEN, f"path/to/{FAKE_API_KEY}/index", *UNSEEN_IDENTIFIERS]
    scored_df = create_documents_df(spark, values).selectExpr(
        "text", model.log_ratio_sql("text", 6)
    )
    assert_rows(scored_df, [(value, reference_log_ratio(value)) for value in values])


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        None: None,
        "": "",
        "nothing to hide": "nothing to hide",
        FAKE_HEX_TOKEN: "*",
        f"😀 token='v1.{FAKE_HEX_TOKEN}.x' é {FAKE_API_KEY}\n": "😀 token='*' é *\n",
        "é secret=abcdef " * 20_000: "é secret=* " * 20_000,
    }
    ids = [None, None, 1, 1, 2, 3]
    masked_df = mask_secrets(create_documents_df(spark, list(cases), ids), model, "*")
    assert_rows(masked_df.select("doc_id", "text"), zip(ids, cases.values()))
    assert not re.search("Exchange|Python|Arrow", get_query_plan(masked_df))
