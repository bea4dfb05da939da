"""Check spelling variant groups against a brute-force reference. All misspellings are synthetic."""

import random
from itertools import product

import pytest

from answermill.llm import spelling
from answermill.llm.queries import read_corpus_table
from answermill.llm.spelling import group_spelling_variants, extract_words
from answermill.runtime import create_small_df
from tests.llm.corpus import create_documents_df
from tests.llm.plain_spelling import reference_tokenize, reference_variants
from tests.support.compare import assert_rows, settings
from tests.support.faults import inject_task_failures


def create_occurrences_df(spark, words):
    return create_small_df(
        spark, [(word, 1, "x") for word in words], "word string, n int, root string"
    )


def test_variants_match_reference_on_full_corpus(spark, corpus_dir, texts):
    variants_df = group_spelling_variants(
        extract_words(read_corpus_table(spark, corpus_dir))
    )
    assert_rows(
        variants_df,
        reference_variants(
            word for text in texts.values() for word in reference_tokenize(text)
        ),
    )


def test_extract_words_preserves_case_of_accented_letters(spark):
    documents_df = create_documents_df(
        spark, ["ÉCOLE×2 l'Œuvre", None, "", "A", "A"], [1, 2, 3, None, None]
    )
    expected = [(1, "École×"), (1, "l"), (1, "uvre"), (None, "a"), (None, "a")]
    assert_rows(extract_words(documents_df), expected)


def test_resolves_canonical_forms_ties_and_roots(spark):
    counts = {"colour": 24, "color": 12, "colon": 12, "colo": 9, "coloo": 6, "cxloo": 3}
    counts |= {"cloour": 3, "colours": 13, "rare": 2, None: 5, "": 5}
    words = [word for word, n in counts.items() for _ in range(n)]
    expected = [
        ("colour", None, "colour", 24, 2, None),
        ("colours", None, "colours", 13, 1, None),
        ("cloour", None, "cloour", 3, 0, None),
        ("color", "colour", "colour", 12, 3, 24),
        ("colon", None, "colon", 12, 2, None),
        ("coloo", "colon", "colon", 6, 3, 12),
        ("cxloo", "coloo", "colon", 3, 1, 6),
    ]
    assert_rows(
        group_spelling_variants(
            inject_task_failures(create_occurrences_df(spark, words))
        ),
        expected,
    )


@pytest.mark.parametrize("max_block_words", [1, 20, 10_000])
def test_block_splitting_does_not_drop_or_duplicate_pairs(spark, max_block_words):
    rng = random.Random(2)
    words = ["".join(rng.choices("abé😀", k=rng.randint(1, 8))) for _ in range(6000)]
    words += ["a" * 5000, "a" * 5001, "a" * 5001, "a" * 2500 + "b" + "a" * 2500]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        occurrences_df = create_occurrences_df(spark, words)
        thresholds = {"min_length": 1, "min_count": 1}
        variants_df = group_spelling_variants(
            occurrences_df, max_block_words=max_block_words, **thresholds
        )
        assert_rows(variants_df, reference_variants(words, **thresholds))


def test_long_common_prefix_does_not_create_oversized_blocks(spark):
    words = [
        "commonbeginning" + "".join(suffix) for suffix in product("abcdef", repeat=5)
    ]
    block_members_df = spelling._blocks(create_occurrences_df(spark, words), 50)
    assert block_members_df.groupBy("block").count().where("count > 50").isEmpty()


def test_dominance_must_be_greater_than_one(spark):
    with pytest.raises(ValueError, match="circles"):
        group_spelling_variants(create_occurrences_df(spark, []), dominance=1)
