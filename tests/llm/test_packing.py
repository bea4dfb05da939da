from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest

from answermill.llm import queries
from answermill.llm.cutting_stock import find_best_patterns, solve_cutting_stock
from answermill.llm.packing import pack
from tests.llm.corpus import (
    token_ids_crc32,
    create_documents_df,
    token_ids,
    create_documents_with_bad_ids,
)


def test_chunks_cover_every_token_once_and_fill_sequences(spark, corpus_dir, texts):
    chunks = queries.pack_documents(spark, corpus_dir).collect()
    tokens_by_doc = defaultdict(int)
    tokens_by_sequence = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = token_ids(texts[chunk.doc_id])
        assert (chunk.start, chunk.doc_tokens) == (
            tokens_by_doc[chunk.doc_id],
            len(ids),
        )
        assert chunk.ids_crc32 == token_ids_crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        tokens_by_doc[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == tokens_by_sequence[chunk.sequence_id] <= 4096 - chunk.length
        )
        tokens_by_sequence[chunk.sequence_id] += chunk.length
    assert tokens_by_doc == {
        doc_id: len(token_ids(text)) for doc_id, text in texts.items()
    }
    assert sorted(tokens_by_sequence) == list(range(len(tokens_by_sequence)))
    assert len(tokens_by_sequence) <= sum(tokens_by_sequence.values()) / 4096 / 0.98 + 1


def test_sequences_contain_all_token_ids_and_are_padded(spark):
    documents_df = create_documents_with_bad_ids(spark)
    packing = pack(
        documents_df, queries.tokenizer_path(), 2, capacity=500, max_padding=0.9
    )
    actual = []
    for row in packing.sequences(pad_id=7).collect():
        ids = np.frombuffer(row.token_ids, "<u4")
        assert ids[row.n_tokens :].tolist() == [7] * (500 - row.n_tokens)
        actual += [
            tuple(chunk) for chunk in np.split(ids[: row.n_tokens], row.offsets[1:])
        ]
    assert sorted(actual) == sorted(
        token_ids(row.text) for row in documents_df.collect()
    )


def test_documents_are_split_further_to_reduce_padding(spark):
    packing = pack(
        create_documents_df(spark, ["a " * 33] * 64),
        queries.tokenizer_path(),
        2,
        capacity=64,
    )
    assert packing.placements().select("sequence_id").distinct().count() <= 35


def test_cutting_stock_beats_first_fit_decreasing():
    # On this input, first-fit decreasing needs 11 sequences for every 9 in the optimal plan.
    sizes = np.array([23, 26, 27, 51])
    demands = np.array([12, 6, 6, 6]) * 10**9
    plan = solve_cutting_stock(sizes, demands, 100)
    assert sum(count for _, count in plan) == pytest.approx(9 * 10**9, abs=1)


@pytest.mark.parametrize("seed", range(12))
def test_plans_meet_any_demand_exactly(seed):
    rng = np.random.default_rng(seed)
    sizes = np.unique(rng.integers(1, 20 * seed + 21, 5 * seed + 1))
    demands = rng.integers(1, 10 ** (seed % 6 * 2) + 1, len(sizes))
    plan = solve_cutting_stock(sizes, demands, 256)
    assert sum(pattern * count for pattern, count in plan).tolist() == demands.tolist()
    assert all(0 < pattern @ sizes <= 256 for pattern, _ in plan)


def test_pricing_matches_brute_force():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.1, 0.19, -0.1, 0.43])
    feasible_patterns = [
        np.array(counts)
        for counts in product(range(9), repeat=4)
        if counts @ sizes <= 25
    ]
    expected = [
        max(pattern @ prices for pattern in feasible_patterns if pattern[i])
        for i in range(4)
    ]
    assert find_best_patterns(sizes, prices, 25) @ prices == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(8))
def test_plans_are_within_one_sequence_of_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(range(5, 30), 4, False))
    demands = rng.integers(1, 9, 4)
    patterns = [
        counts for counts in product(range(9), repeat=4) if 0 < counts @ sizes <= 40
    ]

    @cache
    def min_sequences(remaining):
        next_states = {
            tuple(max(n - used, 0) for n, used in zip(remaining, p)) for p in patterns
        } - {remaining}
        return min((1 + min_sequences(state) for state in next_states), default=0)

    n_sequences = sum(count for _, count in solve_cutting_stock(sizes, demands, 40))
    assert 0 <= n_sequences - min_sequences(tuple(demands.tolist())) <= 1
