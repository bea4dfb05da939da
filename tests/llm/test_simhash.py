import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from answermill.llm import queries
from answermill.llm.simhash import find_hamming_edges, drop_near_duplicates
from answermill.runtime import create_small_df
from tests.llm.corpus import create_documents_df, generate_text, split_words
from tests.support.compare import assert_rows


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def test_groups_match_all_pairs_comparison(spark, corpus_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert_rows(queries.group_near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_edges_are_within_radius_and_preserve_connected_components(spark, radius):
    rng, fingerprints = random.Random(radius), [0, -1]
    for _ in range(150):
        bit_flips = rng.sample(
            [1 << bit for bit in range(63)] + [-(2**63)], rng.randint(1, 4)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(bit_flips))
    fingerprints = set(fingerprints)
    edges = find_hamming_edges(
        create_small_df(spark, zip(fingerprints), "fingerprint bigint"), radius
    ).collect()
    pairs_within_radius = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert all(hamming_distance(*edge) <= radius for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs_within_radius)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 80) for seed in range(4))
    documents_df = create_documents_df(
        spark, [a, a, a, b, c, c, d, None, ""], [1, 1, None, 1, 9, 4, None, 7, 8]
    )
    deduplicated_df = drop_near_duplicates(documents_df).select("doc_id", "text")
    assert_rows(deduplicated_df, [(1, a), (1, b), (4, c), (None, d), (7, None)])
