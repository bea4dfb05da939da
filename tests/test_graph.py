"""Test graph traversals against breadth-first search on a random graph with cycles and a hub."""

import random

import pytest

from answermill.operators.graph import (
    find_ancestors,
    connected_components,
    find_descendants,
)
from answermill.runtime import create_small_df
from tests.support.compare import assert_rows
from tests.support.plain import group_by


def distances(edges, sources):
    out_edges = group_by(edges, lambda edge: edge[0])
    depths = dict.fromkeys(sources, 0)
    queue = list(sources)
    for term in queue:
        for _, neighbor in out_edges[term]:
            if neighbor not in depths:
                depths[neighbor] = depths[term] + 1
                queue.append(neighbor)
    return depths


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(3)
    terms = [f"t{rng.randrange(10**6)}" for _ in range(400)]
    chain_edges = list(zip(terms[:33], terms[1:34]))
    hub_edges = [(term, terms[50]) for term in terms[50:120]]
    return (
        chain_edges
        + hub_edges
        + [tuple(rng.choices(terms[100:], k=2)) for _ in range(260)]
    )


def test_ancestors(spark, edges):
    expected = [
        (term, *ancestor_and_depth)
        for term in {term for term, _ in edges}
        for ancestor_and_depth in distances(edges, [term]).items()
        if ancestor_and_depth[0] != term
    ]
    assert_rows(
        find_ancestors(create_small_df(spark, edges, "term string, ancestor string")),
        expected,
    )


def test_descendants(spark, edges):
    roots = [edges[11][1], edges[40][1], "unknown"]
    actual = find_descendants(
        create_small_df(spark, edges, "term string, ancestor string"),
        create_small_df(spark, zip(roots), "term string"),
    )
    assert_rows(actual, distances([edge[::-1] for edge in edges], roots).items())


def test_connected_components(spark, edges):
    undirected_edges = edges + [edge[::-1] for edge in edges]
    components = {
        term: distances(undirected_edges, [term]) for term, _ in undirected_edges
    }
    expected = [
        (term, min(component), len(component)) for term, component in components.items()
    ]
    assert_rows(
        connected_components(
            create_small_df(spark, edges, "term string, other string")
        ),
        expected,
    )
