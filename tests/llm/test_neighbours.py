from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from answermill.llm import queries
from answermill.llm.cell_tree import CellTree, StoredCell
from answermill.llm.chi_square import chi_square_quantile
from answermill.llm.neighbours import build_index
from answermill.llm.projected_search import (
    Cell,
    KdTree,
    lift_to_unit_sphere,
    projection,
    search_cells,
)
from answermill.llm.task_files import memory_map_arrays
from answermill.runtime import create_small_df
from tests.llm.corpus import read_rows
from tests.support.compare import assert_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def assert_recall(result, vectors, query_ids, k):
    rows_by_query, hits = defaultdict(list), []
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == sorted(query_ids)
    for query_id, rows in rows_by_query.items():
        query = vectors[query_id]
        exact_scores = {
            n: (v * query).sum() for n, v in vectors.items() if len(v) == len(query)
        }
        del exact_scores[query_id]
        assert [row.rank for row in rows] == list(
            range(1, min(k, len(exact_scores)) + 1)
        )
        assert [row.score for row in rows] == pytest.approx(
            [exact_scores[r.vec_id] for r in rows], 1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        top_k = sorted(exact_scores, key=lambda n: (-exact_scores[n], n))[:k]
        hits += [row.vec_id in top_k for row in rows]
    assert sum(hits) >= 0.95 * len(hits)


def test_recall_against_brute_force(spark, corpus_dir):
    rows = read_rows(corpus_dir, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"] or [], float) for row in rows}
    vectors = {n: v for n, v in vectors.items() if v.any() and np.isfinite(v).all()}
    query_ids = [n for n in vectors if n % 20 == 0]
    assert_recall(queries.search_neighbours(spark, corpus_dir), vectors, query_ids, 20)


def test_recall_holds_over_many_cells_and_query_blocks(spark, tmp_path):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(3000, 32))))
    vectors_df = create_small_df(
        spark, [(n, v.tolist()) for n, v in vectors.items()], VECTORS_SCHEMA
    )
    index = build_index(vectors_df, str(tmp_path / "index"), cell_rows=700)
    assert index.cells.count() == 5
    for n_cells in (2, 256):
        result = index.search(
            vectors_df.where("vec_id < 40"), 10, block_rows=16, stripe_cells=n_cells
        )
        assert_recall(result, vectors, range(40), 10)


def test_search_handles_few_candidates_duplicates_and_null_ids(spark, tmp_path):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [-2.0, 1.0]),
        (2, [-2.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    rows = create_small_df(spark, [*rows, (4, [1.0])], VECTORS_SCHEMA)
    result = build_index(rows, str(tmp_path / "index")).search(
        rows.where("vec_id IN (1, 4)"), 20
    )
    assert_rows(result, [(1, 1, 2, -2.0), (1, 2, 3, -2.0)])


@pytest.mark.parametrize("size", [1, 256, 257, 2500])
def test_kd_tree_shell_queries_match_brute_force(size):
    rng = np.random.default_rng(size)
    points = rng.normal(size=(size, 4))
    query_points = rng.normal(size=(3, 4))
    points = points[KdTree.arrange(points)]
    tree = KdTree(points)
    distances = ((points - query_points[:, None]) ** 2).sum(axis=2)
    for inner, outer in [(-1, 0.5), (0.5, 3), (3, np.inf)]:
        in_shell = np.zeros((3, size), bool)
        radii = np.full((3, 2), (inner, outer)).T
        for query_indices, leaf, is_within in tree.shells(
            query_points, tree.bounds(query_points), *radii
        ):
            in_shell[query_indices, leaf] = is_within
        assert (in_shell == ((inner < distances) & (distances <= outer))).all()


def test_early_termination_skips_most_of_a_clustered_cell():
    rng = np.random.default_rng(0)
    matrix = projection(64, 10, 0)
    vectors = np.repeat(rng.normal(size=(100, 64)), 50, 0) + rng.normal(
        0, 0.2, (5000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    order = KdTree.arrange(lift_to_unit_sphere(vectors)[0] @ matrix)
    cell = Cell(order, vectors[order], matrix)
    [(ids, _)] = cell.search(
        np.array([0]), vectors[:1], 10, chi_square_quantile(0.95, 10)
    )
    assert len(set(ids) & set(np.argsort(-vectors @ vectors[0])[1:11])) >= 9
    assert cell.n_verified < 250


def build_cells(vectors, matrix, n_cells):
    partitions = np.array_split(
        np.random.default_rng(0).permutation(len(vectors)), n_cells
    )
    partitions = [
        ids[KdTree.arrange(lift_to_unit_sphere(vectors[ids])[0] @ matrix)]
        for ids in partitions
    ]
    return [Cell(ids, vectors[ids], matrix) for ids in partitions]


def test_sharing_scores_across_cells_prunes_more_than_independent_searches():
    rng = np.random.default_rng(0)
    matrix = projection(64, 10, 0)
    vectors = np.repeat(rng.normal(size=(100, 64)), 200, 0) + rng.normal(
        0, 0.2, (20_000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    search_args = np.array([0]), vectors[:1], 10, chi_square_quantile(0.95, 10)
    sequential_cells, independent_cells = (
        build_cells(vectors, matrix, 50) for _ in range(2)
    )
    [ids], _ = search_cells(sequential_cells, *search_args)
    for cell in independent_cells:
        search_cells([cell], *search_args)
    assert len(set(ids) & set(np.argsort(-vectors @ vectors[0])[1:11])) >= 9
    assert 5 * sum(c.n_verified for c in sequential_cells) < sum(
        c.n_verified for c in independent_cells
    )


def test_ties_across_cells_are_broken_by_smallest_id():
    vectors = np.tile([[0.1, 0.7, -0.3], [0.0, 0.1, 9.0]], (30, 1))
    matrix = projection(3, 10, 0)
    search_args = np.array([0]), vectors[:1], 4, chi_square_quantile(0.95, 10)
    assert search_cells(build_cells(vectors, matrix, 20), *search_args)[0].tolist() == [
        [2, 4, 6, 8]
    ]


def create_vectors_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": [*vectors]})
    )


def test_search_cost_scales_near_linearly_on_clustered_data(
    spark, tmp_path, monkeypatch
):
    opened = []
    open_cell = StoredCell._open
    n_products = []
    monkeypatch.setattr(
        StoredCell, "_open", lambda c: opened.append(open_cell(c)) or opened[-1]
    )
    for n_rows in (4000, 16_000):
        rng = np.random.default_rng(n_rows)
        vectors = rng.normal(size=(n_rows // 40, 32)).repeat(40, 0)
        vectors += rng.normal(0, 0.05, vectors.shape)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        index = build_index(
            create_vectors_df(spark, vectors), f"{tmp_path}/{n_rows}", cell_rows=500
        )
        tree = CellTree(**memory_map_arrays(index.trees.first().tree))
        cells = [
            StoredCell(tree, c.path, c.lows, c.highs) for c in index.cells.collect()
        ]
        opened.clear()
        for query_ids in np.arange(0, n_rows, 200)[:, None]:
            nearest_first = sorted(
                cells, key=lambda cell: cell.distances(vectors[query_ids])[0]
            )
            [ids], _ = search_cells(
                nearest_first, query_ids, vectors[query_ids], 10, 18.3
            )
            assert set(ids // 40) == set(query_ids // 40)
        n_products.append(sum(cell.n_verified for cell in opened))
    assert n_products[1] < 6 * n_products[0] and n_products[1] < 80 * 16_000 / 100
    assert len(opened) < 80 * len(cells) / 4


def test_duplicate_vectors_do_not_skew_cell_sizes_with_small_sample(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(6000, 8))
    vectors[::3] = vectors[0]
    vectors_df = create_vectors_df(spark, vectors)
    index = build_index(
        vectors_df, str(tmp_path / "index"), cell_rows=250, sample_rows=250
    )
    sizes = [len(memory_map_arrays(cell.path)["ids"]) for cell in index.cells.collect()]
    assert sum(sizes) == 6000 and max(sizes) < 500
    result = index.search(vectors_df.where("vec_id < 30"), 5, stripe_cells=4)
    assert_recall(result, dict(enumerate(vectors)), range(30), 5)
