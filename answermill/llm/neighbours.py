"""Approximate nearest neighbour search by inner product, using a kd-tree over random projections.

The top-level tree partitions the vectors into cells of bounded size. Each cell is a file with its
own subtree and a bounding box, and adjacent cells are grouped into stripes. Queries assigned to the
same cell are batched into a block, which searches that cell's stripe in order of distance, holding
one cell in memory at a time. Each query is then routed only to the other stripes that lie within
its stopping radius.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answermill.llm.cell_tree import CellTree, StoredCell
from answermill.llm.chi_square import chi_square_quantile
from answermill.llm.projected_search import KdTree, projection, search_cells
from answermill.llm.task_files import memory_map_arrays, unique_file_path, write_arrays
from answermill.operators.skew import LookupTable
from answermill.runtime import SHUFFLE_PARTITIONS
from answermill.sources.filesystem import qualify_path
from answermill.sources.scratch import ScratchFolder

# Minimum number of sampled vectors used to fit each region of the top-level tree.
MIN_REGION_SAMPLES = 32

_TREES_SCHEMA = "dimensions int, tree string, n_parts bigint"
_CELLS_SCHEMA = (
    "dimensions int, cell bigint, path string, lows array<double>, highs array<double>"
)
_SEARCH_RESULTS_SCHEMA = """
    dimensions int, stripe bigint, number bigint, vec_id bigint, embedding array<double>,
    point array<double>, floor double, reach double, ids array<bigint>, scores array<double>"""


@dataclass(frozen=True)
class VectorIndex:
    """A stored index: `trees` lists one top-level tree per dimensionality, `cells` their cells."""

    trees: DataFrame
    cells: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        confidence: float = 0.95,
        block_rows: int = 512,
        stripe_cells: int = 256,
    ) -> DataFrame:
        """Return the top k (query_id, rank, vec_id, score) matches per (vec_id, embedding) query.

        Scores are exact inner products in double precision, and ties go to the smaller id. Each
        true neighbour is found with probability at least `confidence`. A query never matches its
        own id or vectors of a different dimensionality. Invalid queries (see `build_index`) produce
        no rows; queries with the same id share one ranked list.
        """
        scratch = ScratchFolder(queries.sparkSession, "search")
        tree_lookup = _lookup_by_dimensions(self.trees)
        stripes_df = scratch.store(tree_lookup.join_to(self._stripes(stripe_cells)))
        matched_df = tree_lookup.join_to(
            _filter_valid_vectors(queries, "array<double>").distinct()
        ).dropna(subset="tree")
        assigned_df = _assign_cells(
            matched_df, lambda tree, vectors, _: tree.query_points(vectors)
        )
        assigned_df = scratch.store(
            assigned_df.withColumn("stripe", F.expr(f"cell DIV {stripe_cells}"))
        )
        cell_counts_df = assigned_df.groupBy("dimensions", "cell").count()
        block_id = F.expr(
            f"xxhash64(cell, pmod(xxhash64(hash), ceil(count / {block_rows})))"
        )
        queries_df = LookupTable(cell_counts_df, ["dimensions", "cell"]).join_to(
            assigned_df
        )
        queries_df = queries_df.withColumns(
            {"number": block_id, "floor": F.lit(-np.inf)}
        )

        results_df = first_pass_df = scratch.store(
            _search_stripes(queries_df, stripes_df, k, confidence)
        )
        if not stripes_df.where("stripe > 0").isEmpty():
            results_df = first_pass_df.union(
                _search_stripes(
                    _route_to_other_stripes(first_pass_df, stripes_df),
                    stripes_df,
                    k,
                    confidence,
                )
            )
        candidates_df = results_df.selectExpr(
            "vec_id", "inline(arrays_zip(ids, scores))"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            candidates_df.toDF("query_id", "vec_id", "score")
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(F.col("rank") <= k)
        )

    def _stripes(self, stripe_cells: int) -> DataFrame:
        """Group cells into stripes with bounding boxes: (dimensions, stripe, cells, lows, highs)."""
        bound_sql = "reduce(cells.{0}, cells[0].{0}, (a, b) -> zip_with(a, b, (x, y) -> {1}(x, y))) {0}"
        return (
            self.cells.groupBy(
                "dimensions", F.expr(f"cell DIV {stripe_cells} AS stripe")
            )
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(cell, path, lows, highs))) AS cells"
                )
            )
            .selectExpr(
                "*",
                bound_sql.format("lows", "least"),
                bound_sql.format("highs", "greatest"),
            )
        )


def build_index(
    vectors: DataFrame,
    folder: str,
    *,
    n_projections: int = 10,
    cell_rows: int = 2**14,
    sample_rows: int = 2**19,
    seed: int = 0,
) -> VectorIndex:
    """Build an index of all valid (vec_id, embedding) rows in a new folder.

    Each top-level tree is fitted to a sample of about `sample_rows` vectors of one dimensionality.
    If the sample is too small for one region per cell, each region is hash-partitioned into several
    cells.

    A row is invalid if its id is null, or its vector is null, empty, zero, or has a null or
    non-finite component. Rows are deduplicated before indexing. Other columns are ignored, and empty
    input produces an empty index.
    """
    spark = vectors.sparkSession
    folder = qualify_path(spark, folder)

    def create_unfitted_tree(row: dict) -> CellTree:
        matrix = projection(row["dimensions"], n_projections, seed)
        return CellTree(row["radius"], n_projections, matrix.ravel())

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_row, rows in _group_by_dimensions(batches):
            points = create_unfitted_tree(first_row).jittered(
                _matrix(rows), rows["hash"].to_numpy()
            )
            stats = rows.select(["dimensions", "n_rows", "radius"])
            yield stats.append_column("embedding", pa.array(list(points)))

    def write_tree(sample: pa.Table) -> pa.Table:
        (first_row,), path = sample.slice(0, 1).to_pylist(), unique_file_path(
            f"{folder}/files", ".top"
        )
        n_cells = -(-first_row["n_rows"] // cell_rows)
        n_regions = min(n_cells, -(-sample_rows // MIN_REGION_SAMPLES))
        write_arrays(
            path,
            create_unfitted_tree(first_row)
            .fitted(_matrix(sample), n_regions)
            ._asdict(),
        )
        metadata = {"tree": [path], "n_parts": [-(-n_cells // n_regions)]}
        return pa.table({"dimensions": sample["dimensions"][:1], **metadata})

    def write_cell(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        path = unique_file_path(f"{folder}/files", ".kd")
        embeddings = _matrix(rows)
        tree = _read_tree(rows["tree"][0].as_py())
        order = KdTree.arrange(points := tree.points(embeddings))
        arrays = {
            "ids": rows["vec_id"].to_numpy(),
            "vectors": embeddings,
            "points": points,
        }
        write_arrays(
            path, {name: array[order].ravel() for name, array in arrays.items()}
        )
        metadata = {
            "path": [path],
            "lows": [points.min(axis=0)],
            "highs": [points.max(axis=0)],
        }
        return pa.table(
            {"dimensions": rows["dimensions"][:1], "cell": rows["cell"][:1], **metadata}
        )

    valid_df = _filter_valid_vectors(vectors)
    stats_df = valid_df.groupBy("dimensions").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(
            "sqrt(max(aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x))) AS radius"
        ),
        F.expr("min(hash) AS least_hash"),
    )
    sample_df = _lookup_by_dimensions(stats_df).join_to(valid_df)
    sample_df = sample_df.where(
        f"pmod(hash, n_rows) < {sample_rows} OR hash = least_hash"
    ).distinct()
    schema = "dimensions int, n_rows bigint, radius double, embedding array<double>"
    sample_groups = sample_df.mapInArrow(project_batches, schema).groupBy("dimensions")
    sample_groups.applyInArrow(write_tree, _TREES_SCHEMA).write.parquet(
        f"{folder}/trees"
    )

    tree_lookup = _lookup_by_dimensions(
        spark.read.schema(_TREES_SCHEMA).parquet(f"{folder}/trees")
    )
    assigned_df = _assign_cells(
        tree_lookup.join_to(valid_df.distinct()), CellTree.jittered
    )
    cell_groups = assigned_df.groupBy("dimensions", "cell")
    cell_groups.applyInArrow(write_cell, _CELLS_SCHEMA).write.parquet(f"{folder}/cells")
    return open_index(spark, folder)


def open_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load an index written by `build_index` in this session or an earlier one."""
    schemas = {"trees": _TREES_SCHEMA, "cells": _CELLS_SCHEMA}
    return VectorIndex(
        *(spark.read.schema(s).parquet(f"{folder}/{n}") for n, s in schemas.items())
    )


def _filter_valid_vectors(
    vectors: DataFrame, vector_type: str | None = None
) -> DataFrame:
    """Return (vec_id, embedding, dimensions, hash) for the valid rows."""
    embedding = (
        F.col("embedding").cast(vector_type) if vector_type else F.col("embedding")
    )
    is_valid = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    valid_df = vectors.select(F.col("vec_id").cast("bigint"), embedding).where(is_valid)
    return valid_df.selectExpr(
        "*", "size(embedding) AS dimensions", "xxhash64(*) AS hash"
    )


def _lookup_by_dimensions(df: DataFrame) -> LookupTable:
    return LookupTable(df, ["dimensions"])


def _assign_cells(df: DataFrame, project_fn: Callable[..., np.ndarray]) -> DataFrame:
    """Add each row's `cell`, based on the point from `project_fn(tree, vectors, hashes)`."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_row, rows in _group_by_dimensions(batches):
            tree = _read_tree(first_row["tree"])
            hashes = rows["hash"].to_numpy()
            regions = tree.regions(project_fn(tree, _matrix(rows), hashes))
            n_parts = first_row["n_parts"]
            yield rows.append_column(
                "cell", pa.array(regions * n_parts + hashes % n_parts)
            )

    return df.mapInArrow(
        assign_batches, df.withColumn("cell", F.lit(None).cast("long")).schema
    )


def _search_stripes(
    queries_df: DataFrame, stripes_df: DataFrame, k: int, confidence: float
) -> DataFrame:
    """Search each query block's stripe, returning one `_SEARCH_RESULTS_SCHEMA` row per query."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in zip(
                batch.drop_columns("block").to_pylist(), batch["block"]
            ):
                queries = pa.RecordBatch.from_struct_array(block.values)
                yield _search_query_block(row, queries, k, confidence)

    query_struct = F.struct(
        "dimensions", "stripe", "number", "vec_id", "embedding", "floor"
    )
    block_groups = queries_df.groupBy("dimensions", "tree", "stripe", "number")
    # Rows are small but compute-heavy, so fix the partition count to prevent size-based coalescing.
    n_partitions = int(queries_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (
        block_groups.agg(F.sort_array(F.collect_list(query_struct)).alias("block"))
        .join(
            stripes_df.select("dimensions", "stripe", "cells"),
            ["dimensions", "stripe"],
            "left",
        )
        .repartition(n_partitions, "number", "stripe")
        .mapInArrow(search_batches, _SEARCH_RESULTS_SCHEMA)
    )


def _search_query_block(
    stripe: dict, block: pa.RecordBatch, k: int, confidence: float
) -> pa.RecordBatch:
    tree = _read_tree(stripe["tree"])
    queries = _matrix(block)
    min_scores = block["floor"].to_numpy()
    stop_ratio = chi_square_quantile(confidence, tree.n_projections)
    cells = [
        StoredCell(tree, c["path"], c["lows"], c["highs"])
        for c in stripe["cells"] or ()
    ]
    cells.sort(key=lambda cell: cell.distances(queries).sum())
    ids, scores = search_cells(
        cells, block["vec_id"].to_numpy(), queries, k, stop_ratio, min_scores
    )
    end_offsets = np.cumsum((is_match := scores > -np.inf).sum(axis=1))
    result_columns = {
        "point": pa.array(list(tree.query_points(queries))),
        "floor": scores[:, -1],
        "reach": tree.reaches(queries, scores[:, -1], stop_ratio),
        "ids": pa.ListArray.from_arrays([0, *end_offsets], ids[is_match]),
        "scores": pa.ListArray.from_arrays([0, *end_offsets], scores[is_match]),
    }
    query_batch = block.drop_columns("floor")
    return pa.record_batch(
        dict(zip(query_batch.column_names, query_batch.columns)) | result_columns
    )


def _route_to_other_stripes(
    first_pass_df: DataFrame, stripes_df: DataFrame
) -> DataFrame:
    """Pair each query with every other stripe whose bounding box is within its stopping radius."""
    axis_distances = (
        "transform(point, (x, i) -> greatest(lows[i] - x, x - highs[i], 0D))"
    )
    is_in_range = f"stripe != home AND aggregate({axis_distances}, 0D, (sum, gap) -> sum + gap * gap) <= reach"
    queries_df = first_pass_df.drop("ids", "scores").withColumnRenamed("stripe", "home")
    return (
        _lookup_by_dimensions(stripes_df.drop("cells"))
        .join_to(queries_df)
        .where(is_in_range)
    )


def _group_by_dimensions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Group each batch by vector dimensionality, yielding (first row, rows) for each group."""
    for batch in batches:
        for n_dimensions in pc.unique(batch["dimensions"]):
            rows = batch.filter(pc.equal(batch["dimensions"], n_dimensions))
            yield rows.slice(0, 1).to_pylist()[0], rows


def _read_tree(path: str) -> CellTree:
    return CellTree(**memory_map_arrays(path))


def _matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
