"""Compute reachability with iterative joins on term graphs of any depth, including cyclic ones.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
Joins that fan out on high-degree (hub) terms are salted. In the other joins, both sides come
directly from a shuffle, which lets adaptive query execution split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.operators import skew
from answermill.operators.skew import (
    LookupTable,
    salted_join,
    aggregate_for_skew_join,
    with_group_aggregates,
)
from answermill.sources.scratch import IterationCheckpoint, ScratchFolder

LEVELS_PER_STEP = 4


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of (term, ancestor) edges as (term, ancestor, distance).

    A term is never its own ancestor. The search depth doubles with each iteration: any shortest
    path longer than the current depth starts with a shortest path of exactly that length, so only
    those need to be extended.
    """
    direct_paths = (
        edges.where("term != ancestor").distinct().withColumn("distance", F.lit(1))
    )
    state = IterationCheckpoint(direct_paths, F.max("distance"))
    depth = 1
    while state.progress == depth:
        paths = state.rows.union(extend_paths(state.rows, depth))
        state.advance(_keep_shortest_paths(paths, "term", "ancestor"))
        depth *= 2
    return state.rows


def extend_paths(paths: DataFrame, length: int) -> DataFrame:
    """Extend each (term, ancestor, distance) path of the given length by every path from its end.

    The join is salted because a hub's output is its descendants times its ancestors, which can be
    large even when both inputs are small.
    """
    prefixes = paths.where(F.col("distance") == length).selectExpr(
        "term", "ancestor AS via"
    )
    return (
        salted_join(
            [prefixes, paths.withColumnRenamed("term", "via")], ["via"], n_repeating=2
        )
        .where("term != ancestor")
        .selectExpr("term", "ancestor", f"distance + {length} AS distance")
    )


class AdjacencyList:
    """Deduplicated (term, ancestor) edges, materialized for repeated child lookups.

    Hub edges are salted once up front, so later lookups do not have to count children again.
    """

    def __init__(self, edges: DataFrame, scratch: ScratchFolder):
        child_edges = edges.selectExpr("term AS child", "ancestor AS term").dropna(
            subset="term"
        )
        self._links = scratch.store(child_edges.distinct())
        n_salts = F.expr(f"ceil(count(*) / {skew.MIN_SLICE_ROWS}) AS n_parts")
        self._hubs = LookupTable(
            self._links.groupBy("term").agg(n_salts).where("n_parts > 1"), ["term"]
        )
        if self._hubs.n_bytes:
            salt = F.expr("pmod(xxhash64(child), coalesce(n_parts, 1)) AS part")
            salted_edges = self._hubs.join_to(self._links).select("child", "term", salt)
            self._links = scratch.store(salted_edges)

    def below(self, terms: DataFrame) -> DataFrame:
        """Return one `term` row per child of each input term. Input terms must be distinct."""
        parents = terms.select("term")
        if self._hubs.n_bytes:
            salts = F.expr("explode(sequence(0, coalesce(n_parts, 1) - 1)) AS part")
            parents = parents.join(self._hubs.rows, "term", "left").select(
                "term", salts
            )
        return self._links.join(parents, parents.columns).selectExpr("child AS term")


def find_descendants(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return (term, distance) for the root terms, at distance 0, and all their descendants.

    This is a breadth-first search from the roots, which is far cheaper than `find_ancestors`.
    """
    with ScratchFolder(edges.sparkSession, "edges") as scratch:
        adjacency = AdjacencyList(edges, scratch)
        initial_df = roots.select("term").distinct().withColumn("distance", F.lit(0))
        state, depth = IterationCheckpoint(initial_df, F.max("distance")), 0
        while state.progress == depth:
            visited = state.rows
            frontier = visited.where(F.col("distance") == depth).select("term")
            for _ in range(LEVELS_PER_STEP):
                depth += 1
                frontier = adjacency.below(frontier).distinct()
                visited = visited.union(frontier.withColumn("distance", F.lit(depth)))
            state.advance(_keep_shortest_paths(visited, "term"))
    return state.rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (term, group_term, group_size) for every term in undirected (term, other) edges.

    Each component is identified by its minimum term. Uses the alternating large-star/small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): edges are
    rewired towards smaller terms, never increasing in number, until each component is a star.
    """
    pairs = edges.selectExpr(
        "greatest(term, other) AS high", "least(term, other) AS low"
    )
    initial_df = pairs.where("high != low").distinct().withColumn("moved", F.lit(True))
    state = IterationCheckpoint(initial_df, F.bool_or("moved"))
    while state.progress:
        state.advance(_small_star(_large_star(state.rows)))
    terms = edges.select(F.explode(F.array("term", "other")).alias("term")).distinct()
    members = terms.join(state.rows, F.col("term") == F.col("high"), "left").selectExpr(
        "term", "coalesce(low, term) AS group_term"
    )
    members_with_size = with_group_aggregates(
        members, ["group_term"], F.count("*").alias("group_size")
    )
    return members_with_size.select("term", "group_term", "group_size")


def _keep_shortest_paths(paths: DataFrame, *endpoint_columns: str) -> DataFrame:
    return paths.groupBy(*endpoint_columns).agg(F.min("distance").alias("distance"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that term's minimum neighbour, if it is smaller."""
    min_neighbours = aggregate_for_skew_join(
        edges, ["high"], F.min("low").alias("least")
    ).toDF("low", "least")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each term and its other smaller neighbours to its minimum neighbour."""
    return (
        with_group_aggregates(edges, ["high"], F.min("low").alias("least"))
        .selectExpr("if(low = least, high, low)", "least", "moved OR low != least")
        .toDF("high", "low", "moved")
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
