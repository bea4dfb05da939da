"""Tests that results stay correct and tasks balanced when a hot key has a third of the rows."""

import pytest
from pyspark.sql import functions as F

from answermill.models.term_suggestions import apply_rules
from answermill.operators import skew
from answermill.operators.cohort import Cohort
from answermill.operators.graph import AdjacencyList, find_descendants, extend_paths
from answermill.operators.quantiles import Distribution
from answermill.runtime import create_small_df
from answermill.sources.scratch import ScratchFolder
from tests.support.compare import assert_rows, get_query_plan, collect_rows, settings

N_ROWS = 30_000


@pytest.fixture(autouse=True)
def large_cluster(spark, monkeypatch):
    """Simulate large tables: lower the skew threshold, disable auto-broadcast and coalescing."""
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 400)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


def create_skewed_df(spark, hot_key="7", value_column="v"):
    return spark.range(N_ROWS).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS k", f"id % 2 AS {value_column}"
    )


def largest_task_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_salted_join_handles_different_hot_key_per_table(spark):
    dfs = [
        create_skewed_df(spark, "7", "a"),
        create_skewed_df(spark, "8", "b"),
        create_skewed_df(spark, "NULL", "c"),
    ]
    unsalted_df = dfs[0].join(dfs[1], "k").join(dfs[2], "k")
    salted_df = skew.salted_join(dfs, ["k"], n_repeating=3)
    assert_rows(salted_df, collect_rows(unsalted_df))
    assert largest_task_share(salted_df) < 0.2 < largest_task_share(unsalted_df)


def test_many_to_many_join_is_balanced_with_default_settings(spark, monkeypatch):
    def create_df(*columns):
        seqn_expr = "if(id < 250, 0, id) AS seqn"
        return spark.range(200_000).selectExpr(
            seqn_expr, *(f"1D AS {c}" for c in columns)
        )

    monkeypatch.undo()
    demographics_df = create_df("riagendr", "ridagemn", "ridreth1")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        cohort_df = Cohort(
            create_df("urxums", "urxucr"), demographics_df, create_df("diq010")
        ).rows()
        assert cohort_df.count() == 250**3 + 199_750
        assert largest_task_share(cohort_df) < 2 / 8


def test_salted_join_handles_many_hot_keys(spark):
    left_df = spark.range(1500 * 25).selectExpr("id % 1500 AS k", "id AS _salt")
    right_df = left_df.toDF("k", "_slices")
    joined_df = skew.salted_join([left_df, right_df], ["k"], n_repeating=2)
    checksum = "count(*)", "sum(_salt * _slices)"
    assert_rows(
        joined_df.selectExpr(*checksum),
        collect_rows(left_df.join(right_df, "k").selectExpr(*checksum)),
    )
    assert joined_df.select("k", F.spark_partition_id()).distinct().count() > 3 * 1500


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_lookup_join_is_salted_when_too_large_to_broadcast(spark, hot):
    df = create_skewed_df(spark, hot)
    lookup_df = spark.range(500).selectExpr("id AS k", "-id AS found")
    joined_df = skew.LookupTable(lookup_df, ["k"]).join_to(df)
    assert_rows(joined_df, collect_rows(df.join(lookup_df, "k", "left")))
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_hot_keys_are_aggregated_separately(spark, hot):
    def count_distinct_by_key(df):
        return df.distinct().groupBy("k").count()

    skewed_df = create_skewed_df(spark, hot)
    counts_df = skew.aggregate_by_key(skewed_df, "k", count_distinct_by_key)
    assert "Union" in get_query_plan(counts_df)
    assert_rows(counts_df, collect_rows(count_distinct_by_key(skewed_df)))
    assert (
        get_query_plan(
            skew.aggregate_by_key(
                create_skewed_df(spark, "id"), "k", count_distinct_by_key
            )
        ).count("Exchange")
        == 1
    )


def test_aqe_splits_skewed_join_with_group_aggregates(spark):
    aqe_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, aqe_conf):
        df = create_skewed_df(spark).withColumn("noise", F.rand(0))
        with_counts_df = skew.with_group_aggregates(df, ["k"], F.count("*").alias("n"))
        assert {row.n for row in with_counts_df.collect()} == {1, N_ROWS // 3 + 1}
        assert "skew=true" in get_query_plan(with_counts_df)


def test_paths_through_hub_term_are_balanced_across_tasks(spark):
    child_edges_df = spark.range(3000).selectExpr(
        "'below' || id AS term", "'hub' AS ancestor", "1 distance"
    )
    parent_edges_df = spark.range(40).selectExpr("'hub'", "'above' || id", "1")
    paths_df = extend_paths(child_edges_df.union(parent_edges_df), 1)
    assert_rows(paths_df.groupBy("distance").count(), [(2, 3000 * 40)])
    assert paths_df.distinct().count() == 3000 * 40
    assert largest_task_share(paths_df) < 0.2


def test_rule_matching_every_question_is_balanced_across_tasks(spark):
    text_exprs = (
        "'V' || id AS variable_name",
        "'' AS label",
        "'ever ' || id AS question",
    )
    rules_df = create_small_df(
        spark, [("words: ever", "T", 0.5)], "cue string, term string, score double"
    )
    scored_df = apply_rules(spark.range(N_ROWS).selectExpr(*text_exprs), rules_df)
    assert scored_df.count() == N_ROWS
    assert largest_task_share(scored_df) < 2 / 8


def test_cohort_aggregates_avoid_join_explosion_on_duplicate_keys(spark):
    def create_duplicates_df(*columns):
        return spark.range(100_000).selectExpr(
            "1L AS seqn", *(f"1D AS {c}" for c in columns)
        )

    cohort = Cohort(
        create_duplicates_df("urxums", "urxucr"),
        create_duplicates_df("riagendr", "ridagemn", "ridreth1"),
        create_duplicates_df("diq010"),
    )
    assert_rows(cohort.cells().agg(F.sum("n_rows")), [(10**15,)])
    assert cohort.attrition().collect()[-1].n_rows == 10**15


def test_quantiles_are_exact_across_partitions(spark):
    rows = [("even", float(n), 1) for n in range(1000)] + [
        ("heavy", 1.0, 3),
        ("heavy", 9.0, 1),
    ]
    histogram_df = create_small_df(
        spark, rows, "name string, value double, weight bigint"
    )
    distribution = Distribution(histogram_df, ["name"])
    assert largest_task_share(distribution.rows) < 0.2
    expected_even = [("even", pct, 9.99 * pct) for pct in (0, 50, 75, 100)]
    expected_heavy = [
        ("heavy", 0, 1.0),
        ("heavy", 50, 1.0),
        ("heavy", 75, 3.0),
        ("heavy", 100, 9.0),
    ]
    assert_rows(
        distribution.percentiles([0, 50, 75, 100]), expected_even + expected_heavy
    )


def test_children_of_hub_term_are_balanced_across_tasks(spark):
    # A third of the terms are children of term 0. Each of those has a chain of two descendants.
    edges_df = spark.range(1, N_ROWS).selectExpr(
        "id AS term", "if(id % 3 = 0, 0, id - 1) AS ancestor"
    )
    terms_df = spark.range(N_ROWS).toDF("term")
    children_df = AdjacencyList(
        edges_df.union(edges_df), ScratchFolder(spark, "test")
    ).below(terms_df)
    assert_rows(children_df, zip(range(1, N_ROWS)))
    assert largest_task_share(children_df) < 0.2
    expected = [(term, term % 3 + (term >= 3)) for term in range(N_ROWS)]
    assert_rows(find_descendants(edges_df, terms_df.where("term = 0")), expected)
