"""Tests for bucketed joins, Parquet footer statistics, diff sketches and regex prefiltering.

Each optimization must reduce work and return the same results as the naive implementation.
"""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from answermill.operators import difference
from answermill.operators.difference import diff_rows
from answermill.operators.manifest import mark_excluded
from answermill.operators.patterns import find_candidate_matches, match_patterns
from answermill.operators.profile import count_nulls
from answermill.runtime import create_small_df
from answermill.session import create_isolated_session
from answermill.sources import buckets, footers
from answermill.sources.warehouse import RAW, TRANSLATED
from tests.support.compare import assert_rows, get_query_plan, collect_rows, settings


def test_bucketed_join_avoids_shuffle_and_isolates_hot_keys(spark, warehouse):
    key_exprs = {"A": "id", "B": "nullif(id DIV 2, 9)", "HOT": "if(id % 3 = 0, 7, id)"}
    dfs = {
        n: spark.range(3000).selectExpr(f"{k} AS seqn", f"id AS {n}")
        for n, k in key_exprs.items()
    }
    for name in key_exprs:
        warehouse.write(TRANSLATED, name, warehouse.write(RAW, name, dfs[name]))
        buckets.bucket_table(warehouse, RAW, name, "seqn", 4)
    assert_rows(warehouse.read(RAW, "B"), collect_rows(dfs["B"]))
    assert warehouse.has(TRANSLATED, "B")
    # Tables dropped from the catalog should be re-registered from the warehouse on read.
    for table in (
        spark.sql(f"SHOW TABLES IN {buckets.DATABASE}")
        .where("NOT isTemporary")
        .collect()
    ):
        spark.sql(f"DROP TABLE {buckets.DATABASE}.{table.tableName}")
    a, b, hot = (
        buckets.read_bucketed_table(warehouse, RAW, name) for name in key_exprs
    )
    assert hot.usual.where("seqn = 7").isEmpty()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(buckets.join_bucketed_tables([a, b]))
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        expected_df = dfs["A"].join(dfs["B"], "seqn").join(dfs["HOT"], "seqn")
        assert_rows(
            buckets.join_bucketed_tables([a, b, hot]), collect_rows(expected_df)
        )


def test_footer_null_counts_match_full_scan(spark, warehouse, tmp_path):
    df = spark.range(50).selectExpr(
        "nullif(id % 3, 0) AS a", "if(id < 7, 'x', NULL) AS `b.c`"
    )
    tables = {
        "PLAIN": df,
        "EMPTY": df.limit(0),
        "NESTED": df.selectExpr("struct(*) s", "a"),
    }
    for name, table in tables.items():
        warehouse.write(RAW, name, table)
    first_draft = warehouse.draft(RAW, "GROWN", df.select("`b.c`"))
    warehouse.draft(RAW, "GROWN", df).following(first_draft).commit()
    no_stats_version = warehouse.draft(RAW, "BARE", df.limit(1)).commit()
    pq.write_table(
        df.toArrow(),
        Path(no_stats_version.folder, "more.parquet"),
        write_statistics=False,
    )
    pq.write_table(df.select("`b.c`", "a").toArrow(), tmp_path / "turned.parquet")
    warehouse.attach(RAW, "FOREIGN", str(tmp_path / "turned.parquet"), schema=df.schema)

    counts_df = footers.count_stored_nulls(spark, warehouse.tables(RAW))
    assert_rows(counts_df, collect_rows(count_nulls(warehouse.read_layer(RAW))))
    assert len({Path(file).parent for file in counts_df.inputFiles()}) == 3
    session = create_isolated_session(spark, footers.AGGREGATE_PUSHDOWN_CONF)
    pushdown_df = footers.read_footer_counts(session, warehouse.version(RAW, "PLAIN"))
    assert "PushedAggregation: [COUNT(*), COUNT(a)" in get_query_plan(pushdown_df)


def test_diff_rows_distinguishes_nulls_column_positions_and_duplicates(spark):
    unchanged = [(0.0, "a", "b"), (None, None, None), (float("inf"), "", None)]
    old = [
        *unchanged,
        (1.0, "x", None),
        (2.0, "ab", "c"),
        *[(3.0, "r", "r")] * 3,
        (4.0, "t", "t"),
    ]
    new = [
        (-0.0, "a", "b"),
        *unchanged[1:],
        (1.0, None, "x"),
        (2.0, "a", "bc"),
        (3.0, "r", "r"),
    ]
    new += [(4.0, "T", "t")] * 2
    dfs = [
        create_small_df(spark, rows, "sign double, row string, c string")
        for rows in (old, new)
    ]
    old_counts = Counter(old)
    new_counts = Counter(new)
    expected = [
        (*row, old_counts[row], new_counts[row])
        for row in old_counts | new_counts
        if old_counts[row] != new_counts[row]
    ]
    assert_rows(diff_rows(dfs[0], dfs[1].select("c", "row", "sign")), expected)
    assert diff_rows(dfs[0], dfs[0].repartition(3)).isEmpty()
    with pytest.raises(ValueError, match="different columns"):
        diff_rows(dfs[0], dfs[1].drop("c"))


@pytest.mark.parametrize("n_edits", [10, 20_000])
def test_sketch_size_scales_with_diff_size_not_row_count(spark, monkeypatch, n_edits):
    sizes, original_sketch = [], difference.sketch
    monkeypatch.setattr(
        difference, "sketch", lambda df, n: sizes.append(n) or original_sketch(df, n)
    )
    old_df = spark.range(300_000).selectExpr("least(id, 200000) AS n")
    new_df = spark.range(n_edits, 250_000).selectExpr("least(id, 200000) AS n")
    expected = [*((n, 1, 0) for n in range(n_edits)), (200_000, 100_000, 50_000)]
    assert_rows(diff_rows(old_df, new_df), expected)
    assert len(sizes) <= 2 and sizes[-1] <= 1 + 2 * n_edits / difference.KEYS_PER_SHARD


def test_pattern_prefilter_has_no_false_negatives(spark):
    patterns = (
        r"PAH ^PA AB? AB*C A{0}X AB+ X|AC (?i)pa [AP]H _G$ P.H \d A\.B ( é😀".split()
    )
    names = [
        "PAHS",
        "PAHS_G",
        "xPA",
        "A",
        "AC",
        "ABB",
        "X",
        "pa",
        "A.B",
        "7",
        "",
        "(",
        "aé😀",
    ]
    expected = [(n, p) for n in names for p in patterns if p != "(" and re.search(p, n)]
    matches_df = match_patterns(
        create_small_df(spark, zip([*names, *names, None]), "name string"),
        create_small_df(spark, zip([*patterns, "PAH", "", None]), "pattern string"),
    )
    assert_rows(matches_df, expected)


def test_matching_100000_patterns_avoids_cross_join(spark):
    patterns_df = spark.range(100_000).selectExpr("'T' || (2 * id) || '_' AS pattern")
    names_df = spark.range(20_000).selectExpr("id", "'XT' || id || '_G' AS name")
    assert find_candidate_matches(names_df, patterns_df).count() == 10_000
    exclusions_df = patterns_df.selectExpr("pattern AS table_name", "'Why' AS reason")
    marked_df = mark_excluded(
        names_df.withColumnRenamed("name", "listed_name"), exclusions_df
    )
    result_df = marked_df.selectExpr("id % 2", "is_excluded", "reasons").distinct()
    assert_rows(result_df, [(0, True, "Why"), (1, False, None)])
