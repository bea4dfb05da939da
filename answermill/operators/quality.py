"""Data quality checks that validate coded tables against their codebook."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.conventions import MISSING_CODE
from answermill.functions.expressions import nested_literal, total
from answermill.functions.text import normalize_text, normalize_name, quote_identifier
from answermill.operators.codebook import CODE_KEYS, VARIABLE_KEYS, normalise_codebook
from answermill.operators.reshape import (
    CELL,
    Tables,
    filter_non_null_answers,
    aggregate_cells,
    unpivot_tables,
    unpivot_cells,
    union_all,
    list_variables,
    with_response,
)
from answermill.operators.skew import LookupTable, aggregate_by_key
from answermill.operators.translate import read_table_codings
from answermill.runtime import collect_bounded, map_concurrently
from answermill.sources.scratch import checkpoint


def find_unmatched_codes(
    tables: Tables, codebook: DataFrame, key: str, free_text: Collection[str] = ()
) -> DataFrame:
    """Return codes of documented variables that lack a description, with row and respondent counts."""
    columns = {
        name: [column for column in coding.documented if column not in free_text]
        for name, coding in read_table_codings(codebook, tables).items()
    }
    described_codes = (
        normalise_codebook(codebook, tables)
        .dropna(subset="value_description")
        .select(*CODE_KEYS)
    )
    answers = filter_non_null_answers(unpivot_tables(tables, columns, [key]))
    return (
        LookupTable(
            described_codes.distinct().withColumn("is_explained", F.lit(True)),
            CODE_KEYS,
        )
        .join_to(answers.withColumn("code", normalize_text("response")))
        .where("is_explained IS NULL")
        .groupBy(*CODE_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(key).alias("n_respondents"),
            F.min(key).alias(f"first_{key}"),
        )
    )


def compare_published_counts(tables: Tables, codebook: DataFrame) -> DataFrame:
    """Return the codes of categorical variables whose `published` and `observed` counts differ."""
    columns = {
        name: coding.documented
        for name, coding in read_table_codings(codebook, tables).items()
    }
    code = F.coalesce(normalize_text("response"), F.lit(MISSING_CODE))
    counts = with_response(aggregate_cells(tables, columns))
    observed = counts.select(*VARIABLE_KEYS, code.alias("code"), "n_cells")
    published = (
        normalise_codebook(codebook, tables)
        .dropna(subset="code")
        .join(list_variables(codebook.sparkSession, columns), VARIABLE_KEYS, "semi")
        .select(*CODE_KEYS, "code_count")
    )
    return (
        observed.unionByName(published, allowMissingColumns=True)
        .groupBy(*CODE_KEYS)
        .agg(total("code_count").alias("published"), total("n_cells").alias("observed"))
        .where("published != observed")
    )


def find_skip_violations(
    table: DataFrame, codebook: DataFrame, table_name: str
) -> DataFrame:
    """Count the rows that trigger each skip rule, and those that still answer a skipped question.

    Trigger cells are pre-aggregated by code and the position of the row's next answer, so the
    rules are joined to a small table of counts rather than evaluated on every row.
    """
    positions = {
        normalize_name(column): position
        for position, column in enumerate(table.columns, 1)
    }
    rules = checkpoint(_get_skip_rules(codebook, table_name, positions))
    trigger_variables = collect_bounded(
        rules.select("variable_name").distinct(), "variables"
    )
    counts = _count_next_answers(
        table, sorted(positions[row.variable_name] for row in trigger_variables)
    )
    return (
        rules.join(counts, ["variable_name", "code"], "left")
        .groupBy("variable_name", "code", "skip_to_item", "n_skipped_columns")
        .agg(
            total("count").alias("n_triggered"),
            total(F.expr("if(next_answer < stop, count, 0)")).alias("n_violating"),
        )
    )


def check_keys(tables: Tables, key: str, register: str) -> DataFrame:
    """Count null, duplicate and orphaned keys, as well as duplicate rows, in each table.

    A key is orphaned if it is missing from the reference table named by `register`.
    """
    reference_keys = (
        tables[register]
        .select(key)
        .dropna()
        .distinct()
        .withColumn("is_known", F.lit(True))
    )

    def count_per_key(df: DataFrame) -> DataFrame:
        row_counts = df.groupBy(*map(quote_identifier, df.columns)).agg(
            F.count("*").alias("_copies")
        )
        return row_counts.groupBy(key).agg(
            F.sum("_copies").alias("n_rows"), F.count("*").alias("n_different")
        )

    key_counts_by_table = map_concurrently(
        reference_keys.sparkSession,
        lambda name: aggregate_by_key(tables[name], key, count_per_key),
        tables,
    )
    has_key = F.col(key).isNotNull()
    n_rows = F.col("n_rows")
    metrics = [
        total(n_rows).alias("n_rows"),
        total(F.when(~has_key, n_rows)).alias("n_null_keys"),
        F.count(key).alias("n_keys"),
        F.count_if(has_key & (n_rows > 1)).alias("n_repeated_keys"),
        F.zeroifnull(F.max(F.when(has_key, n_rows))).alias("max_rows_per_key"),
        total(n_rows - F.col("n_different")).alias("n_surplus_rows"),
        F.count_if(has_key & F.col("is_known").isNull()).alias("n_orphan_keys"),
    ]
    return union_all(
        counts.join(reference_keys, key, "left").agg(
            F.lit(name).alias("table_name"), *metrics
        )
        for name, counts in key_counts_by_table.items()
    )


def _lookup_position(name: str, positions: Mapping[str, int]) -> Column:
    return nested_literal(dict(positions), "map<string, int>")[F.col(name)]


def _get_skip_rules(
    codebook: DataFrame, table_name: str, positions: Mapping[str, int]
) -> DataFrame:
    """Return the distinct skip rules, with `stop` as the exclusive end of the skipped columns."""
    start, target = (
        _lookup_position(name, positions) for name in ("variable_name", "skip_to_item")
    )
    stop = F.when(target > start, target).otherwise(len(positions) + 1)
    return (
        normalise_codebook(codebook, [table_name])
        .select(
            "variable_name",
            "code",
            normalize_text("skip_to_item").alias("skip_to_item"),
        )
        .withColumns({"stop": stop, "n_skipped_columns": stop - start - 1})
        .dropna()
        .distinct()
    )


def _count_next_answers(table: DataFrame, positions: list[int]) -> DataFrame:
    """Count rows by code and `next_answer` position for the columns at the given positions."""
    columns = [table.columns[position - 1] for position in positions]
    start = _lookup_position(
        "variable_name", dict(zip(map(str.upper, columns), positions))
    )
    flags_sql = ", ".join(
        f"if({quote_identifier(column)} IS NULL, '-', '+')" for column in table.columns
    )
    counts = checkpoint(
        unpivot_cells(
            table.selectExpr("*", f"concat({flags_sql}) AS _answered"),
            columns,
            ["_answered"],
        )
        .withColumn("_start", start)
        .withColumn(
            "next_answer", F.expr("nullif(locate('+', _answered, _start + 1), 0)")
        )
        .groupBy("variable_name", *CELL, "next_answer")
        .count()
    )
    return filter_non_null_answers(counts).withColumn(
        "code", normalize_text("response")
    )
