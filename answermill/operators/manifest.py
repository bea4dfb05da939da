"""Select source files from the publisher's manifest and map them to target tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from answermill.conventions import LIMITED_ACCESS_REASON, MAX_TABLE_NAME_LENGTH
from answermill.functions.expressions import nested_literal
from answermill.operators.patterns import match_patterns, filter_valid_patterns
from answermill.operators.skew import LookupTable
from answermill.runtime import collect_bounded

MAX_INLINE_PATTERNS = 200


def canonical_name(name: Column | str = "table_name") -> Column:
    """Truncate and uppercase a listed name, so case variants map to the same target table."""
    return F.upper(F.substring(name, 1, MAX_TABLE_NAME_LENGTH))


def public_files(source_files: DataFrame) -> DataFrame:
    """Return the public files with their canonical `table_name` and original `listed_name`."""
    return source_files.where(F.col("access_level") == "public").withColumns(
        {"listed_name": F.col("table_name"), "table_name": canonical_name()}
    )


def named_files(source_files: DataFrame) -> DataFrame:
    """Return the public files that have a table name."""
    return public_files(source_files).where(F.col("listed_name").isNotNull())


def summarise_table_names(files: DataFrame) -> DataFrame:
    """Return each table's file count, distinct and maximum listed names, and a truncation flag."""
    return files.groupBy("table_name").agg(
        F.expr("count(*) AS n_files"),
        F.expr("count(DISTINCT listed_name) AS n_spellings"),
        F.expr("max(listed_name) AS last_spelling"),
        F.expr(f"bool_or(length(listed_name) > {MAX_TABLE_NAME_LENGTH}) AS is_cut"),
    )


def build_exclusion_list(exclusions: DataFrame, source_files: DataFrame) -> DataFrame:
    """Union the manually maintained exclusions with the table names of limited-access files."""
    limited_files = source_files.where(F.col("access_level") == "limited")
    return exclusions.select("table_name", "reason").union(
        limited_files.select("table_name", F.lit(LIMITED_ACCESS_REASON))
    )


def mark_excluded(files: DataFrame, exclusion_list: DataFrame) -> DataFrame:
    """Add `is_excluded` and the sorted `reasons` to named files.

    Each entry is an unanchored, case-sensitive regular expression matched against `listed_name`.
    A short list is inlined and evaluated per file, so file contents never pass through a join. A
    long list stays distributed and is matched against the distinct names with `match_patterns`,
    unless the input is streaming, in which case it is also inlined.
    """
    entries = filter_valid_patterns(exclusion_list, "table_name")
    first_entries = entries.take(MAX_INLINE_PATTERNS + 1)
    if len(first_entries) <= MAX_INLINE_PATTERNS:
        marked_df = files.withColumn("_reasons", _matching_reasons(first_entries))
    elif files.isStreaming:
        all_entries = collect_bounded(entries, "excluded tables")
        marked_df = files.withColumn("_reasons", _matching_reasons(all_entries))
    else:
        reasons_by_pattern = entries.groupBy(F.col("table_name").alias("pattern"))
        reasons_by_pattern = reasons_by_pattern.agg(
            F.expr("collect_list(struct(reason)).reason AS reasons")
        )
        reasons_by_name = (
            match_patterns(files.selectExpr("listed_name AS name"), reasons_by_pattern)
            .join(reasons_by_pattern, "pattern")
            .groupBy(F.col("name").alias("listed_name"))
            .agg(F.expr("array_distinct(flatten(collect_set(reasons))) AS _reasons"))
        )
        marked_df = LookupTable(reasons_by_name, ["listed_name"]).join_to(files)
    reasons_sql = "sort_array(array_distinct(array_compact(_reasons)))"
    return marked_df.selectExpr(
        *files.columns,
        "(size(_reasons) > 0) IS TRUE AS is_excluded",
        f"if(size({reasons_sql}) > 0, array_join({reasons_sql}, '; '), NULL) AS reasons",
    )


def filter_included_files(
    source_files: DataFrame, exclusion_list: DataFrame
) -> DataFrame:
    """Return the files in the default load: public, named and not excluded."""
    marked_df = mark_excluded(named_files(source_files), exclusion_list)
    return marked_df.where(~F.col("is_excluded")).drop("is_excluded", "reasons")


def find_overlapping_names(tables: DataFrame) -> DataFrame:
    """Return (table_name, n_also_excluded, first_also_excluded) for names contained in others.

    Exclusion patterns are unanchored, so excluding such a name would exclude the other tables too.
    """
    names, patterns = (
        tables.selectExpr(f"table_name AS {alias}") for alias in ("name", "pattern")
    )
    return (
        match_patterns(names, patterns)
        .where("name != pattern")
        .groupBy(F.col("pattern").alias("table_name"))
        .agg(
            F.expr("count(*) AS n_also_excluded"),
            F.expr("min(name) AS first_also_excluded"),
        )
    )


def _matching_reasons(entries: list[Row]) -> Column:
    literal = nested_literal(
        [entry.asDict() for entry in entries],
        "array<struct<table_name: string, reason: string>>",
    )
    return F.filter(literal, lambda e: F.regexp_like("listed_name", e["table_name"]))[
        "reason"
    ]
