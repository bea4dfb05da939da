"""Codebook operations: resolve labels, classify columns, find conflicts, merge and diff releases."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.conventions import KEY_CANDIDATES, RANGE_MARKER
from answermill.functions.codes import truncate_label_sql
from answermill.functions.expressions import string_array_literal
from answermill.functions.text import (
    normalize_text,
    normalize_name,
    normalize_text_sql,
    greatest_text_sql,
)
from answermill.operators.skew import aggregate_for_skew_join, with_group_aggregates

VARIABLE_KEYS = ["table_name", "variable_name"]
CODE_KEYS = [*VARIABLE_KEYS, "code"]

KEY = "key"
NUMERIC = "numeric"
CATEGORICAL = "categorical"


def normalise_codebook(
    codebook: DataFrame, tables: Iterable[str] | None = None
) -> DataFrame:
    """Normalise names and `code` and add `is_range`, optionally filtering to `tables`."""
    normalized = codebook.selectExpr(
        *(f"{normalize_text_sql(name)} AS {name}" for name in VARIABLE_KEYS),
        f"{normalize_text_sql('code_or_value')} AS code",
        f"{normalize_text_sql('value_description')} <=> '{normalize_name(RANGE_MARKER)}' AS is_range",
        "* EXCEPT (table_name, variable_name)",
    )
    if tables is None:
        return normalized
    return normalized.where(
        F.col("table_name").isin([normalize_name(table) for table in tables])
    )


def deduplicate_codes(
    codebook: DataFrame, tables: Iterable[str] | None = None
) -> DataFrame:
    """Deduplicate the codebook to one row per table, variable and code.

    `label` is the maximum truncated description. A null description falls back to the cell's own
    text, so if any row has one, `label` is null and the maximum is stored in `rival` to be
    compared with that text. `is_range` is true if any row marks the variable as a measurement.
    """
    max_label_sql = greatest_text_sql(truncate_label_sql("value_description"))
    has_null_label = "bool_or(value_description IS NULL)"
    return (
        normalise_codebook(codebook, tables)
        .groupBy(*CODE_KEYS)
        .agg(
            F.expr(f"if({has_null_label}, NULL, {max_label_sql}) AS label"),
            F.expr(f"if({has_null_label}, {max_label_sql}, NULL) AS rival"),
            F.expr("bool_or(is_range) AS is_range"),
        )
    )


def get_codebook_variables(
    codebook: DataFrame, tables: Iterable[str] | None = None
) -> DataFrame:
    """Return the distinct normalised (table_name, variable_name) pairs in the codebook."""
    return aggregate_for_skew_join(
        normalise_codebook(codebook, tables).dropna(subset=VARIABLE_KEYS), VARIABLE_KEYS
    )


def detect_keys(
    columns: DataFrame, candidates: Sequence[str] = KEY_CANDIDATES
) -> DataFrame:
    """Return each table's `key_column`: the highest-priority candidate among its variables."""
    normalized_name = normalize_text("variable_name")
    priority = F.array_position(string_array_literal(candidates), normalized_name)
    key_column = F.min_by("variable_name", priority).alias("key_column")
    return aggregate_for_skew_join(
        columns.where(normalized_name.isin(*candidates)), ["table_name"], key_column
    )


def classify_variables(columns: DataFrame, codebook: DataFrame) -> DataFrame:
    """Add `role` and `n_codes` to rows of (table_name, variable_name).

    A variable with any range row is numeric. Apart from the key, every other variable is
    categorical, even if it is not in the codebook.
    """
    variable_stats = (
        normalise_codebook(codebook)
        .groupBy(
            F.col("table_name").alias("_table"),
            F.col("variable_name").alias("_variable"),
        )
        .agg(
            F.bool_or("is_range").alias("is_range"),
            F.count_distinct("code").alias("n_codes"),
        )
    )
    role = (
        F.when(F.col("variable_name") == F.col("key_column"), KEY)
        .when(F.col("is_range"), NUMERIC)
        .otherwise(CATEGORICAL)
    )
    return (
        columns.join(detect_keys(columns), "table_name", "left")
        .withColumns(
            {
                "_table": normalize_text("table_name"),
                "_variable": normalize_text("variable_name"),
            }
        )
        .join(variable_stats, ["_table", "_variable"], "left")
        .select(
            *columns.columns,
            role.alias("role"),
            F.zeroifnull("n_codes").alias("n_codes"),
        )
    )


def plan_translations(columns: DataFrame, codebook: DataFrame) -> DataFrame:
    """Return each table's key, its ordered variables by role, and the planned translation action.

    `columns` has one row per table_name and variable_name, with a sortable `position`.
    """

    def list_variables(role: str) -> Column:
        return F.expr(
            f"listagg(CASE WHEN role = '{role}' THEN variable_name END, ', ') "
            "WITHIN GROUP (ORDER BY position)"
        )

    roles = (
        classify_variables(columns, codebook)
        .groupBy("table_name")
        .agg(
            list_variables(KEY).alias("key_column"),
            list_variables(CATEGORICAL).alias("categorical_columns"),
            list_variables(NUMERIC).alias("numeric_columns"),
        )
    )
    row_counts = codebook.groupBy(normalize_text("table_name").alias("_table")).count()
    action = (
        F.when(F.col("count").isNull(), "copy_no_codebook")
        .when(F.col("key_column").isNull(), "copy_no_key")
        .when(F.col("categorical_columns").isNull(), "copy_no_categorical")
        .otherwise("translate")
    )
    return roles.join(
        row_counts, normalize_text("table_name") == F.col("_table"), "left"
    ).select(
        *roles.columns,
        F.zeroifnull("count").alias("n_codebook_rows"),
        action.alias("action"),
    )


def merge_release(codebook: DataFrame, release: DataFrame) -> DataFrame:
    """Upsert a release into the codebook by variable, tagging each row with its `origin`.

    All rows of a revised variable are replaced, so codes dropped by the release are deleted.
    """
    release = release.dropna(subset=VARIABLE_KEYS)
    revised_keys = get_codebook_variables(release).toDF("_table", "_variable")
    is_revised = (normalize_text("table_name") == F.col("_table")) & (
        normalize_text("variable_name") == F.col("_variable")
    )
    unchanged = codebook.join(revised_keys, is_revised, "left_anti").withColumn(
        "origin", F.lit("kept")
    )
    return unchanged.unionByName(release.withColumn("origin", F.lit("release")))


def diff_release(codebook: DataFrame, release: DataFrame) -> DataFrame:
    """Return the codes that a release adds, removes or relabels in the variables it revises."""
    old, new = (
        normalise_codebook(df)
        .dropna(subset=CODE_KEYS)
        .select(*CODE_KEYS, "value_description")
        for df in (codebook, release)
    )
    old = old.join(
        aggregate_for_skew_join(new, VARIABLE_KEYS), VARIABLE_KEYS, "left_semi"
    )
    change_type_sql = (
        "if(bool_and(is_new), 'added', if(bool_or(is_new), 'relabelled', 'removed'))"
    )
    return (
        old.withColumn("is_new", F.lit(False))
        .unionByName(new.withColumn("is_new", F.lit(True)))
        .groupBy(*CODE_KEYS)
        .agg(
            F.expr(f"{change_type_sql} AS change"),
            F.expr(
                f"{greatest_text_sql('if(is_new, NULL, value_description)')} AS old_label"
            ),
            F.expr(
                f"{greatest_text_sql('if(is_new, value_description, NULL)')} AS new_label"
            ),
        )
        .where("change != 'relabelled' OR old_label IS DISTINCT FROM new_label")
    )


def find_revised_variables(
    old: DataFrame, new: DataFrame, tables: Iterable[str]
) -> DataFrame:
    """Find the variables in `tables` whose labels or role differ between two codebooks."""
    tables = list(tables)
    entries = deduplicate_codes(old, tables).union(deduplicate_codes(new, tables))
    symmetric_diff = entries.groupBy(*entries.columns).count().where("count = 1")
    return symmetric_diff.select(*VARIABLE_KEYS).distinct()


def find_conflicts(codebook: DataFrame) -> DataFrame:
    """Find codes with multiple labels, and labels shared by multiple codes, within a variable."""

    def build_mapping(kind: str, item_column: str, value_column: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(item_column).alias("item"),
            F.col(value_column).alias("value"),
        )

    bidirectional_mappings = F.array(
        build_mapping("code_with_many_labels", "code", "wording"),
        build_mapping("label_with_many_codes", "wording", "code"),
    )
    return (
        _normalise_labels(codebook)
        .where(~F.col("is_range"))
        .distinct()
        .select(*VARIABLE_KEYS, F.inline(bidirectional_mappings))
        .groupBy(*VARIABLE_KEYS, "kind", "item")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .where("n_values > 1")
    )


def find_label_drift(codebook: DataFrame) -> DataFrame:
    """Find tables whose label for a variable's code differs from the most common across tables."""
    group_keys = ["variable_name", "code"]
    table_labels = (
        _normalise_labels(codebook)
        .groupBy(*CODE_KEYS)
        .agg(F.max("wording").alias("wording"))
    )
    label_counts = table_labels.groupBy(*group_keys, "wording").count()
    drifted_labels = with_group_aggregates(
        label_counts,
        group_keys,
        F.min(F.struct(-F.col("count"), "wording"))["wording"].alias("usual_wording"),
        F.sum("count").alias("n_tables"),
        F.max("count").alias("n_usual"),
    ).where("wording != usual_wording")
    return table_labels.join(drifted_labels, [*group_keys, "wording"]).select(
        *group_keys, "table_name", "wording", "usual_wording", "n_tables", "n_usual"
    )


def _normalise_labels(codebook: DataFrame) -> DataFrame:
    normalized = normalise_codebook(codebook)
    return normalized.select(
        *CODE_KEYS, normalize_text("value_description").alias("wording"), "is_range"
    ).dropna()
