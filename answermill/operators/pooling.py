"""Pool a questionnaire's tables across survey cycles."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.conventions import ROW_ID
from answermill.functions.expressions import string_array_literal
from answermill.functions.text import normalize_text, normalize_name
from answermill.operators.codebook import CODE_KEYS, normalise_codebook
from answermill.operators.reshape import Tables
from answermill.operators.translate import read_table_codings


def get_most_common_labels(codebook: DataFrame, cycles: Sequence[str]) -> DataFrame:
    """Return the most common label per code as (variable_name, code_or_value, value_description).

    Each table contributes its maximum description for a code. The most frequent normalized label
    is selected, with ties broken in ascending order. Its original spelling is taken from the last
    of the `cycles` that uses it.
    """
    label = F.struct(
        normalize_text("value_description").alias("folded"), "value_description"
    )
    cycle_index = F.array_position(
        string_array_literal(map(normalize_name, cycles)), F.col("table_name")
    )
    latest_spelling = F.max_by("own.value_description", cycle_index)
    most_common_label = F.min(F.struct(-F.col("votes"), "folded", "spelling"))[
        "spelling"
    ]
    return (
        normalise_codebook(codebook, cycles)
        .dropna(subset=[*CODE_KEYS, "value_description"])
        .groupBy(*CODE_KEYS)
        .agg(F.max(label).alias("own"))
        .groupBy("variable_name", "code", "own.folded")
        .agg(F.count("*").alias("votes"), latest_spelling.alias("spelling"))
        .groupBy("variable_name", F.col("code").alias("code_or_value"))
        .agg(most_common_label.alias("value_description"))
    )


def pool_cycles(
    tables: Tables,
    codebook: DataFrame,
    passthrough_columns: Collection[str] | None = None,
) -> DataFrame:
    """Union tables, ordered oldest to newest, replacing codes with their most common labels.

    All rows are kept and tagged with their source `table_name`; missing columns are null. The
    `passthrough_columns` are not labelled. They default to the keys, the row id and every column
    that any cycle's codebook marks as a measurement.
    """
    if passthrough_columns is None:
        codings = read_table_codings(codebook, tables).values()
        passthrough_columns = [
            ROW_ID,
            *(name for c in codings for name in (c.key, *c.numeric) if name),
        ]
    passthrough_columns = set(map(normalize_name, passthrough_columns))
    pooled_codebook = get_most_common_labels(codebook, list(tables))
    pooled_codebook = pooled_codebook.withColumn(
        "table_name", F.explode(string_array_literal(tables))
    )
    labelled_dfs = []
    for name, coding in read_table_codings(pooled_codebook, tables).items():
        coded_columns = [
            column
            for column in tables[name].columns
            if normalize_name(column) not in passthrough_columns
        ]
        labelled_df = coding.label(tables[name], coded_columns)
        labelled_dfs.append(
            labelled_df.select(F.lit(name.upper()).alias("table_name"), "*")
        )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
