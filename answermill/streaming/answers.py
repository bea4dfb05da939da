"""Streaming jobs that label and count coded rows. The codebook is read once, at job start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answermill.operators.reshape import (
    LongFormatLabeller,
    unpivot_tables,
    with_response,
)
from answermill.operators.translate import TableCoding
from answermill.sources.warehouse import TRANSLATED, Warehouse
from answermill.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    append_to_table,
    write_running_totals,
)


def start_translation_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    coding: TableCoding,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stateless query that appends translated rows to the coding's Translated table."""
    translated_df = coding.translate(stream_df)
    return append_to_table(
        translated_df, warehouse, TRANSLATED, coding.table_name, trigger
    )


def answer_counts_table_name(table_name: str) -> str:
    """Return the name of the Metadata table that stores a table's running answer counts."""
    return f"answer_counts_{table_name}"


def start_answer_count_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    labeller: LongFormatLabeller,
    table_name: str,
    columns: Sequence[str],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of `n_rows` per variable and label, with a null label for missing answers.

    State is keyed by code rather than label, so it stays valid when the codebook changes.
    """

    def aggregate_by_label(counts_df: DataFrame) -> DataFrame:
        labelled_df = labeller.add_to(with_response(counts_df))
        return labelled_df.groupBy("variable_name", "label").agg(
            F.sum("count").alias("n_rows")
        )

    long_df = unpivot_tables({table_name: stream_df}, {table_name: columns})
    code_counts_df = long_df.groupBy(*long_df.columns).count()
    return write_running_totals(
        code_counts_df,
        warehouse,
        answer_counts_table_name(table_name),
        trigger,
        aggregate_by_label,
    )
