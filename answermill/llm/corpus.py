"""Shared document helpers for tokenisation, row keys, and filtering or replicating rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.operators.skew import LookupTable
from answermill.runtime import SHUFFLE_PARTITIONS
from answermill.sources.scratch import ScratchFolder

TEXT_SQL = "coalesce(text, '')"

# Maximum number of copies of one document generated per slice.
SLICE_COPIES = 1_000

# The row key flattened to top-level columns, so Spark can reuse the partitioning between steps.
_KEY_PARTS = {
    "id": "coalesce(string(row_key.doc_id), '')",
    "content": "row_key.content",
}


def words_sql(text: str = TEXT_SQL) -> str:
    """Return a SQL expression that tokenises a text on ASCII whitespace."""
    return rf"regexp_extract_all({text}, r'\S+', 0)"


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select (doc_id, text), replacing null texts with empty strings."""
    return documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_SQL} AS text")


def row_key(*content: str) -> Column:
    """Build a row key from `doc_id` and a hash of the given columns.

    The hash distinguishes documents whose IDs are null or duplicated. Operators compute results on
    narrow rows with this key, then join them back to the texts once.
    """
    fields = [part for name in content for part in (F.col(name), F.isnull(name))]
    return F.struct("doc_id", F.xxhash64(*fields).alias("content")).alias("row_key")


def exclude_rows_by_key(
    documents: DataFrame, key: Column, excluded_df: DataFrame
) -> DataFrame:
    """Anti-join the documents against `excluded_df` on `row_key`, preserving all their columns."""
    keyed = documents.select(key, F.struct("*").alias("row"))
    excluded_keys = LookupTable(excluded_df.select("row_key"), ["row_key"])
    return keyed.join(excluded_keys.rows, "row_key", "anti").select("row.*")


def replicate_rows(
    documents: DataFrame, key: Column, copies_df: DataFrame
) -> DataFrame:
    """For each (row_key, copies) in `copies_df`, emit that many copies of a matching document.

    Copy counts are summed per key before the join. Hot keys are spread across multiple tasks.
    """
    names = list(_KEY_PARTS)
    cols = [F.expr(sql).alias(name) for name, sql in _KEY_PARTS.items()]
    keyed = documents.select(key, F.struct("*").alias("row")).select(*cols, "row")
    counts = (
        copies_df.where("copies > 0")
        .groupBy(*cols)
        .agg(F.sum("copies").alias("copies"))
    )
    counts = ScratchFolder(documents.sparkSession, "copies").store(counts)
    is_hot = F.col("copies") > SLICE_COPIES
    matched = (
        keyed.dropDuplicates(names)
        .join(counts.where(~is_hot), names)
        .select("row", "copies")
    )
    if not counts.where(is_hot).isEmpty():
        hot_keys = LookupTable(counts.where(is_hot), names)
        hot_documents = hot_keys.matching(keyed).dropDuplicates(names)
        matched = matched.union(
            _split_copies_into_slices(hot_documents.join(hot_keys.rows, names))
        )
    return matched.select("row", F.expr("explode(sequence(1, copies))")).select("row.*")


def _split_copies_into_slices(matched: DataFrame) -> DataFrame:
    """Return one (row, copies) per slice of at most `SLICE_COPIES` copies.

    These few rows are exploded later, so an explicit partition count keeps Spark from coalescing
    the partitions based on their small size.
    """
    n_partitions = int(matched.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (
        matched.withColumn(
            "start", F.expr(f"explode(sequence(0, copies - 1, {SLICE_COPIES}))")
        )
        .repartition(n_partitions, *_KEY_PARTS, "start")
        .selectExpr("row", f"least(copies - start, {SLICE_COPIES}) AS copies")
    )
