"""Mix sources to target weights using systematic sampling in Spark SQL."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.functions.expressions import nested_literal, total
from answermill.llm.corpus import replicate_rows, row_key, words_sql
from answermill.llm.prefix_sums import with_prefix_sums
from answermill.operators.skew import LookupTable
from answermill.sources.scratch import ScratchFolder

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so the sample does not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(18, 12)"

_ROW_KEY_COLUMNS = ("text", "source")


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Look up weights by source name. Unlisted and null sources get the default."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        mapped_weight = nested_literal(dict(weights), "map<string, double>")[
            F.col("source")
        ]
        return sources_df.withColumn(
            "weight", F.coalesce(mapped_weight, F.lit(default))
        )

    return add_weights


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, ordered by name with nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_prefix_sums(
            sources_df, [], [F.isnull("source"), "source"], rank=F.lit(1)
        )
        weight = nested_literal(list(cycle), "array<double>")[
            (F.col("rank") % len(cycle)).cast("int")
        ]
        return ranked_df.withColumn("weight", weight).drop("rank")

    return add_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return doc_id, size (in words), source_size, target, taken, copies, source and row_key per row.

    The word budget, `share` of all words, is allocated to sources by weight. Each source is capped
    at `max_repeats` times its size, and the excess is redistributed to the others. Within a source,
    expected copy counts are accumulated from one random offset, and a document is sampled once for
    each integer its interval crosses. Documents are sorted by size, so a source deviates from its
    target by less than the size of its largest document.

    Null text has no words, and a source with no words contributes nothing. A null source is treated
    like any other. Ties in size are broken by a hash; rows with null or duplicate ids are counted
    separately. Long texts are counted in full and never split or truncated. Other columns are
    ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    size = F.expr(f"bigint(size({words_sql()})) AS size")
    doc_sizes_df = documents.select(
        row_key(*_ROW_KEY_COLUMNS), F.col("source").cast("string"), size
    )
    with ScratchFolder(spark, "sizes") as scratch:
        # Wrap the source in a struct to make the join key null-safe.
        doc_sizes_df = scratch.store(doc_sizes_df).withColumn(
            "source_key", F.struct("source")
        )
        sources_df = doc_sizes_df.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        targets_df = _with_targets(
            scratch.store(weighting(sources_df)), share, max_repeats
        )
        expected_copies = F.least(
            F.try_divide("target", "source_size"), F.lit(max_repeats)
        )
        rates_df = targets_df.select(
            F.struct("source").alias("source_key"),
            "source_size",
            "target",
            F.when(F.col("target") > 0, expected_copies)
            .otherwise(0)
            .cast(_COPIES_TYPE)
            .alias("expected"),
        )
        doc_rates_df = (
            LookupTable(rates_df, ["source_key"])
            .join_to(doc_sizes_df)
            .drop("source_key")
        )
        sort_keys = ["size", F.xxhash64("row_key", F.lit(seed))]
        cumulative_df = with_prefix_sums(
            doc_rates_df, ["source"], sort_keys, before=F.col("expected")
        )
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    start = F.col("before") + offset
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
    return cumulative_df.withColumn("copies", copies).selectExpr(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
        "row_key",
    )


def mix_sources(
    documents: DataFrame, weighting: Weighting, **plan_options
) -> DataFrame:
    """Replicate each row, with all its columns, as many times as `plan_mix` samples it.

    Rows with the same id, text and source are duplicates, and any one of them may represent the rest.
    """
    plan_df = plan_mix(documents, weighting, **plan_options)
    return replicate_rows(documents, row_key(*_ROW_KEY_COLUMNS), plan_df)


def _with_targets(sources_df: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add a `target` column by water-filling: weight times a common level, capped per source.

    Each iteration redistributes the remaining budget among the sources still below their cap, until
    no additional source is capped.
    """
    cap = (F.col("source_size") * max_repeats).cast("double")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining_budget = share * total("source_size") - total(F.when(is_capped, cap))
        next_level = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if not next_level or next_level <= level * (1 + 1e-14):
            return sources_df.withColumn("target", F.least(weight * level, cap))
        level = next_level
