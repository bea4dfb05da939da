"""Aggregations over the food diary, the largest table.

The data is skewed: some respondents have very long diaries, and one food (plain water) accounts
for a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answermill.functions.codes import code_text
from answermill.operators.profile import SKETCH_PRECISION
from answermill.operators.skew import salted_join, aggregate_by_key
from answermill.operators.translate import TableCoding

# Sentinel value for a portion that was not weighed.
NOT_WEIGHED_CODE = 99999

# Maximum relative rank error of the approximate quantiles.
RANK_ERROR = 0.001


def compute_daily_totals(food_records: DataFrame) -> DataFrame:
    """Compute nutrient totals per respondent and diary day, after dropping exact duplicates."""
    nutrients = {
        "grams": F.nullif("drxgrms", F.lit(NOT_WEIGHED_CODE)),
        "kcal": F.col("drxkcal"),
        "protein": F.col("drxprot"),
        "sugar": F.col("drxsugr"),
        "sodium": F.col("drxsodi"),
    }
    sort_key_sql = (
        "if(drxfdcd IS NULL OR most_kcal IS NULL, NULL, struct(-most_kcal, drxfdcd))"
    )

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy("seqn", "drxday", "drxfdcd")
            .agg(
                F.count("*").alias("n_items"),
                F.max("drxkcal").alias("most_kcal"),
                *(F.sum(amount).alias(name) for name, amount in nutrients.items()),
            )
            .groupBy("seqn", "drxday")
            .agg(
                F.sum("n_items").alias("n_items"),
                F.count("drxfdcd").alias("n_foods"),
                *(F.sum(name).alias(name) for name in nutrients),
                F.expr(f"min({sort_key_sql}).drxfdcd AS top_food"),
            )
        )

    return aggregate_by_key(
        food_records.dropna(subset=["seqn", "drxday"]), "seqn", aggregate_by_day
    )


def top_foods(
    food_records: DataFrame, demographics: DataFrame, coding: TableCoding, n_foods: int
) -> DataFrame:
    """Return each survey cycle's most reported foods. Codes sharing a label count as one food."""
    cycles = demographics.select("seqn", "survey_years").dropna().distinct()
    records_with_cycle = salted_join(
        [food_records.select("seqn", "drxfdcd").dropna(), cycles], ["seqn"]
    )
    cycle_window = Window.partitionBy("survey_years")
    rank_window = cycle_window.orderBy(F.desc("n_records"), "food_label")
    return (
        coding.label(records_with_cycle, ["drxfdcd"])
        .groupBy("survey_years", F.col("drxfdcd").alias("food_label"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("seqn").alias("n_respondents"),
        )
        .select(
            "survey_years",
            F.row_number().over(rank_window).alias("food_rank"),
            "food_label",
            "n_records",
            "n_respondents",
            (F.col("n_records") / F.sum("n_records").over(cycle_window)).alias(
                "record_share"
            ),
        )
        .where(F.col("food_rank") <= n_foods)
    )


def portion_quantiles(food_records: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate quantiles of grams and energy per food. Only sketches are shuffled."""
    measures = {
        "DRXGRMS": F.nullif("drxgrms", F.lit(NOT_WEIGHED_CODE)),
        "DRXKCAL": F.col("drxkcal"),
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(name).alias("variable_name"),
            F.count(value).alias("n_values"),
            F.percentile_approx(value, probabilities, int(1 / RANK_ERROR)).alias(
                "quantiles"
            ),
        )
        for name, value in measures.items()
    ]
    values_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        food_records.dropna(subset="drxfdcd")
        .groupBy("drxfdcd")
        .agg(F.inline(F.array(*summaries)))
        .select("*", F.explode(values_by_percentile).alias("pct", "approx_value"))
        .select("drxfdcd", "variable_name", "pct", "n_values", "approx_value")
    )


def estimate_respondents_per_food(food_records: DataFrame) -> DataFrame:
    """Estimate distinct respondents per food and diary day, merging HLL sketches for `all` days."""
    return (
        food_records.dropna(subset=["seqn", "drxfdcd", "drxday"])
        .groupBy("drxfdcd", "drxday")
        .agg(
            F.count("*").alias("n_records"),
            F.hll_sketch_agg("seqn", SKETCH_PRECISION).alias("respondents"),
        )
        .withColumn("diary_day", F.explode(F.array(code_text("drxday"), F.lit("all"))))
        .groupBy("drxfdcd", "diary_day")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.hll_sketch_estimate(F.hll_union_agg("respondents")).alias(
                "approx_respondents"
            ),
        )
    )
