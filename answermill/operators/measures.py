"""Summary statistics and codebook range validation for measurement columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.functions.codes import code_number_sql, is_handled_as_double
from answermill.operators.codebook import CODE_KEYS, VARIABLE_KEYS, normalise_codebook
from answermill.operators.quantiles import Distribution
from answermill.operators.reshape import (
    Tables,
    aggregate_cells,
    unpivot_tables,
    list_variables,
)
from answermill.operators.skew import LookupTable
from answermill.operators.translate import read_table_codings
from answermill.sources.scratch import checkpoint

_DECIMAL_PATTERN = r"(-?[0-9]+(?:\.[0-9]+)?)"
RANGE_PATTERN = rf"\A{_DECIMAL_PATTERN} TO {_DECIMAL_PATTERN}\z"


def summarise_measures(tables: Tables, codebook: DataFrame) -> DataFrame:
    """Compute counts, min, max, exact median, mean and standard deviation for each measurement.

    Special codes, such as 777 for a refusal, are counted but excluded from the statistics.
    """
    measure_columns = _get_measure_columns(tables, codebook)
    special_values = _get_special_values(codebook, tables).withColumn(
        "is_special", F.lit(True)
    )
    is_valid = F.col("number").isNotNull() & F.col("is_special").isNull()
    histogram = (
        aggregate_cells(tables, measure_columns)
        .join(special_values, [*VARIABLE_KEYS, "number"], "left")
        .withColumn("weight", F.when(is_valid, F.col("n_cells")))
        .withColumnRenamed("number", "value")
    )
    distribution = Distribution(histogram, VARIABLE_KEYS)
    medians = distribution.percentiles([50]).selectExpr(
        *VARIABLE_KEYS, "value AS median"
    )
    # Centre on the median to avoid losing precision when computing the variance.
    deviation = F.col("value") - F.col("median")
    weight, n_valid = F.col("weight"), F.sum("weight")
    mean_offset = F.sum(weight * deviation) / n_valid
    sum_of_squares = F.abs(
        F.sum(weight * deviation * deviation) - n_valid * mean_offset * mean_offset
    )
    valid_value = F.when(weight.isNotNull(), F.col("value"))
    # Safe to broadcast: there is one median per column, so the size is bounded by the schemas.
    summary = (
        distribution.rows.join(F.broadcast(medians), VARIABLE_KEYS, "left")
        .groupBy(*VARIABLE_KEYS)
        .agg(
            F.sum(F.when(F.col("value").isNull(), F.col("n_cells"))).alias("n_null"),
            F.sum(F.when(F.col("is_special"), F.col("n_cells"))).alias("n_special"),
            n_valid.alias("n_valid"),
            F.min(valid_value).alias("min_value"),
            F.max("median").alias("median_value"),
            F.max(valid_value).alias("max_value"),
            (F.max("median") + mean_offset).alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, n_valid - 1)).alias("sd_value"),
        )
    )
    return _add_missing_variable_rows(measure_columns, summary).fillna(
        0, ["n_null", "n_special", "n_valid"]
    )


def find_out_of_range(tables: Tables, codebook: DataFrame) -> DataFrame:
    """Summarise each measurement's values that match neither a codebook range nor a special code.

    Most values pass a check against the variable's widest range during the scan. Only the distinct
    values outside it are shuffled and checked against the other ranges and the special codes.
    """
    measure_columns = _get_measure_columns(tables, codebook)
    ranges = checkpoint(_parse_ranges(codebook, tables))
    widest_ranges = ranges.groupBy(*VARIABLE_KEYS).agg(
        F.expr("max_by(struct(low, high), high - low) AS widest")
    )
    candidate_counts = (
        LookupTable(widest_ranges, VARIABLE_KEYS)
        .join_to(unpivot_tables(tables, measure_columns).dropna(subset="number"))
        .withColumn(
            "number",
            F.expr("if(number BETWEEN widest.low AND widest.high, NULL, number)"),
        )
        .groupBy(*VARIABLE_KEYS, "number")
        .count()
    )
    candidate_counts = checkpoint(candidate_counts)
    in_range = F.expr(
        "s.table_name = r.table_name AND s.variable_name = r.variable_name "
        "AND s.number BETWEEN r.low AND r.high"
    )
    out_of_range_df = (
        candidate_counts.dropna()
        .join(_get_special_values(codebook, tables), [*VARIABLE_KEYS, "number"], "anti")
        .alias("s")
        .join(ranges.alias("r"), in_range, "anti")
        .withColumnRenamed("count", "n_outside")
    )
    summary = (
        candidate_counts.drop("number")
        .unionByName(out_of_range_df, allowMissingColumns=True)
        .groupBy(*VARIABLE_KEYS)
        .agg(
            F.sum("count").alias("n_values"),
            F.sum("n_outside").alias("n_outside"),
            F.min("number").alias("min_outside"),
            F.max("number").alias("max_outside"),
        )
    )
    return _add_missing_variable_rows(measure_columns, summary).fillna(
        0, ["n_values", "n_outside"]
    )


def _get_measure_columns(tables: Tables, codebook: DataFrame) -> dict[str, list[str]]:
    return {
        name: [
            column
            for column in coding.numeric
            if is_handled_as_double(tables[name].schema[column])
        ]
        for name, coding in read_table_codings(codebook, tables).items()
    }


def _get_special_values(codebook: DataFrame, tables: Collection[str]) -> DataFrame:
    codes = (
        normalise_codebook(codebook, tables)
        .where("NOT is_range")
        .select(*CODE_KEYS)
        .distinct()
    )
    return codes.selectExpr(*VARIABLE_KEYS, f"{code_number_sql('code')} AS number")


def _parse_ranges(codebook: DataFrame, tables: Collection[str]) -> DataFrame:
    low, high = (
        F.regexp_extract("code", RANGE_PATTERN, n).try_cast("double") for n in (1, 2)
    )
    ranges = normalise_codebook(codebook, tables).where("is_range")
    return (
        ranges.select(*VARIABLE_KEYS, low.alias("low"), high.alias("high"))
        .dropna()
        .distinct()
    )


def _add_missing_variable_rows(
    columns: Mapping[str, list[str]], summary: DataFrame
) -> DataFrame:
    """Ensure every column has a summary row, even if its table is empty."""
    return list_variables(summary.sparkSession, columns).join(
        summary, VARIABLE_KEYS, "left"
    )
