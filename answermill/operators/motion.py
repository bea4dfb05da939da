"""Aggregate minute-level motion sensor records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answermill.sources.xport import read_xport

# Maps each output mean column to its source sensor column.
READING_COLUMNS = {
    "mean_x": "MVAXISX",
    "mean_y": "MVAXISY",
    "mean_z": "MVAXISZ",
    "mean_light": "MVLIGHT",
}

IS_WORN_FILTER = "MVWEAR = 1"


def aggregate_hourly_motion(
    spark: SparkSession, paths: str | Sequence[str]
) -> DataFrame:
    """Compute record counts and mean readings per respondent and hour of day.

    The `READING_COLUMNS` are averaged only over records where the sensor was worn. These files are
    too large for the default load, so they are read directly from the source. Corrupt files are
    skipped, as are records with a null respondent or minute.
    """
    columns = "SEQN", "MVMINUTE", "MVWEAR", *READING_COLUMNS.values()
    schema = ", ".join(f"{name} double" for name in columns)
    non_null_filter = "SEQN IS NOT NULL AND MVMINUTE IS NOT NULL"
    records = read_xport(spark, paths, schema=schema, where=non_null_filter)
    group_keys = F.expr("SEQN AS seqn"), F.expr(
        "double(floor(MVMINUTE / 60)) AS hour_of_day"
    )
    return records.groupBy(*group_keys).agg(
        F.expr("count(*) AS n_records"),
        F.expr(f"count_if({IS_WORN_FILTER}) AS n_worn"),
        *(
            F.expr(f"avg(if({IS_WORN_FILTER}, {column}, NULL)) AS {alias}")
            for alias, column in READING_COLUMNS.items()
        ),
    )
