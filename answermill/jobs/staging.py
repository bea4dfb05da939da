"""Stage input files in a single pass, partitioning their record blocks by table.

The input mixes files from all tables. After staging, each table's job reads only its partition.
Every task writes the blocks it has read, so file content is never shuffled.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.operators.stacking import UnionRules, read_table_schemas
from answermill.runtime import create_small_df
from answermill.sources.scratch import LARGE_ROW_PARQUET_OPTIONS, ScratchFolder
from answermill.sources.transport import inspect_files, split_into_record_blocks

_STAGE_OPTIONS = LARGE_ROW_PARQUET_OPTIONS | {
    "parquet.enable.dictionary#records": "false",
    "parquet.column.statistics.enabled#records": "false",
}


def table_partition_value(table_name: Column) -> Column:
    """Convert a table name to a partition value that is valid on any file system."""
    return F.concat(F.lit("t_"), F.regexp_replace(table_name, "[^A-Za-z0-9]", "_"))


class StagedFiles:
    """Input files that have been inspected and staged as record blocks partitioned by table.

    Files marked `is_stored` are inspected, but excluded from their table's layout and blocks.
    """

    def __init__(
        self,
        files_df: DataFrame,
        scratch: ScratchFolder,
        rules: UnionRules = UnionRules(),
        skip_records_of: Collection[str] = (),
    ):
        blocks_df = split_into_record_blocks(inspect_files(files_df))
        if skip_records_of and "records" in blocks_df.columns:
            keep_records = ~F.col("table_name").isin(list(skip_records_of))
            blocks_df = blocks_df.withColumn(
                "records", F.when(keep_records, F.col("records"))
            )
        blocks_df = blocks_df.withColumn(
            "folder", table_partition_value(F.col("table_name"))
        )
        self._blocks = scratch.store(blocks_df, "folder", **_STAGE_OPTIONS)
        self.inspected = self._blocks.where("first_record = 0")
        if "is_stored" in files_df.columns:
            self._blocks = self._blocks.where("is_stored IS NOT TRUE")
        self.layouts = read_table_schemas(self._blocks.where("first_record = 0"), rules)

    def blocks(self, table_name: str) -> DataFrame:
        """Return the staged record blocks for one table."""
        return self._blocks.where(
            (F.col("folder") == table_partition_value(F.lit(table_name)))
            & (F.col("table_name") == table_name)
        )


def read_table_from_files(
    files_df: DataFrame, table_name: str, schema: str, rules: UnionRules = UnionRules()
) -> DataFrame:
    """Read one table's records with the given schema, bypassing the warehouse.

    Headers are read first, then records are decoded without staging. A column missing from every
    file is null. A type conflict that no rule covers or a non-integer key raises an error, even if
    the column is not in `schema`.
    """
    empty_df = create_small_df(files_df.sparkSession, [], schema)
    inspected_df = inspect_files(files_df.where(F.col("table_name") == table_name))
    layout = read_table_schemas(inspected_df, rules).get(table_name)
    if layout is None:
        return empty_df
    layout = layout.only(empty_df.columns)
    key_error = F.raise_error(f"{table_name} holds a key that is not whole")
    has_valid_keys = F.when(F.expr(layout.bad_key_sql()), key_error).otherwise(True)
    decoded_df = layout.decode(split_into_record_blocks(inspected_df)).where(
        has_valid_keys
    )
    return layout.with_whole_keys(decoded_df).to(empty_df.schema)
