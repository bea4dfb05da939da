"""Spark data source for querying SAS transport (XPORT) files in place.

    register_xport(spark)
    spark.read.format("xport").option("encoding", "cp1252").load("hdfs:///delivery/files")

Partitions are byte ranges planned from file sizes alone: small files are combined and large files
are split. Each task reads the headers it needs, so no manifest or shuffle is required. Corrupt
files produce no records and are reported in the `variables` view. Supported options:

- `view`: `records`, with one column per variable (the default); `cells`; or `variables`.
- `encoding`: encoding of names and text, ISO 8859-1 by default. Undecodable bytes become U+FFFD.
- `partitionBytes`: target number of bytes per task.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from answermill.runtime import (
    TARGET_BYTES_PER_TASK,
    collect_bounded,
    register_pickle_by_value,
)
from answermill.sources.file_ranges import list_files, open_file
from answermill.sources.filesystem import qualify_path
from answermill.sources.transport import NUMBER_TYPE, TEXT_TYPE
from answermill.sources.transport_file import RecordBuffer, TransportFile

FORMAT = "xport"
DEFAULT_ENCODING = "ISO-8859-1"

# A variable that is numeric in some files and text in others gets a second column for the text.
# The suffix makes that column's name longer than any variable name, so it cannot collide.
TEXT_SUFFIX = "_AS_TEXT"

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
FILE_OPEN_COST_BYTES = 2**18

VIEW_SCHEMAS = {
    "cells": """
        file_path string, record_no bigint, variable_name string, number_value double,
        text_value string""",
    "variables": """
        file_path string, status string, n_records bigint, ordinal int, variable_name string,
        data_type string, byte_length int, variable_label string""",
}

_DATA_TYPES = {NUMBER_TYPE: "double", TEXT_TYPE: "string"}
_COMPARISON_FILTERS = {
    datasource.EqualTo: "equal",
    datasource.GreaterThan: "greater",
    datasource.GreaterThanOrEqual: "greater_equal",
    datasource.LessThan: "less",
    datasource.LessThanOrEqual: "less_equal",
}
_NULL_FILTERS = {datasource.IsNull: "is_null", datasource.IsNotNull: "is_valid"}


def register_xport(spark: SparkSession) -> None:
    """Register the `xport` data source with a session."""
    spark.dataSource.register(XportDataSource)


def read_xport(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    encoding: str = DEFAULT_ENCODING,
    schema: StructType | str | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read one or more transport files, or a directory of them, with one column per variable.

    Variables are matched by name, ignoring case and position. A column is null for files where the
    variable is missing or has the other type. If `schema` is omitted, it is inferred by reading all
    headers on the executors. If given (doubles and strings only), only its variables are decoded.

    Only rows matching `where` are returned. Simple predicates are pushed down to the source, which
    then decodes the remaining columns only for matching records.
    """
    register_xport(spark)
    paths = [
        qualify_path(spark, path)
        for path in ([paths] if isinstance(paths, str) else paths)
    ]

    def create_reader(**options) -> DataFrameReader:
        return spark.read.format(FORMAT).options(encoding=encoding, **options)

    if schema is None:
        variables_df = (
            create_reader(view="variables").load(paths).dropna(subset="variable_name")
        )
        first_occurrence = F.min(F.struct("file_path", "ordinal"))
        distinct_vars = variables_df.groupBy("variable_name", "data_type").agg(
            first_occurrence
        )
        distinct_vars = sorted(
            collect_bounded(distinct_vars, "variables"), key=lambda row: row[2]
        )
        schema = _build_record_schema(row[:2] for row in distinct_vars)
    if where is None:
        return create_reader().schema(schema).load(paths)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    filtered_df = (
        create_reader(pushFilters=True).schema(schema).load(paths).where(where)
    )
    # Spark 4.1 reuses one query's pushed filters in later queries on the same DataFrame. A
    # non-deterministic predicate blocks further pushdown, so the source only ever sees `where`.
    return filtered_df.where(F.spark_partition_id() >= 0)


class XportDataSource(DataSource):
    """Python data source that implements the `xport` format."""

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return FORMAT

    def schema(self) -> StructType | str:
        """Return the view's schema. `records` needs every header; `read_xport` distributes that."""
        reader = _XportReader(self.options, StructType())
        if reader.view in VIEW_SCHEMAS:
            return VIEW_SCHEMAS[reader.view]

        def read_variables(path: str) -> list[tuple[str, str]]:
            with open_file(path) as file:
                variables = TransportFile(file, reader.encoding).variables.values()
            return [
                (variable.name, _DATA_TYPES[variable.type]) for variable in variables
            ]

        with ThreadPoolExecutor() as pool:
            return _build_record_schema(
                v
                for file_vars in pool.map(read_variables, reader.sizes())
                for v in file_vars
            )

    def reader(self, schema: StructType) -> DataSourceReader:
        """Create a reader. Filter pushdown is enabled only when `read_xport` requests it."""
        reader_cls = (
            _XportPushdownReader
            if self.options.get("pushFilters") == "true"
            else _XportReader
        )
        return reader_cls(self.options, schema)


@dataclass
class _XportPartition(InputPartition):
    ranges: list[tuple[str, int, int]]


class _XportReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self._paths = json.loads(options.get("paths", "[]")) or [options["path"]]
        self._task_bytes = int(options.get("partitionBytes", TARGET_BYTES_PER_TASK))
        self.encoding = codecs.lookup(options.get("encoding", DEFAULT_ENCODING)).name
        self.view = options.get("view", "records")
        if self.view not in ("records", *VIEW_SCHEMAS):
            raise ValueError(f"transport files have no view {self.view!r}")
        self._wanted = {
            f.name: _field_to_variable(f) for f in schema if self.view == "records"
        }

    def sizes(self) -> dict[str, int]:
        return {
            file: size
            for path in self._paths
            for file, size in list_files(path).items()
        }

    def partitions(self) -> list[_XportPartition]:
        partitions = [_XportPartition([])]
        remaining_bytes = self._task_bytes
        for path, size in self.sizes().items():
            size = 1 if self.view == "variables" else size
            for start in range(0, size, self._task_bytes):
                if remaining_bytes <= 0:
                    partitions.append(_XportPartition([]))
                    remaining_bytes = self._task_bytes
                stop = min(start + self._task_bytes, size)
                partitions[-1].ranges.append((path, start, stop))
                remaining_bytes -= stop - start + FILE_OPEN_COST_BYTES
        return partitions

    def read(self, partition: _XportPartition) -> Iterator:
        for path, start, stop in partition.ranges:
            with open_file(path) as file_handle:
                file = TransportFile(file_handle, self.encoding)
                if self.view == "variables":
                    yield from _describe(path, file)
                elif self.view == "cells":
                    for records in file.runs(start, stop):
                        yield from _iter_cell_batches(path, file, records)
                else:
                    yield from (
                        self._columns(file, records)
                        for records in file.runs(start, stop)
                    )

    def _columns(self, file: TransportFile, records: RecordBuffer) -> pa.RecordBatch:
        return pa.record_batch(
            {name: file.column(records, *var) for name, var in self._wanted.items()}
        )


class _XportPushdownReader(_XportReader):
    _filters: Sequence[Filter] = ()

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        self._filters = list(filter(self._is_simple, filters))
        return [predicate for predicate in filters if not self._is_simple(predicate)]

    def _is_simple(self, predicate: Filter) -> bool:
        if type(predicate) not in (*_COMPARISON_FILTERS, datasource.In):
            return type(predicate) in _NULL_FILTERS
        values = (
            predicate.value
            if isinstance(predicate, datasource.In)
            else [predicate.value]
        )
        is_numeric = self._wanted[predicate.attribute[0]][1] == NUMBER_TYPE
        # Don't push down NaN literals: Spark orders NaN above all numbers, but Arrow does not.
        return all(
            isinstance(x, float if is_numeric else str) and x == x for x in values
        )

    def _columns(self, file: TransportFile, records: RecordBuffer) -> pa.RecordBatch:
        for predicate in self._filters:
            column = file.column(records, *self._wanted[predicate.attribute[0]])
            if isinstance(predicate, datasource.In):
                mask = pa.array(
                    np.isin(column.to_numpy(zero_copy_only=False), predicate.value)
                )
            elif type(predicate) in _NULL_FILTERS:
                mask = pc.call_function(_NULL_FILTERS[type(predicate)], [column])
            else:
                mask = pc.call_function(
                    _COMPARISON_FILTERS[type(predicate)], [column, predicate.value]
                )
            records = records.where(
                mask.fill_null(False).to_numpy(zero_copy_only=False)
            )
        return super()._columns(file, records)


def _build_record_schema(variables: Iterable[tuple[str, str]]) -> StructType:
    """Build a schema with one column per distinct (name, data type) pair, preserving order."""
    distinct_vars = dict.fromkeys(variables)

    def build_field(name: str, data_type: str) -> StructField:
        if data_type == "double":
            return StructField(name, DoubleType())
        return StructField(
            name + TEXT_SUFFIX * ((name, "double") in distinct_vars), StringType()
        )

    return StructType([build_field(*variable) for variable in distinct_vars])


def _field_to_variable(field: StructField) -> tuple[str, int]:
    name = field.name.rstrip(" ").upper()
    if field.dataType == DoubleType():
        return name, NUMBER_TYPE
    if field.dataType == StringType():
        return name.removesuffix(TEXT_SUFFIX) or name, TEXT_TYPE
    raise TypeError(
        f"transport files hold doubles and strings, not {field.simpleString()}"
    )


def _describe(path: str, file: TransportFile) -> Iterator[tuple]:
    """Return one row per variable, or a single row with null variable fields for a corrupt file."""
    variables = enumerate(file.variables.values(), 1)
    rows = [
        (ordinal, v.name, _DATA_TYPES[v.type], v.length, v.label)
        for ordinal, v in variables
    ]
    return ((path, file.status, file.n_records, *row) for row in rows or [(None,) * 5])


def _iter_cell_batches(
    path: str, file: TransportFile, records: RecordBuffer
) -> Iterator[pa.RecordBatch]:
    for name in file.variables:
        yield pa.record_batch(
            {
                "file_path": pa.repeat(path, len(records.numbers)),
                "record_no": records.numbers,
                "variable_name": pa.repeat(name, len(records.numbers)),
                "number_value": file.column(records, name, NUMBER_TYPE),
                "text_value": file.column(records, name, TEXT_TYPE),
            }
        )


register_pickle_by_value(__name__)
