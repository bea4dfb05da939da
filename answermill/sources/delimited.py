"""Parse tab-separated metadata files using each file's own header.

Spark's CSV reader maps all files to one schema by position, but the publisher's files reorder,
drop and add columns. Files are therefore split into records and fields with Spark's string
functions, and fields are resolved by name against each file's header.

Each input row is (file_id, folder, file_name, file_text). A file split across several rows repeats
the header line in each row and gives that row's record offset in `records_before`.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.functions.expressions import (
    lookup_by_key_pair,
    let_sql,
    string_array_literal,
)
from answermill.runtime import create_small_df
from answermill.sources.scratch import ScratchFolder

# Only files in this folder use double-quoted fields.
QUOTED_FILES_FOLDER = "metadata"

# Fields that must contain 32-bit integers in any file that has them.
INTEGER_FIELDS = ("Count", "Cumulative", "BeginYear", "EndYear")

INTEGER_PATTERN = r"\A-?[0-9]+\z"

# Records are repartitioned in chunks of this size so that large files are parsed in parallel.
RECORDS_PER_CHUNK = 1_000

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^\t\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'
_UNQUOTED_LINE_PATTERN = r"((?:[^\r\n]++|\r(?!\n))*+)"

_USES_QUOTING_SQL = f"folder = '{QUOTED_FILES_FOLDER}'"
_FILE_COLUMNS = ["file_id", "folder", "file_name"]

# A (folder, file_name) pair. All files of the same kind load into one table.
FileKind = tuple[str, str]


class ParsedFiles:
    """Records from several file kinds, parsed in one pass and materialized for reuse.

    `headers` lists the fields to keep for each kind. For the kinds in `by_position`, those names
    are assigned by position and the file's own header is ignored.
    """

    def __init__(
        self,
        files_df: DataFrame,
        headers: Mapping[FileKind, Sequence[str]],
        scratch: ScratchFolder,
        by_position: Collection[FileKind] = (),
    ):
        def lookup_by_kind(values: dict, data_type: str) -> Column:
            return lookup_by_key_pair(values, data_type, "folder", "file_name")

        self._headers = {kind: list(names) for kind, names in headers.items()}
        self._numbers = {kind: kind_id for kind_id, kind in enumerate(headers)}
        selected_fields = lookup_by_kind(self._headers, "array<string>")
        header_override = lookup_by_kind(
            {kind: self._headers[kind] for kind in by_position}, "array<string>"
        )
        matches_name = F.col("file_name").isin([file_name for _, file_name in headers])
        records_df = _parse_records(
            files_df.where(matches_name & selected_fields.isNotNull()),
            selected_fields,
            header_override,
        )
        self._records = scratch.store(
            records_df.withColumn("kind", lookup_by_kind(self._numbers, "int")), "kind"
        )

    def kinds(self) -> DataFrame:
        """Return the requested (folder, file_name) pairs."""
        spark = self._records.sparkSession
        return create_small_df(spark, self._headers, "folder string, file_name string")

    def good_records(self, kind: FileKind, fields: Mapping[str, str]) -> DataFrame:
        """Return the given fields, as strings, from the valid records of one file kind."""
        valid_df = self._records.where(
            (F.col("kind") == self._numbers[kind]) & F.isnull("reason")
        )
        index_of = self._headers[kind].index
        return valid_df.selectExpr(
            *(
                f"_values[{index_of(name)}] AS {column}"
                for column, name in fields.items()
            )
        )

    def bad_records(self) -> DataFrame:
        """Return the location and rejection reason of each invalid record."""
        return self._records.where("reason IS NOT NULL").drop("kind", "_values")

    def profile(self, columns: Mapping[FileKind, Sequence[str]]) -> DataFrame:
        """Profile raw values per (folder, file_name, column_name), before casting or cleaning.

        `n_rows` and `n_rejected` count the kind's valid and invalid records. Over the valid ones,
        `n_values` is the non-null count, `n_distinct` the distinct count and `n_chars` the total
        length of the column's values.
        """
        columns_df = create_small_df(
            self._records.sparkSession,
            [
                (self._numbers[kind], self._headers[kind].index(name), *kind, name)
                for kind, names in columns.items()
                for name in names
            ],
            "kind int, slot int, folder string, file_name string, column_name string",
        )
        record_counts_df = self._records.groupBy("kind").agg(
            F.expr("count_if(reason IS NULL) AS n_rows"),
            F.expr("count(reason) AS n_rejected"),
        )
        agg_exprs = (
            "sum(count) AS n_values",
            "count(*) n_distinct",
            "sum(count * length(value)) n_chars",
        )
        field_stats_df = (
            self._records.where("reason IS NULL")
            .selectExpr("kind", "posexplode(_values) AS (slot, value)")
            .dropna()
            .groupBy("kind", "slot", "value")
            .count()
            .groupBy("kind", "slot")
            .agg(*map(F.expr, agg_exprs))
        )
        profile_df = columns_df.join(record_counts_df, "kind", "left").join(
            field_stats_df, ["kind", "slot"], "left"
        )
        return profile_df.drop("kind", "slot").fillna(0)


def read_headers(files_df: DataFrame) -> DataFrame:
    """Parse only each file's `header`, as an array of names (empty if the file has no lines)."""
    if "records_before" in files_df.columns:
        files_df = files_df.where("records_before = 0")
    quoted_sql, unquoted_sql = (
        rf"regexp_extract(file_text, r'\A(?:\r?\n)*+{pattern}', 1)"
        for pattern in (_RECORD_PATTERN, _UNQUOTED_LINE_PATTERN)
    )
    return files_df.selectExpr(
        *_FILE_COLUMNS, f"if({_USES_QUOTING_SQL}, {quoted_sql}, {unquoted_sql}) AS line"
    ).selectExpr(
        *_FILE_COLUMNS, f"if(line = '', array(), {_header_names_sql('line')}) AS header"
    )


def read_records(
    files_df: DataFrame, fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per data record, with its `record_no`, `n_fields` and `reason`.

    `reason` is the rejection reason, or null for a valid record. `fields` maps additional output
    columns to header names. These columns are null when the field is empty or not in the file.
    """
    fields = fields or {}
    value_exprs = (
        f"_values[{index}] AS {column}" for index, column in enumerate(fields)
    )
    records_df = _parse_records(
        files_df, string_array_literal(fields.values()), F.lit(None)
    )
    return records_df.selectExpr("* EXCEPT (_values)", *value_exprs)


def good_records(files_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return the given fields, as strings, from the valid records."""
    return read_records(files_df, fields).where("reason IS NULL").select(*fields)


def bad_records(files_df: DataFrame) -> DataFrame:
    """Return the location and rejection reason of each invalid record."""
    return read_records(files_df).where("reason IS NOT NULL")


def quote_state_transitions_sql(lines: str) -> str:
    """Build SQL that scans complete lines from both initial states: outside and inside quotes.

    Each transition has `n_carried` (characters that complete the previous record), `n_records`
    (records that start in these lines) and `ends_inside` (whether the last one ends inside quotes).
    """

    def transition_sql(text: str, n_open_records: int) -> str:
        carryover_sql = (
            f"length(regexp_extract({text}, r'{_RECORD_PATTERN}', 0)) - 1"
            if n_open_records
            else "0"
        )
        struct_sql = f"""struct({carryover_sql} AS n_carried, size(records) - {n_open_records} AS n_records,
            endswith(try_element_at(records, -1), char(10)) IS TRUE AS ends_inside)"""
        return let_sql("records", _split_records_sql(text), struct_sql)

    outside_sql = transition_sql(lines, 0)
    inside_sql = transition_sql(f"(char(34) || {lines})", 1)
    return let_sql(
        "outside",
        outside_sql,
        f"array(outside, if({_USES_QUOTING_SQL}, {inside_sql}, outside))",
    )


def first_record_sql(text: str) -> str:
    """Build SQL that extracts a file's text through the first record's line terminator."""
    patterns = _RECORD_PATTERN, _UNQUOTED_LINE_PATTERN + r"(?:\r?\n|\z)"
    quoted_sql, unquoted_sql = (
        rf"regexp_extract({text}, r'\A(?:\r?\n)*+{p}', 0)" for p in patterns
    )
    return f"if({_USES_QUOTING_SQL}, {quoted_sql}, {unquoted_sql})"


def _split_records_sql(text: str) -> str:
    return rf"""array_remove(if({_USES_QUOTING_SQL},
        regexp_extract_all({text}, r'{_RECORD_PATTERN}', 1), split({text}, r'\r?\n')), '')"""


def _parse_records(
    files_df: DataFrame, selected_fields: Column, header_override: Column
) -> DataFrame:
    """Return each record's location, rejection `reason` and the selected fields' `_values`."""
    n_integer_fields = len(INTEGER_FIELDS)
    integer_exprs = [
        f"get(_fields, _slots[{index}])" for index in range(n_integer_fields)
    ]
    raw_values_sql = f"transform(slice(_slots, {n_integer_fields + 1}, size(_slots)), slot -> get(_fields, slot))"
    parse_sql = f"""struct(
        size(_fields) AS n_fields,
        CASE
            WHEN size(_fields) < _n_names THEN 'too_few_fields'
            WHEN size(_fields) > _n_names THEN 'too_many_fields'
            WHEN {" OR ".join(map(_is_invalid_integer_sql, integer_exprs))} THEN 'not_an_integer'
        END AS reason,
        transform({raw_values_sql}, f -> {_unquote_field_sql("f")}) AS _values)"""
    # A generator is evaluated once per record, so filter pushdown cannot duplicate the parsing.
    parse_sql = (
        f"inline(array({let_sql('_fields', _split_fields_sql('_line'), parse_sql)}))"
    )
    lines_df = _extract_record_lines(
        files_df,
        F.concat(string_array_literal(INTEGER_FIELDS), selected_fields),
        header_override,
    )
    return lines_df.selectExpr(*_FILE_COLUMNS, "record_no", parse_sql)


def _extract_record_lines(
    files_df: DataFrame, selected_fields: Column, header_override: Column
) -> DataFrame:
    """Return each record's text, its header length and the selected fields' indexes (`_slots`)."""
    lines_sql = _split_records_sql("file_text")
    offset_sql = "records_before" if "records_before" in files_df.columns else "0"
    header = F.coalesce(header_override, F.expr(_header_names_sql("get(_lines, 0)")))
    return (
        files_df.selectExpr(
            *_FILE_COLUMNS, f"bigint({offset_sql}) AS _before", f"{lines_sql} AS _lines"
        )
        .withColumns({"_header": header, "_wanted": selected_fields})
        .selectExpr(
            "* EXCEPT (_header, _wanted)",
            "size(_header) AS _n_names",
            "transform(_wanted, name -> int(array_position(_header, name)) - 1) AS _slots",
        )
        # An outer explode avoids an inferred non-empty filter that would split each file again.
        .selectExpr(
            "* EXCEPT (_lines)", "posexplode_outer(_lines) AS (record_no, _line)"
        )
        .where("record_no > 0")
        .withColumn("record_no", F.expr("_before + record_no"))
        .repartition("file_id", F.expr(f"record_no DIV {RECORDS_PER_CHUNK}"))
    )


def _split_fields_sql(line: str) -> str:
    return rf"""if({_USES_QUOTING_SQL} AND contains({line}, '"'),
        regexp_extract_all(char(9) || {line}, r'\t({_FIELD_PATTERN})', 1), split({line}, char(9)))"""


def _header_names_sql(line: str) -> str:
    return (
        f"transform({_split_fields_sql(line)}, field -> {_unquote_field_sql('field')})"
    )


def _unquote_field_sql(field: str) -> str:
    """Build SQL that strips a field's enclosing quotes and converts empty fields to null."""
    content_sql, suffix_sql = (
        f"regexp_extract({field}, r'{_QUOTED_FIELD_PATTERN}', {group})"
        for group in (1, 2)
    )
    return f"""CASE
        WHEN {field} = '' THEN NULL
        WHEN NOT (startswith({field}, '"') AND {_USES_QUOTING_SQL}) THEN {field}
        WHEN {field} IN ('"', '""') THEN NULL
        WHEN locate('"', {field}, 2) = length({field}) THEN btrim({field}, '"')
        ELSE replace({content_sql}, '""', '"') || {suffix_sql}
    END"""


def _is_invalid_integer_sql(field: str) -> str:
    is_int_sql = (
        f"value RLIKE r'{INTEGER_PATTERN}' AND try_cast(value AS int) IS NOT NULL"
    )
    is_invalid_sql = let_sql(
        "value", _unquote_field_sql(field), f"value IS NOT NULL AND NOT ({is_int_sql})"
    )
    return f"({field} IS NOT NULL AND {is_invalid_sql})"
