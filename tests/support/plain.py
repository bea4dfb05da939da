"""Pure-Python, row-by-row reference implementations of ingestion, text parsing and translation."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from decimal import Decimal
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.support.transport_files import parse_file

KEY_COLUMNS = ["SEQN", "SAMPLEID", "DRXFDCD", "DRXMC", "POOLID"]
INTEGER_FIELDS = ["Count", "Cumulative", "BeginYear", "EndYear"]
CODEBOOK_FIELDS = "Variable TableName CodeOrValue ValueDescription Count Cumulative SkipToItem".split()


def normalize_text(text):
    return None if text is None else text.rstrip(" ").upper()


def unquote(value):
    return value.replace('"', "") if isinstance(value, str) else value


def format_code(value):
    if isinstance(value, float):
        return format(Decimal(repr(value + 0.0)).normalize(), "f")
    return None if value is None else str(value)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def max_ignore_case(texts):
    return max(texts, key=lambda text: (text.upper(), text), default=None)


@dataclass
class Table:
    types: dict[str, str]
    rows: list[dict]

    def column(self, name):
        return [row.get(name) for row in self.rows]


class Codebook:
    def __init__(self, rows):
        self.by_table = group_by(rows, lambda row: normalize_text(row["table_name"]))
        self.descriptions = defaultdict(list)
        self.ranged = set()
        for row in rows:
            variable_key = normalize_text(row["table_name"]), normalize_text(
                row["variable_name"]
            )
            code_key = (*variable_key, normalize_text(row["code_or_value"]))
            self.descriptions[code_key].append(row["value_description"])
            if normalize_text(row["value_description"]) == "RANGE OF VALUES":
                self.ranged.add(variable_key)

    def label(self, table, column, value):
        if value is None:
            return None
        code = format_code(value)
        labels = self.descriptions.get(
            (normalize_text(table), normalize_text(column), normalize_text(code)),
            [None],
        )
        return max_ignore_case(
            (code if label is None else label)[:256] for label in labels
        )

    def roles(self, table, columns):
        """Return the key column, categorical columns, numeric columns and translation action."""
        key = next(
            (candidate for candidate in KEY_COLUMNS if candidate in columns), None
        )
        numeric = [
            c for c in columns if c != key and (normalize_text(table), c) in self.ranged
        ]
        categorical = [c for c in columns if c != key and c not in numeric]
        conditions = {
            "copy_no_codebook": not self.by_table.get(normalize_text(table)),
            "copy_no_key": key is None,
            "copy_no_categorical": not categorical,
            "translate": True,
        }
        return (
            key,
            categorical,
            numeric,
            next(action for action, is_met in conditions.items() if is_met),
        )

    def translate(self, name, table):
        key, categorical, numeric, action = self.roles(name, list(table.types))
        if action != "translate":
            return table
        types = {
            c: "string" if c in categorical else table.types[c]
            for c in [key, *categorical, *numeric]
        }
        get_label = cache(lambda column, value: self.label(name, column, value))
        return Table(
            types,
            [
                row | {c: get_label(c, row.get(c)) for c in categorical}
                for row in table.rows
            ],
        )


def union_files(name, files):
    """Union a table's readable files and return (status, table); table is None unless loaded."""
    files = [file for file in files if file["parsed"].status == "readable"]
    if not files:
        return "unreadable", None
    types, rows = defaultdict(set), []
    for file in files:
        variables = file["parsed"].variables
        for variable in variables:
            is_text = variable.is_text or (name, variable.name) == ("PSA", "KID221")
            numeric_type = "bigint" if variable.name in KEY_COLUMNS else "double"
            types[variable.name].add("string" if is_text else numeric_type)
        extra_columns = {"YEARS": file["survey_years"]} if name == "DEMO" else {}
        for column in extra_columns:
            types[column].add("string")
        names = [variable.name for variable in variables]
        rows += [
            dict(zip(names, record)) | extra_columns
            for record in file["parsed"].records
        ]
    if any(len(dtypes) > 1 for dtypes in types.values()):
        return "refused", None
    types = {column: dtype for column, (dtype,) in types.items()}
    for row in rows:
        for column, value in row.items():
            if value is not None and types[column] == "string":
                row[column] = format_code(value).replace("\r\n", "") or None
            elif value is not None and types[column] == "bigint":
                if value != int(value):
                    return "refused", None
                row[column] = int(value)
    return ("loaded", Table(types, rows)) if rows else ("empty", None)


def split_records(text, allow_quotes):
    """Parse TSV text character by character into records, each a list of fields."""
    records, fields, value, pos, record_start, field_start = [], [], "", 0, 0, 0
    while pos <= len(text):
        line_ending = next(
            (end for end in ("\n", "\r\n") if text.startswith(end, pos)), None
        )
        if line_ending or pos == len(text):
            if pos > record_start:
                records.append([field or None for field in [*fields, value]])
            pos += len(line_ending or "\n")
            fields, value, record_start, field_start = [], "", pos, pos
        elif text[pos] == "\t":
            pos += 1
            fields, value, field_start = [*fields, value], "", pos
        elif allow_quotes and text[pos] == '"' and pos == field_start:
            pos += 1
            while pos < len(text) and (text[pos] != '"' or text.startswith('""', pos)):
                value += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos = min(pos + 1, len(text))
        else:
            value, pos = value + text[pos], pos + 1
    return records


def get_record_error(header, record):
    if len(record) != len(header):
        return "too_few_fields" if len(record) < len(header) else "too_many_fields"
    for name, value in zip(header, record):
        if name in INTEGER_FIELDS and value is not None:
            if (
                not re.fullmatch("-?[0-9]+", value)
                or not -(2**31) <= int(value) < 2**31
            ):
                return "not_an_integer"
    return None


def _matches(pattern, name):
    try:
        return bool(pattern and re.search(pattern, name))
    except re.error:
        return False


class Inputs:
    """Reads a folder of input tables and computes the expected job results."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def codebook(self):
        return Codebook(self.rows("codebook"))

    @cached_property
    def exclusion_list(self):
        limited_files = [
            f for f in self.rows("source_files") if f["access_level"] == "limited"
        ]
        exclusions = [
            (row["table_name"], row["reason"]) for row in self.rows("exclusions")
        ]
        return exclusions + [
            (file["table_name"], "Limited Access") for file in limited_files
        ]

    @cached_property
    def public_files(self):
        files = [f for f in self.rows("source_files") if f["access_level"] == "public"]
        for file in files:
            name = file["table_name"]
            file["parsed"] = parse_file(file["file_bytes"])
            file["failed"] = file["parsed"].status != "readable"
            file["name"] = None if name is None else name[:128].upper()
            file["reasons"] = [
                reason
                for pattern, reason in self.exclusion_list
                if name is not None and _matches(pattern, name)
            ]
        return sorted(files, key=lambda file: file["file_id"])

    @cached_property
    def named_files(self):
        return [file for file in self.public_files if file["name"] is not None]

    @cached_property
    def default_files(self):
        """Non-excluded files, grouped by table name."""
        return dict(
            group_by(
                (f for f in self.named_files if not f["reasons"]), lambda f: f["name"]
            )
        )

    @cached_property
    def readable_files(self):
        """Readable files, including excluded ones, grouped by table name."""
        return dict(
            group_by(
                (f for f in self.named_files if not f["failed"]), lambda f: f["name"]
            )
        )

    @cached_property
    def raw(self):
        tables = {
            name: union_files(name, files)[1]
            for name, files in self.default_files.items()
        }
        return {name: table for name, table in tables.items() if table}

    @cached_property
    def inventory(self):
        pairs = []
        for name, files in self.default_files.items():
            for file in files:
                pairs += [
                    (variable.name, name) for variable in file["parsed"].variables
                ]
                if name == "DEMO" and not file["failed"]:
                    pairs.append(("YEARS", name))
        return pairs

    @cached_property
    def respondent_tables(self):
        tables = {}
        for name in ("demographics", "urine_lab", "diabetes_answers", "food_records"):
            table = pq.read_table(f"{self.folder}/{name}.parquet")
            table = table.rename_columns(
                [column.upper() for column in table.column_names]
            )
            tables[name.upper()] = Table(
                {f.name: str(f.type) for f in table.schema}, table.to_pylist()
            )
        return tables

    @cached_property
    def text_files(self):
        files = sorted(self.rows("text_files"), key=lambda file: file["file_id"])
        for file in files:
            records = split_records(file["file_text"], file["folder"] == "metadata")
            file["header"], file["records"] = records[0] if records else [], records[1:]
        return files

    def good_records(self, folder, file_name):
        return [
            dict(zip(file["header"], record))
            for file in self.text_files
            if (file["folder"], file["file_name"]) == (folder, file_name)
            for record in file["records"]
            if not get_record_error(file["header"], record)
        ]

    @cached_property
    def release(self):
        """Valid codebook records from the release, mapped to the codebook table's schema."""
        columns = pq.read_table(f"{self.folder}/codebook.parquet").column_names

        def cast_field(record, name):
            value = record.get(name)
            return int(value) if value and name in INTEGER_FIELDS else value

        return [
            {
                column: cast_field(record, name)
                for column, name in zip(columns, CODEBOOK_FIELDS)
            }
            for record in self.good_records("metadata", "variables_codebooks.tsv")
        ]

    @cached_property
    def merged_codebook(self):
        def merge_key(row):
            return normalize_text(row["table_name"]), normalize_text(
                row["variable_name"]
            )

        release_rows = [
            row | {"origin": "release"}
            for row in self.release
            if None not in merge_key(row)
        ]
        release_keys = set(map(merge_key, release_rows))
        retained_rows = [
            row for row in self.rows("codebook") if merge_key(row) not in release_keys
        ]
        return release_rows + [row | {"origin": "kept"} for row in retained_rows]
