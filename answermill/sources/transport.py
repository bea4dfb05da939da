"""Validate SAS transport files (XPORT version 5) and split them into record blocks.

Each input row represents one file, with either its content in `file_bytes` or its location in
`file_path`. Headers are parsed with Spark expressions. Corruption is reported in a status column
rather than raised, because a `try` around a lazy read would catch nothing. Records are fixed-width,
so a file of any size can be split into blocks that separate tasks decode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from answermill.functions.expressions import let_sql
from answermill.sources.file_ranges import probe_files

READABLE = "readable"
WARNING = "warning"
ERROR = "error"

BLOCK_BYTES = 2**20

# XPORT header layout: eight 80-byte lines, a 140-byte NAMESTR per variable, then the OBS line.
LINE_BYTES = 80
PREAMBLE_BYTES = 8 * LINE_BYTES
NAMESTR_BYTES = 140
VARIABLE_COUNT_OFFSET = 7 * LINE_BYTES + 54
MAX_HEADER_BYTES = PREAMBLE_BYTES + 10_000 * NAMESTR_BYTES + LINE_BYTES
NUMBER_TYPE, TEXT_TYPE = 1, 2

# Expected header line prefixes, keyed by zero-based line number.
PREAMBLE_MARKERS = {
    0: "HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!",
    3: "HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!",
    4: "HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!",
    7: "HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!",
}
OBS_HEADER_MARKER = "HEADER RECORD*******OBS     HEADER RECORD!!!!!!!"

# Fields of a NAMESTR entry, as (offset, length) in bytes.
NAMESTR_FIELDS = {
    "type": (0, 2),
    "length": (4, 2),
    "name": (8, 8),
    "label": (16, 40),
    "offset": (84, 4),
}


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Add each file's n_bytes, data_start, status, variables, record_length and n_records.

    The status is error if the file is missing or its headers are malformed, and warning if the
    headers are valid but the records are truncated. Only readable files have variables and records.
    Also adds `content_mark` for change detection: a checksum for inline content, or the
    modification time for files in storage.
    """
    if "file_bytes" in files_df.columns:
        stat_exprs = (
            "bigint(length(file_bytes)) AS n_bytes",
            "crc32(file_bytes) AS content_mark",
        )
        probed_df = files_df.selectExpr("*", "file_bytes AS _head", *stat_exprs)
        # Trailing spaces beyond one record plus its padding cannot affect the result.
        tail = _decode_latin1_sql(f"substring(file_bytes, -width - {LINE_BYTES})")
        used_bytes = let_sql(
            "tail", tail, "n_bytes - length(tail) + length(rtrim(tail))"
        )
    else:
        probed_df = probe_files(files_df, MAX_HEADER_BYTES)
        used_bytes = "_used_bytes"
    width = "aggregate(variables, 0, (total, v) -> total + v.length)"
    layout = let_sql("used_bytes", used_bytes, _file_layout_sql())
    layout = let_sql(
        "variables", _parse_variables_sql(), let_sql("width", width, layout)
    )
    count = _decode_latin1_sql(f"substring(_head, {VARIABLE_COUNT_OFFSET + 1}, 4)")
    keep_columns = [*files_df.columns, "n_bytes", "content_mark", "data_start"]
    namestr_lines = f"ceil(_n_variables * {NAMESTR_BYTES} / {LINE_BYTES})"
    return (
        probed_df.selectExpr(
            "*", f"if({count} RLIKE '[0-9]{{4}}', int({count}), NULL) _n_variables"
        )
        .selectExpr(
            "*",
            f"int({PREAMBLE_BYTES} + ({namestr_lines} + 1) * {LINE_BYTES}) AS data_start",
        )
        .selectExpr("*", "substring(_head, 1, data_start) AS _header")
        # A generator is evaluated once per file; later filters on `status` cannot duplicate it.
        .selectExpr(*keep_columns, f"inline(array({layout}))")
    )


def readable_files(files_df: DataFrame) -> DataFrame:
    """Inspect the files and return those that can be decoded."""
    return inspect_files(files_df).where(f"status = '{READABLE}'")


def explode_file_variables(inspected_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per variable in each readable file's header, with `keep_columns` first."""
    return inspected_df.selectExpr(
        *keep_columns, "posexplode(variables) AS (slot, variable)"
    ).selectExpr(
        *keep_columns,
        "slot + 1 AS ordinal",
        "variable.name AS variable_name",
        f"if(variable.type = {TEXT_TYPE}, 'string', 'double') AS data_type",
        "variable.length AS byte_length",
        "variable.label AS variable_label",
    )


def split_into_record_blocks(
    inspected_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split inspected files into blocks of `block_records` records, starting at `first_record`.

    `first_record` is zero-based, and a file with no records yields one empty block. Inline content
    in `file_bytes` is sliced into `records`. Records in storage are not read until decoding.
    """
    records_per_block = f"greatest({block_bytes} DIV record_length, 1)"
    keep_columns = inspected_df.drop("file_bytes").columns
    record_count = "n_records"
    slice_exprs = []
    if "file_bytes" in inspected_df.columns:
        data = "substring(file_bytes, data_start + 1, n_records * record_length)"
        inspected_df = inspected_df.selectExpr(*keep_columns, f"{data} AS _data")
        # Deriving the count from the content makes Spark fetch it once per file, not once per block.
        record_count = "length(_data) DIV record_length"
        start = "first_record * record_length + 1"
        length = f"{records_per_block} * record_length"
        slice_exprs = [f"substring(_data, {start}, {length}) AS records"]
    block_starts = f"sequence(0, greatest({record_count} - 1, 0), {records_per_block})"
    block_size = f"least({records_per_block}, n_records - first_record)"
    return inspected_df.selectExpr(
        "*", f"explode({block_starts}) AS first_record"
    ).selectExpr(
        *keep_columns, "first_record", f"{block_size} AS block_records", *slice_exprs
    )


def _decode_latin1_sql(binary_expr: str) -> str:
    return f"decode({binary_expr}, 'ISO-8859-1')"


def _parse_variables_sql() -> str:
    """Build SQL that parses the NAMESTR entries as hex, which Spark can both match and convert."""
    hex_fields = {
        name: f"substring(entry, {2 * offset + 1}, {2 * length})"
        for name, (offset, length) in NAMESTR_FIELDS.items()
    }
    name, label = (
        _decode_latin1_sql(f"unhex({hex_fields[field]})") for field in ("name", "label")
    )
    entries = (
        f"hex(substring(_header, {PREAMBLE_BYTES + 1}, _n_variables * {NAMESTR_BYTES}))"
    )
    return f"""transform(regexp_extract_all({entries}, '.{{{2 * NAMESTR_BYTES}}}', 0), entry -> struct(
        upper(rtrim({name})) AS name,
        nullif(rtrim({label}), '') AS label,
        int(conv({hex_fields["type"]}, 16, 10)) AS type,
        int(conv({hex_fields["length"]}, 16, 10)) AS length,
        try_cast(conv({hex_fields["offset"]}, 16, 10) AS int) AS offset))"""


def _is_valid_header_sql() -> str:
    markers = {line * LINE_BYTES: marker for line, marker in PREAMBLE_MARKERS.items()}
    has_markers = " AND ".join(
        f"substring(_header, {offset} + 1, {len(marker)}) = binary('{marker}')"
        for offset, marker in {
            **markers,
            f"data_start - {LINE_BYTES}": OBS_HEADER_MARKER,
        }.items()
    )
    return f"""length(_header) = data_start AND {has_markers}
        AND _n_variables > 0 AND size(array_distinct(variables.name)) = _n_variables
        AND forall(variables, v -> v.name != '' AND v.offset <= width - v.length AND CASE v.type
            WHEN {NUMBER_TYPE} THEN v.length BETWEEN 2 AND 8
            WHEN {TEXT_TYPE} THEN v.length > 0
        END)"""


def _file_layout_sql() -> str:
    """Build SQL for a file's status and record layout.

    Expects `variables`, their total `width` and `used_bytes` (the file size without trailing
    spaces) to be in scope.
    """
    struct_sql = "struct('{}' AS status, {} AS variables, {} AS record_length, {} AS n_records)".format
    n_complete = "((n_bytes - data_start) DIV width)"
    is_truncated = (
        f"n_bytes % {LINE_BYTES} != 0 OR used_bytes > data_start + {n_complete} * width"
    )
    # Blank records that start within the last 79 bytes are padding for the final line.
    unpadded_bytes = (
        f"(greatest(used_bytes, n_bytes - {LINE_BYTES - 1}, data_start) - data_start)"
    )
    n_records = f"least({n_complete}, ceil({unpadded_bytes} / width))"
    return f"""CASE
        WHEN ({_is_valid_header_sql()}) IS NOT TRUE THEN {struct_sql(ERROR, "NULL", "NULL", 0)}
        WHEN {is_truncated} THEN {struct_sql(WARNING, "NULL", "NULL", 0)}
        ELSE {struct_sql(READABLE, "variables", "width", n_records)}
    END"""
