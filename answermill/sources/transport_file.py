"""One transport file in storage, as a task reads it: its headers, and any range of its records."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from answermill.runtime import register_pickle_by_value
from answermill.sources.file_ranges import get_trimmed_size
from answermill.sources.transport import (
    NAMESTR_BYTES,
    NAMESTR_FIELDS,
    ERROR,
    LINE_BYTES,
    NUMBER_TYPE,
    OBS_HEADER_MARKER,
    PREAMBLE_BYTES,
    PREAMBLE_MARKERS,
    READABLE,
    TEXT_TYPE,
    VARIABLE_COUNT_OFFSET,
    WARNING,
)
from answermill.sources.transport_records import CHUNK_BYTES, decode_ibm_floats


class Variable(NamedTuple):
    """A header's entry, with its name folded."""

    name: str
    label: str | None
    type: int
    length: int
    offset: int


class RecordBuffer(NamedTuple):
    """Records that begin at `starts` in `data`, with their `numbers` in the file, from 1."""

    data: np.ndarray
    starts: np.ndarray
    numbers: np.ndarray

    def where(self, is_kept: np.ndarray) -> RecordBuffer:
        """Some of the records. Nothing is copied or decoded."""
        return RecordBuffer(self.data, self.starts[is_kept], self.numbers[is_kept])


class TransportFile:
    """An open file with its `status`, judged as by `transport.inspect_files`.

    Only a readable file has `variables` and records.
    """

    def __init__(self, file: pa.NativeFile, encoding: str):
        self._file, self._encoding = file, encoding
        self.status = ERROR
        self.variables = {}
        self.n_records = 0
        self._data_start, variables = self._read_headers()
        self._width = sum(variable.length for variable in variables)
        if variables and self._are_sound(variables):
            self._count_records(variables)

    def runs(self, start: int, stop: int) -> Iterator[RecordBuffer]:
        """The records that begin within a range of bytes, a few megabytes at a time."""
        if not self.n_records:
            return
        first, end = (
            -((self._data_start - place) // self._width) for place in (start, stop)
        )
        end = min(end, self.n_records)
        per_run = max(CHUNK_BYTES // self._width, 1)
        for number in range(max(first, 0), end, per_run):
            count = min(per_run, end - number)
            data = self._read(
                self._data_start + number * self._width, count * self._width
            )
            # The zero bytes let a short number at the very end be read as a full word.
            padded = np.frombuffer(data + bytes(8), np.uint8)
            places = np.arange(count)
            yield RecordBuffer(padded, places * self._width, number + places + 1)

    def column(self, records: RecordBuffer, name: str, kind: int) -> pa.Array:
        """A variable's cells, or nulls if the file lacks it or gives it the other type."""
        variable = self.variables.get(name)
        n_records = len(records.starts)
        if variable is None or variable.type != kind:
            return pa.nulls(
                n_records, pa.float64() if kind == NUMBER_TYPE else pa.string()
            )
        starts = records.starts + variable.offset
        if kind == NUMBER_TYPE:
            return decode_ibm_floats(
                records.data, starts, np.full(n_records, variable.length)
            )
        cells = np.lib.stride_tricks.sliding_window_view(records.data, variable.length)[
            starts
        ]
        buffers = [None, pa.py_buffer(cells.tobytes())]
        coded = pa.Array.from_buffers(pa.binary(variable.length), n_records, buffers)
        coded = coded.dictionary_encode()
        texts = [self._text(cell) or None for cell in coded.dictionary.to_pylist()]
        return pa.array(texts, pa.string()).take(coded.indices)

    def _read_headers(self) -> tuple[int, list[Variable]]:
        preamble = self._read(0, PREAMBLE_BYTES)
        count = preamble[VARIABLE_COUNT_OFFSET : VARIABLE_COUNT_OFFSET + 4]
        marks = (
            preamble.startswith(m.encode(), n * LINE_BYTES)
            for n, m in PREAMBLE_MARKERS.items()
        )
        if not (all(marks) and count.isdigit()):
            return 0, []
        n_bytes = (-(-int(count) * NAMESTR_BYTES // LINE_BYTES) + 1) * LINE_BYTES
        rest = self._read(PREAMBLE_BYTES, n_bytes)
        if len(rest) < n_bytes or not rest.startswith(
            OBS_HEADER_MARKER.encode(), n_bytes - LINE_BYTES
        ):
            return 0, []
        entries = (
            rest[n * NAMESTR_BYTES : (n + 1) * NAMESTR_BYTES] for n in range(int(count))
        )
        return PREAMBLE_BYTES + n_bytes, list(map(self._variable, entries))

    def _variable(self, entry: bytes) -> Variable:
        fields = {
            name: entry[at : at + length]
            for name, (at, length) in NAMESTR_FIELDS.items()
        }
        name, label = (self._text(fields.pop(field)) for field in ("name", "label"))
        numbers = {
            field: int.from_bytes(value, "big") for field, value in fields.items()
        }
        return Variable(name.upper(), label or None, **numbers)

    def _are_sound(self, variables: list[Variable]) -> bool:
        lengths = {NUMBER_TYPE: range(2, 9), TEXT_TYPE: range(1, self._width + 1)}
        return len({variable.name for variable in variables} - {""}) == len(
            variables
        ) and all(
            v.length in lengths.get(v.type, ()) and v.offset + v.length <= self._width
            for v in variables
        )

    def _count_records(self, variables: list[Variable]) -> None:
        n_bytes = self._file.size() - self._data_start
        n_used = get_trimmed_size(self._file) - self._data_start
        n_whole = n_bytes // self._width
        if n_bytes % LINE_BYTES or n_used > n_whole * self._width:
            self.status = WARNING
            return
        self.status, self.variables = READABLE, {
            variable.name: variable for variable in variables
        }
        # Blank records that start within the last 79 bytes only pad the final line.
        self.n_records = min(
            n_whole, -(-max(n_used, n_bytes - LINE_BYTES + 1, 0) // self._width)
        )

    def _read(self, start: int, length: int) -> bytes:
        length = min(length, self._file.size() - start)
        return self._file.read_at(length, start) if length > 0 else b""

    def _text(self, cell: bytes) -> str:
        return cell.rstrip(b" ").decode(self._encoding, "replace")


register_pickle_by_value(__name__)
