"""A SAS transport (XPORT) file writer and a simple, unoptimized reference parser."""

from __future__ import annotations

import struct
from dataclasses import dataclass, field
from fractions import Fraction


@dataclass(frozen=True)
class Variable:
    name: str
    is_text: bool = False
    length: int = 8
    label: str | None = None


@dataclass
class ParsedFile:
    status: str
    variables: list[Variable] = field(default_factory=list)
    records: list[list] = field(default_factory=list)


def text(name: str, length: int, label: str | None = None) -> Variable:
    return Variable(name, True, length, label)


def mark(header_type: str) -> bytes:
    return f"HEADER RECORD*******{header_type:<8}HEADER RECORD!!!!!!!".encode()


def encode_number(value: float | None) -> bytes:
    if value is None:
        return b"." + bytes(7)
    if value == 0:
        return bytes(8)
    fraction, exponent = abs(Fraction(value)), 64
    while fraction >= 1:
        fraction, exponent = fraction / 16, exponent + 1
    while fraction < Fraction(1, 16):
        fraction, exponent = fraction * 16, exponent - 1
    return bytes([exponent + 128 * (value < 0)]) + int(fraction * 2**56).to_bytes(
        7, "big"
    )


def write_file(variables: list[Variable | str], records: list[tuple]) -> bytes:
    """Serialize records as a single-member XPORT file. Bytes values are written unchanged."""
    variables = [Variable(v) if isinstance(v, str) else v for v in variables]
    headers = [
        mark("LIBRARY") + b"0" * 30,
        b"SAS     SAS     SASLIB  9.4     Linux",
        b"01JAN24:00:00:00",
        mark("MEMBER") + b"000000000000000001600000000140",
        mark("DSCRPTR") + b"0" * 30,
        b"SAS     MEMBER  SASDATA 9.4     Linux",
        b"01JAN24:00:00:00",
        mark("NAMESTR") + b"%010d" % len(variables) + b"0" * 20,
    ]
    namestrs, offset = b"", 0
    for number, variable in enumerate(variables, 1):
        name_and_label = (
            variable.name.ljust(8) + (variable.label or "").ljust(40)
        ).encode("latin-1")
        namestrs += struct.pack(
            ">hhhh48s28xl52x",
            1 + variable.is_text,
            0,
            variable.length,
            number,
            name_and_label,
            offset,
        )
        offset += variable.length
    data = b"".join(
        _encode(*cell) for record in records for cell in zip(variables, record)
    )
    return b"".join(
        map(_pad_to_record_length, [*headers, namestrs, mark("OBS") + b"0" * 30, data])
    )


def parse_file(content: bytes | None) -> ParsedFile:
    headers = {0: "LIBRARY", 240: "MEMBER", 320: "DSCRPTR", 560: "NAMESTR"}
    if not content or not all(
        content.startswith(mark(kind), pos) for pos, kind in headers.items()
    ):
        return ParsedFile("error")
    if not content[614:618].isdigit():
        return ParsedFile("error")
    n_variables = int(content[614:618])
    obs_offset = 640 + -(-n_variables * 140 // 80) * 80
    if len(content) < obs_offset + 80 or not content.startswith(
        mark("OBS"), obs_offset
    ):
        return ParsedFile("error")
    variables, offsets = [], []
    for index in range(n_variables):
        type_code, length, name, label, offset = struct.unpack_from(
            ">h2xh2x8s40s28xl", content, 640 + 140 * index
        )
        if (
            type_code not in (1, 2)
            or not _decode_text(name)
            or (type_code == 1 and not 2 <= length <= 8)
        ):
            return ParsedFile("error")
        variables.append(
            Variable(
                _decode_text(name).upper(), type_code == 2, length, _decode_text(label)
            )
        )
        offsets.append(offset)
    data = content[obs_offset + 80 :]
    width = sum(variable.length for variable in variables)
    if any(
        not v.length or offset + v.length > width
        for v, offset in zip(variables, offsets)
    ):
        return ParsedFile("error")
    n_records = len(data) // width
    if len(content) % 80 or data[n_records * width :].strip(b" "):
        return ParsedFile("warning")
    while n_records and _is_padding(data, (n_records - 1) * width):
        n_records -= 1
    records = [
        [
            (_decode_text if variable.is_text else _decode_number)(
                data[row * width + offset : row * width + offset + variable.length]
            )
            for variable, offset in zip(variables, offsets)
        ]
        for row in range(n_records)
    ]
    return ParsedFile("readable", variables, records)


def _is_padding(data: bytes, start: int) -> bool:
    return start >= len(data) - 79 and not data[start:].strip(b" ")


def _pad_to_record_length(content: bytes) -> bytes:
    return content + b" " * (-len(content) % 80)


def _encode(variable: Variable, value) -> bytes:
    if isinstance(value, bytes):
        return value
    if variable.is_text:
        return (value or "").ljust(variable.length).encode("latin-1")
    return encode_number(value)[: variable.length]


def _decode_text(cell: bytes) -> str | None:
    return cell.decode("latin-1").rstrip(" ") or None


def _decode_number(cell: bytes) -> float | None:
    first_byte = cell[0]
    fraction = int.from_bytes(cell[1:].ljust(7, b"\0"), "big")
    if fraction == 0 and (chr(first_byte) in "._" or "A" <= chr(first_byte) <= "Z"):
        return None
    value = float(Fraction(fraction, 2**56) * Fraction(16) ** (first_byte % 128 - 64))
    return -value if first_byte > 127 else value
