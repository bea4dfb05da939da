"""Read and write individual WARC records (ISO 28500), each stored as a separate gzip member."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_FORMAT, _GZIP_LEVEL = 31, 3
_SCAN_BYTES = 2**16

_PAGE_RECORD_ID_PATTERN = re.compile(r"<urn:page:(-?\d+):")
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length: *(\d{1,18})\r?$")


def append_record(file: pa.NativeFile, page: dict, date: str) -> dict:
    """Write a page's record and return its index entry."""
    digest = page["payload_digest"]
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_record_id(page["refers_to"], digest)
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
    member = (
        compressor.compress(_format_header("WARC/1.1", fields) + block + b"\r\n\r\n")
        + compressor.flush()
    )
    entry = {
        "record_type": fields["WARC-Type"],
        "offset": file.tell(),
        "length": len(member),
    }
    file.write(member)
    return page | entry


def read_member(member: bytes) -> dict:
    """Parse the record in one gzip member. Corrupt data fails the checksum, which fails the task."""
    return _parse_record(zlib.decompress(member, _GZIP_FORMAT))


def scan_members(file: pa.NativeFile) -> Iterator[dict]:
    """Yield an index entry for each record, streaming the file one record at a time in a single pass."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"the record at offset {offset} is cut short")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = (
                decompressor.unused_data if decompressor.eof else file.read(_SCAN_BYTES)
            )
        yield _parse_record(b"".join(chunks)) | {
            "offset": offset,
            "length": length,
            "payload": None,
        }
        offset += length


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    content_length = int(fields.get("content-length", -1))
    if not 0 <= content_length <= len(body) or body[content_length:].strip(b"\r\n"):
        raise ValueError("a gzip member does not hold exactly one record")
    http_headers, payload = b"", body[:content_length]
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(b"\r\n\r\n")
    record_type = fields.get("warc-type")
    length_match = (
        _CONTENT_LENGTH_PATTERN.search(http_headers)
        if record_type == "revisit"
        else None
    )
    digest = fields.get("warc-payload-digest")
    if not digest and record_type != "revisit":
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "page_id": _parse_page_id(fields.get("warc-record-id", "")),
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "record_type": record_type,
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload_digest": digest and digest.removeprefix("sha256:"),
        "payload_bytes": int(length_match[1]) if length_match else len(payload),
        "payload": payload,
    }


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest[:32]}>"


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_RECORD_ID_PATTERN.match(record_id)
    return match and int(match[1])
