"""Read files by byte range so that no task has to load a whole file into memory."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from answermill.runtime import register_pickle_by_value

TAIL_BYTES = 2**16

_PROBE_SCHEMA = "_head binary, n_bytes bigint, _used_bytes bigint, content_mark bigint"


def probe_files(files_df: DataFrame, head_bytes: int) -> DataFrame:
    """Add each `file_path`'s leading bytes, size with and without trailing spaces, and mtime.

    All four columns are null for a missing file. Any other storage error fails the task, so that
    Spark retries it instead of logging a valid file as corrupt.
    """

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, path in enumerate(batch["file_path"].to_pylist()):
                head, size, trimmed_size, mtime_ns = _probe_file(path, head_bytes)
                yield (
                    batch.slice(index, 1)
                    .append_column("_head", pa.array([head], pa.binary()))
                    .append_column("n_bytes", pa.array([size], pa.int64()))
                    .append_column("_used_bytes", pa.array([trimmed_size], pa.int64()))
                    .append_column("content_mark", pa.array([mtime_ns], pa.int64()))
                )

    schema = StructType([*files_df.schema, *StructType.fromDDL(_PROBE_SCHEMA)])
    n_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(n_partitions, "file_id").mapInArrow(
        probe_batches, schema
    )


class RangeReader:
    """Byte-range reader that reuses the file handle for consecutive reads of the same file."""

    def __init__(self):
        self._path = self._file = None

    def read(self, path: str, offset: int, length: int) -> bytes:
        """Read up to `length` bytes from a file, starting at `offset`."""
        if path != self._path:
            self.close()
            self._path, self._file = path, open_file(path)
        return self._file.read_at(length, offset)

    def close(self) -> None:
        """Close the open file, if any."""
        if self._file is not None:
            self._file.close()
        self._path = self._file = None


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path, which is not percent-encoded, to a PyArrow file system and path."""
    has_scheme = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path)
    uri = quote(path if has_scheme else f"file:{os.path.abspath(path)}", safe="/:@")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = locate(path)
    return filesystem.open_input_file(fs_path)


def list_files(path: str) -> dict[str, int]:
    """Return file sizes keyed and sorted by path, for a single file or recursively for a folder.

    As in Spark, folder listings skip files whose names start with a dot or an underscore.
    """
    filesystem, fs_path = locate(path := path.rstrip("/"))
    path_info = filesystem.get_file_info(fs_path)
    if path_info.is_file:
        return {path: path_info.size}
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, recursive=True))
    files = (e for e in entries if e.is_file and not e.base_name.startswith((".", "_")))
    return dict(sorted((path + file.path[len(fs_path) :], file.size) for file in files))


def get_trimmed_size(file: pa.NativeFile) -> int:
    """Return the file size in bytes, excluding trailing spaces."""
    trimmed_size, tail = file.size(), b""
    while trimmed_size and not tail:
        start = max(trimmed_size - TAIL_BYTES, 0)
        tail = file.read_at(trimmed_size - start, start).rstrip(b" ")
        trimmed_size = start + len(tail)
    return trimmed_size


def _probe_file(path: str | None, head_bytes: int) -> tuple:
    if not path:
        return (None,) * 4
    filesystem, fs_path = locate(path)
    try:
        file = filesystem.open_input_file(fs_path)
    except FileNotFoundError:
        return (None,) * 4
    mtime_ns = filesystem.get_file_info(fs_path).mtime_ns
    with file:
        size = file.size()
        return (
            file.read_at(min(head_bytes, size), 0),
            size,
            get_trimmed_size(file),
            mtime_ns,
        )


register_pickle_by_value(__name__)
