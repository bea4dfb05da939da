"""Helpers for files that Spark tasks write directly to shared storage.

Each task attempt writes to unique paths and returns them as rows, which Spark commits as a table.
Readers only open paths listed in that table, so files orphaned by failed or speculative attempts
are never read.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs

from answermill.sources.file_ranges import locate


def unique_file_path(folder: str, suffix: str) -> str:
    """Return a path in `folder` that is unique across task attempts."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, fs_path = locate(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def write_arrays(path: str, arrays: dict) -> int:
    """Write a nested dict of NumPy arrays and scalars as a one-row Arrow file; return its size."""
    batch = pa.RecordBatch.from_struct_array(_to_arrow_value(arrays))
    with create_file(path) as file:
        with pa.ipc.new_file(file, batch.schema) as writer:
            writer.write_batch(batch)
        return file.tell()


def memory_map_arrays(path: str) -> dict:
    """Load a file written by `write_arrays`, returning arrays as memory-mapped views.

    If the filesystem does not support memory mapping, the whole file is read instead.
    """
    filesystem, fs_path = locate(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
    ) as file:
        return _from_arrow_value(pa.ipc.open_file(file).get_batch(0).to_struct_array())


def _to_arrow_value(value) -> pa.Array:
    if isinstance(value, dict):
        return pa.StructArray.from_arrays(
            [_to_arrow_value(item) for item in value.values()], list(value)
        )
    if isinstance(value, np.ndarray):
        return pa.LargeListArray.from_arrays([0, len(value)], value)
    return pa.array([value])


def _from_arrow_value(array: pa.Array):
    if pa.types.is_struct(array.type):
        return {
            field.name: _from_arrow_value(array.field(field.name))
            for field in array.type
        }
    return (
        array.flatten().to_numpy()
        if pa.types.is_large_list(array.type)
        else array[0].as_py()
    )
