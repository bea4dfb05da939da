"""Shuffle large numbers of small integer records as a few compressed rows, called cells.

A Spark row is several times the size of such a record, so each task sorts its records by key and
emits one cell per key range. If the number of ranges exceeds the maximum fan-out, the records are
shuffled again on the next bits of their keys. This keeps the row count proportional to the data
size rather than to tasks times ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.llm.arrays import blocks, find_runs

CELL_SCHEMA = "bucket bigint, n_records bigint, records binary"

# Approximate number of records that a task holds in memory at a time.
BUCKET_RECORDS = 2**21

# A batch of records is split into at most 2**FAN_OUT_BITS cells.
FAN_OUT_BITS = 10


@dataclass(frozen=True)
class PackedShuffle:
    """Groups records into buckets by the top `bucket_bits` bits of their `key_bits`-bit keys.

    Records are the columns of an int64 matrix with `n_fields` rows. The first row holds the keys.
    """

    n_fields: int
    key_bits: int
    bucket_bits: int
    n_tasks: int
    fan_out_bits: int = FAN_OUT_BITS

    def cells(self, records: np.ndarray, level: int = 1) -> pa.RecordBatch:
        """Pack records, already sorted by key, into `CELL_SCHEMA` rows. Runs in a task."""
        buckets = records[0] >> self.key_bits - min(
            level * self.fan_out_bits, self.bucket_bits
        )
        starts, sizes = find_runs(buckets)
        packed = [
            _encode_records(records[:, start : start + size])
            for start, size in zip(starts, sizes)
        ]
        columns = [buckets[starts], sizes, pa.array(packed, pa.binary())]
        return pa.record_batch(columns, ["bucket", "n_records", "records"])

    def deliver(
        self, cells: DataFrame, bucket_metadata: DataFrame | None = None
    ) -> DataFrame:
        """Partition and sort cells by bucket, joined with `bucket_metadata` if given."""
        for level in range(1, -(-self.bucket_bits // self.fan_out_bits)):
            cells = self._refine(cells, level)
        if bucket_metadata is not None:
            cells = cells.join(bucket_metadata, "bucket")
        return cells.repartition(self.n_tasks, "bucket").sortWithinPartitions("bucket")

    def buckets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[dict, np.ndarray]]:
        """Yield each bucket's first row and all its records, unordered. Runs in a task."""
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, cells in groupby(rows, itemgetter("bucket")):
            cells = list(cells)
            yield cells[0], self._unpack(cells)

    def _refine(self, cells: DataFrame, level: int) -> DataFrame:
        """Merge each coarse bucket's cells in bounded blocks and split them into finer buckets."""

        def split_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(
                batches, lambda b: b["n_records"].to_numpy(), BUCKET_RECORDS
            ):
                records = self._unpack(block.to_pylist())
                yield self.cells(records[:, np.argsort(records[0])], level + 1)

        n_salts = 2 ** (self.bucket_bits - level * self.fan_out_bits)
        salt = F.pmod(F.xxhash64("records"), F.lit(n_salts))
        repartitioned = cells.repartition(
            self.n_tasks, "bucket", salt
        ).sortWithinPartitions("bucket")
        return repartitioned.mapInArrow(split_buckets, CELL_SCHEMA)

    def _unpack(self, cells: list[dict]) -> np.ndarray:
        records = np.empty(
            (self.n_fields, sum(cell["n_records"] for cell in cells)), "<i8"
        )
        byte_planes = (
            records.view(np.uint8).reshape(self.n_fields, -1, 8).transpose(0, 2, 1)
        )
        start = 0
        for cell in cells:
            span = slice(start, start + cell["n_records"])
            data = pa.decompress(cell["records"], records[:, span].nbytes, "zstd")
            byte_planes[:, :, span] = np.frombuffer(data, np.uint8).reshape(
                self.n_fields, 8, -1
            )
            records[0, span], start = np.cumsum(records[0, span]), span.stop
        return records


def _encode_records(records: np.ndarray) -> bytes:
    """Compress records with zstd, first delta-encoding keys and byte-shuffling for a better ratio."""
    encoded = records.astype("<i8", order="C")
    encoded[0, 1:] -= records[0, :-1]
    byte_planes = encoded.view(np.uint8).reshape(len(encoded), -1, 8).transpose(0, 2, 1)
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
