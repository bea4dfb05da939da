"""Write and index WARC 1.1 archives, and read records through the index without scanning.

Each record is a separate gzip member. The writer stores its file, offset, length, URL and digest
in a Parquet index; external archives are indexed in a single pass. Readers filter the index with
Spark, sort the matches by position, and coalesce nearby records into single byte-range reads.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from answermill.llm.arrays import blocks, find_runs
from answermill.llm.bloom import split_by_bloom_filter
from answermill.llm.task_files import create_file, unique_file_path
from answermill.llm.warc_records import append_record, read_member, scan_members
from answermill.operators.skew import with_group_aggregates
from answermill.runtime import repartition_by_bytes
from answermill.sources.file_ranges import open_file
from answermill.sources.filesystem import qualify_path
from answermill.sources.scratch import ScratchFolder

_RECORD_METADATA_SCHEMA = """
    page_id bigint, url string, record_type string, refers_to bigint, payload_digest string"""
INDEX_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, payload_bytes bigint, path string, offset bigint, length bigint"
RECORD_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, payload binary"

_LOCATION_COLUMNS = ("path", "offset", "length", "url", "payload_bytes")

# Reading through a gap of up to this size is cheaper than issuing another request.
MAX_GAP_BYTES = 2**18
BLOCK_BYTES = 2**23
BLOCK_ENTRIES = 2**12


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new folder and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the minimum page_id is written as a
    response record and the others as revisit records that refer to it. Only pages that a Bloom
    filter flags as possible revisits are shuffled.

    Null html is written as an empty payload. Rows with a null page_id are always responses, and
    duplicate rows get the same record type. A null URL is written as `about:blank`, but the index
    preserves the original URLs. Pages are never split across records. Other columns are ignored.
    Empty input produces no archives and an empty index.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payloads_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr(
        "*", "sha2(payload, 256) AS payload_digest", "length(payload) AS payload_bytes"
    )
    index_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_blocks = blocks(
            batches, _estimate_record_sizes, min(BLOCK_BYTES, file_bytes)
        )
        for first_block in pending_blocks:
            path = unique_file_path(f"{folder}/archives", ".warc.gz")
            with create_file(path) as file:
                for block in chain([first_block], pending_blocks):
                    pages_with_path = (
                        page | {"path": path} for page in block.to_pylist()
                    )
                    entries = [
                        append_record(file, page, warc_date) for page in pages_with_path
                    ]
                    yield pa.RecordBatch.from_pylist(entries, index_schema)
                    if file.tell() >= file_bytes:
                        break

    with ScratchFolder(spark, "digests") as scratch:
        large_payloads_df = payloads_df.where(
            F.col("payload_bytes") >= min_revisit_bytes
        )
        digests_df = scratch.store(
            large_payloads_df.select("page_id", "payload_digest")
        )
        references_df = with_group_aggregates(
            digests_df, ["payload_digest"], F.min("page_id").alias("refers_to")
        )
        revisits_df = scratch.store(
            references_df.where("page_id != refers_to").distinct()
        )
        candidates_df, unmatched_df = split_by_bloom_filter(
            payloads_df, revisits_df.select("page_id"), revisits_df.count()
        )
        candidates_df = candidates_df.join(
            revisits_df, ["page_id", "payload_digest"], "left"
        )
        records_df = candidates_df.unionByName(unmatched_df, allowMissingColumns=True)
        records_df.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )
    return read_index(spark, folder)


def index_archives(spark: SparkSession, archives_path: str, folder: str) -> DataFrame:
    """Index all `*.warc.gz` files under `archives_path`, from any writer, into a new folder.

    All record types are indexed. page_id is null unless `write_archives` wrote the record. Digests
    other than SHA-256 keep their algorithm prefix, and missing digests are computed. Payloads are
    treated as transmitted, without removing any HTTP encoding. To avoid silently losing records, a
    corrupt file fails the job with an error that includes its path. If no files match, the index
    is empty.
    """
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with pa.BufferedInputStream(open_file(path), BLOCK_BYTES) as file:
                entries = (entry | {"path": path} for entry in scan_members(file))
                try:
                    while block := list(islice(entries, BLOCK_ENTRIES)):
                        yield pa.RecordBatch.from_pylist(block, schema)
                except (ValueError, zlib.error) as error:
                    raise ValueError(f"{path}: {error}") from error

    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.warc.gz"}
    files_df = spark.read.load(archives_path, "binaryFile", **options).select(
        "path", "length"
    )
    index_df = repartition_by_bytes(files_df, "length", "path").mapInArrow(
        scan_partition, INDEX_SCHEMA
    )
    index_df.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's archive index, which has one row per record (see `INDEX_SCHEMA`)."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(entries: DataFrame) -> DataFrame:
    """Read the records for the given index entries as stored, so revisits have no payload."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _estimate_record_sizes, BLOCK_BYTES):
            members = zip(
                _fetch_gzip_members(block), block["url"].to_pylist(), strict=True
            )
            records = [read_member(member) | {"url": url} for member, url in members]
            yield pa.RecordBatch.from_pylist(records, schema)

    locations_df = entries.select(*_LOCATION_COLUMNS)
    return repartition_by_bytes(locations_df, "length", "path", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def read_pages(
    index: DataFrame, where: Column | str = "true", **derived_cols: Column
) -> DataFrame:
    """Return (page_id, url, record_type, refers_to, payload) for the records matching `where`.

    A revisit takes its payload from a response with the same digest, which is read once and need
    not match the filter. If the index has no such response, the payload is null. Pass named
    expressions over `payload` as `derived_cols` to return them instead and avoid shuffling payloads.
    """
    derived_cols = derived_cols or {"payload": F.col("payload")}
    content = F.struct(
        *(column.alias(name) for name, column in derived_cols.items())
    ).alias("content")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = index.where(where).where(is_revisit)
    originals_df = (
        index.where("record_type IN ('response', 'resource')")
        .join(revisits_df.select("payload_digest").distinct(), "payload_digest", "semi")
        .groupBy("payload_digest")
        .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("entry"))
    )
    contents_df = read_records(originals_df.select("entry.*")).select(
        "payload_digest", content
    )
    non_revisits_df = read_records(index.where(where).where(~is_revisit)).select(
        "*", content
    )
    pages_df = non_revisits_df.unionByName(
        read_records(revisits_df).join(contents_df, "payload_digest", "left")
    )
    return pages_df.select("page_id", "url", "record_type", "refers_to", "content.*")


def coalesce_ranges(
    offsets: np.ndarray, lengths: np.ndarray, max_gap: int
) -> list[slice]:
    """Group sorted byte ranges at most `max_gap` apart, returning one slice per read request."""
    gaps = offsets[1:] - (offsets + lengths)[:-1]
    boundaries = [0, *(np.flatnonzero(gaps > max_gap) + 1).tolist(), len(offsets)]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def _estimate_record_sizes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["payload_bytes"].to_numpy() + 1024


def _fetch_gzip_members(entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the gzip member for each of the sorted index entries, in order."""
    for start_row, n_rows in zip(
        *find_runs(entries["path"].to_numpy(zero_copy_only=False))
    ):
        file_entries = entries.slice(start_row, n_rows)
        offsets = file_entries["offset"].to_numpy()
        lengths = file_entries["length"].to_numpy()
        with open_file(file_entries["path"][0].as_py()) as file:
            for entry_slice in coalesce_ranges(offsets, lengths, MAX_GAP_BYTES):
                starts = offsets[entry_slice] - offsets[entry_slice.start]
                stops = starts + lengths[entry_slice]
                data = file.read_at(int(stops[-1]), int(offsets[entry_slice.start]))
                yield from (data[start:stop] for start, stop in zip(starts, stops))
