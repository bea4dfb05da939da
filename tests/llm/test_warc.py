import gzip
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pytest

from answermill.llm import bloom, queries, warc
from answermill.llm.queries_sql import ARCHIVED_PAGES
from answermill.runtime import create_small_df
from tests.llm.corpus import edge_case_pages, read_rows
from tests.support.compare import assert_rows, get_query_plan

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_archived_pages_match_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{corpus_dir}/pages.parquet'")
        expected = connection.sql(ARCHIVED_PAGES).fetchall()
    assert_rows(queries.archive_pages(spark, corpus_dir), expected)


def test_archived_pages_match_python_reference(spark, corpus_dir):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_rows(corpus_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        original_id = first_id_by_payload.get(payload) if len(payload) >= 100 else None
        first_id_by_payload.setdefault(payload, page["page_id"])
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (
                page["page_id"],
                len(payload),
                sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert_rows(queries.archive_pages(spark, corpus_dir).drop("url"), expected)


@pytest.mark.parametrize(
    ("max_words", "most_suspects"), [(bloom.MAX_WORDS, 2_300), (40, 20_000)]
)
def test_bloom_filter_split_has_no_false_negatives_and_no_shuffle(
    spark, monkeypatch, max_words, most_suspects
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS `page.id`", "id AS _word")
    keys_df = spark.range(0, 20_000, 10).selectExpr("nullif(id, 0) AS `page.id`")
    split_dfs = bloom.split_by_bloom_filter(df, keys_df, 2_000)
    for split_df in split_dfs:
        assert (
            "Exchange" not in get_query_plan(split_df).partition("BroadcastExchange")[0]
        )
    candidates, non_matches = (
        split_df.toArrow()["_word"].to_pylist() for split_df in split_dfs
    )
    assert sorted(candidates + non_matches) == list(range(20_000))
    assert all(n % 10 for n in non_matches) and len(candidates) <= most_suspects


def test_archives_are_standard_warc_and_selected_payloads_round_trip(spark, tmp_path):
    pages = edge_case_pages()
    html = pages[0][2]
    pages_df = create_small_df(
        spark, [*pages, pages[0], (None, "http://example.org/", html)], PAGES_SCHEMA
    )
    index_df = warc.write_archives(
        pages_df.coalesce(1), str(tmp_path / "a b"), file_bytes=600
    )
    files = list(tmp_path.rglob("*.warc.gz"))
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert len(files) > 1
    assert content.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages) + 2
    assert content.count(html.encode()) == 2
    assert b"WARC-Target-URI: http://example.org/a%20b%0D%0Ac\r\n" in content
    revisit_row = (50, pages[0][1], "revisit", -22, html.encode())
    null_id_row = (None, "http://example.org/", "response", None, html.encode())
    assert_rows(
        warc.read_pages(index_df, "nvl(page_id, 50) = 50"),
        [revisit_row, revisit_row, null_id_row],
    )


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    pages_df = create_small_df(
        spark, [(n, None, f"page {n}") for n in range(3)], PAGES_SCHEMA
    ).coalesce(1)
    index_df = warc.write_archives(pages_df, str(tmp_path / "archive"))
    entry = index_df.where("page_id = 1").first()
    # Simulate corruption by overwriting bytes in the middle of the record.
    with Path(entry.path.removeprefix("file:")).open("r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"damage")
    assert warc.read_records(index_df.where("page_id != 1")).count() == 2
    with pytest.raises(Exception, match="decompressing"):
        warc.read_records(index_df).count()


def test_rebuilt_index_matches_writer_index(spark, tmp_path):
    pages_df = create_small_df(
        spark, [*edge_case_pages(), (0, None, "zero"), (None, None, "")], PAGES_SCHEMA
    )
    writer_index_df = warc.write_archives(pages_df.coalesce(2), str(tmp_path / "a b"))
    rebuilt_index_df = warc.index_archives(
        spark, str(tmp_path / "a b"), str(tmp_path / "scan")
    )
    assert_rows(rebuilt_index_df.drop("url"), writer_index_df.drop("url").collect())


def build_warc_record(record_type, uri, block, *extra_headers):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    lines = [
        f"warc-type:{record_type}",
        f"WARC-Target-URI: <{uri}>",
        "WARC-Record-ID: <urn:uuid:0-1>",
    ]
    header = "\r\n".join(
        ["WARC/1.0", *lines, *extra_headers, f"Content-Length: {len(block)}"]
    )
    return f"{header}\r\n\r\n{block}\r\n\r\n".encode()


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    content_type = "Content-Type: application/http;msgtype=response"
    http_header = "HTTP/1.1 200 OK\r\n\r\n"
    records = [
        build_warc_record("warcinfo", "", "software: x\r\n\r\n"),
        build_warc_record(
            "response",
            "http://a/",
            f"{http_header}body",
            content_type,
            "WARC-Payload-Digest: sha1:AA",
        ),
        build_warc_record(
            "revisit",
            "http://b/",
            http_header,
            content_type,
            "WARC-Payload-Digest: sha1:AA",
        ),
        build_warc_record(
            "revisit",
            "http://c/",
            http_header,
            content_type,
            "WARC-Payload-Digest: sha1:ELSEWHERE",
        ),
    ]
    assert warc.index_archives(spark, str(tmp_path), str(tmp_path / "none")).isEmpty()
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    index_df = warc.index_archives(spark, str(tmp_path), str(tmp_path / "scan"))
    assert_rows(
        warc.read_pages(index_df).select("page_id", "url", "record_type", "payload"),
        [
            (None, None, "warcinfo", b"software: x\r\n\r\n"),
            (None, "http://a/", "response", b"body"),
            (None, "http://b/", "revisit", b"body"),
            (None, "http://c/", "revisit", None),
        ],
    )


@pytest.mark.parametrize(
    ("n", "end", "fault"), [(1, -9, "cut short"), (2, None, "one record")]
)
def test_indexing_malformed_archive_raises_with_file_name(
    spark, tmp_path, n, end, fault
):
    # Simulate a gzip member that is truncated or contains more than one record.
    gzip_member = gzip.compress(build_warc_record("resource", "http://a/", "body") * n)
    (tmp_path / "faulty.warc.gz").write_bytes(gzip_member[:end])
    with pytest.raises(Exception, match=f"faulty.warc.gz: .*{fault}"):
        warc.index_archives(spark, str(tmp_path), str(tmp_path / "scan"))


def test_coalesces_nearby_byte_ranges():
    range_groups = warc.coalesce_ranges(
        np.array([0, 10, 25, 100]), np.array([10, 10, 5, 1]), 5
    )
    assert range_groups == [slice(0, 3), slice(3, 4)]
