"""Tests for WARC validity, deduplication of large payloads and index lookups."""

import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from adcadence.llm import capture_index
from adcadence.llm.jobs import archived_pages
from adcadence.llm.warc import read_domains, read_urls, write_archive
from adcadence.llm.warc_records import Record, format_record, parse_record
from tests.llm.corpus import make_corpus_df, run_duckdb_query, write_corpus
from tests.support import assert_same_rows, collect_sorted_rows

LARGE, SMALL = "é" * 500, "x" * 999
EDGE_CASE_PAGES = [
    (1, "http://a.com/", LARGE),
    (2, "http://a.com/", LARGE),
    (3, "https://b.org/?q#top", LARGE),
    (3, "https://b.org/?q#top", LARGE),
    (None, "http://c.net/", LARGE),
    (4, "http://a.com/small", SMALL),
    (5, "http://a.com/small", SMALL),
    (6, None, None),
    (7, "no url", ""),
    (8, "http://é.com/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\0"),
    (9, "http://long.com/" + "p" * 5000, "<p>" * 1_000_000),
    (10, "http://long.com/" + "p" * 5001, "other"),
]


def test_sample_and_edge_case_pages_match_sql(spark, sample_dir, tmp_path):
    for corpus_dir in sample_dir, write_corpus(tmp_path, pages=EDGE_CASE_PAGES):
        expected = run_duckdb_query(corpus_dir, "archived_pages").fetchall()
        assert_same_rows(
            collect_sorted_rows(archived_pages(spark, corpus_dir)), expected
        )


def test_archive_round_trip_preserves_pages(spark, tmp_path):
    pages_df = make_corpus_df(spark, "pages", EDGE_CASE_PAGES)
    write_archive(pages_df, str(tmp_path), captured_at=datetime(2024, 5, 1, tzinfo=UTC))
    expected = [
        (page_id, url, (html or "").encode(), 3 if page_id in (1, 2, None) else None)
        for page_id, url, html in EDGE_CASE_PAGES
    ]
    captures_df = read_urls(pages_df, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(captures_df, "page_id", "url", "payload", "refers_to"),
        expected,
    )

    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("records/*")
    )
    assert warc_bytes.count(b"\r\nWARC-Date: 2024-05-01T00:00:00Z\r\n") == len(
        EDGE_CASE_PAGES
    )
    assert warc_bytes.count(b"\r\nWARC-Type: ") == len(EDGE_CASE_PAGES)
    assert warc_bytes.count(LARGE.encode()) == 2
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path))


def test_lookups_span_index_blocks_and_skip_unrelated_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(capture_index, "SHARD_BLOCKS", 5)
    hosts = ["a.com", "www.a.com", "ab.com", "z.org"]
    pages = [(n, f"http://{hosts[n % 4]}/{n}", f"page {n}") for n in range(200)]
    pages += [(n, "http://hot.net/", f"page {n}") for n in range(200, 300)]
    archive_dir = str(tmp_path)
    write_archive(
        make_corpus_df(spark, "pages", pages),
        archive_dir,
        file_bytes=5000,
        block_lines=7,
    )
    assert len(list(tmp_path.glob("records/*"))) > 10

    # Corrupt the first block of the last shard so that any lookup reading it fails.
    last_shard = max(spark.read.parquet(f"{archive_dir}/index/shards").collect())
    with (tmp_path / "index" / last_shard.file).open("r+b") as shard_file:
        shard_file.write(bytes(20))
    lookup_rows = [
        (0, "https://HOT.net/#x"),
        (0, "http://a.com/8"),
        (0, "http://a.com/missing"),
    ]
    url_matches_df = read_urls(
        make_corpus_df(spark, "pages", lookup_rows * 2), archive_dir
    )
    assert collect_sorted_rows(url_matches_df, "page_id") == [
        (n,) for n in (8, *range(200, 300))
    ]
    domain_matches_df = read_domains(
        spark.createDataFrame([("A.com",), (None,)], "host string"), archive_dir
    )
    assert collect_sorted_rows(domain_matches_df, "page_id") == [
        (n,) for n in range(200) if n % 4 < 2
    ]
    with pytest.raises(PythonException):
        read_domains(
            spark.createDataFrame([("org",)], "host string"), archive_dir
        ).collect()


def test_parse_record_validates_content_length():
    record = Record(
        1, "http://a.com/", hashlib.sha1(b"body").hexdigest(), b"body", None
    )
    content = format_record(record, "2024-05-01T00:00:00Z")
    assert parse_record(content) == record
    with pytest.raises(ValueError):
        parse_record(content[:-5])
