"""Archives are written and read back, with pages made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import UTC, datetime

from pyspark.sql import functions as F

from basketry.llm import queries
from basketry.llm.warc import parse_records, read_warc, write_warc

PAGES = [
    (1, "http://a/1", "<p>same</p>"), (7, "http://a/7\r\nX: y", "<p>same</p>"), (-3, None, "<p>same</p>"),
    (4, "http://a/4", None), (5, "http://a/5", ""), (6, "http://é/6", "line\r\n\r\nline\r\n\r\nWARC/1.1\r\n\r\n"),
    (8, "http://a/8", "ü" * 400_000), (9, "http://a/9", "ü" * 400_000),
]


def table(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clashes"))


def test_round_trip_with_revisits(spark, tmp_path):
    write_warc(table(spark), f"{tmp_path}/out", date=datetime(2026, 1, 2, tzinfo=UTC))
    rows = {r.page_id: r for r in read_warc(spark, f"{tmp_path}/out").collect()}
    assert len(rows) == len(PAGES)
    keeper = {1: 7, -3: 7, 4: 5, 8: 9}
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), rows[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.refers_to == keeper.get(page_id)
        assert row.record_type == ("revisit" if page_id in keeper else "response")
        assert row.payload == (None if page_id in keeper else payload)
    assert rows[7].url == "http://a/7%0D%0AX: y" and rows[-3].url is None and rows[6].url == "http://é/6"


def test_files_are_plain_warc(spark, tmp_path):
    write_warc(table(spark), f"{tmp_path}/out", date=datetime(2026, 1, 2, tzinfo=UTC))
    types = []
    for path in (tmp_path / "out").glob("*.gz"):
        with gzip.open(path) as stream:
            for headers, block in parse_records(stream):
                assert headers["warc-date"] == "2026-01-02T00:00:00Z" and block.startswith(b"HTTP/1.1 200 OK\r\n")
                types.append(headers["warc-type"])
    assert sorted(types) == ["response"] * 4 + ["revisit"] * 4


def test_small_payloads_stay_and_empty_table(spark, tmp_path):
    write_warc(table(spark), f"{tmp_path}/out", least_bytes=100)
    rows = read_warc(spark, f"{tmp_path}/out").where("record_type = 'revisit'").collect()
    assert [(r.page_id, r.refers_to) for r in rows] == [(8, 9)]
    write_warc(table(spark).limit(0), f"{tmp_path}/none")
    assert read_warc(spark, f"{tmp_path}/none").count() == 0


def test_pages_without_an_id(spark, tmp_path):
    rows = [(None, "http://a/1", "shared"), (3, "http://a/3", "shared"), (None, "http://a/5", "own"), (None, "http://a/6", "own")]
    write_warc(table(spark, rows), f"{tmp_path}/out")
    got = [(r.page_id, r.url, r.record_type, r.refers_to) for r in read_warc(spark, f"{tmp_path}/out").collect()]
    assert sorted(got, key=lambda row: row[1]) == [
        (None, "http://a/1", "revisit", 3), (3, "http://a/3", "response", None),
        (None, "http://a/5", "response", None), (None, "http://a/6", "response", None),
    ]


def test_archives_of_other_tools(spark, tmp_path):
    """Records as crawlers write them, each compressed by itself; names and texts are made up."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>caf\xe9</p>\r\n"
    records = [
        ("warcinfo", "", b"software: a crawler\r\n"), ("request", "", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        ("response", "WARC-Target-URI: http://a/\r\n", body), ("metadata", "", b""),
        ("response", "WARC-Target-URI: http://b/\r\n", body),
    ]
    with open(tmp_path / "crawl.warc.gz", "wb") as file:
        for number, (kind, more, block) in enumerate(records):
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\n{more}Content-Length: {len(block)}\r\n\r\n"
            file.write(gzip.compress(head.encode() + block + b"\r\n\r\n"))
    payload = b"<p>caf\xe9</p>\r\n"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [(r.page_id, r.url, r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in rows] == [
        (None, url, len(payload), digest, payload) for url in ("http://a/", "http://b/")
    ]


def test_archived_pages_match_their_payloads(spark, tmp_path):
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        keeper = max(i for i, _, other in PAGES if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_kept = keeper == page_id
        expected.append((page_id, len(payload), digest, "response" if is_kept else "revisit", None if is_kept else keeper))
    assert sorted(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect())) == sorted(expected)
