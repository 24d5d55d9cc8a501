"""Shards of texts made up for the test: equal bytes, no gaps, rows kept."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from basketry.llm import sharding
from basketry.llm.sharding import assign_shards


def test_equal_bytes_and_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RUN_ROWS", 400)
    docs = spark.range(6000).selectExpr(
        "id doc_id", "repeat('é', int(id * 7919 % 97)) text", "if(id % 3 = 0, 'hot', concat('s', id % 11)) source",
        "if(id % 5 = 0, null, id % 97) n", "'x' size",
    )
    for shards in (16, 5):
        rows = assign_shards(docs, ["n", "source"], shards).collect()
        assert sorted(r.doc_id for r in rows) == list(range(6000))
        held = {}
        for r in rows:
            held.setdefault(r.shard, []).append(r)
            assert r["size"] == 2 * (r.doc_id * 7919 % 97) + 1
        assert set(held) == set(range(shards))
        sizes = [sum(r["size"] for r in h) for h in held.values()]
        assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / shards
        assert all(sorted(r.slot for r in h) == list(range(len(h))) for h in held.values())


def test_shards_follow_the_widest_dimension(spark):
    docs = spark.range(1000).selectExpr("id doc_id", "'abc' text", "id n", "'one' source")
    rows = assign_shards(docs, ["source", "n"], 2).groupBy("shard").agg(F.min("doc_id"), F.max("doc_id")).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 0, 499), (1, 500, 999)]


def test_odd_rows_and_empty_table(spark):
    rows = [(1, None, None), (2, "", float("nan")), (3, "é", float("inf")), (3, "é", 1.0), (4, "x" * 100_000, 2.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n double")
    got = assign_shards(docs, ["n"], 4).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == [
        (1, 1, 0), (2, 1, 0), (3, 3, zlib.crc32("é".encode())), (3, 3, zlib.crc32("é".encode())),
        (4, 100_001, zlib.crc32(b"x" * 100_000)),
    ]
    assert all(0 <= r.shard < 4 for r in got)
    assert assign_shards(docs.limit(0), ["n"], 4).count() == 0
