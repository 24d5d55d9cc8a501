"""Packed sequences: every byte placed once, no overlap, no conflict, and the best fit taken."""

from __future__ import annotations

import random
from collections import defaultdict

from basketry.llm.packing import LEAST_BITS, best_fit, pack_texts
from basketry.llm.queries import packed_sequences


def test_every_byte_once_and_no_conflicts(spark):
    pick = random.Random(5)
    docs = [(k, "ü" * pick.choice((0, 3, 40, 90, 260)) + str(k % 50), f"s{min(k % 30, 9)}") for k in range(600)]
    docs += [(700, None, None), (701, "", "s1"), (702, "same", None), (703, "same", "s2"), (703, "same", "s2")]
    texts = defaultdict(list)
    for doc_id, text, source in docs:
        texts[doc_id].append((text or "", source))
    rows = pack_texts(spark.createDataFrame(docs, "doc_id long, text string, source string"), capacity=200).collect()
    bins, covered = defaultdict(list), defaultdict(list)
    for r in rows:
        covered[r.doc_id].append((r.begin, r.begin + r.length))
        if r.length:
            bins[r.bin_id].append(r)
    for doc_id, copies in texts.items():
        size = len(copies[0][0].encode())
        expected = [(b, min(size, b + 200)) for b in range(0, max(size, 1), 200)] * len(copies)
        assert sorted(covered[doc_id]) == sorted(expected)
    for held in bins.values():
        spans = sorted((r.position, r.position + r.length) for r in held)
        assert spans[-1][1] <= 200 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:], strict=False))
        assert len({texts[r.doc_id][0][1] for r in held}) == len(held)
        assert len({texts[r.doc_id][0][0] for r in held}) == len(held)


def test_tightest_compatible_bin():
    pick = random.Random(6)
    rows = [(pick.randint(1, 99), pick.randrange(5), pick.randrange(9)) for _ in range(800)]
    rows.sort(reverse=True)
    got = best_fit(*map(list, zip(*rows, strict=True)), capacity=100)
    bins = []  # [room, sources, clusters]
    for (length, source, cluster), (bin_id, start) in zip(rows, got, strict=True):
        fits = [
            b[0] for b in bins
            if b[0] >= length and source % LEAST_BITS not in b[1] and cluster % LEAST_BITS not in b[2]
        ]
        if fits:
            assert bins[bin_id][0] == min(fits)
        else:
            assert bin_id == len(bins)
            bins.append([100, set(), set()])
        assert start == 100 - bins[bin_id][0]
        bins[bin_id][0] -= length
        bins[bin_id][1].add(source)
        bins[bin_id][2].add(cluster)


def test_hot_source_and_empty_table(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('x', int(id % 90) + 1) text", "'one' source")
    assert pack_texts(docs, capacity=100).select("bin_id").distinct().count() == 3000
    assert pack_texts(docs.limit(0)).count() == 0


def test_near_copies_of_several_sources_lie_in_different_sequences(spark, tmp_path):
    # Texts made up for the test: ten families of four copies with one changed word each.
    rows = [
        (10 * family + copy, " ".join(f"w{family}x{k}" for k in range(60)) + f" end{copy}", f"s{copy}")
        for family in range(10)
        for copy in range(4)
    ]
    rows += [(200, " \n", "s7"), (201, " \n", "s8"), (202, None, None), (203, "a b", "s5"), (203, "c d", "s6"), (None, "e f", "s9")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = packed_sequences(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.length) for r in placed) == sorted((k or 0, len(text or "")) for k, text, _ in rows)
    held = defaultdict(list)
    for r in placed:
        if r.doc_id is not None and r.doc_id < 200:
            held[r.bin_id].append(r.doc_id // 10)
    assert all(len(set(families)) == len(families) for families in held.values())
    bin_of = {r.doc_id: r.bin_id for r in placed}
    assert bin_of[200] != bin_of[201]


def test_many_short_texts_of_different_sources_fill_their_bins(spark):
    rows = [(k, f"{k:040d}", f"source {k}") for k in range(6000)]
    placed = pack_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert placed.select("bin_id").distinct().count() <= 32
    assert placed.count() == placed.select("bin_id", "position").distinct().count() == 6000
