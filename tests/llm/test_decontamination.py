"""Benchmark passages against a search of every window, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from basketry.llm import decontamination, queries
from basketry.llm.decontamination import Passages, find_benchmark_passages


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m[0], m.start(), m.end()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]


def searched(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        wanted = [w for w, _, _ in words_of(item_text)]
        size = min(window, len(wanted))
        for k in range(len(wanted) - size + 1) if wanted else ():
            for at in range(len(words) - size + 1):
                if [w for w, _, _ in words[at : at + size]] == wanted[k : k + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), hit, sorted(found)


def made_up_tables(seed):
    pick = random.Random(seed)
    vocabulary = ["Äpfel", "data", "Set", "9", "x1", "ñu", "the", "of"]
    items = [(k, " ".join(pick.choices(vocabulary, k=pick.choice((3, 10, 14))))) for k in range(12)]
    items += [(50, None), (51, " - "), (52, items[0][1]), (None, "the of")]
    docs = []
    for k in range(60):
        parts = [pick.choice(vocabulary) + pick.choice((" ", "\n", ", ", "--")) for _ in range(pick.randint(0, 40))]
        if k % 3 == 0:
            parts.insert(pick.randint(0, len(parts)), pick.choice(items[:12])[1].upper().replace("Ä", "Ä") + "! ")
        docs.append((k, "".join(parts)))
    return docs + [(90, None), (91, ""), (91, "")], items


def check(spark, docs, items):
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clashes"))
    rows = find_benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d for d, _ in docs)
    texts = dict(docs)
    for row in rows:
        n, hit, found = searched(texts[row.doc_id], [i for i in items if i[0] is not None])
        assert row.n_words == n and row["items"] == found
        assert {k for h in row.hits for k in range(h.first, h.last + 1)} == hit
        places = words_of(texts[row.doc_id])
        for h in row.hits:
            assert (h.begin, h.end) == (places[h.first][1], places[h.last][2])


def test_same_as_searching_every_window(spark):
    check(spark, *made_up_tables(1))


@pytest.mark.parametrize("texts_at_once", [1, 1 << 20])
def test_several_automata(spark, monkeypatch, texts_at_once):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 300)
    monkeypatch.setattr(decontamination, "TEXTS_AT_ONCE", texts_at_once)
    check(spark, *made_up_tables(2))


@pytest.mark.parametrize("window", [1, 2, 3, 7])
def test_other_windows(window):
    docs, items = made_up_tables(4)
    items = [(str(k), text) for k, text in items if k is not None and text]
    passages = Passages(items, window)
    for _, text in docs:
        n_words, runs, found = passages.scan((text or "").encode())
        hit = {k for first, last in runs for k in range(first, last + 1)}
        assert (n_words, hit, sorted(found)) == searched(text, items, window)


def test_an_automaton_is_not_much_larger_than_its_items():
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 10))) for _ in range(60_000)]
    items = [(str(k), " ".join(words[k : k + 100])) for k in range(0, len(words), 100)]
    size = sum(len(text) for _, text in items)
    assert Passages(items, 10).automaton.get_stats()["total_size"] < 60 * size


def test_documents_with_a_digest_of_their_items(spark, tmp_path):
    docs, items = made_up_tables(6)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = []
    for doc_id, text in docs:
        n_words, hit, found = searched(text, [i for i in items if i[0] is not None])
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        expected.append((doc_id, n_words, len(hit), len(found), digest, bool(hit)))
    assert sorted(map(tuple, queries.benchmark_leaks(spark, str(tmp_path)).collect())) == sorted(expected)


def test_empty_tables(spark):
    docs, items = made_up_tables(3)
    check(spark, docs, [(1, None)])
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert find_benchmark_passages(docs, items.limit(0)).where("size(items) > 0").count() == 0
