"""The n-gram join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketry.llm import jaccard
from basketry.llm.jaccard import ngram_jaccard_join
from corpus_pipeline import keep_one_of_each_group


def runs_of(text, width=5):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1)))


def compared(rows, percent=75):
    """component_id by comparing every pair."""
    sets = [runs_of(text) for _, text in rows]
    root = list(range(len(rows)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for k, (row_id, _) in enumerate(rows):
        least[top(k)] = min(least.get(top(k), row_id), row_id)
    return sorted((row_id, len(sets[k]), least[top(k)]) for k, (row_id, _) in enumerate(rows))


def made_up_texts(seed, bases=12, copies=12):
    """Families of copies with more and more words replaced, so some pairs lie at the threshold."""
    pick = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(4000)]
    passage = pick.choices(vocabulary, k=60)
    rows = []
    for _ in range(bases):
        words = pick.choices(vocabulary, k=pick.choice((6, 40, 150, 400)))
        if pick.random() < 0.5:
            words += passage
        for copy in range(copies):
            edited = list(words)
            for _ in range(copy * len(words) // 150):
                edited[pick.randrange(len(edited))] = pick.choice(vocabulary)
            rows.append((len(rows) * 3 + 7, " ".join(edited)))
    pick.shuffle(rows)
    return rows


def joined(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, ngram_jaccard_join(df).collect()))


def test_same_components_as_all_pairs(spark):
    rows = made_up_texts(1)
    assert joined(spark, rows) == compared(rows)


def test_large_blocks_are_cut_and_stay_whole(spark, monkeypatch):
    rows = made_up_texts(2, bases=3, copies=40)
    monkeypatch.setattr(jaccard, "CHUNK_HASHES", 1500)
    assert joined(spark, rows) == compared(rows)


def test_odd_rows(spark):
    long_text = " ".join(f"v{k % 9001}" for k in range(60_000))
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"),
        (7, long_text), (8, long_text + " end"), (9, "É a"), (10, "é a"), (11, "x" * 3_000_000),
    ]
    got = {r[0]: (r[1], r[2]) for r in joined(spark, rows)}
    assert got == {r[0]: (r[1], r[2]) for r in compared(rows)}
    assert got[1] == (0, 1) and got[5] == (1, 4) and got[8][1] == 7 and got[10][1] == 10


def test_null_and_repeated_ids(spark):
    # Texts made up for the test: two families of near copies.
    a, b = (" ".join(f"{name}{k}" for k in range(60)) for name in "ab")
    rows = [(None, a), (None, a + " end"), (5, b), (5, a + " more"), (7, b + " end"), (7, b + " end"), (9, "c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r[0], r[1], r[2]) for r in ngram_jaccard_join(docs).collect()}
    assert got == {(None, 56, 5), (None, 57, 5), (5, 56, 5), (5, 57, 5), (7, 57, 5), (9, 1, 9)}
    kept = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(5, a + " more"), (5, b), (9, "c d")]
    copies = docs.where("doc_id = 7")
    assert keep_one_of_each_group(spark, copies, "").count() == 1


def test_repeated_rows_extra_columns_and_empty_table(spark):
    df = spark.createDataFrame([(2, "a b"), (2, "a b"), (1, "A b")], "doc_id long, text string")
    named = df.withColumns({"id": F.lit("x"), "set_id": F.lit(1), "keys": F.lit(None), "component_id": F.lit(5)})
    assert sorted(map(tuple, ngram_jaccard_join(named).collect())) == [(1, 1, 1), (2, 1, 1), (2, 1, 1)]
    assert ngram_jaccard_join(df.limit(0)).count() == 0
