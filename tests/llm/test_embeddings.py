"""Near-duplicate vectors against all cosines, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import embeddings
from basketry.llm.embeddings import near_duplicate_vectors, probe_keys


def compared(rows, cosine=0.9):
    """(id, links, component) by comparing every pair."""
    units = []
    for _, v in rows:
        ok = v and all(x is not None and math.isfinite(x) for x in v) and any(v)
        units.append(np.array(v) / np.linalg.norm(v) if ok else None)
    def linked(i, j):
        a, b = units[i], units[j]
        return i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= cosine

    near = [[j for j in range(len(units)) if linked(i, j)] for i in range(len(units))]
    component = [row_id for row_id, _ in rows]
    for _ in rows:
        component = [min([component[i], *(component[j] for j in near[i])]) for i in range(len(rows))]
    return sorted((row_id, len(near[i]), component[i], component[i] == row_id) for i, (row_id, _) in enumerate(rows))


def made_up_vectors(seed, n=60, copies=6, spread=0.03):
    draw = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        base = draw.normal(size=64)
        for _ in range(draw.integers(1, copies + 1)):
            rows.append((len(rows) * 2 + 5, (base + draw.normal(size=64) * spread * draw.integers(0, 8)).tolist()))
    return rows


def joined(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("node", F.lit("clashes"))
    return sorted(map(tuple, near_duplicate_vectors(df).collect()))


def test_same_links_as_all_pairs_with_odd_rows(spark):
    rows = made_up_vectors(1)
    width = [0.0] * 63
    rows += [(1, None), (2, []), (3, [0.0, *width]), (4, [math.nan, *width]), (6, [None, 1.0]), (900, [2.0, *width])]
    rows += [(901, [9.0, *width]), (901, [9.0, *width]), (902, [math.inf, *width]), (903, [1.0, 0.0])]
    assert joined(spark, rows) == compared(rows)


def test_large_component_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CHUNK_VECTORS", 20)
    rows = made_up_vectors(2, n=3, copies=60, spread=0.02)
    assert joined(spark, rows) == compared(rows)


def test_pairs_at_the_threshold_share_a_key():
    draw = np.random.default_rng(3)
    a = draw.normal(size=(3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = draw.normal(size=(3000, 64))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    left, right = probe_keys(a), probe_keys(0.9 * a + math.sqrt(0.19) * b)
    shared = [len(np.intersect1d(x, y)) > 0 for x, y in zip(left, right, strict=True)]
    assert np.mean(shared) >= 0.995


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
