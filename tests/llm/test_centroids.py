"""Clusters of vectors against all distances in whole numbers, on vectors made up for the test."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from basketry.llm import queries
from basketry.llm.centroids import cluster_vectors
from basketry.llm.vantage_tree import VantageTree


def compared(rows, k=40, rounds=5):
    """Expected rows (id, cluster, distance, cluster inertia, inertia, centroid) by comparing everything."""
    kept = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda row: (row[0] is None, sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for number, held in members.items():
            centroids[number] = [sum(column) // len(held) for column in zip(*held)]
    placed = [(i, *nearest(v)) for i, v in kept]
    inertia = {}
    for _, distance, number in placed:
        inertia[number] = inertia.get(number, 0) + distance
    return [(i, number, d, inertia[number], sum(inertia.values()), centroids[number]) for i, d, number in placed]


def made_up_rows(n, seed=1):
    draw = np.random.default_rng(seed)
    middles = draw.normal(size=(7, 64))
    return [(k, (middles[k % 7] + draw.normal(size=64) * 0.4).tolist()) for k in range(n)]


def by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row))


def test_embeddings_match_all_distances_with_odd_rows(spark, tmp_path):
    odd = [[0.5] * 64, [0.5] * 64, [0.5] * 63, [math.nan] * 64, [math.inf] * 64, [None] * 64, [], None]
    rows = made_up_rows(150) + [(1000 + k, v) for k, v in enumerate(odd)] + [(3, [0.25] * 64)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = map(tuple, queries.embedding_clusters(spark, str(tmp_path)).collect())
    expected = [(*row[:5], sha256(",".join(map(str, row[5])).encode()).hexdigest()) for row in compared(rows)]
    assert by_id(got) == by_id(expected)


def test_few_equal_vectors_without_ids_and_clashing_columns(spark):
    rows = [(None, [1.0] * 64), (None, [1.0] * 64), (4, [2.0] * 64)]
    table = spark.createDataFrame([(*row, 0, 0) for row in rows], "vec_id long, embedding array<double>, cluster int, id int")
    assert by_id(map(tuple, cluster_vectors(table).collect())) == by_id(compared(rows))
    assert cluster_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [3, 1 << 26])
def test_tree_finds_the_nearest_point_and_the_smallest_number_at_a_tie(spread):
    draw = np.random.default_rng(5)
    points, vectors = draw.integers(-spread, spread, (60, 4)), draw.integers(-spread, spread, (500, 4))
    distances = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    number, distance = VantageTree(points).nearest(vectors)
    assert number.tolist() == distances.argmin(axis=1).tolist()
    assert distance.tolist() == distances.min(axis=1).tolist()
