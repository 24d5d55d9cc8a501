"""The byte network on texts made up for the test: held-out accuracy and odd rows."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import queries
from basketry.llm.quality import FILTERS, HALF, WIDTH, ByteNetwork, fit_quality, score_quality


def made_up_text(pick, good):
    words = ["".join(pick.choices("aeioustrn", k=pick.randint(2, 9))) for _ in range(pick.randint(20, 400))]
    return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)


@pytest.fixture(scope="module")
def network(spark):
    pick = random.Random(3)
    rows = [(made_up_text(pick, k % 4 > 0), int(k % 4 > 0)) for k in range(400)]
    return fit_quality(spark.createDataFrame(rows, "text string, label int"), steps=150)


def test_held_out_accuracy(spark, network):
    pick = random.Random(4)
    rows = [(made_up_text(pick, k % 2 > 0), k % 2) for k in range(200)]
    scored = score_quality(spark.createDataFrame(rows, "text string, label int"), network)
    assert scored.where((F.col("score") >= 0.5).cast("int") == F.col("label")).count() >= 196


def test_whole_text_counts(network):
    text = (b"some plain words " * 400)[:6000]
    changed = [text[:k] + b"\xff\xfe\xfd\xfc" + text[k + 4 :] for k in (0, 3000, 5996)]
    strongest = ByteNetwork(**{**network.__dict__, "filters": network.filters.copy()})
    strongest.filters[:, 252:, :] = 50
    for other in changed:
        assert strongest.halves(other).max() > strongest.halves(text).max() + 100
    assert len(strongest.halves(text)) == -(-(len(text) + 1) // HALF)


def test_odd_rows(spark, network):
    rows = [(1, None, 9.0), (2, "", 9.0), (3, "x", 9.0), (3, "x", 9.0), (4, "é" * 700_000, 9.0)]
    scored = score_quality(spark.createDataFrame(rows, "id long, text string, score double"), network).collect()
    found = {r.id: r.score for r in scored}
    assert len(scored) == 5 and found[1] == found[2] and all(0 <= s <= 1 for s in found.values())
    empty = spark.createDataFrame([], "text string, label int")
    assert score_quality(empty, network).count() == 0
    assert np.isfinite(fit_quality(empty).score(b"any text"))


def plain_score(net, text):
    """The score by loops over chunks, positions and filters."""
    data = list(text) + [0] * WIDTH
    response = [[sum(net.filters[at][data[p + at]][f] for at in range(WIDTH)) for f in range(FILTERS)] for p in range(len(text) + 1)]
    outputs, begin = [], 0
    while True:
        chunk = response[begin : begin + 2 * HALF]
        size = min(2 * HALF, len(text) - begin)
        inputs = [max(row[f] for row in chunk) for f in range(FILTERS)] + [math.log1p(size) / 3]
        outputs.append(np.maximum(np.array(inputs) @ net.hidden + net.hidden_bias, 0))
        begin += HALF
        if begin + HALF > len(text):
            return 1 / (1 + math.exp(-(np.mean(outputs, axis=0) @ net.output + net.output_bias[0])))


TEXTS = [b"", b"a", b"x" * (HALF - 1), b"x" * HALF, b"some words " * 90, bytes(range(256)) * 3]


@pytest.mark.parametrize("text", TEXTS, ids=len)
def test_score_is_that_of_a_plain_loop(network, text):
    assert network.score(text) == pytest.approx(plain_score(network, text), abs=1e-4)


def test_training_sees_the_chunks_that_are_scored(network):
    _, pooled, _, _, text_of = network.strongest(TEXTS)
    for number, text in enumerate(TEXTS):
        halves = network.halves(text)
        assert np.allclose(pooled[text_of == number], np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves)


def test_documents_learn_only_from_labels_that_are_not_held_out(spark, tmp_path, monkeypatch):
    pick = random.Random(6)
    docs = [(k, made_up_text(pick, k % 3 > 0)) for k in range(90)]
    labels = [(k, int(k % 3 > 0)) for k in range(80)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    learned = []

    def fit(labelled):
        learned.extend(row.text for row in labelled.collect())
        return fit_quality(labelled, steps=60)

    monkeypatch.setattr(queries, "fit_quality", fit)
    rows = {row.doc_id: row for row in queries.document_quality(spark, str(tmp_path)).collect()}
    held_out = {k for k, _ in docs if zlib.crc32(str(k).encode()) % 5 == 0}
    assert {k for k, row in rows.items() if row.held_out} == held_out and len(rows) == len(docs)
    assert sorted(learned) == sorted(text for k, text in docs[:80] if k not in held_out)
    assert all(row.predicted == (row.score >= 0.3) for row in rows.values())
