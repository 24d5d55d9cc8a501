"""The jobs over a folder of corpus tables, and the pipeline of stages, on tables made up for the test."""

from __future__ import annotations

import random
import zlib

import corpus_pipeline
from basketry.llm import queries
from tests.llm import test_decontamination, test_embeddings, test_jaccard
from tests.llm.test_quality import made_up_text


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_near_duplicate_jobs_match_all_pairs(spark, tmp_path):
    texts = [*test_jaccard.made_up_texts(5, bases=6), (1, None), (2, ""), (3, "two words"), (4, "Two\twords")]
    vectors = [*test_embeddings.made_up_vectors(5, n=30), (1, None), (2, [0.0] * 64)]
    _write(spark, tmp_path, "documents", texts, "doc_id long, text string")
    _write(spark, tmp_path, "embeddings", vectors, "vec_id long, embedding array<double>")
    found = queries.near_duplicate_texts(spark, str(tmp_path)).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == test_jaccard.compared(texts)
    found = queries.near_duplicate_embeddings(spark, str(tmp_path)).select("vec_id", "n_links", "component_id", "kept")
    assert sorted(map(tuple, found.collect())) == test_embeddings.compared(vectors)


def test_shards_hold_equal_bytes(spark, tmp_path):
    pick = random.Random(2)
    docs = [(k, "é" * pick.randint(0, 60), pick.choice("aab"), pick.choice(("en", None)), k % 50) for k in range(4000)]
    _write(spark, tmp_path, "documents", docs, "doc_id long, text string, source string, lang string, n_chars long")
    held = {k: [] for k in range(16)}
    for row in queries.document_shards(spark, str(tmp_path)).collect():
        text = docs[row.doc_id][1].encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        held[row.shard].append(row)
    assert sorted(r.doc_id for rows in held.values() for r in rows) == list(range(4000))
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in held.values())
    sizes = [sum(r["size"] for r in rows) for rows in held.values()]
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 16


def test_page_texts_count_code_points(spark, tmp_path):
    pages = [(1, "u", "<nav><a href=a>Menu</a></nav><article><p>Ünï 😀</p>\n<p>b &amp; c</p></article>"), (2, None, None)]
    _write(spark, tmp_path, "pages", pages, "page_id long, url string, html string")
    found = sorted(map(tuple, queries.page_texts(spark, str(tmp_path)).collect()))
    assert found == [(1, "u", "Ünï 😀 b & c", 11), (2, None, "", 0)]


def test_every_stage_takes_effect_and_keeps_the_rest(spark, tmp_path):
    pick = random.Random(9)
    good = [k % 4 > 0 for k in range(600)]
    docs = {k: made_up_text(pick, is_good) for k, is_good in enumerate(good)}
    labels = [(k, int(is_good)) for k, is_good in enumerate(good)]
    item = made_up_text(pick, True).split()[:15]
    for k in range(20):
        docs[1000 + k] = docs[4 * k + 1] + (" more" if k % 2 else "")
        docs[2000 + k] = f"{made_up_text(pick, True)} {' '.join(item)} {made_up_text(pick, True)}"
    rows = [(k, text, f"s{k % 7}") for k, text in docs.items()]
    _write(spark, tmp_path, "documents", rows, "doc_id long, text string, source string")
    _write(spark, tmp_path, "labels", labels, "doc_id long, quality int")
    _write(spark, tmp_path, "benchmark", [(1, " ".join(item))], "item_id long, text string")

    packed = corpus_pipeline.run(spark, str(tmp_path))
    folder = packed.inputFiles()[0].rsplit("/", 2)[0]
    names = [f"{at}-{name.replace(' ', '-')}" for at, (name, _) in enumerate(corpus_pipeline.STAGES, 1)]
    kept = [{r.doc_id for r in spark.read.parquet(f"{folder}/{name}").select("doc_id").collect()} for name in names]

    judged = {k for k, is_good in enumerate(good) if is_good} | {k for k in docs if k >= 1000}
    assert len(kept[0] ^ judged) <= 6
    groups = test_jaccard.compared([(k, docs[k]) for k in kept[0]])
    assert kept[1] == {row_id for row_id, _, least in groups if row_id == least} and len(kept[0] - kept[1]) >= 15
    items = [(1, " ".join(item))]
    leaks = {k for k in kept[1] if k >= 2000 or test_decontamination.searched(docs[k], items)[1]}
    assert kept[2] == kept[1] - leaks and kept[3] == kept[2]
    sizes = dict(map(tuple, packed.groupBy("doc_id").sum("length").collect()))
    assert sizes == {k: len(docs[k].encode()) for k in kept[2]}
