"""Token alignment against a plain walk over both token lists, on texts made up for the test."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers

from basketry.llm import queries
from basketry.llm.alignment import align_texts, byte_letters, link_support

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The quick brown fox jumps over the lazy dog.",
    "Ein Häuschen am Fluss, 日本語 🙂 und <|endoftext|>!",
    "two  spaces\n\nand lines\t",
    " starts with a space",
    "▁ is an ordinary letter here",
    "x" * 5000,
    "the fox " * 3000,
    " ",
    "",
    None,
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walked(texts, files):
    """Expected rows, by stepping through both tokenizers' tokens with their own libraries."""
    first = tokenizers.Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters, found, counts = byte_letters(), [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        if not (b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()):
            a, b = [], []
        i = j = a_end = b_end = first_a = first_b = 0
        groups, links = [], []
        while i < len(a):
            links.append((a[i], b[j]))
            next_a, next_b = a_end + len(a_bytes[i]), b_end + len(b_bytes[j])
            if next_a <= next_b:
                i, a_end = i + 1, next_a
            if next_b <= next_a:
                j, b_end = j + 1, next_b
            if next_a == next_b:
                groups.append(",".join(map(str, a[first_a:i])) + "|" + ",".join(map(str, b[first_b:j])))
                first_a, first_b = i, j
        found.append((len(a), len(b), groups, links))
        counts.update(set(links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for n_a, n_b, groups, links in found
    ]


def test_documents_match_a_plain_walk(spark, tmp_path, files):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, queries.aligned_tokenizers(spark, str(tmp_path)).collect()))
    rows = enumerate(walked(TEXTS, files))
    assert got == [(k, *row[:6], sha256(row[6].encode()).hexdigest() if row[6] else "") for k, row in rows]
    assert got[5][1:] == (0, 0, 0, 0, 0, 0, "")


@pytest.mark.parametrize("common_pairs", [1, 40, 10**6])
def test_common_and_rare_pairs_are_counted_alike(spark, files, common_pairs):
    docs = spark.createDataFrame([(text, 7, "clash") for text in TEXTS], "text string, row long, groups string")
    got = link_support(align_texts(docs, *files), common_pairs).select("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "row")
    assert sorted(map(tuple, got.collect())) == sorted((*row, 7) for row in walked(TEXTS, files))


def test_empty_table(spark, files):
    assert link_support(align_texts(spark.createDataFrame([], "doc_id long, text string"), *files)).count() == 0
