"""Token ids against the tokenizer's own library, and round trips, on texts made up for the test."""

from __future__ import annotations

import os
import struct
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm import byte_bpe, queries
from basketry.llm.byte_bpe import SPLIT, ByteBpe, decode_tokens, encode_texts, read_ranks
from basketry.llm.perfect_hash import PerfectHash

TEXTS = [
    "Plain words, they'll do.",
    "Plain words, they'll do.",
    "Grüße aus 東京 🙂🙂\x00\x1c\x85",
    "<|endoftext|> is text",
    "  \n\n  12345 \t",
    "unsplit" * 4000,
    "",
    None,
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def bpe(ranks):
    return ByteBpe(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_documents_match_the_library(spark, tmp_path, library):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for k, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((k, len(ids), sha256(packed).hexdigest(), sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, queries.encoded_documents(spark, str(tmp_path)).collect())) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])), max_size=5))
def test_any_texts_match_the_library(bpe, library, texts):
    ids, offsets = bpe.encode(texts)
    assert [ids[i:j].tolist() for i, j in zip(offsets, offsets[1:])] == [library.encode_ordinary(t) for t in texts]
    assert bpe.decode(ids)[0].tobytes() == "".join(texts).encode()


def test_forgotten_words_are_merged_again(bpe, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 2)
    text = "qzx vbn wqq zzk qzx vbn wqq zzk"
    assert bpe.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_other_columns_stay_and_clashing_ones_are_replaced(spark, bpe):
    docs = spark.createDataFrame([("a b", 1, 2), (None, None, 3)], "text string, tokens int, decoded int")
    got = decode_tokens(encode_texts(docs, bpe), bpe)
    assert sorted(got.columns) == ["decoded", "tokens"]
    assert [bytes(row.decoded) for row in got.collect()] == [b"a b", b""]
    assert decode_tokens(encode_texts(docs.limit(0), bpe), bpe).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 1000])
def test_every_key_has_its_own_slot(n):
    hashes = np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64)
    assert sorted(PerfectHash(hashes).slots(hashes).tolist()) == list(range(n))
