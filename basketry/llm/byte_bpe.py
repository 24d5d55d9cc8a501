"""Byte-level BPE: texts to token ids and back, with the vocabulary of a public tokenizer.

A text is split into pre-tokens by a pattern. Those that are entries of the vocabulary as a
whole are found for many texts at once: a minimal perfect hash gives the only entry that a
pre-token can be, and their bytes are compared. The others are merged one by one: a heap
gives the pair of lowest rank, and linked offsets its neighbours.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from basketry.llm.batches import pieces
from basketry.llm.perfect_hash import PerfectHash
from basketry.llm.shingles import mix

#: How the public byte-level vocabularies split a text, contractions first.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Merged pre-tokens that a task remembers, and the longest of them in characters.
REMEMBERED = 1 << 18
LONGEST_REMEMBERED = 64
PIECE_BYTES = 1 << 20
ROWS_AT_ONCE = 512
_STEP = np.uint64(0xD1342543DE82EF95)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a line for each entry: its bytes in base64, and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, lines)}


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token: pairs of neighbouring parts are joined, lowest rank first, then leftmost.

    ``after`` holds the end of the part that starts at an offset, or 0 once it has been
    joined to the part before. A pair on the heap is stale if its parts have changed.
    """
    n = len(word)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank_of = ranks.get
    heap = [(rank, at, at + 2) for at in range(n - 1) if (rank := rank_of(word[at : at + 2])) is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = after[start]
        if not middle or middle >= end or after[middle] != end:
            continue
        after[start], after[middle] = end, 0
        if end < n:
            before[end] = start
            if (rank := rank_of(word[start : after[end]])) is not None:
                heappush(heap, (rank, start, after[end]))
        if start and (rank := rank_of(word[before[start] : end])) is not None:
            heappush(heap, (rank, before[start], end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : after[at]]])
        at = after[at]
    return ids


class ByteBpe:
    """Encoder and decoder for a vocabulary with an entry for every byte."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.split = split
        entries = list(ranks)
        lengths = np.array([len(e) for e in entries])
        data = np.frombuffer(b"".join(entries), dtype=np.uint8)
        self.powers = np.multiply.accumulate(np.full(lengths.max(), _STEP, dtype=np.uint64))
        hashes = self._hashes(data, np.cumsum(lengths) - lengths, lengths)
        self.hash = PerfectHash(hashes)
        slots = self.hash.slots(hashes)
        self.ids, self.lengths, self.starts = (np.zeros(len(entries), dtype=np.int64) for _ in range(3))
        self.ids[slots], self.lengths[slots] = list(ranks.values()), lengths
        self.starts[slots] = np.cumsum(lengths) - lengths
        self.data = data
        self.slot_of_id = np.full(self.ids.max() + 1, -1)
        self.slot_of_id[self.ids] = np.arange(len(entries))
        self._reset()

    def _reset(self) -> None:
        self.pattern, self.ranks, self.merged = None, None, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"pattern": None, "ranks": None, "merged": {}}

    def _hashes(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A hash of each run of bytes; for runs longer than any entry it may be any number."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        place = np.minimum(np.arange(len(data)) - np.repeat(starts, lengths), len(self.powers) - 1)
        return mix(np.add.reduceat((data + np.uint64(1)) * self.powers[place], starts))

    def _entries(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The id of each run of bytes that is an entry as a whole, else -1."""
        slots = self.hash.slots(self._hashes(data, starts, lengths))
        like = np.flatnonzero(self.lengths[slots] == lengths)
        ids = np.full(len(starts), -1)
        if len(like):
            n, first = lengths[like], np.cumsum(lengths[like]) - lengths[like]
            place = np.arange(n.sum()) - np.repeat(first, n)
            equal = data[np.repeat(starts[like], n) + place] == self.data[np.repeat(self.starts[slots[like]], n) + place]
            same = like[np.logical_and.reduceat(equal, first)]
            ids[same] = self.ids[slots[same]]
        return ids

    def _merge(self, word: str) -> list[int]:
        ids = self.merged.get(word)
        if ids is None:
            ids = merge_bytes(word.encode(), self.ranks)
            if len(word) <= LONGEST_REMEMBERED:
                if len(self.merged) >= REMEMBERED:
                    self.merged.clear()
                self.merged[word] = ids
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin and the last one's end."""
        if self.pattern is None:
            self.pattern = regex.compile(self.split)
            whole = self.data.tobytes()
            self.ranks = {whole[s : s + n]: i for s, n, i in zip(*(a.tolist() for a in (self.starts, self.lengths, self.ids)), strict=True)}
        split = [self.pattern.findall(text) for text in texts]
        words = list(chain.from_iterable(split))
        data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        if len(words) and ends[-1] < len(data):
            ends = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))[ends]
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64)[: len(words)]
        found = self._entries(data, starts, ends - starts)

        others = np.flatnonzero(found < 0)
        parts = [self._merge(words[at]) for at in others.tolist()]
        n_parts = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        counts = np.ones(len(words), dtype=np.int64)
        counts[others] = n_parts
        offsets = np.concatenate(([0], np.cumsum(counts)))
        ids = np.repeat(found, counts)
        ids[ids < 0] = np.fromiter(chain.from_iterable(parts), dtype=np.int64, count=int(n_parts.sum()))
        return ids.astype(np.int32), offsets[np.concatenate(([0], np.cumsum([len(w) for w in split]))).astype(np.int64)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in one array, and where each id's begin and the last one's end."""
        slots = self.slot_of_id[ids]
        if (slots < 0).any():
            raise ValueError(f"no vocabulary entry has the id {ids[slots < 0][0]}")
        lengths = self.lengths[slots]
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        return self.data[np.arange(offsets[-1]) + np.repeat(self.starts[slots] - offsets[:-1], lengths)], offsets


def _encode(batches: Iterator[pa.RecordBatch], bpe: Broadcast, text_index: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, text_index, PIECE_BYTES):
        ids, offsets = bpe.value.encode([text or "" for text in piece.column(text_index).to_pylist()])
        tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
        others = [k for k in range(piece.num_columns) if k != text_index]
        names = [piece.schema.names[k] for k in others]
        yield pa.RecordBatch.from_arrays([*(piece.column(k) for k in others), tokens], [*names, "tokens"])


def encode_texts(docs: DataFrame, bpe: ByteBpe, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, and ``tokens``, the ids of the whole text.

    Special tokens are ordinary text here. A text that is null or empty has no tokens. A
    ``tokens`` column is replaced. Repeated rows are kept; an empty table gives an empty result.
    """
    docs = docs.drop("tokens") if text_column != "tokens" else docs
    fields = [f for f in docs.schema.fields if f.name != text_column]
    schema = StructType([*fields, StructField("tokens", ArrayType(IntegerType()))])
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    return docs.mapInArrow(partial(_encode, bpe=shared, text_index=docs.columns.index(text_column)), schema)


def decode_tokens(table: DataFrame, bpe: ByteBpe, tokens_column: str = "tokens") -> DataFrame:
    """All columns of ``table``, and ``decoded``, the bytes that the ids stand for.

    They are the text in UTF-8 if the ids are those of a whole text. Without ids, or with
    null, there are no bytes. An id that the vocabulary lacks stops the job. A ``decoded``
    column is replaced. Repeated rows are kept; an empty table gives an empty result.
    """
    shared = table.sparkSession.sparkContext.broadcast(bpe)

    def decode_rows(tokens: pa.Array) -> pa.Array:
        data, offsets = shared.value.decode(tokens.flatten().to_numpy())
        return _cut(data, offsets[_ends(tokens)])

    @F.arrow_udf(BinaryType())
    def decode(tokens: pa.Array) -> pa.Array:
        steps = range(0, max(1, len(tokens)), ROWS_AT_ONCE)
        return pa.concat_arrays([decode_rows(tokens.slice(first, ROWS_AT_ONCE)) for first in steps])

    return table.withColumn("decoded", decode(tokens_column))


def _ends(lists: pa.Array) -> np.ndarray:
    """Where the items of each list begin in all of them, and where the last ones end."""
    return np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))).astype(np.int64)


def _cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    bounds = pa.array(offsets.astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds.buffers()[1], pa.py_buffer(data)])


@F.arrow_udf(BinaryType())
def _little_endian(tokens: pa.Array) -> pa.Array:
    return _cut(tokens.flatten().to_numpy().astype("<u4"), _ends(tokens) * 4)


def token_bytes(tokens: str | Column) -> Column:
    """Token ids as little-endian unsigned 32-bit integers, the form in which training data is often stored."""
    return _little_endian(tokens)
