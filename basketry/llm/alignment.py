"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into intervals. All intervals are sorted by their starts,
and a running maximum of their ends shows where both tokenizers cut: a start that reaches it
begins a new group. Within groups, tokens whose intervals overlap are linked. How often two
ids are linked in a corpus tells which token of one vocabulary stands for one of the other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from basketry.llm.batches import pieces
from basketry.llm.byte_bpe import SPLIT
from basketry.llm.links import saved

PIECE_BYTES = 1 << 20
#: The most id pairs whose counts are sent to every task.
COMMON_PAIRS = 500_000
ID_BITS = 32


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in prints]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each id, one after the other."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(entries: dict[int, bytes]) -> Vocabulary:
        ordered = [entries.get(k, b"") for k in range(max(entries) + 1)]
        lengths = np.array([len(e) for e in ordered])
        return Vocabulary(np.frombuffer(b"".join(ordered), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids in a row."""
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.data[np.arange(lengths.sum()) + np.repeat(shift, lengths)]


class ByteLevelTokenizer:
    """Encodes a space and the text by a byte-level BPE kept as JSON; special tokens are ordinary text."""

    def __init__(self, source: bytes):
        model = json.loads(source)["model"]
        letters = byte_letters()
        special = {token["content"] for token in json.loads(source)["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        merged = [ranks[bytes(map(letters.__getitem__, "".join(m.split(" ") if isinstance(m, str) else m)))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids must follow the order of the merges")
        self.encoder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.vocabulary = Vocabulary.of({i: t for t, i in ranks.items()})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoder.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """Encodes a text by a SentencePiece model, which puts a space before it."""

    def __init__(self, source: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=source)
        ids = range(self.encoder.get_piece_size())
        self.vocabulary = Vocabulary.of({i: self._bytes(i) for i in ids})

    def _bytes(self, i: int) -> bytes:
        piece = self.encoder.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.encoder.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.encoder.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def _tokenizer(source: bytes) -> ByteLevelTokenizer | PieceTokenizer:
    return (ByteLevelTokenizer if source.lstrip()[:1] == b"{" else PieceTokenizer)(source)


def _tokens(tokenizer: ByteLevelTokenizer | PieceTokenizer, texts: list[str], spelled: list[bytes]) -> list[np.ndarray | None]:
    """Each text's ids; None if their bytes aren't those of the text."""
    encoded = tokenizer.encode(texts)
    counts = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
    ids = np.concatenate([np.zeros(0, np.int64), *(np.array(e, dtype=np.int64) for e in encoded)])
    data = tokenizer.vocabulary.spell(ids).tobytes()
    cuts = np.concatenate(([0], np.cumsum(counts)))
    at = np.concatenate(([0], np.cumsum(tokenizer.vocabulary.lengths[ids])))[cuts]
    rows = zip(cuts[:-1], cuts[1:], at[:-1], at[1:], spelled, strict=True)
    return [ids[i:j] if data[b:e] == text else None for i, j, b, e, text in rows]


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For tokens that cover the same bytes, the number of the group that each A and B token is in."""
    ends = np.concatenate((a_ends, b_ends))
    starts = np.concatenate(([0], a_ends[:-1], [0], b_ends[:-1]))
    side = np.repeat([0, 1], [len(a_ends), len(b_ends)])
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = starts[order][1:] >= reached[:-1]
    group = np.empty(len(ends), dtype=np.int64)
    group[order] = np.concatenate(([0], np.cumsum(breaks)))
    return group[: len(a_ends)], group[len(a_ends) :]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all A and B tokens that share a byte."""
    a_starts, b_starts = np.concatenate(([0], a_ends[:-1])), np.concatenate(([0], b_ends[:-1]))
    first = np.searchsorted(b_ends, a_starts, side="right")
    n = np.searchsorted(b_starts, a_ends, side="left") - first
    offset = np.cumsum(n) - n
    return np.repeat(np.arange(len(a_ends)), n), np.arange(n.sum()) + np.repeat(first - offset, n)


def _joined(values: pa.Array, counts: np.ndarray, separator: str) -> pa.Array:
    """Strings put together in runs of the given lengths."""
    offsets = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)


def _align_piece(texts: list[str], first, second) -> list[pa.Array]:
    """The columns that ``align_texts`` adds, for a few texts."""
    spelled = [b" " + text.encode() for text in texts]
    both = zip(_tokens(first, texts, spelled), _tokens(second, texts, spelled), texts, strict=True)
    none = np.zeros(0, np.int64)
    pairs = [(a, b) if text and a is not None and b is not None else (none, none) for a, b, text in both]
    n_a, n_b = (np.array([len(p[side]) for p in pairs], dtype=np.int64) for side in (0, 1))
    a, b = (np.concatenate([none, *(p[side] for p in pairs)]) for side in (0, 1))
    if not len(a):
        zero, empty = pa.array(n_a), pa.array([[]] * len(texts), pa.list_(pa.int64()))
        return [zero, zero, zero, pa.array([""] * len(texts), pa.string()), empty, empty.cast(pa.list_(pa.int32()))]

    # Texts follow each other without a gap in both, so a text never shares a group with the next.
    a_ends, b_ends = np.cumsum(first.vocabulary.lengths[a]), np.cumsum(second.vocabulary.lengths[b])
    a_group, b_group = groups(a_ends, b_ends)
    text_of_a = np.repeat(np.arange(len(texts)), n_a)
    group_starts = np.flatnonzero(np.diff(a_group, prepend=-1))
    n_groups = np.bincount(text_of_a[group_starts], minlength=len(texts))
    sides = [
        _joined(pa.array(ids).cast(pa.string()), np.bincount(group), ",") for ids, group in ((a, a_group), (b, b_group))
    ]
    spelled_groups = _joined(pc.binary_join_element_wise(*sides, "|"), n_groups, ";")

    at_a, at_b = overlaps(a_ends, b_ends)
    n_second = len(second.vocabulary.lengths)
    key = (text_of_a[at_a] * len(first.vocabulary.lengths) + a[at_a]) * n_second + b[at_b]
    key, n_links = np.unique(key, return_counts=True)
    text_and_a, linked_b = np.divmod(key, n_second)
    text, linked_a = np.divmod(text_and_a, len(first.vocabulary.lengths))
    offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
    return [
        pa.array(n_a),
        pa.array(n_b),
        pa.array(n_groups),
        spelled_groups,
        pa.ListArray.from_arrays(offsets, pa.array(linked_a << ID_BITS | linked_b)),
        pa.ListArray.from_arrays(offsets, pa.array(n_links.astype(np.int32))),
    ]


ADDED = {
    "n_a": LongType(),
    "n_b": LongType(),
    "n_groups": LongType(),
    "groups": StringType(),
    "pairs": ArrayType(LongType()),
    "pair_links": ArrayType(IntegerType()),
}


def _align(batches: Iterator[pa.RecordBatch], sources: Broadcast, text_index: int) -> Iterator[pa.RecordBatch]:
    first, second = map(_tokenizer, sources.value)
    for piece in pieces(batches, text_index, PIECE_BYTES):
        added = _align_piece([text or "" for text in piece.column(text_index).to_pylist()], first, second)
        others = [k for k in range(piece.num_columns) if k != text_index]
        names = [piece.schema.names[k] for k in others]
        yield pa.RecordBatch.from_arrays([*(piece.column(k) for k in others), *added], [*names, *ADDED])


def align_texts(docs: DataFrame, a_path: str, b_path: str, text_column: str = "text") -> DataFrame:
    """Align the tokens that two tokenizers make of each whole text.

    The paths name a byte-level BPE as JSON or a SentencePiece model each; the files are read
    once and sent to the tasks. Returns all columns but the text, and

    * ``n_a``, ``n_b``, ``n_groups``: how many tokens and groups there are;
    * ``groups``: the ids of each group, as in ``a1,a2|b1;a3|b2,b3``;
    * ``pairs``, ``pair_links``: each pair of ids with overlapping tokens, as A id * 2**32 + B id,
      and how many such tokens it has.

    A text that is null or empty, or that either tokenizer changes, has no tokens. Columns with
    the names of new ones are replaced. Repeated rows are kept; an empty table gives an empty
    result.
    """
    docs = docs.drop(*(name for name in ADDED if name != text_column))
    fields = [f for f in docs.schema.fields if f.name != text_column]
    schema = StructType([*fields, *(StructField(name, kind) for name, kind in ADDED.items())])
    sources = []
    for path in (a_path, b_path):
        with open(path, "rb") as file:
            sources.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sources))
    return docs.mapInArrow(partial(_align, sources=shared, text_index=docs.columns.index(text_column)), schema)


def _support(batches: Iterator[pa.RecordBatch], common: Broadcast) -> Iterator[pa.RecordBatch]:
    """Sums over the common pairs of rows (row, pairs, pair_links), and the pairs left to look up."""
    keys, counts, is_best = common.value
    for batch in batches:
        for first in range(0, batch.num_rows, 1024):
            piece = batch.slice(first, 1024)
            pairs, links = (piece.column(k).flatten().to_numpy().astype(np.int64) for k in (1, 2))
            row = np.repeat(np.arange(len(piece)), piece.column(1).value_lengths().to_numpy())
            place = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            known = keys[place] == pairs if len(keys) else np.zeros(len(pairs), dtype=bool)
            at, times = place[known], links[known]
            sums = np.zeros((2, len(piece)), dtype=np.int64)
            np.add.at(sums[0], row[known], times * is_best[at])
            np.add.at(sums[1], row[known], times * counts[at])
            offsets = pa.array(np.searchsorted(row[~known], np.arange(len(piece) + 1)).astype(np.int32))
            left = [pa.ListArray.from_arrays(offsets, pa.array(values[~known])) for values in (pairs, links)]
            yield pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, sums), *left], ["row", "n_best", "count_sum", "pairs", "links"])


def link_support(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How well the links of each text agree with the whole table.

    ``aligned`` has the columns ``pairs`` and ``pair_links`` of ``align_texts``. A pair's count
    is the number of rows that hold it. Returns the other columns (one at least), and ``n_links`` (all links
    of the row), ``n_best`` (links whose count is the highest of their A id, ties included) and
    ``count_sum`` (the counts of all links, summed).

    Pairs in more than a ``common_pairs``-th of all row-pair combinations are looked up in the
    tasks; there are fewer than ``common_pairs`` of them. The others are joined by a shuffle,
    in which no pair is frequent. Repeated rows count each time; an empty table gives an
    empty result.
    """
    spark = aligned.sparkSession
    others = [f"`{c}`" for c in aligned.columns if c not in ("pairs", "pair_links", "n_links", "n_best", "count_sum")]
    row = F.monotonically_increasing_id().alias("row")
    kept = saved(aligned.select(row, "pairs", "pair_links", F.struct(*others).alias("others")))
    counts = kept.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = saved(counts.withColumn("a", F.shiftright("pair", ID_BITS)))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    ranked = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("is_best"))

    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    is_common = F.col("count") > total / common_pairs
    common = ranked.where(is_common).toArrow().sort_by("pair")
    tables = tuple(common.column(k).to_numpy() for k in range(3))
    found = kept.select("row", "pairs", "pair_links").mapInArrow(
        partial(_support, common=spark.sparkContext.broadcast(tables)),
        "row long, n_best long, count_sum long, pairs array<long>, links array<long>",
    )
    found = saved(found)
    rare = found.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("at")).select("row", "at.pairs", "at.links")
    looked_up = rare.join(ranked.where(~is_common), F.col("pairs") == F.col("pair")).select(
        "row", (F.col("links") * F.col("is_best")).alias("n_best"), (F.col("links") * F.col("count")).alias("count_sum")
    )
    sums = found.select("row", "n_best", "count_sum").union(looked_up).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    n_links = F.aggregate("pair_links", F.lit(0).cast("long"), lambda n, links: n + links).alias("n_links")
    return kept.select("row", "others", n_links).join(sums, "row").select("others.*", "n_links", "n_best", "count_sum")
