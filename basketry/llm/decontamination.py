"""Find passages of benchmark items in whole texts with one Aho-Corasick automaton.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Any
``window`` consecutive words of an item are a passage; an item with fewer words is one.

Overlapping passages would make the automaton many times larger than the items. So each item
is cut into blocks of half a window, one of which lies whole in every passage, and the
automaton holds the blocks. A text is normalised to its words with single spaces and scanned
once. From each block found, the words before and after it are compared with the item's. The
hits are mapped back to words and to character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import pieces

#: Items in one automaton, which takes about 50 times as much memory, and texts scanned before the next one.
AUTOMATON_BYTES = 4 << 20
TEXTS_AT_ONCE = 64 << 20
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
NORMAL = bytes(c if c in _WORD_BYTES else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
HITS = "array<struct<first:long,last:long,begin:long,end:long>>"
HIT_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "last", "begin", "end")]))


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text, in order."""
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


class Passages:
    """An automaton over the blocks of (item id, text), and the items' words to compare with."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.items = [(item, normal_words(text)) for item, text in items]
        # Of each block the places where it occurs: the item's number and the block's first word.
        places: dict[str, list[tuple[int, int]]] = {}
        size = (window + 1) // 2
        for number, (_, words) in enumerate(self.items):
            length = size if len(words) >= window else len(words)
            for at in range(0, len(words) - length + 1, length) if words else ():
                # One byte is one character here, so positions are byte positions.
                block = f" {b' '.join(words[at : at + length]).decode('latin-1')} "
                places.setdefault(block, []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for block, found in places.items():
            self.automaton.add_word(block, (block.count(" ") - 1, found))
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, runs of hit words (first, last), and the ids of the items found."""
        words = text.translate(NORMAL).split()
        if not self.items or not words or not len(self.automaton):
            return len(words), [], set()
        normal = b" %b " % b" ".join(words)
        gaps: np.ndarray | None = None
        runs, found = [], set()
        # Blocks of one passage lie at the same distance from the item's words; it is compared once.
        compared: dict[tuple[int, int], int] = {}
        for end, (length, places) in self.automaton.iter(normal.decode("latin-1")):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(normal, dtype=np.uint8) == 32)
            first = int(np.searchsorted(gaps, end)) - length
            for number, at in places:
                if compared.get((number, first - at), -1) >= first:
                    continue
                item, wanted = self.items[number]
                before, after = 0, length
                while before < min(first, at) and words[first - before - 1] == wanted[at - before - 1]:
                    before += 1
                most = min(len(words) - first, len(wanted) - at)
                while after < most and words[first + after] == wanted[at + after]:
                    after += 1
                compared[number, first - at] = first + after - 1
                if before + after >= min(self.window, len(wanted)):
                    runs.append((first - before, first + after - 1))
                    found.add(item)
        return len(words), merged(runs), found


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs (first, last) in order, with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _offsets(text: bytes, runs: list[tuple[int, int]]) -> list[dict]:
    """The runs of words with their character offsets (begin, end) in the original text."""
    if not runs:
        return []
    data = np.frombuffer(text, dtype=np.uint8)
    is_word = np.concatenate(([0], np.frombuffer(NORMAL, dtype=np.uint8)[data] != 32, [0])).astype(np.int8)
    edges = np.diff(is_word)
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return [
        {"first": a, "last": b, "begin": int(chars[begins[a]]), "end": int(chars[ends[b]])} for a, b in runs
    ]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """All columns of ``docs``, with the passages that occur in ``benchmark`` items.

    Added: ``n_words``; ``hits``, the runs of hit words with the positions of their first
    and last word and the character offsets ``begin`` and ``end`` in the text; ``items``,
    the ids (as text) of the items with occurring windows, sorted. Columns of these names
    are replaced. A null text has no words and no hits, and so has every text if the
    benchmark is empty. Items without words or without an id are left out. Repeated items
    and rows don't matter.

    The items go to all tasks. An automaton holds ``AUTOMATON_BYTES`` of them at most. With a
    larger benchmark a task takes up ``TEXTS_AT_ONCE`` bytes of texts, scans them with one
    automaton after the other, and goes on to the next texts.
    """
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("string").alias("text")
    ).where("item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(1, -(-total // AUTOMATON_BYTES))
    context = docs.sparkSession.sparkContext
    parts = []
    for part in range(n_parts):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_parts)) == part).collect()
        parts.append(context.broadcast([(r.item, r.text) for r in chosen]))
    docs = docs.drop("n_words", "hits", "items")
    schema = docs.selectExpr("*", "0L n_words", f"cast(array() as {HITS}) hits", "cast(array() as array<string>) items").schema
    work = partial(_find, parts=parts, window=window, text_index=docs.columns.index(text_column))
    return docs.mapInArrow(work, schema)


def _gathered(batches: Iterator[pa.RecordBatch], text_index: int, limit: int) -> Iterator[list[pa.RecordBatch]]:
    """Pieces of batches, put together until their texts have ``limit`` bytes."""
    held, size = [], 0
    for piece in pieces(batches, text_index):
        held.append(piece)
        size += piece.column(text_index).nbytes
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def _find(
    batches: Iterator[pa.RecordBatch], parts: list[Broadcast], window: int, text_index: int
) -> Iterator[pa.RecordBatch]:
    only = Passages(parts[0].value, window) if len(parts) == 1 else None
    for held in _gathered(batches, text_index, 0 if only else TEXTS_AT_ONCE):
        found = [[(0, [], set())] * piece.num_rows for piece in held]
        for part in parts:
            passages = only or Passages(part.value, window)
            for piece, before in zip(held, found, strict=True):
                for k, text in enumerate(piece.column(text_index).cast(pa.binary())):
                    n_words, runs, items = passages.scan(text.as_py() or b"")
                    before[k] = n_words, before[k][1] + runs, before[k][2] | items
        for piece, results in zip(held, found, strict=True):
            texts = piece.column(text_index).cast(pa.binary())
            hits = [_offsets(text.as_py() or b"", merged(runs)) for text, (_, runs, _) in zip(texts, results, strict=True)]
            added = [
                pa.array([n for n, _, _ in results], pa.int64()),
                pa.array(hits, HIT_TYPE),
                pa.array([sorted(items) for _, _, items in results], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays([*piece.columns, *added], [*piece.schema.names, "n_words", "hits", "items"])
