"""Word and shingle hashes of whole texts, computed for a batch of documents at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text's
set holds the 64-bit hashes of its distinct runs of ``width`` words; a text with fewer
words has its whole sequence as the only element, and one without words has none.
Hashes depend on the words alone, so every executor gives equal values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    values = mix((codes + np.uint64(1)) * _BASE)
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


@lru_cache(maxsize=1)
def _is_word_byte() -> np.ndarray:
    word = np.ones(256, dtype=bool)
    word[[9, 10, 11, 12, 13, 32]] = False
    return word


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=1)
def _segment_powers() -> tuple[np.ndarray, np.ndarray]:
    return _power_pair(SEGMENT_BYTES + 4096)


def _power_pair(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(int(_STEP), -1, 1 << 64)
    return _powers(int(_STEP), n), _powers(inverse, n)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row (and the end) the index of its first word."""
    is_word = _is_word_byte()[data]
    starts_here = is_word.copy()
    starts_here[1:] &= ~is_word[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts_here[inner] = is_word[inner]
    starts = np.flatnonzero(starts_here)
    hashes = np.empty(len(starts), dtype=np.uint64)
    values = _byte_values()
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, begin + SEGMENT_BYTES)))
        end = starts[last] if last < len(starts) else len(data)
        up, down = _segment_powers()
        if end - begin > len(up):
            up, down = _power_pair(end - begin)
        local = starts[first:last] - begin
        hashes[first:last] = np.add.reduceat(values[data[begin:end]] * up[: end - begin], local) * down[local]
        first = last
    return mix(hashes), np.searchsorted(starts, offsets)


def _fold(words: np.ndarray, width: int) -> np.ndarray:
    """One value for each run of ``width`` consecutive hashes."""
    n = len(words) - width + 1
    total = words[:n].copy()
    for shift in range(1, width):
        total *= _STEP
        total += words[shift : shift + n]
    return mix(total + np.uint64(width * int(_BASE) % (1 << 64)))


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row of a string column."""
    words, firsts = word_hashes(*text_bytes(column))
    runs = _fold(words, width) if len(words) >= width else words[:0]
    for begin, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if end - begin >= width:
            hashes = np.sort(runs[begin : end - width + 1])
            keep = np.empty(len(hashes), dtype=bool)
            keep[0] = True
            np.not_equal(hashes[1:], hashes[:-1], out=keep[1:])
            yield hashes[keep]
        elif end > begin:
            yield _fold(words[begin:end], end - begin)
        else:
            yield words[:0]
