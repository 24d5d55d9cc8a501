"""Arrow batches inside tasks: pieces of bounded size, and runs of rows with one key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20


def pieces(batches: Iterable[pa.RecordBatch], text_index: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of the given column, and a row at least."""
    for batch in batches:
        column = batch.column(text_index)
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        raw = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32) if len(column) else np.zeros(1)
        offsets = raw[column.offset : column.offset + len(column) + 1]
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def runs(batches: Iterable[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in the first ``n_keys`` columns (integers, never null)."""
    held: list[pa.RecordBatch] = []
    held_key: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(n_keys)]
        changed = np.zeros(batch.num_rows - 1, dtype=bool)
        for key in keys:
            changed |= key[1:] != key[:-1]
        edges = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            key = tuple(int(k[begin]) for k in keys)
            if held and key != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held_key = key
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)
