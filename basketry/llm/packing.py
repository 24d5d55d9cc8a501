"""Pack texts into training sequences of a fixed size, best fit first, without conflicts.

Sequences ("bins") never hold two texts of one source or of one cluster of duplicates, so
no sequence repeats itself. Texts go in from the longest to the shortest. Each takes the
compatible bin with the least room that is enough: the search starts at the text's length
and goes on to the next larger residual until a bin has no conflict. Only ids and
lengths are shuffled. Texts are dealt at random to groups of bounded size, each packed by
one task; what a group leaves open is a few bins of thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 50_000
#: Bits for sources, and as many for clusters. A bin holds no more texts than that.
LEAST_BITS, MOST_BITS = 64, 1024
INDEXED_BITS = 2 * LEAST_BITS


class OpenBins:
    """Bins with room left, found by residual and by the sources and clusters they lack.

    A bin's bitmap has a bit for each source and each cluster in it (hashed, so that two
    may share a bit: then they count as in conflict). For every bit, an integer marks the
    residuals at which some bin lacks it; its lowest mark from a length upwards is the
    successor to look at. With more than ``INDEXED_BITS`` conflicts are rare, and keeping
    marks for each bit costs more than it saves: then one integer marks all residuals in use.
    """

    def __init__(self, capacity: int, bits: int):
        self.by_residual: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]
        self.lacking = np.zeros((capacity + 1, bits), dtype=np.int32) if bits <= INDEXED_BITS else None
        self.marks = [0] * bits
        self.in_use = 0

    def _count(self, residual: int, bitmap: int, change: int) -> None:
        if self.lacking is None:
            self.in_use = self.in_use & ~(1 << residual) | bool(self.by_residual[residual]) << residual
            return
        row = self.lacking[residual]
        packed = np.frombuffer(bitmap.to_bytes(len(row) // 8, "little"), dtype=np.uint8)
        lacks = np.unpackbits(packed, bitorder="little") == 0
        row[lacks] += change
        for bit in np.flatnonzero(lacks & (row == (change > 0))).tolist():
            self.marks[bit] ^= 1 << residual

    def add(self, bin_id: int, residual: int, bitmap: int) -> None:
        """Offer a bin."""
        self.by_residual[residual].setdefault(bitmap, []).append(bin_id)
        self._count(residual, bitmap, 1)

    def take(self, length: int, source_bit: int, cluster_bit: int) -> tuple[int, int, int] | None:
        """Remove and return the tightest compatible bin (id, residual, bitmap) with room for ``length``."""
        wanted = 1 << source_bit | 1 << cluster_bit
        left = (self.in_use if self.lacking is None else self.marks[source_bit] & self.marks[cluster_bit]) >> length
        residual = length
        while left:
            skip = (left & -left).bit_length() - 1
            residual += skip
            left >>= skip
            at = self.by_residual[residual]
            bitmap = next((b for b in at if not b & wanted), None)
            if bitmap is not None:
                bin_id = at[bitmap].pop()
                if not at[bitmap]:
                    del at[bitmap]
                self._count(residual, bitmap, -1)
                return bin_id, residual, bitmap
            left >>= 1
            residual += 1
        return None


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """For texts in the order given: bin and start of each within its bin. No length exceeds ``capacity``.

    The more texts fit in a bin, the more bits tell their sources and clusters apart.
    """
    bits, wanted = LEAST_BITS, 4 * capacity * len(lengths) // max(1, sum(lengths))
    while bits < min(wanted, MOST_BITS):
        bits *= 2
    bins, placed, n = OpenBins(capacity, 2 * bits), [], 0
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        source_bit, cluster_bit = source % bits, bits + cluster % bits
        found = bins.take(length, source_bit, cluster_bit)
        bin_id, residual, bitmap = found or (n, capacity, 0)
        n += found is None
        placed.append((bin_id, capacity - residual))
        if residual > length:
            bins.add(bin_id, residual - length, bitmap | 1 << source_bit | 1 << cluster_bit)
    return placed


def _pack(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack the groups in a task; rows are (pack group, id, begin, length, source hash, cluster hash)."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    # A total order, so that a task that runs again packs alike.
    names = table.column_names
    table = table.sort_by([(names[0], "ascending"), (names[3], "descending"), *((names[k], "ascending") for k in (5, 1, 2, 4))])
    group = table.column(0).to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        part = table.slice(begin, end - begin).combine_chunks()
        lengths, sources, clusters = (part.column(k).to_pylist() for k in (3, 4, 5))
        bins, starts = np.array(best_fit(lengths, sources, clusters, capacity), dtype=np.int64).T
        columns = [part.column(k).combine_chunks() for k in (1, 2, 3)]
        ids = pa.array((group[begin] << 32) + bins)
        names = ["id", "begin", "length", "bin_id", "position"]
        yield from pa.Table.from_arrays([*columns, ids, pa.array(starts)], names).to_batches()


def pack_texts(
    docs: DataFrame,
    capacity: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    cluster_column: str | None = None,
    size_column: str | None = None,
) -> DataFrame:
    """Place every byte of every text in a bin of ``capacity`` bytes.

    Returns rows (id column, ``begin``, ``length``, ``bin_id``, ``position``): bytes
    ``begin`` to ``begin + length`` of the text's UTF-8 form lie at ``position`` in the bin.
    A text longer than a bin fills bins of its own; only its last piece shares one.
    Null and empty texts take no room: they have one row of length 0 without a bin. Without ``cluster_column`` equal texts are
    a cluster. Null sources count as one source, null clusters as one cluster. Repeated rows
    are texts of their own. An empty table gives an empty result. With ``size_column``, the
    texts' UTF-8 bytes, and ``cluster_column`` the texts themselves are not read.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")) if not (size_column and cluster_column) else None
    size = F.col(size_column) if size_column else F.octet_length(text)
    cluster = F.xxhash64(cluster_column) if cluster_column else F.xxhash64(text)
    measured = docs.select(
        F.col(id_column).alias("id"),
        size.cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(source_column).cast("string"), F.lit(""))), 1).alias("source"),
        F.shiftrightunsigned(cluster, 1).alias("cluster"),
    )
    cut = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity).cast("long"))
    pieces = measured.select("id", "size", "source", "cluster", F.explode(cut).alias("begin")).select(
        "id", "begin", F.least(F.col("size") - F.col("begin"), F.lit(capacity)).alias("length"), "source", "cluster"
    )
    rest = pieces.where(F.col("length").between(1, capacity - 1))
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    pack = F.pmod(F.xxhash64("id", "cluster", "begin"), F.lit(groups)).alias("pack")
    dealt = rest.select(pack, "id", "begin", "length", "source", "cluster")
    id_type = docs.schema[id_column].dataType.simpleString()
    packed = dealt.repartition(groups, "pack").mapInArrow(
        partial(_pack, capacity=capacity), f"id {id_type}, begin long, length long, bin_id long, position long"
    )
    # A full piece fills a bin of its own, so it needs no search.
    own_bin = F.when(F.col("length") > 0, -1 - F.monotonically_increasing_id())
    position = F.when(F.col("length") > 0, F.lit(0).cast("long"))
    alone = pieces.where(~F.col("length").between(1, capacity - 1)).select(
        "id", "begin", "length", own_bin.alias("bin_id"), position.alias("position")
    )
    return packed.union(alone).withColumnRenamed("id", id_column)
