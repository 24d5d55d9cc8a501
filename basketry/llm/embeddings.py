"""Near-duplicate vectors by cross-polytope hashing with several probes, checked exactly.

A vector is turned by fast Hadamard rotations with random signs; the axis nearest to it,
with its sign, is a hash. ``HASHES`` of them make a key. In each of ``TABLES`` tables a
vector takes the ``PROBES`` keys it comes closest to. Vectors with a common key are
compared in double precision. Pairs at cosine 0.9 in 64 dimensions miss all tables with a
chance of about one in a thousand, closer pairs with far less.

All links of a vector lie in its component, so they are then counted there exactly.
Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import runs
from basketry.llm.blocks import blocks_by_key, linked_components
from basketry.llm.links import saved

HASHES = 4
PROBES = 16
TABLES = 7
NEXT_AXES = 3
CHUNK_VECTORS = 4096
TILE = 512


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; the width is a power of two."""
    out, width = vectors, vectors.shape[1]
    for flip in signs:
        out = out * flip
        step = 1
        while step < width:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
            out = out.reshape(len(vectors), width)
            step *= 2
        out = out / np.sqrt(width)
    return out


def probe_keys(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """For each vector of length 1 its keys in all tables, tables first."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    draw = np.random.default_rng(seed)
    axes = min(NEXT_AXES, width)
    choices = np.array(list(product(range(axes), repeat=HASHES)))
    probes = min(PROBES, len(choices))
    keys = np.empty((len(vectors), TABLES, probes), dtype=np.int64)
    for table in range(TABLES):
        symbols, losses = [], []
        for _ in range(HASHES):
            turned = rotate(vectors, draw.choice([-1.0, 1.0], (3, width)))
            nearest = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :axes]
            value = np.take_along_axis(turned, nearest, axis=1)
            symbols.append(nearest * 2 + (value < 0))
            losses.append(value[:, :1] ** 2 - value**2)
        loss = sum(losses[h][:, choices[:, h]] for h in range(HASHES))
        best = np.argpartition(loss, probes - 1, axis=1)[:, :probes]
        key = np.full((len(vectors), probes), table, dtype=np.int64)
        for h in range(HASHES):
            key = key * (2 * width) + np.take_along_axis(symbols[h], choices[best, h], axis=1)
        keys[:, table] = key
    return keys.reshape(len(vectors), -1)


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes; null for those that link with nothing."""
    for batch in batches:
        units = []
        for vector in batch.column(1).to_pylist():
            values = np.array([np.nan if v is None else v for v in vector or ()], dtype=np.float64)
            top = np.abs(values).max(initial=0)
            if np.isfinite(top) and top > 0:
                values = values / top
                units.append((values / np.linalg.norm(values) + 0.0).tobytes())
            else:
                units.append(None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["id", "unit"])


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = batch.column(1).to_pylist()
        lengths = np.array([len(u) for u in units])
        for length in np.unique(lengths):
            chosen = np.flatnonzero(lengths == length)
            for begin in range(0, len(chosen), 1024):
                rows = chosen[begin : begin + 1024]
                keys = probe_keys(np.frombuffer(b"".join(units[k] for k in rows), dtype=np.float64).reshape(len(rows), -1))
                nodes = np.repeat(batch.column(0).to_numpy()[rows], keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(keys.ravel())], ["node", "key"])


def _matrix(payloads: list[memoryview]) -> np.ndarray:
    return np.frombuffer(b"".join(payloads), dtype=np.float64).reshape(len(payloads), -1)


def _near(payloads: list[memoryview], known: np.ndarray, cosine: float) -> list[tuple[int, int]]:
    """Pairs at ``cosine`` or more that join components; vectors of other widths never link."""
    found, root = [], np.unique(known, return_inverse=True)[1]
    lengths = np.array([len(p) for p in payloads])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        vectors = _matrix([payloads[k] for k in at])
        for begin in range(0, len(at), TILE):
            close = vectors[begin : begin + TILE] @ vectors.T >= cosine
            for k, row in enumerate(close, begin):
                for other in at[np.flatnonzero(row & (root[at] != root[at[k]]))]:
                    if root[other] != root[at[k]]:
                        found.append((int(at[k]), int(other)))
                        root[root == root[other]] = root[at[k]]
    return found


def _count(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Weight of the neighbours of each vector in runs of rows (root, part, first chunk?, node, copies, unit)."""
    for group in runs(batches, 2):
        side = group.column(2).to_numpy(zero_copy_only=False)
        nodes, copies = group.column(3).to_numpy(), group.column(4).to_numpy()
        units = group.column(5).combine_chunks().to_pylist()
        lengths = np.array([len(u) for u in units])
        for length in np.unique(lengths):
            left = np.flatnonzero((lengths == length) & (side != 1))
            right = np.flatnonzero((lengths == length) & (side != 0))
            if not len(left) or not len(right):
                continue
            vectors, others = _matrix([units[k] for k in left]), _matrix([units[k] for k in right])
            for begin in range(0, len(left), TILE):
                rows = left[begin : begin + TILE]
                close = vectors[begin : begin + TILE] @ others.T >= cosine
                close &= nodes[rows][:, None] != nodes[right][None, :]
                yield pa.RecordBatch.from_arrays([pa.array(nodes[rows]), pa.array(close @ copies[right])], ["node", "n"])


def near_duplicate_vectors(
    table: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more.

    Returns one row per input row: the id column, ``n_links`` (other rows linked with it),
    ``component_id`` (the smallest id that links reach, its own included) and ``kept`` (it
    is that id). Vectors that are null, empty or zero or hold a null or non-finite component
    link with nothing, and so do vectors of different widths. Repeated rows link with each
    other. Other columns are not read. An empty table gives an empty result.
    """
    source = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    id_type = source.schema["id"].dataType.simpleString()
    units = source.mapInArrow(_prepare, f"id {id_type}, unit binary").withColumn(
        "node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))
    )
    units = saved(units)
    full = units.where("node is not null")
    classes = full.groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    payloads = saved(full.groupBy("node").agg(F.first("unit").alias("payload")))

    members = blocks_by_key(payloads.select("node", "payload").mapInArrow(_probe, "node long, key long"))
    sized = members.withColumn("size", F.lit(1).cast("long"))
    roots = linked_components(saved(sized), payloads, partial(_near, cosine=cosine), CHUNK_VECTORS)
    placed = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.ceil(F.count("*") / CHUNK_VECTORS).alias("cuts"), F.count("*").alias("n_nodes")
    )
    placed = saved(placed.join(least, "root"))

    # Each chunk of a component meets each chunk: the first gives the rows, the second their neighbours.
    chunk = F.pmod(F.xxhash64("node"), "cuts")
    several = placed.where("n_nodes > 1").withColumn("chunk", chunk)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)).alias("other")
    met = several.select("root", "node", "copies", "cuts", "chunk", every)
    as_row = F.struct((F.col("chunk") * F.col("cuts") + F.col("other")).alias("part"), F.lit(0).alias("side"))
    as_near = F.struct((F.col("other") * F.col("cuts") + F.col("chunk")).alias("part"), F.lit(1).alias("side"))
    sides = met.select("root", "node", "copies", F.explode(F.array(as_row, as_near)).alias("at"))
    rows = sides.join(payloads, "node").select("root", "at.part", "at.side", "node", "copies", "payload")
    rows = rows.repartition("root", "part").sortWithinPartitions("root", "part")
    counted = rows.mapInArrow(partial(_count, cosine=cosine), "node long, n long").groupBy("node").agg(F.sum("n").alias("near"))

    named = placed.join(counted, "node", "left").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links")
    )
    component = F.coalesce("component_id", "id")
    return units.select("id", "node").join(named, "node", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
