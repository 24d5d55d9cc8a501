"""Similarity join of whole texts on the Jaccard index of their word n-grams.

1. A task turns each text into its set of distinct n-gram hashes. Texts with equal sets
   share a ``set_id``, so copies collapse in the map tasks and are compared once.
2. Min-hash keys bring sets that may be linked together. Three minima form a key, and
   there are enough keys that a pair at the threshold misses all of them with a chance
   below 1e-7. The smallest set with a key leads a block of all sets that share it.
3. A signature tree finds the links inside each block exactly. A block too large for one
   task is cut into chunks. After a first round inside the chunks, pairs of chunks are
   compared unless all their sets are in one component already, so a group that holds
   a third of all texts costs about as much as its texts do, not the square of them.
4. Links become connected components through distributed joins.

Only texts that share a key with another text are shuffled in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import pieces
from basketry.llm.blocks import blocks_by_key, linked_components
from basketry.llm.links import saved
from basketry.llm.shingles import mix, shingle_sets
from basketry.llm.signature_tree import linked

MISS = 1e-7
MINIMA_PER_KEY = 3
CHUNK_HASHES = 2_000_000


def keys_needed(percent: int) -> int:
    """How many keys of three minima a pair at the threshold needs to miss all with a chance under MISS."""
    shared = (percent / 100) ** MINIMA_PER_KEY
    return 1 if shared >= 1 else math.ceil(math.log(MISS) / math.log(1 - shared))


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit id that depends on all hashes of a set; sets must not be empty."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    total = np.add.reduceat(mix(np.concatenate(sets) ^ np.uint64(0xA0761D6478BD642F)), starts)
    return mix(total).view(np.int64)


def _keys(sets: list[np.ndarray], n_keys: int) -> np.ndarray:
    """For each set its min-hash keys."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    hashes = np.concatenate(sets)
    keys = np.empty((len(sets), n_keys), dtype=np.uint64)
    odd = mix(np.arange(1, n_keys * MINIMA_PER_KEY + 1)) | np.uint64(1)
    for k in range(n_keys):
        key = np.full(len(sets), k + 1, dtype=np.uint64)
        for factor in odd[k * MINIMA_PER_KEY : (k + 1) * MINIMA_PER_KEY]:
            key = mix(key ^ np.minimum.reduceat(hashes * factor, starts))
        keys[:, k] = key
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], width: int, n_keys: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, 1):
        sets = list(shingle_sets(piece.column(1), width))
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        full = np.flatnonzero(sizes)
        ids, keys = np.zeros(len(sets), dtype=np.int64), [None] * len(sets)
        if len(full):
            filled = [sets[k] for k in full]
            ids[full] = _set_ids(filled)
            for at, row in zip(full.tolist(), _keys(filled, n_keys), strict=True):
                keys[at] = row
        yield pa.RecordBatch.from_arrays(
            [
                piece.column(0),
                piece.column(2),
                pa.array(ids, mask=sizes == 0),
                pa.array(sizes),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            ["id", "row_hash", "set_id", "n_shingles", "keys"],
        )


def _contents(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, 1):
        sets = [s.tobytes() for s in shingle_sets(piece.column(1), width)]
        yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(sets, pa.binary())], ["node", "payload"])


def _tree_links(payloads: list[memoryview], known: np.ndarray, percent: int) -> list[tuple[int, int]]:
    return linked([np.frombuffer(p, dtype=np.uint64) for p in payloads], percent, known)


def ngram_jaccard_join(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Group texts whose sets of ``width``-word runs have a Jaccard index of ``percent`` / 100 or more.

    Returns one row per input row: the id column, ``n_shingles`` (size of the set) and
    ``component_id`` (the smallest id that links reach, its own included). A text with
    fewer words is one run of all of them. Null and empty texts have no run and link with
    nothing, so their component is their own id. Rows that repeat an id are kept; a row
    with a null id gets the smallest id of its group. Other columns are not read. An empty
    table gives an empty result.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    # Ids may be null or repeated, so a set's text is found by a hash of its whole row.
    source = source.withColumn("row_hash", F.xxhash64("id", "text"))
    id_type = source.schema["id"].dataType.simpleString()
    signed = saved(
        source.mapInArrow(
            partial(_sign, width=width, n_keys=keys_needed(percent)),
            f"id {id_type}, row_hash long, set_id long, n_shingles long, keys array<long>",
        )
    )
    full = signed.where("set_id is not null")
    sets = full.groupBy("set_id").agg(
        F.min("id").alias("first_id"), F.min("row_hash").alias("row_hash"), F.max("n_shingles").alias("n")
    )
    keyed = full.groupBy("set_id").agg(F.first("keys").alias("keys"))
    members = blocks_by_key(keyed.select(F.col("set_id").alias("node"), F.explode("keys").alias("key")))
    members = saved(members.join(sets.select(F.col("set_id").alias("node"), F.col("n").alias("size")), "node"))

    wanted = members.select(F.col("node").alias("set_id")).distinct().join(sets, "set_id")
    texts = source.join(wanted.select("set_id", "row_hash"), "row_hash").select("set_id", "text")
    contents = texts.dropDuplicates(["set_id"]).mapInArrow(
        partial(_contents, width=width), "node long, payload binary"
    )
    roots = linked_components(members, saved(contents), partial(_tree_links, percent=percent), CHUNK_HASHES)

    placed = sets.join(roots, F.col("set_id") == F.col("node"), "left")
    placed = placed.select("set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "root").select("set_id", "component_id")
    return signed.join(named, "set_id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
