"""Components of links that are searched for inside overlapping blocks of items.

An item is a row (node, size, payload); two items may be linked only if some block holds
both. A block too large for one task is cut into chunks. A first round finds the links
inside chunks. A second compares pairs of chunks, unless all their items are in one
component already. So a block that holds a third of all items costs about as much as its
items do, not the square of them, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import runs
from basketry.llm.links import components, saved

#: From payloads, and the component that each item is in already, positions of linked pairs.
Linker = Callable[[list[memoryview], np.ndarray], list[tuple[int, int]]]


def blocks_by_key(keyed: DataFrame) -> DataFrame:
    """Rows (block, node) from rows (key, node): the smallest node with a key leads a block of all with it."""
    leads = keyed.groupBy("key").agg(F.min("node").alias("block"), F.max("node").alias("last"))
    return keyed.join(leads.where("block < last"), "key").select("block", "node").distinct()


def _link_runs(batches: Iterator[pa.RecordBatch], linker: Linker) -> Iterator[pa.RecordBatch]:
    """Links inside each run of rows (block, part, node, root, payload) with one block and part."""
    for group in runs(batches, 2):
        nodes, first = np.unique(group.column(2).to_numpy(), return_index=True)
        held = group.column(4)
        pairs = linker([memoryview(held[int(k)].as_buffer()) for k in first], group.column(3).to_numpy()[first])
        if pairs:
            left, right = np.array(pairs).T
            yield pa.RecordBatch.from_arrays([pa.array(nodes[left]), pa.array(nodes[right])], ["a", "b"])


def _links(members: DataFrame, payloads: DataFrame, linker: Linker) -> DataFrame:
    """Links among members (block, part, node, root) that share block and part."""
    rows = members.join(payloads, "node").select("block", "part", "node", "root", "payload")
    grouped = rows.repartition("block", "part").sortWithinPartitions("block", "part")
    return grouped.mapInArrow(partial(_link_runs, linker=linker), "a long, b long")


def _chunk_pairs(large: DataFrame, roots: DataFrame, chunk_size: int) -> DataFrame:
    """Members of large blocks, repeated for each pair of chunks that may still join components.

    A component that fills half a chunk gets chunks of its own; pairs of two such chunks
    of one component are left out. The others go to mixed chunks.
    """
    named = large.join(roots, "node", "left")
    named = named.select("block", "node", "size", F.coalesce("root", "node").alias("root"))
    weight = named.groupBy("block", "root").agg(F.sum("size").alias("weight"))
    own = F.col("weight") > chunk_size // 2
    mixed = weight.where(~own).groupBy("block").agg(F.sum("weight").alias("rest"))
    plan = weight.join(mixed, "block", "left").select(
        "block",
        "root",
        F.when(own, F.col("root")).alias("whole"),
        F.ceil(F.when(own, F.col("weight")).otherwise(F.col("rest")) / chunk_size).alias("cuts"),
    )
    chunked = named.join(plan, ["block", "root"]).withColumn(
        "chunk", F.xxhash64(F.coalesce("whole", F.lit(0)), F.pmod(F.xxhash64("node"), "cuts"))
    )
    chunks = chunked.groupBy("block", "chunk").agg(F.max("whole").alias("whole"))
    other = chunks.select("block", F.col("chunk").alias("with"), F.col("whole").alias("with_whole"))
    pairs = chunks.join(other, "block").where("chunk <= with and not (whole <=> with_whole and whole is not null)")
    part = F.xxhash64("chunk", "with").alias("part")
    sides = pairs.select("block", F.explode(F.array_distinct(F.array("chunk", "with"))).alias("chunk"), part)
    return chunked.join(sides, ["block", "chunk"]).select("block", "part", "node", "root")


def linked_components(members: DataFrame, payloads: DataFrame, linker: Linker, chunk_size: int) -> DataFrame:
    """Rows (node, root) of all nodes in a component but its root, the smallest node.

    ``members`` has rows (block, node, size), ``payloads`` one row (node, payload) for each
    node. A task holds payloads of about ``chunk_size`` in all, or twice that.
    """
    cuts = members.groupBy("block").agg(F.ceil(F.sum("size") / chunk_size).alias("cuts"))
    cut = members.join(cuts, "block")
    part = F.pmod(F.xxhash64("node"), "cuts").alias("part")
    links = saved(_links(cut.select("block", part, "node", F.col("node").alias("root")), payloads, linker))
    roots = components(links)
    large = cut.where("cuts > 1").drop("cuts")
    if large.take(1):
        roots = components(links.union(_links(_chunk_pairs(large, roots, chunk_size), payloads, linker)))
    return roots
