"""Deal texts to shards of nearly equal bytes by a k-d tree over their metadata.

A node is split at the weighted median of its widest dimension, so that each side gets
bytes in proportion to its shards. Medians come from distributed histograms that are
refined until the cut is exact enough; the Spark driver sees a few thousand sums a pass.
Ties are broken by a hash of the row, so a value that a third of all rows share is split, too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.links import saved

KEY_BITS = 60
VALUE_BITS = 30
STEP_BITS = 10
TOLERANCE = 0.001
RUN_ROWS = 50_000


@dataclass
class Node:
    """Shards ``first`` to ``first + count - 1``; once split, the dimension and the key of its cut."""

    first: int
    count: int
    rows: Column
    dimension: int | None = None
    cut: int | None = None


def _coordinates(docs: DataFrame, dimensions: list[str]) -> DataFrame:
    """Each dimension as an integer key: its place between least and largest value, then a hash of the row.

    Numbers and times keep their order, other types are placed by hash. Nulls come first.
    """
    kinds = dict(docs.dtypes)
    numeric = [d for d in dimensions if kinds[d].split("(")[0] in ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal", "date", "timestamp")]
    values = {d: (F.unix_timestamp(d) if kinds[d] in ("date", "timestamp") else F.col(d)).cast("double") for d in numeric}
    finite = {d: F.when(F.abs(v) < float("inf"), v) for d, v in values.items()}
    ends = docs.agg(F.lit(0), *(f(v) for v in finite.values() for f in (F.min, F.max))).first()[1:]
    top = (1 << VALUE_BITS) - 1
    keys = []
    for k, name in enumerate(dimensions):
        if name in numeric:
            low, high = ends[2 * numeric.index(name) : 2 * numeric.index(name) + 2]
            scale = top / (high - low) if low is not None and high > low else 0.0
            place = F.floor((finite[name] - F.lit(low or 0.0)) * scale)
        else:
            place = F.when(F.col(name).isNotNull(), F.shiftrightunsigned(F.xxhash64(name), 64 - VALUE_BITS))
        tie = F.shiftrightunsigned(F.xxhash64("id", "text_crc32", F.lit(k)), 64 - VALUE_BITS)
        keys.append((F.shiftleft(F.coalesce(place.cast("long"), F.lit(0)), VALUE_BITS) + tie).alias(f"key{k}"))
    return docs.select("id", "size", "text_crc32", *keys)


def _cuts(table: DataFrame, nodes: list[Node]) -> None:
    """Find where to cut each node, all of them in the same passes over the table."""
    n_dimensions = sum(c.startswith("key") for c in table.columns)
    label = F.coalesce(*(F.when(n.rows, k) for k, n in enumerate(nodes)))
    spreads = [F.stddev_pop(F.shiftright(f"key{d}", VALUE_BITS).cast("double")).alias(f"s{d}") for d in range(n_dimensions)]
    widths = {r.node: r for r in table.groupBy(label.alias("node")).agg(F.sum("size").alias("size"), *spreads).collect()}
    open_nodes = {}
    for k, node in enumerate(nodes):
        row = widths.get(k)
        node.dimension = max(range(n_dimensions), key=lambda d: (row[f"s{d}"] or 0.0) if row else 0.0)
        node.cut = 0
        if row:
            open_nodes[k] = [row["size"] * (node.count // 2) / node.count, row["size"]]
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        if not open_nodes:
            return
        inside, place = [], []
        for k in open_nodes:
            key = F.col(f"key{nodes[k].dimension}")
            prefix = nodes[k].cut >> (shift + STEP_BITS)
            here = nodes[k].rows & (F.shiftright(key, shift + STEP_BITS) == prefix)
            inside.append(F.when(here, k))
            place.append(F.when(here, F.shiftright(key, shift)))
        sums = table.groupBy(F.coalesce(*inside).alias("node"), F.coalesce(*place).alias("bin")).agg(F.sum("size").alias("size"))
        found = sorted(tuple(r) for r in sums.where("node is not null").collect())
        for k in list(open_nodes):
            wanted, total = open_nodes[k]
            for _, place_, size in (r for r in found if r[0] == k):
                nodes[k].cut = place_ << shift
                if size > wanted:
                    break
                wanted -= size
                nodes[k].cut = (place_ + 1) << shift
            if wanted <= TOLERANCE * total / 4:
                del open_nodes[k]
            else:
                open_nodes[k][0] = wanted


def assign_shards(
    docs: DataFrame, dimensions: list[str], shards: int = 16, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deal all rows to ``shards`` shards with nearly equal bytes.

    ``dimensions`` are columns of metadata; rows that are close in them tend to share a
    shard. Returns (id column, ``size``: UTF-8 bytes of the text plus 1, ``text_crc32``,
    ``shard``, ``slot``: gapless place in the shard, from 0). A null text counts as an empty
    one. Rows with equal text and id are placed together; otherwise a shard is off the mean
    by about a thousandth, or by the size of one row. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    measured = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *(F.col(d).alias(f"d{k}") for k, d in enumerate(dimensions)),
    )
    measured = saved(measured)
    table = saved(_coordinates(measured, [f"d{k}" for k in range(len(dimensions))]))
    leaves, level = [], [Node(0, shards, F.lit(True))]
    while level:
        leaves += [n for n in level if n.count == 1]
        level = [n for n in level if n.count > 1]
        if level:
            _cuts(table, level)
        below = []
        for n in level:
            left = F.col(f"key{n.dimension}") < n.cut
            below.append(Node(n.first, n.count // 2, n.rows & left))
            below.append(Node(n.first + n.count // 2, n.count - n.count // 2, n.rows & ~left))
        level = below
    shard = F.coalesce(*(F.when(n.rows, n.first) for n in leaves)).alias("shard")
    runs = max(1, -(-table.count() // RUN_ROWS))
    dealt = table.select("id", "size", "text_crc32", shard, F.pmod(F.xxhash64("id", "key0"), F.lit(runs)).alias("run"))
    return number_rows(dealt).withColumnRenamed("id", id_column)


def number_rows(dealt: DataFrame) -> DataFrame:
    """Add ``slot``, counted from 0 in each shard: runs of bounded size are numbered apart, then moved."""
    counts = dealt.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")
    starts = counts.select("shard", "run", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "text_crc32"))
    numbered = dealt.withColumn("place", place).join(starts, ["shard", "run"])
    return numbered.select("id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
