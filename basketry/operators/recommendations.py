"""Products to recommend to each buyer, from what buyers of the same products also bought.

Two products are as alike as the cosine between their sets of buyers. A product's score for
a customer is the sum of its likeness to everything they have bought. Likeness is a table of
products by products, so it is sent to the tasks a block of columns at a time, and each
customer's basket is scored there against all of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.rfm import checkpointed

#: Cells of the likeness table that are sent to a task at once, 8 bytes each.
BLOCK_CELLS = 8_000_000
PLACES = 6
#: Pairs of products that a task gathers before it counts equal ones.
PAIRS_AT_ONCE = 4_000_000


def baskets(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer's distinct known products, as a sorted array ``held`` of places in the catalogue.

    Places run from 0 in the order of product_id, and an array is no longer than the catalogue.
    """
    place = F.row_number().over(Window.orderBy("product_id")) - 1
    places = products.select("product_id").distinct().withColumn("place", place)
    bought = lines.select("order_id", "product_id").join(places, "product_id").select("order_id", "place")
    sold = bought.join(orders.select("order_id", "customer_id"), "order_id").select("customer_id", "place").distinct()
    return sold.groupBy("customer_id").agg(F.sort_array(F.collect_list("place")).alias("held"))


def _pair_counts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How many baskets ``held`` have each pair of places a < b below ``size``.

    A task keeps its counts of all pairs where they fit in ``BLOCK_CELLS``. In a larger
    catalogue it counts the pairs it gathers at once, and a pair can come in several rows.
    """
    table = np.zeros(size * size if size * size <= BLOCK_CELLS else 0, dtype=np.int64)
    firsts, others, gathered = [], [], 0

    def taken() -> np.ndarray:
        pairs = np.repeat(np.array(firsts, dtype=np.int64) * size, [len(x) for x in others]) + np.concatenate(others)
        firsts.clear()
        others.clear()
        return pairs

    def rows(pairs: np.ndarray, both: np.ndarray) -> pa.RecordBatch:
        columns = (pairs // size).astype(np.int32), (pairs % size).astype(np.int32), both
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "both"])

    for batch in batches:
        for held in batch.column(0):
            held = held.values.to_numpy()
            for at, first in enumerate(held[:-1].tolist(), 1):
                firsts.append(first)
                others.append(held[at:])
                gathered += len(held) - at
                if gathered >= PAIRS_AT_ONCE:
                    gathered = 0
                    if len(table):
                        table += np.bincount(taken(), minlength=len(table))
                    else:
                        yield rows(*np.unique(taken(), return_counts=True))
    if firsts:
        pairs, both = np.unique(taken(), return_counts=True)
        if len(table):
            table[pairs] += both
        else:
            yield rows(pairs, both)
    found = np.flatnonzero(table)
    yield rows(found, table[found])


def likeness(held: DataFrame, size: int) -> DataFrame:
    """Rows (a, b, likeness) for products with a common buyer in a catalogue of ``size``, each pair both ways."""
    buyers = held.select(F.explode("held").alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = held.select("held").mapInArrow(partial(_pair_counts, size=size), "a int, b int, both long")
    both = pairs.groupBy("a", "b").agg(F.sum("both").alias("both"))
    of_a, of_b = (buyers.select(F.col("place").alias(side), F.col("buyers").alias(f"with_{side}")) for side in "ab")
    cosine = F.col("both") / F.sqrt(F.col("with_a").cast("double") * F.col("with_b"))
    one_way = both.join(of_a, "a").join(of_b, "b").select("a", "b", cosine.alias("likeness"))
    return one_way.union(one_way.select("b", "a", "likeness"))


def _best(batches: Iterator[pa.RecordBatch], block: Broadcast, first: int, k: int) -> Iterator[pa.RecordBatch]:
    """Of rows (customer_id, held), the ``k`` best products in the block that each customer lacks."""
    table = block.value
    for batch in batches:
        customers, places, scores = [], [], []
        for customer, held in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            held = held.values.to_numpy()
            score = np.zeros(table.shape[1])
            for place in held.tolist():
                score += table[place]
            score = np.round(score, PLACES)
            own = held[(held >= first) & (held < first + table.shape[1])] - first
            score[own] = 0
            # A few searches for the highest score take much less time than sorting all of them.
            for _ in range(min(k, len(score))):
                best = int(score.argmax())
                if score[best] <= 0:
                    break
                customers.append(customer)
                places.append(best + first)
                scores.append(float(score[best]))
                score[best] = 0
        columns = pa.array(customers, pa.int64()), pa.array(places, pa.int32()), pa.array(scores, pa.float64())
        yield pa.RecordBatch.from_arrays(list(columns), ["customer_id", "place", "score"])


def recommend_products(orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Per buyer the ``k`` products with the best scores among those they haven't bought.

    Returns customer_id, rank (from 1; the lower product_id first at a tie), product_id and
    score, rounded to 6 places. Products scoring 0 are left out, so a buyer may have fewer
    rows or none. Products that aren't in ``products`` are ignored.
    """
    spark = orders.sparkSession
    held = checkpointed(baskets(orders, lines, products))
    ids = [row[0] for row in products.select("product_id").distinct().orderBy("product_id").collect()]
    alike = checkpointed(likeness(held, len(ids)))
    width = max(1, BLOCK_CELLS // max(1, len(ids)))
    found = []
    for first in range(0, max(1, len(ids)), width):
        cells = alike.where(F.col("b").between(first, first + width - 1)).toArrow()
        table = np.zeros((len(ids), min(width, len(ids) - first)))
        table[cells["a"].to_numpy(), cells["b"].to_numpy() - first] = cells["likeness"].to_numpy()
        best = partial(_best, block=spark.sparkContext.broadcast(table), first=first, k=k)
        found.append(held.mapInArrow(best, "customer_id long, place int, score double"))
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "place")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(ids)), "place int, product_id long")
    return ranked.join(names, "place").select("customer_id", "rank", "product_id", "score")
