"""Clusters of embeddings around centroids, in whole numbers, so that every run gives the same ones.

Each component x becomes the integer floor(256 * x). In every round a vantage-point tree
over the centroids is built anew and broadcast. Tasks search it for each of their vectors
and send on only sums per cluster, so a cluster with most vectors is no heavier than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.links import saved
from basketry.llm.vantage_tree import LARGEST_COMPONENT, VantageTree

SCALE = 256


def _to_integers(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, vector) as (id, point), without vectors that can't be compared."""
    for batch in batches:
        batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), width))
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        with np.errstate(over="ignore"):
            points = np.floor(values * SCALE)
        usable = (np.abs(points) < LARGEST_COMPONENT).all(axis=1)
        flat = pa.array(points[usable].astype(np.int32).ravel())
        starts = pa.array(np.arange(usable.sum() + 1, dtype=np.int32) * width)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).filter(pa.array(usable)), pa.ListArray.from_arrays(starts, flat)], ["id", "point"]
        )


def _points(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width).astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch], tree: Broadcast) -> Iterator[pa.RecordBatch]:
    """The sum of each component over each cluster's points; a last component counts them."""
    centroids = tree.value.points
    k, width = centroids.shape
    total = np.zeros((k, width + 1), dtype=np.int64)
    for batch in batches:
        points = _points(batch.column(0), width)
        cluster, _ = tree.value.nearest(points)
        order = np.argsort(cluster, kind="stable")
        present, first = np.unique(cluster[order], return_index=True)
        if len(present):
            total[present, :width] += np.add.reduceat(points[order], first, axis=0)
            total[:, width] += np.bincount(cluster, minlength=k)
    held = np.flatnonzero(total[:, width])
    rows = [np.repeat(held, width + 1), np.tile(np.arange(width + 1), len(held)), total[held].ravel()]
    yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["cluster", "component", "total"])


def _assign(batches: Iterator[pa.RecordBatch], tree: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster, distance = tree.value.nearest(_points(batch.column(1), tree.value.points.shape[1]))
        columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after a round: the rounded-down mean of the points nearest to each, if any."""
    width = centroids.shape[1]
    tree = points.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    sums = points.select("point").mapInArrow(partial(_sums, tree=tree), "cluster long, component long, total long")
    totals = np.zeros((len(centroids), width + 1), dtype=object)
    # At most one row for each component of each centroid reaches the driver.
    for row in sums.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        totals[row[0], row[1]] = int(row[2])
    moved = centroids.copy()
    for cluster in np.flatnonzero(totals[:, width]):
        moved[cluster] = [total // totals[cluster, width] for total in totals[cluster, :width]]
    tree.unpersist()
    return moved


def cluster_vectors(
    table: DataFrame,
    k: int = 40,
    rounds: int = 5,
    width: int = 64,
    seed: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Assign vectors to the nearest of ``k`` centroids after ``rounds`` rounds of moving these.

    The first centroids are the vectors whose ids, hashed with ``seed``, come first; rows
    without an id come last. Centroids are numbered from 0, and at a tie the smaller number
    is taken. A centroid without vectors stays where it is.

    Returns for each vector the id column, ``cluster``, ``distance`` (squared, in units of
    1/256), ``cluster_inertia`` and ``inertia`` (that distance summed over the cluster and over
    all) and ``centroid`` (an array of ``width`` integers). Left out are vectors that are null,
    of another width, or hold a component that is null, not finite or 2**19 or more in size.
    Repeated rows count each time. With fewer vectors than ``k`` there are fewer centroids;
    an empty table gives an empty result. Other columns are not read.
    """
    spark = table.sparkSession
    source = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    id_type = source.schema["id"].dataType.simpleString()
    points = saved(source.mapInArrow(partial(_to_integers, width=width), f"id {id_type}, point array<int>"))

    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(rank.asc_nulls_last(), "point").limit(k).select("point").collect()
    centroids = np.array([row[0] for row in first], dtype=np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        centroids = _moved(points, centroids)

    tree = spark.sparkContext.broadcast(VantageTree(centroids))
    placed = saved(points.mapInArrow(partial(_assign, tree=tree), f"id {id_type}, cluster int, distance long"))
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    ends = spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<int>")
    clusters = inertia.join(ends, "cluster").withColumn("inertia", placed.agg(F.sum("distance")).scalar())
    # There are at most k clusters.
    return placed.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
