"""Connected components of a table of links, without gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost nothing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest one among them and itself.

    With ``larger`` only neighbours above the node are tied, else those below and the node.
    """
    if larger:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
    else:
        around = links.select(F.col("b").alias("node"), F.col("a").alias("near"))
    least = around.groupBy("node").agg(F.min("near").alias("least"))
    tied = around.join(least, "node")
    if larger:
        tied = tied.where("near > node").select(F.least("least", "node").alias("a"), F.col("near").alias("b"))
    else:
        tied = tied.select(F.col("least").alias("a"), F.col("near").alias("b")).union(least.select("least", "node"))
    return tied.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b) but the roots themselves.

    The root is the smallest node that links reach. Large-star and small-star steps
    alternate until nothing changes, which takes a number of rounds that grows with
    the logarithm of a component's size. Each step is a minimum per node (combined
    before the shuffle) and a join that Spark can split for a node with many links.
    """
    links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    state = None
    while True:
        links = saved(_star(_star(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        state = now
