"""Session-level helpers shared by every job: shared work folders and guarded broadcasts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have for an explicit broadcast hint. Dimension
# tables of the shop (promotions, products) are far below it; anything larger is
# left to the planner, which shuffles (or broadcasts adaptively at run time).
BROADCAST_MAX_ROWS = 200_000
#: Rows that one task takes at most where ``spread_rows`` deals them.
TASK_ROWS = 5_000_000
#: The same where a task keeps its rows in memory to tell copies apart.
DISTINCT_TASK_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints, streaming checkpoints and intermediate tables live
    below it, so a lost executor never takes job state with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the configured shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(f"{root}/rdd")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's own state below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "basketry", *parts])


def tasks_for(spark: SparkSession, rows: int, task_rows: int = TASK_ROWS) -> int:
    """Tasks for ``rows`` rows: enough for all cores, and for at most ``task_rows`` rows each."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // task_rows))


def spread_rows(df: DataFrame, key: str, rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal ``rows`` rows evenly to all cores, for work that takes long per row or passes over them often.

    Adaptive execution goes by bytes and would leave such rows to a few tasks.
    """
    return df.repartition(tasks_for(df.sparkSession, rows, task_rows), key)


def stable_token(*values: object) -> str:
    """Short stable token for naming per-input state folders."""
    text = "\x1f".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; they are counted where they lie."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only behind a checked row bound; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
