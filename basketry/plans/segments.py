"""RFM segmentation jobs over a folder of shop tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import stable_token, work_dir
from basketry.functions.expressions import timestamp_ntz_literal
from basketry.operators import history, rfm
from basketry.sources.tables import ShopTables

log = logging.getLogger(__name__)


def _as_of(t: ShopTables, as_of=None):
    """``as_of``, by default one day after the latest order as stored, which saves a shuffle of all orders."""
    return rfm.default_as_of(t.raw("fact_orders")) if as_of is None else as_of


def rfm_metrics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value of every ordering customer."""
    t = ShopTables(spark, source_dir)
    return rfm.rfm_metrics(t.orders(), t.lines(), _as_of(t, as_of))


def rfm_standardized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-scored RFM of registered customers with orders."""
    t = ShopTables(spark, source_dir)
    return rfm.rfm_standardized(t.customers(), t.orders(), t.lines(), _as_of(t))


def kmeans_centroids(spark: SparkSession, source_dir: str, k: int = 4, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Best-of-restarts k-means centroids on z-scored RFM."""
    points = rfm_standardized(spark, source_dir)
    return rfm.kmeans_centroids(spark, points, k=k, restarts=restarts, seed=seed)


def customer_segmentation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    k: int = 4,
    restarts: int = 10,
    seed: int = 42,
    show: bool = True,
    as_of: datetime | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Segment registered ordering customers and write the customer_segments table.

    The table goes to ``output_dir`` (default: a folder for this source below the
    shared work folder) as Parquet, replacing earlier contents. With
    ``show`` the cluster profile and the segment distribution are logged. With
    ``as_of`` only orders before that time count. ``orders`` may hold the orders from
    ``store_valued_orders``, which several runs can share.
    """
    t = ShopTables(spark, source_dir)
    before = None if as_of is None else F.col("order_date") < timestamp_ntz_literal(as_of)
    if orders is None:
        orders = t.orders(where=before)
    elif before is not None:
        orders = orders.where(before)
    segments = rfm.segment_customers(
        spark, t.customers(), orders, t.lines(), k=k, restarts=restarts, seed=seed, as_of=_as_of(t, as_of)
    )
    run = stable_token(source_dir) if as_of is None else stable_token(source_dir, as_of)
    target = output_dir or default_output(spark, f"customer_segments_{run}")
    segments.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    if show:
        for r in rfm.cluster_profile(written).orderBy("cluster").collect():
            log.info("cluster profile: %s", r.asDict())
        for r in rfm.segment_distribution(written).collect():
            log.info("segment size: %s", r.asDict())
    return written


def segment_migration(spark: SparkSession, source_dir: str, earlier: datetime, later: datetime) -> DataFrame:
    """Segment customers as of two times and count the moves between segments."""
    before, after = (customer_segmentation(spark, source_dir, as_of=at) for at in (earlier, later))
    return rfm.segment_migration(before, after)


def store_valued_orders(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Write every distinct order with the net sum and number of its lines to ``target``, for jobs that go over orders repeatedly."""
    t = ShopTables(spark, source_dir)
    valued = rfm.orders_with_net(t.orders(), t.lines()).select("order_id", "customer_id", "order_date", "net", "line_count")
    valued.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def record_segment_history(
    spark: SparkSession, source_dir: str, history_dir: str, runs: dict[datetime, DataFrame], orders: DataFrame | None = None
) -> DataFrame:
    """Add segmentation runs, by the time each was made as of, to a history and credit orders to its periods.

    Returns and stores, as ``<history_dir>/credited``, each customer's periods with their orders
    and net sales. A later call adds later runs; periods that are closed stay as they are.
    ``orders`` may hold the orders from ``store_valued_orders``.
    """
    for at in sorted(runs):
        history.add_run(spark, history_dir, runs[at], at)
    t = ShopTables(spark, source_dir)
    credited = history.credit_orders(history.read_periods(spark, history_dir), t.orders() if orders is None else orders, t.lines())
    credited.write.mode("overwrite").parquet(f"{history_dir}/credited")
    return spark.read.parquet(f"{history_dir}/credited")


def customer_segment_history(spark: SparkSession, source_dir: str, history_dir: str, times: list[datetime]) -> DataFrame:
    """Segment customers as of each of the given times and keep the history of their segments."""
    orders = store_valued_orders(spark, source_dir, f"{history_dir}/orders")
    runs = {at: customer_segmentation(spark, source_dir, as_of=at, orders=orders) for at in times}
    return record_segment_history(spark, source_dir, history_dir, runs, orders)


def default_output(spark: SparkSession, name: str) -> str:
    """Location of an output table below the shared folder, which all executors can read."""
    return work_dir(spark, "tables", name)
