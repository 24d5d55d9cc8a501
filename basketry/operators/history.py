"""Dated history of each customer's segment, kept run by run, and the orders of each period.

A period lasts from the run that gave a customer a segment to the one that gave them another.
The history is a folder with a part for each run: the periods that it closed, which never
change again, and those still open after it. A run that is repeated writes its own part anew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.expressions import timestamp_ntz_literal, to_amount
from basketry.operators.rfm import orders_with_net
from basketry.sources.paths import child_names

PERIOD = "customer_id long, segment string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def _runs(spark: SparkSession, history_dir: str) -> list[str]:
    """Names of the runs in the history, earliest first."""
    return sorted(name for name in child_names(spark, history_dir) if name.startswith("run="))


def add_run(spark: SparkSession, history_dir: str, segments: DataFrame, at: datetime) -> None:
    """Add a segmentation run (customer_id, segment) made as of ``at``, later than those before it.

    A customer with the same segment as before stays in their period, and so does one whom the
    run doesn't judge.
    """
    name = f"run={at:%Y%m%dT%H%M%S}"
    earlier = [run for run in _runs(spark, history_dir) if run < name]
    before = spark.read.parquet(f"{history_dir}/{earlier[-1]}/open") if earlier else spark.createDataFrame([], PERIOD)
    given = segments.select("customer_id", F.col("segment").alias("given"))
    both = before.join(given, "customer_id", "full")
    moved = F.col("given").isNotNull() & ~F.col("given").eqNullSafe(F.col("segment"))
    now = timestamp_ntz_literal(at)
    closed = both.where(moved & F.col("segment").isNotNull()).select("customer_id", "segment", "valid_from", now.alias("valid_to"))
    still_open = both.select(
        "customer_id",
        F.when(moved, F.col("given")).otherwise(F.col("segment")).alias("segment"),
        F.when(moved, now).otherwise(F.col("valid_from")).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    closed.write.mode("overwrite").parquet(f"{history_dir}/{name}/closed")
    still_open.write.mode("overwrite").parquet(f"{history_dir}/{name}/open")


def read_periods(spark: SparkSession, history_dir: str) -> DataFrame:
    """All periods: those that any run closed, and those open after the last one."""
    runs = _runs(spark, history_dir)
    if not runs:
        return spark.createDataFrame([], PERIOD)
    parts = [f"{history_dir}/{run}/closed" for run in runs] + [f"{history_dir}/{runs[-1]}/open"]
    return spark.read.parquet(*parts)


def credit_orders(periods: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Periods with the number and net value of the orders that their customer placed in them.

    An order meets only its customer's few periods, and is summed up per period before the
    periods without orders are added.
    """
    valued = orders_with_net(orders, lines).select("customer_id", "order_date", "net")
    in_period = (F.col("order_date") >= F.col("valid_from")) & F.coalesce(F.col("order_date") < F.col("valid_to"), F.lit(True))
    sums = (
        valued.join(periods, "customer_id")
        .where(in_period)
        .groupBy("customer_id", "valid_from")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net"))
    )
    return periods.join(sums, ["customer_id", "valid_from"], "left").select(
        "customer_id",
        "valid_from",
        "valid_to",
        "segment",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        to_amount(F.coalesce("net", F.lit(0))).alias("net_sales"),
    )
