"""Streaming order ingestion and incrementally maintained order reports.

Orders and order lines arrive as two file streams, unioned into one tagged
stream so each micro-batch sees both.  Per batch:

1. new orders and new lines are the batch rows whose key is not stored yet
   (de-duplicated against the stored order and line tables);
2. contributions are computed only for what is new: new lines joined to all
   orders known so far, plus lines stored earlier whose order is new.  A line
   that arrived before its order is thus counted exactly once, when the order
   arrives, and a late order updates the month of its order_date;
3. the batch's contributions are written as one part; the report is the sum
   of the last total and the parts since then, a small aggregation.

Stored tables are read only within the batch's order_id range, which Parquet
statistics turn into file skipping because order ids grow with time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.expressions import line_net, month_key, to_amount
from basketry.schema import ORDER_ITEMS, ORDERS
from basketry.sources.merge import insert_new_rows, key_bounds, read_target, within
from basketry.streaming.common import parquet_stream, read_sums, start, tag, write_sums, writer_name

ORDER_COLUMNS = [(c.name, c.dtype.simpleString()) for c in ORDERS.columns]
LINE_COLUMNS = [(c.name, c.dtype.simpleString()) for c in ORDER_ITEMS.columns]
UNION_COLUMNS = ORDER_COLUMNS + [c for c in LINE_COLUMNS if c[0] not in dict(ORDER_COLUMNS)]


def ingest_orders(
    spark: SparkSession,
    orders_path: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream orders into a de-duplicated order table at ``target``.

    Each order_id is written once however often and however late it arrives.
    Returns the running query.
    """

    writer = writer_name(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = insert_new_rows(spark, batch.select(*ORDERS.column_names), target, "order_id", batch_id, writer)
        new.unpersist()

    stream = parquet_stream(spark, orders_path, ORDERS.struct, max_files_per_trigger)
    return start(stream, handle, checkpoint, available_now)


def read_order_table(spark: SparkSession, target: str) -> DataFrame:
    """The ingested order table (declared columns)."""
    df = read_target(spark, target)
    if df is None:
        return spark.createDataFrame([], ORDERS.struct)
    return df.select(*ORDERS.column_names)


def _order_and_line_stream(spark, orders_path, lines_path, max_files_per_trigger):
    orders = tag(parquet_stream(spark, orders_path, ORDERS.struct, max_files_per_trigger), "o", UNION_COLUMNS)
    lines = tag(parquet_stream(spark, lines_path, ORDER_ITEMS.struct, max_files_per_trigger), "l", UNION_COLUMNS)
    return orders.unionByName(lines)


def new_orders_and_lines(spark: SparkSession, batch: DataFrame, state_dir: str, batch_id: int, writer: str):
    """Insert the batch's new orders and lines into the stored tables; return the new rows and context.

    Returns (new_orders, new_lines, orders_for_new_lines, lines_for_new_orders):
    the last two are the stored rows (from earlier batches) that can pair with
    the new rows, restricted to the new rows' order_id range.
    """
    orders_b = batch.where(F.col("_kind") == "o").select(*ORDERS.column_names)
    lines_b = batch.where(F.col("_kind") == "l").select(*ORDER_ITEMS.column_names)
    new_orders = insert_new_rows(spark, orders_b, f"{state_dir}/orders", "order_id", batch_id, writer)
    new_lines = insert_new_rows(spark, lines_b, f"{state_dir}/lines", "order_item_id", batch_id, writer)
    stored_orders = read_target(spark, f"{state_dir}/orders", before=batch_id, writer=writer)
    stored_lines = read_target(spark, f"{state_dir}/lines", before=batch_id, writer=writer)
    orders_known = within(stored_orders, "order_id", key_bounds(new_lines, "order_id"))
    orders_known = new_orders if orders_known is None else orders_known.select(*ORDERS.column_names).unionByName(new_orders)
    earlier_lines = within(stored_lines, "order_id", key_bounds(new_orders, "order_id"))
    return new_orders, new_lines, orders_known, earlier_lines


def line_contributions(new_orders, new_lines, orders_known, earlier_lines) -> DataFrame:
    """(order columns, line net) for every line newly paired with its order in this batch."""
    order_cols = orders_known.select("order_id", "customer_id", "order_date")
    fresh = new_lines.join(order_cols, "order_id").select("order_id", "customer_id", "order_date", line_net().alias("net"))
    if earlier_lines is None:
        return fresh
    late = earlier_lines.select(*ORDER_ITEMS.column_names).join(
        new_orders.select("order_id", "customer_id", "order_date"), "order_id"
    ).select("order_id", "customer_id", "order_date", line_net().alias("net"))
    return fresh.unionByName(late)


def _add_months(parts: DataFrame) -> DataFrame:
    return parts.groupBy("sales_month").agg(F.sum("net_sales").alias("net_sales"))


def maintain_monthly_net_sales(
    spark: SparkSession,
    orders_path: str,
    lines_path: str,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep monthly net sales current from order and line streams; returns the running query."""

    writer = writer_name(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_orders, new_lines, orders_known, earlier_lines = new_orders_and_lines(
            spark, batch, state_dir, batch_id, writer
        )
        try:
            contrib = line_contributions(new_orders, new_lines, orders_known, earlier_lines)
            part = _add_months(contrib.select(month_key("order_date").alias("sales_month"), F.col("net").alias("net_sales")))
            write_sums(part, f"{state_dir}/monthly_parts", writer, batch_id, _add_months)
        finally:
            new_orders.unpersist()
            new_lines.unpersist()

    stream = _order_and_line_stream(spark, orders_path, lines_path, max_files_per_trigger)
    return start(stream, handle, checkpoint, available_now)


def read_monthly_net_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current monthly net sales."""
    parts = read_sums(spark, f"{state_dir}/monthly_parts")
    if parts is None:
        return spark.createDataFrame([], "sales_month string, net_sales decimal(38,2)")
    return _add_months(parts).select("sales_month", to_amount(F.col("net_sales")).alias("net_sales"))


def _add_customers(parts: DataFrame) -> DataFrame:
    return parts.groupBy("customer_id").agg(
        F.max("last_order_date").alias("last_order_date"), F.sum("orders").alias("orders"), F.sum("net").alias("net")
    )


def maintain_customer_rfm(
    spark: SparkSession,
    orders_path: str,
    lines_path: str,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep each customer's last order time, order count and spend current; returns the running query."""

    writer = writer_name(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_orders, new_lines, orders_known, earlier_lines = new_orders_and_lines(
            spark, batch, state_dir, batch_id, writer
        )
        try:
            spend = line_contributions(new_orders, new_lines, orders_known, earlier_lines).select(
                "customer_id", F.lit(None).cast("timestamp_ntz").alias("last_order_date"),
                F.lit(0).cast("bigint").alias("orders"), F.col("net")
            )
            counted = new_orders.select(
                "customer_id", F.col("order_date").alias("last_order_date"),
                F.lit(1).cast("bigint").alias("orders"), F.lit(0).cast("decimal(10,2)").alias("net")
            )
            write_sums(_add_customers(counted.unionByName(spend)), f"{state_dir}/rfm_parts", writer, batch_id, _add_customers)
        finally:
            new_orders.unpersist()
            new_lines.unpersist()

    stream = _order_and_line_stream(spark, orders_path, lines_path, max_files_per_trigger)
    return start(stream, handle, checkpoint, available_now)


def read_customer_rfm(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current per-customer last order time, order count and spend."""
    parts = read_sums(spark, f"{state_dir}/rfm_parts")
    if parts is None:
        return spark.createDataFrame(
            [], "customer_id bigint, last_order_date timestamp_ntz, frequency bigint, monetary decimal(38,2)"
        )
    return _add_customers(parts).select(
        "customer_id",
        "last_order_date",
        F.col("orders").cast("bigint").alias("frequency"),
        to_amount(F.coalesce("net", F.lit(0))).alias("monetary"),
    )
