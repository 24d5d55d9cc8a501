"""Purchase intervals: each order's previous order, and mean gaps per customer.

Mean gaps need no per-order window: consecutive gaps telescope, so the sum of a
customer's gaps is last order minus first order.  The statistics are therefore
plain aggregations (min, max, count) whose partial aggregation absorbs a
customer holding a large share of all orders.

The per-order previous order does need an ordered scan within a customer.  To
keep one hot customer from landing in a single task, orders are first ordered
within (customer, hour bucket) partitions, and the previous order of each
bucket's first order comes from a second, much smaller window over one summary
row per customer and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.expressions import (
    SECONDS_PER_DAY,
    calendar_days,
    elapsed_days,
    elapsed_seconds,
    whole_days,
)


def previous_value(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_col: str,
    bucket_unit: str = "hour",
    out: str = "prev_value",
) -> DataFrame:
    """Add ``out``: the ``time_col`` of the previous row within ``key`` ordered by (time_col, tie_col).

    Rows are split into (key, time bucket) groups for the ordered scan, so a
    single key's rows spread over as many tasks as it has buckets.
    """
    bucketed = df.withColumn("_bucket", F.date_trunc(bucket_unit, F.col(time_col)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time_col, tie_col)
    with_local_prev = bucketed.withColumn("_prev_local", F.lag(time_col).over(in_bucket))
    bucket_ends = bucketed.groupBy(key, "_bucket").agg(F.max(time_col).alias("_bucket_last"))
    across_buckets = Window.partitionBy(key).orderBy("_bucket")
    carried = bucket_ends.select(
        key, "_bucket", F.lag("_bucket_last").over(across_buckets).alias("_prev_bucket_last")
    )
    return (
        with_local_prev.join(carried, [key, "_bucket"])
        .withColumn(out, F.coalesce("_prev_local", "_prev_bucket_last"))
        .drop("_bucket", "_prev_local", "_prev_bucket_last")
    )


def order_gaps(orders: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """Each order with the same customer's previous order time and the gap counted three ways.

    Orders are ordered by order_date, then order_id. calendar_days counts date
    boundaries, elapsed_days is seconds / 86,400, whole_days rounds that down.
    """
    with_prev = previous_value(
        orders.select("order_id", "customer_id", "order_date"),
        "customer_id",
        "order_date",
        "order_id",
        bucket_unit=bucket_unit,
        out="prev_order_date",
    )
    return with_prev.select(
        "order_id",
        "customer_id",
        "order_date",
        "prev_order_date",
        calendar_days("prev_order_date", "order_date").alias("calendar_days"),
        elapsed_days("prev_order_date", "order_date").alias("elapsed_days"),
        whole_days("prev_order_date", "order_date").alias("whole_days"),
    )


def customer_gap_sums(orders: DataFrame) -> DataFrame:
    """Per customer with two or more orders: gap_count and the summed gaps.

    Sum of calendar gaps = date(last) - date(first); sum of elapsed gaps in
    seconds = last - first.
    """
    span = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    return span.where(F.col("_orders") >= 2).select(
        "customer_id",
        (F.col("_orders") - 1).cast("bigint").alias("gap_count"),
        calendar_days("_first", "_last").cast("bigint").alias("calendar_total"),
        elapsed_seconds("_first", "_last").alias("seconds_total"),
    )


def purchase_interval_stats(orders: DataFrame) -> DataFrame:
    """Mean gap between consecutive orders per customer with two or more orders, unrounded."""
    sums = customer_gap_sums(orders)
    return sums.select(
        "customer_id",
        "gap_count",
        (F.col("calendar_total") / F.col("gap_count")).alias("avg_calendar_days"),
        (F.col("seconds_total") / F.lit(float(SECONDS_PER_DAY)) / F.col("gap_count")).alias("avg_elapsed_days"),
    )


def purchase_intervals_calendar(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most repeat orders and their mean calendar-day gap.

    ``total_orders`` is the number of gaps, the order count minus one. Sorted by
    total_orders descending, mean gap ascending, customer_id ascending.
    """
    stats = customer_gap_sums(orders).select(
        "customer_id",
        (F.col("calendar_total") / F.col("gap_count")).alias("avg_days_between_orders"),
        F.col("gap_count").alias("total_orders"),
    )
    return stats.orderBy(
        F.col("total_orders").desc(), F.col("avg_days_between_orders").asc(), F.col("customer_id").asc()
    ).limit(k)


def purchase_intervals_elapsed(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most repeat orders and their mean elapsed gap in days to one decimal.

    The mean is rounded half up exactly, in integer arithmetic on seconds:
    round(s / (86400 n), 1) = floor((s + 4320 n) / (8640 n)) / 10 for s >= 0.
    """
    sums = customer_gap_sums(orders)
    tenths = F.floor(
        (F.col("seconds_total") + F.lit(4320) * F.col("gap_count")) / (F.lit(8640) * F.col("gap_count"))
    )
    tenths_exact = F.expr("(seconds_total + 4320 * gap_count) div (8640 * gap_count)")
    rounded = F.when(F.col("seconds_total") >= 0, tenths_exact).otherwise(tenths) / F.lit(10.0)
    stats = sums.select(
        "customer_id",
        rounded.alias("avg_days_between_orders"),
        F.col("gap_count").alias("total_orders"),
    )
    return stats.orderBy(
        F.col("total_orders").desc(), F.col("avg_days_between_orders").asc(), F.col("customer_id").asc()
    ).limit(k)


def repeat_purchase_rate(orders: DataFrame, windows=(30, 60, 90), bucket_unit: str = "hour") -> DataFrame:
    """Share of each first-purchase month's new buyers who order again within N days.

    A buyer's first order is the earliest by (order_date, order_id); the repeat
    is the next order, found as the earliest order that has a previous one in
    ``order_gaps``. "Within N days" means at most N x 86,400 elapsed seconds.
    One row per first-purchase month and window. The rate is NULL until N days have
    passed since the end of the month, because its last buyers may still return.
    """
    gaps = order_gaps(orders, bucket_unit=bucket_unit)
    per_buyer = gaps.groupBy("customer_id").agg(
        F.min("order_date").alias("_first"),
        F.min(
            F.when(
                F.col("prev_order_date").isNotNull(),
                F.struct("order_date", "order_id", elapsed_seconds("prev_order_date", "order_date").alias("s")),
            )
        ).alias("_second"),
    )
    repeat_seconds = F.col("_second.s")
    per_month = per_buyer.groupBy(F.date_format("_first", "yyyy-MM").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("new_buyers"),
        *[F.count_if(repeat_seconds <= F.lit(w * SECONDS_PER_DAY)).alias(f"_r{w}") for w in windows],
    )
    rows = F.array(
        *[
            F.struct(F.lit(w).cast("int").alias("window_days"), F.col(f"_r{w}").cast("bigint").alias("repeat_buyers"))
            for w in windows
        ]
    )
    next_month = F.add_months(F.to_date(F.concat("cohort_month", F.lit("-01"))), 1)
    due = F.date_add(next_month, F.col("window_days")).cast("timestamp_ntz")
    return per_month.select("cohort_month", F.col("new_buyers").cast("bigint").alias("new_buyers"), F.inline(rows)).select(
        "cohort_month",
        "window_days",
        "new_buyers",
        "repeat_buyers",
        F.when(due <= orders.agg(F.max("order_date")).scalar(), F.col("repeat_buyers") / F.col("new_buyers")).alias("repeat_rate"),
    )


def first_orders(orders: DataFrame) -> DataFrame:
    """Each customer's first order (order_date, order_id) as ``first``; the lower id counts at the same second."""
    return orders.groupBy("customer_id").agg(F.min(F.struct("order_date", "order_id")).alias("first"))


def first_waits(orders: DataFrame) -> DataFrame:
    """Per customer, whole days from the first to the second order, and whether there is a second one.

    Without one the wait is still open, and runs to the latest of all orders.
    """
    firsts = first_orders(orders)
    later = orders.join(firsts, "customer_id").where(F.struct("order_date", "order_id") > F.col("first"))
    seconds = later.groupBy("customer_id").agg(F.min("order_date").alias("second"))
    until = F.coalesce("second", orders.agg(F.max("order_date")).scalar())
    return firsts.join(seconds, "customer_id", "left").select(
        "customer_id", whole_days("first.order_date", until).alias("days"), F.col("second").isNotNull().alias("ended")
    )


def second_order_curve(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of new buyers still waiting to order again, per acquisition channel and day (Kaplan-Meier).

    Only registered customers count. Buyers without a second order count as long as they
    have been watched, so recent ones don't pull the share up. Windows run over one row per
    channel and day.
    """
    buyers = first_waits(orders).join(customers.select("customer_id", "acquisition_channel"), "customer_id")
    per_day = buyers.groupBy("acquisition_channel", "days").agg(
        F.count(F.lit(1)).alias("leaving"), F.count_if("ended").alias("reordered")
    )
    channel = Window.partitionBy("acquisition_channel")
    at_risk = F.sum("leaving").over(channel.orderBy(F.col("days").desc()))
    still = F.product(1 - F.col("reordered") / F.col("at_risk")).over(channel.orderBy("days"))
    return (
        per_day.withColumn("at_risk", at_risk)
        .where("reordered > 0")
        .select("acquisition_channel", "days", "at_risk", "reordered", still.alias("share_waiting"))
    )
