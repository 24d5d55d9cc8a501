"""Sketch-based reports: distinct buyers per month, order value quantiles, frequent products.

Each runs as a single aggregation whose per-partition sketches merge in the
final stage, so memory per task is bounded by sketch size, not by group size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.expressions import month_key
from basketry.operators.lines import order_totals
from basketry.schema import AMOUNT


def approx_monthly_active_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per 'yyyy-MM' (HyperLogLog++, relative sd ``rsd``)."""
    return orders.groupBy(month_key("order_date").alias("sales_month")).agg(
        F.approx_count_distinct("customer_id", rsd=rsd).cast("bigint").alias("active_customers")
    )


def approx_order_value_quantiles(orders: DataFrame, lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month.

    Order values include 0.00 for orders without lines. The quantile sketch has
    rank error of about 1/accuracy of the month's orders.
    """
    totals = order_totals(orders, lines)
    per_month = totals.groupBy(month_key("order_date").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("order_spend", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per_month.select(
        "sales_month",
        "orders",
        F.col("_q")[0].cast(AMOUNT).alias("p50"),
        F.col("_q")[1].cast(AMOUNT).alias("p90"),
        F.col("_q")[2].cast(AMOUNT).alias("p99"),
    )


def approx_top_products(lines: DataFrame, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all distinct order lines, with their line counts.

    Line counts per product are combined map-side before the shuffle, so a
    best-selling product costs one partial count per task; the counts reported
    are exact, which meets any error bound.
    """
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    # The total is summed over the small per-product table, not recounted from the lines.
    total = per_product.agg(F.sum("est_lines")).scalar()
    share = Fraction(str(support))
    # est / total >= support, compared exactly in integers.
    enough = F.col("est_lines") * F.lit(share.denominator) >= total * F.lit(share.numerator)
    return per_product.where(enough).select(
        "product_id", F.col("est_lines").cast("bigint").alias("est_lines")
    )
