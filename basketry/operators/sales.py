"""Sales reports: monthly sales and growth, product rankings, promotions, margins, regions, cohorts.

Every report pre-aggregates order lines to one row per order before joining
orders, and orders to one row per customer (or customer and month) before
joining customers.  A hot customer (the shared guest checkout account) is then
absorbed by partial aggregation instead of landing in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import broadcast_if_small
from basketry.functions.expressions import (
    line_net,
    month_key,
    months_between_keys,
    rounded_ratio,
    quantity_or_default,
    round_half_up,
    safe_ratio,
    to_amount,
)
from basketry.operators.lines import order_sums
from basketry.schema import AMOUNT


def orders_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders that have at least one line, with their line sums (inner join on order_id).

    Orders that come with ``net`` and ``line_count`` (``rfm.orders_with_net``) aren't summed up again.
    """
    if {"net", "line_count"} <= set(orders.columns):
        return orders.where(F.col("line_count").isNotNull())
    return orders.join(order_sums(lines), "order_id")


def monthly_net_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Net sales per 'yyyy-MM' of order_date; months without joined lines are absent."""
    return (
        orders_with_lines(orders, lines)
        .groupBy(month_key("order_date").alias("sales_month"))
        .agg(to_amount(F.sum("net")).alias("net_sales"))
    )


def growth_over_previous(df: DataFrame, partition: list[str], order: str, value: str) -> DataFrame:
    """Add current, previous and percent growth for ``value`` along ``order`` within ``partition``.

    The previous row is the previous one that exists: gaps are skipped, not
    filled. Growth comes from unrounded values and is NULL when the previous
    value is NULL or 0; the three outputs are rounded half up to 2 places.
    The window runs over already-aggregated rows (one per month and group).
    """
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    prev = F.lag(value).over(w)
    return df.select(
        *partition,
        order,
        round_half_up(F.col(value), 2).cast(AMOUNT).alias("current_month_sales"),
        round_half_up(prev, 2).cast(AMOUNT).alias("previous_month_sales"),
        rounded_ratio((F.col(value) - prev) * 100, prev).cast(AMOUNT).alias("mom_growth_pct"),
    )


def monthly_sales_growth(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each month's net sales, the previous month with sales, and the percent change.

    The unpartitioned window sees one row per month, a size fixed by the time span.
    """
    return growth_over_previous(monthly_net_sales(orders, lines), [], "sales_month", "net_sales")


def product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units and net revenue per category and product name, exactly as stored.

    Lines with an unknown product drop out; product ids sharing a category and
    a name merge into one row. The catalogue side is broadcast behind a size check.
    """
    catalogue = broadcast_if_small(products.select("product_id", "category", "product_name"))
    return (
        lines.join(catalogue, "product_id")
        .groupBy("category", "product_name")
        .agg(
            F.sum(quantity_or_default()).cast("bigint").alias("total_units_sold"),
            to_amount(F.sum(line_net())).alias("total_revenue"),
        )
    )


def top_ranks_per_group(df: DataFrame, group: str, measure: str, n: int, rank_name: str) -> DataFrame:
    """Rows whose dense rank within ``group`` by ``measure`` (highest first) is at most n; ties kept."""
    w = Window.partitionBy(group).orderBy(F.col(measure).desc())
    return df.withColumn(rank_name, F.dense_rank().over(w)).where(F.col(rank_name) <= n)


def top_products_by_category(lines: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The n best-selling product names per category by units, ties kept (dense rank)."""
    ranked = top_ranks_per_group(product_sales(lines, products), "category", "total_units_sold", n, "sales_rank")
    return ranked.select(
        "category",
        "product_name",
        "total_units_sold",
        round_half_up("total_revenue", 2).cast(AMOUNT).alias("total_revenue"),
        F.col("sales_rank").cast("int").alias("sales_rank"),
    )


def promotion_performance(orders: DataFrame, lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Orders, gross sales, discounts and net sales per promotion code found on orders.

    Orders without lines count as orders with 0.00 sales; a code missing from
    the promotion table keeps a NULL name.
    """
    per_order = orders.join(order_sums(lines), "order_id", "left")
    per_code = per_order.groupBy("promotion_id").agg(
        F.count(F.lit(1)).alias("orders"),
        to_amount(F.coalesce(F.sum("gross"), F.lit(0))).alias("gross_sales"),
        to_amount(F.coalesce(F.sum("discount"), F.lit(0))).alias("discount_total"),
    )
    names = broadcast_if_small(promotions.select("promotion_id", "promo_name"))
    return per_code.join(names, "promotion_id", "left").select(
        "promotion_id",
        "promo_name",
        "orders",
        "gross_sales",
        "discount_total",
        to_amount(F.col("gross_sales") - F.col("discount_total")).alias("net_sales"),
        safe_ratio("discount_total", "gross_sales").alias("discount_share"),
    )


def product_margin_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, net revenue, cost of goods and gross margin per category."""
    catalogue = broadcast_if_small(products.select("product_id", "category", "cost"))
    per_category = (
        lines.join(catalogue, "product_id")
        .groupBy("category")
        .agg(
            F.sum(quantity_or_default()).cast("bigint").alias("units"),
            to_amount(F.sum(line_net())).alias("net_revenue"),
            to_amount(F.sum(quantity_or_default() * F.col("cost"))).alias("cost_of_goods"),
        )
    )
    margin = to_amount(F.col("net_revenue") - F.col("cost_of_goods"))
    return per_category.select(
        "category",
        "units",
        "net_revenue",
        "cost_of_goods",
        margin.alias("gross_margin"),
        (safe_ratio(margin, "net_revenue") * F.lit(100.0)).alias("margin_pct"),
    )


def customer_order_sums(orders: DataFrame, lines: DataFrame, *extra_keys) -> DataFrame:
    """Per customer (and any extra keys): orders with lines, their lines and net sum."""
    return (
        orders_with_lines(orders, lines)
        .groupBy("customer_id", *extra_keys)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("line_count").alias("lines"),
            F.sum("net").alias("net"),
        )
    )


def revenue_by_region_channel(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Buying customers, orders and net revenue per region and acquisition channel as stored.

    Inner joins throughout: buyers missing from the customer table and orders
    without lines drop out. A NULL region is a group of its own.
    """
    per_customer = customer_order_sums(orders, lines)
    profile = customers.select("customer_id", "region", "acquisition_channel")
    return (
        per_customer.join(profile, "customer_id")
        .groupBy("region", "acquisition_channel")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("orders").cast("bigint").alias("orders"),
            to_amount(F.sum("net")).alias("net_revenue"),
        )
        .withColumn("revenue_per_customer", safe_ratio("net_revenue", "customers"))
    )


def signup_cohort_revenue(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Active customers and net sales per sign-up month cohort and order month."""
    per_customer_month = customer_order_sums(
        orders, lines, month_key("order_date").alias("order_month")
    )
    cohorts = customers.select("customer_id", "sign_up_date")
    joined = per_customer_month.join(cohorts, "customer_id").withColumn(
        "cohort_month", month_key("sign_up_date")
    )
    return (
        joined.groupBy("cohort_month", "order_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            to_amount(F.sum("net")).alias("net_sales"),
        )
        .select(
            "cohort_month",
            "order_month",
            months_between_keys(
                F.to_date(F.concat("order_month", F.lit("-01"))),
                F.to_date(F.concat("cohort_month", F.lit("-01"))),
            ).alias("months_since_signup"),
            "active_customers",
            "net_sales",
        )
    )


def category_monthly_sales_growth(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Month-over-month net sales growth within each product category."""
    catalogue = broadcast_if_small(products.select("product_id", "category"))
    monthly = (
        lines.join(orders.select("order_id", "order_date"), "order_id")
        .join(catalogue, "product_id")
        .groupBy("category", month_key("order_date").alias("sales_month"))
        .agg(F.sum(line_net()).alias("net_sales"))
    )
    return growth_over_previous(monthly, ["category"], "sales_month", "net_sales")


def segment_revenue(customer_segments: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers, net revenue and mean line value per customer segment, highest revenue first.

    ``customer_segments`` has one row per customer: customer_id and
    customer_segment (NULL allowed, and a group of its own). Only customers with
    an order line count; the mean is per line, not per order.
    """
    per_customer = customer_order_sums(orders, lines)
    joined = per_customer.join(customer_segments.select("customer_id", "customer_segment"), "customer_id")
    return (
        joined.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("net").alias("_net"),
            F.sum("lines").alias("_lines"),
        )
        .select(
            "customer_segment",
            "total_customers",
            round_half_up("_net", 2).cast(AMOUNT).alias("total_revenue"),
            rounded_ratio("_net", "_lines").cast(AMOUNT).alias("avg_order_item_value"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("customer_segment").asc_nulls_last())
    )
