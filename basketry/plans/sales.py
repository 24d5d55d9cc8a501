"""Sales, line and interval jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import baskets, intervals, lines, promotions, sales
from basketry.sources.tables import ShopTables


def line_net_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order line's net amount."""
    return lines.line_net_amounts(ShopTables(spark, source_dir).lines())


def conform_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines in the declared schema with declared defaults filled."""
    return lines.conform_order_lines(ShopTables(spark, source_dir).raw("fact_order_items"))


def discount_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recomputed versus recorded discount of every line whose order exists."""
    t = ShopTables(spark, source_dir)
    return lines.discount_audit(t.lines(), t.orders(), t.promotions())


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net spend and line count of every order."""
    t = ShopTables(spark, source_dir)
    return lines.order_totals(t.orders(), t.lines())


def monthly_net_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per calendar month."""
    t = ShopTables(spark, source_dir)
    return sales.monthly_net_sales(t.orders(), t.lines())


def monthly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month net sales growth."""
    t = ShopTables(spark, source_dir)
    return sales.monthly_sales_growth(t.orders(), t.lines())


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and net revenue per category and product name."""
    t = ShopTables(spark, source_dir)
    return sales.product_sales(t.lines(), t.products())


def top_products_by_category(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The n best-selling product names per category, ties kept."""
    t = ShopTables(spark, source_dir)
    return sales.top_products_by_category(t.lines(), t.products(), n)


def promotion_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and sales per promotion code."""
    t = ShopTables(spark, source_dir)
    return sales.promotion_performance(t.orders(), t.lines(), t.promotions())


def product_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue, cost of goods and margin per category."""
    t = ShopTables(spark, source_dir)
    return sales.product_margin_by_category(t.lines(), t.products())


def revenue_by_region_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers, orders and revenue per region and channel."""
    t = ShopTables(spark, source_dir)
    return sales.revenue_by_region_channel(t.customers(), t.orders(), t.lines())


def signup_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers and net sales per sign-up cohort and order month."""
    t = ShopTables(spark, source_dir)
    return sales.signup_cohort_revenue(t.customers(), t.orders(), t.lines())


def category_monthly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month growth within each category."""
    t = ShopTables(spark, source_dir)
    return sales.category_monthly_sales_growth(t.orders(), t.lines(), t.products())


def order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's previous order by the same customer and the gap."""
    return intervals.order_gaps(ShopTables(spark, source_dir).orders())


def purchase_interval_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean gaps per repeat customer."""
    return intervals.purchase_interval_stats(ShopTables(spark, source_dir).orders())


def purchase_intervals_calendar(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top repeat customers with mean calendar-day gap."""
    return intervals.purchase_intervals_calendar(ShopTables(spark, source_dir).orders(), k)


def purchase_intervals_elapsed(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top repeat customers with mean elapsed-day gap to one decimal."""
    return intervals.purchase_intervals_elapsed(ShopTables(spark, source_dir).orders(), k)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase month's new buyers who return within 30, 60 and 90 days."""
    return intervals.repeat_purchase_rate(ShopTables(spark, source_dir).orders())


def basket_pairs_lift(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    """Products bought together in ``min_orders`` orders or more, with support and lift."""
    return baskets.basket_pairs_lift(ShopTables(spark, source_dir).raw("fact_order_items"), min_orders)


def second_order_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of new buyers still waiting to order again, per acquisition channel and day."""
    t = ShopTables(spark, source_dir)
    return intervals.second_order_curve(t.customers(), t.orders())


def promotion_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each promotion code changes an order's value, against like orders without a code."""
    t = ShopTables(spark, source_dir)
    return promotions.promotion_effect(t.customers(), t.orders(), t.lines())
