"""Sketch-based report jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import approx
from basketry.sources.tables import ShopTables


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per month."""
    return approx.approx_monthly_active_customers(ShopTables(spark, source_dir).raw("fact_orders"))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order value quantiles per month."""
    t = ShopTables(spark, source_dir)
    return approx.approx_order_value_quantiles(t.orders(), t.lines())


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of order lines."""
    return approx.approx_top_products(ShopTables(spark, source_dir).lines())
