"""Table profiling: sizes, list-price revenue, mean units per order and previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import broadcast_if_small
from basketry.functions.expressions import discount_or_default, quantity_or_default, to_amount


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table as stored."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def list_price_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with gross_sales = quantity x catalogue price and net_sales = gross - discount.

    A left join: a line with an unknown product keeps NULL sales.
    """
    prices = broadcast_if_small(products.select("product_id", "price"))
    joined = lines.join(prices, "product_id", "left")
    gross = quantity_or_default() * F.col("price")
    return joined.withColumn("gross_sales", gross).withColumn("net_sales", gross - discount_or_default())


def total_net_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum of list-price net sales; lines with an unknown product add nothing; 0.00 when empty."""
    return list_price_sales(lines, products).agg(
        to_amount(F.coalesce(F.sum("net_sales"), F.lit(0))).alias("total_net_revenue")
    )


def avg_items_per_order(lines: DataFrame) -> DataFrame:
    """Mean over orders with lines of the order's total quantity."""
    per_order = lines.groupBy("order_id").agg(F.sum(quantity_or_default()).alias("units"))
    return per_order.agg((F.sum("units") / F.count(F.lit(1))).cast("double").alias("avg_items_per_order"))


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The n rows with the lowest ``key``: a distributed top-n, not a file-order head."""
    return df.orderBy(F.col(key).asc()).limit(n)


def line_figures(lines: DataFrame, products: DataFrame) -> DataFrame:
    """List-price net revenue and mean units per order from one pass over the lines.

    Lines are summed per order first (units, and list-price net of lines with a
    known product), then once more over all orders.
    """
    per_order = list_price_sales(lines, products).groupBy("order_id").agg(
        F.sum(quantity_or_default()).alias("units"),
        F.sum("net_sales").alias("net"),
    )
    return per_order.agg(
        to_amount(F.coalesce(F.sum("net"), F.lit(0))).alias("total_net_revenue"),
        (F.sum("units") / F.count(F.lit(1))).cast("double").alias("avg_items_per_order"),
    )


def eda_report(
    spark: SparkSession,
    raw_tables: dict[str, DataFrame],
    lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """One row: raw row counts of the five tables, list-price net revenue, mean units per order.

    ``raw_tables`` are as stored (repeated rows count); ``lines`` are the
    distinct order lines. Row counts are scalar subqueries answered from file
    footers; both line figures come from a single pass.
    """
    counts = {name: df.agg(F.count(F.lit(1))).scalar() for name, df in raw_tables.items()}
    figures = line_figures(lines, products)
    return figures.select(
        counts["dim_promotions"].cast("bigint").alias("promotions_rows"),
        counts["dim_products"].cast("bigint").alias("products_rows"),
        counts["dim_customers"].cast("bigint").alias("customers_rows"),
        counts["fact_orders"].cast("bigint").alias("orders_rows"),
        counts["fact_order_items"].cast("bigint").alias("order_items_rows"),
        "total_net_revenue",
        "avg_items_per_order",
    )
