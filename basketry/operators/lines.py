"""Order-line operators: net amounts, conforming, quarantine, discount audit, order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import broadcast_if_small
from basketry.functions.expressions import (
    discount_or_default,
    line_gross,
    line_net,
    quantity_or_default,
    round_half_up,
    to_amount,
)
from basketry.schema import AMOUNT, ORDER_ITEMS, conform


def line_net_amounts(lines: DataFrame) -> DataFrame:
    """Each distinct line's net amount ``item_spend``; nothing is dropped.

    Lines whose order or product does not exist are kept; the amount may be
    zero or negative.
    """
    return lines.select(
        "order_item_id", "order_id", "product_id", to_amount(line_net()).alias("item_spend")
    )


def order_sums(lines: DataFrame) -> DataFrame:
    """Per order_id: line_count, gross, discount and net sums of its (distinct) lines.

    Aggregating lines to orders before any join shrinks the join input and keeps
    the per-order work in one partial-then-final aggregation.
    """
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_gross()).alias("gross"),
        F.sum(discount_or_default()).alias("discount"),
        F.sum(line_net()).alias("net"),
    )


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Net spend and line count of every distinct order; 0 for orders without lines.

    Lines whose order_id is not an order are left out.
    """
    sums = order_sums(lines)
    return orders.join(sums, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        to_amount(F.coalesce("net", F.lit(0))).alias("order_spend"),
    )


def conform_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Lines in their declared schema with declared defaults filled, one row per distinct line.

    NULL quantity becomes 1 and NULL discount_amount 0.00; nothing else changes
    and no row is dropped.
    """
    return conform(raw_lines, ORDER_ITEMS).distinct()


def classify_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Conformed distinct lines with ``reason``: NULL when accepted, else the first failed rule.

    Rules, in order: 'orphan_order' when order_id is not an order,
    'unknown_product' when product_id is not a product.
    """
    conformed = conform(lines, ORDER_ITEMS).dropDuplicates(["order_item_id"])
    order_ids = orders.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    product_ids = broadcast_if_small(
        products.select("product_id").distinct().withColumn("_has_product", F.lit(True))
    )
    flagged = conformed.join(order_ids, "order_id", "left").join(product_ids, "product_id", "left")
    reason = (
        F.when(F.col("_has_order").isNull(), F.lit("orphan_order"))
        .when(F.col("_has_product").isNull(), F.lit("unknown_product"))
    )
    return flagged.select(*ORDER_ITEMS.column_names, reason.alias("reason"))


def split_quarantine(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) of lines from ``classify_order_lines``; quarantined rows carry ``reason``."""
    return classified.where(F.col("reason").isNull()).drop("reason"), classified.where(F.col("reason").isNotNull())


def quarantine_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct lines into (accepted, quarantined); quarantined rows carry ``reason``."""
    return split_quarantine(classify_order_lines(lines, orders, products))


def apply_promotions(lines: DataFrame, orders: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """Price each line from the catalogue and its order's promotion.

    unit_price becomes the product's list price and discount_amount
    list price x quantity x the order's discount_pct, rounded half up to cents
    (a NULL rate or an unknown code reads as 0). Lines without an order or a
    known product drop out.
    """
    prices = broadcast_if_small(products.select("product_id", F.col("price").alias("_price")))
    rates = broadcast_if_small(promotions.select("promotion_id", "discount_pct"))
    priced = (
        lines.join(orders.select("order_id", "promotion_id"), "order_id")
        .join(prices, "product_id")
        .join(rates, "promotion_id", "left")
    )
    rate = F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)"))
    return priced.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        F.col("_price").cast("decimal(10,2)").alias("unit_price"),
        round_half_up(F.col("_price") * quantity_or_default() * rate, 2).cast("decimal(10,2)").alias("discount_amount"),
    )


def discount_audit(lines: DataFrame, orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Recompute each line's discount from its order's promotion and flag differences.

    expected = unit_price x quantity x discount_pct rounded half up to cents;
    a NULL rate or an unknown promotion reads as 0. Lines without an order drop out.
    """
    rates = broadcast_if_small(promotions.select("promotion_id", "discount_pct"))
    priced = (
        lines.join(orders.select("order_id", "promotion_id"), "order_id")
        .join(rates, "promotion_id", "left")
    )
    rate = F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)"))
    expected = round_half_up(F.col("unit_price") * quantity_or_default() * rate, 2).cast(AMOUNT)
    recorded = discount_or_default().cast("decimal(10,2)")
    return priced.select(
        "order_item_id",
        "order_id",
        "promotion_id",
        recorded.alias("recorded_discount"),
        expected.alias("expected_discount"),
        (recorded != expected).alias("mismatch"),
    )
