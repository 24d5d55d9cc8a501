"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import DISTINCT_TASK_ROWS, spread_rows
from basketry.operators.rfm import checkpointed

#: A larger basket is cut into parts of about this size, whose pairs are formed by tasks of their own.
PART_PRODUCTS = 1000


def _pairs(baskets: DataFrame) -> DataFrame:
    """All pairs (product_a, product_b), a < b, in rows (order_id, product_id) of baskets that fit in one task."""
    held = baskets.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("held")).where(F.size("held") > 1)
    each = held.select("held", F.posexplode("held").alias("at", "product_a"))
    return each.select("product_a", F.explode(F.slice("held", F.col("at") + 2, F.size("held"))).alias("product_b"))


def _pairs_across_parts(baskets: DataFrame) -> DataFrame:
    """The same for large baskets, given with their ``size``: every part meets itself and every later one.

    Each product is sent once for each part that its own meets, so a task holds two parts.
    """
    cuts = F.ceil(F.col("size") / PART_PRODUCTS)
    parts = baskets.withColumn("cuts", cuts).withColumn("part", F.pmod(F.xxhash64("product_id"), "cuts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1))
    met = parts.select("order_id", "product_id", "part", other.alias("other")).select(
        "order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "product_id"
    )
    of_part = [F.collect_list(F.when(F.col("part") == F.col(side), F.col("product_id"))).alias(f"{side}_held") for side in ("low", "high")]
    # The pairs are many more than the rows that are sent, so small partitions must not be merged.
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = met.repartition(tasks, "order_id", "low", "high")
    meetings = spread.groupBy("order_id", "low", "high").agg(*of_part)
    left = meetings.select("low", "high", F.explode("low_held").alias("left"), "high_held")
    both = left.select("low", "high", "left", F.explode("high_held").alias("right"))
    # A part that meets itself has each pair both ways.
    once = both.where("low < high or left < right")
    return once.select(F.least("left", "right").alias("product_a"), F.greatest("left", "right").alias("product_b"))


def basket_pairs_lift(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Support and lift of every pair of products found together in ``min_orders`` orders or more.

    A basket is the set of products on an order's lines, so repeated rows and repeated
    products count once. Products in fewer than ``min_orders`` baskets can't be part of
    such a pair and are left out before pairs are formed; every basket still counts in
    full. Pairs are counted per task before the shuffle, and those of a very large basket are
    formed by many tasks.
    """
    # Dealt out by order, so that a task keeps few rows and each basket is in one place.
    sold = spread_rows(lines.select("order_id", "product_id"), "order_id", lines.count(), DISTINCT_TASK_ROWS).distinct()
    n_baskets = sold.agg(F.count_distinct("order_id")).scalar()
    products = sold.groupBy("product_id").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= min_orders)
    baskets = sold.join(products.select("product_id"), "product_id", "left_semi")
    large = checkpointed(sold.groupBy("order_id").agg(F.count("*").alias("size")).where(F.col("size") > PART_PRODUCTS))
    if large.take(1):
        pairs = _pairs(baskets.join(large, "order_id", "left_anti")).union(_pairs_across_parts(baskets.join(large, "order_id")))
    else:
        pairs = _pairs(baskets)
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    a = products.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("with_a"))
    b = products.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("with_b"))
    orders = F.col("orders").cast("double")
    return counted.join(a, "product_a").join(b, "product_b").select(
        "product_a",
        "product_b",
        "orders",
        (orders / n_baskets).alias("support"),
        (orders * n_baskets / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"),
    )
