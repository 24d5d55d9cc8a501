"""Baskets of any size, made up for the test."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from basketry.operators import baskets


def test_parts_of_large_baskets_give_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART_PRODUCTS", 7)
    held = {1: range(0, 60), 2: range(20, 50), 3: [1, 2, 3], 4: [2, 3], 5: [9]}
    lines = spark.createDataFrame([(o, p) for o, ps in held.items() for p in ps] * 2, "order_id long, product_id long")
    counts = {}
    for products in held.values():
        for pair in combinations(sorted(products), 2):
            counts[pair] = counts.get(pair, 0) + 1
    got = {(r.product_a, r.product_b): r.orders for r in baskets.basket_pairs_lift(lines).collect()}
    assert got == {pair: n for pair, n in counts.items() if n > 1}


def test_a_large_basket_is_spread_over_tasks(spark):
    size = 20 * baskets.PART_PRODUCTS
    basket = spark.range(size).selectExpr("id - id order_id", "id product_id", f"{size} size")
    pairs = baskets._pairs_across_parts(basket).groupBy(F.spark_partition_id().alias("task")).count()
    counts = [row["count"] for row in pairs.collect()]
    assert sum(counts) == size * (size - 1) // 2 and max(counts) < sum(counts) / 4


def test_tasks_of_few_rows_find_the_same_pairs(spark, monkeypatch):
    lines = spark.range(300).selectExpr("id div 3 order_id", "id % 3 product_id")
    monkeypatch.setattr(baskets, "DISTINCT_TASK_ROWS", 2)
    found = baskets.basket_pairs_lift(lines.union(lines))
    assert {(r.product_a, r.product_b, r.orders, r.support, r.lift) for r in found.collect()} == {
        (0, 1, 100, 1.0, 1.0), (0, 2, 100, 1.0, 1.0), (1, 2, 100, 1.0, 1.0)
    }
