"""Sketch-based reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basketry.functions.expressions import month_key
from basketry.operators import approx
from basketry.operators.lines import order_totals
from basketry.sources.tables import ShopTables


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return ShopTables(spark, str(data_root / "sf0.01"))


def test_active_customers_within_five_percent(shop):
    est = {r[0]: r[1] for r in approx.approx_monthly_active_customers(shop.raw("fact_orders")).collect()}
    exact = {
        r[0]: r[1]
        for r in shop.raw("fact_orders").groupBy(month_key("order_date")).agg(F.count_distinct("customer_id")).collect()
    }
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n, month


def test_order_value_quantiles_within_one_percent_of_rank(shop):
    got = {r["sales_month"]: r for r in approx.approx_order_value_quantiles(shop.orders(), shop.lines()).collect()}
    values = (
        order_totals(shop.orders(), shop.lines())
        .groupBy(month_key("order_date").alias("m"))
        .agg(F.sort_array(F.collect_list("order_spend")).alias("v"))
        .collect()
    )
    for row in values:
        month, ordered = row["m"], row["v"]
        n = len(ordered)
        assert got[month]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = got[month][col]
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks, (month, col)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (month, col)


def test_frequent_products_meet_support(shop):
    lines = shop.lines()
    total = lines.count()
    got = {r[0]: r[1] for r in approx.approx_top_products(lines).collect()}
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").count().collect()}
    for pid, n in exact.items():
        if n >= 0.01 * total:
            assert pid in got and abs(got[pid] - n) <= 0.001 * total
        elif n < 0.009 * total:
            assert pid not in got
