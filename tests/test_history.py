"""Segment histories and recommendations on rows made up for the test."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal as D

import pyarrow as pa
import pytest

from basketry.operators import history, recommendations, rfm, sales
from basketry.plans import segments
from basketry.sources.tables import ShopTables

FIRST, SECOND, THIRD = datetime(2025, 4, 1), datetime(2025, 7, 1), datetime(2025, 10, 1)


def _run(spark, segments):
    return spark.createDataFrame(list(segments.items()), "customer_id long, segment string")


def _periods(spark, folder):
    return {(r.customer_id, r.segment, r.valid_from, r.valid_to) for r in history.read_periods(spark, folder).collect()}


def test_runs_close_periods_once(spark, tmp_path):
    folder = str(tmp_path)
    assert _periods(spark, folder) == set()
    history.add_run(spark, folder, _run(spark, {1: "a", 2: "a"}), FIRST)
    history.add_run(spark, folder, _run(spark, {1: "b", 2: "a", 3: "a"}), SECOND)
    closed = {(1, "a", FIRST, SECOND)}
    assert _periods(spark, folder) == closed | {(1, "b", SECOND, None), (2, "a", FIRST, None), (3, "a", SECOND, None)}
    # A repeated run changes nothing; customers whom a run leaves out keep their segment.
    for _ in range(2):
        history.add_run(spark, folder, _run(spark, {1: "a", 2: "a"}), THIRD)
        assert _periods(spark, folder) == closed | {
            (1, "b", SECOND, THIRD), (1, "a", THIRD, None), (2, "a", FIRST, None), (3, "a", SECOND, None),
        }


def test_orders_count_where_they_fall(spark):
    periods = spark.createDataFrame([(1, "a", FIRST, SECOND), (1, "b", SECOND, None), (2, "a", FIRST, None)], history.PERIOD)
    placed = [(1, 1, datetime(2025, 3, 31)), (2, 1, FIRST), (3, 1, SECOND), (4, 1, THIRD), (5, 9, THIRD)]
    orders = spark.createDataFrame(placed, "order_id long, customer_id long, order_date timestamp_ntz")
    lines = spark.createDataFrame(
        [(k, k, None, D("2.50"), None) for k in (1, 3, 4)],
        "order_item_id long, order_id long, quantity int, unit_price decimal(10,2), discount_amount decimal(10,2)",
    )
    got = {(r.customer_id, r.segment): (r.orders, r.net_sales) for r in history.credit_orders(periods, orders, lines).collect()}
    assert got == {(1, "a"): (1, D("0.00")), (1, "b"): (2, D("5.00")), (2, "a"): (0, D("0.00"))}


def test_segment_revenue_takes_orders_with_their_sums(spark, small_dir):
    t = ShopTables(spark, small_dir)
    segments = t.customers().selectExpr("customer_id", "acquisition_channel customer_segment")
    valued = rfm.orders_with_net(t.orders(), t.lines())
    found = [sales.segment_revenue(segments, orders, t.lines()).collect() for orders in (t.orders(), valued)]
    assert found[0] == found[1] and len(found[0]) > 1


def test_blocks_of_products_give_the_same_recommendations(spark, small_dir, monkeypatch):
    t = ShopTables(spark, small_dir)
    few = t.products().orderBy("product_id").limit(50)
    tables = t.orders(), t.lines(), few
    whole = sorted(map(tuple, recommendations.recommend_products(*tables).collect()))
    monkeypatch.setattr(recommendations, "BLOCK_CELLS", 50 * 21)
    assert whole and sorted(map(tuple, recommendations.recommend_products(*tables).collect())) == whole
    assert recommendations.recommend_products(t.orders(), t.lines(), few.limit(0)).count() == 0


def test_orders_that_carry_their_net_sum_are_credited_without_lines(spark):
    periods = spark.createDataFrame([(1, "a", FIRST, None)], history.PERIOD)
    placed = [(1, 1, SECOND, D("2.50")), (2, 1, THIRD, None)]
    orders = spark.createDataFrame(placed, "order_id long, customer_id long, order_date timestamp_ntz, net decimal(12,2)")
    lines = spark.createDataFrame(
        [(1, 1, 9, D("2.50"), None)],
        "order_item_id long, order_id long, quantity int, unit_price decimal(10,2), discount_amount decimal(10,2)",
    )
    (row,) = history.credit_orders(periods, orders, lines).collect()
    assert (row.orders, row.net_sales) == (2, D("2.50"))


@pytest.mark.parametrize("cells", [100, 1])
def test_pairs_of_a_basket_are_counted_in_the_task(monkeypatch, cells):
    monkeypatch.setattr(recommendations, "BLOCK_CELLS", cells)
    monkeypatch.setattr(recommendations, "PAIRS_AT_ONCE", 4)
    held = [[0, 1, 2], [1, 2], [7], [0, 1, 2, 7], [1, 2]]
    batch = pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int32()))], ["held"])
    found = Counter()
    for part in recommendations._pair_counts(iter([batch, batch]), 8):
        for row in part.to_pylist():
            found[row["a"], row["b"]] += row["both"]
    assert found == {(0, 1): 4, (0, 2): 4, (1, 2): 8, (0, 7): 2, (1, 7): 2, (2, 7): 2}
