"""Hand-checked results on a tiny shop: missing months, merged product names, zero gaps, day counting."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from basketry.operators import forecast, intervals, lines, profiling, rfm, sales
from basketry.sources.tables import ShopTables
from tests.fixtures import EDGE_ROWS, write_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = write_tables(spark, tmp_path_factory.mktemp("edge"), EDGE_ROWS)
    return ShopTables(spark, folder)


def test_line_net_and_list_price_revenue(shop):
    nets = lines.line_net_amounts(shop.lines()).agg(F.sum("item_spend")).first()[0]
    assert nets == D("327.04")
    assert profiling.total_net_revenue(shop.lines(), shop.products()).first()[0] == D("333.04")


def test_mean_units_per_order_skips_orders_without_lines(shop):
    assert profiling.avg_items_per_order(shop.lines()).first()[0] == pytest.approx(17 / 6)


def test_discount_audit_rounds_half_cent_up(shop):
    rows = {r["order_item_id"]: r for r in lines.discount_audit(shop.lines(), shop.orders(), shop.promotions()).collect()}
    assert rows[2]["expected_discount"] == D("1.01")
    assert not rows[2]["mismatch"]
    assert all(r["expected_discount"] == D("0.00") for k, r in rows.items() if k != 2)


def test_monthly_growth_skips_missing_months(shop):
    got = [tuple(r) for r in sales.monthly_sales_growth(shop.orders(), shop.lines()).orderBy("sales_month").collect()]
    assert got == [
        ("2025-01", D("89.04"), None, None),
        ("2025-03", D("214.00"), D("89.04"), D("140.34")),
        ("2026-01", D("24.00"), D("214.00"), D("-88.79")),
    ]


def test_top_products_merge_names_and_keep_ties(shop):
    got = {
        (r["category"], r["product_name"]): (r["total_units_sold"], r["total_revenue"], r["sales_rank"])
        for r in sales.top_products_by_category(shop.lines(), shop.products()).collect()
    }
    assert got == {
        ("Books", "Atlas"): (3, D("33.04"), 1),
        ("Home", "Kettle"): (4, D("80.00"), 1),
        ("Home", "Mug"): (4, D("20.00"), 1),
        ("Home", "Lamp"): (3, D("84.00"), 2),
        ("Home", "Rug"): (2, D("100.00"), 3),
    }


def test_purchase_intervals_two_ways(shop):
    cal = {r[0]: (r[1], r[2]) for r in intervals.purchase_intervals_calendar(shop.orders()).collect()}
    ela = {r[0]: (r[1], r[2]) for r in intervals.purchase_intervals_elapsed(shop.orders()).collect()}
    assert cal == {1: (34.0, 2), 2: (148.0, 2)}
    assert ela == {1: (33.5, 2), 2: (148.4, 2)}


def test_order_gaps_count_days_three_ways(shop):
    row = intervals.order_gaps(shop.orders()).where("order_id = 2").first()
    assert (row["calendar_days"], row["elapsed_days"], row["whole_days"]) == (1, 0.25, 0)


def test_order_gaps_across_buckets_match_plain_window(shop, spark):
    """The bucketed lag equals a plain per-customer window, with any bucket size."""
    from pyspark.sql import Window

    orders = shop.orders()
    plain = orders.select(
        "order_id",
        F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date", "order_id")).alias("p"),
    )
    for unit in ("second", "hour", "day", "month", "year"):
        got = intervals.order_gaps(orders, bucket_unit=unit).select("order_id", F.col("prev_order_date").alias("p"))
        assert sorted(got.collect()) == sorted(plain.collect()), unit


def test_segment_revenue_null_group_and_per_line_mean(shop, spark):
    seg = shop.customers().select(
        "customer_id", F.when(F.col("customer_id").isin(1, 2), F.lit("A")).alias("customer_segment")
    )
    got = [tuple(r) for r in sales.segment_revenue(seg, shop.orders(), shop.lines()).collect()]
    assert got == [("A", 2, D("303.04"), D("50.51")), (None, 1, D("24.00"), D("24.00"))]


def test_rfm_counts_whole_days(shop):
    got = {r[0]: tuple(r[1:]) for r in rfm.rfm_metrics(shop.orders(), shop.lines()).collect()}
    assert got == {1: (298, 3, D("193.04")), 2: (1, 3, D("110.00")), 3: (1, 1, D("24.00"))}


def test_features_ignore_orders_from_the_cutoff_on(shop, spark):
    """Adding or changing future orders leaves every feature unchanged."""
    extra = spark.createDataFrame([(99, 1, forecast.DEFAULT_CUTOFF, 2)], shop.orders().schema)
    more_lines = spark.createDataFrame([(99, 99, 3, 50, D("30.00"), D("0.00"))], shop.lines().schema)
    base = forecast.clv_features(shop.customers(), shop.orders(), shop.lines()).collect()
    changed = forecast.clv_features(
        shop.customers(), shop.orders().unionByName(extra), shop.lines().unionByName(more_lines)
    ).collect()
    assert sorted(base) == sorted(changed)


def test_day_counts_ignore_the_session_time_zone(spark):
    """Times have no zone: a daylight-saving change in the session zone shifts nothing."""
    from basketry.functions.expressions import elapsed_seconds, timestamp_ntz_literal, whole_days

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            elapsed_seconds(timestamp_ntz_literal("2025-03-08 12:00:00"), timestamp_ntz_literal("2025-03-09 12:00:00")).alias("s"),
            whole_days(timestamp_ntz_literal("2025-11-01 23:30:00"), timestamp_ntz_literal("2025-11-02 23:30:00")).alias("d"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["s"], row["d"]) == (86_400, 1)


def test_catalogue_pricing_with_promotions(shop):
    from basketry.operators.lines import apply_promotions

    rows = {r["order_item_id"]: r for r in apply_promotions(shop.lines(), shop.orders(), shop.products(), shop.promotions()).collect()}
    assert rows[2]["discount_amount"] == D("1.01") and rows[4]["unit_price"] == D("30.00")
    assert all(r["discount_amount"] == D("0.00") for k, r in rows.items() if k != 2)


def test_named_rfm_parts_agree_with_metrics(shop):
    metrics = {r[0]: tuple(r[1:]) for r in rfm.rfm_metrics(shop.orders(), shop.lines()).collect()}
    rec = {r[0]: r[1] for r in rfm.customer_recency(shop.orders()).collect()}
    freq = {r[0]: r[1] for r in rfm.customer_frequency(shop.orders()).collect()}
    mon = {r[0]: r[1] for r in rfm.customer_monetary(shop.orders(), shop.lines()).collect()}
    assert metrics == {c: (rec[c], freq[c], mon[c]) for c in metrics}


def test_parse_timestamp_and_fill_defaults(spark):
    from basketry.functions.expressions import parse_timestamp
    from basketry.schema import fill_defaults

    row = spark.createDataFrame([("2025-01-02 03:04:05", None)], "t string, n int").select(
        parse_timestamp("t").alias("t"), "n"
    )
    got = fill_defaults(row, {"n": 0}).first()
    assert str(got["t"]) == "2025-01-02 03:04:05" and got["n"] == 0


def test_repeat_purchase_rate_counts_next_order(shop):
    got = {(r[0], r[1]): (r[2], r[3]) for r in intervals.repeat_purchase_rate(shop.orders()).collect()}
    # Customer 1 returns after 6 hours, customer 2 twice at the same second, customer 3 never.
    assert got[("2025-01", 30)] == (1, 1)
    assert got[("2025-03", 30)] == (1, 1)
    assert got[("2026-01", 90)] == (1, 0)
