"""CSV round trips, malformed extracts, warehouse reloads, merges and constraint reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from basketry.operators import quality
from basketry.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SPECS
from basketry.sources import csv as csv_io
from basketry.sources import warehouse
from basketry.sources.tables import ShopTables


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    rows = [
        (1, 'Bob\'s "big" mug, blue', "Home", D("1.50"), D("0.70")),
        (2, "Café crème ", "Food", D("2.00"), D("1.00")),
        (3, "  two\nlines", "Home", D("3.00"), D("1.00")),
        (4, "", "Home", D("4.00"), D("2.00")),
        (5, None, "Home", D("5.00"), D("2.50")),
    ]
    df = spark.createDataFrame(rows, PRODUCTS.struct)
    path = str(tmp_path / "products")
    csv_io.write_csv_table(df, path)
    back = csv_io.read_csv_table(spark, path, PRODUCTS.struct)
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])


def test_csv_dates_and_times_round_trip(spark, tmp_path):
    rows = [(1, 7, dt.datetime(2025, 3, 1, 0, 0, 0), 1), (1, 7, dt.datetime(2025, 3, 1, 0, 0, 0), 1), (2, None, dt.datetime(2026, 6, 30, 23, 59, 59), 2)]
    df = spark.createDataFrame(rows, ORDERS.struct)
    path = str(tmp_path / "orders")
    csv_io.write_csv_table(df, path)
    text = "".join(p.read_text() for p in (tmp_path / "orders").glob("*.csv"))
    assert "2025-03-01 00:00:00" in text
    assert sorted(csv_io.read_csv_table(spark, path, ORDERS.struct).collect()) == sorted(df.collect())


def test_malformed_extract_fails_naming_the_file(spark, tmp_path):
    folder = tmp_path / "fact_orders"
    folder.mkdir()
    # A made-up extract with a broken timestamp in the second record.
    (folder / "part.csv").write_text(
        "order_id,customer_id,order_date,promotion_id\n1,2,2025-01-01 10:00:00,1\n2,3,not-a-time,1\n"
    )
    with pytest.raises(csv_io.MalformedExtractError, match="fact_orders"):
        csv_io.ingest_csv_extracts(spark, str(tmp_path), ["fact_orders"])


def test_missing_extract_is_skipped(spark, tmp_path):
    frames, summary = csv_io.ingest_csv_extracts(spark, str(tmp_path), ["dim_products"])
    assert frames == {} and summary.count() == 0


def test_export_then_ingest_gives_back_every_row(spark, small_dir, tmp_path):
    t = ShopTables(spark, small_dir)
    names = ["dim_products", "fact_order_items", "ab_test_data"]
    written = {r[0]: r[1] for r in csv_io.export_tables_csv({n: t.raw(n) for n in names}, str(tmp_path)).collect()}
    frames, summary = csv_io.ingest_csv_extracts(spark, str(tmp_path), names)
    for n in names:
        assert written[n] == t.raw(n).count()
        assert frames[n].exceptAll(t.raw(n)).count() == 0 and t.raw(n).exceptAll(frames[n]).count() == 0


def test_reload_over_interrupted_state_equals_clean_load(spark, small_dir, tmp_path):
    clean_dir, messy_dir = str(tmp_path / "clean"), str(tmp_path / "messy")
    warehouse.load_star_schema(spark, small_dir, clean_dir, database="wh_clean")
    t = ShopTables(spark, small_dir)
    half = t.raw("fact_order_items").sample(fraction=0.5, seed=1)
    half.write.mode("overwrite").parquet(warehouse.table_path(messy_dir, "fact_order_items"))
    half.write.mode("append").parquet(warehouse.table_path(messy_dir, "fact_order_items"))
    t.raw("fact_orders").limit(10).write.mode("overwrite").parquet(warehouse.table_path(messy_dir, "fact_orders"))
    first = {r[0]: r[1] for r in warehouse.load_star_schema(spark, small_dir, messy_dir, database="wh_messy").collect()}
    again = {r[0]: r[1] for r in warehouse.load_star_schema(spark, small_dir, messy_dir, database="wh_messy").collect()}
    assert first == again
    for spec in (ORDERS, ORDER_ITEMS, CUSTOMERS):
        a = spark.read.parquet(warehouse.table_path(clean_dir, spec.name))
        b = spark.read.parquet(warehouse.table_path(messy_dir, spec.name))
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _small(spark, spec, rows):
    return spark.createDataFrame(rows, spec.struct)


def test_constraint_reports_find_planted_faults(spark):
    orders = _small(spark, ORDERS, [(1, 10, dt.datetime(2025, 1, 1), 1), (1, 10, dt.datetime(2025, 1, 1), 1),
                                     (2, 11, dt.datetime(2025, 1, 2), 1), (2, 12, dt.datetime(2025, 1, 2), 1),
                                     (3, 99, dt.datetime(2025, 1, 3), 1)])
    customers = _small(spark, CUSTOMERS, [(10, dt.date(2025, 1, 1), None, "North", "Search"),
                                          (11, dt.date(2025, 1, 1), 30, "N" * 51, "Search"),
                                          (12, dt.date(2025, 1, 1), 30, None, "Search")])
    dups = {r["key_value"]: (r["occurrences"], r["distinct_rows"]) for r in quality.duplicate_keys(orders, "fact_orders", "order_id").collect()}
    assert dups == {1: (2, 1), 2: (2, 2)}
    orphans = [tuple(r) for r in quality.orphan_report({"fact_orders": orders, "dim_customers": customers}, SPECS).collect()]
    assert orphans == [("fact_orders.customer_id", 99, 1)]
    counts = {r["column_name"]: (r["null_count"], r["too_long"]) for r in quality.column_violations(customers, "dim_customers", SPECS["dim_customers"]).collect()}
    assert counts["age"] == (1, 0) and counts["region"] == (1, 1)


def test_cascade_delete_follows_foreign_keys(spark):
    customers = _small(spark, CUSTOMERS, [(1, dt.date(2025, 1, 1), 30, "N", "S"), (2, dt.date(2025, 1, 1), 30, "N", "S")])
    orders = _small(spark, ORDERS, [(10, 1, dt.datetime(2025, 1, 1), 1), (11, 2, dt.datetime(2025, 1, 1), 1),
                                    (12, 7, dt.datetime(2025, 1, 1), 1)])
    lines = _small(spark, ORDER_ITEMS, [(100, 10, 5, 1, D("1.00"), D("0.00")), (101, 11, 5, 1, D("1.00"), D("0.00")),
                                        (102, 12, 5, 1, D("1.00"), D("0.00")), (103, 55, 5, 1, D("1.00"), D("0.00"))])
    ids = spark.createDataFrame([(1,), (7,)], "customer_id bigint")
    out = quality.cascade_delete(customers, orders, lines, ids)
    assert sorted(r[0] for r in out["dim_customers"].collect()) == [2]
    assert sorted(r[0] for r in out["fact_orders"].collect()) == [11]
    assert sorted(r[0] for r in out["fact_order_items"].collect()) == [101, 103]


def test_declared_tables_apply_defaults(spark, tmp_path):
    warehouse.create_star_schema(spark, "ddl_check", str(tmp_path / "wh"))
    spark.sql("INSERT INTO ddl_check.fact_order_items (order_item_id, order_id, product_id, unit_price) VALUES (1, 2, 3, 4.50)")
    row = spark.table("ddl_check.fact_order_items").first()
    assert (row["quantity"], row["discount_amount"]) == (1, D("0.00"))
    cols = {f.name for f in spark.table("ddl_check.dim_customers").schema.fields}
    assert {"clv_predicted", "customer_segment"} <= cols


def test_reload_table_keeps_declaration(spark, tmp_path):
    warehouse.create_star_schema(spark, "reload_check", str(tmp_path / "wh"))
    rows = spark.createDataFrame([(1, 2, 3, None, D("4.50"), None), (1, 2, 3, None, D("4.50"), None)], ORDER_ITEMS.struct)
    for _ in range(2):
        warehouse.reload_table(spark, rows, "reload_check", ORDER_ITEMS)
    got = spark.table("reload_check.fact_order_items").collect()
    assert len(got) == 2 and got[0]["quantity"] == 1 and got[0]["discount_amount"] == D("0.00")


def test_orders_and_lines_are_dealt_alike_to_tasks_of_few_rows(spark, tmp_path, monkeypatch):
    orders = 5 * spark.sparkContext.defaultParallelism
    spark.range(orders).selectExpr(
        "id order_id", "id % 3 customer_id", "timestamp_ntz'2025-01-01' order_date", "1L promotion_id"
    ).write.parquet(f"{tmp_path}/fact_orders.parquet")
    lines = spark.range(orders).selectExpr(
        "id order_item_id", "id order_id", "1L product_id", "1 quantity", "cast(2 as decimal(10,2)) unit_price", "cast(0 as decimal(10,2)) discount_amount"
    )
    lines.union(lines).write.parquet(f"{tmp_path}/fact_order_items.parquet")
    monkeypatch.setattr("basketry.sources.tables.DISTINCT_TASK_ROWS", 2)
    tables = ShopTables(spark, str(tmp_path))
    assert tables.lines().count() == tables.orders().count() == orders
    assert tables.lines().rdd.getNumPartitions() == tables.orders().rdd.getNumPartitions() == orders
