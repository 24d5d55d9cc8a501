"""What jobs leave behind: the loaded warehouse, stored model outputs and written tables."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from basketry.operators import intervals, sales
from basketry.plans import quality, reports, warehouse
from basketry.plans.segments import default_output
from basketry.config import stable_token
from basketry.schema import ORDERS, conform
from basketry.session import PARTITIONS, UNKNOWN_SIZE_PARTITIONS, recommended_conf
from basketry.sources import warehouse as stored_tables
from basketry.sources.csv import read_csv_table, write_csv_table
from basketry.sources.paths import child_names, path_exists, total_bytes
from basketry.sources.tables import ShopTables
from basketry.sources.warehouse import IDS_PER_RANGE, merge_delivery, merge_rows, warehouse_tables

RECENT_ACTIVITY = """
WITH orders AS (
  SELECT DISTINCT order_id, customer_id, order_date FROM fact_orders
  WHERE order_date >= TIMESTAMP '2025-07-01' AND order_date < TIMESTAMP '2026-07-01'
), lines AS (SELECT DISTINCT * FROM fact_order_items),
nets AS (
  SELECT order_id, sum(coalesce(quantity, 1) * unit_price - coalesce(discount_amount, 0)) AS net FROM lines GROUP BY order_id
), buyers AS (
  SELECT customer_id, max(order_date) AS last_date, count(*) AS n, sum(net) AS net
  FROM orders LEFT JOIN nets USING (order_id) GROUP BY customer_id
)
SELECT DISTINCT customer_id,
  coalesce(CAST(floor(epoch(TIMESTAMP '2026-07-01' - last_date) / 86400) AS BIGINT), 365) AS recency,
  coalesce(n, 0) AS frequency, CAST(coalesce(net, 0) AS DECIMAL(38, 2)) AS monetary
FROM dim_customers LEFT JOIN buyers USING (customer_id)
"""


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory, data_root):
    """A warehouse loaded with model outputs made up for the test."""
    source, target = str(data_root / "sf0.001"), str(tmp_path_factory.mktemp("shop"))
    customers = ShopTables(spark, source).customers()
    customers.selectExpr("customer_id", "if(customer_id % 2 = 0, 'even', 'odd') segment").write.parquet(f"{target}/_models/customer_segments")
    warehouse.load_warehouse_with_models(spark, source, target)
    return source, target


def test_reports_leave_stored_segments_alone(spark, loaded):
    source, target = loaded
    warehouse.run_sql_reports(spark, source, target)
    assert {r[0] for r in spark.read.parquet(f"{target}/_reports/segment_revenue").select("customer_segment").collect()} == {"even", "odd"}
    assert warehouse.loaded_customers(spark, target).where("customer_segment is null").count() == 0


def test_reports_agree_with_the_operators(spark, loaded):
    source, target = loaded
    tables = warehouse_tables(spark, target)
    orders, lines = tables["fact_orders"], tables["fact_order_items"]
    expected = {
        "monthly_sales_growth": sales.monthly_sales_growth(orders, lines),
        "top_products_by_category": sales.top_products_by_category(lines, tables["dim_products"]),
        "purchase_intervals": intervals.purchase_intervals_calendar(orders),
        "segment_revenue": sales.segment_revenue(tables["dim_customers"], orders, lines),
    }
    for name, result in reports.run_sql_reports(spark, target).items():
        columns = expected[name].columns
        assert sorted(map(str, result.select(columns).collect())) == sorted(map(str, expected[name].collect())), name


def test_quarantine_writes_both_tables(spark, small_dir):
    rejected = quality.quarantine_order_lines(spark, small_dir)
    token = stable_token(small_dir)
    assert spark.read.parquet(default_output(spark, f"order_lines_quarantine_{token}")).count() == rejected.count() > 0
    assert spark.read.parquet(default_output(spark, f"order_lines_{token}")).count() > rejected.count()


def test_quarantine_goes_over_the_lines_once(spark, small_dir, monkeypatch):
    passed, stored = spark.sparkContext.accumulator(0), ShopTables.raw

    @F.udf("long")
    def counted(key):
        passed.add(1)
        return key

    def raw(tables, name):
        rows = stored(tables, name)
        return rows.withColumn("order_item_id", counted("order_item_id")) if name == "fact_order_items" else rows

    monkeypatch.setattr(ShopTables, "raw", raw)
    quality.quarantine_order_lines(spark, small_dir)
    assert passed.value == stored(ShopTables(spark, small_dir), "fact_order_items").count()


def test_only_a_missing_path_is_absent(spark, small_dir):
    assert path_exists(spark, small_dir) and not path_exists(spark, f"{small_dir}/none")
    with pytest.raises(Exception, match="(?i)no ?file ?system|unsupported"):
        ShopTables(spark, "nosuchstore://host/shop").exists("fact_orders")


def test_partitions_follow_the_size_not_the_cores(spark, small_dir):
    assert recommended_conf(None, cores=8)[PARTITIONS] == str(UNKNOWN_SIZE_PARTITIONS)
    assert int(recommended_conf(10**12, cores=8)[PARTITIONS]) > 10_000
    assert total_bytes(spark, small_dir) > 10_000


def test_large_extract_without_text_is_split(spark, tmp_path):
    df = spark.range(200_000).selectExpr("id", "id * 3 n").coalesce(1)
    write_csv_table(df, str(tmp_path / "lines"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        read = read_csv_table(spark, str(tmp_path / "lines"), df.schema)
        assert read.rdd.getNumPartitions() > 2 and read.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, age int, customer_segment string")


def test_merge_inserts_replaces_and_keeps(spark):
    stored = _customers(spark, [(1, 30, "a"), (2, None, "b"), (3, 50, "c")])
    delivered = spark.createDataFrame([(1, 31), (2, None), (4, 20)], "customer_id long, age int")
    merged = merge_rows(stored, delivered, "customer_id")
    assert {tuple(r) for r in merged.collect()} == {
        (1, 31, "a", "updated"), (2, None, "b", "kept"), (3, 50, "c", "kept"), (4, 20, None, "inserted"),
    }


def test_stopped_merge_ends_like_a_whole_one(spark, tmp_path, monkeypatch):
    target = str(tmp_path)
    _customers(spark, [(1, 30, "a"), (2, 40, "b")]).write.parquet(f"{target}/dim_customers")
    delivery = {"dim_customers": spark.createDataFrame([(2, 41), (3, 20)], "customer_id long, age int")}

    def stop(df, path, only_ranges=False):
        df.limit(0).write.mode("overwrite").parquet(path)
        raise RuntimeError("stopped while the table was replaced")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(stored_tables, "replace_table", stop)
        merge_delivery(spark, target, delivery, "first")
    assert spark.read.parquet(f"{target}/dim_customers").count() == 0
    expected = [("dim_customers", 2, 1, 1, 3)]
    for _ in range(2):
        assert [tuple(r) for r in merge_delivery(spark, target, delivery, "first").collect()] == expected
        rows = {tuple(r) for r in spark.read.parquet(f"{target}/dim_customers").collect()}
        assert rows == {(1, 30, "a"), (2, 41, "b"), (3, 20, None)}
    assert [tuple(r) for r in merge_delivery(spark, target, delivery, "again").collect()] == [("dim_customers", 3, 0, 0, 3)]
    assert child_names(spark, f"{target}/_merges/again") == ["report"]


def _orders(spark, rows):
    """Made-up orders (id range, number in it, customer)."""
    ids = [(part * IDS_PER_RANGE + at, customer, None, 1) for part, at, customer in rows]
    return conform(spark.createDataFrame(ids, "order_id long, customer_id long, order_date timestamp_ntz, promotion_id long"), ORDERS)


def test_merge_rewrites_only_id_ranges_with_changes(spark, tmp_path):
    target, path = str(tmp_path), tmp_path / "fact_orders"
    old = [(part, at, 7) for part in range(4) for at in range(3)]
    stored_tables.replace_table(stored_tables.prepare_table(_orders(spark, old), ORDERS), str(path))
    stored_tables.register_tables(spark, "merged_ranges", target, ["fact_orders"])

    def files():
        return {part: sorted(f.name for f in (path / f"id_range={part}").glob("*.parquet")) for part in range(5)}

    before = files()
    # Range 1 gets only a row it has, range 2 a changed one, range 3 and the new range 4 new ones.
    delivery = {"fact_orders": _orders(spark, [(1, 0, 7), (2, 0, 8), (2, 1, 7), (3, 9, 9), (4, 0, 9)])}
    assert [tuple(r) for r in merge_delivery(spark, target, delivery, "m").collect()] == [("fact_orders", 12, 2, 1, 14)]
    after = files()
    assert [part for part in range(5) if before[part] != after[part]] == [2, 3, 4]
    expected = {tuple(r) for r in _orders(spark, [r for r in old if r != (2, 0, 7)] + [(2, 0, 8), (3, 9, 9), (4, 0, 9)]).collect()}
    assert {tuple(r) for r in warehouse_tables(spark, target, ["fact_orders"])["fact_orders"].collect()} == expected
    assert spark.table("merged_ranges.fact_orders").count() == 14
    nothing = {"fact_orders": _orders(spark, old).limit(0)}
    assert [tuple(r) for r in merge_delivery(spark, target, nothing, "n").collect()] == [("fact_orders", 14, 0, 0, 14)]
    assert files() == after


def test_load_puts_neighbouring_ids_into_one_file(spark, tmp_path):
    orders = _orders(spark, [(0, at % 4000, 7) for at in range(8000)])
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        stored_tables.replace_table(stored_tables.prepare_table(orders, ORDERS), str(tmp_path / "fact_orders"))
    finally:
        spark.conf.set(merged, before)
    rows = spark.read.parquet(str(tmp_path / "fact_orders")).groupBy(F.input_file_name())
    spans = sorted(tuple(r)[1:] for r in rows.agg(F.min("order_id"), F.max("order_id"), F.count("order_id")).collect())
    assert len(spans) > 1 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert sum(n for *_, n in spans) == 4000


def test_merge_counts_repeated_rows_of_a_delivery_once(spark, tmp_path):
    path = str(tmp_path / "fact_orders")
    stored_tables.replace_table(stored_tables.prepare_table(_orders(spark, [(0, 0, 7), (0, 1, 7)]), ORDERS), path)
    delivery = {"fact_orders": _orders(spark, [(0, 1, 8), (0, 2, 9)] * 3)}
    assert [tuple(r) for r in merge_delivery(spark, str(tmp_path), delivery, "m").collect()] == [("fact_orders", 2, 1, 1, 3)]


def test_churn_scores_are_calibrated_and_stored(spark, loaded):
    source, target = loaded
    scores = warehouse.churn_risk_scores(spark, source, warehouse_dir=target, trees=20)
    total, known, scored = scores.selectExpr("count(*)", "count(churned)", "count(churn_risk_score)").first()
    assert total == ShopTables(spark, source).customers().count() and 0 < known == scored < total
    share, mean, low, high = scores.selectExpr(
        "avg(int(churned))", "avg(churn_risk_score)", "min(churn_risk_score)", "max(churn_risk_score)"
    ).first()
    assert abs(share - float(mean)) < 0.05 and low >= 0 and high <= 1
    known_scores = scores.where("churned is not null").groupBy("churned").agg({"churn_risk_score": "avg"})
    means = dict(map(tuple, known_scores.collect()))
    assert means[True] > means[False]
    customers = spark.read.parquet(f"{target}/dim_customers")
    assert customers.where("churn_risk_score is not null").count() == known
    assert customers.where("customer_segment is null").count() == 0
    assert spark.read.parquet(f"{target}/_models/churn_risk_scores_metrics").first()["rows"] == -(-known // 5)


def test_segment_revenue_report_adds_up_stored_sums(spark):
    sums = "sales_month string, customer_id long, of_month int, net decimal(38,2), lines long"
    rows = [("2026-01", None, 1, D("9.00"), 3), (None, 1, 0, D("4.00"), 1), (None, 2, 0, D("5.01"), 2)]
    customers = spark.createDataFrame([(1, "a"), (2, "a")], "customer_id long, customer_segment string")
    tables = {"sales_sums": spark.createDataFrame(rows, sums), "dim_customers": customers}
    (row,) = reports.run_sql(spark, reports.SEGMENT_REVENUE_REPORT, tables).collect()
    assert tuple(row) == ("a", 2, D("9.01"), D("3.00"))
