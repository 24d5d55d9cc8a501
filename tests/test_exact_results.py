"""Results that are rounded once, and values that don't fit. The rows are made up for the test."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from basketry.functions.expressions import rounded_ratio
from basketry.operators.customers import enrich_customers, oversized_predictions
from basketry.operators.experiments import summary_from_sums
from basketry.operators.sales import growth_over_previous


def test_growth_is_rounded_once(spark):
    rows = [("2025-01", Decimal("10000001.00")), ("2025-02", Decimal("10000501.00")), ("2025-03", Decimal("0.00")), ("2025-04", Decimal("1.00"))]
    months = spark.createDataFrame(rows, "sales_month string, net decimal(38,2)")
    got = [r.mom_growth_pct for r in growth_over_previous(months, [], "sales_month", "net").orderBy("sales_month").collect()]
    assert got == [None, Decimal("0.00"), Decimal("-100.00"), None]


def test_ratio_halves_and_signs(spark):
    rows = [(Decimal("4999999.97"), 10**9, "0.00", "0.00"), (Decimal("0.05"), 10, "0.01", "0.00"), (Decimal("-0.15"), 10, "-0.02", "-0.02"),
            (Decimal("0.25"), 10, "0.03", "0.02"), (Decimal("7.00"), -3, "-2.33", "-2.33")]
    df = spark.createDataFrame(rows, "a decimal(38,2), b bigint, up string, even string")
    for r in df.select("up", "even", rounded_ratio("a", "b").alias("u"), rounded_ratio("a", "b", half_even=True).alias("e")).collect():
        assert (r.u, r.e) == (Decimal(r.up), Decimal(r.even))


def test_conversion_rate_is_rounded_once(spark):
    sums = spark.createDataFrame([("Control", 10_000_000, 1_251_499, Decimal("0.00"), 0)],
                                 "group string, total_users bigint, converted_users bigint, positive_sum decimal(38,2), positive_n bigint")
    row = summary_from_sums(sums).first()
    assert row.conversion_rate == 12.51 and row.average_order_value is None


def test_large_prediction_becomes_null_and_is_counted(spark):
    customers = spark.range(2).selectExpr("id customer_id", "date'2025-01-01' sign_up_date", "1 age", "'r' region", "'c' acquisition_channel")
    predictions = customers.select("customer_id", F.expr("if(customer_id = 0, 150000000D, 1.005D)").alias("predicted_future_spend"))
    got = {r.customer_id: r.clv_predicted for r in enrich_customers(customers, None, predictions).collect()}
    assert got[0] is None and got[1] is not None and oversized_predictions(predictions) == 1
