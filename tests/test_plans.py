"""Physical plans: no Python in the hot path, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import forecast
from basketry.plans import approx, experiments, quality, sales, segments
from basketry.sources.tables import ShopTables

JOBS = [
    sales.monthly_sales_growth,
    sales.top_products_by_category,
    sales.order_gaps,
    sales.purchase_intervals_elapsed,
    sales.revenue_by_region_channel,
    sales.signup_cohort_revenue,
    sales.category_monthly_sales_growth,
    sales.repeat_purchase_rate,
    sales.discount_audit,
    quality.duplicate_key_report,
    quality.orphan_report,
    experiments.ab_summary,
    experiments.welch_t_test,
    approx.approx_order_value_quantiles,
    segments.rfm_metrics,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [op for op in FORBIDDEN if op in plan]


def test_cutoff_filter_reaches_the_scan(spark, small_dir):
    t = ShopTables(spark, small_dir)
    history = t.orders(where=F.col("order_date") < forecast.cutoff_literal(forecast.DEFAULT_CUTOFF))
    plan = _plan(history)
    assert "PushedFilters: [IsNotNull(order_date), LessThan(order_date," in plan


def test_scan_reads_only_the_columns_used(spark, small_dir):
    plan = _plan(sales.monthly_net_sales(spark, small_dir))
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz>" in plan
