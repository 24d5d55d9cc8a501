"""SQL over the loaded warehouse: the four fixed reports and caller-supplied SQL.

The reports are Spark SQL over warehouse tables, which already hold distinct
rows with declared defaults filled.  The purchase-interval report sums gaps by
telescoping (last order minus first order), so it is one aggregation per
customer rather than a window over each customer's orders.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.rfm import checkpointed
from basketry.sources.warehouse import warehouse_tables

log = logging.getLogger(__name__)

# Net sales and lines of each month (``of_month`` is 1) and of each customer, for the reports that need either.
SALES_SUMS = """
WITH order_sales AS (
    SELECT order_id, sum(quantity * unit_price - discount_amount) AS net, count(*) AS lines
    FROM fact_order_items
    GROUP BY order_id
),
sold AS (
    SELECT date_format(order_date, 'yyyy-MM') AS sales_month, customer_id, net, lines
    FROM order_sales JOIN fact_orders USING (order_id)
)
SELECT sales_month, customer_id, grouping(customer_id) AS of_month, sum(net) AS net, sum(lines) AS lines
FROM sold
GROUP BY GROUPING SETS ((sales_month), (customer_id))
"""

MONTHLY_SALES_GROWTH_REPORT = """
WITH months AS (SELECT sales_month, net AS now FROM sales_sums WHERE of_month = 1),
steps AS (SELECT *, lag(now) OVER (ORDER BY sales_month) AS before, now - before AS change FROM months)
SELECT sales_month,
       CAST(now AS DECIMAL(38,2)) AS current_month_sales,
       CAST(before AS DECIMAL(38,2)) AS previous_month_sales,
       -- halves go away from zero; whole cents divide exactly, so this rounds only once
       CAST(if((change < 0) != (before < 0), -1, 1)
            * ((20000 * abs(change) + abs(before)) div nullif(2 * abs(before), 0)) / 100 AS DECIMAL(38,2)) AS mom_growth_pct
FROM steps
ORDER BY sales_month
"""

TOP_PRODUCTS_REPORT = """
WITH sold AS (
    SELECT product_id, sum(quantity) AS units, sum(quantity * unit_price - discount_amount) AS net
    FROM fact_order_items
    GROUP BY product_id
),
names AS (
    SELECT category, product_name, CAST(sum(units) AS BIGINT) AS total_units_sold,
           CAST(sum(net) AS DECIMAL(38,2)) AS total_revenue
    FROM sold JOIN dim_products USING (product_id)
    GROUP BY ALL
)
SELECT *
FROM (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY total_units_sold DESC) AS sales_rank FROM names)
WHERE sales_rank <= 3
"""

PURCHASE_INTERVALS_REPORT = """
WITH spans AS (
    SELECT customer_id, COUNT(*) AS orders, MIN(order_date) AS first_order, MAX(order_date) AS last_order
    FROM fact_orders
    GROUP BY customer_id
)
SELECT customer_id,
       datediff(CAST(last_order AS DATE), CAST(first_order AS DATE)) / (orders - 1) AS avg_days_between_orders,
       orders - 1 AS total_orders
FROM spans
WHERE orders >= 2
ORDER BY total_orders DESC, avg_days_between_orders ASC, customer_id ASC
LIMIT 10
"""

SEGMENT_REVENUE_REPORT = """
WITH buyers AS (SELECT customer_id, net, lines FROM sales_sums WHERE of_month = 0),
segments AS (
    SELECT customer_segment, count(*) AS total_customers, CAST(sum(net) AS DECIMAL(38,2)) AS total_revenue, sum(lines) AS lines
    FROM buyers JOIN dim_customers USING (customer_id)
    GROUP BY customer_segment
)
SELECT customer_segment, total_customers, total_revenue,
       CAST(sign(total_revenue) * ((200 * abs(total_revenue) + lines) div (2 * lines)) / 100 AS DECIMAL(38,2)) AS avg_order_item_value
FROM segments
ORDER BY total_revenue DESC, customer_segment NULLS LAST
"""

REPORTS = {
    "monthly_sales_growth": MONTHLY_SALES_GROWTH_REPORT,
    "top_products_by_category": TOP_PRODUCTS_REPORT,
    "purchase_intervals": PURCHASE_INTERVALS_REPORT,
    "segment_revenue": SEGMENT_REVENUE_REPORT,
}

# A sample of caller-supplied SQL with a common table expression: net sales
# and orders per acquisition channel and order month.
CHANNEL_MONTH_SQL = """
WITH order_net AS (
    SELECT o.order_id, o.customer_id, date_format(o.order_date, 'yyyy-MM') AS order_month,
           SUM(oi.quantity * oi.unit_price - oi.discount_amount) AS net
    FROM fact_orders o
    JOIN fact_order_items oi ON o.order_id = oi.order_id
    GROUP BY o.order_id, o.customer_id, date_format(o.order_date, 'yyyy-MM')
)
SELECT c.acquisition_channel, n.order_month, COUNT(*) AS orders, SUM(n.net) AS net_sales
FROM order_net n
JOIN dim_customers c ON c.customer_id = n.customer_id
GROUP BY c.acquisition_channel, n.order_month
"""


def run_sql(spark: SparkSession, query: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run SQL text (CTEs included) with each table registered as a temporary view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def run_sql_reports(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    show: bool = False,
) -> dict[str, DataFrame]:
    """Run the four reports over the warehouse; store each under ``output_dir`` when given.

    Lines are joined with orders once, for all reports.
    """
    tables = warehouse_tables(spark, warehouse_dir)
    tables["sales_sums"] = checkpointed(run_sql(spark, SALES_SUMS, tables))
    results = {}
    for name, query in REPORTS.items():
        result = run_sql(spark, query, tables)
        if output_dir:
            path = f"{output_dir.rstrip('/')}/{name}"
            result.write.mode("overwrite").parquet(path)
            result = spark.read.parquet(path)
        if show:
            for r in result.collect():
                log.info("%s: %s", name, r.asDict())
        results[name] = result
    return results
