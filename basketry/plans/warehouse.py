"""Warehouse jobs: load, reload, export, SQL reports, cascading erasure and the whole shop flow."""

from __future__ import annotations

import logging
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import stable_token
from basketry.operators import customers as customer_ops
from basketry.operators import forecast as forecast_ops
from basketry.operators import quality
from basketry.operators.rfm import checkpointed
from basketry.plans import forecast as forecast_plan
from basketry.plans import reports
from basketry.plans import segments as segment_plan
from basketry.plans.segments import default_output
from basketry.schema import ALL_TABLES, CUSTOMERS, SPECS, STAR_SCHEMA, conform
from basketry.sources import csv as csv_io
from basketry.sources import jdbc, warehouse
from basketry.sources.paths import path_exists
from basketry.sources.tables import ShopTables

log = logging.getLogger(__name__)

MODEL_OUTPUTS = ("customer_segments", "clv_predictions", "churn_risk_scores")


def default_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for a source folder, below the shared work folder."""
    return default_output(spark, f"warehouse_{stable_token(source_dir)}")


def stored_models(spark: SparkSession, source_dir: str, warehouse_dir: str) -> DataFrame | None:
    """Customers with the model outputs that earlier runs stored; None if there are none."""
    found = {}
    for name in MODEL_OUTPUTS:
        path = f"{warehouse_dir.rstrip('/')}/_models/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            found[name] = spark.read.parquet(path)
    if not found:
        return None
    segments, predictions, risks = (found.get(name) for name in MODEL_OUTPUTS)
    if predictions is not None and (lost := customer_ops.oversized_predictions(predictions)):
        log.warning("%d predictions are too large for clv_predicted and are stored as NULL", lost)
    enriched = customer_ops.enrich_customers(ShopTables(spark, source_dir).customers(), segments, predictions)
    return enriched if risks is None else enriched.join(risks.drop("churned"), "customer_id", "left")


def load_star_schema(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    database: str = "shop_warehouse",
    enriched_customers: DataFrame | None = None,
) -> DataFrame:
    """Load the five raw shop tables into typed warehouse tables; returns rows loaded per table.

    Without ``enriched_customers``, segments and predictions that earlier model runs
    stored with the warehouse are put on the customers.
    """
    target = warehouse_dir or default_warehouse(spark, source_dir)
    if enriched_customers is None:
        enriched_customers = stored_models(spark, source_dir, target)
    return warehouse.load_star_schema(spark, source_dir, target, database, enriched_customers)


def load_warehouse_with_models(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse with whichever model outputs exist; returns the loaded customers."""
    target = warehouse_dir or default_warehouse(spark, source_dir)
    load_star_schema(spark, source_dir, target)
    return loaded_customers(spark, target)


def loaded_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The customer table of a warehouse, model outputs included."""
    return spark.read.parquet(warehouse.table_path(warehouse_dir, CUSTOMERS.name)).select(
        *CUSTOMERS.column_names, "customer_segment", "clv_predicted"
    )


def write_enriched_customers(spark: SparkSession, enriched: DataFrame, target: str) -> DataFrame:
    """Write customers with their model outputs as a Parquet table, replacing it; returns the table."""
    enriched.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _loaded_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None) -> str:
    """The warehouse folder of a source, loaded first only if no finished load is there."""
    target = warehouse_dir or default_warehouse(spark, source_dir)
    if not warehouse.is_loaded(spark, target):
        load_star_schema(spark, source_dir, target)
    return target


def reload_after_interrupted_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    database: str = "shop_warehouse",
) -> DataFrame:
    """Rerun a load over whatever a stopped load left; every table ends as after one clean load.

    Each table is replaced as a whole, so tables already replaced, a half-written
    table and tables from an earlier load all end as a clean load of the
    current inputs.
    """
    return load_star_schema(spark, source_dir, warehouse_dir, database)


def export_tables_csv(spark: SparkSession, source_dir: str, target_dir: str | None = None, names=None) -> DataFrame:
    """Export shop tables as CSV folders with a header row, replacing earlier exports."""
    t = ShopTables(spark, source_dir)
    names = names or [s.name for s in ALL_TABLES if t.exists(s.name)]
    target = target_dir or default_output(spark, f"csv_export_{stable_token(source_dir)}")
    return csv_io.export_tables_csv({n: t.raw(n) for n in names}, target)


def incremental_warehouse_load(
    spark: SparkSession, delivery: dict[str, DataFrame], warehouse_dir: str, merge_id: str | None = None
) -> DataFrame:
    """Merge a delivery of raw shop tables into the loaded warehouse; returns the counts of each table.

    New rows are inserted, changed ones replaced, all others kept, and so are the model
    outputs of stored customers. Pass the same ``merge_id`` to redo a merge that stopped
    partway.
    """
    rows = {name: conform(raw, SPECS[name]) for name, raw in delivery.items()}
    return warehouse.merge_delivery(spark, warehouse_dir, rows, merge_id or uuid4().hex)


def churn_risk_scores(
    spark: SparkSession,
    source_dir: str,
    cutoff=forecast_ops.DEFAULT_CUTOFF,
    warehouse_dir: str | None = None,
    trees: int = 100,
) -> DataFrame:
    """Estimate each earlier buyer's risk of not ordering again, and put it on the warehouse's customers.

    The scores are stored with the warehouse's other model outputs, where later loads find
    them, and the error on held-out customers beside them.
    """
    target = _loaded_warehouse(spark, source_dir, warehouse_dir)
    t = ShopTables(spark, source_dir)
    dataset = checkpointed(forecast_ops.churn_training_set(t.customers(), t.orders(), t.lines(), cutoff))
    scores, error = forecast_ops.churn_scores(spark, dataset, trees=trees)
    path = f"{target}/_models/churn_risk_scores"
    scores.write.mode("overwrite").parquet(path)
    error.write.mode("overwrite").parquet(forecast_plan.metrics_path(path))
    stored = spark.read.parquet(path)
    scored = conform(t.customers(), CUSTOMERS).join(stored.drop("churned"), "customer_id")
    warehouse.merge_delivery(spark, target, {CUSTOMERS.name: scored}, uuid4().hex)
    return stored


def run_sql_reports(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run the four SQL reports over the loaded warehouse, store them; returns report and row count."""
    target = _loaded_warehouse(spark, source_dir, warehouse_dir)
    results = reports.run_sql_reports(spark, target, output_dir=f"{target}/_reports", show=True)
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("report"), "rows")
             for name, df in results.items()]
    return reduce(DataFrame.unionByName, parts)


def ad_hoc_sql(spark: SparkSession, source_dir: str, sql: str = reports.CHANNEL_MONTH_SQL,
               warehouse_dir: str | None = None) -> DataFrame:
    """Run caller-supplied SQL (CTEs included) over the loaded shop tables."""
    target = _loaded_warehouse(spark, source_dir, warehouse_dir)
    return reports.run_sql(spark, sql, warehouse.warehouse_tables(spark, target))


def erase_customers(
    spark: SparkSession, source_dir: str, customer_ids: DataFrame, target_dir: str
) -> DataFrame:
    """Erase customers with their orders and lines; write the three remaining tables to ``target_dir``.

    Returns table_name, rows_before, rows_removed and rows_after, counting rows
    as stored. The output goes to a new folder, never over the inputs being read.
    """
    t = ShopTables(spark, source_dir)
    customers, orders, lines = (t.raw(n) for n in ("dim_customers", "fact_orders", "fact_order_items"))
    result = quality.cascade_delete(customers, orders, lines, customer_ids)
    summary = []
    for name, before in (("dim_customers", customers), ("fact_orders", orders), ("fact_order_items", lines)):
        path = f"{target_dir.rstrip('/')}/{name}"
        result[name].write.mode("overwrite").parquet(path)
        after = spark.read.parquet(path)
        summary.append(
            before.agg(F.count(F.lit(1)).alias("rows_before")).select(
                F.lit(name).alias("table_name"),
                F.col("rows_before").cast("bigint"),
                (F.col("rows_before") - after.agg(F.count(F.lit(1))).scalar()).cast("bigint").alias("rows_removed"),
                after.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("rows_after"),
            )
        )
    return reduce(DataFrame.unionByName, summary)


def publish_to_relational_db(
    spark: SparkSession, source_dir: str, url: str, properties: dict[str, str], warehouse_dir: str | None = None
) -> list[str]:
    """Publish the loaded warehouse's tables to the database at ``url``, dimensions first."""
    target = _loaded_warehouse(spark, source_dir, warehouse_dir)
    tables = warehouse.warehouse_tables(spark, target)
    return jdbc.publish_tables({s.name: tables[s.name] for s in STAR_SCHEMA}, url, properties)


def customer_mart(
    spark: SparkSession,
    source_dir: str,
    cutoff=forecast_ops.DEFAULT_CUTOFF,
    warehouse_dir: str | None = None,
    restarts: int = 10,
    trees: int = 100,
) -> DataFrame:
    """The whole shop flow: segment, forecast, load the warehouse with enriched customers, run the reports.

    Steps run in order and the first failure stops the run with its error.
    Returns the enriched customer table as loaded.
    """
    target = warehouse_dir or default_warehouse(spark, source_dir)
    orders = segment_plan.store_valued_orders(spark, source_dir, f"{target}/_models/valued_orders")
    segment_plan.customer_segmentation(
        spark, source_dir, output_dir=f"{target}/_models/customer_segments", restarts=restarts, orders=orders
    )
    forecast_plan.clv_forecast(
        spark, source_dir, cutoff, output_dir=f"{target}/_models/clv_predictions", trees=trees, orders=orders
    )
    load_star_schema(spark, source_dir, target)
    reports.run_sql_reports(spark, target, output_dir=f"{target}/_reports", show=True)
    return loaded_customers(spark, target)
