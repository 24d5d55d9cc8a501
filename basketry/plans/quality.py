"""Data-quality and profiling jobs over a folder of shop tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from basketry.config import stable_token
from basketry.operators import lines as line_ops
from basketry.operators import profiling, quality
from basketry.plans.segments import default_output
from basketry.schema import SPECS, STAR_SCHEMA
from basketry.sources.tables import ShopTables

log = logging.getLogger(__name__)


def _star_tables(t: ShopTables) -> dict[str, DataFrame]:
    return {spec.name: t.raw(spec.name) for spec in STAR_SCHEMA if t.exists(spec.name)}


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key values found in more than one row of each shop table."""
    return quality.duplicate_key_report(_star_tables(ShopTables(spark, source_dir)), SPECS)


def column_violation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NOT NULL, length and precision violations per table column."""
    return quality.column_violation_counts(_star_tables(ShopTables(spark, source_dir)), SPECS)


def orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key values with no parent row."""
    return quality.orphan_report(_star_tables(ShopTables(spark, source_dir)), SPECS)


def quarantine_order_lines(spark: SparkSession, source_dir: str, accepted_dir: str | None = None,
                           quarantine_dir: str | None = None) -> DataFrame:
    """Lines whose order or product does not exist, with the reason.

    Accepted lines and quarantined lines are also written as Parquet, replacing earlier
    contents, to the given folders or to folders for this source below the shared work folder.
    """
    t = ShopTables(spark, source_dir)
    token = stable_token(source_dir)
    accepted_dir = accepted_dir or default_output(spark, f"order_lines_{token}")
    quarantine_dir = quarantine_dir or default_output(spark, f"order_lines_quarantine_{token}")
    # Kept for the second table, or else all lines would be shuffled again for a few rejected ones.
    classified = line_ops.classify_order_lines(t.raw("fact_order_items"), t.orders(), t.products()).persist()
    try:
        accepted, quarantined = line_ops.split_quarantine(classified)
        accepted.write.mode("overwrite").parquet(accepted_dir)
        quarantined.write.mode("overwrite").parquet(quarantine_dir)
    finally:
        classified.unpersist()
    return spark.read.parquet(quarantine_dir)


def eda_report(spark: SparkSession, source_dir: str, show: bool = True) -> DataFrame:
    """One-row profile of the raw shop tables.

    With ``show`` the job also logs each table's row and column count and the
    five customers with the lowest customer_id.
    """
    t = ShopTables(spark, source_dir)
    raw = {spec.name: t.raw(spec.name) for spec in STAR_SCHEMA}
    if show:
        for r in profiling.table_shapes(raw).collect():
            log.info("%s: %d rows, %d columns", r["table_name"], r["rows"], r["columns"])
        for r in profiling.preview(t.customers(), "customer_id").collect():
            log.info("customer preview: %s", r.asDict())
    return profiling.eda_report(spark, raw, t.lines(), t.products())


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column count of each shop table as stored."""
    t = ShopTables(spark, source_dir)
    return profiling.table_shapes({spec.name: t.raw(spec.name) for spec in STAR_SCHEMA})
