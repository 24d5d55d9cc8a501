"""The star-schema warehouse: typed tables loaded from raw extracts, dimensions first.

Each warehouse table is a Parquet folder ``<warehouse_dir>/<table>``, replaced
as a whole on every load.  Spark's overwrite first clears the folder and only
commits finished task files, so rerunning a load that stopped partway (some
tables replaced, one half written, others from an earlier load) ends exactly
as one clean load: nothing partial or stale survives.  Tables are also
registered in a database of the session catalog for SQL.

The fact tables are stored in ranges of their ids, one folder ``id_range=<n>``
for ``IDS_PER_RANGE`` ids.  Ids are handed out in ascending order, so a delivery
of recent rows reads and rewrites the latest ranges and leaves older files alone.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.schema import (
    CUSTOMER_MODEL_COLUMNS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    SPECS,
    STAR_SCHEMA,
    TableSpec,
    conform,
    declared_ddl,
)
from basketry.sources.paths import path_exists, remove_folder
from basketry.sources.tables import ShopTables

log = logging.getLogger(__name__)

ID_RANGE = "id_range"
#: A range of order lines takes a few gigabytes.
IDS_PER_RANGE = 1 << 27
LISTED_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def table_path(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{name}"


def create_star_schema(spark: SparkSession, database: str, warehouse_dir: str) -> None:
    """Create the database and the five typed tables (with defaults) if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for spec in STAR_SCHEMA:
        extra = CUSTOMER_MODEL_COLUMNS if spec.name == CUSTOMERS.name else ()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{spec.name}` ({declared_ddl(spec, extra)}) "
            f"USING parquet LOCATION '{table_path(warehouse_dir, spec.name)}'"
        )


def in_id_ranges(spec: TableSpec) -> bool:
    """Whether a table is stored in ranges of its ids."""
    return spec.name in (ORDERS.name, ORDER_ITEMS.name)


def with_id_range(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of a fact table with the range their id lies in; other tables as they are."""
    if not in_id_ranges(spec):
        return df
    return df.withColumn(ID_RANGE, F.floor(F.col(spec.key[0]) / IDS_PER_RANGE))


def prepare_table(raw: DataFrame, spec: TableSpec, enriched: DataFrame | None = None) -> DataFrame:
    """Declared columns and types, declared defaults filled, identical repeated rows stored once.

    For customers, the model columns come from ``enriched`` (customer_id and any of
    them) or are NULL. Rows of a fact table are shuffled once, in the order of their ids, which
    brings copies together and gives each file a short range of ids.
    """
    table = conform(raw, spec)
    if in_id_ranges(spec):
        return with_id_range(table.repartitionByRange(spec.key[0]).distinct(), spec)
    table = table.distinct()
    if spec.name == CUSTOMERS.name:
        if enriched is not None:
            known = [c.name for c in CUSTOMER_MODEL_COLUMNS if c.name in enriched.columns]
            model_cols = enriched.select("customer_id", *known).distinct()
            table = table.join(model_cols, "customer_id", "left")
        for c in CUSTOMER_MODEL_COLUMNS:
            if c.name not in table.columns:
                table = table.withColumn(c.name, F.lit(None).cast(c.dtype))
        table = table.select(*spec.column_names, *[c.name for c in CUSTOMER_MODEL_COLUMNS])
    return table


def replace_table(df: DataFrame, path: str, only_ranges: bool = False) -> None:
    """Replace a warehouse table's rows and schema, or with ``only_ranges`` just the id ranges in ``df``.

    A task writes a file for each id range that it has rows of, so they should be in few tasks each.
    """
    if ID_RANGE not in df.columns:
        df.write.mode("overwrite").parquet(path)
        return
    writer = df.write.mode("overwrite").partitionBy(ID_RANGE)
    writer.option("partitionOverwriteMode", "dynamic" if only_ranges else "static").parquet(path)


def reload_table(spark: SparkSession, df: DataFrame, database: str, spec: TableSpec) -> None:
    """Empty and refill a declared table, keeping its declared schema.

    The rows are conformed to the declaration first (types, defaults); the
    insert overwrites the table's contents but not its definition.
    """
    table = f"`{database}`.`{spec.name}`"
    declared = [f.name for f in spark.table(table).schema.fields]
    rows = conform(df, spec)
    for name in declared:
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(spark.table(table).schema[name].dataType))
    rows.select(*declared).write.insertInto(table, overwrite=True)


def register_tables(spark: SparkSession, database: str, warehouse_dir: str, names) -> None:
    """Register (or refresh) warehouse folders as tables of ``database``.

    Their id ranges are listed from the folder, not kept in the catalog, so that a
    range added by a later merge is seen.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    before = spark.conf.get(LISTED_PARTITIONS)
    spark.conf.set(LISTED_PARTITIONS, "false")
    try:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
            spark.sql(
                f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{table_path(warehouse_dir, name)}'"
            )
    finally:
        spark.conf.set(LISTED_PARTITIONS, before)


def load_star_schema(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    database: str = "shop_warehouse",
    enriched_customers: DataFrame | None = None,
) -> DataFrame:
    """Load each raw table that exists into the warehouse, dimensions before facts.

    Rows breaking a foreign key are kept (the load runs with key checks off);
    every other value is stored unchanged. Returns table_name and rows_loaded
    (distinct rows stored) per loaded table. Running it twice leaves the same tables.
    """
    t = ShopTables(spark, source_dir)
    loaded = []
    for spec in STAR_SCHEMA:
        if not t.exists(spec.name):
            log.info("skipping %s: no input", spec.name)
            continue
        path = table_path(warehouse_dir, spec.name)
        replace_table(prepare_table(t.raw(spec.name), spec, enriched_customers), path)
        loaded.append(spec.name)
        log.info("loaded %s", spec.name)
    register_tables(spark, database, warehouse_dir, loaded)
    counts = [
        spark.read.parquet(table_path(warehouse_dir, name)).agg(F.count(F.lit(1))).select(
            F.lit(name).alias("table_name"), F.col("count(1)").cast("bigint").alias("rows_loaded")
        )
        for name in loaded
    ]
    none = spark.createDataFrame([], "table_name string, rows_loaded bigint")
    return reduce(DataFrame.unionByName, counts) if counts else none


def merge_rows(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Stored rows with the delivered ones put in, and what became of each row in ``change``.

    A delivered row with a new key is ``inserted``. A stored row that differs from the
    delivered one in any delivered column is ``updated``; NULL equals NULL. All others are
    ``kept``. Columns missing from the delivery keep their stored values. ``key`` is unique
    and never NULL on both sides.
    """
    old, new = F.col("old"), F.col("new")
    both = stored.select(key, F.struct("*").alias("old")).join(
        delivered.select(key, F.struct("*").alias("new")), key, "full"
    )
    added = [c for c in delivered.columns if c not in stored.columns]
    before = {c: old[c] for c in stored.columns} | {c: F.lit(None) for c in added}
    same = reduce(lambda a, b: a & b, [new[c].eqNullSafe(before[c]) for c in delivered.columns])
    change = F.when(old.isNull(), "inserted").when(new.isNull() | same, "kept").otherwise("updated")
    merged = [
        F.when(new.isNotNull(), new[c]).otherwise(value) if c in delivered.columns else value
        for c, value in before.items()
    ]
    return both.select(*[value.alias(c) for c, value in zip(before, merged)], change.alias("change"))


def _stage_merge(spark: SparkSession, path: str, delivered: DataFrame, spec: TableSpec, staged: str) -> None:
    """Write the merged rows of a table, of a fact table only those in id ranges that the delivery reaches."""
    stored, delivered = spark.read.parquet(path), with_id_range(delivered, spec)
    if ID_RANGE in delivered.columns:
        if ID_RANGE not in stored.columns:
            raise ValueError(f"{path} isn't stored in id ranges; load the warehouse again before merging")
        reached = [row[0] for row in delivered.select(ID_RANGE).distinct().collect()]
        stored = stored.where(F.col(ID_RANGE).isin(reached))
    # Dealt out by the key, copies meet where the merge needs them, and rows travel only once.
    key = spec.key[0]
    merge_rows(stored.repartition(key), delivered.repartition(key).distinct(), key).write.mode("overwrite").parquet(staged)


def _apply_merge(spark: SparkSession, staged: str, path: str) -> tuple[int, int, int, int]:
    """Put staged rows into their table where something changed; returns rows before, inserted, updated and after."""
    merged = spark.read.parquet(staged)
    in_ranges = ID_RANGE in merged.columns
    counts = merged.groupBy(F.col(ID_RANGE) if in_ranges else F.lit(0).alias(ID_RANGE)).agg(
        F.count_if(F.col("change") == "inserted").alias("inserted"),
        F.count_if(F.col("change") == "updated").alias("updated"),
        F.count("change").alias("after"),
    ).collect()
    changed = [row[ID_RANGE] for row in counts if row.inserted or row.updated]
    rows = merged.drop("change")
    if changed:
        if in_ranges:
            rows = rows.where(F.col(ID_RANGE).isin(changed)).hint("rebalance", ID_RANGE)
        replace_table(rows, path, only_ranges=True)
        spark.catalog.refreshByPath(path)
    inserted, updated, after = (sum(row[c] for row in counts) for c in ("inserted", "updated", "after"))
    if in_ranges:
        reached = [row[ID_RANGE] for row in counts]
        after += spark.read.schema(rows.schema).parquet(path).where(~F.col(ID_RANGE).isin(reached)).count()
    return after - inserted, inserted, updated, after


def merge_delivery(spark: SparkSession, warehouse_dir: str, delivery: dict[str, DataFrame], merge_id: str) -> DataFrame:
    """Merge delivered tables into the warehouse by their keys (``merge_rows``); identical repeated rows count once.

    Files change only where rows do: in the id ranges of new or changed facts, and in
    dimension tables with a new or changed row. All merged rows are first written below
    ``_merges/<merge_id>``, and only then put into the warehouse tables. After a stop, run
    the merge again with its ``merge_id``: staged tables are used as they are, so the
    warehouse ends as after one uninterrupted merge. A finished merge keeps its report and
    removes the tables it staged; those staged by an earlier, stopped run stay.
    Returns table_name, rows_before, rows_inserted, rows_updated and rows_after.
    """
    folder = table_path(warehouse_dir, f"_merges/{merge_id}")
    report = f"{folder}/report"
    if path_exists(spark, f"{report}/_SUCCESS"):
        return spark.read.parquet(report)
    staged_here = []
    for name, rows in delivery.items():
        staged = f"{folder}/{name}"
        if not path_exists(spark, f"{staged}/_SUCCESS"):
            if not path_exists(spark, staged):
                staged_here.append(staged)
            _stage_merge(spark, table_path(warehouse_dir, name), rows, SPECS[name], staged)
    counts = [(name, *_apply_merge(spark, f"{folder}/{name}", table_path(warehouse_dir, name))) for name in delivery]
    columns = "table_name string, rows_before long, rows_inserted long, rows_updated long, rows_after long"
    spark.createDataFrame(counts, columns).coalesce(1).write.mode("overwrite").parquet(report)
    for staged in staged_here:
        remove_folder(spark, staged)
    return spark.read.parquet(report)


def is_loaded(spark: SparkSession, warehouse_dir: str) -> bool:
    """Whether a finished load has left all warehouse tables."""
    return all(path_exists(spark, f"{table_path(warehouse_dir, s.name)}/_SUCCESS") for s in STAR_SCHEMA)


def warehouse_tables(spark: SparkSession, warehouse_dir: str, names=None) -> dict[str, DataFrame]:
    """The loaded warehouse tables as DataFrames, without the ranges they are stored in."""
    names = names or [s.name for s in STAR_SCHEMA]
    return {n: spark.read.parquet(table_path(warehouse_dir, n)).drop(ID_RANGE) for n in names}
