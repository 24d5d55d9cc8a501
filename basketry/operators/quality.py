"""Table constraints as report jobs: repeated keys, column rules, orphans and cascading deletes.

Spark's Parquet tables do not enforce primary keys, NOT NULL or foreign keys,
so the declared rules are checked by these jobs. They report and never block.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.config import broadcast_if_small
from basketry.schema import TableSpec

# Largest absolute value of each declared decimal type.
DECIMAL_LIMITS = {(10, 2): "99999999.99", (5, 2): "999.99"}


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values found in more than one row as stored.

    occurrences counts rows with the value (copies included); distinct_rows
    counts distinct full rows among them (1 means only identical copies).
    Rows are first grouped by their full content, so the count per key comes
    from partial sums and never needs all of a key's rows in one task.
    """
    by_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = by_row.groupBy(F.col(f"`{key}`").alias("key_value")).agg(
        F.sum("_copies").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return per_key.where(F.col("occurrences") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.col("key_value").cast("bigint").alias("key_value"),
        "occurrences",
        "distinct_rows",
    )


def duplicate_key_report(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Repeated primary-key values of every table, one row per table and value."""
    parts = [duplicate_keys(tables[name], name, specs[name].key[0]) for name in tables]
    return reduce(DataFrame.unionByName, parts)


def _limit_for(dtype: T.DataType, spec: TableSpec | None, name: str):
    if spec is not None:
        try:
            declared = spec.column(name).dtype
        except KeyError:
            declared = dtype
    else:
        declared = dtype
    if isinstance(declared, T.DecimalType):
        return DECIMAL_LIMITS.get((declared.precision, declared.scale))
    return None


def column_violations(df: DataFrame, table_name: str, spec: TableSpec | None = None) -> DataFrame:
    """Per column of ``df`` as stored: NULLs, text beyond its declared length, decimals out of range.

    One pass: a single aggregation computes every count, which is then turned
    into one row per column.
    """
    aggs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        max_len = None
        if spec is not None:
            try:
                max_len = spec.column(field.name).max_length
            except KeyError:
                max_len = None
        limit = _limit_for(field.dataType, spec, field.name)
        too_long = F.count_if(F.length(c) > max_len) if max_len is not None else F.lit(0)
        if limit is not None:
            out_of_range = F.count_if(F.abs(c.cast("decimal(38,2)")) > F.lit(limit).cast("decimal(38,2)"))
        else:
            out_of_range = F.lit(0)
        aggs.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count_if(c.isNull()).cast("bigint").alias("null_count"),
                too_long.cast("bigint").alias("too_long"),
                out_of_range.cast("bigint").alias("out_of_range"),
            )
        )
    one_row = df.agg(F.array(*aggs).alias("_cols"))
    return one_row.select(F.inline("_cols")).select(
        F.lit(table_name).alias("table_name"), "column_name", "null_count", "too_long", "out_of_range"
    )


def column_violation_counts(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """NOT NULL, text-length and decimal-range violations per table column."""
    parts = [column_violations(tables[name], name, specs.get(name)) for name in tables]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_values(child: DataFrame, spec: TableSpec, keys: list[tuple[str, str, str]]) -> DataFrame:
    """How many distinct rows of ``child`` carry each foreign-key value, one row per ``relation`` and value.

    Only the table's key and its foreign keys are read, and copies removed once for all of
    them. Counting per value before any join keeps a frequent value from weighing on one task.
    """
    rows = child.select(*spec.key, *(column for column, _, _ in keys)).distinct()
    values = [
        F.struct(F.lit(f"{spec.name}.{column}").alias("relation"), F.col(column).cast("bigint").alias("key_value"))
        for column, _, _ in keys
    ]
    carried = rows.select(F.inline(F.array(*values))).where("key_value is not null")
    return carried.groupBy("relation", "key_value").agg(F.count(F.lit(1)).alias("orphan_rows"))


def orphan_report(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Foreign-key values without a parent row, with the distinct child rows that carry each.

    Covers every declared foreign key whose child and parent tables are present.
    """
    carried, parents = [], []
    for name, spec in specs.items():
        keys = [key for key in spec.foreign_keys if name in tables and key[1] in tables]
        if keys:
            carried.append(foreign_key_values(tables[name], spec, keys))
        for column, parent, parent_key in keys:
            known = tables[parent].select(F.col(parent_key).cast("bigint").alias("key_value"))
            parents.append(known.select(F.lit(f"{name}.{column}").alias("relation"), "key_value"))
    union = partial(reduce, DataFrame.unionByName)
    return union(carried).join(union(parents), ["relation", "key_value"], "left_anti")


def cascade_delete(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, customer_ids: DataFrame
) -> dict[str, DataFrame]:
    """Remove customers in ``customer_ids`` with their orders and those orders' lines.

    Follows the cascading foreign keys: orders of a removed customer go
    (registered or not), then lines of a removed order go. Lines whose order
    never existed stay. Rows are kept as stored, identical copies included.
    Returns the remaining and the removed rows of each table.
    """
    ids = customer_ids.select(F.col("customer_id").cast("bigint").alias("customer_id")).distinct()
    ids = broadcast_if_small(ids)
    removed_orders = orders.join(ids, "customer_id", "left_semi").select(*orders.columns)
    removed_order_ids = removed_orders.select("order_id").distinct()
    return {
        "dim_customers": customers.join(ids, "customer_id", "left_anti").select(*customers.columns),
        "fact_orders": orders.join(ids, "customer_id", "left_anti").select(*orders.columns),
        "fact_order_items": lines.join(removed_order_ids, "order_id", "left_anti").select(*lines.columns),
        "removed_dim_customers": customers.join(ids, "customer_id", "left_semi").select(*customers.columns),
        "removed_fact_orders": removed_orders,
        "removed_fact_order_items": lines.join(removed_order_ids, "order_id", "left_semi").select(*lines.columns),
    }
