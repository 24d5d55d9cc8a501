"""Access to the raw shop tables of one source folder.

The raw extracts are not cleaned: fact tables carry identical repeated rows.
Every report counts such a row once, so the accessors here return each table
with repeated rows removed.  Each table's rule is that rows sharing its key
are identical copies, so removing copies is a de-duplication on the key.

Orders and lines are first dealt out by order_id, to as many tasks as keep the
rows of each few. Hardly any row is a copy, so looking for copies before this
shuffle would only fill memory. Sums per order and the join of lines with
orders then find their rows in place and shuffle nothing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from basketry.config import DISTINCT_TASK_ROWS, tasks_for
from basketry.schema import (
    CUSTOMERS,
    EXPERIMENT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    PROMOTIONS,
    TableSpec,
)
from basketry.sources.paths import path_exists


def distinct_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Remove identical repeated rows.

    With ``key`` (a column whose equal values mark copies of one row), rows are
    de-duplicated on the key; without it, on the whole row. Both combine
    copies map-side before the shuffle.
    """
    return df.dropDuplicates([key]) if key else df.distinct()


class ShopTables:
    """The shop tables stored as ``<source_dir>/<table>.parquet``.

    ``raw(name)`` returns a table as stored; the named accessors return the
    declared columns with identical repeated rows removed.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.{self.fmt}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))

    def declared(self, spec: TableSpec) -> DataFrame:
        """The table with its declared columns, in declared order."""
        return self.raw(spec.name).select(*[f"`{c}`" for c in spec.column_names])

    # De-duplicated accessors ------------------------------------------------

    def promotions(self) -> DataFrame:
        return distinct_rows(self.declared(PROMOTIONS), "promotion_id")

    def products(self) -> DataFrame:
        return distinct_rows(self.declared(PRODUCTS), "product_id")

    def customers(self) -> DataFrame:
        return distinct_rows(self.declared(CUSTOMERS), "customer_id")

    def orders(self, where: Column | None = None) -> DataFrame:
        """Distinct orders; ``where`` filters before de-duplication so it reaches the Parquet scan.

        Copies of an order are identical, so filtering first keeps exactly the
        orders that filtering afterwards would keep.
        """
        raw = self.declared(ORDERS)
        return self._by_order(raw if where is None else raw.where(where)).dropDuplicates(["order_id"])

    def lines(self) -> DataFrame:
        """Distinct order lines; copies share their order too."""
        return self._by_order(self.declared(ORDER_ITEMS)).dropDuplicates(["order_id", "order_item_id"])

    @cached_property
    def order_tasks(self) -> int:
        """How many tasks orders and lines are dealt to; both to as many, so that they meet."""
        rows = max(self.raw(spec.name).count() for spec in (ORDERS, ORDER_ITEMS) if self.exists(spec.name))
        return tasks_for(self.spark, rows, DISTINCT_TASK_ROWS)

    def _by_order(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.order_tasks, "order_id")

    def experiment(self) -> DataFrame:
        return distinct_rows(self.declared(EXPERIMENT), "user_id")
