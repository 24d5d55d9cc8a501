"""Declared schemas of the shop tables and the rules attached to them.

Each table is declared once: column types, which columns are text with a
declared length, which decimals have a declared precision, declared defaults,
the primary key and the foreign keys.  Readers, the warehouse loader and the
constraint reports all work from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)
AMOUNT = T.DecimalType(38, 2)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    max_length: int | None = None
    default: object | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


PROMOTIONS = TableSpec(
    "dim_promotions",
    (
        ColumnSpec("promotion_id", T.LongType()),
        ColumnSpec("promo_name", T.StringType(), max_length=50),
        ColumnSpec("discount_pct", RATE, default=Decimal("0.00")),
    ),
    key=("promotion_id",),
)

PRODUCTS = TableSpec(
    "dim_products",
    (
        ColumnSpec("product_id", T.LongType()),
        ColumnSpec("product_name", T.StringType(), max_length=100),
        ColumnSpec("category", T.StringType(), max_length=50),
        ColumnSpec("price", MONEY),
        ColumnSpec("cost", MONEY),
    ),
    key=("product_id",),
)

CUSTOMERS = TableSpec(
    "dim_customers",
    (
        ColumnSpec("customer_id", T.LongType()),
        ColumnSpec("sign_up_date", T.DateType()),
        ColumnSpec("age", T.IntegerType()),
        ColumnSpec("region", T.StringType(), max_length=50),
        ColumnSpec("acquisition_channel", T.StringType(), max_length=50),
    ),
    key=("customer_id",),
)

ORDERS = TableSpec(
    "fact_orders",
    (
        ColumnSpec("order_id", T.LongType()),
        ColumnSpec("customer_id", T.LongType()),
        ColumnSpec("order_date", T.TimestampNTZType()),
        ColumnSpec("promotion_id", T.LongType()),
    ),
    key=("order_id",),
    foreign_keys=(
        ("customer_id", "dim_customers", "customer_id"),
        ("promotion_id", "dim_promotions", "promotion_id"),
    ),
)

ORDER_ITEMS = TableSpec(
    "fact_order_items",
    (
        ColumnSpec("order_item_id", T.LongType()),
        ColumnSpec("order_id", T.LongType()),
        ColumnSpec("product_id", T.LongType()),
        ColumnSpec("quantity", T.IntegerType(), default=1),
        ColumnSpec("unit_price", MONEY),
        ColumnSpec("discount_amount", MONEY, default=Decimal("0.00")),
    ),
    key=("order_item_id",),
    foreign_keys=(
        ("order_id", "fact_orders", "order_id"),
        ("product_id", "dim_products", "product_id"),
    ),
)

EXPERIMENT = TableSpec(
    "ab_test_data",
    (
        ColumnSpec("user_id", T.LongType()),
        ColumnSpec("group", T.StringType()),
        ColumnSpec("converted", T.IntegerType()),
        ColumnSpec("purchase_amount", MONEY),
    ),
    key=("user_id",),
)

# Live logs, which streaming jobs follow. Each row has the time it happened and the time it arrived.
CHECKOUT_EVENTS = TableSpec(
    "checkout_events",
    (
        ColumnSpec("event_id", T.LongType()),
        ColumnSpec("user_id", T.LongType()),
        ColumnSpec("group", T.StringType()),
        ColumnSpec("event_type", T.StringType()),
        ColumnSpec("amount", MONEY),
        ColumnSpec("event_time", T.TimestampNTZType()),
        ColumnSpec("received_at", T.TimestampNTZType()),
    ),
    key=("event_id",),
)

ORDER_FEED = TableSpec(
    "order_feed",
    (
        ColumnSpec("order_id", T.LongType()),
        ColumnSpec("customer_id", T.LongType()),
        ColumnSpec("order_time", T.TimestampNTZType()),
        ColumnSpec("received_at", T.TimestampNTZType()),
    ),
    key=("order_id",),
)

LINE_FEED = TableSpec(
    "line_feed",
    (*ORDER_ITEMS.columns, ColumnSpec("line_time", T.TimestampNTZType()), ColumnSpec("received_at", T.TimestampNTZType())),
    key=("order_item_id",),
)

# Columns the warehouse adds to customers for model outputs.
CUSTOMER_MODEL_COLUMNS = (
    ColumnSpec("clv_predicted", MONEY),
    ColumnSpec("customer_segment", T.StringType(), max_length=50),
    ColumnSpec("churn_risk_score", T.DecimalType(5, 4)),
)

# The five star-schema tables in load order: dimensions before facts.
STAR_SCHEMA = (PROMOTIONS, PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS)
ALL_TABLES = STAR_SCHEMA + (EXPERIMENT,)
SPECS = {spec.name: spec for spec in ALL_TABLES}


def conform(df: DataFrame, spec: TableSpec, fill_defaults: bool = True) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    With ``fill_defaults`` a NULL in a column that declares a default takes the
    default; a declared column absent from ``df`` is filled with its default
    (or NULL).
    """
    present = set(df.columns)
    cols: list[Column] = []
    for c in spec.columns:
        value = F.col(f"`{c.name}`").cast(c.dtype) if c.name in present else F.lit(None).cast(c.dtype)
        if isinstance(c.dtype, (T.DoubleType, T.FloatType)):
            value = F.nanvl(value, F.lit(None).cast(c.dtype))
        if fill_defaults and c.default is not None:
            value = F.coalesce(value, F.lit(c.default).cast(c.dtype))
        cols.append(value.alias(c.name))
    return df.select(*cols)


def fill_defaults(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULLs in the named columns (for example measures left NULL by an outer join)."""
    return df.select(
        *[
            F.coalesce(F.col(f"`{c}`"), F.lit(values[c]).cast(df.schema[c].dataType)).alias(c) if c in values else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def declared_ddl(spec: TableSpec, extra: tuple[ColumnSpec, ...] = ()) -> str:
    """Column list for CREATE TABLE, with VARCHAR lengths and DEFAULT values."""
    parts = []
    for c in spec.columns + extra:
        if c.max_length is not None:
            sql_type = f"VARCHAR({c.max_length})"
        else:
            sql_type = c.dtype.simpleString().upper()
        text = f"`{c.name}` {sql_type}"
        if c.default is not None:
            text += f" DEFAULT {c.default}"
        parts.append(text)
    return ", ".join(parts)
