"""Compare a Spark result with a DuckDB result of the same SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

SHOP_TABLES = (
    "dim_promotions", "dim_products", "dim_customers", "fact_orders", "fact_order_items", "ab_test_data",
    "checkout_events", "order_feed", "line_feed",
)


def duckdb_rows(sql: str, source_dir: str):
    con = duckdb.connect()
    try:
        for name in SHOP_TABLES:
            path = Path(source_dir) / f"{name}.parquet"
            if path.exists():
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v) if v.as_tuple().exponent < -2 else str(v.quantize(Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def compare(spark_df, sql: str, source_dir: str, rel: float = 1e-6, ordered: bool = False):
    """Return a list of differences (empty when the rows are equal, floats within ``rel``)."""
    cols, expected = duckdb_rows(sql, source_dir)
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return [f"columns differ: spark {got_cols} vs sql {cols}"]
    if len(got) != len(exp):
        return [f"row counts differ: spark {len(got)} vs sql {len(exp)}"]
    if not ordered:
        got, exp = sorted(got, key=_sort_key), sorted(exp, key=_sort_key)
    for g, e in zip(got, exp):
        if len(g) != len(e) or not all(_close(a, b, rel) for a, b in zip(g, e)):
            return [f"rows differ: spark {g} vs sql {e}"]
    return []
