"""Small hand-made shop tables whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from basketry.schema import CUSTOMERS, EXPERIMENT, ORDER_ITEMS, ORDERS, PRODUCTS, PROMOTIONS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


EDGE_ROWS = {
    CUSTOMERS: [
        (1, dt.date(2025, 1, 1), 30, "North", "Search"),
        (2, dt.date(2025, 1, 1), 41, "South", "Direct"),
        (3, dt.date(2025, 6, 1), 25, "North", "Email"),
        (4, dt.date(2025, 3, 1), 63, "West", "Search"),
    ],
    PRODUCTS: [
        (1, "Kettle", "Home", D("20.00"), D("9.00")),
        (2, "Mug", "Home", D("5.00"), D("2.00")),
        (3, "Lamp", "Home", D("30.00"), D("14.00")),
        (4, "Rug", "Home", D("50.00"), D("25.00")),
        (5, "Vase", "Home", D("10.00"), D("4.00")),
        (6, "Atlas", "Books", D("10.05"), D("5.00")),
        (7, "Atlas", "Books", D("12.00"), D("6.00")),
    ],
    PROMOTIONS: [(1, "Base", D("0.00")), (2, "Ten", D("0.10"))],
    ORDERS: [
        (1, 1, ts("2025-01-01 23:00:00"), 1),
        (2, 1, ts("2025-01-02 05:00:00"), 2),
        (3, 1, ts("2025-03-10 00:00:00"), 1),
        (4, 2, ts("2025-03-10 00:00:00"), 1),
        (5, 2, ts("2025-03-10 00:00:00"), 1),
        (6, 2, ts("2025-12-31 18:00:00"), 1),
        (7, 3, ts("2026-01-01 00:00:00"), 1),
    ],
    ORDER_ITEMS: [
        (1, 1, 1, 4, D("20.00"), D("0.00")),
        (2, 2, 6, 1, D("10.05"), D("1.01")),
        (3, 3, 2, 4, D("5.00"), D("0.00")),
        (4, 3, 3, 3, D("28.00"), D("0.00")),
        (5, 4, 4, 2, D("50.00"), D("0.00")),
        (6, 5, 5, 1, D("10.00"), D("0.00")),
        (7, 7, 7, 2, D("12.00"), D("0.00")),
    ],
}


def write_tables(spark, folder, rows_by_spec) -> str:
    """Write each spec's rows as ``<folder>/<table>.parquet``; returns the folder."""
    for spec, rows in rows_by_spec.items():
        spark.createDataFrame(rows, spec.struct).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{spec.name}.parquet"
        )
    return str(folder)


def experiment_rows(control, treatment):
    """Experiment rows from (converted, amount) pairs per arm; user ids are made up for the test."""
    rows, uid = [], 1
    for group, pairs in (("Control", control), ("Treatment", treatment)):
        for converted, amount in pairs:
            rows.append((uid, group, converted, None if amount is None else D(str(amount))))
            uid += 1
    return {EXPERIMENT: rows}
