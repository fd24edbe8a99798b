"""Small ledgers built row by row for tests, with the documented schemas."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from stockrecon.model import ITEMS, LINES, ORDERS, Ledger, struct_type
from stockrecon.plans.load import load_tables
from stockrecon.sinks.snapshots import SnapshotStore


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def order(order_id, number, counter):
    return (order_id, number, counter)


def line(line_id, order_id, link, finalized, ordered, received, shape=1, grade=1, size=1, job="J1", dim="D1"):
    return (line_id, order_id, link, finalized, d(ordered), d(received), shape, grade, size, job, dim)


def item(item_id, qty, on_order, shape=1, grade=1, size=1, dim="D1", job="J1", original_job="J1", stock=0, reorder=0):
    return (item_id, d(qty), on_order, shape, grade, size, dim, job, original_job, stock, reorder)


def ledger(spark, orders, lines, items) -> Ledger:
    return Ledger(
        spark.createDataFrame(orders, struct_type(ORDERS)),
        spark.createDataFrame(lines, struct_type(LINES)),
        spark.createDataFrame(items, struct_type(ITEMS)),
    )


def store_with(spark, led: Ledger) -> SnapshotStore:
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    load_tables(store, led.tables())
    return store


def rows_by(df, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}


def edge_case_ledger(spark) -> Ledger:
    """One line per edge case; each orders 10 on order 1 unless noted."""
    lines = [
        line(1, 1, 101, 0, 10, 10),      # received
        line(2, 1, 102, None, 10, 10),   # null flag
        line(3, 1, 103, 0, 10, 12),      # over-received
        line(4, 1, 104, 0, 10, 4),       # partial
        line(5, 1, 105, None, 10, 0),    # not received
        line(6, 1, 106, 0, 10, 4),       # partial, item at zero
        line(7, 1, 107, 0, 10, None),    # null receipt, item at zero
        line(8, 1, 108, 0, 10, 10),      # item not on order
        line(9, 1, 109, 0, 10, 10),      # null on-order flag
        line(10, 1, 110, 0, 10, 10),     # item still positive
        line(11, 1, 111, 0, 10, 10),     # negative item
        line(12, 1, 112, 0, 10, 10),     # null item quantity
        line(13, 1, 113, 0, 10, 10),     # dangling link
        line(14, 1, 101, 0, 10, 10),     # shares line 1's item
        line(15, 1, 115, 1, 10, 10),     # half finalized
        line(16, 1, None, 1, 10, 4),     # finalized too early
        line(17, 1, None, 0, 10, 10),    # open with no link
        line(18, 99, 118, 0, 10, 10),    # order row missing
    ]
    items = [
        item(101, 0, 1), item(102, 0, 1), item(103, 0, 1), item(104, 6, 1), item(105, 10, 1),
        item(106, 0, 1), item(107, 0, 1), item(108, 0, 0), item(109, 0, None), item(110, 3, 1),
        item(111, -1, 1), item(112, None, 1), item(115, 0, 1), item(118, 0, 1),
        item(200, 0, 1),  # unlinked zero-quantity item
    ]
    orders = [order(1, "0000001", 0), order(2, "0000002", None), order(3, "0000001", 5)]
    return ledger(spark, orders, lines, items)
