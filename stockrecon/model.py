"""Fixed table schemas and the immutable ``Ledger`` value.

The ledger is owned by an outside purchasing application, so the schemas are
fixed: every documented column must be present and is cast to its declared
type on load, while any extra column passes through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

ORDERS = "purchase_orders"
LINES = "po_lines"
ITEMS = "inventory_items"
MOVEMENTS = "inventory_transactions"
RUN_LOG = "run_log"

LEDGER_TABLES = (ORDERS, LINES, ITEMS)
ALL_TABLES = (ORDERS, LINES, ITEMS, MOVEMENTS, RUN_LOG)

QTY = T.DecimalType(18, 4)

# Documented columns of each table, key first, with their types.
SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    ORDERS: [
        ("order_id", T.LongType()),
        ("order_number", T.StringType()),
        ("finalized_count", T.LongType()),
    ],
    LINES: [
        ("line_id", T.LongType()),
        ("order_id", T.LongType()),
        ("placeholder_id", T.LongType()),
        ("finalized", T.ByteType()),
        ("ordered_qty", QTY),
        ("received_qty", QTY),
        ("shape_id", T.LongType()),
        ("grade_id", T.LongType()),
        ("size_id", T.LongType()),
        ("job_number", T.StringType()),
        ("dimension", T.StringType()),
    ],
    ITEMS: [
        ("item_id", T.LongType()),
        ("item_qty", QTY),
        ("on_order", T.ByteType()),
        ("shape_id", T.LongType()),
        ("grade_id", T.LongType()),
        ("size_id", T.LongType()),
        ("dimension", T.StringType()),
        ("job", T.StringType()),
        ("original_job", T.StringType()),
        ("stock", T.ByteType()),
        ("reorder", T.ByteType()),
    ],
    MOVEMENTS: [
        ("transaction_id", T.LongType()),
        ("item_id", T.LongType()),
        ("line_id", T.LongType()),
        ("txn_type", T.StringType()),
        ("quantity", QTY),
        ("txn_ts", T.TimestampType()),
        ("recorded_ts", T.TimestampType()),
        ("user_code", T.StringType()),
        ("memo", T.StringType()),
    ],
    RUN_LOG: [
        ("log_id", T.LongType()),
        ("run_name", T.StringType()),
        ("line_no", T.IntegerType()),
        ("logged_at", T.TimestampType()),
        ("level", T.StringType()),
        ("message", T.StringType()),
    ],
}

KEYS = {name: cols[0][0] for name, cols in SCHEMAS.items()}


def struct_type(table: str) -> T.StructType:
    """The documented columns of ``table`` as a nullable ``StructType``."""
    return T.StructType([T.StructField(n, t, True) for n, t in SCHEMAS[table]])


@dataclass(frozen=True)
class Ledger:
    """The three ledger tables as one immutable state.

    A correction never mutates a ``Ledger``; it returns a new one, which a
    snapshot store can publish as a whole.
    """

    orders: DataFrame
    lines: DataFrame
    items: DataFrame

    def table(self, name: str) -> DataFrame:
        return {ORDERS: self.orders, LINES: self.lines, ITEMS: self.items}[name]

    def tables(self) -> dict[str, DataFrame]:
        return {ORDERS: self.orders, LINES: self.lines, ITEMS: self.items}

    def with_tables(self, **changes: DataFrame) -> "Ledger":
        return replace(self, **changes)
