"""Read the ledger from the owning relational database in parallel key ranges.

The application names its tables and columns differently; they are renamed
and typed as the file loader does, and extra columns pass through. Each
table is read with ``numPartitions`` range queries on its key. Spark opens
the first range downwards and the last upwards and sends null keys to the
first, so every row is read exactly once whatever the bounds.

Range reads run on separate connections and share no transaction. Point the
reader at a consistent state (a database snapshot, a paused replica, a
restored backup). As a guard, each table's row count and key range are
taken before and after the copy, and the load is refused if they moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.model import ITEMS, LEDGER_TABLES, LINES, ORDERS, KEYS
from stockrecon.sources.files import conform

# Application table names and their column names, mapped to ours.
APPLICATION_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    ORDERS: ("purchaseorders", {
        "PurchaseOrderID": "order_id",
        "PONumber": "order_number",
        "NumberOfFinalizedItems": "finalized_count",
    }),
    LINES: ("purchaseorderitems", {
        "PurchaseOrderItemID": "line_id",
        "PurchaseOrderID": "order_id",
        "OnOrderInventoryItemID": "placeholder_id",
        "Finalized": "finalized",
        "Quantity": "ordered_qty",
        "QuantityReceived": "received_qty",
        "ShapeID": "shape_id",
        "GradeID": "grade_id",
        "SizeID": "size_id",
        "JobNumber": "job_number",
        "DimensionString": "dimension",
    }),
    ITEMS: ("inventoryitems", {
        "ItemID": "item_id",
        "Quantity": "item_qty",
        "OnOrder": "on_order",
        "ShapeID": "shape_id",
        "GradeID": "grade_id",
        "SizeID": "size_id",
        "DimensionString": "dimension",
        "Job": "job",
        "OriginalJob": "original_job",
        "Stock": "stock",
        "Reorder": "reorder",
    }),
}


class SourceChangedError(RuntimeError):
    """A source table changed while it was being copied."""


def app_key(table: str) -> str:
    app_table, columns = APPLICATION_TABLES[table]
    return next(app for app, ours in columns.items() if ours == KEYS[table])


def renamed(df: DataFrame, table: str) -> DataFrame:
    """Application columns renamed to ours (case-insensitive match), then typed."""
    _, columns = APPLICATION_TABLES[table]
    lower = {k.lower(): v for k, v in columns.items()}
    cols = [F.col(f"`{c}`").alias(lower.get(c.lower(), c)) for c in df.columns]
    return conform(df.select(*cols), table)


def fingerprint(spark: SparkSession, url: str, table: str, props: dict) -> tuple:
    """Row count and key range of one application table (one small query)."""
    app_table, _ = APPLICATION_TABLES[table]
    key = app_key(table)
    q = f"(SELECT COUNT(*) AS n, MIN({key}) AS lo, MAX({key}) AS hi FROM {app_table}) fp"
    row = spark.read.jdbc(url, q, properties=props).collect()[0]
    return (int(row[0]), row[1], row[2])


def read_table_jdbc(
    spark: SparkSession, url: str, table: str, props: dict, partitions: int, bounds: tuple
) -> DataFrame:
    app_table, _ = APPLICATION_TABLES[table]
    _, lo, hi = bounds
    if lo is None or partitions <= 1:
        df = spark.read.jdbc(url, app_table, properties=props)
    else:
        df = spark.read.jdbc(
            url, app_table, column=app_key(table), lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=partitions, properties=props,
        )
    return renamed(df, table)


def read_ledger_jdbc(
    spark: SparkSession, url: str, props: dict, partitions: int = 8
) -> tuple[dict[str, DataFrame], dict[str, tuple]]:
    """The three tables as lazy range reads, and the fingerprints taken first."""
    prints = {t: fingerprint(spark, url, t, props) for t in LEDGER_TABLES}
    tables = {t: read_table_jdbc(spark, url, t, props, partitions, prints[t]) for t in LEDGER_TABLES}
    return tables, prints


def check_unchanged(spark: SparkSession, url: str, props: dict, before: dict[str, tuple]) -> None:
    for t, fp in before.items():
        now = fingerprint(spark, url, t, props)
        if now != fp:
            raise SourceChangedError(f"{t} changed during the copy: {fp} -> {now}")
