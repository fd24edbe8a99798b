"""The database column map covers every documented column, and renaming types them."""

from __future__ import annotations

from stockrecon.model import LEDGER_TABLES, SCHEMAS
from stockrecon.sources.jdbc import APPLICATION_TABLES, app_key, renamed


def test_every_documented_column_is_mapped():
    for table in LEDGER_TABLES:
        mapped = set(APPLICATION_TABLES[table][1].values())
        assert mapped == {name for name, _ in SCHEMAS[table]}


def test_keys():
    assert [app_key(t) for t in LEDGER_TABLES] == ["PurchaseOrderID", "PurchaseOrderItemID", "ItemID"]


def test_renaming_types_and_keeps_extra_columns(spark):
    # made-up application rows for the test
    df = spark.createDataFrame(
        [(1, "0000001", 2, "note")],
        "PurchaseOrderID int, PONumber string, NumberOfFinalizedItems int, BuyerNote string",
    )
    out = renamed(df, "purchase_orders")
    assert out.columns == ["order_id", "order_number", "finalized_count", "BuyerNote"]
    assert dict(out.dtypes) == {"order_id": "bigint", "order_number": "string",
                                "finalized_count": "bigint", "BuyerNote": "string"}
