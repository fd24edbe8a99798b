"""The worked examples: one line, two lines on one order, partial receipts and reopening."""

from __future__ import annotations

from stockrecon.operators.checks import ANY_RECEIPT, FULL_RECEIPT, ZERO_PLACEHOLDER
from stockrecon.operators.reports import outstanding_totals
from stockrecon.operators.selections import pending_partial_receipts
from stockrecon.plans.finalize import finalize
from stockrecon.plans.reopen import reopen
from tests.ledger_rows import d, item, ledger, line, order, rows_by, store_with


def test_one_line_finalized_under_every_policy(spark):
    for policy in (ZERO_PLACEHOLDER, ANY_RECEIPT, FULL_RECEIPT):
        led = ledger(spark, [order(100, "0000100", 3)], [line(501, 100, 9501, 0, 5, 5)], [item(9501, 0, 1)])
        store = store_with(spark, led)
        result = finalize(store, policy)
        assert result.status == "applied", policy
        after = store.read()
        assert after.items.count() == 0
        ln = after.lines.collect()[0]
        assert ln["finalized"] == 1 and ln["placeholder_id"] is None
        assert after.orders.collect()[0]["finalized_count"] == 4


def test_two_lines_on_one_order(spark):
    led = ledger(
        spark,
        [order(31, "0000031", 0)],
        [line(611, 31, 9611, 0, 1, 1), line(612, 31, 9612, 0, 1, 1)],
        [item(9611, 0, 1), item(9612, 0, 1)],
    )
    store = store_with(spark, led)
    assert finalize(store).status == "applied"
    after = store.read()
    assert after.items.count() == 0
    assert all(r["finalized"] == 1 and r["placeholder_id"] is None for r in after.lines.collect())
    assert after.orders.collect()[0]["finalized_count"] == 2
    assert finalize(store).status == "empty"


def partial_receipt_ledger(spark):
    return ledger(
        spark,
        [order(1, "0000041", 0), order(2, "0000042", 0)],
        [
            line(701, 1, 9001, 0, 50, 30),
            line(702, 1, 9002, 0, 90, 75),
            line(703, 1, 9003, 0, 90, 75),
            line(704, 2, 9004, 0, 12, 8),
        ],
        [item(9001, 20, 1), item(9002, 15, 1), item(9003, 15, 1), item(9004, 4, 1)],
    )


def test_partial_receipts_then_reopen(spark):
    led = partial_receipt_ledger(spark)
    assert {r["line_id"] for r in pending_partial_receipts(led).collect()} == {701, 702, 703, 704}
    store = store_with(spark, led)
    assert finalize(store, ZERO_PLACEHOLDER).status == "empty"
    assert finalize(store, FULL_RECEIPT).status == "empty"
    assert finalize(store, ANY_RECEIPT).status == "applied"
    after = store.read()
    assert rows_by(after.orders, "order_id")[1]["finalized_count"] == 3
    assert rows_by(after.orders, "order_id")[2]["finalized_count"] == 1
    totals = rows_by(outstanding_totals(after), "scope")["reopen_candidates"]
    assert totals["lines"] == 4 and totals["remaining_total"] == d(54)

    result = reopen(store, first_id=20001)
    assert result.status == "applied"
    new = rows_by(result.verification, "line_id")
    assert {k: v["new_item_id"] for k, v in new.items()} == {701: 20001, 702: 20002, 703: 20003, 704: 20004}
    reopened = store.read()
    items = rows_by(reopened.items, "item_id")
    assert [items[i]["item_qty"] for i in (20001, 20002, 20003, 20004)] == [d(20), d(15), d(15), d(4)]
    assert all(items[i]["on_order"] == 1 for i in (20001, 20002, 20003, 20004))
    lines = rows_by(reopened.lines, "line_id")
    assert lines[701]["finalized"] == 0 and lines[701]["placeholder_id"] == 20001
    assert all(r["finalized_count"] == 0 for r in reopened.orders.collect())
    assert reopen(store).status == "empty"
