"""Undoing finalize runs from their logs, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from stockrecon.jobs.runs import audit_of
from stockrecon.model import RUN_LOG, struct_type
from stockrecon.operators.compare import ledger_changes
from stockrecon.plans.finalize import finalize, outcome_by_order
from stockrecon.plans.undo import undo_finalize, undo_outcome
from tests.ledger_rows import d, edge_case_ledger, item, ledger, line, order, store_with


def run_log(spark, *entries: tuple[str, str]):
    """Made-up log lines: (run, message), each loaded twice."""
    rows = [(number, run, number % 1000, dt.datetime(2025, 1, 1), "INFO", message)
            for offset in (0, 1000) for number, (run, message) in enumerate(entries, offset)]
    return spark.createDataFrame(rows, struct_type(RUN_LOG))


def entry(line_id, item_id, quantity="0.0000") -> str:
    return f"FINALIZED po=A line={line_id} item={item_id} item_qty={quantity}"


def test_undo_keeps_later_changes(spark):
    led = ledger(
        spark, [order(1, "A", 5), order(2, "B", None)],
        [
            line(1, 1, None, 1, 5, 5, shape=7, job="J9"), line(2, 1, None, 1, 5, 5),  # shared one placeholder
            line(3, 2, None, 1, 5, 5),
            line(4, 1, None, 1, 5, 5),    # logged with two items
            line(5, 1, None, None, 5, 5), line(6, 1, 60, 1, 5, 5),  # reopened or linked since
            line(7, 1, None, 1, 5, 5),    # its item is back
            line(8, 1, None, 1, 5, 5), line(9, 99, None, 1, 5, 5),
        ],
        [item(70, 3, 0)])
    log = run_log(
        spark, ("a", entry(1, 10, "-0.5000")), ("a", entry(2, 10)), ("a", entry(3, 30)), ("a", entry(4, 40)), ("b", entry(4, 41)),
        ("a", entry(5, 50)), ("a", entry(6, 61)), ("a", entry(7, 70)), ("a", entry(77, 71)), ("b", entry(9, 90)),
        ("a", "FINALIZED po=A line=8 item=80"), ("a", "FINALIZED po=A line=8 item=8x item_qty=0.0000"), ("c", entry(8, 80)),
        ("a", "COMMIT processed=9"), ("b", "COMMIT"), ("c", "ROLLBACK failed=1"))
    store = store_with(spark, led)
    result = undo_finalize(store, log, run_id="undo")
    assert result.status == "applied"
    assert {tuple(r) for r in undo_outcome(result).collect()} == {
        (1, 10, "undone", 0, 10, 3), (2, 10, "undone", 0, 10, 3), (3, 30, "undone", 0, 30, None), (9, 90, "undone", 0, 90, None),
        (4, 40, "ambiguous", 1, None, 3), (4, 41, "ambiguous", 1, None, 3), (5, 50, "line_changed", None, None, 3),
        (6, 61, "line_changed", 1, 60, 3), (7, 70, "item_exists", 1, None, 3), (77, 71, "line_changed", None, None, None),
    }
    items = {r.item_id: r for r in result.ledger.items.collect()}
    assert set(items) == {70, 10, 30, 90}
    assert (items[10].item_qty, items[10].on_order, items[10].shape_id, items[10].job) == (d("-0.5"), 1, 7, "J9")
    assert audit_of(store, "undo").count() == 3 + 4 + 4
    assert spark.read.parquet(f"{store.quarantine_dir('undo')}/run_log").count() == 4
    again = undo_finalize(store, log)
    assert again.status == "empty" and "undone" not in {r.outcome for r in undo_outcome(again).collect()}


def test_undo_reverses_a_run(spark):
    store = store_with(spark, edge_case_ledger(spark))
    before = store.read()
    run = finalize(store)
    removed = before.items.join(run.plan, "item_id").select("line_id", "item_id", "item_qty").collect()
    log = run_log(spark, *[("r", entry(r.line_id, r.item_id, str(r.item_qty))) for r in removed], ("r", "COMMIT"), ("s", entry(1, 2)))
    result = undo_finalize(store, log, "r")
    assert result.status == "applied"
    left = ledger_changes(before, result.ledger).collect()
    # A null flag comes back as 0, and an item that was not on order comes back as a placeholder.
    assert {tuple(r.changed_columns) for r in left} <= {("finalized",), ("on_order",)}
    assert undo_finalize(store, log, "s").status == "empty"


def test_finalize_order_by_order(spark):
    led = ledger(
        spark, [order(1, "A", 5), order(2, "B", None), order(3, "C", 0)],
        [line(1, 2, 10, 0, 5, 5), line(2, 1, 10, 0, 5, 5), line(3, 1, 11, 0, 5, 5), line(4, 1, 12, 0, 5, 4), line(5, 3, 12, None, 5, 5)],
        [item(10, 0, 1), item(11, 1, 1), item(12, 0, 1)])
    everything = store_with(spark, led)
    assert {tuple(r) for r in outcome_by_order(finalize(everything, "full_receipt")).collect()} == {
        (1, "A", 2, 1, 1, 6), (2, "B", 1, 0, 1, None)}
    one = store_with(spark, led)
    assert {tuple(r) for r in outcome_by_order(finalize(one, "any_receipt", 2)).collect()} == {(2, "B", 1, 1, 0, None)}
    changed = {(r.table_name, r.row_key) for r in ledger_changes(led, one.read()).collect()}
    assert changed == {("po_lines", 1), ("inventory_items", 10)}
