"""Repair runs, version comparison, and the material and waiting-time reports, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from stockrecon.jobs.runs import audit_of
from stockrecon.model import LINES, struct_type
from stockrecon.operators.compare import ledger_changes
from stockrecon.operators.reports import material_on_order_report
from stockrecon.plans.repair import repair
from tests.ledger_rows import d, item, ledger, line, order, store_with


def _damaged(spark):
    return ledger(
        spark,
        [order(1, "A", 0), order(2, "B", None), order(3, "C", 1)],
        [
            line(1, 1, 11, 1, 5, 5),    # zero item: unlink and delete
            line(2, 1, 12, 1, 5, 5),    # zero item shared with an open line: unlink only
            line(3, 1, 12, None, 5, 5),
            line(4, 1, 99, 1, 5, 5),    # item is gone: unlink
            line(5, 1, 13, 1, 5, 5),    # item still holds stock: stays
            line(6, 1, 14, 1, 5, 5),    # null quantity: stays
            line(7, 1, 98, 0, 5, 5),    # broken link of an open line: stays
            line(8, 3, None, 1, 5, 5),  # in order
        ],
        [item(11, 0, 1), item(12, 0, 1), item(13, 2, 1), item(14, None, 1), item(15, 0, 1)],
    )


def test_repair_changes_only_what_is_broken(spark):
    store = store_with(spark, _damaged(spark))
    result = repair(store)
    assert result.status == "applied"
    assert {tuple(r) for r in result.changes.collect()} == {
        ("po_lines", 1, "unlink", 11, None), ("po_lines", 2, "unlink", 12, None), ("po_lines", 4, "unlink", 99, None),
        ("inventory_items", 11, "delete", None, None),
        ("purchase_orders", 1, "recount", 0, 5), ("purchase_orders", 2, "recount", None, 0),
    }
    found = {tuple(r) for r in ledger_changes(store.read(result.base_version), result.ledger)
             .select("table_name", "row_key", "change").collect()}
    assert found == {
        ("po_lines", 1, "updated"), ("po_lines", 2, "updated"), ("po_lines", 4, "updated"),
        ("inventory_items", 11, "deleted"), ("purchase_orders", 1, "updated"), ("purchase_orders", 2, "updated"),
    }
    assert audit_of(store, result.run_id).count() == 6
    assert repair(store).status == "empty"


def test_comparison_of_versions(spark):
    old = _damaged(spark)
    new = old.with_tables(
        lines=spark.createDataFrame([line(1, 1, None, 0, 5, 5), line(9, 1, None, 0, 1, 0)], struct_type(LINES))
        .unionByName(old.lines.where("line_id > 2")))
    rows = {tuple(map(str, r)) for r in ledger_changes(old, new).collect()}
    assert rows == {
        ("po_lines", "1", "updated", "['placeholder_id', 'finalized']"),
        ("po_lines", "2", "deleted", "None"), ("po_lines", "9", "inserted", "None"),
    }
    back = {(r.row_key, r.change) for r in ledger_changes(new, old).collect()}
    assert back == {(1, "updated"), (2, "inserted"), (9, "deleted")}
    assert ledger_changes(old, old).isEmpty()


def test_material_totals(spark):
    led = ledger(
        spark, [order(1, "A", 0)],
        [
            line(1, 1, None, 0, 10, 4, dim=" 2x4\n"), line(2, 1, None, 1, 10, None, dim="2x4"),
            line(3, 1, None, 0, 5, 9, dim="2x4"),      # over-received
            line(4, 1, None, 0, None, 1, dim=None),    # nothing known to be ordered
        ],
        [item(1, 3, 0, dim="2x4\t"), item(2, 7, 1, dim="2x4"), item(3, 1, None, dim="2x4"), item(4, None, 1, dim="")],
    )
    rows = {r.dimension: tuple(r)[4:] for r in material_on_order_report(led).collect()}
    assert rows == {"2x4": (d(4), d(7), d(6), d(10), d(9)), None: (d(0),) * 5, "": (d(0),) * 5}
