"""Selections and reports against rows worked out by hand, in the order they are listed."""

from __future__ import annotations

import pytest

from stockrecon.operators import checks, reports, selections
from tests.ledger_rows import d, edge_case_ledger, item, ledger, line, order

LISTED = {
    selections.finalize_candidates: ("line_id", [1, 2, 3, 6, 7, 8, 9, 14]),
    selections.received_open_lines: ("line_id", [1, 3, 4, 6, 8, 9, 10, 11, 12, 13, 14, 17, 18]),
    selections.finalized_received_lines: ("line_id", [15, 16]),
    selections.clean_finalized_lines: ("line_id", [16]),
    selections.open_line_placeholders: ("line_id", [1, 14, 3, 4, 6, 7, 8, 9, 10, 11, 12, 18]),
    selections.received_line_placeholders: ("line_id", [1, 3, 4, 6, 8, 9, 10, 11, 12, 14, 18]),
    checks.orphan_zero_inventory: ("item_id", [200]),
    checks.half_finalized_lines: ("line_id", [15]),
    reports.receipt_variance_topk: ("line_id", [4, 6, 3, 16]),
    reports.finalized_receipt_variance: ("line_id", [16]),
}

ROWS = {
    reports.candidates_by_order: {("0000001", 8, 1)},
    reports.top_orders_by_candidates: {("0000001", 8)},
    reports.top_orders_received_open: {(1, "0000001", 0, 12)},
    reports.zero_inventory_by_on_order: {(1, "placeholder", 8), (0, "stock", 1), (None, "stock", 1)},
    reports.inventory_by_on_order: {(13, 1)},
    reports.receive_status_breakdown: {("Fully Received", 7), ("Partially Received", 1), ("Not Received", 1)},
    reports.link_null_profile: {(0, 14, 1, 13), (None, 2, 0, 2), (1, 2, 1, 1)},
    reports.status_summary: {(2, 14, 13, 13)},
    reports.run_summary: {
        ("zero_placeholder", 8, 8, 0, 1, 8, 0),
        ("any_receipt", 11, 7, 4, 1, 7, 0),
        ("full_receipt", 9, 3, 6, 1, 3, 0),
    },
    reports.skip_reason_counts: {
        ("any_receipt", "not_on_order", 2), ("any_receipt", "not_found", 2),
        ("full_receipt", "not_on_order", 2), ("full_receipt", "not_found", 2),
        ("full_receipt", "qty_positive", 1), ("full_receipt", "qty_null", 1),
    },
    checks.shared_placeholders: {(101, 2, 2, 1, True, d(0))},
    checks.order_number_collisions: {("0000001", 2, 1, 3)},
}


@pytest.mark.parametrize("select", LISTED, ids=lambda f: f.__name__)
def test_rows_come_in_their_order(spark, select):
    key, expected = LISTED[select]
    assert [r[key] for r in select(edge_case_ledger(spark)).collect()] == expected


@pytest.mark.parametrize("report", ROWS, ids=lambda f: f.__name__)
def test_report_rows(spark, report):
    rows = [tuple(r) for r in report(edge_case_ledger(spark)).collect()]
    assert len(rows) == len(ROWS[report]) and set(rows) == ROWS[report]


def test_counts_and_totals_per_flag(spark):
    led = edge_case_ledger(spark)
    profile = {r["finalized"]: (r["lines"], r["received_total"]) for r in reports.finalized_profile(led).collect()}
    assert profile == {0: (14, d(120)), None: (2, d(10)), 1: (2, d(14))}
    assert {r["finalized"]: r["lines"] for r in reports.linked_zero_by_finalized(led).collect()} == {0: 8, None: 1, 1: 1}


def test_order_numbers_are_listed_by_byte_with_nulls_first(spark):
    led = ledger(
        spark,
        [order(1, "a", 0), order(2, "B", 0), order(3, None, 0), order(4, "B", 0)],
        [line(1, 1, 11, 0, 1, 1), line(2, 2, 12, 0, 1, 1), line(3, 3, 13, 0, 1, 1), line(4, 4, 14, 0, 1, 1),
         line(5, 4, 15, 0, 1, 1)],
        [item(i, 0, 1) for i in range(11, 16)],
    )
    assert [tuple(r) for r in reports.candidates_by_order(led).collect()] == [(None, 1, 1), ("B", 3, 2), ("a", 1, 1)]
    assert [tuple(r) for r in reports.top_orders_by_candidates(led).collect()] == [("B", 3), (None, 1), ("a", 1)]
    assert [r["line_id"] for r in selections.finalize_candidates(led).collect()] == [3, 2, 4, 5, 1]
