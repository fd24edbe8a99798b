"""One line per state and rule, under all three selection rules."""

from __future__ import annotations

import pytest

from stockrecon.operators.checks import ANY_RECEIPT, FULL_RECEIPT, ZERO_PLACEHOLDER, guard_decisions
from stockrecon.operators.reports import counter_reconciliation, selection_funnel
from stockrecon.operators.selections import finalize_candidates
from stockrecon.plans.finalize import decide
from tests.ledger_rows import edge_case_ledger

EXPECTED = {
    ZERO_PLACEHOLDER: {1: None, 2: None, 3: None, 6: None, 7: None, 8: None, 9: None, 14: None},
    ANY_RECEIPT: {
        1: None, 3: None, 4: None, 6: None, 8: "not_on_order", 9: "not_on_order", 10: None,
        11: None, 12: None, 13: "not_found", 14: "not_found",
    },
    FULL_RECEIPT: {
        1: None, 3: None, 8: "not_on_order", 9: "not_on_order", 10: "qty_positive", 11: None,
        12: "qty_null", 13: "not_found", 14: "not_found",
    },
}


@pytest.mark.parametrize("policy", list(EXPECTED))
def test_decisions_per_policy(spark, policy):
    rows = decide(edge_case_ledger(spark), policy).collect()
    got = {r["line_id"]: r["skip_reason"] for r in rows}
    assert got == EXPECTED[policy]
    for r in rows:
        assert r["decision"] == ("finalize" if r["skip_reason"] is None else "skip")


def test_shared_item_goes_to_the_first_line_only(spark):
    led = edge_case_ledger(spark)
    cands = {r["line_id"] for r in finalize_candidates(led).collect()}
    assert {1, 14} <= cands
    any_rows = {r["line_id"]: r for r in guard_decisions(led, ANY_RECEIPT).collect()}
    assert any_rows[1]["decision"] == "finalize" and any_rows[14]["skip_reason"] == "not_found"


def test_limit_applies_before_guards_and_zero_selects_nothing(spark):
    led = edge_case_ledger(spark)
    assert decide(led, ANY_RECEIPT, limit=0).count() == 0
    first_two = decide(led, FULL_RECEIPT, limit=2).collect()
    assert sorted(r["line_id"] for r in first_two) == [1, 3]


def test_funnel_counts_join_rows_without_orders(spark):
    f = selection_funnel(edge_case_ledger(spark)).collect()[0]
    # zero items: 101 102 103 106 107 108 109 115 118 200
    assert f["zero_items"] == 10
    # links to them: lines 1 2 3 6 7 8 9 14 15 18
    assert f["zero_item_links"] == 10
    assert f["open_zero_item_links"] == 9


def test_counter_modes(spark):
    led = edge_case_ledger(spark)
    by_mode = {m: {r["order_id"] for r in counter_reconciliation(led, m).collect()} for m in
               ("all", "mismatch", "mismatch_or_active")}
    assert by_mode["all"] == {1, 2, 3}
    # order 1 stores 0 but has 2 finalized lines; order 2's counter is null; order 3 stores 5 with no lines
    assert by_mode["mismatch"] == {1, 2, 3}
    assert by_mode["mismatch_or_active"] == {1, 3}


def test_empty_tables(spark):
    from tests.ledger_rows import ledger
    led = ledger(spark, [], [], [])
    assert finalize_candidates(led).count() == 0
    f = selection_funnel(led).collect()[0]
    assert (f["zero_items"], f["zero_item_links"], f["open_zero_item_links"]) == (0, 0, 0)
    assert decide(led, FULL_RECEIPT).count() == 0


def test_both_rules_together_equal_each_alone(spark):
    led = edge_case_ledger(spark)
    both = guard_decisions(led)
    for policy in (ANY_RECEIPT, FULL_RECEIPT):
        one = guard_decisions(led, policy)
        mine = both.where(both.policy == policy)
        assert mine.exceptAll(one).count() == 0 and one.exceptAll(mine).count() == 0
