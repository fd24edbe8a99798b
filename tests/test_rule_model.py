"""Random small ledgers: Spark's decisions and corrections against a row-by-row model."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockrecon.operators.checks import ANY_RECEIPT, FULL_RECEIPT, ZERO_PLACEHOLDER
from stockrecon.plans.finalize import apply_finalize, decide, plan_of
from tests.ledger_rows import item, ledger, line, order

qty = st.one_of(st.none(), st.sampled_from([-1, 0, 0, 0, 3, 4, 10, 12]))
flag = st.sampled_from([None, 0, 0, 1])
link = st.one_of(st.none(), st.integers(100, 108))


@st.composite
def ledgers(draw):
    orders = [order(o, draw(st.sampled_from(["A", "B", None])), draw(st.one_of(st.none(), st.integers(0, 3))))
              for o in range(1, 5)]
    lines = [line(i, draw(st.integers(1, 5)), draw(link), draw(flag), draw(qty), draw(qty)) for i in range(1, 13)]
    items = [item(i, draw(qty), draw(st.sampled_from([None, 0, 1, 1]))) for i in range(100, 108)]
    return orders, lines, items


def model_decisions(orders, lines, items, policy):
    """The rules walked line by line, as a person would apply them."""
    order_ids = {o[0] for o in orders}
    by_item = {i[0]: i for i in items}
    out = {}
    if policy == ZERO_PLACEHOLDER:
        for ln in lines:
            line_id, order_id, ph, fin = ln[0], ln[1], ln[2], ln[3]
            it = by_item.get(ph)
            if fin in (0, None) and it is not None and it[1] == 0 and order_id in order_ids:
                out[line_id] = None
        return out
    selected = []
    for ln in lines:
        line_id, order_id, ph, fin, ordered, received = ln[:6]
        if received is None or received <= 0 or fin != 0 or ph is None or order_id not in order_ids:
            continue
        if policy == FULL_RECEIPT and (ordered is None or received < ordered):
            continue
        selected.append(ln)
    taken = set()
    for ln in sorted(selected, key=lambda r: (r[1], r[0])):
        it = by_item.get(ln[2])
        if it is None:
            reason = "not_found"
        elif it[2] != 1:
            reason = "not_on_order"
        elif policy == FULL_RECEIPT and it[1] is None:
            reason = "qty_null"
        elif policy == FULL_RECEIPT and it[1] > 0:
            reason = "qty_positive"
        elif ln[2] in taken:
            reason = "not_found"
        else:
            reason = None
            taken.add(ln[2])
        out[ln[0]] = reason
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=ledgers())
def test_decisions_and_corrections_match_the_model(spark, data):
    orders, lines, items = data
    led = ledger(spark, orders, lines, items)
    for policy in (ZERO_PLACEHOLDER, ANY_RECEIPT, FULL_RECEIPT):
        got = {r["line_id"]: r["skip_reason"] for r in decide(led, policy).collect()}
        assert got == model_decisions(orders, lines, items, policy), policy

    decided = model_decisions(orders, lines, items, ZERO_PLACEHOLDER)
    after = apply_finalize(led, plan_of(decide(led)))
    planned = set(decided)
    removed = {ln[2] for ln in lines if ln[0] in planned}
    assert {r["item_id"] for r in after.items.collect()} == {i[0] for i in items} - removed
    for r in after.lines.collect():
        src = next(ln for ln in lines if ln[0] == r["line_id"])
        if r["line_id"] in planned:
            assert (r["finalized"], r["placeholder_id"]) == (1, None)
        else:
            assert (r["finalized"], r["placeholder_id"]) == (src[3], src[2])
    per_order = {}
    for ln in lines:
        if ln[0] in planned:
            per_order[ln[1]] = per_order.get(ln[1], 0) + 1
    for r in after.orders.collect():
        before = next(o for o in orders if o[0] == r["order_id"])[2]
        assert r["finalized_count"] == (None if before is None else before + per_order.get(r["order_id"], 0))
    def total(rows):
        return sum((x[1] or Decimal(0)) for x in rows)

    assert total([(r["item_id"], r["item_qty"]) for r in after.items.collect()]) == total(
        [(i[0], i[1]) for i in items])
