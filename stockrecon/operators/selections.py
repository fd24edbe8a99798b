"""Selections: which lines each rule picks, and the listings around them.

Joins go from the filtered side outward: zero-quantity items to open lines
first, then the (smaller) orders. Orders are joined on ``order_id`` only to
keep lines whose order exists and to fetch the order number; adaptive query
execution broadcasts that side when its measured size allows and splits
skewed partitions (such as one blanket order holding many lines) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.functions.predicates import (
    is_finalized,
    is_open,
    is_partial_receipt,
    is_received_open,
    is_zero,
)
from stockrecon.model import Ledger


def limited(df: DataFrame, n: int | None) -> DataFrame:
    """``df`` cut to ``n`` rows; ``None`` keeps every row and 0 keeps none."""
    return df if n is None else df.limit(n)


def listed(df: DataFrame, order: list, limit: int | None, ordered: bool) -> DataFrame:
    """Sort when the listing order matters (``ordered``, or a limit picks the first rows)."""
    if ordered or limit is not None:
        df = df.orderBy(*order)
    return limited(df, limit)


def order_numbers(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "order_number")


def with_linked_items(lines: DataFrame, items: DataFrame, item_id: str) -> DataFrame:
    """Every line beside the item it links to; item columns are null if there is none.

    Lines without a link, about half of all, stay out of the join: as they have
    no key, they would all gather in one task.
    """
    link = F.col("placeholder_id")
    linked = lines.where(link.isNotNull()).join(items, link == F.col(item_id), "left")
    return linked.unionByName(lines.where(link.isNull()), allowMissingColumns=True)


def remaining() -> Column:
    """Quantity still outstanding: ordered minus received (null if either is)."""
    return (F.col("ordered_qty") - F.col("received_qty")).alias("remaining")


def current_rule_pairs(ledger: Ledger) -> DataFrame:
    """Zero-quantity items joined to the open lines that link to them.

    No order join: the selection funnel and the receipt breakdown count these
    pairs directly.
    """
    items = ledger.items.where(is_zero()).select("item_id", "item_qty", "on_order")
    lines = ledger.lines.where(is_open() & F.col("placeholder_id").isNotNull())
    return items.join(lines, items.item_id == lines.placeholder_id, "inner")


def finalize_candidates(ledger: Ledger, limit: int | None = None, ordered: bool = True) -> DataFrame:
    """Lines the current rule finalizes: open lines whose placeholder is at zero.

    One row per (item, line) pair, so two lines sharing an item give two
    rows. ``on_order`` and received quantities are deliberately not tested.
    Listed by order number (binary, nulls first), then line id; with
    ``ordered=False`` and no limit the rows come unsorted (for a plan that is
    stored, not read).
    """
    pairs = current_rule_pairs(ledger).select(
        "item_id", "item_qty", "on_order", "line_id", "order_id", "placeholder_id",
        "ordered_qty", "received_qty", "finalized",
    )
    out = pairs.join(order_numbers(ledger.orders), "order_id", "inner").select(
        "item_id", "item_qty", "on_order", "line_id", "order_id", "placeholder_id",
        "ordered_qty", "received_qty", "finalized", "order_number",
    )
    return listed(out, [F.col("order_number").asc_nulls_first(), "line_id"], limit, ordered)


_OLDER_RULE_COLUMNS = (
    "line_id", "order_id", "placeholder_id", "ordered_qty", "received_qty",
    "job_number", "dimension", "order_number",
)


def _received_open_linked(ledger: Ledger, order_id: int | None) -> DataFrame:
    lines = ledger.lines.where(is_received_open() & F.col("placeholder_id").isNotNull())
    if order_id is not None:
        lines = lines.where(F.col("order_id") == F.lit(order_id))
    return lines.join(order_numbers(ledger.orders), "order_id", "inner")


def any_receipt_candidates(
    ledger: Ledger, order_id: int | None = None, limit: int | None = None, ordered: bool = True
) -> DataFrame:
    """Lines the any-receipt rule selects: received, flag exactly 0, linked.

    The linked item is not looked up here; guards do that.
    """
    out = _received_open_linked(ledger, order_id).select(*_OLDER_RULE_COLUMNS)
    return listed(out, ["order_id", "line_id"], limit, ordered)


def full_receipt_candidates(
    ledger: Ledger,
    order_id: int | None = None,
    limit: int | None = None,
    include_partial: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """As :func:`any_receipt_candidates`, and received at least the ordered amount.

    ``include_partial`` drops the quantity test. The limit applies after it.
    """
    out = _received_open_linked(ledger, order_id)
    if not include_partial:
        out = out.where(F.col("received_qty") >= F.col("ordered_qty"))
    return listed(out.select(*_OLDER_RULE_COLUMNS), ["order_id", "line_id"], limit, ordered)


def pending_partial_receipts(ledger: Ledger, order_id: int | None = None) -> DataFrame:
    """Linked open lines received only in part, with what is still outstanding."""
    out = _received_open_linked(ledger, order_id).where(
        F.col("received_qty") < F.col("ordered_qty")
    )
    return out.select(*_OLDER_RULE_COLUMNS, remaining()).orderBy("order_id", "line_id")


def reopen_candidates(ledger: Ledger, line_id: int | None = None) -> DataFrame:
    """Lines finalized too early: flagged 1, unlinked, only partly received."""
    lines = ledger.lines.where(
        is_finalized() & is_partial_receipt() & F.col("placeholder_id").isNull()
    )
    if line_id is not None:
        lines = lines.where(F.col("line_id") == F.lit(line_id))
    out = lines.join(order_numbers(ledger.orders), "order_id", "inner").select(
        "line_id", "order_id", "order_number", "ordered_qty", "received_qty", remaining(),
        "shape_id", "grade_id", "size_id", "job_number", "dimension",
    )
    return out.orderBy("order_id", "line_id")


def received_open_lines(ledger: Ledger, n: int | None = None) -> DataFrame:
    """Lines with a receipt still flagged 0, from the lines table alone."""
    out = ledger.lines.where(is_received_open()).select(
        "line_id", "order_id", "placeholder_id", "finalized", "ordered_qty",
        "received_qty", "job_number", "dimension",
    )
    return limited(out.orderBy("line_id"), n)


def finalized_received_lines(ledger: Ledger, n: int | None = None) -> DataFrame:
    """Finalized lines that recorded a receipt, any link, order or not."""
    out = ledger.lines.where(is_finalized() & (F.col("received_qty") > 0)).select(
        "line_id", "order_id", "placeholder_id", "finalized", "ordered_qty", "received_qty",
    )
    return limited(out.orderBy("line_id"), n)


def clean_finalized_lines(ledger: Ledger, n: int | None = None) -> DataFrame:
    """Finalized, unlinked lines (the proper end state) with their order number."""
    lines = ledger.lines.where(is_finalized() & F.col("placeholder_id").isNull())
    out = lines.join(order_numbers(ledger.orders), "order_id", "inner").select(
        "line_id", "finalized", "placeholder_id", "order_number",
    )
    return limited(out.orderBy("line_id"), n)


def open_line_placeholders(ledger: Ledger, n: int | None = None) -> DataFrame:
    """Items linked to a line flagged exactly 0, at any quantity or flag."""
    lines = ledger.lines.where(F.col("finalized") == 0).select(
        "line_id", "placeholder_id", "finalized", "received_qty"
    )
    items = ledger.items.select("item_id", "on_order", "item_qty")
    out = items.join(lines, items.item_id == lines.placeholder_id, "inner").select(
        "item_id", "on_order", "item_qty", "line_id", "finalized", "received_qty",
    )
    return limited(out.orderBy("item_id", "line_id"), n)


def received_line_placeholders(ledger: Ledger, n: int | None = None) -> DataFrame:
    """Received lines flagged 0 beside their existing placeholder."""
    lines = ledger.lines.where(is_received_open()).select(
        "line_id", "placeholder_id", "received_qty"
    )
    items = ledger.items.select("item_id", "on_order", "item_qty")
    out = lines.join(items, lines.placeholder_id == items.item_id, "inner").select(
        "line_id", "placeholder_id", "item_id", "on_order", "item_qty", "received_qty",
    )
    return limited(out.orderBy("line_id"), n)
