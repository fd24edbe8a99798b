"""Guards, verification and integrity checks.

The older selection rules decide line by line, in ``order_id, line_id``
order, and a placeholder taken by an earlier accepted line is "not found"
for the later ones. That walk is expressed without a loop or a window: the
first line per placeholder is a map-side-combined ``min`` over
``(order_id, line_id)``, joined back on placeholder and line together, so a
placeholder shared by very many lines is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.functions.predicates import (
    finalized_label,
    is_finalized,
    is_open,
    is_zero,
    not_one,
    receive_status,
)
from stockrecon.model import Ledger
from stockrecon.operators.selections import (
    any_receipt_candidates,
    finalize_candidates,
    full_receipt_candidates,
    limited,
    order_numbers,
    remaining,
    with_linked_items,
)

ANY_RECEIPT = "any_receipt"
FULL_RECEIPT = "full_receipt"
ZERO_PLACEHOLDER = "zero_placeholder"
OLDER_POLICIES = (ANY_RECEIPT, FULL_RECEIPT)
POLICIES = (ZERO_PLACEHOLDER, ANY_RECEIPT, FULL_RECEIPT)


def selected_lines(
    ledger: Ledger, policy: str, order_id: int | None = None, limit: int | None = None
) -> DataFrame:
    """The lines an older rule selects, before any guard."""
    if policy == ANY_RECEIPT:
        return any_receipt_candidates(ledger, order_id, limit, ordered=False)
    if policy == FULL_RECEIPT:
        return full_receipt_candidates(ledger, order_id, limit, ordered=False)
    raise ValueError(f"no line-by-line guards for policy {policy!r}")


def guard_decisions(
    ledger: Ledger, policy: str | None = None, order_id: int | None = None, limit: int | None = None
) -> DataFrame:
    """Accept or skip each selected line as a live run of ``policy`` would.

    Without a policy, both older rules in turn; the full-receipt selection is
    part of the any-receipt one, so both come from the same rows. Reasons,
    first match wins: ``not_found`` (no such item), ``not_on_order`` (flag not
    1, null included), for ``full_receipt`` only ``qty_null`` and
    ``qty_positive`` (negatives pass), then ``not_found`` when an earlier
    accepted line already took the same item. Columns: policy, line_id,
    order_id, placeholder_id, on_order, item_qty, decision, skip_reason,
    order_number.
    """
    if policy is None and limit is not None:
        raise ValueError("a limit needs one policy, since each rule selects its own lines")
    sel = selected_lines(ledger, policy or ANY_RECEIPT, order_id, limit).select(
        "line_id", "order_id", "placeholder_id", "order_number",
        F.coalesce(F.col("received_qty") >= F.col("ordered_qty"), F.lit(False)).alias("_full"),
    )
    # All reasons before the last depend on the item alone, so the line that takes
    # an item is the first one selected for it.
    walk = F.struct("order_id", "line_id")
    takers = (
        sel.groupBy("placeholder_id")
        .agg(F.min(walk)["line_id"].alias("_any_taker"), F.min(F.when(F.col("_full"), walk))["line_id"].alias("_full_taker"))
        .withColumn("line_id", F.explode(F.array_distinct(F.array("_any_taker", "_full_taker"))))
    )
    items = ledger.items.select(F.col("item_id").alias("_item"), "on_order", "item_qty")
    joined = sel.join(items, sel.placeholder_id == items._item, "left").join(
        takers, ["placeholder_id", "line_id"], "left"
    )
    no_item = F.when(F.col("_item").isNull(), F.lit("not_found")).when(not_one("on_order"), F.lit("not_on_order"))
    no_quantity = F.when(F.col("item_qty").isNull(), F.lit("qty_null")).when(F.col("item_qty") > 0, F.lit("qty_positive"))

    def decision(rule: str, taker: str, *reasons: Column) -> Column:
        taken = F.when(~F.col(taker).eqNullSafe(F.col("line_id")), F.lit("not_found"))
        reason = F.coalesce(*reasons, taken)
        return F.struct(
            F.lit(rule).alias("policy"), "line_id", "order_id", "placeholder_id", "on_order", "item_qty",
            F.when(reason.isNull(), F.lit("finalize")).otherwise(F.lit("skip")).alias("decision"),
            reason.alias("skip_reason"), "order_number",
        )

    rules = {
        ANY_RECEIPT: decision(ANY_RECEIPT, "_any_taker", no_item),
        FULL_RECEIPT: F.when(F.col("_full"), decision(FULL_RECEIPT, "_full_taker", no_item, no_quantity)),
    }
    wanted = [rules[name] for name in ([policy] if policy else OLDER_POLICIES)]
    return joined.select(F.inline(F.array_compact(F.array(*wanted))))


def verify_finalization(after: Ledger, plan: DataFrame) -> DataFrame:
    """Check each planned line against the state a finalize run produced.

    ``plan`` needs ``line_id``, ``order_id`` and ``item_id``. Status:
    ``not_finalized`` when the line is missing, not flagged 1 or still
    linked; else ``placeholder_remains`` when the item still exists; else
    ``ok``. Also returns the line's flag and link, item existence and the
    order's counter after the run.
    """
    lines = after.lines.select(
        "line_id", "finalized", "placeholder_id", F.lit(True).alias("_line_exists")
    )
    items = after.items.select(F.col("item_id").alias("_item"), F.lit(True).alias("item_exists"))
    orders = after.orders.select(F.col("order_id").alias("_order"), "finalized_count")
    p = plan.select("line_id", "order_id", "item_id")
    out = (
        p.join(lines, "line_id", "left")
        .join(items, p.item_id == items._item, "left")
        .join(orders, p.order_id == orders._order, "left")
    )
    item_exists = F.coalesce(F.col("item_exists"), F.lit(False))
    status = (
        F.when(
            F.col("_line_exists").isNull() | not_one("finalized") | F.col("placeholder_id").isNotNull(),
            F.lit("not_finalized"),
        )
        .when(item_exists, F.lit("placeholder_remains"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "line_id", "order_id", "item_id", "finalized", "placeholder_id",
        item_exists.alias("item_exists"), "finalized_count", status.alias("status"),
    )


def linked_placeholders(lines: DataFrame) -> DataFrame:
    """Distinct non-null placeholder ids, pre-aggregated before any join."""
    return lines.where(F.col("placeholder_id").isNotNull()).select("placeholder_id").distinct()


def orphan_zero_inventory(ledger: Ledger) -> DataFrame:
    """Zero-quantity items that no line links to, listed by item id."""
    zero = ledger.items.where(is_zero()).select("item_id", "item_qty", "on_order", "stock", "job")
    links = linked_placeholders(ledger.lines)
    out = zero.join(links, zero.item_id == links.placeholder_id, "left_anti")
    return out.orderBy("item_id")


def half_finalized_lines(ledger: Ledger, n: int | None = None) -> DataFrame:
    """Lines flagged 1 that still link to an existing zero-quantity item."""
    items = ledger.items.where(is_zero()).select("item_id", "item_qty", "on_order")
    lines = ledger.lines.where(is_finalized()).select(
        "line_id", "order_id", "finalized", "placeholder_id"
    )
    pairs = items.join(lines, items.item_id == lines.placeholder_id, "inner")
    out = pairs.join(order_numbers(ledger.orders), "order_id", "inner").select(
        "item_id", "item_qty", "on_order", "line_id", "finalized", "placeholder_id", "order_number",
    )
    return limited(out.orderBy("line_id"), n)


def line_status(
    ledger: Ledger, order_id: int | None = None, line_id: int | None = None
) -> DataFrame:
    """Full status of each line whose order exists.

    ``link_state`` is ``none`` (no link), ``exists`` (the item is there) or
    ``missing`` (a dangling link); item columns are null unless it exists.
    """
    lines = ledger.lines
    if order_id is not None:
        lines = lines.where(F.col("order_id") == F.lit(order_id))
    if line_id is not None:
        lines = lines.where(F.col("line_id") == F.lit(line_id))
    lines = lines.select(
        "line_id", "order_id", "placeholder_id", "finalized", "ordered_qty", "received_qty"
    )
    items = ledger.items.select(
        F.col("item_id").alias("_item"),
        F.col("on_order").alias("item_on_order"),
        "item_qty",
    )
    joined = with_linked_items(lines, items, "_item").join(order_numbers(ledger.orders), "order_id", "inner")
    link_state = (
        F.when(F.col("placeholder_id").isNull(), F.lit("none"))
        .when(F.col("_item").isNotNull(), F.lit("exists"))
        .otherwise(F.lit("missing"))
    )
    return joined.select(
        "line_id", "order_id", "order_number", "finalized",
        finalized_label(upper=True).alias("finalized_label"),
        "ordered_qty", "received_qty", remaining(), link_state.alias("link_state"),
        "item_on_order", "item_qty",
    )


def inventory_exists(ledger: Ledger, movements: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Whether each id in ``item_ids`` (column ``item_id``) is still in inventory, and what refers to it.

    One row per distinct id that is not null: exists, linked_lines (order lines with that
    placeholder) and movements (distinct transactions). References are counted per item
    before they are joined, so a busy item is one row.
    """
    ids = item_ids.select("item_id").where("item_id IS NOT NULL").distinct()
    items = ledger.items.select("item_id", F.lit(True).alias("exists")).distinct()
    links = ledger.lines.groupBy(F.col("placeholder_id").alias("item_id")).agg(F.count(F.lit(1)).alias("linked_lines"))
    moved = movements.select("item_id", "transaction_id").distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("movements"))
    return ids.join(items, "item_id", "left").join(links, "item_id", "left").join(moved, "item_id", "left").select(
        "item_id", F.coalesce("exists", F.lit(False)).alias("exists"),
        F.coalesce("linked_lines", F.lit(0)).cast("bigint").alias("linked_lines"),
        F.coalesce("movements", F.lit(0)).cast("bigint").alias("movements"))


def reference_audit_row(
    child: DataFrame, child_name: str, fk: str, parent: DataFrame, parent_name: str, pk: str
) -> DataFrame:
    """One link audited: references set, dangling, and parents shared.

    Children are counted per key value first (a map-side combine), so a hot
    key costs one row per task before the join to the parent keys.
    """
    per_key = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keys = parent.select(F.col(pk).alias("_k")).distinct().withColumn("_p", F.lit(True))
    j = per_key.join(keys, "_k", "left")
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("non_null_refs"),
        F.coalesce(F.sum(F.when(F.col("_p").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("dangling"),
        F.count(F.when(F.col("_p") & (F.col("_n") >= 2), F.lit(1))).cast("bigint").alias("shared_parents"),
    ).select(
        F.lit(f"{child_name}.{fk}").alias("child"),
        F.lit(f"{parent_name}.{pk}").alias("parent"),
        "non_null_refs", "dangling", "shared_parents",
    )


def reference_audit(links: list[tuple[DataFrame, str, str, DataFrame, str, str]]) -> DataFrame:
    """:func:`reference_audit_row` for each ``(child, name, fk, parent, name, pk)``."""
    rows = [reference_audit_row(*link) for link in links]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def shared_placeholders(ledger: Ledger) -> DataFrame:
    """Placeholder ids linked by two or more lines, with the item if it exists."""
    groups = (
        ledger.lines.where(F.col("placeholder_id").isNotNull())
        .groupBy(F.col("placeholder_id").alias("item_id"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(is_open(), F.lit(1))).alias("open_lines"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("lines") >= 2)
    )
    items = ledger.items.select(F.col("item_id").alias("_item"), "item_qty")
    return groups.join(items, groups.item_id == items._item, "left").select(
        "item_id", "lines", "open_lines", "first_line_id",
        F.col("_item").isNotNull().alias("exists"), "item_qty",
    )


def order_number_collisions(ledger: Ledger) -> DataFrame:
    """Order numbers (exactly as stored, nulls left out) held by 2+ orders."""
    return (
        ledger.orders.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_id").alias("min_order_id"),
            F.max("order_id").alias("max_order_id"),
        )
        .where(F.col("orders") >= 2)
    )


def key_audit_row(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows, distinct non-null keys and null keys of one table.

    Distinct keys are counted as groups of a map-side-combined aggregate.
    """
    per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count("_k").cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
             "row_count", "distinct_keys", "null_keys")


def key_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """:func:`key_audit_row` for each ``name -> (table, key column)``."""
    rows = [key_audit_row(df, name, key) for name, (df, key) in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def candidate_risk_flags(ledger: Ledger) -> DataFrame:
    """Current-rule candidates flagged for what that rule does not test.

    ``receive_status`` (full, partial, none), ``not_on_order`` (flag not 1,
    null included), ``shared_item`` (another line of any state links the same
    item) and ``risky`` when any of them is a concern. Links are counted per
    placeholder before the join, so a hot placeholder is one row.
    """
    cands = finalize_candidates(ledger, ordered=False).select(
        "line_id", "item_id", "order_number", "on_order", "ordered_qty", "received_qty"
    )
    links = (
        ledger.lines.where(F.col("placeholder_id").isNotNull())
        .groupBy(F.col("placeholder_id").alias("_p"))
        .agg(F.count(F.lit(1)).alias("_links"))
    )
    j = cands.join(links, cands.item_id == links._p, "left")
    status = receive_status()
    shared = F.coalesce(F.col("_links"), F.lit(0)) >= 2
    flags = j.select(
        "line_id", "item_id", "order_number", status.alias("receive_status"),
        not_one("on_order").alias("not_on_order"), shared.alias("shared_item"),
    )
    return flags.withColumn(
        "risky",
        (F.col("receive_status") != "Fully Received") | F.col("not_on_order") | F.col("shared_item"),
    )
