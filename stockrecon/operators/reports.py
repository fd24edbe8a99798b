"""Read-only reports: counts, breakdowns, drift and top-k lists.

Counts that the original scripts took with one query each are fused into
one scan with conditional counts. Where a report needs figures from two
tables, each table is aggregated on its own and the one-row results are
placed side by side (:func:`side_by_side`), never cross-joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.functions.predicates import (
    finalized_label,
    is_finalized,
    is_open,
    is_partial_receipt,
    is_received_open,
    is_zero,
    receive_status,
)
from stockrecon.functions.movements import utc_date
from stockrecon.model import Ledger
from stockrecon.operators.checks import OLDER_POLICIES, ZERO_PLACEHOLDER, guard_decisions
from stockrecon.operators.selections import current_rule_pairs, order_numbers, with_linked_items
from stockrecon.session import dealt


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as bigint (0 on empty input)."""
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct columns into a single row.

    Each frame is stacked with nulls in the others' columns and then
    collapsed with ``max``; no cross join is planned.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def metric_rows(one_row: DataFrame, metrics: list[str], value: str = "value") -> DataFrame:
    """Turn a one-row frame of bigint metrics into ``metric, value`` rows."""
    return one_row.unpivot([], metrics, "metric", value)


# ---- A1 and top-k by order number -----------------------------------------

def candidates_per_order(ledger: Ledger) -> DataFrame:
    """Current-rule candidates per order: order_id, order_number, candidates.

    Lines are counted per order id before orders are joined, so an order that
    very many lines point to is one row per task.
    """
    counts = current_rule_pairs(ledger).groupBy("order_id").agg(F.count(F.lit(1)).alias("candidates"))
    return counts.join(order_numbers(ledger.orders), "order_id", "inner")


def by_order_number(per_order: DataFrame) -> DataFrame:
    """Candidates and distinct orders per order number as stored, nulls first."""
    return (
        per_order.groupBy("order_number")
        .agg(F.sum("candidates").cast("bigint").alias("candidates"),
             F.count_distinct("order_id").cast("bigint").alias("orders"))
        .orderBy(F.col("order_number").asc_nulls_first())
    )


def candidates_by_order(ledger: Ledger) -> DataFrame:
    """Current-rule candidates and distinct orders per order number."""
    return by_order_number(candidates_per_order(ledger))


def planned_by_order(plan: DataFrame) -> DataFrame:
    """Planned lines and distinct orders per order number, shown before a run."""
    return by_order_number(plan.select("order_number", "order_id", F.lit(1).alias("candidates")))


def top_orders_by_candidates(ledger: Ledger, k: int = 20) -> DataFrame:
    """The ``k`` order numbers with the most current-rule candidates."""
    counts = candidates_per_order(ledger).groupBy("order_number").agg(
        F.sum("candidates").cast("bigint").alias("candidates")
    )
    return counts.orderBy(F.desc("candidates"), F.col("order_number").asc_nulls_first()).limit(k)


# ---- current-rule diagnostics ------------------------------------------------

def selection_funnel(ledger: Ledger) -> DataFrame:
    """Zero-quantity items, their links to lines, and the open ones among them.

    Lines are first counted per placeholder (map-side combined), then joined
    to the zero items on a now-unique key, so nothing fans out.
    """
    per_item = (
        ledger.lines.where(F.col("placeholder_id").isNotNull())
        .groupBy("placeholder_id")
        .agg(F.count(F.lit(1)).alias("_links"), count_if(is_open()).alias("_open"))
    )
    zero = ledger.items.where(is_zero()).select("item_id")
    j = zero.join(per_item, zero.item_id == per_item.placeholder_id, "left")
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("zero_items"),
        F.coalesce(F.sum("_links"), F.lit(0)).cast("bigint").alias("zero_item_links"),
        F.coalesce(F.sum("_open"), F.lit(0)).cast("bigint").alias("open_zero_item_links"),
    )


def zero_inventory_by_on_order(ledger: Ledger) -> DataFrame:
    """Zero-quantity items per raw on-order flag: placeholder or stock."""
    return (
        ledger.items.where(is_zero())
        .groupBy("on_order")
        .agg(F.count(F.lit(1)).cast("bigint").alias("items"))
        .select(
            "on_order",
            F.when(F.col("on_order") == 1, F.lit("placeholder")).otherwise(F.lit("stock")).alias("label"),
            "items",
        )
    )


def inventory_by_on_order(ledger: Ledger) -> DataFrame:
    """Placeholder rows (flag 1) and stock rows (flag 0); other values in neither."""
    return ledger.items.agg(
        count_if(F.col("on_order") == 1).alias("on_order_items"),
        count_if(F.col("on_order") == 0).alias("stock_items"),
    )


def receive_status_breakdown(ledger: Ledger) -> DataFrame:
    """Open lines linked to a zero item, by receipt status (orders not joined)."""
    return (
        current_rule_pairs(ledger)
        .groupBy(receive_status().alias("receive_status"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def linked_zero_by_finalized(ledger: Ledger) -> DataFrame:
    """Lines linked to a zero item, per raw flag."""
    items = ledger.items.where(is_zero()).select("item_id")
    lines = ledger.lines.where(F.col("placeholder_id").isNotNull()).select("placeholder_id", "finalized")
    pairs = items.join(lines, items.item_id == lines.placeholder_id, "inner")
    return pairs.groupBy("finalized").agg(F.count(F.lit(1)).cast("bigint").alias("lines")).select(
        "finalized", finalized_label().alias("label"), "lines"
    )


def finalized_profile(ledger: Ledger) -> DataFrame:
    """Line count and received total per raw flag."""
    return ledger.lines.groupBy("finalized").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("received_qty").alias("received_total"),
    ).select("finalized", finalized_label().alias("label"), "lines", "received_total")


def link_null_profile(ledger: Ledger) -> DataFrame:
    """Per raw flag: lines, lines without a link, lines with one."""
    return ledger.lines.groupBy("finalized").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        count_if(F.col("placeholder_id").isNull()).alias("null_links"),
        count_if(F.col("placeholder_id").isNotNull()).alias("with_links"),
    )


def received_open_totals(ledger: Ledger) -> DataFrame:
    """Count and quantity totals of received lines flagged exactly 0."""
    return ledger.lines.where(is_received_open()).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("ordered_qty").alias("ordered_total"),
        F.sum("received_qty").alias("received_total"),
    )


def deletion_impact(ledger: Ledger) -> DataFrame:
    """Deletes an any-receipt run is expected to make: linked pairs and items."""
    lines = ledger.lines.where(is_received_open()).select("placeholder_id")
    items = ledger.items.select("item_id")
    per_item = (
        lines.join(items, lines.placeholder_id == items.item_id, "inner")
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_item.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("linked_lines"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_items"),
    )


# ---- counters ------------------------------------------------------------------

COUNTER_MODES = ("all", "mismatch", "mismatch_or_active")


def counter_reconciliation(
    ledger: Ledger, mode: str = "all", order_id: int | None = None
) -> DataFrame:
    """Stored finalized-line counter of each order against the true count.

    Lines are aggregated per order first (map-side combined, so a blanket
    order with many lines is cheap) and joined to every order, empty ones
    included. ``mismatch`` keeps rows where the counter is null or differs;
    ``mismatch_or_active`` keeps rows where it differs or some line is
    finalized, which drops a null counter with no finalized lines.
    """
    if mode not in COUNTER_MODES:
        raise ValueError(f"mode must be one of {COUNTER_MODES}")
    lines, orders = ledger.lines, ledger.orders
    if order_id is not None:
        lines = lines.where(F.col("order_id") == F.lit(order_id))
        orders = orders.where(F.col("order_id") == F.lit(order_id))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), count_if(is_finalized()).alias("_final")
    )
    j = orders.select("order_id", "order_number", F.col("finalized_count").alias("stored")).join(
        per_order, "order_id", "left"
    )
    out = j.select(
        "order_id", "order_number", "stored",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("total_lines"),
        F.coalesce(F.col("_final"), F.lit(0)).cast("bigint").alias("actual_finalized"),
    ).withColumn("matches", F.coalesce(F.col("stored") == F.col("actual_finalized"), F.lit(False)))
    if mode == "mismatch":
        out = out.where(~F.col("matches"))
    elif mode == "mismatch_or_active":
        out = out.where((F.col("stored") != F.col("actual_finalized")) | (F.col("actual_finalized") > 0))
    return out


# ---- headline counts -----------------------------------------------------------

STATUS_METRICS = ["finalized_lines", "open_zero_flag_lines", "received_open", "placeholder_items"]


def status_summary(ledger: Ledger) -> DataFrame:
    """Four headline counts, one scan of lines and one of items, no joins."""
    lines = ledger.lines.agg(
        count_if(is_finalized()).alias("finalized_lines"),
        count_if(F.col("finalized") == 0).alias("open_zero_flag_lines"),
        count_if(is_received_open()).alias("received_open"),
    )
    items = ledger.items.agg(count_if(F.col("on_order") == 1).alias("placeholder_items"))
    return side_by_side(lines, items)


def before_after_report(before: Ledger, after: Ledger) -> DataFrame:
    """:func:`status_summary` of two states as ``metric, before, after, change``."""
    b = metric_rows(status_summary(before), STATUS_METRICS, "before")
    a = metric_rows(status_summary(after), STATUS_METRICS, "after")
    return b.join(a, "metric", "inner").select(
        "metric", "before", "after", (F.col("after") - F.col("before")).alias("change")
    )


# ---- run summaries -------------------------------------------------------------

def run_summary(ledger: Ledger) -> DataFrame:
    """What a run under each rule would find, process and skip."""
    candidates = F.coalesce(F.sum("candidates"), F.lit(0)).cast("bigint")
    current = candidates_per_order(ledger).agg(
        F.lit(ZERO_PLACEHOLDER).alias("policy"),
        candidates.alias("found"),
        candidates.alias("processed"),
        F.lit(0).cast("bigint").alias("skipped"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )
    older = guard_decisions(ledger).groupBy("policy").agg(
        F.count(F.lit(1)).cast("bigint").alias("found"),
        count_if(F.col("decision") == "finalize").alias("processed"),
        count_if(F.col("decision") == "skip").alias("skipped"),
        F.count_distinct(F.when(F.col("decision") == "finalize", F.col("order_id"))).cast("bigint").alias("orders"),
    )
    policies = ledger.lines.sparkSession.createDataFrame([(p,) for p in OLDER_POLICIES], "policy string")
    older = policies.join(older, "policy", "left").select(
        "policy",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("found", "processed", "skipped", "orders")],
    )
    out = current.unionByName(older)
    return out.select(
        "*", F.col("processed").alias("verified_ok"), F.lit(0).cast("bigint").alias("verified_failed")
    )


def skip_reason_counts(ledger: Ledger) -> DataFrame:
    """Skipped lines per older rule and reason."""
    return (
        guard_decisions(ledger).where(F.col("decision") == "skip")
        .groupBy("policy", "skip_reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def outstanding_totals(ledger: Ledger) -> DataFrame:
    """Count and outstanding quantity of finalized, partly received lines.

    Two scopes from one scan: ``reopen_candidates`` (unlinked) and
    ``finalized_partial`` (any link). Both need the order row.
    """
    orders = ledger.orders.select("order_id")
    lines = ledger.lines.where(is_finalized() & is_partial_receipt()).join(orders, "order_id", "left_semi")
    rem = F.col("ordered_qty") - F.col("received_qty")
    unlinked = F.col("placeholder_id").isNull()
    one = lines.agg(
        count_if(unlinked).alias("n_reopen"),
        F.sum(F.when(unlinked, rem)).alias("q_reopen"),
        F.count(F.lit(1)).cast("bigint").alias("n_all"),
        F.sum(rem).alias("q_all"),
    )
    zero = F.lit(0).cast("decimal(29,4)")
    return one.select(
        F.inline(
            F.array(
                F.struct(F.lit("reopen_candidates").alias("scope"), F.col("n_reopen").alias("lines"),
                         F.coalesce(F.col("q_reopen"), zero).cast("decimal(29,4)").alias("remaining_total")),
                F.struct(F.lit("finalized_partial").alias("scope"), F.col("n_all").alias("lines"),
                         F.coalesce(F.col("q_all"), zero).cast("decimal(29,4)").alias("remaining_total")),
            )
        )
    )


def outstanding_totals_of(df: DataFrame) -> DataFrame:
    """Line count and total ``remaining`` of any frame that has that column."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("remaining"), F.lit(0).cast("decimal(29,4)")).alias("remaining_total"),
    )


# ---- top-k and variance --------------------------------------------------------

def top_orders_received_open(ledger: Ledger, k: int = 10) -> DataFrame:
    """The ``k`` orders with the most received lines still flagged 0."""
    counts = ledger.lines.where(is_received_open()).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("received_open_lines")
    )
    orders = ledger.orders.select("order_id", "order_number", "finalized_count")
    return (
        counts.join(orders, "order_id", "inner")
        .select("order_id", "order_number", "finalized_count", "received_open_lines")
        .orderBy(F.desc("received_open_lines"), "order_id")
        .limit(k)
    )


def _variance_lines(ledger: Ledger) -> DataFrame:
    return ledger.lines.where(
        (F.col("received_qty") > 0) & (F.col("ordered_qty") != F.col("received_qty"))
    )


def receipt_variance_topk(ledger: Ledger, k: int = 20) -> DataFrame:
    """The ``k`` received lines furthest from their ordered quantity, open first."""
    lines = _variance_lines(ledger).select("line_id", "order_id", "ordered_qty", "received_qty", "finalized")
    out = lines.join(order_numbers(ledger.orders), "order_id", "inner").select(
        "line_id", "ordered_qty", "received_qty",
        (F.col("ordered_qty") - F.col("received_qty")).alias("remaining"),
        "finalized", "order_number",
    )
    return out.orderBy(F.col("finalized").asc_nulls_first(), F.desc("remaining"), "line_id").limit(k)


def finalized_receipt_variance(ledger: Ledger) -> DataFrame:
    """Finalized lines received short or over, classed ``partial`` or ``over``."""
    lines = _variance_lines(ledger).where(is_finalized()).select(
        "line_id", "order_id", "placeholder_id", "ordered_qty", "received_qty"
    )
    rem = F.col("ordered_qty") - F.col("received_qty")
    out = lines.join(order_numbers(ledger.orders), "order_id", "inner").select(
        "line_id", "order_id", "order_number", "placeholder_id", "ordered_qty", "received_qty",
        rem.alias("remaining"),
        F.when(rem > 0, F.lit("partial")).otherwise(F.lit("over")).alias("variance"),
        F.when(rem > 0, F.lit(None)).otherwise(F.col("received_qty") - F.col("ordered_qty"))
        .cast("decimal(19,4)").alias("excess"),
    )
    return out.orderBy(F.desc("remaining"), "line_id")


# ---- approximate reports ---------------------------------------------------------

def approx_distinct_orders_by_state(ledger: Ledger, rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog++ distinct-order estimate per raw flag."""
    return ledger.lines.groupBy("finalized").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("estimated_orders"),
    )


def approx_outstanding_quantiles(ledger: Ledger, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of what is outstanding on open partial lines."""
    rem = (F.col("ordered_qty") - F.col("received_qty")).alias("remaining")
    lines = ledger.lines.where(is_open() & is_partial_receipt()).select(rem)
    q = F.percentile_approx("remaining", [0.5, 0.9, 0.99], accuracy)
    return lines.agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("_q")).select(
        "lines",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


# ---- health ----------------------------------------------------------------------

HEALTH_METRICS = [
    "orders", "lines", "items", "lines_finalized", "lines_open", "received_open",
    "placeholders", "candidates", "orphan_zero_items", "half_finalized", "dangling_links",
    "shared_placeholders", "lines_without_order", "counter_mismatches", "reopen_candidates",
]


def ledger_health_report(ledger: Ledger) -> DataFrame:
    """Integrity and status counts over the whole ledger, one row per metric.

    Lines are joined once to order keys and once to items, and every
    line-level count comes out of one aggregate over that join. Items and
    orders each take one more aggregate against pre-aggregated line counts.
    """
    order_keys = ledger.orders.select(F.col("order_id").alias("_o"), F.lit(True).alias("_has_order"))
    items = ledger.items.select(F.col("item_id").alias("_i"), F.col("item_qty").alias("_iq"))
    lines = ledger.lines.select(
        "line_id", "order_id", "placeholder_id", "finalized", "ordered_qty", "received_qty"
    )
    lj = with_linked_items(lines, items, "_i").join(order_keys, F.col("order_id") == F.col("_o"), "left")
    has_order = F.col("_has_order").isNotNull()
    item_zero = F.col("_i").isNotNull() & (F.col("_iq") == 0)
    line_counts = lj.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        count_if(is_finalized()).alias("lines_finalized"),
        count_if(is_open()).alias("lines_open"),
        count_if(is_received_open()).alias("received_open"),
        count_if(is_open() & item_zero & has_order).alias("candidates"),
        count_if(is_finalized() & item_zero).alias("half_finalized"),
        count_if(F.col("placeholder_id").isNotNull() & F.col("_i").isNull()).alias("dangling_links"),
        count_if(F.col("order_id").isNotNull() & ~has_order).alias("lines_without_order"),
        count_if(is_finalized() & is_partial_receipt() & F.col("placeholder_id").isNull() & has_order)
        .alias("reopen_candidates"),
    )
    per_ph = (
        ledger.lines.where(F.col("placeholder_id").isNotNull())
        .groupBy("placeholder_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    shared = per_ph.agg(count_if(F.col("_n") >= 2).alias("shared_placeholders"))
    item_counts = (
        ledger.items.select("item_id", "item_qty", "on_order")
        .join(per_ph, F.col("item_id") == F.col("placeholder_id"), "left")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("items"),
            count_if(F.col("on_order") == 1).alias("placeholders"),
            count_if(is_zero() & F.col("_n").isNull()).alias("orphan_zero_items"),
        )
    )
    per_order = ledger.lines.groupBy("order_id").agg(count_if(is_finalized()).alias("_f"))
    order_counts = (
        ledger.orders.select("order_id", "finalized_count")
        .join(per_order, "order_id", "left")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            count_if(
                F.col("finalized_count").isNull()
                | (F.col("finalized_count") != F.coalesce(F.col("_f"), F.lit(0)))
            ).alias("counter_mismatches"),
        )
    )
    one = side_by_side(order_counts, line_counts, item_counts, shared)
    return metric_rows(one.select(*[F.col(m).cast("bigint").alias(m) for m in HEALTH_METRICS]), HEALTH_METRICS)


# ---- further reconciliation checks ------------------------------------------------

def placeholder_quantity_drift(ledger: Ledger) -> DataFrame:
    """Open lines whose on-order placeholder no longer holds what is outstanding.

    A placeholder should hold ``ordered - received`` (never below zero). One
    that holds more, less or null has drifted from its line's receipts, so the
    current rule (which waits for exactly zero) will finalize it early, late
    or never. Only existing placeholders flagged on order are compared.
    """
    lines = ledger.lines.where(is_open() & F.col("placeholder_id").isNotNull()).select(
        "line_id", "order_id", "placeholder_id", "ordered_qty", "received_qty"
    )
    items = ledger.items.where(F.col("on_order") == 1).select("item_id", "item_qty")
    j = lines.join(items, lines.placeholder_id == items.item_id, "inner")
    outstanding = F.col("ordered_qty") - F.col("received_qty")
    expected = F.when(outstanding < 0, F.lit(0).cast("decimal(19,4)")).otherwise(outstanding).cast("decimal(19,4)")
    out = j.select(
        "line_id", "order_id", "item_id", "ordered_qty", "received_qty", "item_qty",
        expected.alias("expected_qty"),
        (F.col("item_qty") - expected).cast("decimal(20,4)").alias("drift"),
    )
    return out.where(F.col("drift").isNull() | (F.col("drift") != 0))


def order_finalization_progress(ledger: Ledger) -> DataFrame:
    """Per order: lines finalized, open, fully received, and ready to finalize now.

    ``ready_share`` is the share of open lines the current rule would
    finalize (null for an order with no open lines). Lines are aggregated per
    order before the join, so a blanket order costs one row per task. Only open
    lines with a placeholder meet the items; the others, half of all lines or
    more, would gather in one task for want of a key.
    """
    per_order = ledger.lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        count_if(is_finalized()).alias("finalized_lines"),
        count_if(is_open()).alias("open_lines"),
        count_if(F.col("received_qty") >= F.col("ordered_qty")).alias("fully_received_lines"),
    )
    linked = ledger.lines.where(is_open() & F.col("placeholder_id").isNotNull()).select("order_id", "placeholder_id")
    zero = ledger.items.where(is_zero()).select("item_id")
    ready = linked.join(zero, F.col("placeholder_id") == F.col("item_id"), "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("ready_lines"))
    orders = dealt(ledger.orders.select("order_id", "order_number", "finalized_count"), "order_id")
    j = orders.join(per_order, "order_id", "left").join(ready, "order_id", "left")
    zero_l = F.lit(0).cast("bigint")
    out = j.select(
        "order_id", "order_number", "finalized_count",
        *[F.coalesce(F.col(c), zero_l).alias(c) for c in
          ("lines", "finalized_lines", "open_lines", "fully_received_lines", "ready_lines")],
    )
    return out.withColumn(
        "ready_share",
        F.when(F.col("open_lines") > 0, F.col("ready_lines") / F.col("open_lines")).cast("double"),
    )


def open_receipt_aging(ledger: Ledger, entered_at: str = "created_at") -> DataFrame:
    """Open lines still waiting for material, by the month their order was entered.

    Per UTC month of the order's ``entered_at`` column (passed through from
    the source): open lines with something outstanding, how many received
    nothing and how many only part, and the quantity still to come. Lines of
    orders without that time are grouped under a null month.
    """
    received = F.coalesce(F.col("received_qty"), F.lit(0).cast("decimal(18,4)"))
    lines = ledger.lines.where(is_open() & (F.col("ordered_qty") > received)).select(
        "order_id", (F.col("ordered_qty") - received).alias("_out"), (received > 0).alias("_some")
    )
    orders = ledger.orders.select("order_id", F.trunc(utc_date(entered_at), "month").alias("order_month"))
    return lines.join(orders, "order_id", "inner").groupBy("order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_lines"),
        count_if(~F.col("_some")).alias("not_received_lines"),
        count_if(F.col("_some")).alias("partly_received_lines"),
        F.sum("_out").cast("decimal(29,4)").alias("outstanding_qty"),
    )


def material_on_order_report(ledger: Ledger) -> DataFrame:
    """Per material, stock and tracked quantity against what order lines still await.

    Finalizing a line early removes the placeholder that tracked its outstanding
    quantity; ``untracked`` shows how much of a material is on order without one.
    Items and lines are stacked and summed once, so no join can multiply quantities.
    """
    item = ["stock_qty", "tracked_qty"]
    line = ["open_remaining", "finalized_remaining"]
    material = ["shape_id", "grade_id", "size_id", F.trim("dimension", F.lit(" \t\r\n")).alias("dimension")]
    tracked = F.col("on_order").eqNullSafe(1)
    remaining = F.greatest(F.col("ordered_qty") - F.coalesce("received_qty", F.lit(0)), F.lit(0))
    remaining = F.when(F.col("ordered_qty").isNotNull(), remaining)
    items = ledger.items.select(
        *material, F.when(~tracked, F.col("item_qty")).alias("stock_qty"), F.when(tracked, F.col("item_qty")).alias("tracked_qty"))
    finalized = F.col("finalized").eqNullSafe(1)
    lines = ledger.lines.select(
        *material, F.when(~finalized, remaining).alias("open_remaining"), F.when(finalized, remaining).alias("finalized_remaining"))
    sums = items.unionByName(lines, allowMissingColumns=True).groupBy("shape_id", "grade_id", "size_id", "dimension").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,4)").alias(c) for c in item + line])
    untracked = F.col("open_remaining") + F.col("finalized_remaining") - F.col("tracked_qty")
    return sums.withColumn("untracked", untracked.cast("decimal(28,4)"))
