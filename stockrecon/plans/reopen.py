"""Reopen lines finalized while only partly received.

Each selected line gets a new on-order placeholder for what is outstanding,
is relinked to it with flag 0, and is uncounted on its order. New ids follow
``order_id, line_id`` order from one above the largest item id or link, so a
dangling link is never revived. Reopening cannot tell a mistaken short close
from a deliberate one, so it runs only when asked and is verified like a
finalize run before anything is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.model import Ledger
from stockrecon.operators.corrections import (
    REOPEN,
    assign_new_item_ids,
    create_placeholders,
    decrement_counters,
    first_free_item_id,
    plan_changes,
    reopen_lines,
)
from stockrecon.operators.reports import outstanding_totals_of
from stockrecon.operators.selections import reopen_candidates
from stockrecon.plans.finalize import touched_by
from stockrecon.plans.runs import (
    APPLIED,
    DRY_RUN,
    EMPTY,
    REJECTED,
    RunResult,
    new_run_id,
    publish_audited,
    run_timestamp,
    write_audit,
)
from stockrecon.sinks.audit import audit_rows
from stockrecon.sinks.snapshots import SnapshotStore, StalePublishError


def reopen_plan(ledger: Ledger, line_id: int | None = None, first_id: int | None = None) -> DataFrame:
    """Selected lines with ``new_item_id`` and ``remaining``, not yet staged."""
    cands = reopen_candidates(ledger, line_id)
    first = first_free_item_id(ledger.items, ledger.lines) if first_id is None else int(first_id)
    return assign_new_item_ids(cands, first)


def apply_reopen(ledger: Ledger, plan: DataFrame) -> Ledger:
    return Ledger(
        orders=decrement_counters(ledger.orders, plan),
        lines=reopen_lines(ledger.lines, plan),
        items=create_placeholders(ledger.items, plan),
    )


def preview_reopen(ledger: Ledger, line_id: int | None = None, first_id: int | None = None
                   ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Change rows a reopen run would make, plus line count and total remaining."""
    plan = reopen_plan(ledger, line_id, first_id)
    return plan_changes(plan, REOPEN), {"totals": outstanding_totals_of(plan)}


def verify_reopen(after: Ledger, plan: DataFrame) -> DataFrame:
    """Per reopened line: flag 0, linked to a single new on-order item for the remainder.

    Status ``ok``, ``not_reopened`` (line missing, flag not 0 or wrong link)
    or ``placeholder_wrong`` (new item missing, repeated, off order or with
    the wrong quantity).
    """
    lines = after.lines.select(
        F.col("line_id").alias("_l"), "finalized", "placeholder_id"
    )
    items = after.items.groupBy(F.col("item_id").alias("_i")).agg(
        F.count(F.lit(1)).alias("_copies"), F.max("item_qty").alias("item_qty"),
        F.max("on_order").alias("_on_order"),
    )
    orders = after.orders.select(F.col("order_id").alias("_o"), "finalized_count")
    p = plan.select("line_id", "order_id", "new_item_id", "remaining")
    j = (
        p.join(lines, p.line_id == lines._l, "left")
        .join(items, p.new_item_id == items._i, "left")
        .join(orders, p.order_id == orders._o, "left")
    )
    line_ok = F.col("_l").isNotNull() & (F.col("finalized") == 0) & (F.col("placeholder_id") == F.col("new_item_id"))
    item_ok = (F.col("_copies") == 1) & (F.col("_on_order") == 1) & (F.col("item_qty") == F.col("remaining"))
    status = (
        F.when(~F.coalesce(line_ok, F.lit(False)), F.lit("not_reopened"))
        .when(~F.coalesce(item_ok, F.lit(False)), F.lit("placeholder_wrong"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "line_id", "order_id", "new_item_id",
        F.col("item_qty").cast("decimal(19,4)").alias("item_qty"),
        "finalized", "placeholder_id", "finalized_count", status.alias("status"),
    )


def reopen(
    store: SnapshotStore,
    line_id: int | None = None,
    first_id: int | None = None,
    dry_run: bool = False,
    run_id: str | None = None,
) -> RunResult:
    """Reopen lines on the latest version of ``store``; never runs by itself."""
    run_id = run_id or new_run_id("reopen")
    run_ts = run_timestamp()
    base = store.latest_version()
    ledger = store.read(base)
    plan = store.stage(reopen_plan(ledger, line_id, first_id), run_id, "plan")
    changes = plan_changes(plan, REOPEN, keep=("order_id",))
    touched = touched_by(store, plan, "new_item_id")
    n_plan = len(touched["po_lines"])

    def result(status, version=None, after=ledger, verification=None, failures=0):
        return RunResult(run_id, status, base, version, plan, plan, changes, after,
                         verification, failures, {"totals": outstanding_totals_of(plan)})

    if dry_run:
        write_audit(store, changes, run_id, run_ts, "reopen", None, "planned")
        return result(DRY_RUN)
    if n_plan == 0:
        return result(EMPTY, verification=verify_reopen(ledger, plan))
    kept, part = store.split(base, touched)
    _, specs, written = store.write_changed(apply_reopen(part, plan), kept, run_id)
    verification = store.stage(verify_reopen(written, plan), run_id, "verification")
    failures = verification.where(F.col("status") != "ok").count()
    if failures:
        write_audit(store, changes, run_id, run_ts, "reopen", None, "rejected")
        return result(REJECTED, verification=verification, failures=failures)
    try:
        rows = audit_rows(changes, run_id, run_ts, "reopen", None, "applied")
        version = publish_audited(store, specs, base, run_id, "reopen keys_checked", rows)
    except StalePublishError:
        write_audit(store, changes, run_id, run_ts, "reopen", None, "refused")
        raise
    return result(APPLIED, version, store.read(version), verification)
