"""Bring on-order inventory back in line with what open lines still await.

The current rule finalizes a line once its placeholder reaches zero, so a placeholder
that holds the wrong quantity, is gone or is shared closes lines too early, too late or
never. After a resync every open line has a placeholder of its own that holds what is
still to come. No line is finalized or reopened, and a second run finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.functions.numbering import number_rows
from stockrecon.functions.predicates import is_open, is_zero
from stockrecon.model import ITEMS, LINES, QTY, Ledger
from stockrecon.operators.checks import linked_placeholders
from stockrecon.operators.corrections import create_placeholders, delete_placeholders, first_free_item_id, set_column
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

CREATE = "create"
CORRECT = "correct"
REMOVE = "remove"

MATERIAL = ("shape_id", "grade_id", "size_id", "dimension", "job_number")


def resync_plan(ledger: Ledger) -> DataFrame:
    """One row per item to change: item_id, line_id, action, old_qty, new_qty and the line's material.

    Open lines whose ordered quantity is known are covered. Of those that share an
    on-order item, the one with the smallest id keeps it; the others, and lines whose item
    is missing or not on order, get new items numbered in order of line_id. Unlinked
    on-order items at zero are leftovers and go.
    """
    awaited = F.greatest(F.col("ordered_qty") - F.coalesce("received_qty", F.lit(0)), F.lit(0)).cast(QTY)
    covered = ledger.lines.where(is_open() & F.col("ordered_qty").isNotNull()).select(
        "line_id", "placeholder_id", awaited.alias("new_qty"), *MATERIAL)
    on_order = ledger.items.where("on_order = 1").select("item_id", F.col("item_qty").alias("old_qty"))
    # Items meet one row per placeholder, not every line that links to a busy one.
    keepers = (
        covered.where("placeholder_id IS NOT NULL").groupBy(F.col("placeholder_id").alias("item_id"))
        .agg(F.min("line_id").alias("line_id")).join(on_order, "item_id")
    )
    placed = covered.drop("placeholder_id").join(keepers, "line_id", "left")
    columns = ["item_id", "line_id", "action", "old_qty", "new_qty", *MATERIAL]

    corrected = placed.where(F.col("item_id").isNotNull() & ~F.col("old_qty").eqNullSafe(F.col("new_qty")))
    created = number_rows(
        placed.where("item_id IS NULL").drop("item_id"), ["line_id"], first_free_item_id(ledger.items, ledger.lines), "item_id")
    leftovers = ledger.items.where((F.col("on_order") == 1) & is_zero()).select("item_id", F.col("item_qty").alias("old_qty")).join(
        linked_placeholders(ledger.lines), F.col("item_id") == F.col("placeholder_id"), "left_anti")
    return (
        corrected.withColumn("action", F.lit(CORRECT)).select(*columns)
        .unionByName(created.withColumn("action", F.lit(CREATE)).select(*columns))
        .unionByName(leftovers.withColumn("action", F.lit(REMOVE)), allowMissingColumns=True)
        .withColumn("old_qty", F.col("old_qty").cast(QTY))
    )


def _with(plan: DataFrame, action: str) -> DataFrame:
    return plan.where(F.col("action") == action)


def apply_resync(ledger: Ledger, plan: DataFrame) -> Ledger:
    created = _with(plan, CREATE)
    quantities = _with(plan, CORRECT).select(F.col("item_id").alias("_key"), F.col("new_qty").alias("_new"))
    links = created.select(F.col("line_id").alias("_key"), F.col("item_id").alias("_new"))
    items = set_column(delete_placeholders(ledger.items, _with(plan, REMOVE)), "item_id", "item_qty", quantities)
    new = created.withColumnsRenamed({"item_id": "new_item_id", "new_qty": "remaining"})
    return ledger.with_tables(
        lines=set_column(ledger.lines, "line_id", "placeholder_id", links), items=create_placeholders(items, new))


def verify_resync(after: Ledger, plan: DataFrame) -> DataFrame:
    """Per changed item ``ok``, or what is wrong: ``not_removed``, ``placeholder_wrong`` or ``not_linked``."""
    items = after.items.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("item_qty").alias("item_qty"), F.max("on_order").alias("on_order"))
    # The lines of corrected items keep their links, so only new links are looked up.
    links = after.lines.select("line_id", F.col("placeholder_id").alias("link"))
    right = (F.col("copies") == 1) & (F.col("on_order") == 1) & (F.col("item_qty") == F.col("new_qty"))
    status = (
        F.when(F.col("action") == REMOVE, F.when(F.col("copies").isNull(), "ok").otherwise("not_removed"))
        .when(~F.coalesce(right, F.lit(False)), "placeholder_wrong")
        .when((F.col("action") == CREATE) & ~F.col("link").eqNullSafe(F.col("item_id")), "not_linked").otherwise("ok")
    )
    return (plan.select("item_id", "line_id", "action", "new_qty").join(items, "item_id", "left").join(links, "line_id", "left")
            .select("item_id", "line_id", "action", status.alias("status")))


def _row_changes(plan: DataFrame) -> DataFrame:
    """One row per table row that the plan changes; a created item also relinks its line."""
    def change(step: int, table: str, action: F.Column, key: str) -> F.Column:
        return F.struct(F.lit(step).alias("step"), F.lit(table).alias("table_name"), action.alias("action"), F.col(key).alias("row_key"))

    of_item = change(1, ITEMS, F.col("action"), "item_id")
    relink = F.when(F.col("action") == CREATE, change(2, LINES, F.lit("relink"), "line_id"))
    return plan.select("line_id", F.inline(F.array_compact(F.array(of_item, relink))))


def resync_placeholders(store: SnapshotStore, dry_run: bool = False, run_id: str | None = None) -> RunResult:
    """Resync the latest version of ``store``: plan, apply, verify, publish and audit."""
    run_id, run_ts = run_id or new_run_id("resync"), run_timestamp()
    base = store.latest_version()
    ledger = store.read(base)
    plan = store.stage(resync_plan(ledger), run_id, "plan")
    changes = _row_changes(plan)

    def result(status, version=None, after=ledger, verification=None, failures=0):
        return RunResult(run_id, status, base, version, plan, plan, changes, after, verification, failures)

    if plan.isEmpty():
        return result(EMPTY)
    if dry_run:
        write_audit(store, changes, run_id, run_ts, "resync", None, "planned")
        return result(DRY_RUN)
    touched = {
        ITEMS: store.touched_ranges(plan, ITEMS, "item_id"),
        LINES: store.touched_ranges(_with(plan, CREATE), LINES, "line_id"),
    }
    kept, part = store.split(base, touched, open_lines=True)
    _, specs, written = store.write_changed(apply_resync(part, plan), kept, run_id)
    verification = store.stage(verify_resync(written, plan), run_id, "verification")
    failures = verification.where("status <> 'ok'").count()
    if failures:
        write_audit(store, changes, run_id, run_ts, "resync", None, "rejected")
        return result(REJECTED, verification=verification, failures=failures)
    try:
        rows = audit_rows(changes, run_id, run_ts, "resync", None, "applied")
        version = publish_audited(store, specs, base, run_id, "resync keys_checked", rows)
    except StalePublishError:
        write_audit(store, changes, run_id, run_ts, "resync", None, "refused")
        raise
    return result(APPLIED, version, store.read(version), verification)
