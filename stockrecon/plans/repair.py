"""Repair runs: finish half-done finalizations and recount orders.

A run that stopped halfway, or a change made by hand, leaves finalized lines that still
link to a zero-quantity or missing placeholder, and counters that disagree with their
lines. A repair changes no finalized flag and no quantity, so a second one finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.functions.predicates import is_finalized, is_zero
from stockrecon.model import ITEMS, LINES, ORDERS, Ledger
from stockrecon.operators.corrections import delete_placeholders, set_column
from stockrecon.plans.runs import (
    APPLIED,
    EMPTY,
    REJECTED,
    RunResult,
    new_run_id,
    publish_audited,
    run_timestamp,
    write_audit,
)
from stockrecon.sinks.audit import audit_rows
from stockrecon.sinks.snapshots import SnapshotStore


def repair_plan(ledger: Ledger) -> DataFrame:
    """One row (table_name, row_key, action, old_value, new_value) per row to change.

    A zero-quantity placeholder goes with its finalized lines' links, unless a line that
    is not finalized links to it too.
    """
    nothing = F.lit(None).cast("bigint")

    def change(table: str, key: str, action: str, old, new) -> list:
        return [F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"), F.lit(action).alias("action"),
                old.cast("bigint").alias("old_value"), new.cast("bigint").alias("new_value")]

    links = ledger.lines.where(F.col("placeholder_id").isNotNull()).select("line_id", "placeholder_id", "finalized")
    items = ledger.items.select("item_id", "item_qty")
    unlink = links.where(is_finalized()).join(items, F.col("placeholder_id") == F.col("item_id"), "left").where(
        F.col("item_id").isNull() | is_zero())
    # Links are counted per item before items are joined, so an item that many lines share is one row.
    per_item = links.groupBy("placeholder_id").agg(F.min(F.coalesce(F.col("finalized") == 1, F.lit(False))).alias("all_finalized"))
    delete = items.where(is_zero()).join(per_item.where("all_finalized"), F.col("placeholder_id") == F.col("item_id"), "left_semi")
    per_order = ledger.lines.where(is_finalized()).groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    counted = F.coalesce("lines", F.lit(0))
    recount = ledger.orders.select("order_id", "finalized_count").join(per_order, "order_id", "left").where(
        ~F.col("finalized_count").eqNullSafe(counted))
    return (
        unlink.select(*change(LINES, "line_id", "unlink", F.col("placeholder_id"), nothing))
        .unionByName(delete.select(*change(ITEMS, "item_id", "delete", nothing, nothing)))
        .unionByName(recount.select(*change(ORDERS, "order_id", "recount", F.col("finalized_count"), counted)))
    )


def _of(changes: DataFrame, table: str) -> DataFrame:
    return changes.where(F.col("table_name") == table).select(F.col("row_key").alias("_key"), F.col("new_value").alias("_new"))


def apply_repair(ledger: Ledger, changes: DataFrame) -> Ledger:
    return Ledger(
        orders=set_column(ledger.orders, "order_id", "finalized_count", _of(changes, ORDERS)),
        lines=set_column(ledger.lines, "line_id", "placeholder_id", _of(changes, LINES)),
        items=delete_placeholders(ledger.items, _of(changes, ITEMS), "_key"),
    )


def verify_repair(after: Ledger, changes: DataFrame) -> DataFrame:
    """Each change with ``status`` ok, or failed if the row after the run does not show it."""
    def rows(table: str, df: DataFrame, key: str, value) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), value.cast("bigint").alias("value"))

    found = (
        rows(ORDERS, after.orders, "order_id", F.col("finalized_count"))
        .unionByName(rows(LINES, after.lines, "line_id", F.col("placeholder_id")))
        .unionByName(rows(ITEMS, after.items, "item_id", F.lit(None)))
        .withColumn("found", F.lit(True))
    )
    stays = F.col("action") != "delete"
    right = F.col("found").isNotNull().eqNullSafe(stays) & F.col("value").eqNullSafe(F.col("new_value"))
    return changes.join(found, ["table_name", "row_key"], "left").select(
        *changes.columns, F.when(right, "ok").otherwise("failed").alias("status"))


def repair(store: SnapshotStore, run_id: str | None = None) -> RunResult:
    """Repair the latest version of ``store``: plan, apply, verify, publish and audit."""
    run_id, run_ts = run_id or new_run_id("repair"), run_timestamp()
    base = store.latest_version()
    ledger = store.read(base)
    changes = store.stage(repair_plan(ledger), run_id, "changes")
    if changes.isEmpty():
        return RunResult(run_id, EMPTY, base, None, changes, changes, changes, ledger)
    keys = {ORDERS: "order_id", LINES: "line_id", ITEMS: "item_id"}
    touched = {t: store.touched_ranges(_of(changes, t).withColumnRenamed("_key", key), t, key) for t, key in keys.items()}
    kept, part = store.split(base, touched)
    _, specs, written = store.write_changed(apply_repair(part, changes), kept, run_id)
    verification = store.stage(verify_repair(written, changes), run_id, "verification")
    failures = verification.where("status <> 'ok'").count()
    step = F.when(F.col("action") == "delete", 1).when(F.col("action") == "unlink", 2).otherwise(3)
    audited = changes.withColumns({
        "step": step, "line_id": F.when(F.col("table_name") == LINES, F.col("row_key"))})
    if failures:
        write_audit(store, audited, run_id, run_ts, "repair", None, "rejected")
        return RunResult(run_id, REJECTED, base, None, changes, changes, changes, ledger, verification, failures)
    rows = audit_rows(audited, run_id, run_ts, "repair", None, "applied")
    version = publish_audited(store, specs, base, run_id, "repair keys_checked", rows)
    return RunResult(run_id, APPLIED, base, version, changes, changes, changes, store.read(version), verification)
