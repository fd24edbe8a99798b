"""Undo committed finalize runs from their text logs.

A log names every line a run finalized and the placeholder it removed. Undoing brings
that placeholder back under its old id, relinks and reopens its line and takes one off
its order's counter. Lines and items that changed since are left as they are, so work
done after the run is kept and undoing twice changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.model import LINES, ORDERS, Ledger
from stockrecon.operators.corrections import REOPEN, create_placeholders, decrement_counters, plan_changes, reopen_lines
from stockrecon.operators.logs import committed_runs
from stockrecon.plans.finalize import touched_by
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
from stockrecon.sinks.snapshots import SnapshotStore, StalePublishError
from stockrecon.sources.runlog import starts

UNDONE = "undone"
AMBIGUOUS = "ambiguous"
LINE_CHANGED = "line_changed"
ITEM_EXISTS = "item_exists"

MATERIAL = ("shape_id", "grade_id", "size_id", "dimension", "job_number")


def logged_removals(run_log: DataFrame, run_name: str | None = None) -> tuple[DataFrame, DataFrame]:
    """What committed runs (or one of them) removed, and the log entries too incomplete to undo.

    Removals are one row per line and item: line_id, item_id and the quantity that the
    latest entry gives. An entry is complete if it names line, item and item_qty.
    """
    log = run_log if run_name is None else run_log.where(F.col("run_name") == run_name)

    def word(name: str, value: str, kind: str) -> F.Column:
        return F.regexp_extract("message", f"(?:^| ){name}=({value})(?: |$)", 1).try_cast(kind).alias(name)

    entries = log.where(starts("FINALIZED ")).join(committed_runs(log), "run_name", "left_semi").select(
        "run_name", "line_no", "log_id", "logged_at", "message",
        word("line", "[0-9]+", "bigint"), word("item", "[0-9]+", "bigint"), word("item_qty", r"-?[0-9]+\.[0-9]{4}", "decimal(18,4)"))
    complete = F.col("line").isNotNull() & F.col("item").isNotNull() & F.col("item_qty").isNotNull()
    removals = entries.where(complete).groupBy(F.col("line").alias("line_id"), F.col("item").alias("item_id")).agg(
        F.max_by("item_qty", F.struct("logged_at", "log_id")).alias("item_qty"))
    return removals, entries.where(~complete).select("run_name", "line_no", "message")


def undo_plan(ledger: Ledger, removals: DataFrame) -> DataFrame:
    """One row per logged line and item, with its outcome and what an undone row needs.

    ``returns`` marks the row that brings an item back: several lines may have shared it,
    and the smallest line id gives the material and the quantity.
    """
    several = removals.groupBy("line_id").agg((F.count(F.lit(1)) > 1).alias("several"))
    lines = ledger.lines.select("line_id", "order_id", "finalized", "placeholder_id", *MATERIAL, F.lit(True).alias("found"))
    items = ledger.items.select("item_id", F.lit(True).alias("exists"))
    closed = F.col("found") & F.col("finalized").eqNullSafe(1) & F.col("placeholder_id").isNull()
    outcome = (
        F.when(F.col("several"), AMBIGUOUS).when(~F.coalesce(closed, F.lit(False)), LINE_CHANGED)
        .when(F.col("exists"), ITEM_EXISTS).otherwise(UNDONE)
    )
    per_item = Window.partitionBy("item_id", "outcome").orderBy("line_id")
    return (
        removals.join(several, "line_id").join(lines, "line_id", "left").join(items, "item_id", "left")
        .select("line_id", "item_id", "item_qty", outcome.alias("outcome"), "order_id", *MATERIAL)
        .withColumn("returns", (F.col("outcome") == UNDONE) & (F.row_number().over(per_item) == 1))
    )


def _undone(plan: DataFrame) -> DataFrame:
    return plan.where(F.col("outcome") == UNDONE).select(
        "line_id", "order_id", "item_id", F.col("item_id").alias("new_item_id"), F.col("item_qty").alias("remaining"),
        "returns", *MATERIAL)


def apply_undo(ledger: Ledger, undone: DataFrame) -> Ledger:
    return Ledger(
        orders=decrement_counters(ledger.orders, undone),
        lines=reopen_lines(ledger.lines, undone),
        items=create_placeholders(ledger.items, undone.where("returns")),
    )


def verify_undo(before: Ledger, after: Ledger, undone: DataFrame) -> DataFrame:
    """Per undone line ``ok``, or what is wrong: ``not_reopened``, ``placeholder_wrong`` or ``counter_wrong``."""
    wanted = undone.where("returns").select("item_id", "remaining")
    items = after.items.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("item_qty").alias("item_qty"), F.max("on_order").alias("on_order"))
    returned = wanted.join(items, "item_id").where("copies = 1 AND on_order = 1 AND item_qty = remaining").select(
        "item_id", F.lit(True).alias("item_ok"))
    lines = after.lines.where("finalized = 0").select("line_id", F.col("placeholder_id").alias("link"))
    expected = decrement_counters(before.orders, undone).select("order_id", F.col("finalized_count").alias("expected"))
    counters = after.orders.join(expected, "order_id").select(
        "order_id", F.col("finalized_count").eqNullSafe(F.col("expected")).alias("counter_ok"))
    status = (
        F.when(~F.col("link").eqNullSafe(F.col("item_id")), "not_reopened")
        .when(F.col("item_ok").isNull(), "placeholder_wrong")
        .when(~F.coalesce("counter_ok", F.lit(True)), "counter_wrong").otherwise("ok")
    )
    return (undone.select("line_id", "order_id", "item_id").join(lines, "line_id", "left").join(returned, "item_id", "left")
            .join(counters, "order_id", "left").select("line_id", "order_id", "item_id", status.alias("status")))


def undo_finalize(
    store: SnapshotStore, run_log: DataFrame, run_name: str | None = None, run_id: str | None = None
) -> RunResult:
    """Undo what committed runs in ``run_log`` finalized, on the latest version of ``store``.

    ``run_name`` limits it to one run. Entries that name no line, item or quantity are set
    aside in the run's quarantine folder. Never runs by itself.
    """
    run_id, run_ts = run_id or new_run_id("undo"), run_timestamp()
    base = store.latest_version()
    ledger = store.read(base)
    removals, incomplete = logged_removals(run_log, run_name)
    incomplete.write.mode("errorifexists").parquet(f"{store.quarantine_dir(run_id)}/run_log")
    plan = store.stage(undo_plan(ledger, removals), run_id, "plan")
    undone = _undone(plan)
    # An item that several lines share comes back once.
    changes = plan_changes(undone, REOPEN, keep=("returns",)).where("returns OR step > 1").drop("returns")
    touched = touched_by(store, undone)

    def result(status, version=None, after=ledger, verification=None, failures=0):
        return RunResult(run_id, status, base, version, plan, undone, changes, after, verification, failures)

    if not touched[LINES]:
        return result(EMPTY)
    kept, part = store.split(base, touched)
    _, specs, written = store.write_changed(apply_undo(part, undone), kept, run_id)
    verification = store.stage(verify_undo(part, written, undone), run_id, "verification")
    failures = verification.where("status <> 'ok'").count()
    if failures:
        write_audit(store, changes, run_id, run_ts, "undo", None, "rejected")
        return result(REJECTED, verification=verification, failures=failures)
    try:
        rows = audit_rows(changes, run_id, run_ts, "undo", None, "applied")
        version = publish_audited(store, specs, base, run_id, "undo keys_checked", rows)
    except StalePublishError:
        write_audit(store, changes, run_id, run_ts, "undo", None, "refused")
        raise
    return result(APPLIED, version, store.read(version), verification)


def undo_outcome(result: RunResult) -> DataFrame:
    """Each logged line and item with its outcome, and its flag, link and counter after the run."""
    lines = result.ledger.table(LINES).select("line_id", "order_id", "finalized", "placeholder_id")
    orders = result.ledger.table(ORDERS).select("order_id", "finalized_count")
    return (result.decisions.select("line_id", "item_id", "outcome").join(lines, "line_id", "left").join(orders, "order_id", "left")
            .select("line_id", "item_id", "outcome", "finalized", "placeholder_id", "finalized_count"))
