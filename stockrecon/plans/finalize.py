"""Finalize runs: select, guard, apply, verify, publish, audit.

The plan is made once against one published version and staged in the run
folder, so the three corrections, the verification and the audit all read
the same rows even if the source changes meanwhile. Only the key ranges that
hold planned rows are rewritten, into an unpublished folder; they are read
back and verified there, and only when every planned line passes is the new
version published, and only if its base is still the latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.model import ITEMS, LINES, ORDERS, Ledger
from stockrecon.operators.checks import (
    OLDER_POLICIES,
    POLICIES,
    ZERO_PLACEHOLDER,
    guard_decisions,
    verify_finalization,
)
from stockrecon.operators.corrections import (
    FINALIZE,
    delete_placeholders,
    increment_counters,
    mark_finalized,
    plan_changes,
)
from stockrecon.operators.reports import planned_by_order, side_by_side
from stockrecon.operators.selections import finalize_candidates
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


def touched_by(store: SnapshotStore, plan: DataFrame, item_key: str = "item_id") -> dict[str, set[int]]:
    """Key ranges of each table a plan changes, from one small aggregate."""
    keys = (
        plan.select(F.lit(ORDERS).alias("t"), F.col("order_id").alias("k"))
        .unionByName(plan.select(F.lit(LINES).alias("t"), F.col("line_id").alias("k")))
        .unionByName(plan.select(F.lit(ITEMS).alias("t"), F.col(item_key).alias("k")))
        .where(F.col("k").isNotNull())
    )
    rows = keys.select("t", F.floor(F.col("k") / F.lit(store.range_width)).cast("bigint").alias("r")).distinct().collect()
    out: dict[str, set[int]] = {ORDERS: set(), LINES: set(), ITEMS: set()}
    for r in rows:
        out[r["t"]].add(int(r["r"]))
    return out

DECISION_COLUMNS = [
    "policy", "line_id", "order_id", "placeholder_id", "item_id", "on_order", "item_qty",
    "decision", "skip_reason", "order_number",
]


def decide(
    ledger: Ledger, policy: str = ZERO_PLACEHOLDER, order_id: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """One row per selected line with its decision under ``policy``.

    The current rule never skips. ``order_id`` narrows only the older rules,
    which were the ones that offered it. ``limit`` applies before the guards,
    so skipped lines use it up.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    if policy == ZERO_PLACEHOLDER:
        c = finalize_candidates(ledger, limit, ordered=False)
        d = c.select(
            F.lit(policy).alias("policy"), "line_id", "order_id", "placeholder_id",
            "item_id", "on_order", "item_qty", F.lit("finalize").alias("decision"),
            F.lit(None).cast("string").alias("skip_reason"), "order_number",
        )
    else:
        d = guard_decisions(ledger, policy, order_id, limit).withColumn(
            "item_id", F.col("placeholder_id")
        )
    return d.select(*DECISION_COLUMNS)


def apply_finalize(ledger: Ledger, plan: DataFrame) -> Ledger:
    """The ledger after finalizing ``plan`` (line_id, order_id, item_id)."""
    return Ledger(
        orders=increment_counters(ledger.orders, plan),
        lines=mark_finalized(ledger.lines, plan),
        items=delete_placeholders(ledger.items, plan),
    )


def plan_of(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("decision") == "finalize").select(
        "line_id", "order_id", "item_id", "order_number"
    )


def preview(ledger: Ledger, policy: str = ZERO_PLACEHOLDER, order_id: int | None = None,
            limit: int | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Change rows a live run would make, and the summaries shown beside them.

    Writes nothing. Summaries: ``totals`` (candidates, distinct orders) and
    ``by_order`` (count per order number).
    """
    plan = plan_of(decide(ledger, policy, order_id, limit))
    changes = plan_changes(plan, FINALIZE, keep=("order_number",)).drop("new_item_qty")
    totals = plan.agg(
        F.count(F.lit(1)).cast("bigint").alias("candidates"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )
    return changes, {"totals": totals, "by_order": planned_by_order(plan)}


def _skip_rows(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("decision") == "skip").select(
        "line_id", F.lit(0).alias("step"), F.lit("po_lines").alias("table_name"),
        F.lit("skip").alias("action"), F.col("line_id").alias("row_key"),
        F.col("skip_reason").alias("reason"),
    )


def finalize(
    store: SnapshotStore,
    policy: str = ZERO_PLACEHOLDER,
    order_id: int | None = None,
    limit: int | None = None,
    dry_run: bool = False,
    run_id: str | None = None,
) -> RunResult:
    """Finalize lines under ``policy`` on the latest version of ``store``."""
    run_id = run_id or new_run_id("finalize")
    run_ts = run_timestamp()
    base = store.latest_version()
    ledger = store.read(base)
    decisions = store.stage(decide(ledger, policy, order_id, limit), run_id, "decisions")
    plan = plan_of(decisions)
    changes = plan_changes(plan, FINALIZE, keep=("order_id",))
    skips = _skip_rows(decisions)
    touched = touched_by(store, plan)
    n_plan = len(touched[LINES])

    def result(status, version=None, after=ledger, verification=None, failures=0):
        return RunResult(run_id, status, base, version, decisions, plan, changes, after,
                         verification, failures, {})

    if dry_run:
        write_audit(store, changes.unionByName(skips, allowMissingColumns=True),
                    run_id, run_ts, "finalize", policy, "planned")
        return result(DRY_RUN)
    if n_plan == 0:
        if policy in OLDER_POLICIES:
            write_audit(store, skips, run_id, run_ts, "finalize", policy, "skipped")
        return result(EMPTY, verification=verify_finalization(ledger, plan))
    kept, part = store.split(base, touched, open_lines=True)
    _, specs, written = store.write_changed(apply_finalize(part, plan), kept, run_id)
    verification = store.stage(verify_finalization(written, plan), run_id, "verification")
    failures = verification.where(F.col("status") != "ok").count()
    if failures:
        write_audit(store, changes.unionByName(skips, allowMissingColumns=True),
                    run_id, run_ts, "finalize", policy, "rejected")
        return result(REJECTED, verification=verification, failures=failures)
    rows = audit_rows(changes, run_id, run_ts, "finalize", policy, "applied")
    if policy in OLDER_POLICIES:
        rows = rows.unionByName(audit_rows(skips, run_id, run_ts, "finalize", policy, "skipped"))
    try:
        version = publish_audited(store, specs, base, run_id, f"finalize {policy} keys_checked", rows)
    except StalePublishError:
        write_audit(store, changes, run_id, run_ts, "finalize", policy, "refused")
        raise
    return result(APPLIED, version, store.read(version), verification)


def decision_outcome(result: RunResult) -> DataFrame:
    """Each selected line with its decision and its flag, link and counter after the run."""
    after = result.ledger
    lines = after.lines.select("line_id", "finalized", "placeholder_id")
    orders = after.orders.select(F.col("order_id").alias("_o"), "finalized_count")
    d = result.decisions.select("line_id", "order_id", "item_id", "decision", "skip_reason")
    return d.join(lines, "line_id", "left").join(orders, F.col("order_id") == F.col("_o"), "left").select(
        "line_id", "order_id", "item_id", "decision", "skip_reason", "finalized",
        "placeholder_id", "finalized_count",
    )


def outcome_by_order(result: RunResult) -> DataFrame:
    """Per order with selected lines: how many were finalized and skipped, and its counter after the run."""
    finalized = F.count(F.when(F.col("decision") == "finalize", 1))
    per_order = result.decisions.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("selected_lines"), finalized.alias("finalized_lines"),
        (F.count(F.lit(1)) - finalized).alias("skipped_lines"))
    return result.ledger.orders.select("order_id", "order_number", "finalized_count").join(per_order, "order_id").select(
        "order_id", "order_number", "selected_lines", "finalized_lines", "skipped_lines", "finalized_count")


def summarize_run(result: RunResult) -> DataFrame:
    """End-of-run summary: found, processed, skipped, orders, verification."""
    d = result.decisions.agg(
        F.count(F.lit(1)).cast("bigint").alias("found"),
        F.count(F.when(F.col("decision") == "finalize", 1)).cast("bigint").alias("processed"),
        F.count(F.when(F.col("decision") == "skip", 1)).cast("bigint").alias("skipped"),
        F.count_distinct(F.when(F.col("decision") == "finalize", F.col("order_id"))).cast("bigint").alias("orders"),
    )
    if result.verification is None:
        v = d.sparkSession.range(1).select(
            F.lit(0).cast("bigint").alias("verified_ok"), F.lit(0).cast("bigint").alias("verified_failed")
        )
    else:
        v = result.verification.agg(
            F.count(F.when(F.col("status") == "ok", 1)).cast("bigint").alias("verified_ok"),
            F.count(F.when(F.col("status") != "ok", 1)).cast("bigint").alias("verified_failed"),
        )
    return side_by_side(d, v).select(F.lit(result.status).alias("status"), "*")
