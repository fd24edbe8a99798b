"""Restart a finalize run that stopped before publishing.

A stopped run may leave a partly written data folder that no marker names.
Readers never follow it, so the restart only has to record that it was set
aside and run again from the last published version: the ledger then ends
exactly as after one complete run, and each counter moves once per planned
line however often a run stopped. After a successful publish a restart
finds nothing to plan.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from stockrecon.operators.checks import ZERO_PLACEHOLDER
from stockrecon.plans.finalize import finalize
from stockrecon.plans.runs import RunResult, new_run_id, run_timestamp, write_audit
from stockrecon.sinks.snapshots import SnapshotStore


def set_aside_partial_versions(store: SnapshotStore, run_id: str) -> list[str]:
    """Record every unpublished data folder as set aside, once; delete nothing."""
    known = set(store.fs.list_names(f"{store.root}/set_aside"))
    partial = [name for name in store.unpublished_dirs() if f"{name}.json" not in known]
    for name in partial:
        note = json.dumps({"dir": name, "set_aside_by": run_id}).encode("utf-8")
        store.fs.create_exclusive(f"{store.root}/set_aside/{name}.json", note)
    if partial:
        rows = store.spark.createDataFrame([(i, n) for i, n in enumerate(partial)], "step int, dir string")
        rows = rows.select(
            F.lit(None).cast("bigint").alias("line_id"), "step",
            F.lit("data").alias("table_name"), F.lit("set_aside").alias("action"),
            F.lit(None).cast("bigint").alias("row_key"), F.col("dir").alias("reason"),
        )
        write_audit(store, rows, run_id, run_timestamp(), "restart", None, "set_aside")
    return partial


def restart_finalize(
    store: SnapshotStore, policy: str = ZERO_PLACEHOLDER, run_id: str | None = None
) -> tuple[RunResult, list[str]]:
    """Set aside partial versions, then finalize from the last published one."""
    run_id = run_id or new_run_id("restart")
    partial = set_aside_partial_versions(store, run_id)
    return finalize(store, policy, run_id=run_id), partial
