"""Rows of the append-only audit trail: one per change or skip of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = [
    "run_id", "run_ts", "mode", "policy", "step", "table_name", "action", "row_key",
    "line_id", "outcome", "reason",
]


def audit_rows(
    changes: DataFrame, run_id: str, run_ts: int, mode: str, policy: str | None, outcome: str
) -> DataFrame:
    """Audit rows for change rows of :func:`plan_changes` (or skip rows).

    ``changes`` needs line_id, step, table_name, action, row_key and may
    carry ``reason``. ``run_ts`` is the run's start in epoch microseconds, one
    value for the whole run.
    """
    reason = F.col("reason") if "reason" in changes.columns else F.lit(None).cast("string")
    return changes.select(
        F.lit(run_id).alias("run_id"),
        F.timestamp_micros(F.lit(int(run_ts))).alias("run_ts"),
        F.lit(mode).alias("mode"),
        F.lit(policy).cast("string").alias("policy"),
        F.col("step").cast("int").alias("step"),
        F.col("table_name").cast("string").alias("table_name"),
        F.col("action").cast("string").alias("action"),
        F.col("row_key").cast("bigint").alias("row_key"),
        F.col("line_id").cast("bigint").alias("line_id"),
        F.lit(outcome).alias("outcome"),
        reason.cast("string").alias("reason"),
    )
