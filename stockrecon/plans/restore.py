"""Make an earlier published version current again, or report what that changes.

Rows are compared whole, on every column, with nulls equal and repeated rows
counted by multiplicity (``exceptAll``). Range folders that both versions
share hold the same rows and cancel out, so only the folders that differ are
compared. The report is staged before anything is published, so it
describes the state the restore replaced. Publishing names the old version's
folders in a new marker; no data is copied and every earlier version stays
readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.model import LEDGER_TABLES
from stockrecon.operators.reports import side_by_side
from stockrecon.plans.runs import new_run_id, publish_audited, run_timestamp
from stockrecon.sinks.audit import audit_rows
from stockrecon.sinks.snapshots import SnapshotStore


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(alias))


def restore_report(store: SnapshotStore, version: int) -> DataFrame:
    """Per table: rows now and in ``version``, and whole rows only in each."""
    latest = store.latest_version()
    now, then = store.read(latest), store.read(version)
    only_now, only_then = store.differing(latest, version)
    parts = []
    for name in LEDGER_TABLES:
        now_all, then_all = now.table(name), then.table(name)
        now_diff, then_diff = only_now.table(name), only_then.table(name)
        then_diff = then_diff.select(*now_diff.columns) if set(then_diff.columns) == set(now_diff.columns) else then_diff
        row = side_by_side(
            _count(now_all, "current_rows"),
            _count(then_all, "restored_rows"),
            _count(now_diff.exceptAll(then_diff), "only_current"),
            _count(then_diff.exceptAll(now_diff), "only_restored"),
        )
        parts.append(row.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def restore_snapshot(
    store: SnapshotStore, version: int, dry_run: bool = False, run_id: str | None = None
) -> tuple[DataFrame, int | None]:
    """Report the differences, and unless ``dry_run`` publish ``version`` anew.

    Returns the staged report and the new version (None when nothing was
    published: a dry run, or ``version`` already being the current state).
    """
    if version not in store.versions():
        raise LookupError(f"version {version} was never published")
    run_id = run_id or new_run_id("restore")
    latest = store.latest_version()
    report = store.stage(restore_report(store, version), run_id, "restore_report")
    target = store.marker(version)["tables"]
    if dry_run or store.table_paths(latest) == store.table_paths(version):
        return report, None
    row = store.spark.createDataFrame([(version,)], "row_key bigint").select(
        F.lit(None).cast("bigint").alias("line_id"), F.lit(0).alias("step"),
        F.lit("ledger").alias("table_name"), F.lit("restore").alias("action"), "row_key",
        F.lit(f"published as {latest + 1}").alias("reason"),
    )
    rows = audit_rows(row, run_id, run_timestamp(), "restore", None, "applied")
    return report, publish_audited(store, target, latest, run_id, f"restore of {version} keys_checked", rows)
