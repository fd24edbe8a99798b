"""Jobs that load the ledger into a snapshot store and run corrections on it.

Each job copies the source tables once into a fresh store (setting bad keys
aside), runs there, and returns the per-line outcome read back from the
published version. Previews read the source tables directly and write
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.model import RUN_LOG
from stockrecon.operators.checks import ANY_RECEIPT, FULL_RECEIPT
from stockrecon.operators.compare import ledger_changes as _ledger_changes
from stockrecon.plans import reopen as reopen_plans
from stockrecon.plans.finalize import decision_outcome, finalize, outcome_by_order, preview
from stockrecon.plans.repair import repair
from stockrecon.plans.runs import REJECTED, RunResult
from stockrecon.plans.load import load_ledger as _load_ledger
from stockrecon.plans.resync import resync_placeholders
from stockrecon.plans.undo import undo_finalize, undo_outcome
from stockrecon.session import ensure_checkpoint_dir, new_work_dir
from stockrecon.sinks.snapshots import SnapshotStore
from stockrecon.sources.files import read_ledger, read_table


def new_store(spark: SparkSession, purpose: str) -> SnapshotStore:
    ensure_checkpoint_dir(spark)
    return SnapshotStore(spark, new_work_dir(spark, purpose))


def loaded_store(spark: SparkSession, root: str, purpose: str) -> SnapshotStore:
    """A new store whose first version is the key-checked source, registered in place."""
    store = new_store(spark, purpose)
    _load_ledger(spark, root, store, copy=False, keep_report=False)
    return store


def accepted(result: RunResult) -> RunResult:
    """The result of a run, unless its verification failed and nothing was published."""
    if result.status == REJECTED:
        raise RuntimeError(f"run {result.run_id} was rejected: {result.failures} lines failed verification")
    return result


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Typed load into a new store; the per-table load report."""
    store = new_store(spark, "load")
    _, report = _load_ledger(spark, root, store)
    return report


def finalize_run(spark: SparkSession, root: str) -> DataFrame:
    """Current-rule finalize; one verified row per planned line."""
    result = accepted(finalize(loaded_store(spark, root, "finalize")))
    return result.verification


def finalize_any_receipt_run(spark: SparkSession, root: str) -> DataFrame:
    return decision_outcome(accepted(finalize(loaded_store(spark, root, "finalize-any"), ANY_RECEIPT)))


def finalize_full_receipt_run(spark: SparkSession, root: str) -> DataFrame:
    return decision_outcome(accepted(finalize(loaded_store(spark, root, "finalize-full"), FULL_RECEIPT)))


def finalize_by_order(
    spark: SparkSession, root: str, rule: str = FULL_RECEIPT, order_id: int | None = None
) -> DataFrame:
    """Finalize one order or all under an older rule; one row per order with selected lines."""
    return outcome_by_order(accepted(finalize(loaded_store(spark, root, "finalize-orders"), rule, order_id)))


def undo_finalize_run(spark: SparkSession, root: str, run_name: str | None = None) -> DataFrame:
    """Undo one committed run, or all that the logs tell of; one row per logged line and placeholder."""
    store = loaded_store(spark, root, "undo")
    return undo_outcome(accepted(undo_finalize(store, read_table(spark, root, RUN_LOG), run_name)))


def finalize_preview(spark: SparkSession, root: str) -> DataFrame:
    changes, _ = preview(read_ledger(spark, root))
    return changes


def reopen_preview(spark: SparkSession, root: str) -> DataFrame:
    changes, _ = reopen_plans.preview_reopen(read_ledger(spark, root))
    return changes


def reopen_run(spark: SparkSession, root: str) -> DataFrame:
    result = accepted(reopen_plans.reopen(loaded_store(spark, root, "reopen")))
    return result.verification.select(
        "line_id", "order_id", "new_item_id", "item_qty", "finalized", "placeholder_id",
        "finalized_count",
    )


def ledger_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows that a current-rule finalize run changes, from the versions before and after it."""
    store = loaded_store(spark, root, "changes")
    result = accepted(finalize(store))
    return _ledger_changes(*store.differing(result.base_version, store.latest_version()))


def repair_ledger_run(spark: SparkSession, root: str) -> DataFrame:
    """Finish half-done finalizations and correct drifted counters; one row per changed row."""
    return accepted(repair(loaded_store(spark, root, "repair"))).changes.select(
        "table_name", "row_key", "action", "old_value", "new_value")


def resync_placeholders_run(spark: SparkSession, root: str) -> DataFrame:
    """Give every open line a placeholder of its own for what it still awaits; one row per changed item."""
    return accepted(resync_placeholders(loaded_store(spark, root, "resync"))).decisions.select(
        "item_id", "line_id", "action", "old_qty", "new_qty")


def audit_of(store: SnapshotStore, run_id: str) -> DataFrame:
    return store.read_audit().where(F.col("run_id") == run_id)
