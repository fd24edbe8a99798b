"""Shared pieces of a run: identity, result value and audit writing."""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from stockrecon.model import Ledger
from stockrecon.sinks.audit import audit_rows
from stockrecon.sinks.snapshots import SnapshotStore

DRY_RUN = "dry_run"
EMPTY = "empty"
APPLIED = "applied"
REJECTED = "rejected"


def new_run_id(mode: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{mode}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_timestamp() -> int:
    """The run's start as microseconds since the epoch (an instant, free of time zones)."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return int(now.timestamp()) * 1_000_000 + now.microsecond


@dataclass
class RunResult:
    """Outcome of a run.

    ``status`` is ``dry_run``, ``empty``, ``applied`` or ``rejected``. On
    ``rejected`` nothing was published and ``verification`` lists every line
    with its failure. ``ledger`` is the state after the run: the new one when
    applied, otherwise the unchanged base.
    """

    run_id: str
    status: str
    base_version: int | None
    version: int | None
    decisions: DataFrame
    plan: DataFrame
    changes: DataFrame
    ledger: Ledger
    verification: DataFrame | None = None
    failures: int = 0
    summary: dict[str, DataFrame] = field(default_factory=dict)


def write_audit(
    store: SnapshotStore, changes: DataFrame, run_id: str, run_ts: int, mode: str,
    policy: str | None, outcome: str,
) -> None:
    """Add the audit rows of a run that publishes nothing."""
    name = f"audit-{outcome}"
    store.stage(audit_rows(changes, run_id, run_ts, mode, policy, outcome), run_id, name)
    store.add_audit(run_id, outcome, f"{store.run_dir(run_id)}/{name}")


def publish_audited(
    store: SnapshotStore, specs: dict, base: int | None, run_id: str, note: str, rows: DataFrame
) -> int:
    """Publish a version together with its audit rows: the version's marker names both."""
    store.stage(rows, run_id, "audit")
    return store.publish_specs(specs, base, run_id, note=note, audit=f"{store.run_dir(run_id)}/audit")
