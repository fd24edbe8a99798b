"""Run a named job, or operate a snapshot store, from the command line.

    python -m stockrecon --list
    python -m stockrecon JOB ROOT [--set NAME=VALUE ...] [--out PATH] [--show N]

    python -m stockrecon store load     STORE --source ROOT [--copy]
    python -m stockrecon store finalize STORE [--policy P] [--order-id N] [--limit N] [--dry-run]
    python -m stockrecon store reopen   STORE [--line-id N] [--first-id N] [--dry-run]
    python -m stockrecon store undo     STORE --source ROOT [--run-name NAME]
    python -m stockrecon store repair   STORE
    python -m stockrecon store resync   STORE [--dry-run]
    python -m stockrecon store restart  STORE [--policy P]
    python -m stockrecon store restore  STORE --version V [--dry-run]
    python -m stockrecon store versions STORE
    python -m stockrecon store audit    STORE [--run-id ID]

``--set`` passes a parameter of the job, such as ``order_id=7`` to
``line_status``; a value is read as a Python literal if it is one, else as text.
``ROOT`` holds the tables as ``<ROOT>/<table>.parquet``; ``STORE`` is a
snapshot store folder on storage every executor can reach. ``undo`` reads the
run logs under ``--source``. A job's result is
written as Parquet to ``--out`` when given, otherwise its first rows are
shown. Store commands print the run's status and its summary.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stockrecon.jobs import ledger, movements, runlogs, runs
from stockrecon.model import RUN_LOG
from stockrecon.operators.checks import POLICIES, ZERO_PLACEHOLDER
from stockrecon.operators.reports import planned_by_order
from stockrecon.plans.finalize import finalize, summarize_run
from stockrecon.plans.load import load_ledger
from stockrecon.plans.reopen import reopen
from stockrecon.plans.repair import repair
from stockrecon.plans.restart import restart_finalize
from stockrecon.plans.restore import restore_snapshot
from stockrecon.plans.resync import resync_placeholders
from stockrecon.plans.undo import undo_finalize
from stockrecon.sinks.snapshots import SnapshotStore
from stockrecon.sources.files import read_table

_MODULES = (ledger, runs, movements, runlogs)
_HELPERS = {"new_store", "loaded_store", "audit_of"}


def available_jobs() -> dict:
    jobs = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in _HELPERS:
                jobs[name] = fn
    return jobs


def job_parameters(job: Callable, settings: list[str]) -> dict:
    """Keyword arguments for a job from ``NAME=VALUE`` settings."""
    known = list(inspect.signature(job).parameters)[2:]
    found = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}; it takes {', '.join(known) or 'none'}")
        try:
            found[name] = ast.literal_eval(value)
        except (SyntaxError, ValueError):
            found[name] = value
    return found


def _store_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stockrecon store")
    p.add_argument("command", choices=[
        "load", "finalize", "reopen", "undo", "repair", "resync", "restart", "restore", "versions", "audit"])
    p.add_argument("store")
    p.add_argument("--source")
    p.add_argument("--copy", action="store_true", help="copy the source instead of registering it in place")
    p.add_argument("--policy", choices=POLICIES, default=ZERO_PLACEHOLDER)
    p.add_argument("--order-id", type=int)
    p.add_argument("--line-id", type=int)
    p.add_argument("--first-id", type=int)
    p.add_argument("--limit", type=int)
    p.add_argument("--version", type=int)
    p.add_argument("--run-id")
    p.add_argument("--run-name")
    p.add_argument("--dry-run", action="store_true")
    p.add_argument("--show", type=int, default=20)
    return p


def store_command(spark: SparkSession, argv: list[str]) -> None:
    a = _store_parser().parse_args(argv)
    store = SnapshotStore(spark, a.store)
    if a.command == "load":
        if not a.source:
            raise SystemExit("load needs --source ROOT")
        version, report = load_ledger(spark, a.source, store, copy=a.copy)
        print(f"published version {version}")
        report.show(truncate=False)
    elif a.command in ("undo", "repair", "resync"):
        if a.command == "undo":
            if not a.source:
                raise SystemExit("undo needs --source ROOT")
            result = undo_finalize(store, read_table(spark, a.source, RUN_LOG), a.run_name)
        else:
            result = repair(store) if a.command == "repair" else resync_placeholders(store, a.dry_run)
        print(f"run {result.run_id}: {result.status}, base {result.base_version}, version {result.version}")
        result.changes.groupBy("table_name", "action").count().show(truncate=False)
    elif a.command in ("finalize", "reopen", "restart"):
        if a.command == "finalize":
            result = finalize(store, a.policy, a.order_id, a.limit, a.dry_run)
        elif a.command == "reopen":
            result = reopen(store, a.line_id, a.first_id, a.dry_run)
        else:
            result, partial = restart_finalize(store, a.policy)
            print(f"set aside: {partial or 'nothing'}")
        print(f"run {result.run_id}: {result.status}, base {result.base_version}, version {result.version}")
        if a.command != "reopen":
            summarize_run(result).show(truncate=False)
        if result.status == "dry_run":
            if a.command == "finalize":
                planned_by_order(result.plan).show(a.show, truncate=False)
            result.changes.show(a.show, truncate=False)
        elif result.verification is not None and result.failures:
            result.verification.where(F.col("status") != "ok").show(a.show, truncate=False)
    elif a.command == "restore":
        if a.version is None:
            raise SystemExit("restore needs --version V")
        report, new_version = restore_snapshot(store, a.version, a.dry_run)
        report.show(truncate=False)
        print(f"published version {new_version}" if new_version else "nothing published")
    elif a.command == "versions":
        for v in store.versions():
            m = store.marker(v)
            print(v, m.get("run_id"), m.get("note"))
    else:
        audit = store.read_audit()
        if a.run_id:
            audit = audit.where(F.col("run_id") == a.run_id)
        audit.orderBy("run_ts", "step", "line_id").show(a.show, truncate=False)


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] == "store":
        spark = SparkSession.builder.appName("stockrecon-store").getOrCreate()
        store_command(spark, argv[1:])
        return
    parser = argparse.ArgumentParser(prog="stockrecon", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; use --list")
    parameters = job_parameters(jobs[args.job], args.set)
    spark = SparkSession.builder.appName(f"stockrecon-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.root, **parameters)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
