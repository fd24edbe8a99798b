"""Load the ledger tables into a snapshot store, setting bad keys aside.

Rows whose key is null, and every row of a key that occurs more than once,
go to a quarantine side table; the rest becomes a published version whose
keys are known to be usable as join targets. Keys are counted first (one
map-side-combined aggregate per table), so a table without bad keys skips
the anti join and writes no quarantine at all. With ``copy=False`` such a
table is not copied either: the version names the source in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockrecon.model import KEYS, LEDGER_TABLES, Ledger
from stockrecon.plans.runs import new_run_id
from stockrecon.sinks.snapshots import SnapshotStore
from stockrecon.sources.files import conform, load_report_row, split_bad_keys, table_path


def load_tables(
    store: SnapshotStore,
    tables: dict[str, DataFrame],
    run_id: str | None = None,
    sources: dict[str, tuple[str, T.StructType]] | None = None,
    keep_report: bool = True,
) -> tuple[int, DataFrame]:
    """Quarantine bad keys of typed ``tables`` and publish the rest.

    ``sources`` maps table names to read-only source paths and their own
    schemas; when given and no key is bad, the new version names those
    paths instead of copying. Returns the new version and the load report
    (table_name, rows_read, null_keys, repeated_key_rows, rows_loaded),
    staged in the run folder unless ``keep_report`` is false.
    """
    run_id = run_id or new_run_id("load")
    base = store.latest_version()
    splits = {name: split_bad_keys(tables[name], KEYS[name]) for name in LEDGER_TABLES}
    report = reduce(DataFrame.unionByName, [load_report_row(name, splits[name][2]) for name in LEDGER_TABLES])
    if keep_report:
        report = store.stage(report, run_id, "load_report")
    bad = {r["table_name"]: r["null_keys"] + r["repeated_key_rows"] for r in report.collect()}

    if sources is not None and not any(bad.values()):
        paths = {n: sources[n][0] for n in LEDGER_TABLES}
        schemas = {n: sources[n][1] for n in LEDGER_TABLES}
        version = store.register(paths, schemas, base, run_id, note="registered keys_checked")
        return version, report
    clean: dict[str, DataFrame] = {}
    for name in LEDGER_TABLES:
        ok, quarantined, _ = splits[name]
        if bad[name]:
            quarantined.write.mode("errorifexists").parquet(f"{store.quarantine_dir(run_id)}/{name}")
            clean[name] = ok
        else:
            clean[name] = tables[name]
    ledger = Ledger(*(clean[n] for n in LEDGER_TABLES))
    specs = store.write_tables(ledger, store.new_dir_name(run_id))
    version = store.publish_specs(specs, base, run_id, note="load keys_checked")
    return version, report


def load_ledger(
    spark: SparkSession, src_root: str, store: SnapshotStore, fmt: str = "parquet",
    run_id: str | None = None, copy: bool = True, keep_report: bool = True,
) -> tuple[int, DataFrame]:
    """Read the three tables from files at ``src_root`` and load them into ``store``.

    ``copy=False`` registers clean Parquet sources in place instead of
    copying them; the source must then never change.
    """
    raw = {n: spark.read.format(fmt).load(table_path(src_root, n, fmt)) for n in LEDGER_TABLES}
    tables = {n: conform(raw[n], n) for n in LEDGER_TABLES}
    sources = None
    if not copy and fmt == "parquet":
        sources = {n: (table_path(src_root, n, fmt), raw[n].schema) for n in LEDGER_TABLES}
    return load_tables(store, tables, run_id, sources, keep_report)
