"""Copy the ledger from its database into a snapshot store, once and checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockrecon.plans.load import load_tables
from stockrecon.plans.runs import new_run_id
from stockrecon.sinks.snapshots import SnapshotStore
from stockrecon.sources.jdbc import check_unchanged, read_ledger_jdbc


def load_ledger_jdbc(
    spark: SparkSession, url: str, props: dict, store: SnapshotStore, partitions: int = 8,
    run_id: str | None = None,
) -> tuple[int, DataFrame]:
    """Range-read the three tables, quarantine bad keys and publish a copy.

    The copy is refused (nothing published) if any table's count or key
    range moved while it was read.
    """
    run_id = run_id or new_run_id("jdbc-load")
    tables, prints = read_ledger_jdbc(spark, url, props, partitions)
    base = store.latest_version()
    staged = {name: store.stage(df, run_id, f"source_{name}") for name, df in tables.items()}
    check_unchanged(spark, url, props, prints)
    if store.latest_version() != base:
        raise RuntimeError("another run published while the source was copied")
    return load_tables(store, staged, run_id)
