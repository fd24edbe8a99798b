"""Run laws, failure injection, restart and restore on a real ledger copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockrecon.model import ITEMS, LINES, ORDERS
from stockrecon.operators.compare import ledger_changes
from stockrecon.operators.selections import finalize_candidates
from stockrecon.plans import finalize as finalize_module
from stockrecon.plans.finalize import apply_finalize, decide, finalize, plan_of
from stockrecon.plans.load import load_ledger
from stockrecon.plans.reopen import reopen
from stockrecon.plans.restart import restart_finalize
from stockrecon.plans.restore import restore_snapshot
from stockrecon.session import new_work_dir
from stockrecon.sinks.snapshots import SnapshotStore, StalePublishError
from tests.conftest import data_dir
from tests.ledger_rows import item, ledger, line, order, store_with


@pytest.fixture()
def store(spark):
    s = SnapshotStore(spark, new_work_dir(spark, "test-store"))
    load_ledger(spark, data_dir("sf0.001"), s)
    return s


def _qty_total(ledger):
    return ledger.items.agg(F.sum("item_qty")).collect()[0][0]


def test_finalize_laws(spark, store):
    before = store.read()
    plan = plan_of(decide(before)).collect()
    base = store.latest_version()
    result = finalize(store)
    assert result.status == "applied" and result.version == base + 1
    after = store.read()
    # a second run plans nothing and total quantity is conserved (only zero items go)
    assert finalize_candidates(after).count() == 0
    assert _qty_total(after) == _qty_total(before)
    # unplanned lines are unchanged, column for column
    planned = {r["line_id"] for r in plan}
    untouched_before = before.lines.where(~F.col("line_id").isin(list(planned)))
    untouched_after = after.lines.where(~F.col("line_id").isin(list(planned)))
    assert untouched_before.exceptAll(untouched_after).count() == 0
    assert untouched_after.exceptAll(untouched_before).count() == 0
    # non-null counters move by exactly the planned lines of their order
    per_order = {}
    for r in plan:
        per_order[r["order_id"]] = per_order.get(r["order_id"], 0) + 1
    old = {r["order_id"]: r["finalized_count"] for r in before.orders.collect()}
    new = {r["order_id"]: r["finalized_count"] for r in after.orders.collect()}
    for oid, count in old.items():
        if count is None:
            assert new[oid] is None
        else:
            assert new[oid] == count + per_order.get(oid, 0)
    # every change was audited
    audit = store.read_audit().where(F.col("run_id") == result.run_id)
    assert audit.count() == 3 * len(plan)
    assert finalize(store).status == "empty"


def test_dry_run_changes_nothing(spark, store):
    version = store.latest_version()
    result = finalize(store, dry_run=True)
    assert result.status == "dry_run"
    assert store.latest_version() == version
    assert result.changes.count() == 3 * result.plan.count()


def test_bad_after_state_publishes_nothing(spark, store, monkeypatch):
    version = store.latest_version()

    def broken(ledger, plan):
        good = apply_finalize(ledger, plan)
        return good.with_tables(items=ledger.items)  # forget to delete the placeholders

    monkeypatch.setattr(finalize_module, "apply_finalize", broken)
    result = finalize(store)
    assert result.status == "rejected"
    assert result.failures == result.plan.count() > 0
    statuses = {r["status"] for r in result.verification.collect()}
    assert statuses == {"placeholder_remains"}
    assert store.latest_version() == version


def test_stale_base_is_refused(spark, store):
    base = store.latest_version()
    led = store.read()
    first = store.write_tables(led, store.new_dir_name("a"))
    second = store.write_tables(led, store.new_dir_name("b"))
    store.publish_specs(first, base, "a")
    with pytest.raises(StalePublishError):
        store.publish_specs(second, base, "b")


def test_restart_after_partial_write(spark, store):
    led = store.read()
    expected = apply_finalize(led, plan_of(decide(led)))
    partial = store.new_dir_name("stopped")
    store.write_tables(expected, partial, tables=(LINES,))
    result, set_aside = restart_finalize(store)
    assert set_aside == [partial]
    assert result.status == "applied"
    after = store.read()
    for name in (ORDERS, LINES, ITEMS):
        a, b = after.table(name), expected.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    again, _ = restart_finalize(store)
    assert again.status == "empty" and again.verification.count() == 0


def test_restore_earlier_version(spark, store):
    loaded = store.latest_version()
    original = store.read(loaded)
    finalize(store)
    dry, none = restore_snapshot(store, loaded, dry_run=True)
    assert none is None
    report = {r["table_name"]: r for r in dry.collect()}
    assert report[LINES]["only_current"] == report[LINES]["only_restored"] > 0
    assert report[ITEMS]["only_current"] == 0 and report[ITEMS]["only_restored"] > 0
    _, new_version = restore_snapshot(store, loaded)
    assert new_version == loaded + 2
    now = store.read()
    for name in (ORDERS, LINES, ITEMS):
        assert now.table(name).exceptAll(original.table(name)).count() == 0
        assert original.table(name).exceptAll(now.table(name)).count() == 0
    same, unchanged = restore_snapshot(store, new_version)
    assert unchanged is None
    assert all(r["only_current"] == 0 and r["only_restored"] == 0 for r in same.collect())


def test_run_rewrites_only_touched_ranges(spark):
    store = SnapshotStore(spark, new_work_dir(spark, "ranged"), range_width=200)
    load_ledger(spark, data_dir("sf0.001"), store)
    base = store.latest_version()
    before = store.read(base)
    expected = apply_finalize(before, plan_of(decide(before)))
    # a one-line run touches one range of each table
    result = finalize(store, limit=1)
    assert result.status == "applied"
    one = result.plan.collect()[0]
    old_paths, new_paths = store.table_paths(base), store.table_paths(result.version)
    for name, key in ((ORDERS, one["order_id"]), (LINES, one["line_id"]), (ITEMS, one["item_id"])):
        touched = key // 200
        carried = [p for p in new_paths[name] if p in old_paths[name]]
        assert len(carried) == len(old_paths[name]) - 1, name
        assert all(not p.endswith(f"key_range={touched}") for p in carried)
    # a full run over the ranged store ends where one whole-table transform would
    finalize(store)
    after = store.read()
    for name in (ORDERS, LINES, ITEMS):
        a, b = after.table(name), expected.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_registered_source_with_wider_physical_types(spark):
    from stockrecon.model import LEDGER_TABLES
    from tests.ledger_rows import edge_case_ledger

    # flags stored as int, as another writer might leave them
    src = new_work_dir(spark, "wide-source")
    led = edge_case_ledger(spark)
    led.orders.write.parquet(f"{src}/{ORDERS}.parquet")
    led.lines.withColumn("finalized", F.col("finalized").cast("int")).write.parquet(f"{src}/{LINES}.parquet")
    led.items.withColumn("on_order", F.col("on_order").cast("int")).write.parquet(f"{src}/{ITEMS}.parquet")
    store = SnapshotStore(spark, new_work_dir(spark, "wide-store"))
    load_ledger(spark, src, store, copy=False)
    assert dict(store.read().lines.dtypes)["finalized"] == "tinyint"
    result = finalize(store)
    assert result.status == "applied" and result.plan.count() == 8
    assert all(name in store.table_paths(result.version) for name in LEDGER_TABLES)


def test_run_whose_base_was_overtaken_is_refused(spark, store, monkeypatch):
    base = store.latest_version()
    original = SnapshotStore.write_changed

    def racing(self, new_parts, kept, run_id):
        out = original(self, new_parts, kept, run_id)
        # another run publishes first, between this run's write and its publish
        self.publish_specs(self.marker(base)["tables"], base, "other-run")
        return out

    monkeypatch.setattr(SnapshotStore, "write_changed", racing)
    with pytest.raises(StalePublishError):
        finalize(store)
    assert store.latest_version() == base + 1
    assert store.marker(base + 1)["run_id"] == "other-run"
    outcomes = {r["outcome"] for r in store.read_audit().collect()}
    assert outcomes == {"refused"}


def test_staging_rows_and_item_existence(spark, store):
    from stockrecon.operators.checks import inventory_exists
    from stockrecon.operators.corrections import plan_changes
    from stockrecon.sinks.jdbc import STAGING_COLUMNS, staging_rows

    led = store.read()
    plan = plan_of(decide(led))
    rows = staging_rows(plan_changes(plan), "run-1")
    assert rows.columns == STAGING_COLUMNS
    assert rows.count() == 3 * plan.count()
    ids = plan.select("item_id").union(spark.range(10**12, 10**12 + 1).withColumnRenamed("id", "item_id"))
    moved = spark.createDataFrame([(1, 10**12), (1, 10**12), (2, 10**12), (3, None)], "transaction_id long, item_id long")
    repeated = ids.union(ids).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    rows = inventory_exists(led, moved, repeated).collect()
    found = {r["item_id"]: r for r in rows}
    assert len(rows) == len(found) == ids.distinct().count()
    assert tuple(found.pop(10**12)) == (10**12, False, 0, 2)
    assert all(r["exists"] and r["linked_lines"] >= 1 and r["movements"] == 0 for r in found.values())


def test_audit_rows_appear_with_their_version(spark, store, monkeypatch):
    """A run that stops before publishing leaves no rows; one that stops right after leaves all of them, once."""
    publish = SnapshotStore.publish_specs
    loaded = store.latest_version()

    def stop_before(*_, **__):
        raise RuntimeError("stopped")

    def stop_after(*args, **options):
        publish(*args, **options)
        raise RuntimeError("stopped")

    for stop, run_id in ((stop_before, "never"), (stop_after, "first")):
        with monkeypatch.context() as broken:
            broken.setattr(SnapshotStore, "publish_specs", stop)
            with pytest.raises(RuntimeError):
                finalize(store, run_id=run_id)
    restore_snapshot(store, loaded)
    finalize(store, run_id="second")
    assert restart_finalize(store)[0].status == "empty"
    changed = spark.read.parquet(f"{store.run_dir('first')}/decisions").where("decision = 'finalize'").count()
    counts = {r["run_id"]: r["count"] for r in store.read_audit().where("mode = 'finalize'").groupBy("run_id").count().collect()}
    assert counts == {"first": 3 * changed, "second": 3 * changed}
    assert store.read_audit().where("mode = 'restore'").count() == 1


def test_stopped_marker_write_leaves_the_store_readable(spark, store, monkeypatch):
    from stockrecon.sinks.fs import FileSystemView

    def stop(*_):
        raise RuntimeError("stopped")

    base = store.latest_version()
    with monkeypatch.context() as broken:
        broken.setattr(FileSystemView, "_name", stop)
        with pytest.raises(RuntimeError):
            finalize(store)
    assert store.latest_version() == base and store.read().lines.count() > 0
    result, partial = restart_finalize(store)
    assert result.status == "applied" and len(partial) == 1
    assert restart_finalize(store)[1] == []


def test_finalize_writes_open_lines_only(spark):
    """Finalized lines stay in the folders they are in, and a comparison of versions reads none of them."""
    led = ledger(
        spark, [order(1, "A", 90)],
        [*[line(k, 1, None, 1, 5, 5) for k in range(90)], *[line(k, 1, k, 0, 5, 5) for k in range(90, 100)]],
        [item(k, 0 if k < 93 else 5, 1) for k in range(90, 100)])
    store = store_with(spark, led)
    base = store.latest_version()
    result = finalize(store)
    assert result.status == "applied" and result.ledger.lines.count() == 100
    before, after = (set(store.table_paths(version)[LINES]) for version in (base, result.version))
    assert {path.rsplit("/", 1)[1] for path in before & after} == {"key_range=0-closed"}
    assert {path.rsplit("/", 1)[1]: spark.read.parquet(path).count() for path in after - before} == {
        "key_range=0": 7, "key_range=0-closed": 3}
    older, newer = store.differing(base, result.version)
    assert (older.lines.count(), newer.lines.count()) == (10, 10)
    changes = ledger_changes(older, newer).collect()
    assert sorted((r.table_name, r.row_key) for r in changes) == sorted(
        [("po_lines", k) for k in (90, 91, 92)] + [("inventory_items", k) for k in (90, 91, 92)] + [("purchase_orders", 1)])
    # Reopening takes finalized lines up again.
    assert reopen(store).status == "empty"
