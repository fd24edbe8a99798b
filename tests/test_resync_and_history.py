"""Placeholder resyncs, line histories and early finalizations, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stockrecon.jobs.runs import audit_of
from stockrecon.model import ITEMS, LINES, MOVEMENTS, RUN_LOG, struct_type
from stockrecon.operators.checks import ZERO_PLACEHOLDER
from stockrecon.operators.history import early_finalization_audit, line_history
from stockrecon.operators.selections import finalize_candidates
from stockrecon.plans.finalize import finalize
from stockrecon.plans.resync import resync_placeholders, resync_plan, verify_resync
from tests.ledger_rows import d, edge_case_ledger, item, ledger, line, order, rows_by, store_with


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour, minutes=minute)


def receipt(key, line_id, quantity, when, recorded=None, kind=" receive\t"):
    return (key, 1, line_id, kind, d(quantity), when, recorded or at(90), None, None)


def test_resync_gives_every_open_line_its_own_placeholder(spark):
    store = store_with(spark, edge_case_ledger(spark))
    before = store.read()
    result = resync_placeholders(store)
    assert result.status == "applied"
    assert {tuple(r)[:5] for r in result.decisions.collect()} == {
        (106, 6, "correct", d(0), d(6)), (107, 7, "correct", d(0), d(10)), (110, 10, "correct", d(3), d(0)),
        (111, 11, "correct", d(-1), d(0)), (112, 12, "correct", None, d(0)),
        (201, 8, "create", None, d(0)), (202, 9, "create", None, d(0)), (203, 13, "create", None, d(0)),
        (204, 14, "create", None, d(0)), (205, 17, "create", None, d(0)), (200, None, "remove", d(0), None),
    }
    items, lines = rows_by(result.ledger.items, "item_id"), rows_by(result.ledger.lines, "line_id")
    assert (items[108]["on_order"], items[109]["on_order"]) == (0, None)  # real stock stays as it is
    assert lines[14]["placeholder_id"] == 204 and lines[1]["placeholder_id"] == 101
    old = rows_by(before.lines, "line_id")
    assert {k: r["finalized"] for k, r in lines.items()} == {k: r["finalized"] for k, r in old.items()}
    assert rows_by(result.ledger.orders, "order_id") == rows_by(before.orders, "order_id")
    # A row for each changed item, and one for each line with a new link.
    assert audit_of(store, result.run_id).count() == 11 + 5
    assert resync_placeholders(store).status == "empty"
    # What has fully arrived, and nothing else, is now ready to finalize (line 18 has no order row).
    ready = {r.line_id for r in finalize_candidates(store.read()).collect()}
    assert ready == {1, 2, 3, 8, 9, 10, 11, 12, 13, 14, 17}
    assert finalize(store, ZERO_PLACEHOLDER).status == "applied"


def test_resync_dry_run_and_failed_verification_publish_nothing(spark, monkeypatch):
    store = store_with(spark, edge_case_ledger(spark))
    base = store.latest_version()
    assert resync_placeholders(store, dry_run=True).status == "dry_run"
    monkeypatch.setattr("stockrecon.plans.resync.apply_resync", lambda part, plan: part)
    result = resync_placeholders(store)
    assert (result.status, result.failures, store.latest_version()) == ("rejected", 11, base)


def test_resync_of_a_shared_bin_and_of_empty_tables(spark):
    lines = [line(k, 1, 11, None, 5, 2) for k in range(1, 40)] + [line(40, 1, 11, 1, 5, 5), line(41, 1, None, 0, None, 1)]
    led = ledger(spark, [order(1, "A", 0)], lines, [item(11, 1, 1)])
    plan = resync_plan(led)
    assert {(r.item_id, r.line_id, r.action) for r in plan.collect()} == (
        {(11, 1, "correct")} | {(10 + k, k, "create") for k in range(2, 40)})
    assert verify_resync(led, plan).where("status = 'ok'").isEmpty()
    nothing = ledger(spark, [], [], [])
    assert resync_plan(nothing).isEmpty()
    assert resync_plan(nothing.with_tables(lines=spark.createDataFrame([line(1, 1, None, 0, 1, 0)], struct_type(LINES)),
                                           items=spark.createDataFrame([], struct_type(ITEMS)))).first().item_id == 1


def _log(spark, *entries):
    """Made-up log lines: (run, time, message)."""
    return spark.createDataFrame(
        [(k, run, k, when, "INFO", message) for k, (run, when, message) in enumerate(entries)], struct_type(RUN_LOG))


def test_history_of_lines(spark):
    orders = spark.createDataFrame([(1, at(0)), (2, None)], "order_id long, created_at timestamp")
    lines = spark.createDataFrame(
        [line(1, 1, None, 1, 10, 10), line(2, 2, None, 0, 5, 5), line(3, 9, None, 0, 5, 5)], struct_type(LINES))
    movements = spark.createDataFrame([
        receipt(5, 1, 4, at(2)), receipt(4, 1, None, at(2)), receipt(6, 1, 3, at(30)), receipt(6, 1, 3, at(30), at(95)),
        receipt(7, 1, 9, at(3), kind="ISSUE"), receipt(8, 77, 1, at(1)), receipt(9, None, 1, at(1)),
    ], struct_type(MOVEMENTS))
    log = _log(
        spark, ("a", None, "SKIPPED po=A line=1 item=4 reason=r"), ("a", at(31), "FINALIZED po=A line=1 item=7 item_qty=0.0000"),
        ("a", at(30), "COMMIT processed=1"), ("a", at(30), "COMMIT processed=1"),
        ("b", at(1), "REOPENED po=A line=1 new_item=8 qty=1"),                           # never committed
        ("c", None, "REOPENED po=A line=2 new_item=8 qty=1"), ("c", None, "COMMIT"),     # no time
        ("d", at(40), "REOPENED po=A line=2 new_item=8 qty=1"), ("d", at(41), "COMMIT"),
        ("d", at(40), "REOPENED po=A line=2"), ("d", at(40), "REOPENED po=A newline=1 x"), ("d", at(40), None),
    )
    rows = [(r.line_id, r.seq, r.event, r.transaction_id, r.run_name, r.received_so_far)
            for r in line_history(orders, lines, movements, log).orderBy("line_id", "seq").collect()]
    assert rows == [
        (1, 1, "entered", None, None, d(0)), (1, 2, "received", 4, None, d(0)), (1, 3, "received", 5, None, d(4)),
        (1, 4, "finalized", None, "a", d(4)), (1, 5, "received", 6, None, d(7)), (1, 6, "skipped", None, "a", d(7)),
        (2, 1, "reopened", None, "d", d(0)),
    ]
    assert line_history(orders, lines, movements, log, line_id=2).count() == 1
    assert line_history(orders, lines.limit(0), movements, log).isEmpty()


def test_history_is_dealt_to_all_tasks(spark):
    orders = spark.createDataFrame([(1, at(0))], "order_id long, created_at timestamp")
    lines = spark.createDataFrame([line(k, 1, None, 0, 5, 5) for k in range(200)], struct_type(LINES))
    movements = spark.createDataFrame([receipt(k, k, 1, at(1)) for k in range(200)], struct_type(MOVEMENTS))
    per_task = line_history(orders, lines, movements, _log(spark, ("a", at(2), "COMMIT"))).groupBy(F.spark_partition_id()).count()
    counts = [r["count"] for r in per_task.collect()]
    assert sum(counts) == 400 and max(counts) < 200


def test_early_finalizations_match_plain_sums(spark):
    chance = random.Random(5)
    receipts = [  # line 1 has a third of all receipts; some fall on the very time of a run
        receipt(k, chance.choice([1, 1, 2, 3, 4]), chance.choice([None, 1, 2, -1]), at(chance.randint(0, 60), 30 * chance.randint(0, 1)))
        for k in range(500)]
    runs = {f"r{k}": at(k * 7) for k in range(8)}
    closed = {(run, chance.randint(1, 4)) for run in runs for _ in range(3)}
    log = _log(
        spark, *[(run, when, "COMMIT processed=3") for run, when in runs.items()],
        *[(run, at(80), f"FINALIZED po=A line={k} item=7 item_qty=0.0000") for run, k in sorted(closed)] * 2)
    lines = spark.createDataFrame(
        [line(1, 1, None, 1, 60, 1), line(2, 1, None, 0, 20, 1), line(3, 1, None, 1, 0, 1), line(4, 1, None, 1, None, 1)],
        struct_type(LINES))
    ordered = {1: 60, 2: 20, 3: 0}
    expected = set()
    for run, k in closed:
        if k in ordered:
            mine = [(r[5], r[4] or 0) for r in receipts if r[2] == k]
            then = sum(q for when, q in mine if when <= runs[run])
            if ordered[k] > then:
                expected.add((run, k, d(then), d(ordered[k] - then), d(sum(q for when, q in mine if when > runs[run]))))
    movements = spark.createDataFrame(receipts, struct_type(MOVEMENTS))
    found = early_finalization_audit(log, lines, movements)
    assert expected
    assert {(r.run_name, r.line_id, r.received_then, r.missing_then, r.received_since) for r in found.collect()} == expected
    assert found.select(F.count("*")).first()[0] == len(expected)
    assert early_finalization_audit(log, lines, movements.limit(0)).where("received_since <> 0").isEmpty()
