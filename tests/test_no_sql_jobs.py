"""Jobs without a SQL statement, checked against brute force or exact round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stockrecon.jobs import ledger
from stockrecon.model import LINES, ORDERS
from stockrecon.plans.finalize import finalize, summarize_run
from stockrecon.plans.load import load_tables
from stockrecon.session import new_work_dir
from stockrecon.sinks.snapshots import SnapshotStore
from stockrecon.sources.files import MissingColumnError, conform, read_table
from tests.conftest import data_dir
from tests.ledger_rows import edge_case_ledger, item, ledger as make_ledger, line, order


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_distinct_order_estimates_within_five_percent(spark, dataset):
    root = data_dir(dataset)
    est = {r["finalized"]: r for r in ledger.approx_distinct_orders_by_state(spark, root).collect()}
    lines = read_table(spark, root, LINES)
    exact = {
        r["finalized"]: r
        for r in lines.groupBy("finalized").agg(
            F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders")
        ).collect()
    }
    assert est.keys() == exact.keys()
    for k, e in exact.items():
        assert est[k]["lines"] == e["lines"]
        if e["orders"] > 1000:
            assert abs(est[k]["estimated_orders"] - e["orders"]) <= 0.05 * e["orders"]
        else:
            assert abs(est[k]["estimated_orders"] - e["orders"]) <= max(1, 0.05 * e["orders"])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_outstanding_percentiles_by_rank(spark, dataset):
    root = data_dir(dataset)
    got = ledger.approx_outstanding_quantiles(spark, root).collect()[0]
    lines = read_table(spark, root, LINES)
    rem = sorted(
        float(r[0]) for r in lines.where(
            ((F.col("finalized") == 0) | F.col("finalized").isNull())
            & (F.col("received_qty") > 0) & (F.col("received_qty") < F.col("ordered_qty"))
        ).select(F.col("ordered_qty") - F.col("received_qty")).collect()
    )
    n = len(rem)
    assert got["lines"] == n
    for q, col in ((50, "p50"), (90, "p90"), (99, "p99")):
        exact_rank = math.ceil(q / 100 * n)
        value = got[col]
        ranks = [i + 1 for i, v in enumerate(rem) if v == value]
        assert ranks, f"{col} is not a value of any line"
        assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_load_quarantines_null_and_repeated_keys(spark):
    led = make_ledger(
        spark,
        [order(1, "A", 0), order(1, "B", 0), order(2, "C", 0), order(None, "D", 0)],
        [line(10, 1, None, 0, 1, 1), line(11, 2, None, 0, 1, 1)],
        [item(5, 0, 1)],
    )
    store = SnapshotStore(spark, new_work_dir(spark, "quarantine"))
    version, report = load_tables(store, led.tables(), run_id="load-test")
    r = {x["table_name"]: x.asDict() for x in report.collect()}
    assert r[ORDERS] == {"table_name": ORDERS, "rows_read": 4, "null_keys": 1,
                         "repeated_key_rows": 2, "rows_loaded": 1}
    assert r[LINES]["rows_loaded"] == 2
    assert [x["order_id"] for x in store.read(version).orders.collect()] == [2]
    quarantined = spark.read.parquet(f"{store.quarantine_dir('load-test')}/{ORDERS}")
    assert quarantined.count() == 3


def test_missing_documented_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "order_id long, order_number string")
    with pytest.raises(MissingColumnError):
        conform(df, ORDERS)


def test_extra_columns_pass_through_a_run(spark):
    led = edge_case_ledger(spark)
    led = led.with_tables(lines=led.lines.withColumn("note", F.concat(F.lit("n"), F.col("line_id"))))
    store = SnapshotStore(spark, new_work_dir(spark, "extra"))
    load_tables(store, led.tables())
    result = finalize(store)
    assert result.status == "applied"
    after = store.read().lines
    assert "note" in after.columns
    assert {r["line_id"]: r["note"] for r in after.collect()} == {i: f"n{i}" for i in range(1, 19)}
    summary = summarize_run(result).collect()[0]
    assert (summary["found"], summary["processed"], summary["verified_failed"]) == (8, 8, 0)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_health_metrics_agree_with_the_detailed_jobs(spark, dataset):
    root = data_dir(dataset)
    health = {r["metric"]: r["value"] for r in ledger.ledger_health_report(spark, root).collect()}
    assert health["candidates"] == ledger.finalize_candidates(spark, root).count()
    assert health["orphan_zero_items"] == ledger.orphan_zero_inventory(spark, root).count()
    assert health["shared_placeholders"] == ledger.shared_placeholders(spark, root).count()
    assert health["reopen_candidates"] == ledger.reopen_candidates(spark, root).count()
    assert health["counter_mismatches"] == ledger.counter_reconciliation(spark, root).where("NOT matches").count()
    audit = {r["child"]: r for r in ledger.reference_audit(spark, root).collect()}
    assert health["dangling_links"] == audit["po_lines.placeholder_id"]["dangling"]
    assert health["lines_without_order"] == audit["po_lines.order_id"]["dangling"]
