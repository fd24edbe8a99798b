"""Lines without a placeholder have no key to join items on, so they must not gather in one task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stockrecon.operators.checks import line_status
from stockrecon.operators.reports import order_finalization_progress
from tests.ledger_rows import d, item, ledger, line, order


@pytest.fixture
def shuffled_joins(spark):
    """Joins as between large tables: none is broadcast and no partitions are merged."""
    held = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in held.items():
        spark.conf.set(key, value)
    yield
    for key in held:
        spark.conf.unset(key)


def some_ledger(spark):
    lines = [line(k, k, None, k % 2, 5, 5) for k in range(400)]
    lines += [line(400, 1, 11, 0, 5, 5), line(401, 1, 12, None, 5, 1), line(402, 1, 99, 0, 5, None), line(403, 2, 11, 1, 5, 5)]
    return ledger(spark, [order(k, str(k), 0) for k in range(400)], lines, [item(11, 0, 1), item(12, 3, 1)])


def test_status_of_unlinked_lines_is_spread(spark, shuffled_joins):
    rows = line_status(some_ledger(spark)).withColumn("task", F.spark_partition_id())
    assert max(r["count"] for r in rows.groupBy("task").count().collect()) < 200
    states = {r.line_id: (r.link_state, r.item_on_order, r.item_qty) for r in rows.collect()}
    assert len(states) == 404 and states[7] == ("none", None, None)
    assert [states[k] for k in range(400, 404)] == [("exists", 1, d(0)), ("exists", 1, d(3)), ("missing", None, None), ("exists", 1, d(0))]


def test_progress_leaves_unlinked_lines_out_of_joins(spark, shuffled_joins, capsys):
    order_finalization_progress(some_ledger(spark)).explain()
    joins = re.findall(r"SortMergeJoin \[(\w+)#\w+\], \[\w+#\w+\], (\w+)", capsys.readouterr().out)
    assert set(joins) == {("placeholder_id", "LeftSemi"), ("order_id", "LeftOuter")}


def test_progress_of_orders(spark):
    rows = {r.order_id: tuple(r)[3:] for r in order_finalization_progress(some_ledger(spark)).collect()}
    assert len(rows) == 400
    assert rows[1] == (4, 1, 3, 2, 1, pytest.approx(1 / 3))
    assert rows[2] == (2, 1, 1, 2, 0, 0.0)
    assert rows[3] == (1, 1, 0, 1, 0, None)
