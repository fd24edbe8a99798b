"""The command-line runner finds every job and writes its result."""

from __future__ import annotations

import pytest

from stockrecon.__main__ import main
from stockrecon.jobs import ledger
from stockrecon.session import new_work_dir
from tests.conftest import data_dir, spark_rows


def test_runner_writes_a_job_result(spark):
    out = new_work_dir(spark, "cli") + "/funnel"
    main(["selection_funnel", data_dir("sf0.001"), "--out", out])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(ledger.selection_funnel(spark, data_dir("sf0.001")))


def test_runner_passes_job_parameters(spark):
    root, out = data_dir("sf0.001"), new_work_dir(spark, "cli-parameters")
    main(["line_status", root, "--set", "order_id=7", "--out", out + "/lines"])
    rows = spark.read.parquet(out + "/lines")
    assert rows.count() == ledger.line_status(spark, root).where("order_id = 7").count() > 0
    assert rows.where("order_id <> 7").count() == 0
    main(["table_census", root, "--set", "pattern=PO_%", "--out", out + "/census"])
    assert [r["table_name"] for r in spark.read.parquet(out + "/census").collect()] == ["po_lines"]
    with pytest.raises(SystemExit, match="no parameter 'order'"):
        main(["line_status", root, "--set", "order=7"])


def test_store_commands_run_a_verified_finalize(spark, capsys):
    from stockrecon.sinks.snapshots import SnapshotStore

    root = new_work_dir(spark, "cli-store")
    main(["store", "load", root, "--source", data_dir("sf0.001"), "--copy"])
    main(["store", "finalize", root, "--dry-run"])
    assert SnapshotStore(spark, root).latest_version() == 1
    main(["store", "finalize", root, "--policy", "full_receipt", "--limit", "5"])
    main(["store", "versions", root])
    out = capsys.readouterr().out
    assert "|order_number|candidates|orders|" in " ".join(out.split()).replace(" ", "")
    assert ": dry_run," in out and ": applied," in out
    assert SnapshotStore(spark, root).latest_version() == 2
    main(["store", "restore", root, "--version", "1"])
    assert SnapshotStore(spark, root).latest_version() == 3
    main(["store", "resync", root])
    main(["store", "repair", root])
    main(["store", "undo", root, "--source", data_dir("sf0.001")])
    assert capsys.readouterr().out.count(": applied,") == 3
    assert SnapshotStore(spark, root).latest_version() == 6
