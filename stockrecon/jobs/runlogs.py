"""Jobs over the text logs of earlier reconciliation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockrecon.model import LINES, MOVEMENTS, ORDERS, RUN_LOG
from stockrecon.operators import history, logs
from stockrecon.session import new_work_dir
from stockrecon.sources.files import read_ledger, read_table
from stockrecon.sources.runlog import dedupe_run_log, parse_run_log


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_run_log(read_table(spark, root, RUN_LOG))


def ingest_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Parse the logs into events and write them as a table; return it read back."""
    path = new_work_dir(spark, "run-events")
    parse_run_log(_kept(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_history(spark: SparkSession, root: str) -> DataFrame:
    return logs.run_history(_kept(spark, root))


def deleted_items_from_log(spark: SparkSession, root: str) -> DataFrame:
    return logs.deleted_items_from_log(_kept(spark, root), read_ledger(spark, root))


def verify_logged_finalizations(spark: SparkSession, root: str) -> DataFrame:
    return logs.verify_logged_finalizations(_kept(spark, root), read_ledger(spark, root))


def finalization_lag(spark: SparkSession, root: str) -> DataFrame:
    return logs.finalization_lag(*(read_table(spark, root, t) for t in (RUN_LOG, MOVEMENTS, LINES)))


def early_finalization_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines that earlier runs finalized too early, what was missing then and what has come since."""
    return history.early_finalization_audit(*(read_table(spark, root, t) for t in (RUN_LOG, LINES, MOVEMENTS)))


def line_history(spark: SparkSession, root: str, line_id: int | None = None) -> DataFrame:
    """All events of every order line in time order, or of one line."""
    return history.line_history(*(read_table(spark, root, t) for t in (ORDERS, LINES, MOVEMENTS, RUN_LOG)), line_id)
